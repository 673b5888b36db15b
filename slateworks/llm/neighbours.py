"""Approximate nearest neighbours by cross-polytope hashing.

A table turns all unit vectors by a pseudo-random rotation (three rounds of
random signs and a fast Hadamard transform) and files each under the signed axis
that it then lies closest to.  A query probes the axes that it lies closest to,
over all tables together; the vectors filed there are candidates, scored exactly
against the originals.  A query that finds too few there is scored against all.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slateworks.llm.common import stored

TABLES, PROBES = 12, 112
#: Most vectors, and most queries, that are scored against each other at a time.
BLOCK = 4_096


def _rotated(x: np.ndarray, table: int) -> np.ndarray:
    """Pseudo-random rotation number ``table`` of the rows, zero-padded to a power of two."""
    size = 1 << max(0, x.shape[1] - 1).bit_length()
    x = np.pad(x, ((0, 0), (0, size - x.shape[1])))
    signs = np.random.default_rng([table, size]).choice([-1.0, 1.0], (3, size))
    for sign in signs:
        x = x * sign
        step = 1
        while step < size:
            pairs = x.reshape(len(x), -1, 2, step)
            x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(x), size)
            step *= 2
        x = x / np.sqrt(size)
    return x


def buckets_of(x: np.ndarray, tables: int, probes: int | None) -> np.ndarray:
    """Numbers of the buckets (2 x padded length per table) for each row.

    Without ``probes``, the closest signed axis in each table; else the
    ``probes`` closest ones among all tables.
    """
    turned = [_rotated(x, table) for table in range(tables)]
    closeness = np.stack([np.concatenate([y, -y], axis=1) for y in turned], axis=1)
    if probes is None:
        return closeness.argmax(axis=2) + np.arange(tables) * closeness.shape[2]
    return np.argsort(-closeness.reshape(len(x), -1), axis=1, kind="stable")[:, :probes]


def _bucket_codes(tables: int, probes: int | None = None) -> Callable[..., Column]:
    """UDF from vectors to their buckets as ``length/number``."""

    @F.pandas_udf("array<string>")
    def codes(vectors: pd.Series) -> pd.Series:
        out = pd.Series([None] * len(vectors), dtype=object)
        lengths = vectors.map(len).to_numpy()
        for length in np.unique(lengths):
            places = np.flatnonzero(lengths == length)
            for some in np.array_split(places, len(places) // 512 + 1):
                x = np.stack(vectors.iloc[some].to_list()).astype(np.float64)
                x /= np.abs(x).max(axis=1, keepdims=True)  # so that the norm neither overflows nor vanishes
                x /= np.linalg.norm(x, axis=1, keepdims=True)
                for place, numbers in zip(some, buckets_of(x, tables, probes).tolist()):
                    out.iat[place] = [f"{length}/{number}" for number in numbers]
        return out

    return codes


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of all rows of ``a`` and ``b``, added up in the order of the components.

    Unlike a matrix product, this gives equal vectors exactly equal scores wherever they stand.
    """
    total = np.zeros((len(a), len(b)))
    for i in range(a.shape[1]):
        total += a[:, i, None] * b[None, :, i]
    return total


def _score(count: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """Best ``count`` vectors of a block for each query of a block; ties go to the smaller id."""

    def best(queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        rows: dict[str, list] = {"query": [], "found": [], "score": []}
        if len(queries) and len(vectors):
            vectors = vectors.sort_values("id", kind="stable")
            if vectors["id"].duplicated().any():  # equal rows take one place
                vectors = vectors[~pd.DataFrame({"id": vectors["id"], "vector": vectors["vector"].map(bytes)}).duplicated()]
            ids, x = vectors["id"].to_numpy(), np.stack(vectors["vector"].to_list()).astype(np.float64)
            for at in range(0, len(queries), 256):
                part = queries.iloc[at : at + 256]
                scores = inner_products(np.stack(part["vector"].to_list()).astype(np.float64), x)
                own = part["id"].to_numpy()[:, None] == ids[None, :]
                order = np.argsort(np.where(own, np.inf, -scores), axis=1, kind="stable")[:, :count]
                for query, chosen, score, same in zip(part["id"], order, scores, own):
                    chosen = chosen[~same[chosen]]
                    rows["query"] += [query] * len(chosen)
                    rows["found"] += ids[chosen].tolist()
                    rows["score"] += score[chosen].tolist()
        return pd.DataFrame(rows)

    return best


def usable_vectors(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """``id, vector`` of the rows whose vector is not NULL, not zero and has only finite components."""
    finite = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    some = F.exists("vector", lambda v: v != 0)
    return vectors.select(F.col(key).alias("id"), F.col(vector).alias("vector")).where("id is not null").where(finite & some)


def _best_in_buckets(filed: DataFrame, probed: DataFrame, count: int) -> DataFrame:
    """``query, found, score``: the best ``count`` vectors for each query in every bucket and block that it visits.

    Both tables hold ``id, vector, bucket``.
    """
    filled = filed.groupBy("bucket").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("vector_blocks"))
    visited = probed.groupBy("bucket").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("query_blocks"))
    blocks = F.broadcast(stored(filled.join(visited, "bucket"), "buckets"))  # at most 2 x length x tables rows per vector length

    def own_block(blocks: str) -> Column:
        return F.pmod(F.xxhash64("id"), F.col(blocks)).cast("int")

    def all_blocks(blocks: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))

    left = probed.join(blocks, "bucket").withColumn("q", own_block("query_blocks")).withColumn("v", all_blocks("vector_blocks"))
    right = filed.join(blocks, "bucket").withColumn("v", own_block("vector_blocks")).withColumn("q", all_blocks("query_blocks"))
    keys, id_type = ["bucket", "q", "v"], filed.schema["id"].dataType.simpleString()
    return (
        left.select(*keys, "id", "vector").groupBy(*keys)
        .cogroup(right.select(*keys, "id", "vector").groupBy(*keys))
        .applyInPandas(_score(count), f"query {id_type}, found {id_type}, score double")
    )


def _ranked(found: DataFrame, count: int) -> DataFrame:
    """The ``count`` best distinct rows of each query with their rank."""
    nearest = Window.partitionBy("query").orderBy(F.col("score").desc(), "found")
    return found.distinct().withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= count)


def nearest_neighbours(
    vectors: DataFrame,
    queries: Column,
    count: int = 20,
    tables: int = TABLES,
    probes: int = PROBES,
    key: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """The ``count`` vectors found with the largest inner product for each query row.

    ``queries`` is a condition on ``vectors`` that selects the query rows; every
    other row is a candidate.  Returns ``query_id, rank, key, score``, nearest
    first, ties to the smaller id, fewer rows only if there are fewer candidates.
    Vectors that
    are NULL, zero, or hold NULL or non-finite components take no part, and
    vectors of different lengths are never compared.  Equal rows count once.
    Recall is 0.9 or more on random vectors of 64 components; it grows with
    ``tables`` and ``probes`` (buckets searched per query), as does the work.
    Queries whose buckets hold too few vectors get their exact neighbours.

    Buckets have no size limit: a large one is cut into blocks of BLOCK vectors
    and queries, and every block of queries meets every block of vectors.
    """
    base = stored(usable_vectors(vectors, key, vector), "vectors")
    asked = usable_vectors(vectors.where(queries), key, vector)
    filed = base.select("id", "vector", F.explode(_bucket_codes(tables)("vector")).alias("bucket"))
    probed = asked.select("id", "vector", F.explode(_bucket_codes(tables, probes)("vector")).alias("bucket"))
    found = stored(_ranked(_best_in_buckets(filed, probed, count), count).drop("rank"), "neighbours")
    length = F.size("vector").cast("string").alias("bucket")
    everything = base.select("id", "vector", length)
    candidates = everything.groupBy("bucket").agg((F.count(F.lit(1)) - 1).alias("candidates"))
    reached = found.groupBy(F.col("query").alias("id")).agg(F.count(F.lit(1)).alias("reached"))
    short = (
        asked.select("id", "vector", length).join(reached, "id", "left").join(candidates, "bucket")
        .where(F.coalesce("reached", F.lit(0)) < F.least("candidates", F.lit(count)))
        .select("id", "vector", "bucket")
    )
    exact = _best_in_buckets(everything, stored(short, "short-queries"), count)
    return _ranked(found.union(exact), count).select(F.col("query").alias("query_id"), "rank", F.col("found").alias(key), "score")
