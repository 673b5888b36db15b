"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slateworks.runtime import stored

#: Most entries of a worker's cache of words.
CACHE_ENTRIES = 400_000
#: Most letters of a word that is kept; texts without blanks are one long word each, which rarely comes again.
CACHED_LETTERS = 48


class WordCache(dict):
    """``value(word)`` for the words seen so far; the words of a corpus repeat.

    A full cache drops the half that came last: frequent words come first.
    Long words are not kept, so the entries also bound the memory.
    """

    def __init__(self, value: Callable[[Any], Any], entries: int = CACHE_ENTRIES):
        self._value, self._entries = value, entries

    def __missing__(self, word: Any) -> Any:
        if len(word) > CACHED_LETTERS:
            return self._value(word)
        if len(self) >= self._entries:
            for _ in range(self._entries // 2):
                self.popitem()
        self[word] = found = self._value(word)
        return found


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The stored table ``name`` of the folder ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def fold(key: Column, folds: int) -> Column:
    """Fold of a row, from the CRC-32 of its key as text."""
    return F.crc32(key.cast("string")) % folds


def sample_by_key(df: DataFrame, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows of ``df`` (all, if fewer), chosen by a hash of ``key``.

    The same rows are chosen on every run.  Only the key column is read to
    count; nothing is sorted.
    """
    found = df.select(key).count()
    if found <= rows:
        return df
    parts = 1 << 30
    return df.where(F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(parts)) < int(parts * rows / found))


def sample_passages(docs: DataFrame, rows: int, letters: int, key: str, text: str, begin: Column | None = None) -> Iterator[str]:
    """A passage of at most ``letters`` letters from each of about ``rows`` texts, chosen by a hash of their key.

    Texts of any length take part.  A longer one gives the passage that starts
    at letter ``begin``, by default a place that depends on its key.  All tasks
    gather the passages, which are then read one file at a time.
    """
    spare = F.greatest(F.length(text) - letters, F.lit(0))
    start = F.pmod(F.xxhash64(F.lit("passage"), F.col(key)), spare + 1) if begin is None else F.least(begin - 1, spare)
    chosen = sample_by_key(docs.where(F.col(text).isNotNull()), key, rows)
    passages = chosen.select(F.col(key).alias("key"), F.substr(F.col(text), (start + 1).cast("int"), F.lit(letters)).alias("passage"))
    return (row["passage"] for row in stored(passages, "sample").orderBy("key", "passage").toLocalIterator())


def sample_per_group(df: DataFrame, key: str, group: str, rows: int) -> DataFrame:
    """About ``rows`` rows of ``df`` for each value of ``group`` (all of them, if fewer), chosen by a hash of ``key``.

    The same rows are chosen on every run.  There must be few enough groups
    for the driver to hold their counts; rows without a group are left out.
    """
    parts = 1 << 30
    found = df.where(F.col(group).isNotNull()).groupBy(group).count().collect()
    limits = [F.lit(part) for row in found for part in (row[group], min(parts, int(parts * rows / row["count"])))]
    if not limits:
        return df.limit(0)
    place = F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(parts))
    return df.where(place < F.try_element_at(F.create_map(*limits), F.col(group)))


def per_text(docs: DataFrame, make: Callable[[Any], Callable[[str], tuple]], schema: str, model: Any = None) -> Callable[..., Column]:
    """Arrow-batched UDF that applies ``make(model)`` to each text of ``docs``.

    The function gets a text (NULL as the empty text) and returns a tuple for
    the struct ``schema``.  ``model`` must be of bounded size: it is broadcast.
    Each Python worker builds the function once and keeps it beside its copy of
    the model, so later tasks find the words that it has cached.  The UDF is
    marked as not deterministic so that a filter on its result does not run it
    a second time.
    """
    names = [field.split()[0] for field in schema.split(", ")]
    sent = docs.sparkSession.sparkContext.broadcast({"model": model})

    @F.pandas_udf(schema)
    def apply(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        kept = sent.value
        if "of_text" not in kept:
            kept["of_text"] = make(kept["model"])
        for texts in batches:
            yield pd.DataFrame([kept["of_text"](text or "") for text in texts], columns=names)

    return apply.asNondeterministic()
