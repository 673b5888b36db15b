"""Entity resolution by blocked equi-joins.

Instead of scanning every candidate for every left row, each match tier
groups the candidates by ``(block, key)`` with a count and joins the left
rows to that grouped table.  The grouped side holds one row per key, so the
left row count never changes and no pair of rows is ever enumerated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FULL = "full"
SHORT = "short"
AMBIGUOUS = "ambiguous"
NONE = "none"


def match_cascade(
    left: DataFrame,
    right: DataFrame,
    block_left: str,
    block_right: str,
    tiers: Sequence[tuple[str, Column, Column]],
    fields: Sequence[str],
    prefix: str = "dk_",
    status: str = "match_status",
) -> DataFrame:
    """Attach to each left row the candidate that is the *unique* match of the
    first tier that has one.

    ``tiers`` is a list of ``(name, left_key, right_key)``; keys are Column
    expressions over each side.  A tier with several matches passes the row
    on to the next tier.  ``status`` is the winning tier's name,
    ``ambiguous`` when some tier had several matches and no later tier a
    unique one, and ``none`` otherwise.  Candidate ``fields`` are added with
    ``prefix`` and are NULL unless a tier matched.
    """
    out = left
    uniques, matches, several = [], [], []
    for i, (name, lkey, rkey) in enumerate(tiers):
        cand = (
            right.select(F.col(block_right).alias(f"_b{i}"), rkey.alias(f"_k{i}"), F.struct(*fields).alias("_m"))
            .where(F.col(f"_b{i}").isNotNull() & F.col(f"_k{i}").isNotNull())
            .groupBy(f"_b{i}", f"_k{i}")
            .agg(F.count(F.lit(1)).alias(f"_n{i}"), F.min("_m").alias(f"_m{i}"))
        )
        out = out.withColumn(f"_lk{i}", lkey)
        out = out.join(cand, (out[block_left] == cand[f"_b{i}"]) & (out[f"_lk{i}"] == cand[f"_k{i}"]), "left")
        out = out.drop(f"_b{i}", f"_k{i}", f"_lk{i}")
        uniques.append((name, F.col(f"_n{i}") == 1))
        matches.append(F.col(f"_m{i}"))
        several.append(F.coalesce(F.col(f"_n{i}") > 1, F.lit(False)))

    state = None
    chosen = None
    for (name, unique), m in zip(uniques, matches):
        state = F.when(unique, F.lit(name)) if state is None else state.when(unique, F.lit(name))
        chosen = F.when(unique, m) if chosen is None else chosen.when(unique, m)
    any_several = several[0]
    for s in several[1:]:
        any_several = any_several | s
    state = state.when(any_several, F.lit(AMBIGUOUS)).otherwise(F.lit(NONE))
    out = out.withColumn("_match", chosen).withColumn(status, state)
    out = out.select(
        *[c for c in out.columns if not c.startswith(("_n", "_m")) and c != status],
        *[F.col("_match")[f].alias(f"{prefix}{f}") for f in fields],
        status,
    )
    return out
