"""Scaling and ranking within groups."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def minmax_scale(df: DataFrame, by: Sequence[str], cols: Sequence[str], suffix: str = "_scaled") -> DataFrame:
    """Add ``(x - min) / (max - min)`` within each ``by`` group for every column.

    The minima and maxima come from one grouped aggregate (partial
    aggregation on the map side) joined back on the group, NULL matching
    NULL.  A constant group gives NULL, not NaN.
    """
    stats = df.groupBy(*by).agg(
        *[F.min(c).alias(f"_min_{c}") for c in cols], *[F.max(c).alias(f"_max_{c}") for c in cols]
    )
    stats = stats.select(*[F.col(b).alias(f"_by_{b}") for b in by], *[c for c in stats.columns if c not in by])
    cond = reduce(lambda a, b: a & b, [df[b].eqNullSafe(stats[f"_by_{b}"]) for b in by])
    joined = df.join(stats, cond, "left")
    for c in cols:
        scaled = F.try_divide(F.col(c) - F.col(f"_min_{c}"), F.col(f"_max_{c}") - F.col(f"_min_{c}"))
        joined = joined.withColumn(f"{c}{suffix}", scaled.cast("double"))
    return joined.drop(*[f"_by_{b}" for b in by], *[f"_min_{c}" for c in cols], *[f"_max_{c}" for c in cols])


def rank_within(df: DataFrame, by: Sequence[str], order: Sequence[Column], name: str = "rank") -> DataFrame:
    """1-based position within each group; ties get different numbers."""
    return df.withColumn(name, F.row_number().over(Window.partitionBy(*by).orderBy(*order)))


def top_k_per_group(
    df: DataFrame, by: Sequence[str], order: Sequence[Column], k: int, name: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of each group under ``order``, numbered 1..k."""
    return rank_within(df, by, order, name).where(F.col(name) <= k)
