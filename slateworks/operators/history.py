"""History operators: first-seen rows, latest rows and price changes.

The insert-only history of the odds feed keeps, for each key, the row(s) of
the first poll that showed it.  Over a batch of many polls that is
:func:`first_seen`: a map-side-combined aggregate that collapses the many
repeats of an unchanged row, then one window on the key over the much
smaller set of distinct versions.  Both steps group NULL with NULL, which is
the NULL-safe key comparison the history needs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_seen(rows: DataFrame, keys: Sequence[str], ts: str = "fetched_at", out: str = "timestamp") -> DataFrame:
    """For each key, the distinct rows at the key's earliest ``ts``, stamped with it as ``out``.

    Every column other than ``ts`` is part of a row's identity; several
    distinct rows sharing the earliest time are all kept.
    """
    cols = [c for c in rows.columns if c != ts]
    versions = rows.groupBy(*cols).agg(F.min(ts).alias(out))
    if set(keys) == set(cols):
        return versions
    first = F.min(out).over(Window.partitionBy(*keys))
    return versions.withColumn("_key_first", first).where(F.col(out) == F.col("_key_first")).drop("_key_first")


def at_first_time(versions: DataFrame, keys: Sequence[str], ts: str) -> DataFrame:
    """The rows of ``versions`` at the earliest ``ts`` of their key; a key without any time has none."""
    first = F.min(ts).over(Window.partitionBy(*keys))
    return versions.withColumn("_key_first", first).where(F.col(ts) == F.col("_key_first")).drop("_key_first")


def first_landed(
    rows: DataFrame,
    keys: Sequence[str],
    landed: str = "landed_at",
    ts: str = "fetched_at",
    out: str = "timestamp",
) -> DataFrame:
    """Like :func:`first_seen`, but the first row is the first to *land*.

    The rows of the earliest ``(landed, ts)`` per key are kept and stamped
    with that poll's ``ts``.  Used by the streaming history: a late poll may
    add keys, but it never moves a stored time.
    """
    cols = [c for c in rows.columns if c not in (ts, landed)]
    versions = rows.groupBy(*cols).agg(F.min(F.struct(F.col(landed), F.col(ts))).alias("_first"))
    if set(keys) != set(cols):
        key_first = F.min("_first").over(Window.partitionBy(*keys))
        versions = versions.withColumn("_key_first", key_first).where(F.col("_first") == F.col("_key_first"))
    return versions.select(*cols, F.col("_first")[ts].alias(out))


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first whole row of each key group under ``order``.

    ``row_number() = 1`` lets Spark insert a partial group limit before the
    shuffle, so only candidate rows cross the network.
    """
    rn = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_rn", rn).where(F.col("_rn") == 1).drop("_rn")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], ts: str = "timestamp", tie_breakers: Sequence[str] = ()
) -> DataFrame:
    """The newest row per key; ties go to the greatest ``tie_breakers`` (NULLs last)."""
    order = [F.col(ts).desc_nulls_last()] + [F.col(c).desc_nulls_last() for c in tie_breakers]
    return first_per_key(df, keys, order)


def changes_between_polls(
    rows: DataFrame,
    identity: Sequence[str],
    compare: Sequence[str],
    ts: str = "fetched_at",
    out: str = "timestamp",
    bucket: str = "hour",
) -> DataFrame:
    """Rows of each identity at its first poll and at every poll whose set of
    ``compare`` values differs from the previous poll's set (NULL equals NULL).

    A move back to an earlier value counts as a change.  Rows are first
    reduced to one row per identity and poll (a small array of the poll's
    distinct rows).  The ordered window is keyed by identity *and* time
    ``bucket`` (a ``date_trunc`` unit), so one identity polled for months is
    spread over many tasks instead of one.  The first poll of a bucket is
    compared with the last set of the identity's previous non-empty bucket:
    the last rows of the buckets come from the same windowed rows (so the
    shuffle is shared), and a window over those few rows per identity carries
    each one forward.
    """
    other = [c for c in rows.columns if c not in identity and c != ts]
    key = F.struct(*identity).alias("_id")
    per_poll = rows.groupBy(key, F.col(ts)).agg(F.array_sort(F.collect_set(F.struct(*other))).alias("_rows"))
    compare_set = F.array_sort(
        F.array_distinct(F.transform("_rows", lambda r: F.struct(*[r[c].alias(c) for c in compare])))
    )
    per_poll = per_poll.select("_id", ts, "_rows", compare_set.alias("_set"), F.date_trunc(bucket, ts).alias("_bucket"))
    in_bucket = Window.partitionBy("_id", "_bucket").orderBy(ts)
    per_poll = per_poll.select(
        "*", F.lag("_set").over(in_bucket).alias("_prev"), F.lead(ts).over(in_bucket).isNull().alias("_last")
    )
    carried = per_poll.where("_last").select(
        "_id", "_bucket", F.lag("_set").over(Window.partitionBy("_id").orderBy("_bucket")).alias("_carried")
    )
    per_poll = per_poll.join(carried, ["_id", "_bucket"], "left")
    prev = F.coalesce(F.col("_prev"), F.col("_carried"))
    kept = per_poll.where(prev.isNull() | ~F.col("_set").eqNullSafe(prev))
    return kept.select(
        *[F.col("_id")[c].alias(c) for c in identity], F.col(ts).alias(out), F.inline("_rows")
    ).select(*identity, *other, out)
