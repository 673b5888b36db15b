"""Writers for the stored tables.

- :func:`overwrite_table` replaces a current-state table (games, rosters).
- :func:`write_snapshot` keeps one full copy per snapshot and replaces only
  the snapshots being written (dynamic partition overwrite).
- :func:`append_new` is the insert-only history writer: it appends the rows
  whose key history has not seen, comparing NULL equal to NULL, so a rerun or
  a replayed poll adds nothing.
- :func:`export_report` writes several tables as one report, a folder per
  sheet, as CSV with a header line.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slateworks.operators.history import at_first_time
from slateworks.sources.catalog import path_exists


def overwrite_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Replace the table at ``path`` with ``df``."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_snapshot(df: DataFrame, path: str, partition_by: Sequence[str] = ("snapshot_id",)) -> None:
    """Write ``df`` as snapshot partitions, replacing only the partitions it holds."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def null_safe_anti_join(batch: DataFrame, history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``batch`` whose key has no match in ``history``; NULL equals NULL."""
    hist = history.select([F.col(k).alias(f"_h_{k}") for k in keys])
    cond = reduce(lambda a, b: a & b, [batch[k].eqNullSafe(hist[f"_h_{k}"]) for k in keys])
    return batch.join(hist, cond, "left_anti")


#: Partition column of a history that is split by key.
KEY_PART = "key_part"


def key_part(key: str, parts: int) -> Column:
    """Which of ``parts`` parts of a history a row belongs to, by a hash of its ``key`` column (NULL has a part too)."""
    return F.pmod(F.xxhash64(key), F.lit(parts)).cast("int").alias(KEY_PART)


def unseen_rows(
    spark: SparkSession, batch: DataFrame, path: str, keys: Sequence[str], narrow_by: str | None = None, parts: int = 0
) -> DataFrame:
    """Rows of ``batch`` with keys not yet stored at ``path``; missing history counts as empty.

    ``narrow_by`` names a key column with many values (such as an event id).
    The stored keys are then first semi-joined with the batch's distinct values
    of it (NULL matching NULL), so the anti-join shuffles only the history of
    what the batch touches, not the whole table.  The distinct values are a
    small table that adaptive execution broadcasts when it measures it small.
    If the table is split into ``parts`` by that column, only the parts that the
    batch touches are read; their numbers are all that reaches the driver.  The
    table may have been written with a multiple of ``parts``.
    """
    if not path_exists(spark, path):
        return batch
    if narrow_by and parts:
        part = key_part(narrow_by, parts)
        touched = [row[0] for row in batch.select(part).distinct().collect()]
        stored = spark.read.schema(batch.select(*keys, part).schema).parquet(path)
        history = stored.where(F.pmod(KEY_PART, F.lit(parts)).isin(touched))
    else:
        history = spark.read.schema(batch.select(*keys).schema).parquet(path)
    history = history.select(*keys)
    if narrow_by is not None:
        touched = batch.select(F.col(narrow_by).alias("_narrow")).distinct()
        history = history.join(touched, history[narrow_by].eqNullSafe(touched["_narrow"]), "left_semi")
    return null_safe_anti_join(batch, history, keys)


def laid_out(
    rows: DataFrame,
    keys: Sequence[str],
    partition_by: Sequence[str] = (),
    narrow_by: str | None = None,
    parts: int = 0,
    first_by: str | None = None,
) -> tuple[DataFrame, list[str]]:
    """``rows`` dealt over tasks as :func:`append_new` writes them, and the partition columns of the table."""
    partition_by = list(partition_by)
    if narrow_by and parts:
        partition_by.append(KEY_PART)
        tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        rows = rows.withColumn(KEY_PART, key_part(narrow_by, parts)).repartition(tasks, *partition_by)
    if first_by:
        rows = at_first_time(rows, [*partition_by, *keys], first_by)
    if partition_by and not (narrow_by and parts):
        rows = rows.hint("rebalance", *partition_by)
    return rows, partition_by


def append_new(
    spark: SparkSession,
    batch: DataFrame,
    path: str,
    keys: Sequence[str],
    partition_by: Sequence[str] = (),
    narrow_by: str | None = None,
    parts: int = 0,
    first_by: str | None = None,
) -> None:
    """Append the rows of ``batch`` whose key is not in the history at ``path``.

    Only history's key columns are read (see :func:`unseen_rows` for
    ``narrow_by``).  With ``parts`` the table is also partitioned by a hash of
    that column, so that later appends read only what they touch.  Such a table
    has many small partitions, and opening their files takes longer than filling
    them: they are dealt over all shuffle partitions, however few bytes they
    hold, and each is written whole by one task.  Without ``parts`` the new rows
    are rebalanced by ``partition_by``, so a table partition gets few files, and
    a hot one is still split over several tasks.

    With ``first_by`` only the rows with the earliest value of that column are
    stored for a key.  Rows of a key must then agree in ``partition_by``: they
    meet in the task that writes their partition, without a shuffle of their own.
    Assumes one writer per table.
    """
    delta = unseen_rows(spark, batch, path, keys, narrow_by, parts)
    delta, partition_by = laid_out(delta, keys, partition_by, narrow_by, parts, first_by)
    writer = delta.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def export_report(tables: Mapping[str, DataFrame], root: str, report_id: str) -> str:
    """Write each table as CSV with a header under ``<root>/<report_id>/<sheet>``.

    Returns the report folder.
    """
    folder = f"{root.rstrip('/')}/{report_id}"
    for sheet, df in tables.items():
        df.write.mode("overwrite").option("header", True).csv(f"{folder}/{sheet}")
    return folder
