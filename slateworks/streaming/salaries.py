"""Streaming salary snapshots.

Salary lists are read as a stream and the lobby fetches as a static table.
Each micro-batch keeps the lists of main-slate draft groups, stamps them
with their snapshot id and overwrites exactly the snapshot partitions it
holds, so reprocessing a list after a restart rewrites only its snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from slateworks.plans.fantasy import main_slate, snapshot_rows
from slateworks.sources.sinks import write_snapshot


def snapshot_batch_writer(slates: DataFrame, path: str):
    """The ``foreachBatch`` function of the salary snapshot stream."""

    def write(batch: DataFrame, batch_id: int) -> None:
        chosen = main_slate(slates).select(F.col("draftGroupId").alias("unit")).distinct()
        lists = batch.join(chosen, "unit", "left_semi")
        write_snapshot(snapshot_rows(lists), path, partition_by=("snapshot_id", "draftGroupId"))

    return write


def stream_salary_snapshots(
    salary_docs: DataFrame, slates: DataFrame, path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start the salary snapshot stream; ``salary_docs`` is a streaming DataFrame."""
    writer = salary_docs.writeStream.foreachBatch(snapshot_batch_writer(slates, path)).option(
        "checkpointLocation", checkpoint
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
