"""Streaming odds history and streaming current prices.

The history stream reads landed polls as they arrive and, per micro-batch,
appends only unseen keys to the four history tables (and unparseable
payloads to the quarantine).  Its state *is* the stored history: a watermark
would forget old keys and let them in again.  Inside a micro-batch a key's
first row is that of the first poll to land; a late poll can add keys but never
moves a stored time.  The backlog is one micro-batch, however its files are cut
and ordered, and hands over to the running stream through the checkpoint.  A
micro-batch replayed after a failure adds nothing twice, because every append is
an anti-join against what is stored.

The current-price stream reads the stored outcome history as a file stream
and keeps, per outcome, the newest row in Spark's state store, from where
:func:`current_prices` reads it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from slateworks.plans.odds import LEAGUE, load_odds_history
from slateworks.sources.catalog import hadoop_fs, path_exists
from slateworks.sources.schemas import HISTORY_SCHEMAS, ODDS_POLLS_TABLE

STREAM_IDENTITY = [
    "path_link", "event_id", "competitor_id", "displayGroup_id", "market_key", "period_description",
    "outcome_id", "outcome_description", "outcome_type", "team_total_flag",
]
STREAM_PRICE_COLUMNS = ["price_id", "price_handicap", "price_american", "price_decimal", "timestamp"]


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: folders as they are, a single
    file as a one-file glob pattern."""
    fs, hpath = hadoop_fs(spark, path)
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_landed_stream(
    spark: SparkSession, path: str, schema: str = ODDS_POLLS_TABLE, max_files_per_trigger: int | None = 64
) -> DataFrame:
    """Landed Parquet documents as a stream, oldest files first, so many files at a time (None: all)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_source_path(spark, path))


def history_batch_writer(root: str, league: str | None = LEAGUE):
    """The ``foreachBatch`` function of the history stream."""

    def write(batch: DataFrame, batch_id: int) -> None:
        load_odds_history(batch.sparkSession, batch, root, league, landed_order=True)

    return write


def stream_history(
    polls: DataFrame,
    root: str,
    checkpoint: str,
    league: str | None = LEAGUE,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the history stream over ``polls`` (a streaming DataFrame of landed polls).

    Tables go to ``<root>/<table>``; progress to ``checkpoint``.  With
    ``available_now`` the query processes what has landed and stops.
    """
    writer = polls.writeStream.foreachBatch(history_batch_writer(root, league)).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def follow_history(
    spark: SparkSession,
    path: str,
    root: str,
    checkpoint: str,
    league: str | None = LEAGUE,
    files_per_trigger: int = 64,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Load the backlog of landed polls at ``path``, then follow what lands there.

    A new stream first takes everything that has landed as one batch, in which
    keys get the time of the first poll to land.  Files may hold polls in any
    order, so smaller batches would store other times.  The stream goes on from
    the same checkpoint with ``files_per_trigger`` files at a time.
    """
    if not path_exists(spark, f"{checkpoint}/commits"):
        backlog = read_landed_stream(spark, path, max_files_per_trigger=None)
        stream_history(backlog, root, checkpoint, league).awaitTermination()
    polls = read_landed_stream(spark, path, max_files_per_trigger=files_per_trigger)
    return stream_history(polls, root, checkpoint, league, available_now, processing_time)


def _latest_key() -> Column:
    def nulls_last(c: str) -> list[Column]:
        return [F.col(c).isNotNull().alias(f"_{c}_present"), F.col(c)]

    return F.struct(
        F.col("timestamp"),
        *nulls_last("price_id"),
        *nulls_last("price_decimal"),
        *nulls_last("price_handicap"),
        F.col("price_american"),
    )


def latest_state(outcomes: DataFrame) -> DataFrame:
    """Newest outcome row per identity as an aggregation (batch or streaming).

    The maximum of ``(timestamp, price_id, price_decimal, price_handicap)``
    with NULLs last: a late row never replaces a newer one.
    """
    agg = outcomes.groupBy(*STREAM_IDENTITY).agg(F.max(_latest_key()).alias("_latest"))
    return agg.select(*STREAM_IDENTITY, *[F.col(f"_latest.{c}").alias(c) for c in STREAM_PRICE_COLUMNS])


def stream_latest(spark: SparkSession, history_outcomes_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the current-price stream over the stored outcome history.

    Its only result is the state under ``checkpoint``, one row per outcome, so
    nothing grows with the number of triggers.
    """
    history = spark.readStream.schema(HISTORY_SCHEMAS["outcomes"]).parquet(history_outcomes_path)
    writer = latest_state(history).writeStream.outputMode("update").format("noop").option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_prices(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The price of each outcome after the last finished trigger of :func:`stream_latest`, read from its state."""
    if not path_exists(spark, f"{checkpoint}/commits"):
        return latest_state(spark.createDataFrame([], HISTORY_SCHEMAS["outcomes"]))
    state = spark.read.format("statestore").load(checkpoint)
    return state.select("key.*", *[F.col(f"value.max.{name}").alias(name) for name in STREAM_PRICE_COLUMNS])
