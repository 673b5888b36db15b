"""Freshness report, the exported report and the daily boards run.

The daily run reproduces a data team's morning job on a cluster: it refreshes
the stored schedule and rosters if newer fetches have landed, adds the polls and
salary lists not loaded yet, builds the game board and the roster board for a date
from the stored tables, and exports both as one timestamped report.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slateworks.functions.time import CLOCK_12H, age_days, business_date, utc_format
from slateworks.operators.relational import union_all
from slateworks.plans import boards, fantasy, odds
from slateworks.plans.league import LEAGUE_SOURCES, refresh_league_tables
from slateworks.sources.landing import Archive
from slateworks.sources.sinks import export_report

# Sources of the freshness report and the text column that holds a fetch.
FRESHNESS_SOURCES = {
    "odds_polls": "body",
    "schedule_docs": "body",
    "roster_docs": "body",
    "slate_docs": "body",
    "salary_docs": "body",
    "projection_docs": "body",
    "depth_pages": "html",
}
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
GAME_SHEET = "gameInfo"
ROSTER_SHEET = "rosterInfo"


def _utc(as_of: datetime) -> datetime:
    return as_of.replace(tzinfo=timezone.utc) if as_of.tzinfo is None else as_of.astimezone(timezone.utc)


def _as_of_column(as_of) -> Column:
    """A time as a Column; a datetime without a zone is in UTC, whatever the zone of the driver."""
    if isinstance(as_of, datetime):
        return F.timestamp_micros(F.lit((_utc(as_of) - EPOCH) // timedelta(microseconds=1)))
    return as_of if isinstance(as_of, Column) else F.lit(as_of).cast("timestamp")


# A source's newest fetch with content is first looked for within this span
# (one day, in microseconds) before its newest fetch of any kind.
RECENT_SPAN_MICROS = 86_400_000_000


def _newest_micros(parts: dict[str, DataFrame]) -> dict[str, int | None]:
    """Per named table, the greatest ``fetched_at`` in epoch microseconds, in one job."""
    aggs = [
        df.agg(F.max(F.unix_micros("fetched_at")).alias("micros")).select(F.lit(name).alias("source"), "micros")
        for name, df in parts.items()
    ]
    return {r["source"]: r["micros"] for r in union_all(aggs).collect()}


def last_fetches(archive: Archive, as_of=None) -> DataFrame:
    """Per source, the greatest ``fetched_at`` with content, not after ``as_of``.

    Content lives in the document column, which holds nearly all of an
    archive's bytes, so it is read as little as possible: the newest fetch of
    any kind comes from ``fetched_at`` alone; content is then looked for only
    in the day before it (the ``fetched_at`` filter is pushed to the Parquet
    scan); the whole column is read only for a source with no content in that
    day.  Each step is one small job whose few values come back to the driver.
    """
    tables = {}
    for name in FRESHNESS_SOURCES:
        t = archive.table(name)
        tables[name] = t if as_of is None else t.where(F.col("fetched_at") <= _as_of_column(as_of))
    newest = _newest_micros(tables)
    recent = {
        name: t.where(F.col(FRESHNESS_SOURCES[name]).isNotNull())
        .where(F.col("fetched_at") >= F.timestamp_micros(F.lit(newest[name] - RECENT_SPAN_MICROS)))
        for name, t in tables.items()
        if newest[name] is not None
    }
    last = _newest_micros(recent) if recent else {}
    missing = {name: t.where(F.col(FRESHNESS_SOURCES[name]).isNotNull()) for name, t in tables.items()
               if newest[name] is not None and last.get(name) is None}
    if missing:
        last.update(_newest_micros(missing))
    rows = [(name, last.get(name)) for name in FRESHNESS_SOURCES]
    return archive.spark.createDataFrame(rows, "source string, micros long").select(
        "source", F.timestamp_micros("micros").alias("last_fetched_at")
    )


def source_freshness(archive: Archive, as_of=None, ttl_days: float = 1.0, force: bool = False) -> DataFrame:
    """Last successful fetch per source and whether it is stale at ``as_of``.

    ``as_of`` defaults to the archive's newest fetch (read once on the
    driver).  A source is stale when forced, older than ``ttl_days`` or never
    fetched.
    """
    clock = _as_of_column(resolve_as_of(archive, as_of))
    last = last_fetches(archive, clock)
    age = age_days("last_fetched_at", clock)
    return last.select(
        "source",
        "last_fetched_at",
        age.alias("age_days"),
        (F.lit(force) | F.col("last_fetched_at").isNull() | (age > F.lit(ttl_days))).alias("stale"),
        utc_format("last_fetched_at", CLOCK_12H).alias("fetch_time"),
    )


def report_id_of(as_of: datetime) -> str:
    """Report folder name: ``as_of`` in UTC as ``yyyyMMddHHmmss``."""
    return _utc(as_of).strftime("%Y%m%d%H%M%S")


def resolve_as_of(archive: Archive, as_of: datetime | None) -> datetime:
    """``as_of``, or the archive's newest fetch time (one scalar read on the driver)."""
    if as_of is not None:
        return as_of
    micros = last_fetches(archive).agg(F.max(F.unix_micros("last_fetched_at"))).first()[0]
    return datetime.now(timezone.utc) if micros is None else EPOCH + timedelta(microseconds=micros)


def write_report(
    spark: SparkSession, game_board: DataFrame, roster_board: DataFrame, root: str, as_of: datetime
) -> DataFrame:
    """Write both boards as one report (a CSV folder per sheet, with headers).

    Returns ``report_id, sheet, row_count``, counted from the written files.
    """
    report_id = report_id_of(as_of)
    folder = export_report({GAME_SHEET: game_board, ROSTER_SHEET: roster_board}, root, report_id)
    counts = [
        spark.read.option("header", True).csv(f"{folder}/{sheet}").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(report_id).alias("report_id"), F.lit(sheet).alias("sheet"), "row_count"
        )
        for sheet in (GAME_SHEET, ROSTER_SHEET)
    ]
    return union_all(counts)


def day_before_or_at(games: DataFrame, as_of: datetime) -> Column:
    """Predicate for the latest game date on or before the business date of ``as_of``."""
    day = business_date(_as_of_column(as_of))
    latest = games.where(F.col("game_date") <= day).select(F.max("game_date")).scalar()
    return F.col("game_date") == latest


def daily_boards_run(
    spark: SparkSession,
    archive: Archive,
    store: str,
    report_root: str,
    as_of: datetime | None = None,
    dates=None,
    force: bool = False,
) -> DataFrame:
    """Refresh outdated stored tables, build both boards for a date and export them.

    A stored table is outdated when a newer fetch of one of its sources has
    landed since it was written, however recent that was.  Nothing fetched after
    ``as_of`` is used for the refresh.

    ``store`` holds the stored tables; ``dates`` defaults to the latest game
    date on or before the business date of ``as_of`` (default: the archive's
    newest fetch).  Returns the report summary.
    """
    as_of = resolve_as_of(archive, as_of)

    def landed(name: str) -> DataFrame:
        return archive.table(name).where(F.col("fetched_at") <= _as_of_column(as_of))

    refresh_league_tables(spark, {name: landed(name) for name in LEAGUE_SOURCES}, store, force)
    games = spark.read.parquet(f"{store}/games")
    matchups = spark.read.parquet(f"{store}/matchups")
    odds.load_new_polls(spark, landed("odds_polls"), f"{store}/odds")
    snapshots = f"{store}/salary_snapshots"
    fantasy.store_new_salary_snapshots(spark, landed("salary_docs"), landed("slate_docs"), snapshots)

    xref = archive.table("team_xref")
    known = F.col("timestamp") <= _as_of_column(as_of)  # the store may hold what a later run has loaded
    history = {name: odds.read_history(spark, f"{store}/odds", name).where(known) for name in odds.HISTORY_TABLES}
    chosen = day_before_or_at(games, as_of) if dates is None else dates
    game_board = boards.build_game_board(
        games, matchups, xref, history["events"], history["event_competitors"], history["outcomes"], chosen
    )
    stored_rosters = spark.read.parquet(f"{store}/rosters")
    main = fantasy.main_slate(landed("slate_docs")).select("draftGroupId").distinct()
    lists = fantasy.read_snapshots(spark, snapshots).where(F.col("snapshot_id") <= report_id_of(as_of))
    latest = fantasy.latest_salary_snapshot(lists.join(main, "draftGroupId", "left_semi"))
    matched = fantasy.match_players(stored_rosters, xref, latest)
    roster_board = fantasy.roster_board(
        boards.slate_games(games, chosen), matched, spark.read.parquet(f"{store}/depth_chart")
    )
    return write_report(spark, game_board, roster_board, report_root, as_of)


__all__ = [
    "FRESHNESS_SOURCES",
    "daily_boards_run",
    "last_fetches",
    "report_id_of",
    "resolve_as_of",
    "source_freshness",
    "write_report",
]


# DuckDB statement of the freshness report at the archive's newest fetch with
# the default one-day limit; used to check :func:`source_freshness`.
SOURCE_FRESHNESS_SQL = (
    "WITH last AS (\n"
    + "\n  UNION ALL\n".join(
        f"  SELECT '{name}' AS source, max(fetched_at) AS last_fetched_at FROM {name} WHERE {text} IS NOT NULL"
        for name, text in FRESHNESS_SOURCES.items()
    )
    + """
), clock AS (
  SELECT max(last_fetched_at) AS as_of FROM last
)
SELECT source, last_fetched_at,
       (epoch_us(as_of) - epoch_us(last_fetched_at)) / 86400000000.0 AS age_days,
       last_fetched_at IS NULL OR (epoch_us(as_of) - epoch_us(last_fetched_at)) / 86400000000.0 > 1.0 AS stale,
       strftime(last_fetched_at, '%I:%M') AS fetch_time
FROM last, clock
"""
)
