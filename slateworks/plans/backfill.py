"""The daily boards of every past game day, as they stood that day.

A day's boards use only what had been fetched by a set time of that day.  All
days are built in one pass: each fetched row counts for the span of days in
which it was the newest of its kind, and days meet their rows by an equi-join.
From there on the plans of the single-day boards apply, with the day as part of
every key.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slateworks.functions.time import business_date, business_time
from slateworks.plans import boards, fantasy, odds, rosters, schedule
from slateworks.runtime import stored
from slateworks.sources.sinks import overwrite_table

#: Time of day, in the business zone, at which the boards are made.
RUN_TIME = timedelta(hours=12)
ROSTER_SOURCES = ("roster_docs", "roster_pages", "depth_pages", "slate_docs", "salary_docs")


def first_day(fetched_at: Column | str, run_time: timedelta) -> Column:
    """First day whose boards know a row fetched at that time."""
    fetched_at = F.col(fetched_at) if isinstance(fetched_at, str) else fetched_at
    return business_date(fetched_at - F.lit(run_time) + F.lit(timedelta(days=1, microseconds=-1)))


def newest_on_days(versions: DataFrame, keys: Sequence[str], order: Sequence[str], last: date) -> DataFrame:
    """``versions`` with a row per ``game_date`` on which each is the newest of its ``keys``, up to the day ``last``.

    ``versions`` has the ``first_day`` on which each row is known; ``order``
    ranks rows of the same keys, and must rise with it.
    """
    after = F.lead("first_day").over(Window.partitionBy(*keys).orderBy("first_day", *order))
    spans = versions.withColumn("_until", F.coalesce(F.date_sub(after, 1), F.lit(last)))
    spans = spans.where(F.col("_until") >= F.col("first_day"))
    return spans.withColumn("game_date", F.explode(F.sequence("first_day", "_until"))).drop("first_day", "_until")


def slate_days(docs: DataFrame, run_time: timedelta, dates: Sequence | None = None) -> tuple[DataFrame, DataFrame]:
    """Games and team rows of every day, from the schedule known that day.

    A moved game belongs to each date for which the schedule known on it lists
    the game, so ``gameId`` becomes ``struct<gameId, game_date>``.
    """
    parsed = stored(schedule.parsed_schedules(docs), "schedules")
    rows = schedule.game_rows(parsed)
    last = rows.agg(F.max("game_date")).first()[0] or date(1970, 1, 1)
    fetches = parsed.select("payload_id", "fetched_at", first_day("fetched_at", run_time).alias("first_day"))
    known = newest_on_days(fetches, [], ["fetched_at", "payload_id"], last).select("payload_id", "game_date")
    if dates is not None:
        known = known.where(F.col("game_date").isin(list(dates)))
    key = F.struct("gameId", "game_date").alias("gameId")
    games = stored(rows.join(known, ["payload_id", "game_date"]), "slate-days")
    listed = games.select("payload_id", "gameId", "game_date").distinct()
    sides = rows.drop("game_date").join(listed, ["payload_id", "gameId"])
    return (
        games.select("*", key.alias("_id")).drop("gameId").withColumnRenamed("_id", "gameId").select(*schedule.GAME_COLUMNS),
        schedule.matchups_of(sides.select(key, "homeTeam", "awayTeam")),
    )


def known_history(history: dict[str, DataFrame], run_time: timedelta) -> dict[str, DataFrame]:
    """The odds history as known on the day of each event: ``event_id`` becomes ``struct<event_id, game_date>``.

    An event only links to games of its own date, so its history is needed at
    one moment, not once per day.  Rows first seen later are left out; as a key
    keeps its first row, that equals a history loaded up to that moment.
    """
    events = history["events"]
    day = business_date("event_startTime")
    known = first_day("timestamp", run_time)
    days = events.where(known <= day).select("event_id", day.alias("_day")).distinct()
    return {
        name: table.join(days, "event_id").where(known <= F.col("_day"))
        .withColumn("event_id", F.struct("event_id", F.col("_day").alias("game_date"))).drop("_day")
        for name, table in history.items()
        if name != "competitors"
    }


def game_boards(slate: tuple[DataFrame, DataFrame], polls: DataFrame, xref: DataFrame, run_time: timedelta = RUN_TIME) -> DataFrame:
    """The game board of every day of :func:`slate_days`: the board's columns after the time ``as_of`` at which it was made."""
    games, matchups = slate
    history = known_history(odds.parsed_history_tables(polls), run_time)
    board = boards.build_game_board(games, matchups, xref, history["events"], history["event_competitors"], history["outcomes"])
    board = board.withColumns({"gameId": F.col("gameId.gameId"), "event_id": F.col("event_id.event_id")})
    return board.select(business_time("game_date", run_time).alias("as_of"), *boards.BOARD_COLUMNS)


def roster_days(docs: DataFrame, pages: DataFrame, matchups: DataFrame, run_time: timedelta, last: date) -> DataFrame:
    """The current rosters of every day, one row per player and ``game_date``.

    A fetch counts until the team's next one; while the newest one has no
    players, so does each page fetched since, until the next page.
    """
    fetches = rosters.roster_fetch_status(docs).select(
        "unit", "fetched_at", F.lit(0).alias("kind"), F.col("payload_id").alias("id"), F.col("reason").isNotNull().alias("failed")
    )
    found = pages.select("unit", "fetched_at", F.lit(1).alias("kind"), F.col("page_id").alias("id"), F.lit(None).cast("boolean").alias("failed"))
    in_order = Window.partitionBy("unit").orderBy("fetched_at", "kind", "id")
    versions = fetches.unionByName(found).withColumn("_failed", F.last("failed", ignorenulls=True).over(in_order))
    versions = versions.where((F.col("kind") == 0) | F.col("_failed")).withColumn("first_day", first_day("fetched_at", run_time))
    days = newest_on_days(versions, ["unit"], ["fetched_at", "kind", "id"], last).select("kind", "id", "game_date")

    columns = [*rosters.ROSTER_COLUMNS, "game_date"]
    listed = rosters.roster_json(docs).join(days.where("kind = 0").withColumnRenamed("id", "payload_id"), "payload_id")
    teams = rosters.team_info(matchups, by=["game_date"])
    scraped = rosters.html_players(pages).join(days.where("kind = 1").withColumnRenamed("id", "page_id"), "page_id")
    return listed.select(*columns).unionByName(scraped.join(teams, ["teamTricode", "game_date"], "left").select(*columns))


def salary_days(salary_docs: DataFrame, slates: DataFrame, run_time: timedelta, last: date) -> DataFrame:
    """The players of the newest main-slate salary list of every day.

    A list is known once it and a lobby fetch that makes it a main slate have
    been fetched.  Only one row per day goes through the window over all lists.
    """
    chosen = fantasy.main_slate(slates).groupBy("draftGroupId").agg(F.min("fetched_at").alias("_chosen_at"))
    lists = fantasy.main_slate_lists(salary_docs, slates)
    rows = stored(fantasy.snapshot_rows(lists, keep=["fetched_at"]).join(chosen, "draftGroupId"), "salary-lists")
    rows = rows.withColumn("_known", first_day(F.greatest("fetched_at", "_chosen_at"), run_time))
    newest = rows.groupBy(F.col("_known").alias("first_day")).agg(F.max("snapshot_id").alias("snapshot_id"))
    newest = newest.withColumn("snapshot_id", F.max("snapshot_id").over(Window.orderBy("first_day")))
    days = newest_on_days(newest, [], [], last)
    return rows.join(days, "snapshot_id").where(F.col("_known") <= F.col("game_date")).select(*fantasy.CANDIDATE_COLUMNS, "game_date").distinct()


def roster_boards(
    slate: tuple[DataFrame, DataFrame], sources: dict[str, DataFrame], xref: DataFrame, run_time: timedelta = RUN_TIME
) -> DataFrame:
    """The roster board of every day of :func:`slate_days`; ``sources`` has the landed :data:`ROSTER_SOURCES`."""
    games, matchups = slate
    last = games.agg(F.max("game_date")).first()[0] or date(1970, 1, 1)
    day = ["game_date"]
    playing = games.select(*day).distinct()
    players = roster_days(sources["roster_docs"], sources["roster_pages"], matchups.withColumn("game_date", F.col("gameId.game_date")), run_time, last)
    players = stored(players.join(playing, day, "left_semi"), "roster-days")
    salaries = salary_days(sources["salary_docs"], sources["slate_docs"], run_time, last)

    pages = sources["depth_pages"]
    newest = pages.select("page_id", "fetched_at", first_day("fetched_at", run_time).alias("first_day"))
    newest = newest_on_days(newest, [], ["fetched_at", "page_id"], last).select("page_id", "game_date")
    slots = rosters.depth_slots(pages).join(newest, "page_id")
    depth = rosters.match_depth_slots(slots, players, by=day)

    matched = fantasy.match_players(players, xref, salaries, by=day)
    board = fantasy.roster_board(boards.slate_games(games), matched, depth, by=day)
    return board.withColumn("gameId", F.col("gameId.gameId"))


def store_boards(
    tables: dict[str, DataFrame], root: str, run_time: timedelta = RUN_TIME, dates: Sequence | None = None
) -> dict[str, str]:
    """Backfill job: store the game board and the roster board of every day under ``root``.

    ``tables`` has the landed tables by name.  Both are partitioned by
    ``game_date``.  Returns their paths by name.
    """
    paths = {name: f"{root}/{name}" for name in ("game_boards", "roster_boards")}
    slate = slate_days(tables["schedule_docs"], run_time, dates)
    made = {
        "game_boards": game_boards(slate, tables["odds_polls"], tables["team_xref"], run_time),
        "roster_boards": roster_boards(slate, tables, tables["team_xref"], run_time),
    }
    for name, path in paths.items():
        overwrite_table(made[name].hint("rebalance", "game_date"), path, partition_by=["game_date"])
    return paths
