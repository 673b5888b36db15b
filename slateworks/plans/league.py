"""Stored league tables (schedule, rosters, depth chart) and the team crosswalk.

:func:`refresh_league_tables` replaces the stored tables when their sources have
new fetches; :func:`loaded_teams` reports per team what they hold.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slateworks.functions.text import utrim
from slateworks.operators.relational import union_all
from slateworks.plans import rosters, schedule
from slateworks.sources.catalog import path_exists

# Sources of the stored league tables, and the folder that records the fetches each was built from.
LEAGUE_SOURCES = ("schedule_docs", "roster_docs", "roster_pages", "depth_pages")
FETCH_LOG = "fetch_log"

# Sport of the fantasy competitions whose teams the crosswalk maps.
SPORT = "NBA"


def fetches_landed(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per source, its number of fetches and the newest one (epoch microseconds).

    The number also shows a fetch that landed late, behind a newer one of another team.
    """
    return union_all([
        df.agg(F.count(F.lit(1)).alias("fetches"), F.max(F.unix_micros("fetched_at")).alias("newest")).select(
            F.lit(name).alias("source"), "fetches", "newest"
        )
        for name, df in tables.items()
    ])


def refresh_league_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], store: str, force: bool = False
) -> set[str]:
    """Replace the stored tables whose sources have fetches that the last load had not seen.

    ``tables`` has the landed documents of :data:`LEAGUE_SOURCES`.  Rosters and
    depth chart also depend on the schedule's team names, so they follow it.
    Returns the sources with new fetches (all of them if ``force``).
    """
    log = f"{store}/{FETCH_LOG}"
    landed = fetches_landed(tables).collect()  # one row per source
    used = set(spark.read.parquet(log).collect()) if path_exists(spark, log) else set()
    outdated = {row["source"] for row in landed if force or row not in used}
    if "schedule_docs" in outdated:
        schedule.store_schedule(spark, tables["schedule_docs"], store)
    if outdated:
        matchups = spark.read.parquet(f"{store}/matchups")
        rosters.store_rosters(
            spark, tables["roster_docs"], tables["roster_pages"], tables["depth_pages"], matchups, store
        )
        rows = spark.createDataFrame(landed, "source string, fetches long, newest long")
        rows.write.mode("overwrite").parquet(log)
    return outdated


def loaded_teams(spark: SparkSession, schedule_docs: DataFrame, store: str) -> DataFrame:
    """Per scheduled team, its games, roster players by source and players in the depth chart."""
    games, matchups, players, depth = (
        spark.read.parquet(f"{store}/{name}") for name in ("games", "matchups", "rosters", "depth_chart")
    )
    used = schedule_docs.join(games.select("payload_id").distinct(), "payload_id", "left_semi")
    teams = matchups.where(F.col("teamId").isNotNull()).groupBy("teamId").agg(
        F.min("teamTricode").alias("teamTricode"), F.count(F.lit(1)).alias("games")
    )
    charted = depth.select("pid", F.lit(True).alias("_charted")).distinct()
    loaded = players.join(charted, "pid", "left").groupBy("teamId").agg(
        F.count_if(F.col("source") == "json").alias("json_players"),
        F.count_if(F.col("source") == "html").alias("html_players"),
        F.max("fetched_at").alias("roster_fetched_at"),
        F.count_distinct(F.when(F.col("_charted"), F.col("pid"))).alias("depth_players"),
    )
    return (
        teams.withColumn("schedule_fetched_at", used.select(F.max("fetched_at")).scalar())
        .join(loaded, "teamId", "left")
        .na.fill(0, ["json_players", "html_players", "depth_players"])
        .select(
            "teamId", "teamTricode", "games", "schedule_fetched_at", "json_players", "html_players",
            "roster_fetched_at", "depth_players",
        )
    )


def _plain_name(name: Column) -> Column:
    """A team name without regard to case and to surplus white space."""
    return F.lower(utrim(F.regexp_replace(name, r"(?U)\s+", " ")))


def _only_id(team_names: DataFrame, ids: DataFrame, out: str) -> DataFrame:
    """League teams with the one id that shares a name with them and with no other team.

    ``team_names`` has ``league_team_id, name``; ``ids`` has ``id, name``.
    """
    pairs = team_names.join(ids.where(F.col("id").isNotNull()), "name").select("league_team_id", "id").distinct()
    shared = pairs.groupBy("id").agg(F.count(F.lit(1)).alias("_teams"))
    fits = pairs.join(shared, "id").groupBy("league_team_id").agg(
        F.count(F.lit(1)).alias("_ids"), F.max("_teams").alias("_teams"), F.max("id").alias(out)
    )
    return fits.where((F.col("_ids") == 1) & (F.col("_teams") == 1)).select("league_team_id", out)


def team_crosswalk(matchups: DataFrame, competitors: DataFrame, competitions: DataFrame) -> DataFrame:
    """League team ids with their sportsbook and fantasy ids, matched by team name.

    The sportsbook names a team by city and name, the fantasy feed by name
    alone.  An id is NULL unless exactly one fits and it fits no other team.
    """
    teams = matchups.where(F.col("teamId").isNotNull()).select(F.col("teamId").alias("league_team_id"), "teamCity", "teamName")
    full = _plain_name(F.concat("teamCity", F.lit(" "), "teamName"))
    book = competitors.select(F.col("competitor_id").alias("id"), _plain_name(F.col("competitor_name")).alias("name"))
    sides = F.array(*[
        F.struct(F.col(f"{side}_teamId").alias("id"), _plain_name(F.col(f"{side}_teamName")).alias("name"))
        for side in ("home", "away")
    ])
    fantasy = competitions.where(F.col("sport") == SPORT).select(F.inline(sides))
    return (
        teams.select("league_team_id").distinct()
        .join(_only_id(teams.select("league_team_id", full.alias("name")), book, "book_team_id"), "league_team_id", "left")
        .join(
            _only_id(teams.select("league_team_id", _plain_name(F.col("teamName")).alias("name")), fantasy, "fantasy_team_id"),
            "league_team_id",
            "left",
        )
    )
