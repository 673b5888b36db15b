"""Boards of past days: each equals the board of a run on that day."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from league_docs import DOCS, schedule_doc
from slateworks import jobs
from slateworks.plans import backfill

TABLES = ("odds_polls", "schedule_docs", "roster_docs", "roster_pages", "depth_pages", "slate_docs", "salary_docs", "team_xref")
DAYS = [date(2024, 11, 20), date(2025, 1, 8), date(2025, 2, 3)]


def rows(frame):
    return sorted(map(str, frame.collect()))


def archive_until(spark, root, folder, when):
    """A copy of the archive as it was at ``when``."""
    for name in TABLES:
        table = spark.read.parquet(f"{root}/{name}.parquet")
        known = table if name == "team_xref" else table.where(F.col("fetched_at") <= F.lit(when))
        known.write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(scope="module")
def backfilled(spark, data_dir):
    games = jobs.boards_backfill(spark, f"{data_dir}/sf0.001")
    return games, spark.read.parquet(games.inputFiles()[0].split("/game_boards/")[0] + "/roster_boards")


@pytest.mark.parametrize("day", DAYS)
def test_a_past_board_is_that_of_its_day(spark, data_dir, scratch, backfilled, day):
    games, players = backfilled
    noon = datetime(day.year, day.month, day.day, 17, tzinfo=timezone.utc)
    root = archive_until(spark, f"{data_dir}/sf0.001", scratch, noon)
    own = games.where(F.col("game_date") == day)
    assert {row["as_of"].replace(tzinfo=timezone.utc) if row["as_of"].tzinfo else row["as_of"] for row in own.collect()} <= {noon, noon.replace(tzinfo=None)}
    assert rows(own.drop("as_of")) == rows(jobs.game_board(spark, root, [day]))
    board = jobs.roster_board(spark, root, [day])
    assert rows(players.where(F.col("game_date") == day).select(board.columns)) == rows(board)


def test_a_day_built_alone_is_the_same(spark, data_dir, backfilled):
    games, players = backfilled
    alone = jobs.boards_backfill(spark, f"{data_dir}/sf0.001", dates=DAYS[:1])
    assert rows(alone) == rows(games.where(F.col("game_date") == DAYS[0]))


def test_moved_games_and_run_times(spark):
    def at(day, hour):
        return datetime(2025, 1, day, hour, tzinfo=timezone.utc)

    docs = [
        ("s1", None, at(1, 9), schedule_doc(("g1", "01/02/2025"), ("g2", "01/05/2025"))),
        ("s2", None, at(3, 17), schedule_doc(("g1", "01/04/2025"), ("g2", "01/06/2025"))),  # just in time for the third
        ("s3", None, at(4, 18), schedule_doc(("g1", "01/04/2025"))),
        ("bad", None, at(5, 9), "{"),
    ]
    frame = spark.createDataFrame(docs, DOCS)

    def found(run_time=backfill.RUN_TIME):
        games, matchups = backfill.slate_days(frame, run_time)
        assert matchups.count() == 2 * games.count()
        return {(row["gameId"]["gameId"], row["game_date"].day) for row in games.collect()}

    # The fifth and sixth show no game: the schedule known by then lists none for them.
    assert found() == {("g1", 2), ("g1", 4)}
    assert found(timedelta(hours=3)) == {("g1", 2), ("g1", 4)}
    assert backfill.slate_days(frame.limit(0), backfill.RUN_TIME)[0].count() == 0
