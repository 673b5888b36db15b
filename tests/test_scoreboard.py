"""Scoreboards, game changes, active rosters and the catalogue, against results written by hand."""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta

from league_docs import DOCS
from slateworks.plans import rosters, schedule
from slateworks.sources.catalog import catalog_summary, load_catalog

T0 = datetime(2021, 1, 15, 12, 0)
HOUR = timedelta(hours=1)


def side(ident, score):
    return {"teamId": ident, "teamName": f"Name {ident}", "teamCity": "City", "teamTricode": f"T{ident}", "score": score}


def board(day, *games):
    """A made-up scoreboard of (game id, status, home score, away score), all between teams 1 and 2."""
    listed = [{"gameId": g, "gameStatus": status, "homeTeam": side(1, home), "awayTeam": side(2, away)} for g, status, home, away in games]
    return json.dumps({"scoreboard": {"gameDate": day, "games": listed}})


def season(day, *games):
    """A made-up schedule of (game id, status) on one day."""
    listed = [{"gameId": g, "gameStatus": status, "homeTeam": side(1, 0), "awayTeam": side(2, 0)} for g, status in games]
    return json.dumps({"leagueSchedule": {"gameDates": [{"gameDate": f"{day} 12:00:00 AM", "games": listed}]}})


def landed(spark, *bodies):
    return spark.createDataFrame([(f"p{i}", None, T0 + i * HOUR, body) for i, body in enumerate(bodies)], DOCS)


def rows(frame):
    return sorted(map(tuple, frame.collect()), key=str)


def test_scoreboard_tables(spark):
    docs = landed(spark, board("2021-01-15", ("g1", 3, 99, 98), ("g2", 1, 0, None)), board("2021-01-16"), "{", None, '{"other": 1}')
    found = schedule.scoreboard(docs)
    assert rows(found["dates"]) == [("p0", "2021-01-15"), ("p1", "2021-01-16")]
    # Both games have the same two teams, which are listed once each.
    assert rows(found["teams"]) == [("p0", "2021-01-15", str(i), f"Name {i}", "City", f"T{i}") for i in (1, 2)]
    assert rows(found["games"]) == [
        ("p0", T0, "2021-01-15", "g1", 3, "1", "2", 99, 98),
        ("p0", T0, "2021-01-15", "g2", 1, "1", "2", 0, None),
    ]


def test_changes_of_games(spark):
    schedules = landed(spark, season("01/15/2021", ("g1", 1), ("g2", 1)), None, season("01/15/2021", ("g1", 1)), season("01/17/2021", ("g1", 9), (None, 1)))
    boards = landed(spark, board("2021-01-15", ("g1", 2, 50, 48)), "{", board("2021-01-15", ("g1", 2, 50, 48)), board("2021-01-15", ("g1", 3, 99, 98)))
    first, moved = date(2021, 1, 15), date(2021, 1, 17)
    nothing = (None,) * 4
    planned, live = ("scheduled", first, None, None), ("live", first, 50, 48)
    assert rows(schedule.game_changes(schedules, boards)) == sorted(
        [
            ("g1", "schedule", T0, "p0", *nothing, *planned),
            ("g2", "schedule", T0, "p0", *nothing, *planned),
            ("g1", "schedule", T0 + 3 * HOUR, "p3", *planned, "9", moved, None, None),
            ("g1", "scoreboard", T0, "p0", *nothing, *live),
            ("g1", "scoreboard", T0 + 3 * HOUR, "p3", *live, "final", first, 99, 98),
        ],
        key=str,
    )


def test_active_rosters_list_known_teams_that_play(spark):
    day = date(2021, 1, 15)
    teams = spark.createDataFrame([(day, "1"), (day, "1"), (day, "2"), (day, None)], "game_date date, teamId string")
    xref = spark.createDataFrame([("1",), ("1",), ("3",), (None,)], "league_team_id string")
    players = [(team, f"p{team}", "Ann", "Oak", "G", "json") for team in ("1", "2", "3", None)]
    listed = spark.createDataFrame([*players, ("1", None, "Bo", "Elm", None, "html")], "teamId string, pid string, fn string, ln string, pos string, source string")
    assert rows(rosters.active_rosters(teams, xref, listed)) == sorted(
        [(day, "1", "p1", "Ann", "Oak", "G", "json"), (day, "1", None, "Bo", "Elm", None, "html")], key=str
    )


def test_catalogue_of_a_folder(spark, scratch):
    spark.range(5).write.parquet(f"{scratch}/five.parquet")
    spark.range(0).selectExpr("id", "id AS other").write.parquet(f"{scratch}/none.parquet")
    assert rows(catalog_summary(spark, scratch)) == [("five", 1, 5), ("none", 2, 0)]
    assert list(load_catalog(spark, scratch, register=True)) == ["five", "none"]
    assert spark.table("five").count() == 5
