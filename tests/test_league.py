"""Stored league tables and the team crosswalk, from made-up documents."""

from __future__ import annotations

from datetime import datetime, timedelta

from league_docs import DOCS, PAGES, roster_doc, schedule_doc, table
from slateworks.plans import league

T0 = datetime(2025, 1, 10, 12, 0)
DAY = timedelta(days=1)


def landed(spark, schedules, roster_docs):
    page = table(["Player", "#"], ["Di Ash", "4"])
    depth = table(["banner"]) + table(["Elm"], ["PG1 - A. Fir"])
    return {
        "schedule_docs": spark.createDataFrame(schedules, DOCS),
        "roster_docs": spark.createDataFrame(roster_docs, DOCS),
        "roster_pages": spark.createDataFrame([("p", "OAK", T0 + timedelta(minutes=1), page)], PAGES),
        "depth_pages": spark.createDataFrame([("d", None, T0, depth)], PAGES),
    }


def report(spark, tables, store):
    return {r["teamTricode"]: r for r in league.loaded_teams(spark, tables["schedule_docs"], store).collect()}


def test_new_fetches_replace_the_stored_tables(spark, scratch):
    store = f"{scratch}/store"
    schedules = [("s1", None, T0, schedule_doc(("g1", "01/10/2025")))]
    docs = [("e1", "ELM", T0 + DAY, roster_doc("1", "ELM", ("7", "Ann", "Fir"))), ("o1", "OAK", T0, None)]
    tables = landed(spark, schedules, docs)
    assert league.refresh_league_tables(spark, tables, store) == set(league.LEAGUE_SOURCES)
    teams = report(spark, tables, store)
    elm, oak = teams["ELM"], teams["OAK"]
    assert (elm["games"], elm["json_players"], elm["html_players"], elm["depth_players"]) == (1, 1, 0, 1)
    assert (oak["games"], oak["json_players"], oak["html_players"], oak["depth_players"]) == (1, 0, 1, 0)
    assert oak["roster_fetched_at"] == T0 + timedelta(minutes=1)

    assert league.refresh_league_tables(spark, tables, store) == set()  # nothing new

    # A new schedule, and a roster that landed late: its fetch is older than the newest of the other team.
    schedules.append(("s2", None, T0 + DAY, schedule_doc(("g1", "01/10/2025"), ("g2", "01/12/2025"))))
    docs.append(("o2", "OAK", T0 + DAY / 2, roster_doc("2", "OAK", ("8", "Bo", "Yew"), ("9", "Cy", "Bay"))))
    tables = landed(spark, schedules, docs)
    assert league.refresh_league_tables(spark, tables, store) == {"schedule_docs", "roster_docs"}
    oak = report(spark, tables, store)["OAK"]
    assert (oak["games"], oak["json_players"], oak["html_players"]) == (2, 2, 0)
    assert oak["schedule_fetched_at"] == T0 + DAY


def test_no_fetches_give_no_teams(spark, scratch):
    tables = {name: df.limit(0) for name, df in landed(spark, [("s", None, T0, None)], [("r", "ELM", T0, None)]).items()}
    league.refresh_league_tables(spark, tables, f"{scratch}/store")
    assert report(spark, tables, f"{scratch}/store") == {}


def test_crosswalk_takes_only_ids_that_fit_one_team(spark):
    matchups = spark.createDataFrame(
        [("1", "Elm  Hill", "Owls"), ("2", "Oak", "Foxes"), ("3", "Fir", "Foxes"), ("4", None, "Jays"), ("5", "Bay", "Elks"), (None, "Bay", "Elks")],
        "teamId string, teamCity string, teamName string",
    )
    competitors = spark.createDataFrame(
        [("b1", " elm hill OWLS"), ("b1", "Elm Hill Owls"), ("b2", "Oak Foxes"), ("b4", "Jays"), ("b5", "Bay Elks"), ("b6", "Bay Elks")],
        "competitor_id string, competitor_name string",
    )
    competitions = spark.createDataFrame(
        [("NBA", "f1", "Owls", "f2", "Foxes"), ("NBA", "f4", "Jays", "f5", "Elks"), ("GOLF", "f9", "Owls", None, None)],
        "sport string, home_teamId string, home_teamName string, away_teamId string, away_teamName string",
    )
    got = {tuple(r) for r in league.team_crosswalk(matchups, competitors, competitions).collect()}
    assert got == {
        ("1", "b1", "f1"), ("2", "b2", None), ("3", None, None), ("4", None, "f4"), ("5", None, "f5"),
    }
