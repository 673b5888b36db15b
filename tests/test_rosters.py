"""Rosters, depth charts and moved games from made-up documents and pages."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

from slateworks.plans import rosters, schedule

T0 = datetime(2025, 1, 10, 12, 0)
DOCS = "payload_id string, unit string, fetched_at timestamp, body string"
PAGES = "page_id string, unit string, fetched_at timestamp, html string"
MATCHUPS = "teamTricode string, teamId string, teamName string, teamCity string"


def roster(team, *players):
    """A made-up roster document of (pid, first, last) players."""
    listed = [{"pid": pid, "fn": first, "ln": last} for pid, first, last in players]
    return json.dumps({"t": {"tid": team, "ta": f"T{team}", "tn": "Name", "tc": "City", "pl": listed}})


def page(*rows):
    cells = "".join("<tr>" + "".join(f"<td>{cell}</td>" for cell in row) + "</tr>" for row in rows)
    return f"<table>{cells}</table>"


def test_moves_follow_the_player_over_failed_fetches(spark):
    day = timedelta(days=1)
    docs = spark.createDataFrame(
        [
            ("a1", "T1", T0, roster("1", ("7", "Ann", "Oak"), ("8", "Bo", "Elm"))),
            ("b1", "T1", T0 + day, None),
            ("c2", "T2", T0 + 2 * day, roster("2", ("7", "Ann", "Oak"), ("7", "Again", "Oak"))),
            ("d1", "T1", T0 + 3 * day, roster("1", ("7", "Ann", "Oak"), ("8", "Bo", "Elm"))),
        ],
        DOCS,
    )
    moves = rosters.roster_moves(docs).orderBy("first_seen_at").collect()
    assert [(m["pid"], m["fn"], m["from_teamId"], m["to_teamId"], m["last_seen_at"], m["first_seen_at"]) for m in moves] == [
        ("7", "Ann", "1", "2", T0, T0 + 2 * day),
        ("7", "Ann", "2", "1", T0 + 2 * day, T0 + 3 * day),
    ]


def test_failed_fetch_falls_back_to_its_html_page(spark):
    minute = timedelta(minutes=1)
    docs = spark.createDataFrame(
        [("a", "T1", T0, roster("1", ("7", "Ann", "Oak"))), ("b", "T1", T0 + 60 * minute, None), ("c", "T2", T0, roster("2", ("9", "Cy", "Fir")))], DOCS
    )
    html = page(["Player", "#", "Pos"], ["Di Ash", "4", "G"])
    pages = spark.createDataFrame([("p", "T1", T0 + 69 * minute, html), ("q", "T1", T0 + 71 * minute, page(["Player"]))], PAGES)
    matchups = spark.createDataFrame([("T1", "1", "Name", "City"), ("T2", "2", "Name", "City")], MATCHUPS)
    failures = rosters.roster_fetch_failures(docs, pages).collect()
    assert [(f["payload_id"], f["reason"], f["has_fallback"]) for f in failures] == [("b", "missing", True)]
    current = rosters.current_rosters(docs, pages.where("page_id = 'p'"), matchups).collect()
    assert {(r["fn"], r["ln"], r["teamId"], r["source"]) for r in current} == {("Di", "Ash", "1", "html"), ("Cy", "Fir", "2", "json")}


def test_depth_slots_skip_rows_without_cells(spark):
    html = page(["Banner"]) + "<table><tr><td>City</td></tr><tr></tr><tr><td>PG12 - A. Oak</td></tr><tr><td>injured </td></tr></table>"
    pages = spark.createDataFrame([("d", "x", T0, html)], PAGES)
    slots = rosters.depth_slots(pages).collect()
    assert {(s["team_label"], s["position"], s["depth"], s["player"]) for s in slots} == {("City", "PG", 12, "A. Oak"), ("City", None, None, "injured")}


def test_moved_compares_missing_dates(spark):
    def fetch(date):
        return json.dumps({"leagueSchedule": {"gameDates": [{"gameDate": date, "games": [{"gameId": "001"}]}]}})

    dates = ["01/10/2025 12:00:00 AM", "unknown", "unknown", "01/11/2025 12:00:00 AM", "01/11/2025 12:00:00 AM"]
    docs = spark.createDataFrame([(str(i), "x", T0 + timedelta(days=i), fetch(d)) for i, d in enumerate(dates)], DOCS)
    assert [r["moved"] for r in schedule.schedule_all_fetches(docs).orderBy("fetched_at").collect()] == [None, True, False, True, False]
