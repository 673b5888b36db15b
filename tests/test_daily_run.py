"""The daily run over two days of one store, with made-up documents."""

from __future__ import annotations

import csv
import glob
import json
from datetime import date, timedelta

from coupons import POLL_SCHEMA, T0, poll, worked_coupon
from league_docs import DOCS, PAGES, roster_doc, schedule_doc, table
from slateworks.plans import reports
from slateworks.sources.landing import Archive

DAY, HOUR = timedelta(days=1), timedelta(hours=1)
GAME_DAY = date(2021, 1, 15)
XREF = "league_team_id string, book_team_id string, fantasy_team_id string"


def lobby():
    group = {"draftGroupId": "50", "contestType": {"sport": "NBA", "contestTypeId": "70"}, "games": [{"gameId": "x"}]}
    return json.dumps({"draftGroups": [group]})


def salary_list(salary):
    player = {"firstName": "Ann", "lastName": "Fir", "displayName": "Ann Fir", "shortName": "A. Fir", "playerId": "p7", "teamId": "f1", "salary": salary}
    return json.dumps({"draftables": [player]})


def priced(decimal):
    """The coupon with another moneyline price of the home team."""
    coupon = worked_coupon()
    coupon[0]["events"][0]["displayGroups"][0]["markets"][0]["outcomes"][0]["price"] = {"id": decimal, "decimal": decimal}
    return coupon


def land(spark, root, **tables):
    depth = table(["banner"]) + table(["Elm"], ["PG2 - A. Fir"], ["SG1 - A. Fir"])
    old_depth = table(["banner"]) + table(["Elm"], ["PG3 - A. Fir"])
    tables = {
        "roster_pages": ([], PAGES),
        "depth_pages": ([("d1", None, T0 - HOUR, old_depth), ("d2", None, T0, depth)], PAGES),
        "slate_docs": ([("l", None, T0, lobby())], DOCS),
        "team_xref": ([("1", "11", "f1"), ("2", "22", None)], XREF),
        **tables,
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")
    return Archive(spark, root)


def sheet(root, when, name):
    """Rows of one sheet of a report."""
    rows = []
    for path in glob.glob(f"{root}/{reports.report_id_of(when)}/{name}/part-*"):
        with open(path, newline="") as lines:
            rows += csv.DictReader(lines)
    return rows


def test_second_day_uses_new_fetches_and_late_polls(spark, scratch):
    schedules = [("s1", None, T0, schedule_doc(("g1", "01/15/2021")))]
    rosters = [("r1", "ELM", T0, roster_doc("1", "ELM", ("7", "Ann", "Fir"))), ("r2", "OAK", T0, roster_doc("2", "OAK", ("8", "Bo", "Yew")))]
    salaries = [("c1", "50", T0, salary_list(5000))]
    polls = [poll(1, priced("1.50")), poll(5, "[]")]
    tomorrow = ("s2", None, T0 + DAY, schedule_doc(("g1", "01/15/2021"), ("g2", "01/15/2021"), ("g3", "01/17/2021")))

    def run(folder, when):
        archive = land(
            spark, f"{scratch}/{folder}", schedule_docs=(schedules, DOCS), roster_docs=(rosters, DOCS),
            salary_docs=(salaries, DOCS), odds_polls=(polls, POLL_SCHEMA),
        )
        summary = reports.daily_boards_run(spark, archive, f"{scratch}/store", f"{scratch}/reports", when, [GAME_DAY])
        counts = {r["sheet"]: r["row_count"] for r in summary.collect()}
        games, players = (sheet(f"{scratch}/reports", when, name) for name in (reports.GAME_SHEET, reports.ROSTER_SHEET))
        assert counts == {reports.GAME_SHEET: len(games), reports.ROSTER_SHEET: len(players)}
        return (
            {(g["gameId"], g["event_id"], g["home_moneyline_odds"]) for g in games},
            {(p["gameId"], p["fn"], p["dk_salary"], p["depth"]) for p in players},
        )

    # The schedule of the next day has landed, but is later than the time of the run.
    schedules.append(tomorrow)
    games, players = run("day1", T0 + HOUR)
    assert games == {("g1", "900", "1.5")}
    assert players == {("g1", "Ann", "5000", "1")}  # the other team has no fantasy id

    # New roster and salaries, and a poll between the first two that turns up late.
    rosters.append(("r3", "ELM", T0 + DAY, roster_doc("1", "ELM", ("7", "Ann", "Fir"), ("9", "Cy", "Bay"))))
    salaries.append(("c2", "50", T0 + DAY, salary_list(5200)))
    polls.append(poll(2, priced("1.60")))
    games, players = run("day2", T0 + DAY + HOUR)
    assert games == {("g1", "900", "1.6"), ("g2", "900", "1.6")}
    assert players == {(g, *p) for g in ("g1", "g2") for p in (("Ann", "5200", "1"), ("Cy", "", ""))}


def test_an_earlier_day_ignores_what_a_later_run_has_stored(spark, scratch):
    archive = land(
        spark, f"{scratch}/archive",
        schedule_docs=([("s1", None, T0, schedule_doc(("g1", "01/15/2021"))), ("s2", None, T0 + DAY, schedule_doc(("g2", "01/15/2021")))], DOCS),
        roster_docs=([("r1", "ELM", T0, roster_doc("1", "ELM", ("7", "Ann", "Fir"))), ("r2", "ELM", T0 + DAY, roster_doc("1", "ELM", ("9", "Cy", "Bay")))], DOCS),
        salary_docs=([("c1", "50", T0, salary_list(5000)), ("c2", "50", T0 + DAY, salary_list(5200))], DOCS),
        odds_polls=([poll(1, priced("1.50")), poll(2_000, priced("1.60"))], POLL_SCHEMA),
    )

    def run(store, reports_at, when):
        reports.daily_boards_run(spark, archive, f"{scratch}/{store}", f"{scratch}/{reports_at}", when, [GAME_DAY])
        return [sheet(f"{scratch}/{reports_at}", when, name) for name in (reports.GAME_SHEET, reports.ROSTER_SHEET)]

    late = run("store", "late", T0 + 2 * DAY)
    assert late[0][0]["home_moneyline_odds"] == "1.6"
    early = run("store", "early", T0 + HOUR)
    assert early == run("empty", "fresh", T0 + HOUR)
    assert (early[0][0]["home_moneyline_odds"], early[1][0]["dk_salary"]) == ("1.5", "5000")
