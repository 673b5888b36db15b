"""Settled lines, market margins, feed fields and lineups on made-up data, against plain-Python versions."""

from __future__ import annotations

import json
from datetime import timedelta
from itertools import combinations

from hypothesis import given, settings
from hypothesis import strategies as st

from coupons import POLL_SCHEMA, T0, poll, price_coupon, worked_coupon
from league_docs import DOCS
from slateworks import jobs
from slateworks.plans import feeds, lineups, markets, results, schedule


def scoreboard(status, home, away, game="g1"):
    return json.dumps({"scoreboard": {"gameDate": "2021-01-15", "games": [
        {"gameId": game, "gameStatus": status, "homeTeam": {"teamId": 1, "score": home}, "awayTeam": {"teamId": 2, "score": away}},
    ]}})


def test_lines_are_settled_by_the_last_final_score(spark):
    fetches = [scoreboard(2, 130, 0), scoreboard(3, 99, 100), scoreboard(3, 101, 100), scoreboard(2, 1, 2), scoreboard(3, None, 4), "{", None, scoreboard(2, 5, 4, "g2")]
    docs = spark.createDataFrame([(f"s{i}", None, T0 + timedelta(hours=i), body) for i, body in enumerate(fetches)], DOCS)
    lines = [
        ("Moneyline", "home", 1, 1.5, None), ("Moneyline", "home", 2, 1.7, None), ("Moneyline", "away", 1, 2.4, None),
        ("Point Spread", "home", 1, 1.9, -1.0), ("Point Spread", "away", 1, 1.9, 0.5), ("Point Spread", "away", 2, 1.8, None),
        ("Total", "over", 1, 1.9, 200.5), ("Total", "under", 1, 2.0, 200.5),
    ]
    rows = [(game, "e", market, side, "o", T0 + timedelta(minutes=at), odds, handicap) for game in ("g1", "g2") for market, side, at, odds, handicap in lines]
    steps = spark.createDataFrame(rows, "gameId string, event_id string, market string, side string, outcome_id string, timestamp timestamp, odds double, handicap double")
    settled = results.line_results(steps, schedule.scoreboard(docs)["games"])
    got = {(r["market"], r["side"]): (r["odds"], r["home_score"], r["result"], round(r["profit"], 6)) for r in settled.collect()}
    assert got == {
        ("Moneyline", "home"): (1.7, 101, "win", 0.7), ("Moneyline", "away"): (2.4, 101, "loss", -1.0), ("Point Spread", "home"): (1.9, 101, "push", 0.0),
        ("Total", "over"): (1.9, 101, "win", 0.9), ("Total", "under"): (2.0, 101, "loss", -1.0),
    }
    summary = {(r["market"], r["side"]): (r["lines"], r["wins"], r["pushes"]) for r in results.season_summary(settled).collect()}
    assert summary["Point Spread", "home"] == (1, 0, 1) and len(summary) == 5


def test_archive_lines_settle(spark, data_dir):
    rows = jobs.line_results(spark, f"{data_dir}/sf0.01").collect()
    assert rows and {r["result"] for r in rows} >= {"win", "loss"}
    assert all(abs(r["profit"] - {"win": r["odds"] - 1, "push": 0, "loss": -1}[r["result"]]) < 1e-9 for r in rows)


def test_margins_of_markets(spark):
    live, odd = price_coupon("1.90", None), price_coupon("NaN", None)
    live[0]["events"][0]["live"] = True
    polls = [poll(1, worked_coupon()), poll(1, worked_coupon()), poll(2, live), poll(3, odd), poll(4, "[{"), poll(5, None)]
    found = {r["market_key"]: r for r in markets.market_margins(spark.createDataFrame(polls, POLL_SCHEMA)).collect()}
    assert {key: (r["markets"], r["unpriced"]) for key, r in found.items()} == {"2W-12": (2, 1), "2W-OU": (2, 1), "2W-HCAP": (2, 2)}
    assert abs(found["2W-12"]["mean_book_sum"] - (1 / 1.5 + 1 / 2.7)) < 1e-12
    assert found["2W-HCAP"]["max_book_sum"] is None
    assert markets.market_margins(spark.createDataFrame([], POLL_SCHEMA)).count() == 0


def test_fields_of_bodies(spark):
    body = '{"a": [1, {"b": null}, [true]], "7x": {"y": "z"}, "n": ' + "9" * 5_000 + "}"
    assert set(feeds.fields_of(body)) == {
        ("$", "object"), ("$.a", "array"), ("$.a[]", "number"), ("$.a[]", "object"), ("$.a[].b", "null"), ("$.a[]", "array"),
        ("$.a[][]", "boolean"), ("$.*", "object"), ("$.*.y", "string"), ("$.n", "number"),
    }
    assert all(feeds.fields_of(text) == [] for text in (None, "", "{", '{"a": NaN}', "[1] 2"))
    rows = [poll(1, "[1]"), poll(1, "[1]"), poll(2, '["x", 2]'), poll(3, "[")]
    found = feeds.feed_fields({"odds_polls": spark.createDataFrame(rows, POLL_SCHEMA)}).collect()
    assert {(r["path"], r["json_type"]): r["payloads"] for r in found} == {("$", "array"): 2, ("$[]", "number"): 2, ("$[]", "string"): 1}


PLAYERS = st.lists(st.tuples(st.sampled_from("abcdefg"), st.sampled_from(["Q", "R", "W", "K"]), st.integers(0, 12), st.integers(-5, 40)), max_size=9)


@settings(max_examples=300, deadline=None)
@given(PLAYERS, st.integers(1, 30))
def test_no_lineup_beats_the_best(players, cap):
    slots, extra = {"Q": 1, "R": 1}, ("R", "W")
    slots["W"] = 1

    def allowed(team):
        count = {p: sum(player[1] == p for player in team) for p in slots}
        return (
            len({player[0] for player in team}) == 4 and sum(player[2] for player in team) <= cap
            and count["Q"] == 1 and count["R"] >= 1 and count["W"] >= 1 and sum(count.values()) == 4
        )

    teams = [team for team in combinations(players, 4) if allowed(team)]
    found = lineups.best_lineup(players, cap, slots, extra)
    if not teams:
        assert found is None
        return
    names, cost, points = found
    assert points == max(sum(player[3] for player in team) for team in teams)
    fitting = [t for t in teams if sorted(p[0] for p in t) == sorted(names) and sum(p[2] for p in t) == cost and sum(p[3] for p in t) == points]
    assert fitting


def test_lineups_use_what_was_known(spark, data_dir):
    rows = jobs.optimal_lineups(spark, f"{data_dir}/sf0.01").collect()
    assert rows and all(len(set(r["players"])) == 8 and r["total_salary"] <= 50_000 for r in rows)
    assert len({r["payload_id"] for r in rows}) == len(rows)


def test_a_list_that_allows_no_lineup_gives_no_row(spark):
    rows = [("l1", "x", "A", "QB", 5_000, T0)]
    frame = spark.createDataFrame(rows, "list_id string, x string, name_ string, position_title string, salary long, listed_at timestamp")
    players = frame.selectExpr("*", "cast(9.5 as decimal(18, 4)) points")
    assert players.groupBy("list_id").applyInPandas(lambda p: lineups._lineup_of(p, 50_000), lineups.LINEUP_TYPE).count() == 0
