"""Coupon flattening and the four history tables on made-up coupons."""

from __future__ import annotations

from pyspark.sql import functions as F

from coupons import POLL_SCHEMA, poll, worked_coupon
from slateworks.plans import boards, odds


def polls_df(spark, rows):
    return spark.createDataFrame(rows, POLL_SCHEMA)


def test_flat_lines_product_and_childless_event(spark):
    lines = odds.odds_lines_flat(polls_df(spark, [poll(1, worked_coupon())]))
    assert lines.columns == odds.LINE_COLUMNS
    assert lines.count() == 15
    childless = lines.where(F.col("events_id") == "901").collect()
    assert len(childless) == 1 and childless[0]["competitors_id"] is None and childless[0]["outcomes_id"] is None
    empty_market = lines.where((F.col("markets_key") == "2W-HCAP") & (F.col("displayGroups_id") == "100-97"))
    assert empty_market.count() == 2 and empty_market.where(F.col("outcomes_id").isNull()).count() == 2
    start = lines.where(F.col("events_id") == "900").select("events_startTime").first()[0]
    assert start.isoformat().startswith("2021-01-16T00:30")


def test_landed_copies_count_once_and_bad_bodies_give_no_rows(spark):
    copy = poll(1, worked_coupon())
    rows = [copy, copy, poll(2, None), poll(3, '[{"path": [{"id": "1"'), poll(4, '{"path": []}')]
    lines = odds.odds_lines_flat(polls_df(spark, rows))
    assert lines.count() == 15
    rejected = {r["payload_id"]: r["reason"] for r in odds.rejected_payloads(polls_df(spark, rows)).collect()}
    assert rejected == {"poll-2": "missing", "poll-3": "unparseable", "poll-4": "unparseable"}


def test_pregame_lines_filter(spark):
    lines = odds.pregame_lines(polls_df(spark, [poll(1, worked_coupon())]))
    assert lines.count() == 14
    assert lines.columns == odds.PREGAME_COLUMNS


def test_competitors_events_and_bridge(spark):
    polls = polls_df(spark, [poll(1, worked_coupon()), poll(2, worked_coupon())])
    comps = {(r["competitor_id"], r["competitor_name"]) for r in odds.odds_competitors(polls).collect()}
    assert comps == {("11", "Hill Foxes"), ("22", "Bay Owls")}
    events = odds.odds_events(polls).collect()
    assert len(events) == 1
    assert events[0]["normalized_event_description"] == "Bay Owls @ Hill Foxes"
    assert events[0]["timestamp"] == polls.agg(F.min("fetched_at")).first()[0]
    bridge = {(r["competitor_id"], r["competitor_home"]) for r in odds.odds_event_competitors(polls).collect()}
    assert bridge == {("11", True), ("22", False)}


def test_null_away_team_first_drops_the_event(spark):
    coupon = worked_coupon()
    coupon[0]["events"][0]["awayTeamFirst"] = None
    assert odds.odds_events(polls_df(spark, [poll(1, coupon)])).count() == 0


def test_outcome_selection_rules(spark):
    outcomes = odds.odds_outcomes(polls_df(spark, [poll(1, worked_coupon())]))
    rows = outcomes.collect()
    assert len(rows) == 9
    by_id = {}
    for r in rows:
        by_id.setdefault(r["outcome_id"], []).append(r)
    assert sorted(by_id) == ["o1", "o2", "o3", "o4", "o5"]
    assert all(len(by_id[o]) == 2 for o in ["o1", "o2", "o3", "o4"])
    (o5,) = by_id["o5"]
    assert o5["competitor_id"] == "11" and o5["team_total_flag"] is True
    assert o5["market_description"] == "Hill Foxes" and o5["market_competitor_detail"] == "Hill Foxes"
    assert {r["outcome_description"] for r in by_id["o2"]} == {"Bay Owls"}
    assert all(r["market_competitor_detail"] is None for o in ["o1", "o2", "o3", "o4"] for r in by_id[o])


def test_outcome_history_keeps_first_poll(spark):
    polls = polls_df(spark, [poll(1, worked_coupon()), poll(2, worked_coupon())])
    outcomes = odds.odds_outcomes(polls)
    assert outcomes.count() == 9
    assert outcomes.select("timestamp").distinct().count() == 1


def test_wide_lines_of_worked_coupon(spark):
    polls = polls_df(spark, [poll(1, worked_coupon())])
    latest = odds.latest_prices(odds.odds_outcomes(polls))
    links = spark.createDataFrame([("900", "g1")], "event_id string, gameId string")
    (row,) = boards.wide_lines(latest, links).collect()
    assert (row["home_moneyline_odds"], row["away_moneyline_odds"]) == (1.5, 2.7)
    assert (row["totals_over_odds"], row["totals_under_odds"]) == (2.0, 1.83)
    assert (row["totals_over_handicap"], row["totals_under_handicap"]) == (220.5, 220.5)
    assert row["home_point_spread_odds"] is None and row["away_point_spread_handicap"] is None


def test_wide_lines_needs_a_moneyline(spark):
    coupon = worked_coupon()
    coupon[0]["events"][0]["displayGroups"][0]["markets"].pop(0)
    latest = odds.latest_prices(odds.odds_outcomes(polls_df(spark, [poll(1, coupon)])))
    links = spark.createDataFrame([("900", "g1")], "event_id string, gameId string")
    assert boards.wide_lines(latest, links).count() == 0


def test_all_leagues_keeps_other_leagues(spark):
    other = worked_coupon()
    other[0]["path"][0].update({"description": "Other League", "link": "/hoops/other"})
    polls = polls_df(spark, [poll(1, worked_coupon()), poll(2, other)])
    assert odds.odds_outcomes(polls).count() == 9
    assert odds.odds_outcomes_all_leagues(polls).count() == 18
