"""Properties over generated inputs: operators agree with plain-Python versions,
keep row counts where they promise to, and do not depend on partitioning."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from coupons import POLL_SCHEMA, poll, price_coupon, worked_coupon
from slateworks.operators.history import changes_between_polls, first_seen
from slateworks.operators.matching import match_cascade
from slateworks.operators.ranking import minmax_scale
from slateworks.plans import odds
from test_history import brute_force_changes

BASE = datetime(2021, 1, 15, 10, 50, tzinfo=timezone.utc)
SETTINGS = settings(max_examples=12, deadline=None)

# Made-up price moves: (outcome, group or NULL, minutes after BASE, price or NULL).
MOVES = st.lists(
    st.tuples(
        st.sampled_from(["a", "b"]),
        st.sampled_from([None, "g"]),
        st.integers(0, 300),
        st.sampled_from(["1.5", "2.0", None]),
    ),
    min_size=1,
    max_size=30,
)


@SETTINGS
@given(MOVES)
def test_changes_match_brute_force_across_hours(spark, moves):
    rows = [(o, g, BASE + timedelta(minutes=m), d) for o, g, m, d in moves]
    df = spark.createDataFrame(rows, "outcome string, grp string, fetched_at timestamp, price string")
    got = {
        ((r["outcome"], r["grp"]), r["timestamp"])
        for r in changes_between_polls(df, ["outcome", "grp"], ["price"]).collect()
    }
    assert got == brute_force_changes(df.collect(), ["outcome", "grp"], ["price"])


@SETTINGS
@given(MOVES)
def test_first_seen_keeps_the_rows_of_each_keys_first_time(spark, moves):
    rows = [(o, g, BASE + timedelta(minutes=m), d) for o, g, m, d in moves]
    df = spark.createDataFrame(rows, "outcome string, grp string, fetched_at timestamp, price string")
    got = {tuple(r) for r in first_seen(df, ["outcome", "grp"]).select("outcome", "grp", "price", "timestamp").collect()}
    firsts: dict = {}
    for r in df.collect():
        key = (r["outcome"], r["grp"])
        firsts[key] = min(firsts.get(key, r["fetched_at"]), r["fetched_at"])
    expected = {
        (r["outcome"], r["grp"], r["price"], r["fetched_at"])
        for r in df.collect()
        if r["fetched_at"] == firsts[(r["outcome"], r["grp"])]
    }
    assert got == expected


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["PG", "C", None]), st.integers(-50, 50), st.integers(0, 9)), min_size=1, max_size=25))
def test_scaled_values_lie_between_zero_and_one(spark, rows):
    df = spark.createDataFrame(rows, "pos string, x int, y int")
    out = minmax_scale(df, ["pos"], ["x", "y"]).collect()
    assert len(out) == len(rows)
    for r in out:
        for c in ("x_scaled", "y_scaled"):
            assert r[c] is None or 0.0 <= r[c] <= 1.0
    for pos in {r[0] for r in rows}:
        xs = [r for r in out if r["pos"] == pos]
        if len({r["x"] for r in xs}) > 1:
            assert min(r["x_scaled"] for r in xs) == 0.0 and max(r["x_scaled"] for r in xs) == 1.0


NAMES = st.sampled_from(["ann lee", "bo ray", "cy dee", None])


@SETTINGS
@given(
    st.lists(st.tuples(st.sampled_from(["t1", "t2", None]), NAMES), min_size=1, max_size=15),
    st.lists(st.tuples(st.sampled_from(["t1", "t2"]), NAMES, st.integers(1, 9)), max_size=15),
)
def test_match_cascade_keeps_every_left_row(spark, left_rows, right_rows):
    left = spark.createDataFrame(left_rows, "team string, name string")
    right = spark.createDataFrame(right_rows, "team string, name string, salary int")
    tiers = [("full", F.col("name"), F.col("name")), ("short", F.substring("name", 1, 1), F.substring("name", 1, 1))]
    out = match_cascade(left, right, "team", "team", tiers, ["salary"])
    assert out.count() == len(left_rows)


def made_up_polls(spark):
    rows = [poll(i, worked_coupon()) for i in range(1, 4)]
    rows += [poll(10 + i, price_coupon(d, h)) for i, (d, h) in enumerate([("1.9", "-4.5"), ("1.8", "-4.5"), ("1.9", None)])]
    rows += [poll(20, None), poll(21, '[{"path": [')]
    return spark.createDataFrame(rows, POLL_SCHEMA)


@SETTINGS
@given(st.integers(1, 6), st.randoms())
def test_histories_do_not_depend_on_partitioning(spark, parts, rnd):
    polls = made_up_polls(spark)
    shuffled = spark.createDataFrame(rnd.sample(polls.collect(), polls.count()), POLL_SCHEMA).repartition(parts)
    for build in (odds.odds_outcomes, odds.odds_events, odds.odds_price_changes):
        assert sorted(map(tuple, build(shuffled).collect()), key=repr) == sorted(
            map(tuple, build(polls).collect()), key=repr
        )
