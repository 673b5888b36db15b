"""Market reports and salary changes, checked against plain-Python versions."""

from __future__ import annotations

import json
from datetime import timedelta

import pandas as pd
import pytest
from pyspark.sql import functions as F

from coupons import POLL_SCHEMA, poll, price_coupon, worked_coupon
from slateworks import jobs
from slateworks.plans import fantasy, markets, odds


def business_day(ts):
    return (pd.Timestamp(ts) - timedelta(hours=5)).date()


def brute_force_coverage(raw: pd.DataFrame) -> dict:
    """(league, day) -> (polls, rejected, events, outcomes), in plain Python."""
    groups: dict = {}
    for row in raw.drop_duplicates("payload_id").itertuples():
        g = groups.setdefault((row.unit, business_day(row.fetched_at)), [set(), set(), set(), set()])
        g[0].add(row.payload_id)
        coupons = None
        if row.body is not None and row.body.lstrip().startswith("["):
            try:
                coupons = json.loads(row.body)
            except ValueError:
                coupons = None
        if coupons is None:
            g[1].add(row.payload_id)
            continue
        for c in coupons:
            for e in (c or {}).get("events") or []:
                e = e or {}
                if e.get("id") is not None:
                    g[2].add(str(e["id"]))
                for grp in e.get("displayGroups") or []:
                    for m in (grp or {}).get("markets") or []:
                        for o in (m or {}).get("outcomes") or []:
                            if (o or {}).get("id") is not None:
                                g[3].add(str(o["id"]))
    return {k: tuple(len(s) for s in v) for k, v in groups.items()}


def coverage_of(df) -> dict:
    return {
        (r["league_link"], r["day"]): (r["polls"], r["rejected_polls"], r["events"], r["outcomes"])
        for r in df.collect()
    }


def test_coverage_of_made_up_polls(spark):
    copy = poll(1, worked_coupon())
    rows = [
        copy, copy, poll(2, worked_coupon()), poll(3, None), poll(4, '[{"events": [{"id": "9"'),
        poll(5, '{"events": []}'), poll(6, price_coupon("1.9", None, event="800"), unit="/hoops/other"),
    ]
    out = markets.league_odds_coverage(spark.createDataFrame(rows, POLL_SCHEMA))
    assert out.columns == markets.COVERAGE_COLUMNS
    got = coverage_of(out)
    day = business_day(rows[0][2])
    assert got == {("/hoops/pro", day): (5, 3, 2, 6), ("/hoops/other", day): (1, 0, 1, 1)}
    shares = {r["league_link"]: r["rejected_share"] for r in out.collect()}
    assert shares == {"/hoops/pro": 0.6, "/hoops/other": 0.0}


@pytest.mark.parametrize("archive", ["sf0.001", "odd"])
def test_coverage_matches_brute_force(spark, data_dir, archive):
    raw = pd.read_parquet(f"{data_dir}/{archive}/odds_polls.parquet")
    got = coverage_of(jobs.league_odds_coverage(spark, f"{data_dir}/{archive}"))
    assert got == brute_force_coverage(raw)


def test_daily_movement_of_made_up_prices(spark):
    # Prices move 2.0 -> 2.1 -> 2.0 on the first day and once more on the next.
    prices = [("2.0", 0), ("2.0", 10), ("2.1", 20), ("2.0", 30), ("2.2", 60 * 24)]
    rows = [poll(i, price_coupon(d, None), minutes=m) for i, (d, m) in enumerate(prices)]
    changes = odds.odds_price_changes(spark.createDataFrame(rows, POLL_SCHEMA))
    out = markets.line_movement_by_day(changes).orderBy("day").collect()
    assert [(r["opening_decimal"], r["closing_decimal"], r["price_moves"]) for r in out] == [
        ("2.0", "2.0", 2),
        ("2.2", "2.2", 1),
    ]
    assert out[0]["first_change_at"] < out[0]["last_change_at"]


def brute_force_movement(changes: pd.DataFrame) -> dict:
    identity = odds.CHANGE_IDENTITY
    changes = changes.assign(day=changes["timestamp"].map(business_day))
    firsts = changes.groupby(identity, dropna=False)["timestamp"].min()
    out = {}
    for key, g in changes.groupby([*identity, "day"], dropna=False):
        ordered = g.sort_values(["timestamp", "price_decimal", "price_handicap", "price_american", "price_id"],
                                na_position="first")
        polls = g["timestamp"].nunique()
        first = firsts.loc[key[:-1]]
        moves = polls - int(first == ordered["timestamp"].iloc[0])
        out[tuple(None if pd.isna(k) else k for k in key)] = (
            ordered["price_decimal"].iloc[0], ordered["price_decimal"].iloc[-1], moves
        )
    return out


def test_daily_movement_matches_brute_force(spark, data_dir):
    polls = spark.read.parquet(f"{data_dir}/sf0.001/odds_polls.parquet")
    changes = odds.odds_price_changes(polls)
    expected = brute_force_movement(changes.toPandas())
    got = {
        tuple(r[c] for c in [*odds.CHANGE_IDENTITY, "day"]): (r["opening_decimal"], r["closing_decimal"], r["price_moves"])
        for r in markets.line_movement_by_day(changes).collect()
    }
    assert len(got) == len(expected)
    assert got == {k: tuple(None if pd.isna(x) else x for x in v) for k, v in expected.items()}


SNAP = fantasy.SNAPSHOT_SCHEMA


def test_salary_changes_of_made_up_snapshots(spark):
    rows = [
        ("20250101120000", "g1", "Al", "Bee", "Al Bee", "A. Bee", "7", "PG", "1", "None", 5000, "d1"),
        ("20250101120000", "g1", "Al", "Bee", "Al Bee", "A. Bee", "7", "UTIL", "1", "None", 7500, "d2"),
        ("20250102120000", "g2", "Al", "Bee", "Al Bee", "A. Bee", "7", "PG", "1", "None", 5000, "d3"),
        ("20250103120000", "g3", "Al", "Bee", "Al Bee", "A. Bee", "7", "PG", "1", "O", 5200, "d4"),
        ("2025bad", "g4", "Al", "Bee", "Al Bee", "A. Bee", "7", "PG", "1", "None", 9999, "d5"),
        ("20250101120000", "g1", "Cy", "Dee", "Cy Dee", "C. Dee", "8", "C", "2", "None", 3000, "d6"),
        ("20250103120000", "g3", "Cy", "Dee", "Cy Dee", "C. Dee", "8", "C", "2", "None", 3100, "d7"),
    ]
    out = fantasy.salary_changes(spark.createDataFrame(rows, SNAP))
    assert out.columns == fantasy.SALARY_CHANGE_COLUMNS
    got = {(r["playerId"], r["previous_snapshot_id"], r["snapshot_id"], r["salary_change"], r["status"])
           for r in out.collect()}
    assert got == {
        ("7", "20250102120000", "20250103120000", 200, "O"),
        ("8", "20250101120000", "20250103120000", 100, "None"),
    }


def test_salary_changes_match_brute_force(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    snaps = fantasy.salary_snapshots(
        spark.read.parquet(f"{root}/salary_docs.parquet"), spark.read.parquet(f"{root}/slate_docs.parquet")
    ).toPandas()
    snaps = snaps[snaps["playerId"].notna()]
    per_list = (
        snaps.sort_values(["salary", "status"], na_position="first")
        .groupby(["playerId", "snapshot_id", "draftGroupId"])
        .head(1)
        .sort_values(["playerId", "snapshot_id", "draftGroupId"])
    )

    def same(a, b):
        return (pd.isna(a) and pd.isna(b)) or a == b

    expected = set()
    for pid, g in per_list.groupby("playerId"):
        prev = None
        for r in g.itertuples():
            if prev is not None and not (same(r.salary, prev.salary) and same(r.status, prev.status)):
                change = None if pd.isna(r.salary) or pd.isna(prev.salary) else int(r.salary - prev.salary)
                expected.add((pid, prev.snapshot_id, r.snapshot_id, change))
            prev = r
    got = {
        (r["playerId"], r["previous_snapshot_id"], r["snapshot_id"], r["salary_change"])
        for r in jobs.salary_changes(spark, root).collect()
    }
    assert expected and got == expected


def test_salary_changes_keep_no_first_listing(spark, data_dir):
    out = jobs.salary_changes(spark, f"{data_dir}/odd")
    assert out.where(F.col("previous_snapshot_id").isNull()).count() == 0
