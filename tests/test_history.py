"""Insert-only history, replays, poll-by-poll loads and price changes."""

from __future__ import annotations

import glob
import os
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from coupons import POLL_SCHEMA, poll, price_coupon, worked_coupon
from slateworks.operators.history import changes_between_polls
from slateworks.plans import odds
from slateworks.sources.sinks import append_new, key_part, laid_out, unseen_rows

# One outcome polled five times with the same price id (prices made up).
MOVES = [("1.90", "-4.5"), ("1.90", "-4.5"), ("1.90", "-5.5"), ("1.80", "-5.5"), ("1.90", "-5.5")]


def move_polls(spark, moves=MOVES, price_id="p"):
    rows = [poll(i + 1, price_coupon(d, h, price_id)) for i, (d, h) in enumerate(moves)]
    return spark.createDataFrame(rows, POLL_SCHEMA)


def rows_of(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_default_history_stores_new_keys_only(spark):
    outcomes = odds.odds_outcomes(move_polls(spark))
    got = rows_of(outcomes, ["price_decimal", "price_handicap"])
    assert got == [("1.80", "-5.5"), ("1.90", "-4.5")]
    latest = odds.latest_prices(outcomes).collect()
    assert [(r["price_decimal"], r["price_handicap"]) for r in latest] == [("1.80", "-5.5")]


def test_changes_mode_keeps_every_move(spark):
    changes = odds.odds_price_changes(move_polls(spark))
    got = sorted((r["timestamp"].minute, r["price_decimal"], r["price_handicap"]) for r in changes.collect())
    assert got == [(1, "1.90", "-4.5"), (3, "1.90", "-5.5"), (4, "1.80", "-5.5"), (5, "1.90", "-5.5")]


def test_null_price_id_polled_twice_is_stored_once(spark):
    rows = [poll(1, price_coupon("2.00", None, None)), poll(2, price_coupon("2.00", None, None))]
    outcomes = odds.odds_outcomes(spark.createDataFrame(rows, POLL_SCHEMA))
    assert outcomes.count() == 1


def test_line_movement_open_and_latest(spark):
    (row,) = odds.line_movement(odds.odds_outcomes(move_polls(spark))).collect()
    assert (row["open_price_decimal"], row["latest_price_decimal"], row["stored_rows"]) == ("1.90", "1.80", 2)


def test_first_load_replay_and_poll_by_poll_equal_backfill(spark, scratch):
    polls = move_polls(spark).unionByName(spark.createDataFrame([poll(9, worked_coupon())], POLL_SCHEMA))
    backfill = {name: df for name, df in odds.odds_history_tables(polls).items()}

    one_shot = f"{scratch}/one_shot"
    odds.load_odds_history(spark, polls, one_shot)
    odds.load_odds_history(spark, polls, one_shot)  # a rerun adds nothing

    stepwise = f"{scratch}/stepwise"
    for (pid,) in sorted(polls.select("payload_id").collect(), key=lambda r: int(r[0].split("-")[1])):
        odds.load_odds_history(spark, polls.where(F.col("payload_id") == pid), stepwise)

    for name, expected in backfill.items():
        want = sorted(expected.collect())
        assert sorted(odds.read_history(spark, one_shot, name).select(*expected.columns).collect()) == want, name
        assert sorted(odds.read_history(spark, stepwise, name).select(*expected.columns).collect()) == want, name


def test_late_landing_keeps_the_first_landed_time(spark):
    early_landing = poll(2, price_coupon("1.90", "-4.5"))
    late = poll(1, price_coupon("1.90", "-4.5"), late_minutes=60)
    polls = spark.createDataFrame([early_landing, late], POLL_SCHEMA)
    streamed = odds.odds_history_tables(polls, landed_order=True)["outcomes"].collect()
    batch = odds.odds_history_tables(polls)["outcomes"].collect()
    assert [r["timestamp"].minute for r in streamed] == [2]
    assert [r["timestamp"].minute for r in batch] == [1]


def test_rejected_payloads_append_once(spark, scratch):
    polls = spark.createDataFrame([poll(1, None), poll(2, "[{"), poll(3, worked_coupon())], POLL_SCHEMA)
    odds.load_odds_history(spark, polls, scratch)
    odds.load_odds_history(spark, polls, scratch)
    rejected = spark.read.parquet(f"{scratch}/rejected_payloads")
    assert rows_of(rejected, ["payload_id", "reason"]) == [("poll-1", "missing"), ("poll-2", "unparseable")]


def brute_force_changes(rows, identity, compare, ts="fetched_at"):
    """(identity, ts) of every poll kept by the change rule, in plain Python."""
    polls: dict = {}
    for r in rows:
        polls.setdefault(tuple(r[c] for c in identity), {}).setdefault(r[ts], set()).add(tuple(r[c] for c in compare))
    kept = set()
    for key, by_time in polls.items():
        prev = None
        for t in sorted(by_time):
            if prev is None or by_time[t] != prev:
                kept.add((key, t))
            prev = by_time[t]
    return kept


def test_changes_across_hour_buckets_match_brute_force(spark):
    base = datetime(2021, 1, 15, 10, 50, tzinfo=timezone.utc)
    # Made-up prices of two lines; the second has a NULL identity field.
    moves = [
        ("a", "x", 0, "2.0"), ("a", "x", 5, "2.0"), ("a", "x", 12, "2.1"), ("a", "x", 70, "2.1"),
        ("a", "x", 190, "2.0"), ("a", "x", 191, "2.0"), ("a", "x", 195, "2.1"),
        ("b", None, 0, "1.5"), ("b", None, 0, "1.6"), ("b", None, 65, "1.6"), ("b", None, 66, "1.5"),
        ("b", None, 125, "1.5"),
    ]
    rows = [(o, g, base + timedelta(minutes=m), d) for o, g, m, d in moves]
    df = spark.createDataFrame(rows, "outcome string, grp string, fetched_at timestamp, price string")
    got = {
        ((r["outcome"], r["grp"]), r["timestamp"])
        for r in changes_between_polls(df, ["outcome", "grp"], ["price"]).collect()
    }
    expected = brute_force_changes(df.collect(), ["outcome", "grp"], ["price"])
    assert got == expected
    assert len(expected) == 7


def test_price_changes_match_brute_force(spark, data_dir):
    polls = spark.read.parquet(f"{data_dir}/sf0.001/odds_polls.parquet")
    compare = ["price_decimal", "price_handicap", "price_american", "price_id"]
    rows = odds.outcome_rows(polls).select(*odds.CHANGE_IDENTITY, *compare, "fetched_at").collect()
    expected = brute_force_changes(rows, odds.CHANGE_IDENTITY, compare)
    got = {
        (tuple(r[c] for c in odds.CHANGE_IDENTITY), r["timestamp"])
        for r in odds.odds_price_changes(polls).collect()
    }
    assert got == expected


def test_incremental_load_reads_new_and_late_polls(spark, scratch):
    # Made-up polls; each lands when fetched unless it is late.
    first = [poll(1, price_coupon("1.90", None)), poll(2, price_coupon("1.80", None)), poll(3, price_coupon("1.70", None))]
    odds.load_new_polls(spark, spark.createDataFrame(first, POLL_SCHEMA), f"{scratch}/odds")
    assert odds.read_history(spark, f"{scratch}/odds", "outcomes").count() == 3

    # Poll 5 turns up now, though it says that it landed before poll 3; poll 4 is new.
    later = [*first, poll(4, price_coupon("1.60", None)), poll(5, price_coupon("1.50", None), minutes=2)]
    landed = spark.createDataFrame(later, POLL_SCHEMA)
    assert {r["payload_id"] for r in odds.unloaded_polls(spark, landed, f"{scratch}/odds").collect()} == {"poll-4", "poll-5"}
    for _ in range(2):  # loading again adds nothing
        odds.load_new_polls(spark, landed, f"{scratch}/odds")
        rows = odds.read_history(spark, f"{scratch}/odds", "outcomes").collect()
        assert sorted(r["price_decimal"] for r in rows) == ["1.50", "1.60", "1.70", "1.80", "1.90"]
    # Another league in the same folder starts from the first poll.
    assert odds.unloaded_polls(spark, landed, f"{scratch}/odds", "NHL").count() == 5


def test_all_league_history_is_partitioned_by_league_and_key(spark, scratch):
    polls = spark.createDataFrame([poll(1, price_coupon("1.90", None)), poll(2, price_coupon("2.10", None, event="8", league="NHL"))], POLL_SCHEMA)
    odds.load_odds_history(spark, polls, f"{scratch}/odds", league=None)
    stored = spark.read.parquet(f"{scratch}/odds/outcomes")
    assert stored.columns[-2:] == ["league", "key_part"]
    assert stored.count() == 2


def test_summary_counts_stored_rows_by_league_and_day(spark, scratch):
    # Made-up coupons: two leagues list the same event in the first poll; the last poll is the next day's.
    shared, other = price_coupon("1.90", None), price_coupon("1.90", None, league="NHL")
    other[0]["path"][0]["link"] = "/ice"
    polls = [poll(1, shared + other), poll(2, "[{"), poll(3, price_coupon("2.10", None), minutes=24 * 60)]
    for _ in range(2):  # loading again adds nothing
        odds.load_odds_history(spark, spark.createDataFrame(polls, POLL_SCHEMA), f"{scratch}/odds", league=None)
        got = {
            (r["table_name"], r["path_link"], r["first_seen_date"].day): r["stored_rows"]
            for r in odds.stored_history_summary(spark, f"{scratch}/odds").collect()
        }
        once = {(name, link, 15): 1 for name in odds.HISTORY_TABLES for link in ("/hoops/pro", "/ice")}
        assert got == {**once, ("outcomes", "/hoops/pro", 16): 1}
    assert odds.read_history(spark, f"{scratch}/odds", "event_competitors").count() == 1


def test_load_without_polls_leaves_readable_tables(spark, scratch):
    for rows in ([], [poll(1, price_coupon("1.90", None))]):
        odds.load_odds_history(spark, spark.createDataFrame(rows, POLL_SCHEMA), scratch)
        assert odds.read_history(spark, scratch, "outcomes").count() == len(rows)


def test_line_history_keeps_every_step(spark):
    # Made-up moneyline prices: a move, no change, a price that is no number, and a move back.
    prices = ["1.90", "1.80", "1.80", "n/a", "1.90"]
    polls = spark.createDataFrame([poll(i, price_coupon(p, None)) for i, p in enumerate(prices)], POLL_SCHEMA)
    links = spark.createDataFrame([("g1", "700")], "gameId string, event_id string")
    rows = odds.game_line_history(polls, links).orderBy("timestamp").collect()
    assert [(r["gameId"], r["market"], r["side"], r["odds"]) for r in rows] == [("g1", "Moneyline", "home", x) for x in (1.9, 1.8, 1.9)]


def test_narrowed_append_treats_null_ids_as_equal(spark, scratch):
    schema = "event_id string, outcome_id string, price string"
    stored = spark.createDataFrame([(None, "o1", "1.5"), ("e1", "o2", "2.0")], schema)
    append_new(spark, stored, f"{scratch}/h", ["event_id", "outcome_id"], narrow_by="event_id")
    batch = spark.createDataFrame([(None, "o1", "1.6"), ("e1", "o2", "2.1"), ("e2", "o3", "1.9"), (None, "o4", "1.1")], schema)
    new = {(r["event_id"], r["outcome_id"]) for r in unseen_rows(spark, batch, f"{scratch}/h", ["event_id", "outcome_id"], "event_id").collect()}
    assert new == {("e2", "o3"), (None, "o4")}


def test_a_small_append_reads_only_the_parts_it_touches(spark, scratch):
    schema, path = "event_id string, price string", f"{scratch}/h"
    keys = ["event_id", "price"]
    append_new(spark, spark.createDataFrame([(f"e{i}", "1.5") for i in range(200)] + [(None, "1.5")], schema), path, keys, narrow_by="event_id", parts=16)
    batch = spark.createDataFrame([("e7", "1.5"), ("e7", "1.6"), (None, "1.5")], schema)
    touched = {row[0] for row in batch.select(key_part("event_id", 16)).distinct().collect()}
    files = glob.glob(f"{path}/key_part=*/*.parquet")
    unread = [file for file in files if int(file.split("key_part=")[1].split("/")[0]) not in touched]
    assert len(unread) >= 14
    for file in unread:  # reading one of these would now fail
        with open(file, "wb") as out:
            out.write(b"not a table")
        os.path.exists(crc := f"{os.path.dirname(file)}/.{os.path.basename(file)}.crc") and os.remove(crc)
    new = unseen_rows(spark, batch, path, keys, "event_id", 16).collect()
    assert [tuple(row) for row in new] == [("e7", "1.6")]


def test_small_parts_are_written_by_many_tasks(spark, scratch):
    rows = spark.createDataFrame([(f"e{i}", "1.5") for i in range(400)], "event_id string, price string")
    append_new(spark, rows, f"{scratch}/h", ["event_id", "price"], narrow_by="event_id", parts=64)
    files = glob.glob(f"{scratch}/h/key_part=*/*.parquet")
    assert len(files) == len({os.path.dirname(file) for file in files}) > 50  # one file a part
    assert len({os.path.basename(file).split("-")[1] for file in files}) == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_append_finds_keys_in_a_table_of_more_parts(spark, scratch):
    schema, keys = "event_id string, price string", ["event_id", "price"]
    rows = spark.createDataFrame([(f"e{i}", "1.5") for i in range(100)] + [(None, "1.5")], schema)
    append_new(spark, rows, f"{scratch}/h", keys, narrow_by="event_id", parts=64)
    batch = rows.union(spark.createDataFrame([("e7", "1.6")], schema))
    assert [tuple(row) for row in unseen_rows(spark, batch, f"{scratch}/h", keys, "event_id", 16).collect()] == [("e7", "1.6")]


def test_first_rows_are_picked_where_they_are_written(spark, scratch):
    schema = "league string, event_id string, price string, seen int"
    rows = [("a", "e1", "1.5", 2), ("a", "e1", "1.6", 1), ("a", "e1", "1.7", 1), ("c", None, "1.5", 3), ("c", None, "1.6", 4), ("b", "e1", "1.5", None)]
    batch, keys = spark.createDataFrame(rows, schema), ["league", "event_id"]
    ready, partition_by = laid_out(batch, keys, ["league"], "event_id", 16, first_by="seen")
    assert partition_by == ["league", "key_part"]
    assert ready._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    for _ in range(2):  # a rerun adds nothing
        append_new(spark, batch, f"{scratch}/h", keys, ["league"], "event_id", 16, first_by="seen")
    stored = spark.read.parquet(f"{scratch}/h").select("event_id", "price", "seen").collect()
    assert sorted(map(tuple, stored), key=str) == [("e1", "1.6", 1), ("e1", "1.7", 1), (None, "1.5", 3)]


def test_stored_outcomes_keep_all_rows_of_the_first_poll(spark, scratch):
    # Made-up prices: one key with two handicaps in its first poll, and another handicap and a repeat later.
    rows = [poll(2, price_coupon("1.90", "-5.5", None)), poll(1, price_coupon("1.90", "-4.5", None)), poll(1, price_coupon("1.90", None, None))]
    polls = spark.createDataFrame(rows + rows[:2], POLL_SCHEMA)
    odds.load_odds_history(spark, polls, scratch)
    columns = [*odds.OUTCOME_COLUMNS, "timestamp"]
    stored, expected = (sorted(map(tuple, df.select(columns).collect()), key=str) for df in (odds.read_history(spark, scratch, "outcomes"), odds.odds_outcomes(polls)))
    assert stored == expected and len(stored) == 2
