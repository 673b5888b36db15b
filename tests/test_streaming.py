"""Streams equal their batch counterparts, across restarts and replays."""

from __future__ import annotations

from coupons import POLL_SCHEMA, poll, price_coupon, worked_coupon
from slateworks.plans import odds
from slateworks.streaming import current_prices, latest_state, follow_history, read_landed_stream, stream_history, stream_latest

MOVES = [("1.90", "-4.5"), ("1.80", "-4.5"), ("1.90", "-4.5"), ("1.70", "-5.5")]


def land(spark, folder, rows):
    """Write each poll as its own landed file, in landing order."""
    for i, row in enumerate(rows):
        spark.createDataFrame([row], POLL_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def all_polls():
    rows = [poll(i + 1, price_coupon(d, h)) for i, (d, h) in enumerate(MOVES)]
    rows.append(poll(9, worked_coupon()))
    rows.append(poll(10, "[truncated"))
    rows.insert(2, rows[1])  # a landed copy
    return rows


def test_stream_history_restart_equals_batch(spark, scratch):
    landing, tables, ckpt = f"{scratch}/landing", f"{scratch}/tables", f"{scratch}/ckpt"
    rows = all_polls()
    land(spark, landing, rows[:3])
    stream_history(read_landed_stream(spark, landing, max_files_per_trigger=1), tables, ckpt).awaitTermination()
    land(spark, landing, rows[3:])
    stream_history(read_landed_stream(spark, landing, max_files_per_trigger=2), tables, ckpt).awaitTermination()
    stream_history(read_landed_stream(spark, landing), tables, ckpt).awaitTermination()  # nothing new

    batch = odds.odds_history_tables(spark.createDataFrame(rows, POLL_SCHEMA), landed_order=True)
    for name, expected in batch.items():
        got = odds.read_history(spark, tables, name).select(*expected.columns)
        assert sorted(got.collect()) == sorted(expected.collect()), name
    rejected = spark.read.parquet(f"{tables}/rejected_payloads").collect()
    assert [r["payload_id"] for r in rejected] == ["poll-10"]

    ckpt2 = f"{scratch}/ckpt_latest"
    assert current_prices(spark, ckpt2).count() == 0
    stream_latest(spark, f"{tables}/outcomes", ckpt2).awaitTermination()
    streamed = current_prices(spark, ckpt2)
    expected = latest_state(odds.read_history(spark, tables, "outcomes"))
    assert sorted(streamed.collect()) == sorted(expected.select(*streamed.columns).collect())


def test_history_does_not_depend_on_how_files_are_cut(spark, scratch):
    # The same prices in two polls each; files hold them out of landing order.
    rows = [poll(i, price_coupon(d, None), late_minutes=90 * (i % 3)) for i, d in enumerate(["1.90", "1.80", "1.70"] * 4)]
    order = [7, 2, 9, 4, 11, 0, 5, 10, 1, 8, 3, 6]
    land(spark, f"{scratch}/landing", [rows[i] for i in order])
    expected = odds.history_table(spark.createDataFrame(rows, POLL_SCHEMA), "outcomes", landed_order=True)
    for files in (1, 64):
        tables = f"{scratch}/tables-{files}"
        follow_history(spark, f"{scratch}/landing", tables, f"{scratch}/ckpt-{files}", files_per_trigger=files).awaitTermination()
        got = odds.read_history(spark, tables, "outcomes").select(*expected.columns)
        assert sorted(map(str, got.collect())) == sorted(map(str, expected.collect()))

    late = [poll(20, price_coupon("1.60", None)), poll(21, price_coupon("1.90", None), minutes=0)]
    land(spark, f"{scratch}/landing", late)
    follow_history(spark, f"{scratch}/landing", tables, f"{scratch}/ckpt-64", files_per_trigger=1).awaitTermination()
    after = odds.read_history(spark, tables, "outcomes").select(*expected.columns)
    assert after.count() == expected.count() + 1 and after.intersect(expected).count() == expected.count()
