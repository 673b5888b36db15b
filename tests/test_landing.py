"""Which landed documents count as valid, and how copies are dropped."""

from __future__ import annotations

import pytest

from slateworks.plans import odds
from slateworks.sources.landing import parse_json
from slateworks.sources.schemas import COUPON_EVENTS_SCHEMA
from coupons import POLL_SCHEMA, poll, price_coupon


@pytest.mark.parametrize(
    ("body", "coupons"),
    [
        ('[{"events":[]},5]', 1),
        ("[1]", 0),
        (" [] ", 0),
        ('[{"events":[]}] xyz', None),
        ('[{"events":[]}] ]', None),
        ('[{"events":[]}], [1]', None),
        ('[{"events":[', None),
        ('{"events":[]}', None),
        (None, None),
    ],
)
def test_only_complete_arrays_are_valid(spark, body, coupons):
    # Made-up bodies; 5, 1 and the text after an array stand for deliberately odd feeds.
    row = parse_json(spark.createDataFrame([(body,)], "body string"), COUPON_EVENTS_SCHEMA, array=True).first()
    assert (None if row["doc"] is None else len(row["doc"])) == coupons


def test_bodies_are_not_shuffled_to_drop_copies(spark, scratch):
    rows = [poll(i, price_coupon("1.90", "x" * 2000, event=str(i))) for i in range(300)]
    spark.createDataFrame([*rows, rows[0]], POLL_SCHEMA).write.parquet(f"{scratch}/polls")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")  # well below the size of the polls
    try:
        lines = odds.odds_lines_flat(spark.read.parquet(f"{scratch}/polls"))
        assert lines.count() == 300
        plan = lines._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin" in plan
    assert "Exchange hashpartitioning" not in plan
