"""The freshness report finds each source's newest fetch with content, also when
the newest fetches failed for more than a day."""

from __future__ import annotations

import os
import time
from datetime import datetime, timedelta, timezone

from slateworks.plans import reports
from slateworks.sources.landing import Archive

T0 = datetime(2025, 1, 10, 12, 0)


def write_source(spark, root, name, text, rows):
    spark.createDataFrame(rows, f"fetched_at timestamp, {text} string").write.parquet(f"{root}/{name}.parquet")


def test_last_fetch_with_content(spark, scratch):
    # Made-up fetch rows: text stands for a document, None for a failed fetch.
    rows = {
        "odds_polls": [(T0, "[]"), (T0 + timedelta(days=3), None)],
        "schedule_docs": [(T0, "{}"), (T0 + timedelta(hours=1), "{}")],
        "roster_docs": [(T0, None)],
    }
    for name, text in reports.FRESHNESS_SOURCES.items():
        write_source(spark, scratch, name, text, rows.get(name, [(T0, "x")]))
    got = {r["source"]: r["last_fetched_at"] for r in reports.last_fetches(Archive(spark, scratch)).collect()}
    assert got["odds_polls"] == T0
    assert got["schedule_docs"] == T0 + timedelta(hours=1)
    assert got["roster_docs"] is None
    assert got["depth_pages"] == T0
    bounded = reports.last_fetches(Archive(spark, scratch), T0 + timedelta(minutes=30)).collect()
    assert {r["source"]: r["last_fetched_at"] for r in bounded}["schedule_docs"] == T0


def test_default_time_does_not_depend_on_the_zone_of_the_driver(spark, scratch, monkeypatch):
    for name, text in reports.FRESHNESS_SOURCES.items():
        write_source(spark, scratch, name, text, [(T0, "x")])
    monkeypatch.setitem(os.environ, "TZ", "America/New_York")
    time.tzset()
    try:
        when = reports.resolve_as_of(Archive(spark, scratch), None)
    finally:
        monkeypatch.undo()
        time.tzset()
    assert when == T0.replace(tzinfo=timezone.utc)
