"""Column expressions on small hand-made rows."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import functions as F

from slateworks.functions import (
    business_date,
    canonical_matchup,
    initial_key,
    local_id,
    normalize_name,
    pair_key,
    parse_date_token,
    parse_depth_slot,
    parse_long_date,
    split_name,
    strip_rank,
    surrogate_id,
    utc_format,
)


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_normalize_name_keeps_accents_jr_and_iv(spark):
    names = ["D'Arcy Vale III", "DArcy Vale", "Tam Brook Jr.", "Luka Perić", "Jean-Luc Okafor IV", "Otis Ii", None]
    assert one_col(spark, names, normalize_name) == [
        "darcy vale", "darcy vale", "tam brook jr", "luka perić", "jeanluc okafor iv", "otis", None,
    ]


def test_normalize_name_removes_unicode_punctuation(spark):
    assert one_col(spark, ["O’Rourke", "A.J. Stone"], normalize_name) == ["orourke", "aj stone"]


def test_strip_rank_trims_unicode_space(spark):
    values = ["Bay Owls (#3)", " Hill Foxes  ", "Team (#12) ", "No (#x)", None]
    assert one_col(spark, values, strip_rank) == ["Bay Owls", "Hill Foxes", "Team", "No (#x)", None]


def test_local_id_removes_event_id_everywhere(spark):
    df = spark.createDataFrame([("900-11", "900"), ("12-3124", "12"), ("x-1", None)], "c string, e string")
    assert [r[0] for r in df.select(local_id("c", "e")).collect()] == ["11", "34", None]


def test_canonical_matchup_orders_away_at_home(spark):
    df = spark.createDataFrame(
        [("Bay Owls (#3) @ Hill Foxes", True), ("Hill Foxes @ Bay Owls", False), ("Open Cup", True), ("A @ B", None)],
        "d string, a boolean",
    )
    assert [r[0] for r in df.select(canonical_matchup("d", "a")).collect()] == [
        "Bay Owls @ Hill Foxes", "Bay Owls @ Hill Foxes", "Open Cup @ Open Cup", None,
    ]


def test_parse_depth_slot(spark):
    cells = ["PG1 - A. Stone", "PG12 - B. Reed", "C - J. Vale", "Depth Charts", None]
    rows = one_col(spark, cells, parse_depth_slot)
    assert [tuple(r) if r else None for r in rows] == [
        ("PG", 1, "A. Stone"), ("PG", 12, "B. Reed"), ("C", None, "J. Vale"), (None, None, "Depth Charts"),
        (None, None, None),
    ]


def test_split_name_one_word_fills_both(spark):
    df = spark.createDataFrame([("Jo O'Rourke II",), ("Cher",), (None,)], "x string")
    first, last = split_name("x")
    assert [tuple(r) for r in df.select(first, last).collect()] == [("Jo", "O'Rourke II"), ("Cher", "Cher"), (None, None)]


def test_initial_key_and_pair_key(spark):
    df = spark.createDataFrame([("Ash", "Stone", "1", "2"), (None, "Stone", None, "2")], "f string, l string, h string, a string")
    rows = df.select(initial_key("f", "l"), pair_key("h", "a")).collect()
    assert [tuple(r) for r in rows] == [("A Stone", "1-2"), (None, None)]


def test_surrogate_id_is_stable_sha256_prefix(spark):
    import hashlib

    df = spark.createDataFrame([("AMF", "Jo Reed", "FEB 28, 1999")], "u string, p string, b string")
    got = df.select(surrogate_id("u", "p", "b")).first()[0]
    assert got == "dummy_" + hashlib.sha256(b"AMF|Jo Reed|FEB 28, 1999").hexdigest()[:16]


def test_dates_and_times(spark):
    df = spark.createDataFrame(
        [("01/15/2021 12:00:00 AM", "FEB 28, 1999", datetime(2021, 1, 16, 0, 30, tzinfo=timezone.utc))],
        "g string, b string, ts timestamp",
    )
    row = df.select(
        parse_date_token("g").cast("string"),
        parse_long_date("b"),
        business_date("ts").cast("string"),
        utc_format("ts", "yyyyMMddHHmmss"),
        utc_format("ts", "hh:mm"),
    ).first()
    assert tuple(row) == ("2021-01-15", "1999-02-28", "2021-01-15", "20210116003000", "12:30")


def test_unparseable_dates_are_null(spark):
    df = spark.createDataFrame([("13/45/2021 x", "FOO 1, 1999")], "g string, b string")
    assert tuple(df.select(parse_date_token("g"), parse_long_date("b")).first()) == (None, None)
