"""Helpers for nested rows and uneven columns, on made-up rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from slateworks.functions import recode
from slateworks.operators import flatten_structs, select_present, stack_keyed, union_fill, unnest_struct

NESTED = "id int, team struct<id:string, home:struct<city:string>>, tags array<string>"


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def test_structs_unnest_one_level_or_all(spark):
    df = spark.createDataFrame([(1, ("t", ("Elm",)), ["a", "b"]), (2, None, None)], NESTED)
    one = unnest_struct(df)
    assert one.columns == ["id", "tags", "team_id", "team_home"]
    assert rows_of(one.select("team_id", "team_home.city")) == [("t", "Elm"), (None, None)]
    every = flatten_structs(df)
    assert every.columns == ["id", "tags", "team_id", "team_home_city"]
    assert rows_of(every) == [(1, ["a", "b"], "t", "Elm"), (2, None, None, None)]


def test_unnesting_refuses_clashing_names(spark):
    df = spark.createDataFrame([(1, (2,))], "a_b int, a struct<B:int>")
    for flatten in (unnest_struct, flatten_structs):
        with pytest.raises(ValueError, match="twice"):
            flatten(df)


def test_keyed_objects_stack_their_values(spark):
    df = spark.createDataFrame(
        [(1, {"x": ("p", 1.0), "y": None}), (2, {}), (3, None)], "id int, stats map<string, struct<name:string, value:double>>"
    )
    assert rows_of(stack_keyed(df, "stats")) == [(1, "p", 1.0)]
    assert rows_of(stack_keyed(df, "stats", outer=True).orderBy("id")) == [(1, "p", 1.0), (2, None, None), (3, None, None)]


def test_uneven_columns(spark):
    left, right = spark.createDataFrame([(1, "a")], "id int, x string"), spark.createDataFrame([(2, "b")], "id int, y string")
    assert rows_of(union_fill([left, right]).orderBy("id")) == [(1, "a", None), (2, None, "b")]
    assert select_present(left, ["y", "x"]).columns == ["x"]
    assert select_present(left, ["y", "x"], drop=True).columns == ["id"]


def test_recode_maps_listed_values(spark):
    df = spark.createDataFrame([("H",), ("A",), ("?",), (None,)], "t string")
    names = {"H": "home", "A": "away"}
    got = rows_of(df.select(recode("t", names), recode("t", names, F.lit("other"))))
    assert got == [("home", "home"), ("away", "away"), ("?", "other"), (None, "other")]
