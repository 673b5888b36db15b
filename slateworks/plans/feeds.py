"""Catalogue of the fields in the landed JSON feeds.

The feeds are undocumented and change without notice.  Each body is walked once
inside its task and gives its distinct field paths with their types; only counts
and times per path are shuffled.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from slateworks.operators.relational import union_all
from slateworks.sources.landing import distinct_payloads

JSON_SOURCES = ("odds_polls", "schedule_docs", "roster_docs", "slate_docs", "salary_docs", "projection_docs", "scoreboard_docs")
_TYPES = {dict: "object", list: "array", str: "string", float: "number", bool: "boolean", type(None): "null"}


def _no_number(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def fields_of(body: str | None) -> list[tuple[str, str]]:
    """Distinct ``(path, type)`` of every value in a JSON text; none if it is not complete, valid JSON.

    ``$`` is the whole body, ``.key`` a member and ``[]`` an element.  Keys that
    start with a digit are ids, not names, and are written ``*``.
    """
    try:
        # Only types matter, so numbers of any length are read as 0.
        root = json.loads(body or "", parse_int=lambda _: 0.0, parse_float=lambda _: 0.0, parse_constant=_no_number)
    except ValueError:
        return []
    found, left = {}, [("$", root)]
    while left:
        path, value = left.pop()
        found[path, _TYPES[type(value)]] = None
        if isinstance(value, dict):
            left += [(f"{path}.{'*' if '0' <= key[:1] <= '9' else key}", member) for key, member in value.items()]
        elif isinstance(value, list):
            left += [(f"{path}[]", element) for element in value]
    return list(found)


@F.pandas_udf(ArrayType(StructType().add("path", StringType()).add("json_type", StringType())))
def _fields_udf(bodies: pd.Series) -> pd.Series:
    return bodies.map(lambda body: [{"path": path, "json_type": kind} for path, kind in fields_of(body)])


def feed_fields(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per source, field path and JSON type: the payloads that have it and when it was first and last seen.

    Landed copies of a payload count once.
    """
    found = [
        distinct_payloads(table)
        .select(F.lit(name).alias("source"), "fetched_at", F.inline(_fields_udf("body")))
        .groupBy("source", "path", "json_type")
        .agg(F.count(F.lit(1)).alias("payloads"), F.min("fetched_at").alias("first_seen_at"), F.max("fetched_at").alias("last_seen_at"))
        for name, table in tables.items()
    ]
    return union_all(found)
