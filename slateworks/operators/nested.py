"""Operators on nested rows: struct unnesting, child explosion, keyed objects.

All of them are narrow: they project or generate within a row, so they add
no shuffle and keep the input's partitioning.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_ILLEGAL = re.compile(r"[^0-9A-Za-z_]+")


def clean_name(name: str, sep: str = "_") -> str:
    """Column-safe name: runs of dots and other illegal characters become ``sep``."""
    return _ILLEGAL.sub(sep, name)


def _check_unique(names: Sequence[str]) -> None:
    seen: set[str] = set()
    for n in names:
        if n.lower() in seen:
            raise ValueError(f"flattening gives the column name {n!r} twice (Spark compares names ignoring case)")
        seen.add(n.lower())


def unnest_struct(df: DataFrame, cols: Sequence[str] | None = None, sep: str = "_") -> DataFrame:
    """Replace struct columns by their fields, named ``parent_child``.

    ``cols`` defaults to every struct column.  Plain columns come first, then
    the unnested fields in schema order.  Arrays are left intact, so the row
    count does not change.
    """
    structs = [f for f in df.schema.fields if isinstance(f.dataType, T.StructType)]
    if cols is not None:
        wanted = set(cols)
        structs = [f for f in structs if f.name in wanted]
    struct_names = {f.name for f in structs}
    plain = [F.col(f"`{f.name}`") for f in df.schema.fields if f.name not in struct_names]
    plain_names = [f.name for f in df.schema.fields if f.name not in struct_names]
    nested, nested_names = [], []
    for f in structs:
        for child in f.dataType.fields:
            name = clean_name(f"{f.name}{sep}{child.name}", sep)
            nested.append(F.col(f"`{f.name}`")[child.name].alias(name))
            nested_names.append(name)
    _check_unique(plain_names + nested_names)
    return df.select(*plain, *nested)


def flatten_structs(df: DataFrame, sep: str = "_") -> DataFrame:
    """Unnest structs level by level until none is left, in one ``select``."""
    exprs: list[Column] = []
    names: list[str] = []
    pending: list[tuple[Column, str, T.DataType]] = [
        (F.col(f"`{f.name}`"), f.name, f.dataType) for f in df.schema.fields
    ]
    plain: list[tuple[Column, str]] = []
    nested: list[tuple[Column, str]] = []
    level = 0
    while pending:
        nxt = []
        for col, name, dtype in pending:
            if isinstance(dtype, T.StructType):
                for child in dtype.fields:
                    nxt.append((col[child.name], clean_name(f"{name}{sep}{child.name}", sep), child.dataType))
            else:
                (plain if level == 0 else nested).append((col, name))
        pending = nxt
        level += 1
    for col, name in plain + nested:
        exprs.append(col.alias(name))
        names.append(name)
    _check_unique(names)
    return df.select(*exprs)


def keyed_values(map_col: Column | str, keep: Column | None = None):
    """Values of a dynamic-key object (a map), NULL values skipped; keys are discarded.

    ``keep`` is an optional predicate (a function of the value column).
    """
    m = F.col(map_col) if isinstance(map_col, str) else map_col
    return F.filter(F.map_values(m), lambda v: v.isNotNull() if keep is None else (v.isNotNull() & keep(v)))


def stack_keyed(df: DataFrame, map_col: str, outer: bool = False) -> DataFrame:
    """One row per non-NULL value of the map ``map_col``, its struct fields lifted."""
    keep = [F.col(f"`{c}`") for c in df.columns if c != map_col]
    gen = F.explode_outer if outer else F.explode
    exploded = df.select(*keep, gen(keyed_values(map_col)).alias("_value"))
    value_type = exploded.schema["_value"].dataType
    return exploded.select(*keep, *[F.col("_value")[f.name].alias(f.name) for f in value_type.fields])


def unpivot_sides(
    df: DataFrame,
    home: str,
    away: str,
    keep: Sequence[str],
    id_field: str,
    flag: str = "home_away_flag",
    opponent: str = "opponentId",
    labels: tuple[str, str] = ("home", "away"),
) -> DataFrame:
    """One row per side of each row: the side's struct fields, a side flag and
    the other side's ``id_field`` as ``opponent``.  A NULL side struct still
    gives its row, with NULL fields.
    """
    side_type = df.schema[home].dataType
    fields = [f.name for f in side_type.fields]

    def side(this: str, other: str, label: str) -> Column:
        return F.struct(
            *[F.col(this)[f].alias(f) for f in fields],
            F.lit(label).alias(flag),
            F.col(other)[id_field].alias(opponent),
        )

    sides = F.array(side(home, away, labels[0]), side(away, home, labels[1]))
    return df.select(*keep, F.inline(sides))
