"""Projection, join and union helpers used across the feeds and boards."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def select_present(df: DataFrame, names: Sequence[str], drop: bool = False) -> DataFrame:
    """Keep (or, with ``drop=True``, remove) only those listed columns that exist."""
    present = [n for n in names if n in df.columns]
    if drop:
        return df.drop(*present)
    return df.select(*[F.col(f"`{n}`") for n in present])


def translate_keys(
    df: DataFrame,
    xref: DataFrame,
    src: str,
    xref_src: str,
    xref_dst: str,
    out: str,
    how: str = "left",
) -> DataFrame:
    """Translate ``df[src]`` to another provider's id through a crosswalk.

    The crosswalk is small; adaptive execution broadcasts it when its
    measured size is under the broadcast threshold and falls back to a
    shuffle join otherwise.  A NULL key never matches; NULL crosswalk values
    are not translations.  A source id mapped twice gives two rows, as in
    any equi-join.
    """
    x = xref.where(F.col(xref_src).isNotNull() & F.col(xref_dst).isNotNull()).select(
        F.col(xref_src).alias("_x_src"), F.col(xref_dst).alias(out)
    )
    return df.join(x, df[src] == x["_x_src"], how).drop("_x_src")


def join_roles(
    fact: DataFrame,
    dim: DataFrame,
    keys: Sequence[str],
    role_col: str,
    roles: Mapping[str, str],
    fields: Sequence[str],
) -> DataFrame:
    """Left-join ``dim`` once per role, its ``fields`` prefixed by the role's prefix.

    ``roles`` maps a value of ``dim[role_col]`` to a column prefix, e.g.
    ``{"home": "home_", "away": "away_"}``.
    """
    out = fact
    for value, prefix in roles.items():
        side = dim.where(F.col(role_col) == value).select(
            *[F.col(k).alias(f"_r_{k}") for k in keys], *[F.col(f).alias(f"{prefix}{f}") for f in fields]
        )
        cond = reduce(lambda a, b: a & b, [out[k] == side[f"_r_{k}"] for k in keys])
        out = out.join(side, cond, "left").drop(*[f"_r_{k}" for k in keys])
    return out


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Bag union by column name."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def union_fill(frames: Sequence[DataFrame]) -> DataFrame:
    """Union of different schemas; missing columns become NULL."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def union_distinct(frames: Sequence[DataFrame]) -> DataFrame:
    """Set union by column name."""
    return union_all(frames).distinct()
