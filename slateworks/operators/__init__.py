"""Reusable DataFrame operators."""

from slateworks.operators.history import (
    changes_between_polls,
    first_landed,
    first_per_key,
    first_seen,
    latest_per_key,
)
from slateworks.operators.matching import match_cascade
from slateworks.operators.nested import (
    flatten_structs,
    keyed_values,
    stack_keyed,
    unnest_struct,
    unpivot_sides,
)
from slateworks.operators.ranking import minmax_scale, rank_within, top_k_per_group
from slateworks.operators.relational import (
    join_roles,
    select_present,
    translate_keys,
    union_all,
    union_distinct,
    union_fill,
)

__all__ = [
    "changes_between_polls",
    "first_landed",
    "first_per_key",
    "first_seen",
    "flatten_structs",
    "join_roles",
    "keyed_values",
    "latest_per_key",
    "match_cascade",
    "minmax_scale",
    "rank_within",
    "select_present",
    "stack_keyed",
    "top_k_per_group",
    "translate_keys",
    "union_all",
    "union_distinct",
    "union_fill",
    "unnest_struct",
    "unpivot_sides",
]
