"""Column expressions used by the feed normalisers and boards.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none evaluates Python per row.
"""

from slateworks.functions.text import (
    canonical_matchup,
    child_count,
    initial_key,
    local_id,
    normalize_name,
    pair_key,
    parse_depth_slot,
    recode,
    split_name,
    strip_prefix,
    strip_rank,
    surrogate_id,
    utrim,
)
from slateworks.functions.time import (
    age_days,
    business_date,
    epoch_ms,
    parse_date_token,
    parse_long_date,
    parse_snapshot_id,
    utc_format,
)

__all__ = [
    "age_days",
    "business_date",
    "canonical_matchup",
    "child_count",
    "epoch_ms",
    "initial_key",
    "local_id",
    "normalize_name",
    "pair_key",
    "parse_date_token",
    "parse_depth_slot",
    "parse_long_date",
    "parse_snapshot_id",
    "recode",
    "split_name",
    "strip_prefix",
    "strip_rank",
    "surrogate_id",
    "utc_format",
    "utrim",
]
