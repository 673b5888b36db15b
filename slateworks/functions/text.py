"""Text and key expressions.

Each function takes and returns ``Column`` objects, so callers can use them in
``select``, ``where`` or joins, and Catalyst keeps them in generated code.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode-aware white space at either end of a string.  Spark's ``trim``
# removes only the ASCII space, so feeds with no-break spaces need this.
_EDGE_SPACE = r"(?U)^\s+|\s+$"

# A final sportsbook rank tag such as "(#12)".
RANK_TAG = r"\(#[0-9]+\)$"

# Period tags that the sportsbook appends to outcome descriptions.
PERIOD_TAGS = r" - (1H|1Q|2H|2Q)"

# Roman-numeral suffixes dropped from normalised player names ("iv" and
# "jr" are kept on purpose: the salary feed keeps them too).
NAME_SUFFIX = r" (i|ii|iii)$"

# A depth-chart cell: position letters, an optional depth number, " - ",
# then the abbreviated player name, as in "PG1 - A. Stone".
DEPTH_SLOT = r"^([A-Za-z]+)([0-9]*) - (.*)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utrim(c: Column | str) -> Column:
    """Trim Unicode white space from both ends."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def finite_number(c: Column | str) -> Column:
    """Text as a double; NULL unless it is a finite number."""
    value = (F.col(c) if isinstance(c, str) else c).try_cast("double")
    return F.when(F.abs(value) < float("inf"), value)


def strip_rank(c: Column | str) -> Column:
    """Trim, drop a final rank tag like ``(#12)``, trim again."""
    return utrim(F.regexp_replace(utrim(c), RANK_TAG, ""))


def local_id(c: Column | str, parent: Column | str) -> Column:
    """Remove the parent id text wherever it occurs, then every hyphen.

    Sportsbook competitor ids look like ``<event id>-<team id>``; the team
    part is what the team crosswalk knows.
    """
    without_parent = F.replace(_col(c), _col(parent), F.lit(""))
    return F.replace(without_parent, F.lit("-"), F.lit(""))


def strip_prefix(c: Column | str, prefix: Column | str) -> Column:
    """Remove ``prefix`` when the text starts with it; otherwise keep it."""
    c, prefix = _col(c), _col(prefix)
    return F.when(c.startswith(prefix), F.substring(c, F.length(prefix) + 1, F.lit(2**31 - 1))).otherwise(c)


def canonical_matchup(description: Column | str, away_first: Column | str) -> Column:
    """Write an event description as ``away @ home``.

    The first and last ``@``-separated parts are cleaned with
    :func:`strip_rank`; without ``@`` both parts are the whole text.
    ``away_first`` says whether the feed lists the away side first.
    """
    parts = F.split(_col(description), "@", -1)
    first = strip_rank(F.get(parts, 0))
    last = strip_rank(F.element_at(parts, -1))
    away_first = _col(away_first)
    return F.when(away_first, F.concat(first, F.lit(" @ "), last)).when(
        ~away_first, F.concat(last, F.lit(" @ "), first)
    )


def normalize_name(c: Column | str) -> Column:
    """Matching key of a player name.

    Lower-case, delete every Unicode punctuation character, then delete a
    final " i", " ii" or " iii".  Accents, "jr", "iv" and inner spacing stay.
    """
    no_punct = F.regexp_replace(F.lower(_col(c)), r"\p{P}", "")
    return F.regexp_replace(no_punct, NAME_SUFFIX, "")


def initial_key(first: Column | str, last: Column | str) -> Column:
    """First character of the first name, a space, the last name."""
    return F.concat(F.substring(_col(first), 1, 1), F.lit(" "), _col(last))


def split_name(c: Column | str) -> tuple[Column, Column]:
    """First word, and the rest; a one-word name fills both."""
    text = utrim(c)
    first = F.regexp_extract(text, r"^(\S+)", 1)
    rest = F.regexp_extract(text, r"^\S+\s+(.*)$", 1)
    first = F.when(text.isNull(), None).otherwise(F.nullif(first, F.lit("")))
    last = F.when(rest == "", first).otherwise(rest)
    return first, last


def parse_depth_slot(c: Column | str) -> Column:
    """Parse ``PG1 - A. Stone`` into ``struct(position, depth, player)``.

    The depth is the whole number after the letters (``PG12`` is 12) and is
    NULL when absent.  Text that does not fit keeps NULL position and depth
    and becomes the player, trimmed.
    """
    c = _col(c)
    fits = c.rlike(DEPTH_SLOT)
    digits = F.regexp_extract(c, DEPTH_SLOT, 2)
    return F.struct(
        F.when(fits, F.regexp_extract(c, DEPTH_SLOT, 1)).alias("position"),
        F.when(fits & (digits != ""), digits.try_cast("int")).alias("depth"),
        F.when(fits, utrim(F.regexp_extract(c, DEPTH_SLOT, 3))).otherwise(utrim(c)).alias("player"),
    )


def pair_key(a: Column | str, b: Column | str, sep: str = "-") -> Column:
    """Ordered ``a-b`` key; NULL when either side is NULL."""
    return F.concat(_col(a), F.lit(sep), _col(b))


def recode(c: Column | str, mapping: Mapping[str, str], default: Column | str | None = None) -> Column:
    """Map values through ``mapping``; others become ``default`` (the input when None)."""
    c = _col(c)
    out = None
    for src, dst in mapping.items():
        out = F.when(c == src, F.lit(dst)) if out is None else out.when(c == src, F.lit(dst))
    fallback = c if default is None else _col(default)
    return fallback if out is None else out.otherwise(fallback)


def child_count(c: Column | str) -> Column:
    """Length of an array; NULL or missing counts as 0."""
    return F.coalesce(F.size(_col(c)), F.lit(0))


def surrogate_id(*cols: Column | str, prefix: str = "dummy_", sep: str = "|", digits: int = 16) -> Column:
    """Stable id for scraped rows: prefix plus hex digits of SHA-256 of the parts."""
    parts = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit(sep))
        parts.append(_col(c))
    return F.concat(F.lit(prefix), F.substring(F.sha2(F.concat(*parts), 256), 1, digits))
