"""Quality rules for texts: thresholds on length, symbols, stop words and lines.

The rules are a table.  It is compiled into one projection of built-in
functions, so a text is read once and no user function runs.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SYMBOLS = "#*$%&|<>"
#: Words in a window that counts as repeated if the text holds it twice.
RUN = 5

#: Frequent short words of English, German, French and Spanish.
STOP_WORDS = (
    "a an and are as at be by for from had has have he in is it not of on or that the this to was were which with you "
    "als am auf aus das dem den der des die ein eine für im ist mit nicht sich sie und von war zu "
    "au ce dans de du elle en est et il la le les pas pour que qui sur un une "
    "con del el es las lo los no para por se su una y"
).split()

#: Measure, the measure that it is divided by (None: nothing), and the least and most value of a text that is kept.
#: The first two rules are the basic ones.
THRESHOLDS = (
    ("n_words", None, 10, None),
    ("n_repeat_words", "n_words", None, 0.2),
    ("word_chars", "n_words", 2, 20),
    ("n_symbols", "n_words", None, 0.1),
    ("n_exclamations", "n_words", None, 0.2),
    ("n_stop_words", "n_words", 0.01, None),
    ("n_dup_lines", "n_lines", None, 0.5),
)
BASIC = THRESHOLDS[:2]


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def repeated_words(words: Column, run: int = RUN) -> Column:
    """Number of words inside windows of ``run`` words that occur twice or more in ``words``.

    Sorting brings equal windows together, so the work grows little faster than
    the text; a window's words count up to where the next repeated one starts.
    """
    count = F.greatest(F.size(words) - run + 1, F.lit(0))
    shifted = [F.slice(words, first + 1, count) for first in range(run)]
    windows = F.arrays_zip(*shifted, F.slice(F.sequence(F.lit(0), F.size(words)), 1, count))  # fields are named 0, 1, ...

    def repeated(found: Column) -> Column:
        def starts(window: Column, i: Column) -> Column:
            after = F.get(found, i + 1)
            same = reduce(and_, (window[str(place)] == after[str(place)] for place in range(run)))
            return F.when(same, F.array(window[str(run)], after[str(run)]))

        return F.sort_array(F.array_distinct(F.flatten(F.array_compact(F.transform(found, starts)))))

    def covered(starts: Column) -> Column:
        own = F.transform(starts, lambda at, i: F.least(F.lit(run), F.get(starts, i + 1) - at))
        return F.aggregate(own, F.lit(0), lambda total, words: total + words)

    return _with(_with(F.sort_array(windows), repeated), covered)


def measures(text: str | Column) -> Column:
    """Struct of the counts that the rules compare; a NULL text has no words.

    Words end at ASCII white space.  ``word_chars`` are the code points in
    words, ``n_lines`` the lines with a word, ``n_dup_lines`` those of them that
    equal an earlier one, and ``n_repeat_words`` the :func:`repeated_words`.
    """
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def counts(words: Column, lines: Column) -> Column:
        found = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(f"[{SYMBOLS}]")),
            "n_exclamations": F.regexp_count(text, F.lit("!")),
            "n_stop_words": F.size(F.filter(words, lambda word: F.lower(word).isin(*STOP_WORDS))),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": repeated_words(words),
        }
        return F.struct(*(value.cast("long").alias(name) for name, value in found.items()))

    return _with(words, lambda words: _with(lines, lambda lines: counts(words, lines)))


def passes(counts: Column, thresholds: Sequence = THRESHOLDS) -> Column:
    """Whether the :func:`measures` of a text keep every threshold; 0 of 0 counts as 0."""

    def kept(measure: str, of: str | None, least: float | None, most: float | None) -> Column:
        # Compared without division, so that round thresholds are exact.
        value, whole = counts[measure] * F.lit(100), (counts[of] if of else F.lit(1)) * F.lit(100)
        limits = [value >= whole * least] if least is not None else []
        return reduce(and_, limits + ([value <= whole * most] if most is not None else []), F.lit(True))

    return reduce(and_, (kept(*rule) for rule in thresholds))


def judge_quality(docs: DataFrame, thresholds: Sequence = THRESHOLDS, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Counts and verdict of every text: ``key``, the :func:`measures`, ``base_failed`` and ``kept``.

    ``base_failed`` says whether a text has too few words or too many repeated
    ones, ``kept`` whether it passes every rule.  NULL, empty and blank texts
    have no words and fail.  Repeated rows stay repeated, other columns are
    ignored, and an empty table gives an empty result.
    """
    counted = docs.select(F.col(key).alias("key"), measures(text).alias("counts"))
    failed = ~passes(F.col("counts"), BASIC)
    kept = ~failed & passes(F.col("counts"), thresholds)
    return counted.select(F.col("key").alias(key), "counts.*", failed.alias("base_failed"), kept.alias("kept"))
