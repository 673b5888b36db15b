"""Mixing of sources to target weights that change over the training run.

Every source has a weight schedule: its weight moves in a straight line from a
start to an end value.  The integral over the run is the source's share of all
words; inverting the schedule's running total turns a document's place among
its source's words into a training position, and sorting by position gives the
order in which to read the mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slateworks.llm.common import stored

#: Weight at the start and end of training for the sources in turn; their means are 1, 2 and 3.
SCHEDULES = ((1.5, 0.5), (2.0, 2.0), (2.0, 4.0))
#: Most times that the mix repeats a source or a document.
REPEATS = 3
#: Ranges of the shuffled order in which a source's words are added up side by side.
RANGES = 1 << 12


def word_count(text: str | Column) -> Column:
    """Words of a text, ended by ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, schedules: Sequence = SCHEDULES, repeats: int = REPEATS) -> DataFrame:
    """Words to take from each source: ``source, source_size, target, start, end``.

    ``sizes`` has ``source, size``.  Sources in code-point order, NULL last,
    take the schedules in turn.  Together the targets make up all words; a
    target stops at ``repeats`` times its source's size and the others share
    the rest by weight.  If a level L gives every source min(limit, L x
    weight) and the sum is right, L is the largest value of (words not covered
    by the limits of earlier sources) / (weights of the others) over the
    sources sorted by limit / weight.  The windows run over one row per source.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(schedules)
    schedule = F.element_at(F.array(*(F.struct(F.lit(a).alias("start"), F.lit(b).alias("end")) for a, b in schedules)), turn + 1)
    weighed = sources.select("source", "source_size", schedule.alias("schedule")).select(
        "source", "source_size", "schedule.*", ((F.col("schedule.start") + F.col("schedule.end")) / 2).alias("weight")
    )
    by_limit = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    everyone = Window.partitionBy()
    before = F.coalesce(F.sum("source_size").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    others = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everyone) - repeats * before) / others
    return (
        weighed.withColumn("level", level)
        .withColumn("level", F.max("level").over(everyone))
        .withColumn("target", F.least(F.col("source_size") * float(repeats), F.col("level") * F.col("weight")))
        .select("source", "source_size", "target", "start", "end")
    )


def training_position(share: Column, start: Column, end: Column) -> Column:
    """Time from 0 to 1 at which a source has given ``share`` of its words.

    Solves start x t + (end - start) x t^2 / 2 = share x (start + end) / 2.
    """
    given = share * (start + end)
    return F.coalesce(given / F.nullif(start + F.sqrt(start * start + (end - start) * given), F.lit(0.0)), F.lit(0.0))


def mix_sources(
    docs: DataFrame,
    schedules: Sequence = SCHEDULES,
    repeats: int = REPEATS,
    key: str = "doc_id",
    source: str = "source",
    text: str = "text",
    row: str | None = None,
) -> DataFrame:
    """What the mix takes from every document.

    ``row`` may name a column that tells documents with the same key apart; it
    is returned too.  Returns ``key, size, source_size, target, taken, copies``: the document's
    and its source's words, the source's target, the words that the mix takes
    from the document over all repeats, and one ``struct<position, words>``
    per time it is read.  Each source is read in a fixed shuffled order, again
    and again, until its target is met; the last document read gives only the
    words still missing, so that taken words equal the rounded target.

    A NULL text has size 0; NULL is a source of its own; documents without
    words and those not reached have no copies.  Reruns agree.  An empty table
    gives an empty result.  Running totals are taken in ranges of the shuffled
    order, so a source of any size is spread over many tasks.
    """
    order = F.xxhash64(F.lit("mix"), F.col(key))
    same = F.lit(0) if row is None else F.col(row)
    sizes = stored(
        docs.select(F.col(key).alias("key"), same.alias("row"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"), order.alias("order"))
        .withColumn("range", F.shiftright("order", 64 - RANGES.bit_length() + 1)),
        "mix-sizes",
    )
    ranges = sizes.groupBy("source", "range").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0))).alias("r")
    targets = source_targets(sizes, schedules, repeats).alias("t")
    starts = ranges.join(targets, F.col("r.source").eqNullSafe(F.col("t.source"))).select(
        F.col("r.source").alias("of"), F.col("range").alias("in"), "before", "source_size", "target", "start", "end"
    )
    within = Window.partitionBy("source", "range").orderBy("order", "key", "size", "row").rowsBetween(Window.unboundedPreceding, -1)
    placed = (
        sizes.withColumn("ahead", F.coalesce(F.sum("size").over(within), F.lit(0)))
        .join(starts, F.col("source").eqNullSafe(F.col("of")) & (F.col("range") == F.col("in")))
        .withColumn("ahead", F.col("ahead") + F.col("before"))
    )

    def copy(turn: Column) -> Column:
        at = F.col("ahead") + turn * F.col("source_size")
        position = training_position(at / F.nullif(F.col("target"), F.lit(0.0)), F.col("start"), F.col("end"))
        return F.struct(position.alias("position"), F.least("size", F.round("target").cast("long") - at).alias("words"))

    copies = F.filter(F.transform(F.sequence(F.lit(0), F.lit(repeats - 1)), copy), lambda c: c["words"] > 0)
    taken = F.aggregate("copies", F.lit(0).cast("long"), lambda total, c: total + c["words"])
    return placed.withColumn("copies", copies).select(
        F.col("key").alias(key), *([F.col("row").alias(row)] if row else []), "size", "source_size", "target", taken.alias("taken"), "copies"
    )
