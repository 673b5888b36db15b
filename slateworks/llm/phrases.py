"""Collocations: phrases whose words occur together more often than apart.

Frequent phrases are found in two passes.  First the documents are dealt into
shards, and each shard is mined completely for phrases that reach their share of
the support there: a phrase that is frequent overall must do so in at least one
shard.  Then only phrases found in some shard are counted exactly over all
documents.  Both passes count inside the tasks before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slateworks.llm.common import stored

#: Language of texts without one.
UNKNOWN = "und"
#: Words counted and letters split at a time, which bounds a task's memory; a longer text is split alone.
WORDS, LETTERS = 1 << 17, 1 << 20
#: Phrase keys summed at a time before they are sent.
KEYS = 1 << 21
#: Parts in which the phrases of a language are ranked before the best of each are ranked together.
PARTS = 64
_PIECE_END = "\n"
_hash = partial(xxhash.xxh64_intdigest, seed=42)


def words_of(texts: pa.Array) -> pa.Array:
    """Words of the texts in order, A-Z lower-cased, with a line feed wherever a piece of a text ends."""
    lower = pc.ascii_lower(pc.replace_substring(texts, "\t", " "))
    pieces = pc.replace_substring_regex(lower, r"[.,;:!?\n\x0b\x0c\r]+", f" {_PIECE_END} ")
    words = pc.split_pattern(pc.binary_join_element_wise(pieces, _PIECE_END, " "), " ").flatten()
    return words.filter(pc.not_equal(words, ""))


def count_phrases(words: pa.Array, longest: int) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Different phrases of up to ``longest`` words and how often each occurs.

    Yields for each length of phrase and each run of words: the different words,
    the phrases as rows of places among them, and the counts.  A run is so short
    that the places of a whole phrase fit into one number.
    """
    run = min(WORDS, 1 << 60 // longest)
    for start in range(0, len(words), run):
        coded = pc.dictionary_encode(words.slice(start, run + longest - 1))
        places, known = coded.indices.to_numpy().astype(np.int64), coded.dictionary
        end = pc.index(known, _PIECE_END).as_py()
        size = len(known) + 1
        inside, packed = places != end, places
        for length in range(1, longest + 1):
            if length > 1:
                inside = inside[:-1] & (places[length - 1 :] != end)
                packed = packed[:-1] * size + places[length - 1 :]
            found, counts = np.unique(packed[:run][inside[:run]], return_counts=True)
            yield known, np.stack([found // size**i % size for i in reversed(range(length))], axis=1), counts


def phrase_keys(lang: str, known: np.ndarray, phrases: np.ndarray) -> np.ndarray:
    """64-bit hashes of phrases, given as rows of places in the word hashes ``known``."""
    keys = np.full(len(phrases), _hash(lang), np.uint64)
    for places in phrases.T:
        keys = (keys ^ known[places]) * np.uint64(0x9E3779B97F4A7C15)
        keys ^= keys >> np.uint64(32)
    return keys


def _counted(batches: Iterator[pa.RecordBatch], longest: int) -> Iterator[tuple]:
    """Language, different words, their hashes, phrases and counts for the texts of a task."""
    for batch in batches:
        for lang in pc.unique(batch["lang"]):
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
            cuts = [0, *(np.flatnonzero(np.diff(ends // LETTERS)) + 1).tolist(), len(texts)]
            for start, end in zip(cuts, cuts[1:]):
                last = None
                for known, phrases, counts in count_phrases(words_of(texts.slice(start, end - start)), longest):
                    if known is not last:
                        last, hashes = known, np.fromiter(map(_hash, known.to_pylist()), np.uint64, len(known))
                    yield lang.as_py(), known, hashes, phrases, counts
        pa.default_memory_pool().release_unused()


def _sum_repeats(packed: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Different keys and their summed counts, which take the last 24 bits of each number; sorts ``packed``."""
    packed.sort()
    shift = np.uint64(24)
    for part in np.split(packed, np.searchsorted(packed, np.arange(1, 8, dtype=np.uint64) << np.uint64(61))):
        keys = part >> shift
        starts = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
        keys, sums = keys[starts], np.add.reduceat(part & np.uint64((1 << 24) - 1), starts)
        order = np.argsort(sums > 1, kind="stable")
        yield keys[order], sums[order]


def sum_keys(counted: Iterable[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The pairs of 40-bit keys and counts, with repeated keys summed over up to ``KEYS`` pairs at a time.

    They come in eight ranges of keys, each sorted and with keys that occur once
    first: rows then differ little from the one before and compress well.  A run
    of words is too short for its counts to need more than 24 bits.
    """
    packed, size = np.empty(KEYS, np.uint64), 0
    for keys, counts in counted:
        if size + len(keys) > KEYS:
            yield from _sum_repeats(packed[:size])
            size = 0
        packed[size : size + len(keys)] = keys << np.uint64(24) | counts.astype(np.uint64)
        size += len(keys)
    yield from _sum_repeats(packed[:size])


def _mine(texts: DataFrame, longest: int, least: int, shards: int) -> DataFrame:
    """Keys of the phrases that occur ``least`` / ``shards`` times or more in one of the shards.

    Five bytes of a key tell phrases apart well enough here: two that share them
    can only make a candidate too many, and candidates are counted exactly.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keyed = ((phrase_keys(lang, hashes, phrases) & np.uint64((1 << 40) - 1), counts) for lang, _, hashes, phrases, counts in _counted(batches, longest))
        for keys, sums in sum_keys(keyed):
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(sums.view(np.int64))], ["phrase", "found"])

    counted = texts.mapInArrow(count, "phrase long, found long").withColumn("shard", F.spark_partition_id() % shards)
    # Repeats within a task are summed already, so Spark need not look for them before the shuffle too.
    summed = counted.repartition("phrase").groupBy("phrase", "shard").agg(F.sum("found").alias("found"))
    return summed.where(F.col("found") * shards >= least).select("phrase")


def _filter_of(keys: DataFrame, bits: int) -> np.ndarray:
    """Bit map of 2 ** ``bits`` places with those of the keys set; its size does not depend on how many there are."""
    place = F.col("phrase").bitwiseAND((1 << bits) - 1)
    words = keys.groupBy(F.shiftright(place, 6).cast("int").alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(phrase & 63 as int))")).alias("bits")
    )
    out = np.zeros(1 << bits - 6, np.int64)
    for batch in words.toArrow().to_batches():
        out[batch["word"].to_numpy()] = batch["bits"].to_numpy()
    return out.view(np.uint64)


def frequent_phrases(docs: DataFrame, longest: int = 3, least: int = 10, shards: int = 4, bits: int = 27, text: str = "text", lang: str = "lang") -> DataFrame:
    """Exact counts of all phrases of up to ``longest`` words that occur ``least`` times or more: ``lang, phrase, size, found``.

    The row of size 0 gives the number of all words of a language.  The phrases
    found in some shard pass to the second count through a bit map of 2 **
    ``bits`` places; others that it lets through are dropped by their exact count.
    """
    texts = docs.select(F.coalesce(F.col(lang), F.lit(UNKNOWN)).alias("lang"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    sent = docs.sparkSession.sparkContext.broadcast(_filter_of(_mine(texts, longest, least, shards), bits))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = sent.value
        for lang, known, hashes, phrases, counts in _counted(batches, longest):
            keys = phrase_keys(lang, hashes, phrases) & np.uint64((1 << bits) - 1)
            kept = (found[keys >> np.uint64(6)] >> (keys & np.uint64(63))) & np.uint64(1) > 0
            texts = pc.binary_join_element_wise(*(known.take(pa.array(places)) for places in phrases[kept].T), " ")
            size, number = phrases.shape[1], int(kept.sum())
            columns = [texts, pa.array(np.full(number, size, np.int32)), pa.array(counts[kept])]
            if size == 1:
                total = [pa.array([""]), pa.array([0], pa.int32()), pa.array([int(counts.sum())])]
                columns = [pa.concat_arrays([a.cast(b.type), b]) for a, b in zip(columns, total)]
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(columns[0]), pa.string()), *columns], ["lang", "phrase", "size", "found"])

    counted = texts.mapInArrow(count, "lang string, phrase string, size int, found long")
    summed = counted.groupBy("lang", "phrase", "size").agg(F.sum("found").alias("found"))
    return stored(summed.where((F.col("found") >= least) | (F.col("size") == 0)), "frequent-phrases")


def _part(words: str, first: str, length: str) -> Column:
    """``length`` words from place ``first``, both SQL expressions."""
    return F.array_join(F.slice(words, F.expr(first), F.expr(length)), " ")


def collocations(
    docs: DataFrame, longest: int = 3, least: int = 10, covered: float = 0.5, top: int = 2_000, shards: int = 4, text: str = "text", lang: str = "lang"
) -> DataFrame:
    """The ``top`` phrases of every language: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase of 2 to ``longest`` words with at least ``least`` occurrences ``a``
    is cut where that separates it worst: ``score`` is the smallest of a * a *
    1,000,000 / (l * r), rounded down, with ``l`` and ``r`` the occurrences of
    its two parts; of equal cuts, the first counts.  Phrases inside a longer one
    with at least ``covered`` of their occurrences are left out.  ``n`` is the
    number of all words of the language.

    A-Z are lower-cased, words end at blanks and tabs, and no phrase runs over a
    punctuation mark or line end.  NULL texts are empty, texts without a language
    make up ``und``, and an empty table gives an empty result.  Products are
    decimals of 38 digits, so no count overflows.
    """
    frequent = frequent_phrases(docs, longest, least, shards, text=text, lang=lang)
    phrases = frequent.where("size > 1").withColumn("words", F.split("phrase", " "))
    counts = frequent.select(F.col("lang").alias("of"), F.col("phrase").alias("part"), F.col("found").alias("often"))

    cuts = phrases.select("lang", "phrase", "found", "words", "size", F.explode(F.expr("sequence(1, size - 1)")).alias("cut"))
    cuts = cuts.withColumns({"first": _part("words", "1", "cut"), "rest": _part("words", "cut + 1", "size - cut")}).drop("words")
    for part, name in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(counts, (F.col("lang") == F.col("of")) & (F.col(part) == F.col("part"))).withColumn(name, F.col("often")).drop(*counts.columns)
    found, left, right = (F.col(name).cast("decimal(19,0)") for name in ("found", "l", "r"))
    score = F.call_function("div", found * found * F.lit(1_000_000).cast("decimal(7,0)"), left * right)
    scored = cuts.select("lang", "phrase", "cut", "found", "l", "r", score.alias("score"))
    scored = scored.groupBy("lang", "phrase", F.col("found").alias("a")).agg(F.min(F.struct("score", "cut", "l", "r")).alias("worst"))

    inner = phrases.where("size > 2").select("lang", "found", "words", "size", F.explode(F.expr("sequence(2, size - 1)")).alias("length"))
    inner = inner.select("*", F.explode(F.expr("sequence(1, size - length + 1)")).alias("at"))
    longer = inner.groupBy(F.col("lang").alias("of"), _part("words", "at", "length").alias("part")).agg(F.max("found").alias("longer"))

    alone = scored.join(longer, (F.col("lang") == F.col("of")) & (F.col("phrase") == F.col("part")), "left")
    alone = alone.where(F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a") * F.lit(round(100 * covered)))).select("lang", "phrase", "a", "worst.*")
    # The best of each part of a language first, so that no task has to sort all phrases of a large language.
    order = [F.desc("score"), F.desc("a"), F.col("phrase")]
    best = alone.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(PARTS)))
    for group in (("lang", "part"), ("lang",)):
        best = best.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order))).where(F.col("rank") <= top)
    totals = frequent.where("size = 0").select("lang", F.col("found").alias("n"))
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
