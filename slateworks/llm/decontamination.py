"""Passages of benchmark items in documents.

An item's windows are its runs of ``WINDOW`` words (a shorter item is one
window).  The search is a prefix-filtered set join for full containment: the
shingles of all windows are ordered by rarity, and a document can only contain
a window if it contains the window's rarest shingle.  Documents and windows are
joined on that shingle alone; its place in the window then says where the
window must start, whether it fits, and which words to verify.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slateworks.llm.common import WordCache, per_text, stored

WINDOW = 10
SHINGLE = 3
#: Slots of the filter that keeps shingles of no window out of the join, as a power of two.  Its size is fixed.
FILTER_BITS = 23

# Words are runs of digits, letters and anything beyond ASCII; A-Z count as a-z.
_WORD_BYTES = bytes(
    b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else b + 32 if 65 <= b <= 90 else 32 for b in range(256)
)
_PLACES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased words of a text as UTF-8."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()


def shingle_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` words (1 to 3), from the words' hashes."""
    runs = max(0, len(hashes) - size + 1)
    mixed = np.full(runs, size, np.uint64)
    for i in range(size):
        mixed = (mixed ^ hashes[i : i + runs]) * _PLACES[i]
        mixed ^= mixed >> np.uint64(29)
    return mixed.view(np.int64)


def _windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Every window of every item with each of its shingles and their place."""
    known = WordCache(xxhash.xxh64_intdigest)
    for batch in batches:
        rows = []
        for item, text in zip(batch["item"], batch["text"]):
            words = words_of(text)
            length = min(WINDOW, len(words))
            size = min(SHINGLE, length)
            marks = shingle_hashes(np.fromiter(map(known.__getitem__, words), np.uint64, len(words)), size)
            for at in range(len(words) - length + 1 if words else 0):
                window = b" ".join(words[at : at + length]).decode("utf-8", "surrogatepass")
                rows += [(item, window, length, size, int(marks[at + i]), i) for i in range(length - size + 1)]
        yield pd.DataFrame(rows, columns=["item", "window", "length", "size", "mark", "place"])


def benchmark_windows(items: DataFrame, key: str = "item_id", text: str = "text") -> tuple[DataFrame, DataFrame]:
    """Windows with their rarest shingle, and the items of each window.

    The first table has ``window, length, size, mark, place`` once per
    different window; rarity counts the windows that a shingle occurs in, and
    ties go to the smaller hash.  The second has ``window, item``.
    """
    found = stored(
        items.select(F.col(key).cast("string").alias("item"), F.col(text).alias("text")).mapInPandas(
            _windows, "item string, window string, length int, size int, mark long, place int"
        ),
        "windows",
    )
    marks = found.select("window", "length", "size", "mark", "place").distinct()
    rarity = marks.groupBy("mark").agg(F.count(F.lit(1)).alias("windows"))
    first = F.min(F.struct("windows", "mark", "place"))
    rarest = marks.join(rarity, "mark").groupBy("window", "length", "size").agg(first.alias("first"))
    return (
        stored(rarest.select("window", "length", "size", "first.mark", "first.place"), "prefixes"),
        found.select("window", "item").distinct(),
    )


def _finder(model: tuple[np.ndarray, list[int]]) -> Callable[[str], tuple]:
    """Scan of a text for shingles that may be the rarest one of a window, with the words around them."""
    (slots, sizes), known = model, WordCache(xxhash.xxh64_intdigest)

    def scan(text: str) -> tuple:
        words = words_of(text)
        hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
        marks, places, starts, around = [], [], [], []
        for size in sizes:
            of_size = shingle_hashes(hashes, size)
            slot = of_size & ((1 << FILTER_BITS) - 1)
            found = np.flatnonzero(slots[slot >> 3] >> (slot & 7).astype(np.uint8) & 1)
            marks += of_size[found].tolist()
            places += found.tolist()
            starts += np.maximum(0, found - WINDOW + size).tolist()
        for at, start in zip(places, starts):
            around.append(b" ".join(words[start : at + WINDOW]).decode("utf-8", "surrogatepass"))
        return len(words), marks, places, starts, around

    return scan


_SCANNED = "n_words long, mark array<long>, at array<int>, start array<int>, around array<string>"


def _filter_slots(prefixes: DataFrame) -> np.ndarray:
    """Bits set at the low bits of the windows' rarest shingles.

    The array has 2 ** FILTER_BITS bits whatever the size of the benchmark; a
    fuller one lets more shingles through to the join, which stays exact.
    """
    slots = prefixes.select(F.col("mark").bitwiseAND((1 << FILTER_BITS) - 1).alias("slot"))
    filled = slots.groupBy(F.shiftright("slot", 3).alias("byte")).agg(F.expr("bit_or(shiftleft(1, int(slot % 8)))").alias("bits"))
    packed = filled.toPandas()
    out = np.zeros(1 << (FILTER_BITS - 3), np.uint8)
    out[packed["byte"].to_numpy(np.int64)] = packed["bits"].to_numpy(np.uint8)
    return out


def _covered(windows: str) -> Column:
    """Words covered by an array of ``struct<begin, length>`` windows, overlaps counted once."""
    zero = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("words"))

    def add(done: Column, window: Column) -> Column:
        end = F.greatest(done["end"], window["begin"] + window["length"])
        fresh = end - F.greatest(done["end"], window["begin"])
        return F.struct(end.alias("end"), (done["words"] + F.greatest(fresh, F.lit(0))).alias("words"))

    return F.aggregate(F.array_sort(windows), zero, add)["words"]


def contamination(
    docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item_key: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """Words of each document that lie in a window of a benchmark item.

    Returns ``key, n_words, n_hit, items``: the document's words, those inside
    any occurrence of a window, and the sorted ids (as text) of the items with
    occurring windows.  Texts that are NULL or have no words have no hits, and
    items without words have no windows; an item without an id counts as a
    hit but is not listed.  Repeated rows each get their own result, and an
    empty benchmark hits nothing.

    Only shingles that pass a filter of fixed size leave the scan, each with
    the few words around it; whole texts are never shuffled.
    """
    prefixes, owners = benchmark_windows(items, item_key, item_text)
    sizes = [row[0] for row in prefixes.select("size").distinct().orderBy("size").collect()]  # SHINGLE values at most
    scan = per_text(docs, _finder, _SCANNED, (_filter_slots(prefixes), sizes))
    scanned = stored(
        docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), scan(F.col(text)).alias("s")).select(
            "row", "key", "s.*"
        ),
        "scanned",
    )
    near = scanned.where(F.size("mark") > 0).select("row", "n_words", F.inline(F.arrays_zip("mark", "at", "start", "around")))
    begin = F.col("at") - F.col("place")
    inside = F.slice(F.split("around", " "), F.greatest(begin - F.col("start"), F.lit(0)) + 1, F.col("length"))
    hits = (
        near.join(prefixes, "mark")
        .where((begin >= 0) & (begin + F.col("length") <= F.col("n_words")))
        .where(F.concat_ws(" ", inside) == F.col("window"))
        .select("row", begin.alias("begin"), "length", "window")
    )
    by_row = (
        hits.join(owners, "window")
        .groupBy("row")
        .agg(F.collect_set(F.struct("begin", "length")).alias("windows"), F.collect_set("item").alias("items"))
        .select("row", _covered("windows").alias("n_hit"), F.array_sort("items").alias("items"))
    )
    return scanned.select("row", "key", "n_words").join(by_row, "row", "left").select(
        F.col("key").alias(key),
        "n_words",
        F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )
