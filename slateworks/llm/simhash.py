"""Groups of near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; documents link when theirs differ in few of them.
Linked fingerprints are found by meeting in the middle: each emits every
variant of itself within half the allowed distance, the variants are shuffled,
and fingerprints that share a variant are linked through it.  Only distinct
fingerprints take part, and a shared variant gives one link per member instead
of all pairs, so groups of any size stay linear in their members.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations, islice

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from slateworks.llm.common import per_text, stored
from slateworks.llm.components import connected_components

#: Shingles hashed at a time, which bounds the memory that a long text takes.
CHUNK = 1 << 16
_hash = partial(xxhash.xxh64_intdigest, seed=42)


def simhash(text: str, shingle: int = 3) -> int:
    """Signed 64-bit SimHash of the text's word shingles, repeats included.

    A-Z are lower-cased and words end at ASCII white space.  A text of fewer
    words than a shingle is one shingle; a text without words gives 0.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    hashes = map(_hash, map(b" ".join, zip(*(islice(words, i, None) for i in range(size)))))
    total, ones = 0, np.zeros(64, np.int64)
    while len(chunk := np.fromiter(islice(hashes, CHUNK), ">u8")):
        total += len(chunk)
        ones += np.unpackbits(chunk.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big", signed=True)


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _flips(bits: range, count: int) -> list[int]:
    return [_signed(sum(1 << b for b in chosen)) for chosen in combinations(bits, count)]


def _masks(masks: list[int]) -> Column:
    """Array of the masks, as one expression: there may be a thousand."""
    return F.expr(f"array({', '.join(f'{mask}L' for mask in masks)})")


def _variants(prints: DataFrame, masks: list[int], near: bool) -> DataFrame:
    flipped = F.transform(_masks(masks), lambda mask: F.col("bits").bitwiseXOR(mask))
    return prints.select(F.explode(flipped).alias("variant"), "bits", F.lit(near).alias("near"))


def with_possible_partner(prints: DataFrame, max_bits: int) -> DataFrame:
    """The fingerprints that agree with another one in all but ``max_bits`` of their 8 bytes.

    So many differing bits touch no more bytes than that, so any other
    fingerprint is alone and need not emit its variants.
    """
    kept = [_signed(sum(0xFF << 8 * i for i in chosen)) for chosen in combinations(range(8), 8 - max_bits)]
    keys = prints.select(
        "bits", F.posexplode(F.transform(_masks(kept), lambda mask: F.col("bits").bitwiseAND(mask))).alias("mask", "key")
    )
    alike = F.count(F.lit(1)).over(Window.partitionBy("mask", "key"))
    return keys.withColumn("alike", alike).where("alike > 1").select("bits").distinct()


def fingerprint_links(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links that connect all distinct fingerprints within ``max_bits`` bits: ``bits, other``.

    With k = ``max_bits`` // 2, every fingerprint emits its variants within k
    flips: two of them share a variant if they differ in 2k bits or fewer.
    For an odd ``max_bits``, a distance of 2k + 1 remains.  Such a pair has
    one fingerprint with an odd number of ones, which also emits variants with
    k + 1 flips; as k + 1 of the differing bits lie in the same half of the
    fingerprint, flips within one half suffice.  Each variant links its
    members to the smallest one within k flips: all of them are then within
    ``max_bits`` of it, which is verified once more.
    """
    half = max_bits // 2
    near = [mask for count in range(half + 1) for mask in _flips(range(64), count)]
    variants = _variants(prints, near, True)
    if max_bits % 2:
        far = _flips(range(32), half + 1) + _flips(range(32, 64), half + 1)
        variants = variants.union(_variants(prints.where(F.bit_count("bits") % 2 == 1), far, False))
    centre = F.min(F.when(F.col("near"), F.col("bits"))).over(Window.partitionBy("variant"))
    return (
        variants.withColumn("other", centre)
        .where(F.col("other") != F.col("bits"))
        .where(F.bit_count(F.col("bits").bitwiseXOR(F.col("other"))) <= max_bits)
        .select("bits", "other")
        .distinct()
    )


def near_duplicates(
    docs: DataFrame, shingle: int = 3, max_bits: int = 3, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Fingerprint and group of every document: ``key, fingerprint, component_id``.

    Documents link when their fingerprints differ in at most ``max_bits`` bits
    (0 to 7); ``component_id`` is the smallest key among all that a document
    reaches over links, itself included.  The fingerprint is given as 16
    hexadecimal digits.  NULL, empty and blank texts have fingerprint zero
    and link like any other.  Repeated rows stay repeated, columns other than
    the two named ones are ignored, and an empty table gives an empty result.
    """
    fingerprint = per_text(docs, lambda _: lambda t: (simhash(t, shingle),), "bits long")
    prints = stored(docs.select(F.col(key).alias("key"), fingerprint(F.col(text))["bits"].alias("bits")), "simhash")
    firsts = prints.groupBy("bits").agg(F.min("key").alias("first"))
    links = fingerprint_links(with_possible_partner(firsts.select("bits"), max_bits), max_bits)
    roots = connected_components(links).withColumnRenamed("node", "bits")
    rooted = firsts.join(roots, "bits", "left").select("bits", "first", F.coalesce("root", "bits").alias("root"))
    groups = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    of_print = rooted.join(groups, "root").select("bits", "component_id")
    return prints.join(of_print, "bits").select(
        F.col("key").alias(key), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )
