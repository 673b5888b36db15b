"""The corpus operators applied to the stored tables of a folder.

Each function takes ``(spark, root)``; ``root`` holds the tables ``documents``,
``labels``, ``pages``, ``benchmark`` and ``embeddings``.  All rows and whole
texts are processed.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slateworks.llm import (
    decontamination, language, manifest, mixing, neighbours, phrases, pii, quality, rules, simhash, tokens, toxicity, urls,
)
from slateworks.llm.common import fold, table

TOKEN_LIMIT = 4_096


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(table(spark, root, "documents"))


def _span_list(spans: str | Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    kinds = F.array(*map(F.lit, pii.KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s[1]), s[0], s[2])), ",")


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Well-formed personal data in every document, counted by kind, and all spans with those the model adds."""
    docs = table(spark, root, "documents")
    found = docs.select("doc_id", pii.personal_data(docs, pii.train(docs)).alias("f")).select("doc_id", "f.*")
    kinds = F.transform("base", lambda span: span[1])
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{name}")
        for kind, name in enumerate(pii.KINDS)
    ]
    return found.select("doc_id", *counts, F.sha2(_span_list("base"), 256).alias("base_sha256"), _span_list("spans").alias("spans"))


def token_counts(spark: SparkSession, root: str, model_file: str | None = None) -> DataFrame:
    """Bytes and exact tokens of every document, and whether it is over the context limit."""
    docs = table(spark, root, "documents")
    count = tokens.token_count(docs, model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    counted = docs.select("doc_id", size.alias("n_bytes"), count.alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out from learning."""
    docs, held_out = table(spark, root, "documents"), fold(F.col("doc_id"), 5) == 0
    model = toxicity.train(docs, table(spark, root, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(docs, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block verdict of every page's URL."""
    return urls.judge_urls(table(spark, root, "pages"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document and whether to keep it."""
    docs = table(spark, root, "documents")
    scored = docs.select("doc_id", quality.quality(docs, quality.train(docs)).alias("score"))
    return scored.withColumn("keep", F.col("score") >= 0.5)


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return neighbours.nearest_neighbours(table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages in every document."""
    found = decontamination.contamination(table(spark, root, "documents"), table(spark, root, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document; a third of the labelled documents is held out from learning."""
    docs, held_out = table(spark, root, "documents"), fold(F.col("doc_id"), 3) == 1
    found = language.identify_language(docs, language.train(docs.where(~held_out)))
    return docs.select("doc_id", held_out.alias("held_out"), found.alias("f")).select(
        "doc_id", "held_out", F.col("f.lang").alias("lang_pred"), "f.score"
    )


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that the training mix takes from every document, in the order of first use."""
    mixed = mixing.mix_sources(table(spark, root, "documents"))
    return mixed.select(
        "doc_id", "size", "source_size", "target", "taken", F.get("copies", F.lit(0))["position"].alias("position")
    ).orderBy(F.col("position").asc_nulls_last(), "doc_id")


def dataset_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Merkle leaf, roots and proof of every document, and whether a copy without line breaks would be noticed.

    The copy loses the line feeds of every other text, chosen by a hash of the
    id; its rows are checked against the proofs of the published ones.
    """

    def leaf(text: Column) -> Column:
        return manifest.row_digest("doc_id", "source", "lang", "n_chars", text)

    altered = F.when(fold(F.col("doc_id"), 2) == 0, leaf(F.replace("text", F.lit("\n"), F.lit("")))).otherwise(leaf(F.col("text")))
    found = manifest.manifest(table(spark, root, "documents"), leaf(F.col("text")), keep={"copy": altered})
    siblings = F.array_join(F.transform("proof", lambda level: F.concat(level["before"], level["after"])), "")
    return found.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), manifest.fold_proof("copy", "proof").alias("folded_root")
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 strongest collocations of two or three words in every language."""
    return phrases.collocations(table(spark, root, "documents"))


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts of every document and whether the rules keep it."""
    found = rules.judge_quality(table(spark, root, "documents"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
