"""Training corpus from raw documents, in five stages.

Each stage takes ``(spark, docs, root)``, works on all documents that the one
before it kept, and is written as Parquet and read back before the next:

1. language: documents without any letter go; a missing language is filled in.
2. near-duplicates: one document of each group stays, the one with the smallest id.
3. benchmark passages: documents that hold one go.
4. personal data: each span is replaced by its kind.
5. mix: sources are repeated or thinned to their target weights, and the
   documents put in training order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slateworks.llm import decontamination, language, mixing, pii, simhash
from slateworks.llm.common import stored, table


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents with a recognised language, NULL languages filled in."""
    found = docs.withColumn("_found", language.identify_language(docs, language.train(docs)))
    known = found.where(F.col("_found.lang") != language.UNKNOWN)
    return known.withColumn("lang", F.coalesce("lang", "_found.lang")).select(docs.columns)


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs``, read from Parquet, with each row's file and place in it as ``_row``.

    That holds in every scan, also if it is cut into other tasks, so rows are
    told apart even if their ids are NULL or repeated.
    """
    return docs.withColumn("_row", F.struct("doc_id", "_metadata.file_name", "_metadata.row_index"))


def _without(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are not in ``rows``."""
    return _numbered(docs).join(rows, "_row", "left_anti").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id (NULL first), then the first row."""
    groups = simhash.near_duplicates(_numbered(docs), key="_row")
    return _without(docs, stored(groups.where(F.col("_row") != F.col("component_id")).select("_row"), "copies"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without any benchmark passage."""
    found = decontamination.contamination(_numbered(docs), table(spark, root, "benchmark"), key="_row")
    return _without(docs, stored(found.where(F.col("n_hit") > 0).select("_row"), "contaminated"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with personal data replaced by its kind and the length adjusted."""
    redacted = docs.withColumn("text", pii.redact(docs, pii.train(docs)))
    return redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def mix_to_target_weights(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One row per time that the mix reads a document, sorted by training position.

    ``position`` runs from 0 to 1; ``words`` says how many words of the text the
    mix reads, which is less than all only for the last document of a source.
    Columns of the documents with these names are replaced.
    """
    copies = stored(mixing.mix_sources(_numbered(docs), row="_row").select("_row", F.inline("copies")), "positions")
    kept = [name for name in docs.columns if name.lower() not in ("position", "words")]
    return _numbered(docs).select("_row", *kept).join(copies, "_row").orderBy("position", "_row").select(*kept, "position", "words")


STAGES = [
    ("language", keep_known_languages),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark passages", drop_contaminated),
    ("personal data", redact_personal_data),
    ("mix", mix_to_target_weights),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The training corpus made from the ``documents`` table of the folder ``root``."""
    docs = table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), f"corpus-{name.replace(' ', '-')}")
    return docs
