"""Incremental salary snapshots: stored lists are never parsed or written again."""

from __future__ import annotations

from pyspark.sql import functions as F

from slateworks.plans import fantasy


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_second_store_adds_nothing_and_skips_stored_lists(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{root}/salary_docs.parquet")
    slates = spark.read.parquet(f"{root}/slate_docs.parquet")
    path = f"{scratch}/snapshots"
    fantasy.store_new_salary_snapshots(spark, docs, slates, path)
    stored = rows(fantasy.read_snapshots(spark, path))
    assert stored and stored == rows(fantasy.salary_snapshots(docs, slates))

    # The same lists again, their bodies emptied: already stored, so neither parsed nor rewritten.
    emptied = docs.withColumn("body", F.lit("{}"))
    fantasy.store_new_salary_snapshots(spark, emptied, slates, path)
    assert rows(fantasy.read_snapshots(spark, path)) == stored
