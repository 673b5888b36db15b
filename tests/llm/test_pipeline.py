"""The corpus pipeline stage by stage, on small made-up documents with NULL and repeated ids."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, position string, words int, key string"
PROSE = "the {0} house by the {0} river was sold to a {0} family that came from {1} with two dogs and an old {0} piano in a cart"
ITEM = "seven small boats left the harbour before the storm reached the northern islands that night"


def write(spark, folder, rows):
    path = f"{folder}/documents.parquet"
    columns = [(i, text, lang, source, len(text or ""), "x", 1, "y") for i, text, lang, source in rows]
    spark.createDataFrame(columns, SCHEMA).repartition(3).write.parquet(path)
    return spark.read.parquet(path)


def texts(frame):
    return Counter(row["text"] for row in frame.collect())


def test_rows_are_told_apart_without_ids(spark, scratch):
    words = ("red", "blue", "green", "white")
    plain = [PROSE.format(w, v) for w, v in zip(words, ("Rome", "Oslo", "Bern", "Kyiv"))]
    leak = f"we read that {ITEM} and went home"
    rows = [(None, plain[0], "en", "a"), (None, plain[1], "en", "a"), (7, plain[2], "en", None), (7, plain[3], None, "b"), (7, leak, "en", "b")]
    docs = write(spark, scratch, [*rows, (7, plain[2], "en", "b"), (None, plain[0], "en", "a"), (8, "123 456", "en", "a"), (9, None, "en", "a")])
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    known = pipeline.keep_known_languages(spark, docs, scratch)
    assert known.columns == docs.columns
    assert texts(known) == Counter([*plain, leak, plain[2], plain[0]])
    assert {row["lang"] for row in known.collect()} == {"en"}
    assert texts(pipeline.keep_one_of_each_group(spark, docs, scratch)) == Counter([*plain, leak, "123 456", None])
    clean = pipeline.drop_contaminated(spark, docs, scratch)
    assert texts(clean) == texts(docs) - Counter([leak]) and clean.columns == docs.columns

    mixed = pipeline.mix_to_target_weights(spark, docs, scratch)
    assert mixed.columns == ["doc_id", "text", "lang", "source", "n_chars", "key", "position", "words"]
    read = mixed.groupBy("text").sum("words").collect()
    assert None not in {row["text"] for row in read} and {None, 7} <= {row["doc_id"] for row in mixed.collect()}
    assert 0 <= mixed.agg({"position": "min"}).first()[0] <= mixed.agg({"position": "max"}).first()[0] <= 1
    total = sum(len(row["text"].split()) for row in docs.collect() if row["text"])
    assert abs(sum(row[1] for row in read) - total) <= 3


def test_the_whole_pipeline(spark, scratch):
    # Made-up contact data.
    rows = [(i, PROSE.format(f"w{i}", f"v{i}") + f" call +1 215 555 {1000 + i}", "en", "ab"[i % 2]) for i in range(12)]
    write(spark, scratch, [*rows, (50, rows[0][1], "en", "a"), (51, ITEM, "en", "a")])
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    made = pipeline.run(spark, scratch).collect()
    assert {row["doc_id"] for row in made} <= set(range(12))
    assert all(row["text"].endswith("call <PHONE>") and row["n_chars"] == len(row["text"]) for row in made)
    write(spark, f"{scratch}/empty", [])
    spark.read.parquet(f"{scratch}/benchmark.parquet").write.parquet(f"{scratch}/empty/benchmark.parquet")
    assert pipeline.run(spark, f"{scratch}/empty").count() == 0
