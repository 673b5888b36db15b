"""Token counts, URL verdicts and nearest neighbours against exact versions."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from slateworks.llm import neighbours, tokens, urls

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def counter():
    with open(MODEL, "rb") as file:
        return tokens.PrefixCounter(file.read())


@pytest.fixture(scope="module")
def encoder():
    return sentencepiece.SentencePieceProcessor(model_file=MODEL)


PIECES = ["the", "ing", " ", "  ", "\n", "▁", "a", "aaa", "é", "漢", "🤯", "<s>", "</s>", "<unk>", "<0x0A>", ".", ",", "1", "00", "\0", "Th", "tion"]


@settings(max_examples=200, deadline=None)
@given(parts=st.lists(st.sampled_from(PIECES), max_size=12))
def test_every_prefix_is_counted_as_encoded(counter, encoder, parts):
    text = "".join(parts)
    assert counter.prefix_counts(text) == [len(encoder.encode(text[:end])) for end in range(len(text) + 1)]
    assert counter.count(text) == len(encoder.encode(text))


def test_budget(counter, encoder):
    text = "Some words that should fit into a small budget."
    end = counter.letters_within(text, 5)
    assert len(encoder.encode(text[:end])) <= 5 < len(encoder.encode(text[: end + 1]))


def test_token_column(spark):
    frame = spark.createDataFrame([(None,), ("",), ("a b",)], "text string")
    assert [r[0] for r in frame.select(tokens.token_count(frame, MODEL)).collect()] == [0, 0, 2]


def test_budget_column(spark, counter):
    texts = [None, "", "a b", "Some words that should fit into a small budget. " * 3, "漢字" * 50, " x", "\n\n"]
    frame = spark.createDataFrame([(text,) for text in texts], "text string")
    for budget in (0, 1, 7):
        found = [r[0] for r in frame.select(tokens.letters_within_budget(frame, MODEL, budget)).collect()]
        for text, letters in zip(texts, found):
            counts = counter.prefix_counts(text or "")
            assert letters == next((i for i, count in enumerate(counts) if count > budget), len(counts)) - 1


def test_texts_without_blanks_are_not_kept(counter):
    before = len(counter._known)
    assert counter.count("漢字仮名" * 1_000 + "的") > 1_000
    assert max(map(len, counter._known)) <= 48 and len(counter._known) <= before + 10


def test_repeated_urls_change_no_verdict(spark):
    hosts = [f"site{i}.{('com', 'net')[i % 2]}" for i in range(400)]
    pages = spark.createDataFrame([(i, f"http://{host}/{('en', 'fr')[i % 2]}/{i}") for i, host in enumerate(hosts * 2)], "page_id long, url string")
    rest = spark.createDataFrame([(10_000 + i, f"http://other{i}.org/{('en', 'fr')[i % 2]}/{i}") for i in range(40)], "page_id long, url string")
    copies = spark.range(20_000, 1_020_000).selectExpr("id page_id", "'http://site1.net/fr/1' url")
    few, many = (urls.judge_urls(table, sample=200).where("page_id >= 10000 and page_id < 20000") for table in (pages.union(rest), pages.union(rest).union(copies)))
    assert sorted(map(tuple, few.collect())) == sorted(map(tuple, many.collect()))
    assert {r["verdict"] for r in few.collect()} == {"allow", "block"}


def test_rules_and_model(spark):
    pages = [
        "https://WWW.Example.com/en/x", "http://a.example.com/en/?q", "http://example.com/enx", "http://com/", "http://x.com", "http://a.net/fr/1#t",
        "http://a.net/en/1", "http://notcom/", None, "no address", "x://y://z/p", "",
    ]
    frame = spark.createDataFrame(list(enumerate(pages)), "page_id int, url string")
    found = {r["page_id"]: r for r in urls.judge_urls(frame).collect()}
    assert [found[i]["rule"] for i in range(8)] == ["www.example.com/en/", "example.com/en/", "com/", "com/", None, "net/fr/", None, None]
    assert [found[i]["verdict"] for i in (0, 1, 2, 5)] == ["allow", "block", "allow", "block"]
    assert [(found[i]["host"], found[i]["path"]) for i in (0, 8, 9, 10)] == [("www.example.com", "/en/x"), ("", ""), ("", ""), ("y:", "//z/p")]
    assert {r["verdict"] for r in found.values()} == {"allow", "block"}
    assert urls.judge_urls(frame.limit(0)).count() == 0


def test_neighbours(spark):
    x = np.random.default_rng(0).normal(size=(600, 16)).astype(np.float32)
    x[100:200] = x[100]  # copies tie; the smaller id wins
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(1000, None), (1020, [0.0] * 16), (1040, [math.nan] + [1.0] * 15), (1060, [None] + [1.0] * 15), (1080, [math.inf] * 16), (1100, [1.0, 2.0]), (1120, [])]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = neighbours.nearest_neighbours(frame, frame.vec_id % 20 == 0, count=5).orderBy("query_id", "rank").collect()
    scores, hits = x.astype(float) @ x.astype(float).T, 0
    for query in range(0, 600, 20):
        got = [r for r in found if r["query_id"] == query]
        order = sorted(set(range(600)) - {query}, key=lambda i: (-round(scores[query, i], 9), i))[:5]
        hits += len({r["vec_id"] for r in got} & set(order))
        assert [r["score"] for r in got] == pytest.approx([scores[query, r["vec_id"]] for r in got])
    assert hits >= 0.9 * 5 * 30
    assert {r["query_id"] for r in found} == set(range(0, 600, 20))


def test_neighbours_of_far_vectors(spark):
    x = np.random.default_rng(1).normal(size=64)
    rows = [(0, x.tolist()), (1, (-x).tolist())]
    # A cluster with one vector on the other side, and a length of its own for a lone vector.
    rows += [(i, [1.0 + i / 1000, *[1.0] * 62]) for i in range(2, 40)] + [(40, [-1.0] * 63), (41, [1.0])]
    frame = spark.createDataFrame(rows + rows[2:20], "vec_id long, embedding array<float>")
    found = neighbours.nearest_neighbours(frame, frame.vec_id.isin(0, 1, 2, 40, 41)).orderBy("query_id", "rank").collect()
    got = {query: [r["vec_id"] for r in found if r["query_id"] == query] for query in (0, 1, 2, 40, 41)}
    assert got == {0: [1], 1: [0], 2: list(range(39, 19, -1)), 40: list(range(2, 22)), 41: []}
