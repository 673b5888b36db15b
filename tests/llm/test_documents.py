"""Corpus operators on small made-up texts, against brute-force versions."""

from __future__ import annotations

import re
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from slateworks.llm import decontamination, language, mixing, pii, quality, simhash, toxicity
from slateworks.llm.common import sample_per_group
from slateworks.llm.components import connected_components

DOCS = "doc_id long, text string, lang string, source string, n_chars long, bits string, row string"


def docs(spark, *texts, sources=("a",)):
    """Documents 1, 2, ... with extra columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, None, sources[i % len(sources)], 0, "x", "y") for i, t in enumerate(texts, 1)], DOCS)


ODD = (None, "", "  \n", "word", "word", "é ü 漢字", "x" * 5_000, "many words " * 20_000)


def test_links_join_all_fingerprints_within_the_distance(spark):
    # Made-up fingerprints: chains of 3, 2 and 1 flipped bits, in one byte and over several, and pairs just too far apart.
    base = 0x0123456789ABCDEF
    bits = {base, base ^ 0b111, base ^ 0b111111, base ^ (1 << 62 | 1 << 40 | 1 << 3), base ^ (0b1111 << 20), 0, 1 << 63, (1 << 63) | 0b1111}
    signed = [b - (1 << 64) if b >> 63 else b for b in bits]
    frame = spark.createDataFrame([(b,) for b in signed], "bits long")
    links = simhash.fingerprint_links(simhash.with_possible_partner(frame, 3), 3)
    root = {b: b for b in signed}
    for _ in signed:
        for a, b in combinations(signed, 2):
            if ((a ^ b) & (1 << 64) - 1).bit_count() <= 3:
                root[a] = root[b] = min(root[a], root[b])
    found = {r["node"]: r["root"] for r in connected_components(links).collect()}
    assert {b: found.get(b, b) for b in signed} == root


def test_components_of_a_long_chain(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (100, 101), (7, 7)], "a long, b long")
    found = {r["node"]: r["root"] for r in connected_components(chain).collect()}
    assert found == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def test_near_duplicates_of_odd_texts(spark):
    found = {r["doc_id"]: r for r in simhash.near_duplicates(docs(spark, *ODD)).collect()}
    assert [found[i]["component_id"] for i in range(1, 6)] == [1, 1, 1, 4, 4]
    assert found[1]["fingerprint"] == "0" * 16
    assert simhash.near_duplicates(docs(spark, "a").limit(0)).count() == 0


# Made-up personal data, well formed and not.
PRIVATE = "a.b@c.example, x@y, +1 (215) 555-0100, 10.0.0.1.2 300.1.1.1 4111 1111 1111 1111 4111111111111112 é@z.example"


def base_by_pattern(text):
    number = lambda m: re.sub("[^0-9]", "", m.group())
    luhn = lambda d: sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(d))) % 10 == 0
    email = re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)
    ip = (m for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if max(map(int, m.group().split("."))) <= 255)
    card = (m for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 14 <= len(number(m)) <= 19 and luhn(number(m)))
    phone = (m for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 10 <= len(number(m)) <= 15)
    return sorted((m.start(), kind, m.end()) for kind, matches in enumerate((email, ip, card, phone)) for m in matches)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from([*PRIVATE.split(), "@", ".", "+", " ", "-", "1", "255", "..", "a", "_"]), max_size=12))
def test_confirmed_spans_equal_the_patterns(parts):
    text = "".join(parts)
    assert pii.confirmed_spans(text) == base_by_pattern(text)


def test_redaction(spark):
    frame = docs(spark, PRIVATE, *ODD)
    model = pii.train(frame)
    out = [r[0] for r in frame.select(pii.redact(frame, model)).collect()]
    assert out[0].startswith("<EMAIL>, x@y, <PHONE>, <IP>.2 ")
    assert out[1:] == list(ODD)


def test_informal_data_is_added_where_it_is_common(spark):
    # Made-up people and numbers, most of them written informally.
    def number(i):
        return f"({200 + i * 7 % 700}) 555-{1000 + i * 37 % 9000}"

    formal = [f"call +1 {number(i)} or write to user{i}@host{i % 9}.example today" for i in range(60)]
    informal = [f"reach me under {number(i)} or at user{i} (at) host{i % 9}.example today" for i in range(300)]
    other = [f"order no {number(i)} of 2024-01-{10 + i % 20}, 1990 1995 2000, serial {10**9 + i * 7919}" for i in range(60)]
    find = pii.finder(pii.train(docs(spark, *formal, *informal, *other)))
    added = [[text[s:e] for s, _, e in find(text)[1]] for text in informal]
    assert added == [[number(i), f"user{i} (at) host{i % 9}.example"] for i in range(300)]
    assert not any(find(text)[1] for text in other)


def test_contamination_of_odd_tables(spark):
    item = "one two three four five six seven eight nine ten eleven"
    items = spark.createDataFrame([(1, item), (2, "Short item"), (3, None), (4, "..."), (5, item), (None, "lone")], "item_id long, text string")
    texts = [f"zero {item.upper()} twelve", item.replace("six", "6"), "a short, ITEM; lone", "short", *ODD]
    found = {r["doc_id"]: r for r in decontamination.contamination(docs(spark, *texts), items).collect()}
    assert [(found[i]["n_words"], found[i]["n_hit"], found[i]["items"]) for i in range(1, 6)] == [
        (13, 11, ["1", "5"]), (11, 0, []), (4, 3, ["2"]), (1, 0, []), (0, 0, []),
    ]
    assert decontamination.contamination(docs(spark, item), items.limit(0)).first()["n_hit"] == 0


@given(st.text("ab", max_size=30), st.text("abc", min_size=1, max_size=12))
def test_phrases_are_longest_matches(sample, word):
    count, at = 0, 0
    while at < len(word):
        length = max([n for n in range(1, len(word) - at + 1) if word[at : at + n] in sample], default=1)
        count, at = count + 1, at + length
    assert language.phrases(language.suffix_automaton(sample), word) == count


def test_languages(spark):
    english, german = "the cat and the dog were there with them", "der hund und die katze waren nicht bei ihnen"
    labelled = spark.createDataFrame([(1, english, "en"), (2, german, "de"), (3, None, "fr"), (4, "x", None)], "doc_id long, text string, lang string")
    model = language.train(labelled)
    frame = docs(spark, "the dog and the cat", "die katze und der hund", "123 ... ½", *ODD)
    found = [r[0]["lang"] for r in frame.select(language.identify_language(frame, model)).collect()]
    assert found[:6] == ["en", "de", "und", "und", "und", "und"]
    assert frame.select(language.identify_language(frame, language.train(labelled.limit(0)))).first()[0]["lang"] == "und"


def test_a_rare_language_is_learnt_whole(spark):
    common = [(i, "the cat and the dog were there with them", "en") for i in range(3_000)]
    rare = [(i, f"wort{chr(97 + i % 26)} und", "de") for i in range(3_000, 3_026)]
    labelled = spark.createDataFrame(common + rare, "doc_id long, text string, lang string")
    found = {r["lang"]: r["count"] for r in sample_per_group(labelled, "doc_id", "lang", 100).groupBy("lang").count().collect()}
    assert found["de"] == 26 and 60 < found["en"] < 140
    moves, _ = language.train(labelled, rows=30)["de"]
    assert all(language.phrases(moves, f" wort{letter} ") == 1 for letter in "abcdefghijklmnopqrstuvwxyz")


def test_mix_meets_its_targets(spark):
    texts = ["w " * (1 + i % 7) for i in range(200)] + ["w " * 400, None, ""]
    frame = docs(spark, *texts, sources=("b", "a", None, "c", "c", "c", "c"))
    rows = mixing.mix_sources(frame).join(frame.select("doc_id", "source"), "doc_id").collect()
    assert len(rows) == len(texts)
    total = sum(r["size"] for r in rows)
    by_source = {r["source"]: r for r in rows}
    assert sum(r["target"] for r in by_source.values()) == pytest.approx(total)
    for source, any_row in by_source.items():
        own = [r for r in rows if r["source"] == source]
        assert sum(r["taken"] for r in own) == pytest.approx(any_row["target"], abs=0.51)
        assert any_row["target"] <= 3 * any_row["source_size"] + 1e-6
    assert all(r["taken"] <= 3 * r["size"] and r["taken"] == sum(c["words"] for c in r["copies"]) for r in rows)
    assert mixing.mix_sources(frame.limit(0)).count() == 0


def test_position_inverts_the_schedule(spark):
    share = np.linspace(0, 1, 5)
    frame = spark.createDataFrame([(float(x),) for x in share], "share double")
    for start, end in ((2.0, 2.0), (0.0, 2.0), (3.0, 1.0)):
        at = np.array([r[0] for r in frame.select(mixing.training_position(frame.share, *map(mixing.F.lit, (start, end)))).collect()])
        assert (start * at + (end - start) * at**2 / 2) == pytest.approx(share * (start + end) / 2)


def test_quality_learns_from_votes(spark):
    good = [f"This is sentence number {w}. It has several plain words about the {w} and a few others." for w in "abcdefghijklmnopqrst"]
    bad = [f"{w.upper() * 3}!! BUY!! NOW!! {w.upper()}!! CHEAP!!" for w in "abcdefgh"]
    frame = docs(spark, *good, *bad, *ODD)
    score = [r[0] for r in frame.select(quality.quality(frame, quality.train(frame))).collect()]
    assert min(score[:20]) > 0.5 > max(score[20:28])
    assert score[28:31] == [0, 0, 0]
    assert quality.train(frame.limit(0)) is None


def test_quality_reads_all_of_a_text_without_blanks():
    plain = "漢字" * 20
    cache = quality.WordCache(quality.bucket_of)
    start, whole = quality.hashed_features(plain, cache), quality.hashed_features(plain + "!?#1A" * 200, cache)
    assert (start != whole).any()
    assert whole[quality.bucket_of(plain)] == pytest.approx(1 / 26)


def test_a_late_loop_is_voted_bad():
    varied = " ".join(f"word{i}" for i in range(1_500))
    assert quality.votes(varied)[3] == 1
    assert quality.votes(varied + " on and on" * 400)[3] == -1


def test_toxicity_learns_from_positive_and_unlabelled_texts(spark):
    # Made-up insult words.
    clean = [f"a calm text about {w} things and other matters" for w in ("red", "blue", "green", "old", "new", "big", "small", "warm")] * 5
    toxic = [f"you {w} zorgblat about {w} matters" for w in ("red", "blue", "green", "old", "new", "big")]
    frame = docs(spark, *clean, *toxic, *ODD)
    labels = spark.createDataFrame([(i, int(i > 40)) for i in range(1, 45)] + [(46, None)], "doc_id long, toxic int")
    score = [r[0] for r in frame.select(toxicity.toxicity(frame, toxicity.train(frame, labels))).collect()]
    assert max(score[:40]) < 0.5 < min(score[40:46])
    assert toxicity.train(frame, labels.where("toxic = 0")) is None


def test_ordinary_numbers_are_left_alone(spark):
    # Made-up contacts to learn from, in texts that are all longer than a training passage.
    def number(i):
        return f"({200 + i * 7 % 700}) 555-{1000 + i * 37 % 9000}"

    rest = "and so the long story went on. " * 40
    card = "4111 1111 1111 1111"
    known = [f"call +1 {number(i)}, host 10.0.{i % 99}.7, card {card} or write to user{i}@host{i % 9}.example today {rest}" for i in range(90)]
    find = pii.finder(pii.train(docs(spark, *known), letters=500))
    ordinary = [
        "room 314 159 2653", "ISO 9001 14001 27001", "results 12 45 78 91 33", "about 8 336 817 1990 people", "it read 10 . 2 . 30 . 4 there",
        "scores 21 14 7 3 28 17 10 24 3", "scores 4 11 11 11 11 11 11 11 1",
    ]
    assert [find(text)[1] for text in ordinary] == [[]] * len(ordinary)
    informal = [f"reach me under {number(4)}", "phone 215 555 0100", "mail bob (at) host.example"]
    assert [len(find(text)[1]) for text in informal] == [1, 1, 1]


def test_long_digit_runs_are_searched(spark):
    text = "0" * 5_000 + ".1.1.1 " + "9" * 5_000 + " 1" * 5_000
    assert pii.confirmed_spans(text) == [(0, 1, 5_006)]
    assert [r[0] for r in docs(spark, text).select(pii.redact(docs(spark, text), pii.train(docs(spark, text)))).collect()][0].startswith("<IP> 9")


def test_models_learn_from_long_texts_alone(spark):
    # Made-up texts, all much longer than a training passage.
    words = ("red", "blue", "green", "old", "new", "big", "small", "warm")
    clean = [f"This is a calm sentence about {w} things and some other matters of the day. " * 60 for w in words] * 4
    toxic = [f"you {w} zorgblat about {w} matters, and more of it. " * 60 for w in words]
    frame = docs(spark, *clean, *toxic)
    labels = spark.createDataFrame([(i, int(i > 32)) for i in range(1, 41)], "doc_id long, toxic int")
    score = [r[0] for r in frame.select(toxicity.toxicity(frame, toxicity.train(frame, labels, letters=400))).collect()]
    assert max(score[:32]) < 0.5 < min(score[32:])
    bad = docs(spark, *clean, *(f"{w.upper()}!! BUY!! NOW!! {w.upper()}!! CHEAP!! " * 60 for w in words))
    score = [r[0] for r in bad.select(quality.quality(bad, quality.train(bad, letters=400))).collect()]
    assert min(score[:32]) > 0.5 > max(score[32:])
