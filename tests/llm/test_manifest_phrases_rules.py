"""Manifest, collocations and quality rules on small made-up rows, against plain-Python versions."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from slateworks.llm import manifest, phrases, rules

DOCS = "doc_id long, text string, lang string, source string, n_chars long, block string, leaf string, size string"
ODD = (None, "", "  \n", "word", "word", "é ü 漢字", "x" * 5_000, "many words " * 20_000)


def docs(spark, *texts, langs=("en",), sources=("a",)):
    """Documents 1, 2, ... with extra columns whose names the operators use inside."""
    rows = [(i, t, langs[i % len(langs)], sources[i % len(sources)], 0, "x", "y", "z") for i, t in enumerate(texts, 1)]
    return spark.createDataFrame(rows, DOCS)


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes, fanout):
    """Root of the nodes, and for each the digests before and after it at every level."""
    paths, own = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, own):
            first = i - i % fanout
            path.append(("".join(nodes[first:i]), "".join(nodes[i + 1 : first + fanout])))
        nodes = [sha(*nodes[i : i + fanout]) for i in range(0, len(nodes), fanout)]
        own = [i // fanout for i in own]
    return nodes[0], paths


@pytest.mark.parametrize(("fanout", "height"), [(3, 1), (2, 2), (3, 6)])
def test_proofs_lead_to_the_root(spark, fanout, height):
    # Groups of 1, 2, ... 60 rows, so that blocks and rounds are full, cut short and single.
    sizes = {None: 60, "": 1, "a": 2, "b": 9, "c": 10, "ä": 28}
    rows = [(i, group) for group, size in sizes.items() for i in range(size)] + [(3, "b"), (None, "a")]
    frame = spark.createDataFrame(rows, "doc_id long, source string")
    made = manifest.manifest(frame, manifest.row_digest("doc_id", "source"), fanout=fanout, height=height, keep={"source": frame.source})
    found = defaultdict(list)
    for row in made.withColumn("folded", manifest.fold_proof("leaf", "proof")).collect():
        found[row["source"]].append(row)

    def leaf(value, group):
        return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (value, group)))

    of_group = {}
    for group in sizes:
        values = sorted((v for v, g in rows if g == group), key=lambda v: (v is not None, v))
        of_group[group] = (values, *tree([leaf(v, group) for v in values], fanout))
    root, tops = tree([subroot for _, subroot, _ in of_group.values()], fanout)
    for (group, (values, subroot, paths)), top in zip(of_group.items(), tops):
        expected = [(v, leaf(v, group), subroot, root, [*path, *top], root) for v, path in zip(values, paths)]
        got = [(r["doc_id"], r["leaf"], r["subroot"], r["root"], [tuple(level) for level in r["proof"]], r["folded"]) for r in found[group]]
        assert sorted(got, key=str) == sorted(expected, key=str)
    assert len(made.columns) == 6


def test_manifest_of_odd_tables(spark):
    frame = docs(spark, *ODD)
    digest = manifest.row_digest("doc_id", "text")
    found = manifest.manifest(frame, digest).collect()
    assert [r["leaf"] for r in sorted(found)] == [r[0] for r in frame.select(digest).collect()]
    assert manifest.manifest(frame.limit(0), digest).count() == 0
    lone = manifest.manifest(frame.limit(1), digest).first()
    assert lone["leaf"] == lone["subroot"] == lone["root"] and lone["proof"] == []


def best_phrases(rows, longest, least, top):
    """Collocations by counting everything."""
    found, total, upper = defaultdict(Counter), Counter(), {i: i + 32 for i in range(65, 91)}
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(upper)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            found[lang].update(tuple(words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    out = []
    for lang, counts in found.items():
        longer = Counter()
        for phrase, a in counts.items():
            for k in range(2, len(phrase)) if a >= least else ():
                for i in range(len(phrase) - k + 1):
                    longer[phrase[i : i + k]] = max(longer[phrase[i : i + k]], a)
        kept = []
        for phrase, a in counts.items():
            if len(phrase) > 1 and a >= least and 100 * longer[phrase] < 50 * a or len(phrase) == longest and a >= least:
                score, k = min((10**6 * a * a // (counts[phrase[:k]] * counts[phrase[k:]]), k) for k in range(1, len(phrase)))
                kept.append((-score, -a, " ".join(phrase).encode(), a, counts[phrase[:k]], counts[phrase[k:]], score))
        out += [(lang, i, p.decode(), a, l, r, total[lang], score) for i, (_, _, p, a, l, r, score) in enumerate(sorted(kept)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("longest", [2, 3, 4])
def test_collocations_equal_a_full_count(spark, monkeypatch, longest):
    monkeypatch.setattr(phrases, "LETTERS", 100)
    words = ["New", "york", "the", "City", "é", "a\tb", "of."]
    texts = [" ".join(words[(i * j + j // 3) % len(words)] for j in range(i % 23)) for i in range(90)]
    frame = docs(spark, *texts, *ODD, "\n", "new york\x0bnew york", langs=("en", None, "de"))
    got = phrases.collocations(frame, longest, least=4, top=12).collect()
    assert sorted(map(tuple, got)) == best_phrases([(r["text"], r["lang"]) for r in frame.collect()], longest, 4, 12)
    assert phrases.collocations(frame.limit(0)).count() == 0


def test_large_counts_are_scored_exactly(spark, monkeypatch):
    # Made-up counts whose products pass 64 bits.
    a, left, right = 3 * 10**12 + 1, 7 * 10**12 + 3, 5 * 10**12 + 9
    rows = [("en", "x y", 2, a), ("en", "x", 1, left), ("en", "y", 1, right), ("en", "", 0, 10**13)]
    counted = spark.createDataFrame(rows, "lang string, phrase string, size int, found long")
    monkeypatch.setattr(phrases, "frequent_phrases", lambda *_, **__: counted)
    assert phrases.collocations(counted).first()["score"] == 10**6 * a * a // (left * right)


def test_phrases_ranked_in_parts(spark, monkeypatch):
    # Twelve pairs of words with equal scores and occurrences: ties go by phrase, whichever part ranks it first.
    frame = docs(spark, *[f"a{i} b{i}." for i in range(12)] * 5)
    monkeypatch.setattr(phrases, "PARTS", 3)
    got = phrases.collocations(frame, least=4, top=7).orderBy("rank").collect()
    assert [row["phrase"] for row in got] == sorted(f"a{i} b{i}" for i in range(12))[:7]
    assert [row["rank"] for row in got] == list(range(1, 8))


def test_key_counts_are_summed(monkeypatch):
    monkeypatch.setattr(phrases, "KEYS", 500)
    rng, sent, want = np.random.default_rng(1), Counter(), Counter()
    runs = [(rng.choice([0, 7, 2**39, 2**40 - 1, *range(2**35, 2**35 + 99)], 90).astype(np.uint64), rng.integers(1, 2**18, 90)) for _ in range(40)]
    pairs = [(key, count) for found in phrases.sum_keys(runs) for key, count in zip(*(x.tolist() for x in found))]
    for key, count in pairs:
        sent[key] += count
    for keys, counts in runs:
        for key, count in zip(keys.tolist(), counts.tolist()):
            want[key] += count
    assert sent == want and len(pairs) < 40 * 90 / 2
    assert not any(len(keys) for keys, _ in phrases.sum_keys([]))


WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counts_of(text):
    """Words, letters in words, symbols, repeated lines and repeated words."""
    words, seen = WORD.findall(text or ""), defaultdict(list)
    for i in range(len(words) - 4):
        seen[tuple(words[i : i + 5])].append(i)
    hit = {i + k for at in seen.values() if len(at) > 1 for i in at for k in range(5)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(hit)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.lists(st.sampled_from(["a", "b", "the", " ", "\n", "\x0b", "\x85", " ", "#", "|", "é", "🤯", "a b c d e f "]), max_size=60), min_size=1, max_size=20))
def test_rule_counts_equal_plain_python(spark, texts):
    frame = docs(spark, *(" ".join(parts) for parts in texts), *ODD)
    columns = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    found = {r["doc_id"]: r for r in rules.judge_quality(frame).collect()}
    for row in frame.collect():
        expected, got = counts_of(row["text"]), found[row["doc_id"]]
        assert tuple(got[c] for c in columns) == expected
        assert got["base_failed"] == (expected[0] < 10 or 100 * expected[4] > 20 * expected[0])
        assert not (got["base_failed"] and got["kept"])


def test_rules_keep_prose_alone(spark):
    prose = "It was late in the year when they left the old house, and nobody asked where the road would lead them."
    bad = [prose.replace(" ", "&&& "), prose.upper().replace(" ", "!! "), " ".join("home about shop news login terms press jobs help map".split())]
    found = rules.judge_quality(docs(spark, prose, *bad)).orderBy("doc_id").collect()
    assert [r["kept"] for r in found] == [True, False, False, False]
    assert rules.judge_quality(docs(spark, prose).limit(0)).count() == 0
