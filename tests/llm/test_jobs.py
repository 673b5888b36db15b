"""The corpus jobs on a small made-up folder of tables, each column against a plain-Python version."""

from __future__ import annotations

import hashlib
import random
import re
from binascii import crc32
from collections import Counter, defaultdict

import pytest
import sentencepiece
import xxhash
from test_documents import PRIVATE, base_by_pattern
from test_tokens_urls_vectors import MODEL

from slateworks.llm import jobs

WORDS = "the a of river stone light under old house runs was near green and small water is by tree".split()
PASSAGE = "Seven brown foxes, 12 of them lame, crossed the wide river before noon yesterday"
ITEMS = [(1, PASSAGE), (2, "Short item"), (10, PASSAGE + " again"), (3, None), (4, "?!"), (5, "été ÉTÉ short")]


def made_up_documents():
    """Prose, near and exact copies of it, benchmark passages, personal data and odd rows."""
    pick = random.Random(3)
    prose = [" ".join(pick.choices(WORDS, k=k)) + "." for k in (1, 2, 3, 9, 40, 300, 300, 300, 2_000)]
    near = [prose[-1].replace("river", "brook", n) for n in (1, 2, 30)] + [prose[5].upper(), prose[5] + " end"]
    passages = [f"{prose[4]} {PASSAGE.lower()} again {prose[3]}", f"{PASSAGE} {PASSAGE}", PASSAGE[6:], "a SHORT, item", "x été ÉtÉ short"]
    private = [PRIVATE, f"{prose[4]}\n{PRIVATE}\n{PRIVATE}"]
    odd = [None, None, "", " \n\t", "\n", "one\n\none\n", "漢字" * 3_000, "é\x0bü\x0cö \x1cz z", "again and " * 4_000, "# $ | # %" * 9, "a😀\nb"]
    texts = prose + near + passages + private + odd
    langs, sources = ("en", "de", None), ("web", None, "books", "web", "ä", "")
    return [(i * 7, t, langs[i % 3], sources[i % 6], len(t) if t and i % 5 else None) for i, t in enumerate(texts)]


ROWS = made_up_documents()
TEXTS = {row[0]: row[1] or "" for row in ROWS}


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(ROWS, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(ITEMS, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in TEXTS], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def by_id(frame):
    rows = frame.collect()
    found = {row["doc_id"]: row for row in rows}
    assert len(rows) == len(ROWS) and found.keys() == TEXTS.keys()
    return found


def lower(text):
    return re.sub("[A-Z]", lambda m: m.group().lower(), text)


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def fingerprint(text):
    words = split(lower(text))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(shingle, seed=42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicate_groups(spark, root):
    bits = {i: fingerprint(text) for i, text in TEXTS.items()}
    group = {i: i for i in bits}
    for _ in bits:
        group = {i: min(group[j] for j in bits if (bits[i] ^ bits[j]).bit_count() <= 3) for i in bits}
    found = by_id(jobs.near_duplicate_groups(spark, root))
    assert {i: (r["fingerprint"], r["component_id"]) for i, r in found.items()} == {i: (f"{bits[i]:016x}", group[i]) for i in bits}
    assert len(set(group.values())) < len(set(TEXTS.values()))


def test_personal_data_spans(spark, root):
    kinds = ("email", "ip", "card", "phone")
    for i, row in by_id(jobs.personal_data_spans(spark, root)).items():
        base = base_by_pattern(TEXTS[i])
        named = [f"{kinds[kind]}:{start}:{end}" for start, kind, end in base]
        counts = Counter(kind for _, kind, _ in base)
        assert [row[f"n_{kind}"] for kind in kinds] == [counts[n] for n in range(4)]
        assert row["base_sha256"] == sha(",".join(named))
        assert set(named) <= set(row["spans"].split(","))


def test_token_counts(spark, root):
    encoder = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    expected = {i: (len(text.encode()), len(encoder.encode(text))) for i, text in TEXTS.items()}
    found = by_id(jobs.token_counts(spark, root, MODEL))
    assert {i: (r["n_bytes"], r["n_tokens"]) for i, r in found.items()} == expected
    assert {r["over_limit"] for r in found.values()} == {True, False}
    assert all(r["over_limit"] == (r["n_tokens"] > 4096) for r in found.values())


def test_benchmark_contamination(spark, root):
    def plain(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text or ""))

    windows = defaultdict(set)
    for item, text in ITEMS:
        words = plain(text)
        for at in range(max(1, len(words) - 9)) if words else ():
            windows[tuple(words[at : at + 10])].add(str(item))
    for i, row in by_id(jobs.benchmark_contamination(spark, root)).items():
        words, hit, items = plain(TEXTS[i]), set(), set()
        for size in {len(window) for window in windows}:
            for at in range(len(words) - size + 1):
                if found := windows.get(tuple(words[at : at + size])):
                    hit |= set(range(at, at + size))
                    items |= found
        assert row.asDict() == {
            "doc_id": i, "n_words": len(words), "n_hit": len(hit), "n_items": len(items),
            "items_sha256": sha(",".join(sorted(items))), "contaminated": bool(hit),
        }


def test_source_mix_targets(spark, root):
    size, total = {i: len(split(text)) for i, text in TEXTS.items()}, Counter()
    for i, _, _, source, _ in ROWS:
        total[source] += size[i]
    order = sorted(total, key=lambda source: (source is None, source or ""))
    weight = {source: 1 + n % 3 for n, source in enumerate(order)}
    target, free, left = {}, set(order), sum(total.values())
    while True:
        share = {source: left * weight[source] / sum(weight[s] for s in free) for source in free}
        full = {source for source in free if share[source] > 3 * total[source]}
        if not full:
            target |= share
            break
        target |= {source: 3 * total[source] for source in full}
        free, left = free - full, left - sum(3 * total[source] for source in full)
    found, taken = by_id(jobs.source_mix(spark, root)), Counter()
    for i, _, _, source, _ in ROWS:
        row = found[i]
        assert (row["size"], row["source_size"]) == (size[i], total[source])
        assert row["target"] == pytest.approx(target[source]) and row["taken"] <= 3 * size[i]
        taken[source] += row["taken"]
    assert all(abs(taken[source] - target[source]) <= 0.51 for source in order)
    assert found == by_id(jobs.source_mix(spark, root))


def up(nodes):
    """The root of ``nodes`` and the siblings that lead each of them to it."""
    if len(nodes) == 1:
        return nodes[0], [[]]
    runs = [nodes[i : i + 3] for i in range(0, len(nodes), 3)]
    root, above = up([sha(*run) for run in runs])
    return root, [[(run[:at], run[at + 1 :]), *above[n]] for n, run in enumerate(runs) for at in range(len(run))]


def test_dataset_manifest(spark, root):
    def leaf(row, text):
        doc_id, _, lang, source, n_chars = row
        return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))

    groups = defaultdict(list)
    for row in sorted(ROWS):
        groups[row[3]].append(row)
    order = sorted(groups, key=lambda source: (source is not None, (source or "").encode()))
    trees = {source: up([leaf(row, row[1]) for row in groups[source]]) for source in order}
    top, tops = up([trees[source][0] for source in order])
    found, verified = by_id(jobs.dataset_manifest(spark, root)), set()
    for source, above in zip(order, tops):
        subroot, paths = trees[source]
        for row, path in zip(groups[source], paths):
            altered = row[1] is not None and crc32(str(row[0]).encode()) % 2 == 0
            folded = leaf(row, row[1].replace("\n", "") if altered else row[1])
            for before, after in [*path, *above]:
                folded = sha(*before, folded, *after)
            siblings = sha(*(digest for before, after in [*path, *above] for digest in [*before, *after]))
            assert found[row[0]].asDict() == {
                "doc_id": row[0], "leaf": leaf(row, row[1]), "subroot": subroot, "root": top,
                "proof_sha256": siblings, "folded_root": folded, "verified": folded == top,
            }
            verified.add(folded == top)
    assert verified == {True, False}


def test_quality_rules(spark, root):
    for i, row in by_id(jobs.quality_rules(spark, root)).items():
        text, words = TEXTS[i], split(TEXTS[i])
        lines = [line for line in text.split("\n") if split(line)]
        windows = [tuple(words[at : at + 5]) for at in range(len(words) - 4)]
        often = Counter(windows)
        repeated = {at + n for at, window in enumerate(windows) if often[window] > 1 for n in range(5)}
        failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
        expected = (len(words), len("".join(words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed)
        assert tuple(row)[1:7] == expected
        assert not (failed and row["kept"])


@pytest.mark.parametrize(("job", "folds", "held"), [(jobs.toxicity_scores, 5, 0), (jobs.document_languages, 3, 1)])
def test_scores_and_held_out_rows(spark, root, job, folds, held):
    found = by_id(job(spark, root))
    assert {i: r["held_out"] for i, r in found.items()} == {i: crc32(str(i).encode()) % folds == held for i in TEXTS}
    assert all(0 <= r["score"] <= 1 for r in found.values())
    for i, row in found.items():
        if "predicted" in row:
            assert row["predicted"] == int(row["score"] >= 0.5)
        else:
            assert row["lang_pred"] in (("en", "de") if re.search(r"[^\W\d_]", TEXTS[i]) else ("und",))
