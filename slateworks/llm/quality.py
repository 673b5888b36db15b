"""Quality of texts from weak labels.

Simple labellers vote good, bad or not at all on each text.  They overlap and
err, so expectation-maximisation estimates from their agreement how often each
is right, and gives the probability that a text with given votes is good.  A
linear scorer on hashed word forms learns those labels and judges every text,
also where the labellers are silent.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slateworks.llm.common import WordCache, per_text, sample_passages

BUCKETS = 1 << 12
#: Most signs of a word that make one form; longer words, as in scripts without blanks, are cut.
PIECE = 40
_ENDS = re.compile(r"[.!?…。！？]+(?:\s|$)")
_SENTENCE_WORDS = (2, 60)
#: Words among which repeats are counted: longer texts repeat more words without being worse.
RUN = 1_000


def _vote(value: float, good: float, bad: float) -> int:
    """1 up to ``good``, -1 from ``bad`` on, 0 between."""
    return 1 if value <= good else -1 if value >= bad else 0


def most_repeated(words: list[str]) -> float:
    """Largest share of repeated words in a run of RUN words; the runs cover all words, the last one ends with them."""
    starts = [*range(0, len(words) - RUN, RUN), max(0, len(words) - RUN)]
    return max(1 - len(set(words[at : at + RUN])) / len(words[at : at + RUN]) for at in starts)


def votes(text: str) -> tuple[int, ...]:
    """Votes of the labellers: 1 good, -1 bad, 0 silent.  A text without words gets -1 from the first alone.

    In order: letters and digits among visible signs, capitals among letters,
    words equal to the one before, different words in the run of RUN words that
    has fewest, signs at the end of words, and words per sentence.
    """
    words = text.split()
    if not words:
        return (-1, 0, 0, 0, 0, 0)
    visible = sum(map(len, words))
    plain = sum(map(str.isalnum, text))
    capitals = sum(map(str.isupper, text))
    repeated = sum(a == b for a, b in zip(words, words[1:])) / len(words)
    signs = sum(not word[-1].isalnum() and (len(word) == 1 or not word[-2].isalnum()) for word in words) / len(words)
    per_sentence = len(words) / max(1, len(_ENDS.findall(text)))
    least, most = _SENTENCE_WORDS
    return (
        _vote(1 - plain / visible, 0.06, 0.12),
        _vote(capitals / max(1, plain), 0.15, 0.4),
        _vote(repeated, 0.02, 0.1),
        _vote(most_repeated(words), 0.6, 0.8) if len(words) >= 50 else 0,
        _vote(signs, 0.02, 0.15),
        0 if len(words) < least else 1 if least <= per_sentence <= most else -1,
    )


def estimate_accuracies(patterns: dict[tuple[int, ...], int], rounds: int = 50) -> dict:
    """Prior and accuracies of the labellers, by expectation-maximisation over vote patterns and their counts.

    A labeller is right with one probability on good texts and another on bad
    ones, independently of the others; silence says nothing.  On good texts it
    is right more often than not; a kind of bad text may be seen by one alone.
    """
    seen = np.array(list(patterns), float).reshape(len(patterns), -1)
    count = np.array(list(patterns.values()), float)
    prior, right = 0.7, np.full((2, seen.shape[1]), 0.8)  # of good texts, of bad texts
    for _ in range(rounds):
        chance = good_chance(seen, prior, right)
        prior = float(np.clip((count @ chance) / count.sum(), 0.01, 0.99))
        for side, share, vote, least in ((0, chance, 1, 0.5), (1, 1 - chance, -1, 0.05)):
            mass = (count * share) @ (seen != 0)
            right[side] = np.clip(((count * share) @ (seen == vote) + 1) / (mass + 2), least, 0.995)
    return {"prior": prior, "right": right}


def good_chance(seen: np.ndarray, prior: float, right: np.ndarray) -> np.ndarray:
    """Probability that a text is good, for each row of votes."""
    good = np.where(seen == 1, right[0], np.where(seen == -1, 1 - right[0], 1)).prod(axis=1) * prior
    bad = np.where(seen == -1, right[1], np.where(seen == 1, 1 - right[1], 1)).prod(axis=1) * (1 - prior)
    return good / (good + bad)


def _form(word: str) -> str:
    """Kind of each sign of a word, runs shortened: ``Word!!`` becomes ``Aa!!``."""
    kinds = ("A" if c.isupper() else "a" if c.isalpha() else "0" if c.isdigit() else c for c in word)
    form = ""
    for kind in kinds:
        if not form.endswith(kind if kind in "Aa0" else 2 * kind):
            form += kind
    return form


def pieces(text: str) -> list[str]:
    """Words of a text, those of more than PIECE signs cut into pieces of that length."""
    words = text.split()
    if max(map(len, words), default=0) <= PIECE:
        return words
    return [word[at : at + PIECE] for word in words for at in range(0, len(word), PIECE)]


def bucket_of(word: str) -> int:
    """Feature number of a word's form."""
    return zlib.crc32(_form(word).encode("utf-8", "replace")) % (BUCKETS - 2)


def hashed_features(text: str, buckets: dict[str, int]) -> np.ndarray:
    """Shares of hashed word forms, of repeats of the word before, and a constant."""
    words = pieces(text)
    numbers = np.fromiter(map(buckets.__getitem__, words), np.int64, len(words))
    shares = np.bincount(numbers, minlength=BUCKETS).astype(np.float32) / max(1, len(words))
    shares[BUCKETS - 2] = sum(a == b for a, b in zip(words, words[1:])) / max(1, len(words))
    shares[BUCKETS - 1] = 1
    return shares


def fit_scorer(x: np.ndarray, y: np.ndarray, steps: int = 300) -> np.ndarray:
    """Weights of a logistic scorer for soft labels ``y``, by Adam steps."""
    weights, momentum, scale = (np.zeros(x.shape[1], np.float32) for _ in range(3))
    for step in range(1, steps + 1):
        gradient = x.T @ (1 / (1 + np.exp(-np.clip(x @ weights, -30, 30))) - y) / len(y) + 1e-5 * weights
        momentum = 0.9 * momentum + 0.1 * gradient
        scale = 0.99 * scale + 0.01 * gradient**2
        weights -= 0.2 * (momentum / (1 - 0.9**step)) / (np.sqrt(scale / (1 - 0.99**step)) + 1e-7)
    return weights


def _labels(texts: list[str], model: dict) -> np.ndarray:
    return good_chance(np.array([votes(text) for text in texts], float), model["prior"], model["right"]).astype(np.float32)


def train(docs: DataFrame, rows: int = 4_000, letters: int = 20_000, key: str = "doc_id", text: str = "text") -> dict | None:
    """Accuracies of the labellers over all ``docs``, and the scorer's weights.

    The votes of every document are counted by pattern; there are at most 3 ** 6
    patterns.  The scorer learns from about ``rows`` documents, chosen by a hash
    of their key; longer ones give a passage of ``letters`` letters.  None for an
    empty table.
    """
    names = [f"v{i}" for i in range(6)]
    ballot = per_text(docs, lambda _: votes, ", ".join(f"{name} int" for name in names))
    counted = docs.select(ballot(F.col(text)).alias("v")).select("v.*").groupBy(*names).count().collect()
    if not counted:
        return None
    model = estimate_accuracies({tuple(row)[:-1]: row["count"] for row in counted})
    texts = list(sample_passages(docs, rows, letters, key, text))
    if texts:
        buckets = WordCache(bucket_of)
        x = np.stack([hashed_features(body, buckets) for body in texts])
        model["weights"] = fit_scorer(x, _labels(texts, model))
    else:
        model["weights"] = np.zeros(BUCKETS, np.float32)
    return model


def scorer(weights: np.ndarray) -> Callable[[str], tuple[float]]:
    """Function from a text to the probability that it is good."""
    buckets = WordCache(bucket_of)

    def score(text: str) -> tuple[float]:
        if not text.strip():
            return (0.0,)
        return (float(1 / (1 + np.exp(-np.clip(hashed_features(text, buckets) @ weights, -30, 30)))),)

    return score


def quality(docs: DataFrame, model: dict | None, text: str = "text") -> Column:
    """Probability that each whole text of ``docs`` is good, from 0 to 1; NULL, empty and blank texts score 0."""
    weights = np.zeros(BUCKETS, np.float32) if model is None else model["weights"]
    return per_text(docs, scorer, "score double", weights)(F.col(text))["score"]
