"""Toxicity of texts, learnt from confirmed toxic examples and unlabelled text.

Unlabelled text holds toxic documents too, so it can't serve as a negative
class.  With the class prior p, the risk of the negative class equals the risk
of all unlabelled text minus p times that of the toxic examples.  That estimate
is kept from going below zero, where it would only reward overfitting.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slateworks.llm.common import WordCache, per_text, sample_by_key, sample_passages

_WORDS = re.compile(r"[^\W\d_]+")


def grams_of(word: str) -> set[str]:
    """Runs of four letters of a word, its ends marked by blanks.  They also catch inflected and altered words."""
    padded = f" {word} "
    return {padded[i : i + 4] for i in range(max(1, len(padded) - 3))}


def features(text: str, of_word: dict[str, Iterable]) -> set:
    """Different features of the lower-cased words of a text, looked up in ``of_word``."""
    return set().union(*map(of_word.__getitem__, set(_WORDS.findall(text.lower()))))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(
    toxic: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, steps: int = 100, least: int = 3, decay: float = 1e-3
) -> tuple[dict[int, float], float]:
    """Weight per feature and bias of a linear classifier under the non-negative risk.

    Examples are arrays of feature numbers.  Features get a weight if they occur
    in ``least`` toxic examples or more, and at least twice as often there as in
    unlabelled text.  The logistic loss is minimised over all examples by Adam
    steps.
    """
    found = [*toxic, *unlabelled]
    row, column = np.repeat(np.arange(len(found)), [len(x) for x in found]), np.concatenate(found)
    size = int(column.max(initial=0)) + 1
    often, usual = (np.bincount(column[part], minlength=size) for part in (row < len(toxic), row >= len(toxic)))
    chosen = np.flatnonzero((often >= least) & (often * len(unlabelled) >= 2 * usual * len(toxic)))
    place = np.full(size, -1)
    place[chosen] = np.arange(len(chosen))
    kept = place[column] >= 0
    row, column = row[kept], place[column[kept]]
    positive = np.arange(len(found)) < len(toxic)
    share = np.where(positive, prior / len(toxic), 1 / len(unlabelled))
    weights = np.zeros(len(chosen) + 1)
    momentum, scale = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        margin = np.bincount(row, weights[column], len(found)) + weights[-1]
        chance = _sigmoid(margin)
        as_negative = share * np.logaddexp(0, margin)
        # Slopes of the risk of toxic examples called clean, and of the estimated risk of clean texts called toxic.
        of_toxic = np.where(positive, share * (chance - 1), 0)
        of_clean = np.where(positive, -share, share) * chance
        pull = of_toxic + of_clean if as_negative[~positive].sum() >= as_negative[positive].sum() else -of_clean
        gradient = np.append(np.bincount(column, pull[row], len(chosen)), pull.sum())
        gradient[:-1] += decay * weights[:-1]
        momentum = 0.9 * momentum + 0.1 * gradient
        scale = 0.99 * scale + 0.01 * gradient**2
        weights -= 0.1 * (momentum / (1 - 0.9**step)) / (np.sqrt(scale / (1 - 0.99**step)) + 1e-8)
    return dict(zip(chosen.tolist(), weights[:-1].tolist())), float(weights[-1])


def train(
    docs: DataFrame,
    labels: DataFrame,
    toxic_rows: int = 3_000,
    unlabelled_rows: int = 9_000,
    letters: int = 20_000,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
) -> dict | None:
    """Classifier from about so many toxic and unlabelled documents; a longer one gives a passage of ``letters`` letters.

    The prior is the toxic share among all ``labels``.  Only rows labelled 1 are
    used as examples; the unlabelled ones are drawn from all of ``docs``.
    Returns None if nothing is labelled toxic.
    """
    counts = labels.where(F.col(label).isNotNull()).agg(F.avg(label), F.sum(label)).first()
    if not counts[1]:
        return None
    ids = F.broadcast(sample_by_key(labels.where(F.col(label) == 1).select(key), key, toxic_rows).distinct())
    numbers: dict[str, int] = {}
    of_word = WordCache(lambda word: [numbers.setdefault(gram, len(numbers)) for gram in sorted(grams_of(word))], 100_000)

    def examples(rows: DataFrame, count: int) -> list[np.ndarray]:
        passages = sample_passages(rows.select(key, text), count, letters, key, text)
        return [np.array(sorted(features(passage, of_word)), np.int32) for passage in passages]

    toxic, unlabelled = examples(docs.join(ids, key), toxic_rows), examples(docs, unlabelled_rows)
    if not toxic or not unlabelled:
        return None
    weights, bias = fit(toxic, unlabelled, float(counts[0]))
    return {"weights": {gram: weights[number] for gram, number in numbers.items() if number in weights}, "bias": bias}


def scorer(model: dict) -> Callable[[str], tuple[float]]:
    """Function from a text to the probability that it is toxic."""
    weights, bias = model["weights"], model["bias"]

    known = WordCache(lambda word: tuple(gram for gram in grams_of(word) if gram in weights))

    def score(text: str) -> tuple[float]:
        found = sorted(features(text, known))
        return (float(_sigmoid(np.float64(bias + sum(weights[gram] for gram in found)))),)

    return score


def toxicity(docs: DataFrame, model: dict | None, text: str = "text") -> Column:
    """Probability that each whole text of ``docs`` is toxic, from 0 to 1.

    NULL and empty texts get the score of a text without known features; without a
    model every score is 0.
    """
    return per_text(docs, scorer, "score double", model or {"weights": {}, "bias": -30.0})(F.col(text))["score"]
