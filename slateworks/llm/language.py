"""Language of a text by cross-parsing against labelled text.

Each language keeps a suffix automaton of some of its labelled text.  A text is
cut greedily into the longest phrases that occur in that labelled text; the
fewer phrases it takes, the closer the language.  A phrase costs as many bits
as it takes to point into the labelled text, which makes languages with
samples of different length comparable.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slateworks.llm.common import CACHE_ENTRIES, per_text, sample_per_group

#: Result for a text without any letter.
UNKNOWN = "und"
_WORDS = re.compile(r"[^\W\d_]+")


def words_of(text: str) -> list[str]:
    """Lower-cased runs of letters."""
    return _WORDS.findall(text.lower())


def suffix_automaton(text: str) -> list[dict[str, int]]:
    """Transitions of the smallest automaton that accepts every substring of ``text``.

    State 0 is the start.  Built one letter at a time: ``link`` names the state
    of the longest suffix that belongs to another state, and a state is split
    when only some of its substrings can be followed by the new letter.
    """
    moves, link, length, last = [{}], [-1], [0], 0
    for letter in text:
        state, at = len(moves), last
        moves.append({}), link.append(0), length.append(length[last] + 1)
        while at >= 0 and letter not in moves[at]:
            moves[at][letter] = state
            at = link[at]
        if at >= 0:
            found = moves[at][letter]
            if length[found] == length[at] + 1:
                link[state] = found
            else:
                split = len(moves)
                moves.append(dict(moves[found])), link.append(link[found]), length.append(length[at] + 1)
                link[found] = link[state] = split
                while at >= 0 and moves[at].get(letter) == found:
                    moves[at][letter] = split
                    at = link[at]
        last = state
    return moves


def phrases(moves: list[dict[str, int]], word: str) -> int:
    """Longest-match phrases that ``word`` takes; an unseen letter is a phrase of its own."""
    count = state = 0
    for letter in word:
        following = moves[state].get(letter)
        if following is None:
            count += state > 0
            following = moves[0].get(letter, 0)
            count += following == 0
        state = following
    return count + (state > 0)


def train(labelled: DataFrame, letters: int = 40_000, rows: int = 4_000, key: str = "doc_id", text: str = "text", lang: str = "lang") -> dict:
    """Automaton and cost of a phrase in bits for each value of ``lang``.

    Learns from about ``rows`` documents of each language (all, if it has
    fewer), chosen by a hash of their key, and from at most ``letters`` letters
    of new words in each language, looked for in the first ``letters`` letters
    of a document.  Rows without a language or text are skipped.
    """
    known = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(key, text, lang)
    sample = sample_per_group(known, key, lang, rows).select(lang, F.substring(text, 1, letters).alias("piece"))
    seen: dict[str, dict[str, None]] = {}
    left: dict[str, int] = {}
    for name, piece in sample.orderBy(lang, F.xxhash64("piece")).toLocalIterator():
        vocabulary = seen.setdefault(name, {})
        if left.setdefault(name, letters) > 0:
            for word in words_of(piece):
                if word not in vocabulary:
                    vocabulary[word] = None
                    left[name] -= len(word) + 2
    samples = {name: " " + "  ".join(words) + " " for name, words in sorted(seen.items()) if words}
    return {name: (suffix_automaton(sample), math.log2(len(sample) + 1)) for name, sample in samples.items()}


def classifier(model: dict) -> Callable[[str], tuple[str, float]]:
    """Function from a text to its language and the language's probability."""
    names = list(model)
    automata = [moves for moves, _ in model.values()]
    bits = np.array([cost for _, cost in model.values()])

    class Costs(dict):
        """Phrases of each language for the words seen so far."""

        def __missing__(self, word: str) -> int:
            self[word] = number = len(self)
            if number == len(self.table):
                self.table = np.concatenate([self.table, np.zeros_like(self.table)])
            self.table[number] = [phrases(moves, f" {word} ") for moves in automata]
            return number

    costs = Costs()
    costs.table = np.zeros((1024, len(names)), np.int32)

    def classify(text: str) -> tuple[str, float]:
        words = [word for word in words_of(text) if word.isalpha() or any(map(str.isalpha, word))]
        if not words or not names:
            return UNKNOWN, 0.0
        if len(costs) > CACHE_ENTRIES:
            costs.clear()
        numbers = np.fromiter(map(costs.__getitem__, words), np.int64, len(words))
        total = costs.table[numbers].sum(axis=0) * bits
        best = int(total.argmin())
        return names[best], float(1 / np.exp2(np.maximum(total[best] - total, -60)).sum())

    return classify


def identify_language(docs: DataFrame, model: dict, text: str = "text") -> Column:
    """Column ``struct<lang, score>`` for the text column of ``docs``.

    The language is one of the model's, or ``und`` with score 0 for a text
    that is NULL or has no letter (or if the model knows no language); ties go
    to the first language in order.  The model's size is bounded by the letters
    that it learnt from in each language.  Whole texts are parsed, word by word.
    """
    return per_text(docs, classifier, "lang string, score double", model)(F.col(text))
