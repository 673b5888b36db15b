"""Exact token counts of every prefix of a text.

The counts follow a byte-pair encoding whose pieces never run from one word into
the next.  Within a word, dynamic programming finds the count of each prefix:
the encoding of a prefix ends in the one piece that fits the last piece of the
prefix before it.  Cumulated over words, this answers how many tokens any prefix
has and how much text fits a budget, without encoding again.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slateworks.llm.common import CACHE_ENTRIES, WordCache, per_text

SPACE = "▁"  # stands for a blank in pieces
_UNITS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


def _packed(counts: list[int]) -> Sequence[int]:
    """Rising counts in as little memory as they need."""
    return bytes(counts) if counts[-1] < 256 else tuple(counts)


class PrefixCounter:
    """Token counts of texts and their prefixes for one SentencePiece BPE model."""

    def __init__(self, model: bytes):
        self._encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(self._encoder.get_piece_size())
        special = (self._encoder.is_byte, self._encoder.is_control, self._encoder.is_unknown)
        self._pieces = {self._encoder.id_to_piece(i): i for i in ids if not any(kind(i) for kind in special)}
        if any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in self._pieces):
            raise ValueError("the model has pieces that run over a word's end")
        self._joined = {pair for piece in self._pieces for pair in zip(piece, piece[1:])}
        lengths: dict[str, set[int]] = {}
        for piece in self._pieces:
            lengths.setdefault(piece[-2:], set()).add(len(piece))
        self._lengths = {end: sorted(found, reverse=True) for end, found in lengths.items()}
        self._apart = WordCache(self._stay_apart)
        self._known = WordCache(self._unit_counts, 2 * CACHE_ENTRIES)

    def _stay_apart(self, pair: tuple[str, str]) -> bool:
        """Whether two pieces remain as they are when both are encoded together."""
        last, piece = pair
        if not last or (last[-1], piece[0]) not in self._joined:
            return True
        # A line break is in no piece, so it shields the pair from the blank that the encoder puts first.
        return self._encoder.encode("\n" + last + piece)[2:] == [self._pieces[last], self._pieces[piece]]

    def _part_counts(self, part: str) -> Sequence[int]:
        """Tokens of each non-empty prefix of a part of a word."""
        counts, last = [0], [""]
        pieces, lengths, apart = self._pieces, self._lengths, self._apart
        for end in range(1, len(part) + 1):
            for length in lengths.get(part[end - 2 : end], ()) if end > 1 else ():
                if length <= end and (piece := part[end - length : end]) in pieces:
                    if apart[last[end - length], piece]:
                        counts.append(counts[end - length] + 1)
                        last.append(piece)
                        break
            else:
                piece = part[end - 1]
                known = piece in pieces  # else it is encoded as its bytes, which join nothing
                counts.append(counts[-1] + (1 if known else len(piece.encode("utf-8", "replace"))))
                last.append(piece if known else "")
        return _packed(counts[1:])

    def _unit_counts(self, unit: str) -> Sequence[int]:
        """Tokens of each non-empty prefix of a word with its leading blanks.

        The word is cut where no piece has the two letters side by side, as
        before a comma; such parts are encoded independently.
        """
        cuts = [i for i, pair in enumerate(zip(unit, unit[1:]), 1) if pair not in self._joined]
        if not cuts:
            return self._part_counts(unit)
        counts: list[int] = []
        for start, end in zip([0, *cuts], [*cuts, len(unit)]):
            before = counts[-1] if counts else 0
            counts += [before + count for count in self._known[unit[start:end]]]
        return _packed(counts)

    def _units(self, text: str) -> list[str]:
        return _UNITS.findall(SPACE + text.replace(" ", SPACE)) if text else []

    def count(self, text: str) -> int:
        """Tokens of the whole text, the count of its longest prefix."""
        known = self._known
        return sum([known[unit][-1] for unit in self._units(text)])

    def prefix_counts(self, text: str) -> list[int]:
        """Tokens of the prefixes of 0, 1, 2, ... letters, each as if encoded alone."""
        out, before = [0], 0
        for unit in self._units(text):
            out += [before + count for count in self._known[unit]]
            before = out[-1]
        return [0, *out[2:]]  # the first blank is not part of the text

    def letters_within(self, text: str, budget: int) -> int:
        """Length of the longest prefix all of whose prefixes have at most ``budget`` tokens; the rest is not read."""
        letters = before = 0
        for unit in self._units(text):
            counts = self._known[unit]
            over = next((i for i, count in enumerate(counts) if before + count > budget), None)
            if over is not None:
                return max(0, letters + over - 1)
            letters, before = letters + len(counts), before + counts[-1]
        return len(text)


def letters_within_budget(docs: DataFrame, model_file: str, budget: int, text: str = "text") -> Column:
    """How many letters of each text of ``docs`` fit a budget of tokens, so that ``left(text, letters)`` truncates it.

    Every prefix up to there has at most ``budget`` tokens, and one letter more
    would have more.  NULL and empty texts have 0 letters.
    """

    def make(model: bytes) -> Callable[[str], tuple[int]]:
        within = PrefixCounter(model).letters_within
        return lambda text: (within(text, budget),)

    with open(model_file, "rb") as file:
        return per_text(docs, make, "letters int", file.read())(F.col(text))["letters"]


def token_count(docs: DataFrame, model_file: str, text: str = "text") -> Column:
    """Exact number of tokens of each whole text of ``docs``.

    ``model_file`` is a SentencePiece BPE model that the driver can read.  The
    count is what the model gives without begin or end tokens; strings that look
    like special tokens are plain text.  NULL and empty texts have 0 tokens.
    """

    def make(model: bytes) -> Callable[[str], tuple[int]]:
        count = PrefixCounter(model).count
        return lambda text: (count(text),)

    with open(model_file, "rb") as file:
        return per_text(docs, make, "tokens long", file.read())(F.col(text))["tokens"]
