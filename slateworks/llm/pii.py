"""Personal data in texts: e-mail addresses, IP addresses, card and phone numbers.

Well-formed data is found by exact patterns and always reported.  Beyond it,
broad patterns propose further spans (spaced, bracketed or spelled-out forms);
those that are surely something else are dropped.  Boosted trees judge the others
by their format and the words before them, and those above a calibrated threshold
are added.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slateworks.llm import boosting
from slateworks.llm.common import per_text, sample_passages

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, int]  # start, place in KINDS, end

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9][0-9.]*")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGITS = re.compile(r"[0-9]")


def passes_luhn(digits: str) -> bool:
    """Whether the last digit checks the others."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches of local part, @ and dotted domain; works outwards from each @, so long runs cost no more."""
    free, at = 0, text.find("@")
    while at >= 0:
        name = text[free:at]
        start = free + len(name.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def _ips(text: str) -> Iterator[tuple[int, int]]:
    """Groups of four dotted numbers, from the left within each run of digits and dots."""
    for run in _DOTTED.finditer(text):
        if run.group().count(".") < 3:
            continue
        at, parts = run.start(), []
        for part in run.group().split("."):
            parts = [*parts, (at, part)] if part else []
            at += len(part) + 1
            if len(parts) == 4:
                if all(len(value := number.lstrip("0")) <= 3 and int(value or 0) <= 255 for _, number in parts):
                    yield parts[0][0], at - 1
                parts = []


def _numbers(text: str, pattern: re.Pattern, least: int, most: int) -> Iterator[tuple[int, int, str]]:
    for match in pattern.finditer(text):
        digits = "".join(_DIGITS.findall(match.group()))
        if least <= len(digits) <= most:
            yield match.start(), match.end(), digits


def confirmed_spans(text: str) -> list[Span]:
    """Well-formed personal data, sorted by start, then kind."""
    spans = [(start, 0, end) for start, end in _emails(text)]
    if _DIGITS.search(text):
        spans += [(start, 1, end) for start, end in _ips(text)]
        spans += [(start, 2, end) for start, end, digits in _numbers(text, _CARD, 14, 19) if passes_luhn(digits)]
        spans += [(start, 3, end) for start, end, _ in _numbers(text, _PHONE, 10, 15)]
    return sorted(spans)


# Broad forms, each tried only near a mark that it must contain.  Lengths are those that such data can have.
_AT = re.compile(r"@|[(\[<{] ?at ?[)\]>}]", re.I)
_BEFORE_AT = re.compile(r"[\w.%+-]{1,64} ?\Z")
_AFTER_AT = re.compile(r" ?[\w-]{1,63}(?: ?(?:\.|[(\[<{] ?dot ?[)\]>}]) ?[\w-]{1,63}){1,8}", re.I)
_GROUPS = re.compile(r"(?<![\w.,:/=\"-])[+(]{0,2}[0-9]{1,19}(?:[ .()/\[\]-]{1,3}[0-9]{1,19}){0,9}(?![\w=\"/]|[.,:-][0-9])")


def proposed_spans(text: str) -> Iterator[Span]:
    """Spans that may be personal data; they may overlap each other and the confirmed ones."""
    for mark in _AT.finditer(text):
        before = _BEFORE_AT.search(text[max(0, mark.start() - 65) : mark.start()])
        after = _AFTER_AT.match(text, mark.end())
        if before and after:
            yield mark.start() - len(before.group()), 0, after.end()
    for match in _GROUPS.finditer(text):
        form = match.group()
        digits = sum(map(str.isdigit, form))
        if form.count(".") >= 3 and 4 <= digits <= 12:
            yield match.start(), 1, match.end()
        if 13 <= digits <= 19:
            yield match.start(), 2, match.end()
        if 8 <= digits <= 15:
            yield match.start(), 3, match.end()


#: Words before a span that speak for each kind, and words that speak for other numbers.
CUES = (
    ("mail", "contact", "write", "address"),
    ("ip", "host", "server", "login", "address"),
    ("card", "visa", "credit", "payment", "debit"),
    ("phone", "tel", "call", "fax", "mobile", "contact"),
    ("version", "order", "invoice", "isbn", "page", "id", "no", "date", "section"),
)


_SENTENCE_END = re.compile(r"\w\. ")
#: Dates, lists of years and lists of decimals.
_OTHER_NUMBERS = re.compile(
    r"[0-9]{4}([ /.-])[0-9]{1,2}\1[0-9]{1,2}|[0-9]{1,2}([ /.-])[0-9]{1,2}\2[0-9]{4}|[12][0-9]{3}(?:[ /-]{1,3}[12][0-9]{3})+"
    r"|[0-9]+\.[0-9]+(?: [0-9]+\.[0-9]+)+"
)
#: Bare groups of digits, which may count or number anything.
_BARE = re.compile(r"[0-9]+(?: ?[ .] ?[0-9]+)*")
#: Whole numbers, also with grouped thousands.
_WHOLE_NUMBER = re.compile(r"(?!00)[0-9]+|[0-9]{1,3}(?:\.[0-9]{3})+|[0-9]{1,2}(?: [0-9]{3})+")


def features(form: str, kind: int, before: str) -> list[float]:
    """Format of a span and context before it, as numbers."""
    digits = "".join(filter(str.isdecimal, form))
    groups = re.findall(r"[0-9]+", form)
    words = set(re.findall(r"[a-z]+", before.lower()))
    return [
        kind,
        len(form),
        len(digits),
        len(groups),
        max(map(len, groups), default=0),
        min(map(len, groups), default=0),
        form.startswith(("+", "00")),
        "(" in form,
        "@" in form,
        form.count("."),
        form.count(" "),
        passes_luhn(digits) if digits else 0,
        all(int(group[:9]) <= 255 for group in groups),
        form[-1:].isalpha(),
        _SENTENCE_END.search(form) is not None,
        _BARE.fullmatch(form) is not None,
        not words.isdisjoint(CUES[kind]),
        *(any(cue in words for cue in cues) for cues in CUES),
    ]


def _altered(form: str, kind: int) -> list[tuple[str, int, str | None]]:
    """A confirmed span written less formally (label 1), and others that look like it but are none (label 0).

    The last item is the text before it; None stands for both the span's own and
    none, as informal data may lack words that announce it.  Bare groups of
    digits are personal data only after such a word: elsewhere the same groups
    are scores, part numbers or room numbers.
    """
    if kind == 0:
        informal = [form.replace("@", " (at) "), form.replace("@", " @ "), form.replace("@", "[at]").replace(".", "[dot]")]
        return [*((other, 1, None) for other in informal), (form.split(".")[0], 0, None)]
    digits = "".join(_DIGITS.findall(form))
    scattered = [" ".join(re.findall(pattern, digits)) for pattern in ("..?", "..?.?", "..?.?.?", "..?.?.?.?", ".(?=.{9}|.{6}|.{3}|$)|..?.?")]
    counts = [(other, 0, "") for other in (*scattered, digits)]
    if kind == 1:
        return [(form.replace(".", " . "), 1, "ip "), (form.replace(".", " . "), 0, ""), *counts]
    if kind == 2:
        dotted = ".".join(re.findall("..?.?.?", digits))
        return [(dotted, 1, "card "), (dotted, 0, ""), (dotted.replace(".", "/"), 1, None), *counts]
    national = [other for other in (form[1:], form[1:].split(maxsplit=1)[-1]) if not other.isdecimal()]
    return [
        (form.replace("+", "00"), 1, "phone "),
        *((other, 1, "phone " if _BARE.fullmatch(other) else None) for other in national),
        *((other, 0, "order no ") for other in national),
        (digits, 1, "phone "),
        *counts,
    ]


def is_something_else(form: str, kind: int, before: str) -> bool:
    """Whether a proposed span can't be personal data, by a broken check, its form or the words before it.

    Other spans that no exact pattern confirms may be personal data written informally.
    """
    groups = re.findall(r"[0-9]+", form)
    if kind == 0:
        return not form[-1].isalpha() or _SENTENCE_END.search(form) is not None
    words = re.findall(r"[a-z]+", before.lower())
    named = any(word in CUES[kind] for word in words)
    if not named and words and words[-1] in CUES[-1]:
        return True
    if kind == 1:
        return len(groups) != 4 or any(int(group.lstrip("0")[:4] or 0) > 255 for group in groups)
    if kind == 2:
        return not passes_luhn("".join(groups))
    if not named and _WHOLE_NUMBER.fullmatch(form):
        return True
    return len(groups) > 7 or _OTHER_NUMBERS.fullmatch(form) is not None


_MARK = r"(?i)[0-9@]|[(\[<{] ?at ?[)\]>}]"


def examples(passage: str) -> Iterator[tuple[str, int, int, str]]:
    """Form, kind, label and text before it of the spans that a passage teaches.

    Confirmed spans are examples, also in altered forms.  A proposed span that
    touches none is a counter-example if it is a bare group of digits that no
    word announces; other such spans may be personal data and teach nothing.
    Only what the search would judge counts: spans that are surely something
    else never reach the trees.
    """
    sure = confirmed_spans(passage)
    for start, kind, end in sure:
        form, own = passage[start:end], passage[max(0, start - 40) : start]
        yield form, kind, 1, own
        for other, label, given in _altered(form, kind):
            for before in (own, "") if given is None else (given,):
                if not is_something_else(other, kind, before):
                    yield other, kind, label, before
    ends = np.maximum.accumulate([end for _, _, end in sure]) if sure else []
    for start, kind, end in proposed_spans(passage):
        form, before = passage[start:end], passage[max(0, start - 40) : start]
        earlier = bisect_left(sure, (end,))
        if earlier and ends[earlier - 1] > start or not _BARE.fullmatch(form) or is_something_else(form, kind, before):
            continue
        if set(re.findall(r"[a-z]+", before.lower())).isdisjoint(CUES[kind]):
            yield form, kind, 0, before


def train(docs: DataFrame, rows: int = 6_000, letters: int = 20_000, precision: float = 0.98, key: str = "doc_id", text: str = "text") -> dict:
    """Trees and a threshold per kind.

    Learns the :func:`examples` of about ``rows`` documents that hold a digit,
    an @ or a spelled-out one, chosen by a hash of their key; a long document
    gives the ``letters`` letters around the first of these.  On a third of the
    documents, held out from the trees, each kind's threshold becomes the lowest
    one with at least ``precision``; a kind without such a threshold adds nothing.
    """
    usable = docs.where(F.col(text).rlike(_MARK)).select(key, text)
    begin = F.greatest(F.regexp_instr(F.col(text), F.lit(_MARK)) - 100, F.lit(1))
    x, y, part = [], [], []
    for number, passage in enumerate(sample_passages(usable, rows, letters, key, text, begin)):
        for form, kind, label, before in examples(passage):
            x.append(features(form, kind, before))
            y.append(label)
            part.append(number % 3)
    if len(set(y)) < 2:
        return {"trees": [], "thresholds": [2.0] * len(KINDS)}
    x, y, part = np.array(x, float), np.array(y), np.array(part)
    trees = boosting.fit(x[part > 0], y[part > 0])
    held, label = x[part == 0], y[part == 0]
    chance, thresholds = boosting.probability(trees, held), []
    for kind in range(len(KINDS)):
        own = np.unique(chance[(held[:, 0] == kind) & (chance >= 0.5)])
        good = (t for t in (0.5, *own[1:]) if len(own) and label[(held[:, 0] == kind) & (chance >= t)].mean() >= precision)
        thresholds.append(float(next(good, 2.0)))
    return {"trees": trees, "thresholds": thresholds}


def finder(model: dict) -> Callable[[str], tuple[list[Span], list[Span]]]:
    """Function from a text to its confirmed spans and to those the model adds.

    An added span overlaps no confirmed one; of overlapping proposals, the one
    with the highest probability stays, then the earliest.
    """
    trees, thresholds = model["trees"], model["thresholds"]

    def find(text: str) -> tuple[list[Span], list[Span]]:
        sure = confirmed_spans(text)
        starts = np.array([start for start, _, _ in sure])
        ends = np.maximum.accumulate([end for _, _, end in sure]) if sure else starts

        def free(span: Span) -> bool:
            """No confirmed span reaches into this one: of those that start before its end, the furthest end counts."""
            before = int(np.searchsorted(starts, span[2]))
            return before == 0 or ends[before - 1] <= span[0]

        def possible(span: Span) -> bool:
            start, kind, end = span
            return free(span) and not is_something_else(text[start:end], kind, text[max(0, start - 40) : start])

        loose = list(filter(possible, proposed_spans(text))) if trees else []
        if not loose:
            return sure, []
        rows = [features(text[s:e], kind, text[max(0, s - 40) : s]) for s, kind, e in loose]
        chances = boosting.probability(trees, np.array(rows, float))
        added: list[Span] = []
        last = None
        # Proposals come in runs that overlap; the best of each run stays.
        for chance, span in sorted(zip(chances, loose), key=lambda found: found[1]):
            if chance < thresholds[span[1]]:
                continue
            if last and span[0] < added[-1][2]:
                if chance > last:
                    added[-1], last = span, chance
            else:
                added.append(span)
                last = chance
        return sure, added

    return find


def personal_data(docs: DataFrame, model: dict, text: str = "text") -> Column:
    """Column ``struct<base, spans>`` for the text column of ``docs``.

    Both hold ``[start, kind, end]`` for each span, sorted: the confirmed ones
    alone, and all.  Positions are code points, ``kind`` is a place in KINDS and
    the end is exclusive.  NULL and empty texts have none.  Whole texts are
    searched.
    """

    def make(model: dict) -> Callable[[str], tuple]:
        find = finder(model)

        def of_text(text: str) -> tuple:
            sure, added = find(text)
            return [list(span) for span in sure], [list(span) for span in sorted(sure + added)]

        return of_text

    return per_text(docs, make, "base array<array<int>>, spans array<array<int>>", model)(F.col(text))


def redactor(model: dict) -> Callable[[str], tuple[str]]:
    """Function from a text to the text with every span replaced by its kind, such as ``<EMAIL>``."""
    find = finder(model)

    def redact(text: str) -> tuple[str]:
        sure, added = find(text)
        out, at = [], 0
        for start, kind, end in sorted(sure + added):
            if start >= at:
                out += [text[at:start], f"<{KINDS[kind].upper()}>"]
            at = max(at, end)
        return ("".join([*out, text[at:]]),)

    return redact


def redact(docs: DataFrame, model: dict, text: str = "text") -> Column:
    """The text column with personal data replaced by its kind; NULL stays NULL."""
    return F.when(F.col(text).isNotNull(), per_text(docs, redactor, "text string", model)(F.col(text))["text"])
