"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Exact patterns find the usual spellings. A character tagger, trained from labelled spans, adds those that people write otherwise, such as
`anna (at) site dot com` or a card number with dots. It reads overlapping windows; of all the spans that it finds in a text, the
best ones that do not overlap are chosen together. Each has to pass the same checks of its digits as the patterns' matches, which
also settle its kind where the tagger takes, say, a dotted card number for an IP address.
No address does without an @ sign or the word "at", and no number without digits: a window that has none of them can hold no span that
passes, so that leaving it unread changes no result.
"""

from __future__ import annotations

import random
import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastmile.llm.sequence_tagger import SequenceTagger

KINDS = ("email", "ip", "card", "phone")
WINDOW, STEP = 96, 48
# Windows read together, of as many texts as it takes.
READ_TOGETHER = 512
# Bounds of the texts that lend their words to the training windows.
CONTEXT_DOCUMENTS, CONTEXT_CHARACTERS = 200, 2000
TRAINING_WINDOWS, TRAINING_STEPS = 6000, 500

_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_LOCAL_LETTERS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_TRIGGER = re.compile("[0-9@]")
_NUMBERS = re.compile("[0-9]+")
_AT = re.compile(r"@|\bat\b", re.IGNORECASE)
_NEEDED = re.compile(f"[0-9]|{_AT.pattern}", re.IGNORECASE)

Span = tuple[int, int, int]  # kind, start, end


def passes_luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(2 * int(x) - 9 * (x > "4") for x in digits[-2::-2])
    return total % 10 == 0


def _is_ip(text: str) -> bool:
    parts = _NUMBERS.findall(text)
    return len(parts) == 4 and all(len(part.lstrip("0")) <= 3 and int(part[-4:]) <= 255 for part in parts)


def _is_card(text: str) -> bool:
    digits = "".join(_NUMBERS.findall(text))
    return 13 <= len(digits) <= 19 and passes_luhn(digits)


def _is_phone(text: str) -> bool:
    return 9 <= sum(map(len, _NUMBERS.findall(text))) <= 15


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses around every @ sign. A long run of letters without one is never searched."""
    end, at = 0, text.find("@")
    while at >= 0:
        domain = _DOMAIN.match(text, at)
        start = at
        while domain and start > end and text[start - 1] in _LOCAL_LETTERS:
            start -= 1
        if domain and start < at:
            yield start, domain.end()
            end = domain.end()
        at = text.find("@", max(at + 1, end))


def usual_spans(text: str) -> list[Span]:
    """Spans that the patterns find, in order of kind and start. Those of one kind do not overlap."""
    if not _TRIGGER.search(text):
        return []
    spans = [(0, *span) for span in _emails(text)]
    for kind, pattern, holds in ((1, _IP, _is_ip), (2, _CARD, _is_card), (3, _PHONE, _is_phone)):
        spans += [(kind, *match.span()) for match in pattern.finditer(text) if holds(match.group())]
    return spans


def checked_kind(kind: int, text: str) -> int | None:
    """The kind of a span that the tagger proposes as `kind`: that one if its digits allow it, else a stricter one that they allow."""
    return next((k for k in (kind, 1, 2) if _plausible(k, text)), None)


def _plausible(kind: int, text: str) -> bool:
    if kind == 0:
        return bool(_AT.search(text))
    if kind == 3:
        return _is_phone(text) and not text.isdigit()
    return _is_ip(text) if kind == 1 else _is_card(text)


def _symbols(text: str) -> np.ndarray:
    """Character codes for the tagger: ASCII as it is, white space as a space, all else as one symbol."""
    codes = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
    return np.where(codes > 127, 127, np.where(codes <= 32, 32, codes)).astype(np.int64)


def best_disjoint(spans: dict[Span, float]) -> list[Span]:
    """The spans without overlap that have the highest total weight."""
    order = sorted(spans, key=lambda span: (span[2], span))
    ends = [end for _, _, end in order]
    totals, before = [0.0], []
    for span in order:
        before.append(bisect_right(ends, span[1]))
        totals.append(max(totals[-1], totals[min(before[-1], len(before) - 1)] + spans[span]))
    chosen, k = [], len(order)
    while k:
        if totals[k] == totals[k - 1]:
            k -= 1
        else:
            chosen.append(order[k - 1])
            k = min(before[k - 1], k - 1)
    return chosen[::-1]


def _windows(texts: Iterable[str]) -> Iterator[tuple[int, int, np.ndarray]]:
    """(number of the text, start, symbols) of every window that can hold a plausible span."""
    for number, text in enumerate(texts):
        needed = np.array([match.start() for match in _NEEDED.finditer(text)], dtype=np.int64) // STEP
        if len(needed):
            padded = np.concatenate([_symbols(text), np.full(WINDOW, 32)])
            for start in (STEP * np.unique(np.maximum(np.concatenate([needed, needed - 1]), 0))).tolist():
                yield number, start, padded[start : start + WINDOW]


def unusual_spans(texts: Sequence[str], tagger: SequenceTagger) -> list[list[Span]]:
    """Plausible spans that the tagger finds in whole texts, chosen together over all windows of a text."""
    found: list[dict[Span, float]] = [{} for _ in texts]
    windows = _windows(texts)
    while part := list(islice(windows, READ_TOGETHER)):
        tags, above = tagger.best_tags(np.stack([symbols for _, _, symbols in part]))
        # Odd tags begin a span, the even ones after them go on with it.
        for row, place in zip(*np.nonzero(tags % 2)):
            number, first, _ = part[row]
            text, kind = texts[number], int(tags[row, place]) // 2
            others = np.flatnonzero(tags[row, place + 1 :] != 2 * kind + 2)
            end = int(place + 1 + others[0]) if len(others) else WINDOW
            start, stop = int(first + place), first + end
            # A span at a window's edge may be cut off; the next window has it whole.
            whole = (place or start == 0) and end < WINDOW and stop <= len(text)
            checked = checked_kind(kind, text[start:stop]) if whole else None
            if checked is not None:
                span = checked, start, stop
                found[number][span] = max(found[number].get(span, 0.0), float(above[row, place:end].sum()))
    return [best_disjoint({span: weight for span, weight in spans.items() if weight > 0}) for spans in found]


def all_spans(texts: Sequence[str], tagger: SequenceTagger) -> list[list[tuple[int, int, int, bool]]]:
    """(kind, start, end, usual) of each text in order; what the tagger finds counts only where no pattern matches."""
    result = []
    for text, unusual in zip(texts, unusual_spans(texts, tagger)):
        usual = usual_spans(text)
        spans = [(*span, True) for span in usual]
        taken = sorted((start, end) for _, start, end in usual)
        begins, reach = [start for start, _ in taken], np.maximum.accumulate([0, *(end for _, end in taken)]).tolist()
        for kind, start, end in unusual:
            if reach[bisect_right(begins, end - 1)] <= start:
                spans.append((kind, start, end, False))
        result.append(sorted(spans))
    return result


def _made_up(chance: random.Random) -> tuple[int | None, str]:
    """An invented piece of personal data in some spelling, or something that only looks like it (no kind)."""

    def digits(count: int) -> str:
        return "".join(chance.choice("0123456789") for _ in range(count))

    def name(least: int, most: int) -> str:
        return "".join(chance.choice("aeiounrstlmdk") for _ in range(chance.randint(least, most)))

    kind = chance.randrange(6)
    if kind == 0:
        at = chance.choice(["@", "@", " @ ", "(at)", " (at) ", "[at]", " [at] ", " at "])
        dot = chance.choice([".", "."] if at in ("@", " at ") else [".", " dot ", "(dot)", " (dot) ", "[.]", " [dot] "])
        local = chance.choice([name(3, 8), f"{name(3, 7)}.{name(3, 7)}", digits(2), f"{name(2, 6)}{digits(2)}", f"{name(1, 1)}_{name(4, 7)}"])
        site = [name(4, 8) + chance.choice(["", digits(1)]), chance.choice(["com", "org", "net", "de", "fr", "es", "example"])]
        if at == " at ":
            local, dot = name(3, 7) + chance.choice(["", digits(2)]), " dot "
        return 0, local + at + dot.join([name(3, 6), *site] if chance.random() < 0.3 else site)
    if kind == 1:
        dot = chance.choice([".", ".", "[.]", " . ", "(.)", " dot "])
        return 1, dot.join(str(chance.randrange(256)) for _ in range(4))
    if kind == 2:
        number, gap = digits(chance.choice([13, 15, 16, 16, 16, 19])), chance.choice(["", " ", "-", ".", "/", "  ", " - ", "_"])
        return 2, gap.join(number[k : k + 4] for k in range(0, len(number), 4))
    if kind == 3:
        country = chance.choice(["+", "+", "00", "(+"]) + str(chance.randint(1, 99))
        country += ")" * country.startswith("(")
        area, gap = digits(3), chance.choice([" ", "-", ".", "/"])
        area = chance.choice([area, f"({area})", f"0{area}"])
        return 3, gap.join([chance.choice([country, country, "0" + digits(2)]), area, digits(3), digits(4)])
    year, month, day = chance.randint(1900, 2099), chance.randint(1, 12), chance.randint(1, 28)
    return None, chance.choice(
        [
            str(year), f"{day}.{month}.{year}", f"{year}-{month:02}-{day:02} {day:02}:{month:02}", f"{day}:{month:02}", f"{month}.{day}", f"version {month}.{day}.{day}",
            f"{digits(2)},{digits(2)} EUR", f"${month},{digits(3)}", digits(chance.randint(1, 9)), "".join(chance.choice("0123456789abcdef") for _ in range(40)),
            f"@{name(4, 9)}", f"{name(3, 8)} @ {digits(1)} pm", f"{month}/{day}", f"{digits(1)}. {digits(2)}% - {digits(3)}", f"{name(2, 5)} at {name(4, 7)}",
        ]
    )


def labelled_windows(contexts: list[str], count: int, seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Windows of these texts' words with invented data put in, and the tag of every character."""
    chance = random.Random(seed)
    words = [_TRIGGER.sub("", text) for text in contexts]
    words = [text for text in words if text.strip()] or [" "]
    symbols, tags = np.full((count, WINDOW), 32), np.zeros((count, WINDOW), dtype=np.int64)

    def around(length: int) -> str:
        text = chance.choice(words)
        start = chance.randrange(len(text))
        return text[start : start + length]

    for row in range(count):
        text, marks = around(chance.randrange(60)), []
        # Some texts end early, as the last window of a document does.
        length = WINDOW if chance.random() < 0.7 else chance.randint(1, WINDOW)
        while len(text) < length:
            kind, item = _made_up(chance)
            text += chance.choice([" ", " ", " ", " ", "\n", ": ", " (", ". ", ", "])
            if kind is not None:
                marks.append((kind, len(text), len(text) + len(item)))
            text += item + chance.choice([" ", " ", " ", ". ", ", ", "\n", ") ", "!! ", "*** "]) + around(chance.randint(5, 60))
        text = text[:WINDOW]
        symbols[row, : len(text)] = _symbols(text)
        for kind, start, end in marks:
            tags[row, start:end] = 2 * kind + 2
            tags[row, start : start + 1] = 2 * kind + 1
    return symbols, tags


def train_tagger(documents: DataFrame, steps: int = TRAINING_STEPS) -> SequenceTagger:
    """A tagger for texts like those of documents (doc_id, text).

    The words around the labelled spans come from the beginnings of at most CONTEXT_DOCUMENTS of them, chosen by the hash of
    their id. Only training is bounded so; an empty table gives a tagger that knows the data but no words around it.
    """
    chosen = documents.select("doc_id").where("doc_id IS NOT NULL").orderBy(F.xxhash64("doc_id"), "doc_id").limit(CONTEXT_DOCUMENTS).distinct()
    texts = documents.join(F.broadcast(chosen), "doc_id", "left_semi").where("text IS NOT NULL")
    rows = texts.select(F.substring("text", 1, CONTEXT_CHARACTERS).alias("text")).orderBy("text").limit(CONTEXT_DOCUMENTS).collect()
    tagger = SequenceTagger(symbols=128, tags=2 * len(KINDS) + 1)
    tagger.train(*labelled_windows([row.text for row in rows], TRAINING_WINDOWS), steps=steps)
    return tagger


def personal_spans(text: Column, documents: DataFrame, tagger: SequenceTagger) -> Column:
    """An array of struct(kind, start, end, usual), ordered by kind and start; `usual` marks what the exact patterns found.

    Offsets count characters and `end` is exclusive. Null and empty texts have no spans. documents only lends its session.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tagger)
    kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("usual", pa.bool_())])

    @F.arrow_udf("array<struct<kind:string,start:bigint,end:bigint,usual:boolean>>")
    def spans(texts: pa.Array) -> pa.Array:
        found = [
            [{"kind": KINDS[kind], "start": start, "end": end, "usual": usual} for kind, start, end, usual in spans]
            for spans in all_spans([text or "" for text in texts.to_pylist()], shared.value)
        ]
        return pa.array(found, pa.list_(kind))

    return spans.asNondeterministic()(text)
