"""Personal data in texts: exact formats, and likely ones chosen by boosted trees.

Four formats are found by fixed rules: e-mail and IP addresses, card numbers and international
phone numbers. Looser patterns then propose further spans, such as phone numbers without a country
code or addresses spelled "name at host dot com". Most such spans are dates, versions or prices, so
boosted trees judge each by its format and the words around it.
"""

from __future__ import annotations

import random
import re
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyho.llm.boosting import BoostedTrees

KINDS = ("email", "ip", "card", "phone", "likely_phone", "likely_email")
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NUMBERS = re.compile(r"(?<![0-9])\(?[0-9]++(?:[ ().\-/]{1,2}[0-9]++)*")
BESIDE = re.compile(r"[ ().\-/]{1,2}([0-9]+)")
DIGITS = re.compile(r"[0-9]+")
SPELLED = re.compile(r"(?<![\w.])[\w.+-]{1,64}+ ?[\[({ ] ?at ?[\])} ] ?[\w-]{1,64}+"
                     r"(?: ?[\[({ ] ?dot ?[\])} ] ?[a-z]{2,12}\b)+", re.IGNORECASE)
CONTACT = re.compile(r"\b(?:phone|tel|call|mobile|cell|fax|contact|reach|text|dial|mail|write)\b", re.I)
RECORD = re.compile(r"\b(?:isbn|order|version|invoice|part|page|no|born|date|since|from|total|id|score)\b", re.I)
BEFORE = 30
PRECISION = 0.98
EXAMPLES = 6000


def passes_luhn(digits: str) -> bool:
    """The check sum of card numbers."""
    doubled = [2 * int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """E-mail addresses, searched from each @ so that long words cost no more than short ones."""
    done, at = 0, text.find("@")
    while at >= 0:
        before = text[done:at]
        size = len(before) - len(before.rstrip(LOCAL))
        if size and (domain := DOMAIN.match(text, at + 1)):
            yield at - size, domain.end()
            done = domain.end()
        else:
            done = at + 1
        at = text.find("@", done)


def exact_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of the four fixed formats, by kind and start."""
    found = [(0, *span) for span in emails(text)]
    found += [(1, *m.span()) for m in IP.finditer(text)
              if all(len(p) < 4 and int(p or 0) < 256 for p in (part.lstrip("0") for part in m[0].split(".")))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 13:
            digits = m[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and passes_luhn(digits):
                found.append((2, *m.span()))
    if "+" in text:
        found += [(3, *m.span()) for m in PHONE.finditer(text)
                  if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return found


def features(text: str, kind: int, start: int, end: int) -> list[int]:
    """Whole numbers that describe the format of a span and what stands around it."""
    span, before = text[start:end], text[max(0, start - BEFORE):start]
    groups = [len(g) for g in re.findall(r"[0-9]+", span)] or [0]
    left, right = BESIDE.match(before[::-1]), BESIDE.match(text, end)  # the numbers beside it
    return [kind, min(sum(groups), 20), min(len(groups), 8), min(groups[0], 12), min(groups[-1], 12),
            min(max(groups), 12), "(" in span, span.count("-"), span.count("."), span.count("/"),
            span.count(" "), "[" in span, bool(CONTACT.search(before)), bool(RECORD.search(before)),
            before[-1:].isalnum() or before[-1:] in ("$", "€", "£", "#", "=", "\"", "_", "-", "."),
            text[end:end + 1].isalnum() or text[end:end + 1] in ("%", "_", "\"", "-"),
            min(groups[1], 12) if len(groups) > 1 else 0,
            min(len(left[1]), 12) if left else 0, min(len(right[1]), 12) if right else 0]


def candidates(text: str, taken: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, int]]:
    """Spans that may hold personal data and touch no span found already.

    Numbers may stand side by side, so every run of digit groups is proposed, and spans may overlap.
    """
    starts = sorted(start for _, start, _ in taken)
    reach = list(accumulate((end for _, end in sorted((s, e) for _, s, e in taken)), max))  # the furthest end so far
    free = lambda start, end: not (before := bisect_left(starts, end)) or reach[before - 1] <= start
    for m in NUMBERS.finditer(text):
        if m.end() - m.start() < 7:
            continue
        groups = [g.span() for g in DIGITS.finditer(text, *m.span())]
        for first, (start, _) in enumerate(groups):
            start -= start > m.start() and text[start - 1] == "("
            total = 0
            for low, end in groups[first:]:
                total += end - low
                if total > 15:
                    break
                if total >= 7 and free(start, end):
                    yield 4, start, end
    if re.search(r"\bdot\b", text, re.IGNORECASE):
        yield from ((5, *m.span()) for m in SPELLED.finditer(text) if free(*m.span()))


def made_up_example(rng: random.Random) -> tuple[str, bool]:
    """A made-up sentence part with one span to judge, and whether that is personal data."""
    text, _, private = made_up_spans(rng, 1)
    return text, private


def made_up_spans(rng: random.Random, most: int) -> tuple[str, set[tuple[int, int]], bool]:
    """A made-up sentence part with up to ``most`` numbers side by side, their places, and whether they are private."""
    digits = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    word = lambda: "".join(rng.choice("aeiounrstlmdk") for _ in range(rng.randint(2, 8)))
    private = rng.random() < 0.5
    spans = []
    if rng.random() < 0.25:
        open_, close = rng.choice([(" ", " "), (" [", "] "), (" (", ") ")])
        if private:
            span = f"{word()}{rng.choice(['', '.' + word()])}{open_}at{close}{word()}{open_}dot{close}com"
        else:
            span = f"{word()} at {word()} dot {word()}"
        lead = rng.choice(["write to", "mail", "contact"] if private else ["look", "the", word()])
    elif private:
        s, form = rng.choice("-. "), rng.randrange(4)
        for _ in range(rng.randint(1, most)):
            a, b, c = digits(3), digits(3), digits(4)
            spans.append([f"({a}) {b}-{c}", f"{a}{s}{b}{s}{c}", f"0{a}{s}{b}{c}", f"0{digits(2)}/{b}{c}"][form])
        lead = rng.choice(["call", "phone", "tel", "mobile", "fax", word(), word()])
    else:
        year = rng.choice(["19", "20"]) + digits(2)
        span = rng.choice([f"{year}-{digits(2)}-{digits(2)}", f"{digits(2)}.{digits(2)}.{year}", digits(8),
                           f"{year}-{year}", digits(rng.randint(7, 15)), f"{digits(3)}-{digits(1)}-{digits(5)}-{digits(3)}",
                           f"{digits(1)}.{digits(2)}.{digits(4)}", " ".join(digits(2) for _ in range(5)),
                           f'"{word()}{digits(rng.randint(7, 12))}{word()}"'])
        if most > 1 and rng.random() < 0.4:  # a row of a table
            gap = rng.choice([" ", " ", "  ", " - ", "-", "."])
            span = gap.join(digits(rng.randint(1, 5)) for _ in range(rng.randint(3, 9)))
        lead = rng.choice(["isbn", "order", "version", "since", "total", "id", word(), word()])
    text, places = f"{word()} {lead}{rng.choice([' ', ': '])}", set()
    for part in spans or [span]:
        places.add((len(text), len(text) + len(part)))
        text += part + " "
    return text + word(), places, private


@lru_cache(maxsize=1)
def judge() -> tuple[BoostedTrees, dict[int, float]]:
    """The trees, and for each kind the lowest chance above one half that keeps PRECISION on held-out examples."""
    rng, rows, answers = random.Random(7), [], []
    for _ in range(EXAMPLES):
        text, places, private = made_up_spans(rng, 3)
        for kind, start, end in candidates(text, []):
            rows.append(features(text, kind, start, end))
            answers.append(private and (kind == 5 or (start, end) in places))
    rows, answers = np.array(rows, dtype=np.int64), np.array(answers, dtype=float)
    half = len(rows) // 2
    trees = BoostedTrees(rows[:half], answers[:half])
    chances, thresholds = trees.chances(rows[half:]), {}
    for kind in (4, 5):
        own = rows[half:, 0] == kind
        likely = [bound for bound in np.unique(chances[own]) if bound > 0.5
                  and answers[half:][own & (chances >= bound)].mean() >= PRECISION]
        thresholds[kind] = min(likely, default=2.0)
    return trees, thresholds


def find_spans(texts: list[str]) -> tuple[list[list], list[list]]:
    """The exact spans of each text, and the likely ones that the trees accept."""
    trees, thresholds = judge()
    exact, proposed = [], []
    for row, text in enumerate(texts):
        exact.append(exact_spans(text))
        proposed += [(row, span) for span in candidates(text, exact[-1])]
    likely = [[] for _ in texts]
    if proposed:
        table = np.array([features(texts[row], *span) for row, span in proposed], dtype=np.int64)
        chances = trees.chances(table)
        good = [(row, -chance, start - end, (kind, start, end))
                for (row, (kind, start, end)), chance in zip(proposed, chances) if chance >= thresholds[kind]]
        for row, _, _, (kind, start, end) in sorted(good):  # the likeliest first, and of equal ones the longest
            spans = likely[row]  # sorted, and those of a kind do not overlap
            place = bisect_left(spans, (kind, start, end))
            beside = spans[max(0, place - 1):place + 1]
            if not any(k == kind and s < end and start < e for k, s, e in beside):
                spans.insert(place, (kind, start, end))
    return exact, likely


def span_column(text: Column) -> Column:
    """Two arrays of spans, exact and likely, each (kind, start, end) in code points, end exclusive."""
    span = "array<struct<kind:string,start:long,end:long>>"

    @F.pandas_udf(f"exact {span}, likely {span}")
    def found(batch: pd.Series) -> pd.DataFrame:
        named = [[[{"kind": KINDS[k], "start": s, "end": e} for k, s, e in spans] for spans in part]
                 for part in find_spans(list(batch))]
        return pd.DataFrame({"exact": named[0], "likely": named[1]})

    return found(F.coalesce(text, F.lit("")))


def personal_spans(docs: DataFrame) -> DataFrame:
    """All spans of personal data in every whole text.

    Returns doc_id and the arrays exact and likely, one row per row of ``docs``. Exact spans are the
    leftmost that do not overlap within a kind. Null texts hold none. Other columns are ignored.
    """
    return docs.select("doc_id", span_column(F.col("text")).alias("spans")).select("doc_id", "spans.*")


def redacted(text: Column) -> Column:
    """The text with every span of personal data replaced by its kind, such as <email>.

    Overlapping spans are replaced as one, named after the first. A null text stays null.
    """

    @F.pandas_udf("string")
    def replaced(batch: pd.Series) -> pd.Series:
        out = []
        for text, exact, likely in zip(batch, *find_spans([t or "" for t in batch])):
            parts, done = [], 0
            for start, end, kind in sorted((s, e, k) for k, s, e in exact + likely):
                if start >= done:
                    parts += [text[done:start], f"<{KINDS[kind].removeprefix('likely_')}>"]
                done = max(done, end)
            out.append("".join(parts) + text[done:] if parts else text)
        return pd.Series(out, dtype=object)

    return replaced(text)
