"""Exact formats equal plain regular expressions; likely spans are found in made-up sentences."""

import random
import re

import pytest

from tallyho.llm import personal_data as pd
from tables import documents, read, with_odd_rows

PATTERNS = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]


def luhn(digits):
    total = 0
    for place, digit in enumerate(map(int, reversed(digits))):
        total += digit if place % 2 == 0 else sum(divmod(2 * digit, 10))
    return total % 10 == 0


def plain_spans(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    tests = [lambda m: True, lambda m: all(int(part) <= 255 for part in m[0].split(".")),
             lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m)), lambda m: 9 <= len(digits(m)) <= 15]
    return [(kind, *m.span()) for kind, (pattern, good) in enumerate(zip(PATTERNS, tests))
            for m in re.finditer(pattern, text) if good(m)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_exact_spans_of_documents(spark, scale):
    for row in read(spark, "documents", scale).collect():
        assert pd.exact_spans(row.text or "") == plain_spans(row.text or "")


def test_exact_spans_of_random_texts():
    rng = random.Random(11)
    for letters in ("a.@-b1", "0123456789. -", "+12 ().-3456789", "4 -1.2@+é"):
        for _ in range(3000):
            text = "".join(rng.choices(letters, k=rng.randint(1, 60)))
            assert pd.exact_spans(text) == plain_spans(text), text


def test_likely_spans_need_more_than_digits():
    # Made-up sentences: private ones with a phone number or a spelled address, plain ones with dates and the like.
    private = ["please call (555) 010-4477 today", "mail jane.roe at example dot com now", "tel 555-010-4477 or later"]
    plain = ["released on 2021-05-17 in Rome", "version 1.20.3000 is out", "isbn 978-3-16148-410-0 in print",
             "look at that dot there", "the years 1999-2004 were calm"]
    _, likely = pd.find_spans(private + plain)
    assert [bool(spans) for spans in likely] == [True] * 3 + [False] * 5


def test_neighbouring_numbers_are_all_found():
    # Made-up phone numbers side by side, as in lists of contacts.
    for numbers in (["555-123-4567", "555-987-6543"], ["(555) 123-4567", "(555) 987-6543", "(555) 010-4477"],
                    ["555.123.4567", "555.987.6543", "555.010.4477", "555.010.4478"], ["555 123 4567", "555 987 6543"]):
        text = f"call {' '.join(numbers)} today"
        assert [text[start:end] for _, start, end in pd.find_spans([text])[1][0]] == numbers


def test_held_out_precision_and_recall():
    rng = random.Random(99)
    hits = wrong = missed = 0
    for _ in range(2000):
        text, private = pd.made_up_example(rng)
        found = bool(pd.find_spans([text])[1][0])
        hits, wrong, missed = hits + (found and private), wrong + (found and not private), missed + (private and not found)
    assert hits / (hits + wrong) > 0.95 and hits / (hits + missed) > 0.8


def test_redaction_and_odd_rows(spark):
    # Made-up address and card number.
    docs = with_odd_rows(documents(spark, ["é a@b.org, +44 20 7946 0958!", "4111 1111 1111 1111", None, "clean"]))
    texts = {row[0]: row[1] for row in docs.select("doc_id", pd.redacted(docs["text"])).collect()}
    assert texts == {0: "é <email>, <phone>!", 1: "<card>", 2: None, 3: "clean", None: None}
    assert pd.personal_spans(docs).count() == 6
    assert pd.personal_spans(docs.limit(0)).count() == 0


def test_very_long_numbers_and_very_many_spans():
    long = "0" * 5000
    exact, _ = pd.find_spans([f"1.{long}7.3.4 and 1.{long}.3.4 and 1.{long}999.3.4 and 1.{'9' * 5000}.3.4"])
    assert [kind for kind, *_ in exact[0]] == [1, 1]
    # Made-up addresses and numbers.
    exact, likely = pd.find_spans(["mail a@b.com or call (555) 123-4567 today, " * 3000])
    assert len(exact[0]) == len(likely[0]) == 3000
