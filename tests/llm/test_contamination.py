"""Exact and edited benchmark passages are found, other documents are not."""

import random

from tallyho.llm import contamination
from tables import documents, read, with_odd_rows


def test_planted_passages(spark):
    # Made-up words; a document holds none, a whole, an edited, or half of a benchmark item.
    rng = random.Random(4)
    vocabulary = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 6))) for _ in range(800)]
    text = lambda n: rng.choices(vocabulary, k=n)
    items = [text(rng.randint(8, 60)) for _ in range(40)]
    bodies, expected = [], set()
    for i in range(400):
        item, kind = i % len(items), i % 4
        passage = list(items[item])
        if kind == 1:
            for _ in range(len(passage) // 10):
                passage[rng.randrange(len(passage))] = "edited"
        if kind == 2:
            del passage[len(passage) // 2 - 1:]
        if kind == 3:
            passage = []
        if kind < 2:
            expected.add((i, item))
        bodies.append(" ".join(text(rng.randint(0, 300)) + passage + text(rng.randint(0, 300))))
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    found = {(row.doc_id, row.item_id) for row in contamination.contaminated(documents(spark, bodies), benchmark).collect()}
    assert found == expected


def test_heavily_edited_copies(spark):
    # Made-up words; copies with every fifth or fourth word replaced, and with a word added after every second.
    rng = random.Random(5)
    items = [[f"w{rng.randrange(5000)}" for _ in range(n)] for n in (8, 15, 24, 40, 56)]
    bodies, expected = [], set()
    for i, item in enumerate(items):
        copies = [["edited" if k % every == every - 1 else word for k, word in enumerate(item)] for every in (5, 4)]
        copies.append([part for k, word in enumerate(item) for part in ([word, "added"] if k % 2 else [word])])
        for copy in copies:
            expected.add((len(bodies), i))
            bodies.append(" ".join(["before"] * 90 + copy + ["after"] * 90))
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    found = {(row.doc_id, row.item_id) for row in contamination.contaminated(documents(spark, bodies), benchmark).collect()}
    assert found == expected


def test_benchmark_items_in_documents(spark):
    docs, benchmark = read(spark, "documents"), read(spark, "benchmark")
    plain = lambda text: " ".join((text or "").lower().split())
    items = [(row.item_id, plain(row.text)) for row in benchmark.collect()]
    exact = {(row.doc_id, item) for row in docs.collect() for item, text in items
             if len(text.split()) >= contamination.MIN_WORDS and f" {text} " in f" {plain(row.text)} "}
    found = {(row.doc_id, row.item_id) for row in contamination.contaminated(docs, benchmark).collect()}
    assert exact and exact <= found


def test_null_repeated_and_no_rows(spark):
    passage = "one two three four five six seven eight nine"
    docs = with_odd_rows(documents(spark, [None, passage, f"x {passage} y", "", passage[:20]]))
    benchmark = spark.createDataFrame([(7, passage), (8, None), (None, "too short"), (9, "")], "item_id long, text string")
    rows = contamination.contaminated(docs, benchmark).collect()
    assert sorted((row.doc_id, row.item_id, row.score) for row in rows) == [(1, 7, 1.0), (2, 7, 1.0)]
    assert contamination.contaminated(docs.limit(0), benchmark).count() == 0
    assert contamination.contaminated(docs, benchmark.limit(0)).count() == 0


def test_short_items_count_where_all_their_words_stand(spark):
    docs = documents(spark, ["we know the answer is forty two now", "the answer is forty", "yes", "oh yes", "is the answer forty two"])
    benchmark = spark.createDataFrame([(1, "The answer is forty two"), (2, "yes"), (3, " \n ")], "item_id long, text string")
    rows = contamination.contaminated(docs, benchmark).collect()
    assert sorted((row.doc_id, row.item_id) for row in rows) == [(0, 1), (2, 2)]
