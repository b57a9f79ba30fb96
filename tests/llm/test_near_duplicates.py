"""Classes of near-equal documents equal those of a comparison of all pairs."""

import random
from collections import Counter

import numpy as np
import pytest

from tallyho.llm import near_duplicates as nd
from tables import documents, read, with_odd_rows


def similarity(a, b):
    return sum((a & b).values()) / max(1, sum((a | b).values()))


def shingle_counts(text):
    words = (text or "").lower().split()
    if not words:
        return Counter()
    return Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4)))


def brute_force(texts):
    """The class of each document by its id; similarities too near the threshold are left open."""
    ids = sorted(texts)
    grams = {i: shingle_counts(texts[i]) for i in ids}
    parent = {i: i for i in ids}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    holders = {}
    for i in ids:
        for gram in grams[i]:
            holders.setdefault(gram, []).append(i)
    pairs = {(a, b) for held in holders.values() for a in held for b in held if a < b}
    firsts = {}
    pairs |= {(firsts[t], i) for i in ids if firsts.setdefault(t := texts[i] or "", i) != i}
    for a, b in pairs:
        if (texts[a] or "") == (texts[b] or "") or similarity(grams[a], grams[b]) >= nd.SIMILARITY:
            x, y = sorted((root(a), root(b)))
            parent[y] = x
    return {i: root(i) for i in ids}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_all_documents(spark, scale):
    docs = read(spark, "documents", scale)
    rows = nd.near_duplicates(docs).collect()
    assert {row.doc_id: row.class_id for row in rows} == brute_force({row.doc_id: row.text for row in docs.collect()})
    assert all(row.kept == (row.doc_id == row.class_id) for row in rows)


def test_chains_and_odd_texts(spark):
    # A chain of made-up texts, each a few words further from the first, and texts without words.
    rng = random.Random(1)
    words = [str(rng.random()) for _ in range(200)]
    chain = [" ".join(words[3 * i:] + [f"new{k}" for k in range(3 * i)]) for i in range(20)]
    texts = chain + ["", None, " \n", "one two", "One  two", "a " * 9000, "a " * 8000, "a " * 4000]
    rows = nd.near_duplicates(with_odd_rows(documents(spark, texts))).collect()
    assert len(rows) == len(texts) + 2
    assert {row.doc_id: row.class_id for row in rows} == brute_force(dict(enumerate(texts))) | {None: None}
    assert nd.near_duplicates(documents(spark, ["x"]).limit(0)).count() == 0


def edited_copies(count, edits):
    """Made-up copies of one text of 120 words, each with some words of its own."""
    rng = random.Random(5)
    base, texts = [f"w{place}" for place in range(120)], []
    for copy in range(count):
        words = list(base)
        for place in rng.sample(range(120), rng.choice(edits)):
            words[place] = f"new{copy}x{place}"
        texts.append(" ".join(words))
    return texts


def test_many_copies_about_the_threshold(spark):
    texts = edited_copies(400, [1, 2, 3, 3, 4])
    rows = nd.near_duplicates(documents(spark, texts)).collect()
    assert {row.doc_id: row.class_id for row in rows} == brute_force(dict(enumerate(texts)))


def test_shared_shingles_of_all_pairs():
    draw = np.random.default_rng(2)
    sets = [np.unique(draw.integers(0, 9000, size)).astype(np.uint32) for size in (0, 1, 5000, 7000, 300, 8000)]
    shared = nd.shared_shingles([item.tobytes() for item in sets], np.arange(3), np.arange(6))
    for a in range(3):
        assert all(shared[a, b] == len(np.intersect1d(sets[a], sets[b])) for b in range(6) if a != b)


def test_signatures_estimate_the_weighted_jaccard():
    rng = np.random.default_rng(3)
    hashes = rng.integers(0, 2**63, 400).astype(np.uint64)
    for shift in (0, 4, 20):
        weights = rng.integers(0, shift + 2, (2, 400))
        weights[1] = np.where(rng.random(400) < 0.7, weights[0], weights[1])
        grams = np.concatenate([np.repeat(hashes, w) for w in weights])
        found = nd.signatures(grams, np.repeat([0, 1], weights.sum(axis=1)), 2, size=4096)
        exact = np.minimum(*weights).sum() / np.maximum(*weights).sum()
        assert abs((found[0] == found[1]).mean() - exact) < 4 * (0.25 / 4096) ** 0.5
