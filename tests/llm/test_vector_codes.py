import hashlib
import math

import numpy as np

from tallyho.llm import vector_codes

from tables import read


def plain_codes(rows):
    """The same codes by comparing every part with every entry."""
    kept = [(key, label, [math.floor(4096 * x) for x in vector]) for key, label, vector in rows
            if vector is not None and all(x is not None and math.isfinite(x) for x in vector)]
    parts = np.array([vector for *_, vector in kept]).reshape(len(kept), 8, -1)
    smallest = sorted(range(len(kept)), key=lambda row: kept[row][0])[:16]
    books = parts[smallest].transpose(1, 0, 2).copy()
    for turn in range(7):
        apart = ((parts[:, :, None] - books[None]) ** 2).sum(axis=3)
        nearest = apart.argmin(axis=2)
        for part in range(8 if turn < 6 else 0):
            for entry in set(nearest[:, part]):
                mine = parts[nearest[:, part] == entry, part]
                books[part, entry] = mine.sum(axis=0) // len(mine)
    errors = apart.min(axis=2).sum(axis=1).tolist()
    digest = hashlib.sha256(",".join(map(str, books.reshape(-1).tolist())).encode()).hexdigest()
    labels = {}
    for (_, label, _), error in zip(kept, errors):
        labels[label] = labels.get(label, 0) + error
    return sorted((key, bytes(code.tolist()).hex(), error, labels[label], digest)
                  for (key, label, _), code, error in zip(kept, nearest, errors))


def test_codes_equal_a_plain_comparison(spark):
    for scale in ("sf0.01", "odd"):
        vectors = read(spark, "embeddings", scale)
        rows = [(row.vec_id, row.label, row.embedding) for row in vectors.collect()]
        assert sorted(map(tuple, vector_codes.vector_codes(vectors).collect())) == plain_codes(rows)


def test_nearest_entry_with_ties_and_equal_sums():
    draw = np.random.default_rng(3)
    for width in (1, 2, 8):
        codebook = draw.integers(-3, 4, (16, width))
        rows = draw.integers(-5, 6, (500, width))
        apart = ((rows[:, None] - codebook[None]) ** 2).sum(axis=2)
        index, distance = vector_codes.nearest(codebook, rows)
        assert (index == apart.argmin(axis=1)).all() and (distance == apart.min(axis=1)).all()


def test_odd_vectors(spark):
    # Null ids and labels, a repeated row, few rows, other lengths, and components that are no numbers or huge.
    good = [0.5] * 8
    rows = [(1, None, good, 1), (1, None, good, 1), (None, "a", [1e30] + good[1:], 1), (2, "a", [0.25] * 8, 1),
            (3, "a", None, 1), (4, "a", [], 1), (5, "a", [float("nan")] * 8, 1), (6, "a", [None] * 8, 1),
            (7, "a", [0.5] * 3, 1)]
    vectors = spark.createDataFrame(rows, "vec_id long, label string, embedding array<float>, code long")
    found = vector_codes.vector_codes(vectors).collect()
    assert sorted(str(row.vec_id) for row in found) == ["1", "1", "2", "None"]
    for row in found:
        assert row.label_error == sum(other.error for other in found if (other.vec_id == 1) == (row.vec_id == 1))
    assert vector_codes.vector_codes(vectors.limit(0)).count() == 0
