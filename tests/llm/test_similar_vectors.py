"""Links and components equal those of a comparison of all pairs."""

import math

import numpy as np
import pytest

from tallyho.llm import similar_vectors as sv
from tables import read


def brute_force(rows):
    """Links and component of each usable vector, and itself for the rest."""
    good = {i: v for i, v in rows if i is not None and v and all(x is not None and math.isfinite(x) for x in v) and any(v)}
    found = {i: (0, i) for i, _ in rows}
    for width in {len(v) for v in good.values()}:
        ids = sorted(i for i, v in good.items() if len(v) == width)
        table = np.array([good[i] for i in ids], dtype=np.float64)
        table /= np.linalg.norm(table, axis=1, keepdims=True)
        near = table @ table.T >= sv.COSINE
        component = np.arange(len(ids))
        while True:
            new = np.array([component[row].min() for row in near])
            if (new == component).all():
                break
            component = new
        found |= {i: (int(near[k].sum()) - 1, ids[component[k]]) for k, i in enumerate(ids)}
    return found


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_all_embeddings(spark, scale):
    vectors = read(spark, "embeddings", scale)
    rows = sv.similar_vectors(vectors).collect()
    expected = brute_force([(row.vec_id, row.embedding) for row in vectors.collect()])
    assert {row.vec_id: (row.n_links, row.component_id) for row in rows} == expected
    assert all(row.kept == (row.vec_id == row.component_id) for row in rows)


def test_crowded_topic(spark):
    # Most vectors share a topic, with cosines of about 0.9 among them; each third one has a partner just above 0.95.
    rng = np.random.default_rng(8)
    unit = lambda table: table / np.linalg.norm(table, axis=-1, keepdims=True)
    topic = unit(rng.standard_normal(64))
    rows = unit(3 * topic + unit(rng.standard_normal((12000, 64))))
    first = rows[:4000]
    side = rng.standard_normal(first.shape)
    side = unit(side - (side * first).sum(axis=1, keepdims=True) * first)
    rows = np.concatenate([rows, 0.952 * first + (1 - 0.952**2) ** 0.5 * side]).astype(np.float32)
    vectors = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(rows)], "vec_id long, embedding array<float>")
    exact = rows.astype(np.float64)
    exact = unit(exact)
    expected = (exact @ exact.T >= sv.COSINE).sum(axis=1) - 1
    found = {row.vec_id: row.n_links for row in sv.similar_vectors(vectors).collect()}
    assert (expected > 0).sum() >= 8000
    assert sum(found[i] != links for i, links in enumerate(expected.tolist())) <= 0.002 * len(rows)


def test_odd_vectors(spark):
    rows = [(1, [1.0, 0.0]), (2, [2.0, 0.0]), (3, None), (4, [0.0, 0.0]), (5, [float("nan"), 1.0]), (6, [None, 1.0]),
            (7, []), (8, [1.0, 0.0, 0.0]), (9, [1.0, -0.0]), (9, [1.0, -0.0]), (None, [1.0, 0.0]), (10, [1e-30, 1e-31]),
            (11, [-1.0, 0.0]), (12, [float("inf"), 0.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>").selectExpr("*", "1 AS copies")
    found = sv.similar_vectors(vectors).collect()
    assert len(found) == len(rows)
    expected = brute_force(rows[:-5] + rows[-4:]) | {None: (0, None)}
    assert {row.vec_id: (row.n_links, row.component_id) for row in found} == expected
    assert sv.similar_vectors(vectors.limit(0)).count() == 0
