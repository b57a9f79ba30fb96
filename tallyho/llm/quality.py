"""Document grades from an ordinal regression on hashed text features."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyho.llm.words import mix, slices, word_hashes

BITS = 20
STEMS = (4, 5, 7)  # bytes of a word's beginning
TRAINING_ROWS = 12_000
KEEP = 0.85
RARE = 8
TELLING = 4  # standard deviations
STEPS = 400
PENALTY = 1e-5


def text_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of texts: (text, feature) pairs without repeats.

    Features are the words, their beginnings, and the ranges in which some shares lie: distinct words, capital
    letters, characters that are neither letters nor digits, and the length.
    """
    words, counts, *stems = word_hashes(texts, STEMS)
    owner = np.repeat(np.arange(len(texts)) << BITS, counts)
    code = lambda hashes: (hashes >> np.uint64(64 - BITS)).astype(np.int64)
    pairs = np.unique(owner + code(words))
    data = [text.encode() for text in texts]
    stream = np.frombuffer(b" ".join([*data, b""]), dtype=np.uint8)
    starts = np.cumsum([0, *(len(text) + 1 for text in data[:-1])]) if data else np.zeros(0, int)
    size = np.array([max(1, len(text)) for text in data])
    share = lambda marks: np.add.reduceat(marks.astype(np.int64), starts) / size
    capital = (stream >= 65) & (stream <= 90)
    sign = (stream > 32) & (stream < 48) | (stream > 57) & (stream < 65) | (stream > 90) & (stream < 97)
    distinct = np.bincount(pairs >> BITS, minlength=len(texts)) / np.maximum(counts, 1)
    ranges = [np.log2(1 + counts), 20 * distinct, 40 * share(capital), 40 * share(sign)]
    for kind, values in enumerate(ranges):
        stems.append(mix(values.astype(np.uint64) + np.uint64(1000 * (kind + 1))))
    owners = [owner] * len(STEMS) + [np.arange(len(texts)) << BITS] * len(ranges)
    pairs = np.unique(np.concatenate([pairs, *(o + code(s) for o, s in zip(owners, stems))]))
    return pairs >> BITS, pairs & ((1 << BITS) - 1)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


class OrdinalModel:
    """One score per text and ordered thresholds between the grades (cumulative link)."""

    def __init__(self, owner: np.ndarray, feature: np.ndarray, grades: np.ndarray):
        """Fit by Adam on the penalised likelihood.

        Only features that the top grade has clearly less often than the rest get a weight: good
        words do not make up for bad ones, and the many neutral words of a long text do not drown them.
        """
        levels = int(grades.max()) + 1
        top = grades == levels - 1
        texts = np.bincount(feature, minlength=1 << BITS)
        with_top = np.bincount(feature, top[owner], 1 << BITS)
        spread = np.sqrt(np.maximum(texts, RARE) * top.mean() * (1 - top.mean()))
        telling = texts * top.mean() - with_top > TELLING * spread
        owner, feature = owner[telling[feature]], feature[telling[feature]]
        share = np.bincount(grades, minlength=levels)[::-1].cumsum()[::-1][1:] / len(grades)
        cuts = -np.log(share / (1 - share))
        self.weights = np.zeros(1 << BITS)
        values = [self.weights, cuts]
        means = [np.zeros_like(v) for v in values]
        squares = [np.zeros_like(v) for v in values]
        edge = np.full(len(grades), np.inf)
        for step in range(1, STEPS + 1):
            score = np.bincount(owner, self.weights[feature], len(grades))
            bounds = np.concatenate([[-np.inf], values[1], [np.inf]])
            low, high = sigmoid(bounds[grades] - score), sigmoid(bounds[grades + 1] - score)
            low, high = np.where(grades == 0, 0, low), np.where(grades == levels - 1, 1, high)
            chance = np.maximum(high - low, 1e-12)
            d_low, d_high = low * (1 - low) / chance, high * (1 - high) / chance
            slope = (d_high - d_low) / len(grades)  # of the negative log-likelihood by the score
            by_cut = (np.bincount(grades, d_low, levels)[1:]
                      - np.bincount(grades, d_high, levels)[:-1]) / len(grades)
            slopes = [np.bincount(feature, slope[owner], 1 << BITS)
                      + PENALTY * self.weights, by_cut]
            rate = 0.1 * (1 - step / (STEPS + 1))
            for value, grad, mean, square in zip(values, slopes, means, squares):
                mean += 0.1 * (grad - mean)
                square += 0.01 * (grad**2 - square)
                value -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
            values[1].sort()
        self.cuts = values[1]


def tail_probabilities(weights: np.ndarray, cuts: np.ndarray, owner: np.ndarray,
                       feature: np.ndarray, texts: int) -> np.ndarray:
    """The probability of at least grade 1, 2, ... for each text."""
    score = np.bincount(owner, weights[feature], texts)
    return sigmoid(score[:, None] - cuts)


def graded_texts(docs: DataFrame, labels: DataFrame, rows: int) -> tuple[np.ndarray, ...]:
    """Features and grades of at most ``rows`` labelled documents, chosen by a hash of their id."""
    grade = F.col("quality") + F.when((F.col("quality") == 1) & (F.col("toxic") == 0), 1).otherwise(0)
    chosen = (labels.where("quality in (0, 1) and toxic in (0, 1)")
              .select("doc_id", grade.cast("long").alias("grade"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "grade").limit(rows))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text=0):
            owner, feature = text_features(batch.column(0).to_pylist())
            parts = np.split(feature.astype(np.int32), np.searchsorted(owner, np.arange(1, len(batch))))
            yield pa.RecordBatch.from_arrays(
                [pa.array([part.tobytes() for part in parts], pa.binary()), batch.column(1)],
                names=["features", "grade"])

    found = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
             .join(F.broadcast(chosen), "doc_id").select("text", "grade")
             .mapInArrow(hashed, "features binary, grade long").limit(rows).collect())
    features = [np.frombuffer(row.features, dtype=np.int32) for row in found]
    owner = np.repeat(np.arange(len(found)), [len(part) for part in features])
    return owner, np.concatenate([*features, np.zeros(0, np.int32)]), np.array(
        [row.grade for row in found], dtype=np.int64)


def grade_column(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Column:
    """Fit the model and return a column of (expected_grade, top_probability) for ``text``.

    Grades are 0 for poor text, 1 for sound but toxic text and 2 for sound, clean text. The
    model is fitted on at most ``rows`` labelled documents. Where the labels hold fewer than two
    grades there is nothing to learn, and both values are null.
    """
    owner, feature, grades = graded_texts(docs, labels, rows)
    _, ranked = np.unique(grades, return_inverse=True)
    kind = "expected_grade double, top_probability double"
    if len(np.unique(ranked)) < 2:
        return F.lit(None).cast(f"struct<{kind.replace(' ', ':').replace(',:', ',')}>")
    model = OrdinalModel(owner, feature, ranked)
    used = np.flatnonzero(model.weights)
    weights, cuts = model.weights[used], model.cuts

    @F.pandas_udf(kind)
    def graded(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        table = np.zeros(1 << BITS)
        table[used] = weights
        for batch in batches:
            tails = []
            for part in slices([pa.RecordBatch.from_arrays([pa.array(batch, pa.string())], ["text"])], 0):
                owner, feature = text_features(part.column(0).to_pylist())
                tails.append(tail_probabilities(table, cuts, owner, feature, len(part)))
            tails = np.concatenate([*tails, np.zeros((0, len(cuts)))])
            yield pd.DataFrame({"expected_grade": tails.sum(axis=1), "top_probability": tails[:, -1]})

    return graded(F.coalesce("text", F.lit("")))


def grade_documents(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """The expected grade of every document, and whether it is good enough to keep.

    Returns doc_id, expected_grade, top_probability (of the highest grade) and kept, one row per
    row of ``docs``. Null texts are graded as empty ones. Without usable labels the grades are null
    and everything is kept. Other columns are ignored.
    """
    graded = docs.select("doc_id", grade_column(docs, labels, rows).alias("grade"))
    return graded.select("doc_id", "grade.*",
                         F.coalesce(F.col("grade.top_probability") >= KEEP, F.lit(True)).alias("kept"))
