"""Near-duplicate documents: weighted MinHash signatures, bands, and an exact check.

Documents are compared as multisets of five-word shingles. Their similarity is the weighted
Jaccard: the sum of the smaller counts over the sum of the larger ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from tallyho.llm.components import connected_components, in_block_pairs, joined, with_smallest, written
from tallyho.llm.words import mix, shingles, slices, word_hashes

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_ROWS = 16, 4
HASHES = BANDS * BAND_ROWS
COLUMNS = 2048  # shingles counted at once
BLOCK_ROWS, BLOCK_GRAMS = 1000, 4_000_000


def uniform(values: np.ndarray) -> np.ndarray:
    """Numbers in (0, 1] from 64-bit hashes."""
    return ((values >> np.uint64(11)).astype(float) + 1) / 2**53


def signatures(hashes: np.ndarray, owner: np.ndarray, texts: int,
               size: int = HASHES) -> np.ndarray:
    """BagMinHash signatures: two components are equal with the probability of the similarity.

    Each shingle has Poisson processes over its weight axis, cut into the levels [0, 1),
    [1, 2), [2, 4), [4, 8) and so on, of which a shingle of weight w uses those below w. A point
    has a time, a signature component and a place on the axis, and counts if the place lies
    below w. A component keeps the first time that it meets. Points are drawn in the order of
    time up to a limit per text, which grows only where a component is still empty.
    """
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    first = np.ones(len(hashes), dtype=bool)
    first[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    starts = np.flatnonzero(first)
    weight = np.diff(np.append(starts, len(hashes)))
    levels = np.where(weight > 1, np.ceil(np.log2(np.maximum(weight, 1))) + 1, 1).astype(np.int64)
    rows = np.repeat(starts, levels)
    level = np.arange(len(rows)) - np.repeat(np.cumsum(levels) - levels, levels)
    below = np.where(level > 0, 2.0 ** (level - 1), 0)
    length = np.maximum(below, 1)
    weight, text = np.repeat(weight, levels), owner[rows]
    seed = mix(hashes[rows] + level.astype(np.uint64))
    time = -np.log(uniform(seed)) / (size * length)
    total = np.bincount(owner, minlength=texts)
    limit = (np.log(size) + 2) / np.maximum(total, 1)
    found = np.full(texts * size, np.inf)
    while True:
        live = np.flatnonzero(time <= limit[text])
        while len(live):
            point = mix(seed[live] + np.uint64(1))
            part = (point & np.uint64(0xFFFF)).astype(np.int64) % size
            place = below[live] + np.floor(uniform(mix(point)) * length[live] * (1 - 1e-12))
            counts = place < weight[live]
            np.minimum.at(found, text[live][counts] * size + part[counts], time[live][counts])
            seed[live] = mix(point + np.uint64(2))
            time[live] -= np.log(uniform(seed[live])) / (size * length[live])
            live = live[time[live] <= limit[text[live]]]
        empty = np.isinf(found).reshape(texts, size).any(axis=1) & (total > 0)
        if not empty.any():
            return found.view(np.uint64).reshape(texts, size)
        limit[empty] *= 2


def sketch(docs: DataFrame) -> DataFrame:
    """The signature of each document with words, as a hash per band, and its number of shingles."""

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            grams, owner = shingles(*word_hashes(batch.column(1).to_pylist()), SHINGLE_WORDS)
            if not len(grams):
                continue
            found = mix(signatures(grams, owner, len(batch)))
            size = np.bincount(owner, minlength=len(batch))
            full = np.flatnonzero(size)
            bands = np.zeros((len(batch), BANDS), dtype=np.uint64)
            for row in range(BAND_ROWS):
                bands = mix(bands * np.uint64(31) + found[:, row::BAND_ROWS])
            bands = bands[full].astype(np.int64).reshape(-1)
            offsets = pa.array(np.arange(len(full) + 1, dtype=np.int32) * BANDS)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(full)), pa.ListArray.from_arrays(offsets, bands), pa.array(size[full])],
                names=["doc_id", "bands", "grams"])

    return docs.select("doc_id", "text").mapInArrow(
        sketched, "doc_id long, bands array<long>, grams long")


def shingle_sets(docs: DataFrame) -> DataFrame:
    """Each document's shingles as sorted 32-bit hashes.

    The second and later occurrences of a shingle have hashes of their own, so the common part of
    two such sets is that of the multisets.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            grams, owner = shingles(*word_hashes(batch.column(1).to_pylist()), SHINGLE_WORDS)
            order = np.lexsort((grams, owner))
            grams, owner = grams[order], owner[order]
            new = np.append(True, (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1]))[:len(grams)]
            repeat = np.arange(len(grams)) - np.maximum.accumulate(np.where(new, np.arange(len(grams)), 0))
            small = (mix(grams + repeat.astype(np.uint64)) >> np.uint64(32)).astype(np.uint32)
            small = small[np.lexsort((small, owner))]
            ends = np.cumsum(np.bincount(owner, minlength=len(batch)))
            sets = [small[start:end].tobytes() for start, end in zip([0, *ends], ends)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())],
                                             names=["doc_id", "grams"])

    return docs.select("doc_id", "text").mapInArrow(hashed, "doc_id long, grams binary")


def alike(left: np.ndarray, right: np.ndarray) -> bool:
    """Whether two shingle multisets reach the similarity."""
    total = len(left) + len(right)
    if min(len(left), len(right)) < SIMILARITY * max(len(left), len(right)):
        return False
    both = np.sort(np.concatenate([left, right]), kind="stable")
    shared = np.count_nonzero(both[1:] == both[:-1])
    return shared >= SIMILARITY * (total - shared)


@F.pandas_udf(BooleanType())
def similar(left: pd.Series, right: pd.Series) -> pd.Series:
    """``alike`` for two columns of shingle sets."""
    return pd.Series([alike(np.frombuffer(a, np.uint32), np.frombuffer(b, np.uint32))
                      for a, b in zip(left, right)], dtype=bool)


def verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose documents are similar enough by their whole texts."""
    return (pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("grams").alias("left")), "a")
            .join(sets.select(F.col("doc_id").alias("b"), F.col("grams").alias("right")), "b")
            .where(similar("left", "right")).select("a", "b"))


def shared_shingles(sets: list[bytes], low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """How many shingles each text of ``low`` has in common with each other text of ``high``.

    Texts are rows of a 0/1 matrix with a column for each shingle that several texts hold. Products of such
    matrices count for all pairs at once, a bounded number of columns at a time.
    """
    sizes = np.array([len(item) // 4 for item in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, texts = np.unique(np.frombuffer(b"".join(sets), np.uint32), return_inverse=True, return_counts=True)
    order = np.argsort(column, kind="stable")[np.repeat(texts > 1, texts)]
    owner, column = owner[order], np.repeat(np.arange(np.count_nonzero(texts > 1)), texts[texts > 1])
    shared = np.zeros((len(low), len(high)), dtype=np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        part = slice(*np.searchsorted(column, [start, start + COLUMNS]))
        holds = np.zeros((len(sets), COLUMNS), dtype=np.float32)
        holds[owner[part], column[part] - start] = 1
        shared += holds[low] @ holds[high].T
    return shared


def links_across(rows: DataFrame) -> DataFrame:
    """Links that connect whatever texts of a bucket are similar.

    All pairs of two blocks are compared where they stand. One link a text is enough: to the first of those
    that it is connected with.
    """

    def compare(table: pa.Table) -> pa.Table:
        sets, ids = table.column("grams").to_pylist(), table.column("doc_id").to_numpy()
        own, component = table.column("own").to_numpy(), table.column("component").to_numpy()
        low = np.flatnonzero(own == table.column("low")[0].as_py())
        high = np.flatnonzero(own == table.column("high")[0].as_py())
        if not len(low) or not len(high) or (component == component[0]).all():
            return pa.table({"a": ids[:0], "b": ids[:0]})
        size = np.array([len(item) // 4 for item in sets])
        shared = shared_shingles(sets, low, high)
        near = shared >= SIMILARITY * (size[low][:, None] + size[high][None] - shared)
        left, right = np.nonzero(near)
        label = joined(low[left], high[right], len(ids))
        new = np.flatnonzero(component != component[label])
        return pa.table({"a": ids[label[new]], "b": ids[new]})

    return rows.groupBy("bucket", "low", "high").applyInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """The class of every document: equal and near-equal texts, and whatever they link to.

    Equal texts are one document from the start. In each band bucket, every document is first
    checked against the smallest id, which joins most groups with one check per document.
    Where a bucket still holds several components, the pairs across them are compared block by
    block inside the tasks. So no similar pair that shares a bucket is missed, and no group is ever
    expanded into a table of its pairs.

    Returns doc_id, class_id (the smallest id of the class) and kept (true for that document).
    Documents without words are near only to equal texts; null texts count as empty. Rows that
    repeat an id share one class. A null id gets a null class and is kept.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                        F.coalesce("text", F.lit("")).alias("text"))
    named = texts.where("doc_id is not null")
    digests = named.select("doc_id", F.unhex(F.md5("text")).alias("digest"))
    copies = written(with_smallest(digests, ["digest"], "doc_id", "copy_of")
                     .select("doc_id", "copy_of").distinct())
    repeats = copies.where("doc_id <> copy_of").select("doc_id")
    sketches = written(sketch(named).dropDuplicates(["doc_id"])
                       .join(repeats, "doc_id", "left_anti"))
    banded = sketches.select("doc_id", "grams", F.posexplode("bands").alias("band", "hash")).select(
        "doc_id", "grams", "band", F.xxhash64("band", "hash").alias("bucket"))
    blocks = F.greatest(F.count("*") / BLOCK_ROWS, F.sum("grams") / BLOCK_GRAMS).alias("size")
    shared = written(banded.groupBy("bucket").agg(F.min("doc_id").alias("b"), blocks, F.count("*").alias("rows"))
                     .where("rows > 1"))
    members = written(banded.drop("grams").join(shared, "bucket"))
    pairs = written(members.where("doc_id <> b").select(F.col("doc_id").alias("a"), "b").distinct())
    # A merge join deals the texts out by id once, whatever the number of documents with partners.
    partners = members.select("doc_id").distinct().hint("merge")
    sets = written(shingle_sets(named.join(partners, "doc_id", "left_semi")))
    links = written(verified(pairs, sets))
    found = written(connected_components(links))

    placed = (members.join(found, members["doc_id"] == found["node"], "left")
              .select("doc_id", "band", "bucket", "size", F.coalesce("component", "doc_id").alias("component")))
    split = written(placed.groupBy("bucket").agg(F.min("component").alias("first"), F.max("component").alias("last"))
                    .where("first <> last").select("bucket"))
    compared = written(placed.join(split, "bucket").drop("band")).join(sets, "doc_id")
    more = written(links_across(in_block_pairs(compared, F.col("size"), F.col("doc_id"), 1)))
    everything = links.union(more).union(copies.select("doc_id", "copy_of"))
    classes = connected_components(everything)
    ids = docs.select(F.col("doc_id").cast("long").alias("doc_id"))
    return (ids.join(classes, ids["doc_id"] == classes["node"], "left")
            .select("doc_id", F.coalesce("component", "doc_id").alias("class_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("class_id"), F.lit(True))))
