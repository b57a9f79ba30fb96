"""Benchmark passages inside training documents: shared word pairs, then local alignment."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyho.llm.words import shingles, slices, word_hashes

SEED_WORDS = 2
MIN_WORDS = 8
SCORE = 0.6
ITEMS_PER_PASS = 20_000
FILTER_BITS = 22
CELLS = 2_000_000


class Seeds:
    """Where the word runs of a set of benchmark items stand in them."""

    def __init__(self, texts: list[str]):
        hashes, self.counts = word_hashes(texts)
        self.words = np.split(hashes, np.cumsum(self.counts)[:-1])
        self.keys, self.item = shingles(hashes, self.counts, SEED_WORDS)
        self.place = np.arange(len(self.item)) - np.searchsorted(self.item, self.item)
        self.use(np.ones(len(self.keys), dtype=bool))

    def use(self, chosen: np.ndarray) -> None:
        """Keep only some of the runs."""
        order = np.flatnonzero(chosen)
        order = order[np.argsort(self.keys[order], kind="stable")]
        self.keys, self.item, self.place = self.keys[order], self.item[order], self.place[order]
        self.filter = np.zeros(1 << FILTER_BITS, dtype=bool)
        self.filter[self.keys >> np.uint64(64 - FILTER_BITS)] = True

    def hits(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (position in keys, seed) of equal word runs."""
        near = np.flatnonzero(self.filter[keys >> np.uint64(64 - FILTER_BITS)])
        low = np.searchsorted(self.keys, keys[near], "left")
        many = np.searchsorted(self.keys, keys[near], "right") - low
        offsets = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
        return np.repeat(near, many), np.repeat(low, many) + offsets


def align(item: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Smith-Waterman scores of an item against each window of words.

    An equal word gives 1; another word, or a missing or added one, costs 0.5.
    """
    steps = 0.5 * np.arange(windows.shape[1] + 1)
    above = np.zeros((len(windows), windows.shape[1] + 1))
    best = np.zeros(len(windows))
    for word in item:
        row = np.maximum(above - 0.5, 0)
        row[:, 1:] = np.maximum(row[:, 1:], above[:, :-1] + np.where(windows == word, 1, -0.5))
        above = np.maximum.accumulate(row + steps, axis=1) - steps
        best = np.maximum(best, above.max(axis=1))
    return best


def run_counts(docs: DataFrame, seeds: Seeds) -> np.ndarray:
    """How many documents hold each word run of the items, summed per task first."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(seeds.keys), dtype=np.int64)
        for batch in slices(batches):
            keys, owner = shingles(*word_hashes(batch.column(1).to_pylist()), SEED_WORDS)
            where, seed = seeds.hits(keys)
            total += np.bincount(np.unique(owner[where] * len(total) + seed) % len(total),
                                 minlength=len(total))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])],
                                         names=["seed", "docs"])

    total = np.zeros(len(seeds.keys), dtype=np.int64)
    found = docs.mapInArrow(counted, "seed long, docs long").groupBy("seed").agg(F.sum("docs"))
    for seed, count in found.collect():  # at most one row per run of the items
        total[seed] = count
    return total


def needed(seeds: Seeds, counts: np.ndarray, score: float) -> np.ndarray:
    """Marks so many runs of each item that every passage of at least ``score`` holds one of them.

    An item of n words loses 0.5 at each break between its matched words, so such a passage still
    holds (2 * score - 1) * n - 1 of the item's word pairs or more. All but one of that many may be
    left out, whichever they are: those that most documents hold.
    """
    order = np.lexsort((seeds.place, counts, seeds.item))
    sizes = np.bincount(seeds.item)
    rank = np.arange(len(order)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    held = np.ceil((2 * score - 1) * seeds.counts - 1 - 1e-9).astype(np.int64)
    chosen = np.zeros(len(order), dtype=bool)
    chosen[order] = rank < np.repeat(sizes - np.maximum(held - 1, 0), sizes)
    return chosen


def passages(docs: DataFrame, items: list, score: float) -> DataFrame:
    """Documents that hold one of these items, with the best alignment of each."""
    seeds = Seeds([item.text for item in items])
    seeds.use(needed(seeds, run_counts(docs, seeds), score))
    ids = pa.array([item.item_id for item in items])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            hashes, counts = word_hashes(batch.column(1).to_pylist())
            firsts = np.cumsum(counts) - counts
            keys, owner = shingles(hashes, counts, SEED_WORDS)
            places = np.arange(len(keys)) - np.searchsorted(owner, owner)
            where, seed = seeds.hits(keys)
            # Hits on nearly the same diagonal of a document and an item share a window.
            item, doc = seeds.item[seed], owner[where]
            start = (places[where] - seeds.place[seed]) // np.maximum(seeds.counts[item] // 2, 1)
            least = start.min(initial=0)
            span = start.max(initial=0) - least + 1
            spots = np.unique((item * len(batch) + doc) * span + start - least)
            item, doc, start = spots // span // len(batch), spots // span % len(batch), spots % span + least
            bits, known, found = (hashes & np.uint64(0xFFFF)).astype(np.uint16), np.zeros(1 << 16, dtype=bool), []
            ones, lows = np.unique(item, return_index=True)
            for one, first, last in zip(ones, lows, [*lows[1:], len(item)]):
                size = int(seeds.counts[one])
                half, room = max(size // 2, 1), math.ceil(2 * max(0, 1 - score) * size)  # for added words
                wide = np.arange(half + size + 2 * room)
                own = (seeds.words[one] & np.uint64(0xFFFF)).astype(np.int64)
                known[own] = True
                step = max(1, CELLS // len(wide))
                for low in range(first, last, step):
                    near, begin = doc[low:min(low + step, last)], start[low:min(low + step, last)] * half
                    at = begin[:, None] - room + wide
                    inside = (at >= 0) & (at < counts[near, None])
                    at = np.where(inside, firsts[near, None] + at, 0)
                    # A passage has no more points than words that the item has too.
                    able = np.flatnonzero((known[bits[at]] & inside).sum(axis=1) >= score * size)
                    words = np.where(inside[able], hashes[at[able]], np.uint64(0))
                    scores = align(seeds.words[one], words) / size
                    found += [(near[able[i]], one, scores[i], max(0, int(begin[able[i]]) - size // 4))
                              for i in np.flatnonzero(scores >= score)]
                known[own] = False
            columns = list(zip(*found)) or [()] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(columns[0], pa.int64())),
                 ids.take(pa.array(columns[1], pa.int64())), pa.array(columns[2], pa.float64()),
                 pa.array(columns[3], pa.int64())],
                names=["doc_id", "item_id", "score", "word"])

    schema = (f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
              f"item_id {items[0].item_id_type}, score double, word long")
    best = F.max(F.struct("score", -F.col("word"))).alias("best")
    return (docs.mapInArrow(search, schema).groupBy("doc_id", "item_id").agg(best)
            .select("doc_id", "item_id", "best.score", (-F.col("best.col2")).alias("word")))


def contaminated(docs: DataFrame, benchmark: DataFrame, score: float = SCORE) -> DataFrame:
    """Find exact and edited copies of benchmark items in documents.

    Every item gives its word pairs as seeds, but for a few common ones that no copy depends on.
    Wherever a document holds a seed, the item is aligned with the words around it. A passage
    counts if its alignment reaches ``score`` of a perfect one. The items are the small side:
    they are taken in passes of bounded size, each over all documents.

    Returns doc_id, item_id, score and word (about where the passage starts), one row per
    document and item. Equal items are each reported. Items of fewer than eight words count only
    where all their words stand in a row, and those of one word only where it is the whole text; null texts hold nothing; rows that repeat an id are one document.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    kind = benchmark.schema["item_id"].dataType.simpleString()
    words = F.size(F.split(F.trim("text"), r"\s+"))
    items = (benchmark.where(F.col("text").rlike(r"[^\x00-\x20]"))
             .select("item_id", "text", F.lit(kind).alias("item_id_type"), (words < MIN_WORDS).alias("short")).distinct())
    key_type = docs.schema["doc_id"].dataType.simpleString()
    found = docs.sparkSession.createDataFrame(
        [], f"doc_id {key_type}, item_id {kind}, score double, word long")
    for short, number in items.groupBy("short").count().collect():
        passes = -(-number // ITEMS_PER_PASS)
        for turn in range(passes):
            chosen = (F.col("short") == short) & (F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == turn)
            share = items.where(chosen).collect()
            if share:
                found = found.union(passages(docs, share, 1.0 if short else score))
    return found
