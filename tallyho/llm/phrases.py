"""Phrases whose words stand together far more often than chance would have it.

The score of a phrase compares its count with those of its two parts, at the cut where the parts explain
it best. No phrase scores more than the number of words over the count of its first word, so phrases are
grown word by word from the best such bound down, until no open beginning can still reach the results.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyho.llm.components import written
from tallyho.llm.words import BASE, INVERSE, mix, powers, slices

LONGEST = 5
LEAST_COUNT = 100
KEPT = 2000
MARK_BITS = 26
NO_LANGUAGE = "und"
WAITING = 1_000_000  # counts that a task gathers before it passes them on
RUN_WORDS = 300_000  # words that a task looks at together
SHARE = 4  # a round expands beginnings that make up about 1 / SHARE of all words
NONE, ALL = np.iinfo(np.int64).min, np.iinfo(np.int64).max

COUNTED = ("phrase long, length int, first long, lang string, words array<long>, lefts array<long>, rights array<long>, "
           "count long, before_low long, before_high long, after_low long, after_high long")


def split_words(texts: list[str], languages: list[str]) -> tuple[np.ndarray, ...]:
    """Words of all texts in turn: text, piece, hash with the language, start and end in the joined bytes."""
    data = [text.encode() for text in texts]
    stream = np.frombuffer(b"\n".join([b"", *data, b""]), dtype=np.uint8)
    stream = np.where((stream >= 65) & (stream <= 90), stream + 32, stream).astype(np.uint8)
    ends_piece = np.isin(stream, np.frombuffer(b".,;:!?\n\x0b\x0c\r", dtype=np.uint8))
    solid = ~(ends_piece | (stream == 32) | (stream == 9))
    edges = np.flatnonzero(solid[1:] != solid[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    sums = np.cumsum((stream + np.uint64(1)) * powers(BASE, max(16, len(stream).bit_length()))[:len(stream)],
                     dtype=np.uint64)
    shift = powers(INVERSE, max(16, len(stream).bit_length()))[starts]
    bounds = np.cumsum([0, *(len(text) + 1 for text in data)])
    owner = np.searchsorted(bounds, starts, "right") - 1
    names = {name: hashlib.blake2b(name.encode(), digest_size=8).digest() for name in set(languages)}
    seeds = np.frombuffer(b"".join(names[name] for name in languages), dtype=np.uint64)[owner]
    hashes = mix((sums[ends - 1] - sums[starts - 1]) * shift + seeds)
    return owner, np.cumsum(ends_piece)[starts], np.maximum(hashes, np.uint64(1)), starts, ends, stream


def summed(parts: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    """Hashes, one attribute of each and their counts, with the counts of equal hashes added up."""
    hashes, attribute, counts = (np.concatenate(columns) for columns in zip(*parts))
    found, first, which = np.unique(hashes, return_index=True, return_inverse=True)
    return found, attribute[first], np.bincount(which, counts, len(found)).astype(np.int64)


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each word occurs: phrase (its hash together with the language), lang and count."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, languages = [], []

        def passed_on() -> pa.RecordBatch:
            found, numbers, counts = summed(waiting)
            return pa.RecordBatch.from_arrays(
                [pa.array(found.astype(np.int64)), pa.array(languages, pa.string()).take(pa.array(numbers)),
                 pa.array(counts)], names=["phrase", "lang", "count"])

        for batch in slices(batches):
            names = batch.column(0).to_pylist()
            owner, _, hashes, *_ = split_words(batch.column(1).to_pylist(), names)
            found, first, counts = np.unique(hashes, return_index=True, return_counts=True)
            languages += sorted(set(names) - set(languages))
            numbers = np.array([languages.index(name) for name in names])
            waiting.append((found, numbers[owner[first]], counts))
            if sum(len(part[0]) for part in waiting) > WAITING:
                yield passed_on()
                waiting = []
        if waiting:
            yield passed_on()

    return (docs.mapInArrow(counted, "phrase long, lang string, count long")
            .groupBy("phrase", "lang").agg(F.sum("count").alias("count")))


def spellings(docs: DataFrame, bits: np.ndarray) -> DataFrame:
    """The words with these hashes as text: phrase and word."""

    def spelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(0, np.uint64)
        for batch in slices(batches):
            _, _, hashes, starts, ends, stream = split_words(batch.column(1).to_pylist(), batch.column(0).to_pylist())
            wanted = np.flatnonzero(marked(bits, hashes))
            found, first = np.unique(hashes[wanted], return_index=True)
            new = ~np.isin(found, seen)
            seen = np.concatenate([seen, found[new]])[-WAITING:]
            places, data = wanted[first[new]], stream.tobytes()
            words = [data[start:end].decode() for start, end in zip(starts[places].tolist(), ends[places].tolist())]
            yield pa.RecordBatch.from_arrays([pa.array(found[new].astype(np.int64)), pa.array(words, pa.string())],
                                             names=["phrase", "word"])

    return docs.mapInArrow(spelled, "phrase long, word string").distinct()


def marks(phrases: DataFrame) -> np.ndarray:
    """A bit set of fixed size with a bit for each phrase, whatever their number.

    Phrases that share a bit by chance are counted as well, which costs time and changes no count.
    """
    place = F.shiftrightunsigned("phrase", 64 - MARK_BITS)
    cells = phrases.groupBy(F.shiftright(place, 6).alias("cell")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, int(shiftrightunsigned(phrase, {64 - MARK_BITS}) & 63))")).alias("bits"))
    found = cells.toArrow()
    bits = np.zeros(1 << (MARK_BITS - 6), dtype=np.uint64)
    bits[found["cell"].to_numpy()] = found["bits"].to_numpy().astype(np.uint64)
    return bits


def marked(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = hashes >> np.uint64(64 - MARK_BITS)
    return (bits[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)


def frequent_runs(docs: DataFrame, bits: np.ndarray) -> DataFrame:
    """Each text as word hashes, with a 0 where a piece ends or rare words stand.

    No frequent phrase holds a rare word, so nothing that counts is lost.
    """

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            owner, piece, hashes, *_ = split_words(batch.column(1).to_pylist(), batch.column(0).to_pylist())
            good = marked(bits, hashes)
            place = np.arange(len(hashes))[good]
            owner, piece, hashes = owner[good], piece[good], hashes[good]
            gap = np.append(False, (place[1:] != place[:-1] + 1) | (piece[1:] != piece[:-1]))[:len(hashes)]
            gap[1:] &= owner[1:] == owner[:-1]
            at = np.flatnonzero(gap)
            runs = np.insert(hashes, at, 0).astype(np.int64)
            sizes = np.bincount(np.insert(owner, at, owner[at]), minlength=len(batch))
            offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(pa.array(offsets), pa.array(runs))], names=["lang", "run"])

    return docs.mapInArrow(encoded, "lang string, run array<long>").where(F.size("run") > 1)


def lists(rows: np.ndarray) -> pa.Array:
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(rows.astype(np.int64).reshape(-1)))


def count_phrases(runs: DataFrame, opened: np.ndarray, asked: np.ndarray) -> DataFrame:
    """One pass over all texts: counts of what follows the opened phrases, and all about the asked ones.

    A phrase one word longer than an opened one comes with its count alone. An asked one comes with its words, its parts at each cut, and the least and greatest words before and after it: these are
    equal if the same word always stands there.
    """
    types = [pa.int64(), pa.int32(), pa.int64(), pa.string(), *[pa.list_(pa.int64())] * 3, *[pa.int64()] * 5]
    names = [field.split()[0] for field in COUNTED.split(", ")]

    def row_batch(*columns) -> pa.RecordBatch:
        size = len(columns[0])
        filled = [pa.nulls(size, kind) if column is None else pa.array(column).cast(kind)
                  for column, kind in zip(columns, types)]
        return pa.RecordBatch.from_arrays(filled, names=names)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, chars=RUN_WORDS):
            languages = batch.column(0)
            sizes = pa.compute.list_value_length(batch.column(1)).to_numpy()
            flat = batch.column(1).flatten().to_numpy().view(np.uint64)
            starts = np.cumsum(sizes) - sizes
            word = np.append(np.insert(flat, starts, 0), np.zeros(LONGEST, np.uint64))
            starts += np.arange(len(starts)) + 1
            keys, at = [word], [np.flatnonzero(word)]
            for length in range(2, LONGEST + 1):
                last = np.zeros_like(word)
                last[:1 - length] = word[length - 1:]
                keys.append(keys[-1] * np.uint64(BASE) + last)
                at.append(at[-1][last[at[-1]] != 0])
            for length in range(1, LONGEST):
                longer = at[length]
                longer = longer[marked(opened, keys[length - 1][longer])]
                found, one, counts = np.unique(keys[length][longer], return_index=True, return_counts=True)
                yield row_batch(found.astype(np.int64), np.full(len(found), length + 1), word[longer[one]].astype(np.int64),
                                None, None, None, None, counts, None, None, None, None)
            for length in range(2, LONGEST + 1):
                places = at[length - 1]
                places = places[marked(asked, keys[length - 1][places])]
                if not len(places):
                    continue
                places = places[np.argsort(keys[length - 1][places], kind="stable")]
                key = keys[length - 1][places]
                first = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
                one = places[first]
                words = np.stack([word[one + i] for i in range(length)], axis=1)
                lefts = np.stack([keys[cut - 1][one] for cut in range(1, length)], axis=1)
                rights = np.stack([keys[length - cut - 1][one + cut] for cut in range(1, length)], axis=1)
                ends = []
                for beside in (word[places - 1], word[places + length]):
                    value = beside.astype(np.int64)
                    ends += [np.minimum.reduceat(np.where(beside == 0, NONE, value), first),
                             np.maximum.reduceat(np.where(beside == 0, ALL, value), first)]
                texts = np.searchsorted(starts, one, "right") - 1
                yield row_batch(key[first].astype(np.int64), np.full(len(first), length), word[one].astype(np.int64),
                                languages.take(pa.array(texts)), lists(words), lists(lefts), lists(rights),
                                np.diff(np.append(first, len(key))), *ends)

    rows = runs.mapInArrow(counted, COUNTED)
    return rows.groupBy("phrase", "length", "first", "lang", "words", "lefts", "rights").agg(
        F.sum("count").alias("count"), F.min("before_low").alias("before_low"),
        F.max("before_high").alias("before_high"), F.min("after_low").alias("after_low"),
        F.max("after_high").alias("after_high")).where(F.col("count") >= LEAST_COUNT)


def best_rows(rows: DataFrame, order: list, kept: int) -> DataFrame:
    """The first ``kept`` rows of each language, and their rank.

    Each partition's best are taken first, so no task sorts all phrases of a language.
    """
    near = Window.partitionBy("lang", "_part").orderBy(*order)
    near_best = (rows.withColumn("_part", F.spark_partition_id()).withColumn("rank", F.row_number().over(near))
                 .where(F.col("rank") <= kept).drop("_part"))
    ranked = near_best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
    return ranked.where(F.col("rank") <= kept)


def most_promising(open_phrases: DataFrame, floor: DataFrame) -> DataFrame:
    """The beginnings to expand next: those with the best bounds, up to a share of all words.

    Beginnings whose bound lies below the last result's score can no longer lead to a result.
    """
    reach = (open_phrases.join(floor, "lang", "left").where(F.col("bound") >= F.coalesce("floor", F.lit(0)))
             .withColumn("level", F.floor(F.log2("bound"))))
    above = Window.partitionBy("lang").orderBy(F.desc("level")).rowsBetween(Window.unboundedPreceding, -1)
    levels = (reach.groupBy("lang", "n", "level").agg(F.sum("count").alias("uses"))
              .withColumn("before", F.coalesce(F.sum("uses").over(above), F.lit(0)))
              .where(F.col("before") * SHARE < F.col("n")).select("lang", "level"))
    return reach.join(levels, ["lang", "level"]).select("phrase")


def scored_cuts(phrases: DataFrame, *counted: DataFrame) -> DataFrame:
    """Each phrase at each cut, with the counts of both parts (null: not counted yet) and the score.

    A part occurs at least as often as the phrase, so with unknown parts the score is an upper bound.
    """
    parts = F.posexplode(F.arrays_zip("lefts", "rights")).alias("place", "parts")
    counts = reduce(DataFrame.union, [part.select("phrase", "count") for part in counted])
    cuts = phrases.select("phrase", "lang", "words", "count", "n", parts).select(
        "*", F.col("parts.lefts").alias("left"), F.col("parts.rights").alias("right")).drop("parts")
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select(F.col("phrase").alias(side), F.col("count").alias(name)), side, "left")
    exact = lambda column: f"cast({column} as decimal(15, 0))"
    score = F.expr(f"({exact('n')} * {exact('count')} * 1000) div "
                   f"({exact('coalesce(l, count)')} * {exact('coalesce(r, count)')})")
    return cuts.withColumn("score", score)


def collocations(docs: DataFrame, kept: int = KEPT) -> DataFrame:
    """The phrases of two to five words of each language that score best.

    A phrase is a run of words within a piece of text between punctuation marks or line ends. It scores
    1000 * a * n / (l * r), where a, l and r count the phrase and its two parts and n all words of its language; of
    all cuts the lowest score holds. Phrases with fewer than 100 uses, and those that always stand within the
    same longer phrase, are left out. ASCII capitals equal small letters.

    Returns lang, rank, phrase, a, l, r, n and score, at most ``kept`` rows a language; equal scores are
    ordered by a and then by phrase. A null language counts as "und" and a null text as empty; every row counts,
    repeated ones too. An empty table gives no rows. Phrases are counted by 64-bit hashes.
    """
    texts = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    every_word = written(word_counts(texts))
    totals = every_word.groupBy("lang").agg(F.sum("count").alias("n"))
    words = written(every_word.where(F.col("count") >= LEAST_COUNT).join(totals, "lang"))
    runs = written(frequent_runs(texts, marks(words)))
    open_phrases = words.select("phrase", "lang", "count", "n", F.expr("1000 * n div count").alias("bound"))
    starts = open_phrases.select(F.col("phrase").alias("first"), "lang", "n", "bound")
    spark = docs.sparkSession
    known = spark.createDataFrame([], "phrase long, lang string, words array<long>, lefts array<long>, "
                                      "rights array<long>, count long, alone boolean, n long")
    found = asked = spark.createDataFrame([], "phrase long")
    floor = spark.createDataFrame([], "lang string, floor long")
    while True:
        opened = written(most_promising(open_phrases, floor))
        if opened.isEmpty() and asked.isEmpty():
            break
        rows = written(count_phrases(runs, marks(opened), marks(asked)))
        steady = lambda side: F.col(f"{side}_low") == F.col(f"{side}_high")
        alone = (F.col("length") == LONGEST) | ~(steady("before") | steady("after"))
        known = known.union(written(
            rows.where("words is not null").join(known, "phrase", "left_anti").join(totals, "lang")
            .select("phrase", "lang", "words", "lefts", "rights", "count", alone.alias("alone"), "n")))
        longer = written(rows.where("words is null").drop("lang").join(found, "phrase", "left_anti").join(starts, "first"))
        found = found.union(longer.select("phrase"))
        open_phrases = written(open_phrases.join(opened, "phrase", "left_anti").union(
            longer.where(F.col("length") < LONGEST).select(open_phrases.columns)))
        cuts = written(scored_cuts(known.where("alone"), words, known))
        scores = cuts.groupBy("phrase", "lang").agg(
            F.min("score").alias("score"), F.bool_and(F.expr("l is not null and r is not null")).alias("settled"))
        floor = written(best_rows(scores.where("settled"), [F.desc("score")], kept).where(F.col("rank") == kept)
                        .select("lang", F.col("score").alias("floor")))
        hopeful = (scores.where("not settled").join(floor, "lang", "left")
                   .where(F.col("score") >= F.coalesce("floor", F.lit(0))).select("phrase"))
        missing = F.explode(F.expr("array_compact(array(if(l is null, left, null), if(r is null, right, null)))"))
        parts = cuts.join(hopeful, "phrase", "left_semi").select(missing.alias("phrase"))
        asked = written(parts.union(longer.select("phrase").join(known, "phrase", "left_anti")).distinct())

    lowest = written(
        scored_cuts(known.where("alone"), words, known).groupBy("phrase", "lang", "words", F.col("count").alias("a"), "n")
        .agg(F.min(F.struct("score", "place", "l", "r")).alias("cut")).select("*", "cut.*")
        .join(floor, "lang", "left").where(F.col("score") >= F.coalesce("floor", F.lit(0))))
    parts = written(lowest.select(F.col("phrase").alias("whole"), F.posexplode("words").alias("at", "phrase")))
    spelled = (parts.join(spellings(texts, marks(parts)), "phrase")
               .groupBy("whole").agg(F.array_sort(F.collect_list(F.struct("at", "word"))).alias("spelled"))
               .select("whole", F.array_join("spelled.word", " ").alias("text")))
    named = lowest.join(spelled, F.col("phrase") == F.col("whole")).select(
        "lang", F.col("text").alias("phrase"), "a", "l", "r", "n", "score")
    return best_rows(written(named), [F.desc("score"), F.desc("a"), "phrase"], kept).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
