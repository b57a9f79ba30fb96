"""Packing tokenized documents into fixed windows by non-negative least squares."""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyho.llm.transducer import byte_names

WINDOW = 1024
END_ID = 0
CACHED_WORDS = 1_000_000
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
LOOSE_SPACE = re.compile(r" \s|\s ")


class WordEncoder:
    """Token ids of texts, with the ids of words met before kept in memory."""

    def __init__(self, tokenizer_json: str):
        import tiktoken

        tokenizer, names = json.loads(tokenizer_json), byte_names()
        special = {t["content"]: t["id"] for t in tokenizer["added_tokens"]}
        ranks = {bytes(names[c] for c in token): i
                 for token, i in tokenizer["model"]["vocab"].items() if token not in special}
        encoding = tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=ranks,
                                     special_tokens=special)
        self.encode = lambda text: np.array(encoding.encode(text, allowed_special="all"), "<u4").tobytes()
        self.known: dict[str, bytes] = {}

    def ids(self, text: str) -> np.ndarray:
        """The ids of a whole text, as the tokenizer gives them without added tokens.

        A space between two other characters always starts a new word, so such a text can be
        encoded word by word. Texts with longer white space take the plain way.
        """
        if LOOSE_SPACE.search(text):
            return np.frombuffer(self.encode(text), dtype="<u4")
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        first, *words = text.split(" ")
        known = self.known
        for word in set(words).difference(known):
            known[word] = self.encode(" " + word)
        return np.frombuffer(self.encode(first) + b"".join(map(known.__getitem__, words)), dtype="<u4")


@lru_cache(maxsize=1)
def encoder(tokenizer_json: str) -> WordEncoder:
    return WordEncoder(tokenizer_json)


def cut_documents(docs: DataFrame, tokenizer_file: str, window: int = WINDOW,
                  keep_ids: bool = False) -> DataFrame:
    """Tokenize each document, end it with id 0 and cut it into pieces of ``window`` ids.

    ``part`` and ``nth`` number the pieces of one length within a task.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    key_type = docs.schema["doc_id"].dataType.simpleString()
    schema = (f"doc_id {key_type}, start long, length long, ids_crc32 long, doc_tokens long, "
              "part int, nth long" + ", ids array<int>" * keep_ids)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part = encoder(tokenizer_json), TaskContext.get().partitionId()
        seen = np.zeros(window + 1, dtype=np.int64)
        for batch in batches:
            rows, ids = [], []
            for row, text in enumerate(batch.column(1)):
                found = np.append(words.ids(text.as_py()), np.uint32(END_ID)).astype("<u4")
                for start in range(0, len(found), window):
                    piece = found[start:start + window]
                    rows.append((row, start, len(piece), zlib.crc32(piece.tobytes()), len(found),
                                 part, seen[len(piece)]))
                    seen[len(piece)] += 1
                if keep_ids:
                    ids.append(found)
            columns = np.array(rows, dtype=np.int64).reshape(-1, 7).T
            out = [batch.column(0).take(pa.array(columns[0])), *map(pa.array, columns[1:5]),
                   pa.array(columns[5].astype(np.int32)), pa.array(columns[6])]
            if keep_ids:
                ends = np.append(0, np.cumsum(columns[2])).astype(np.int32)
                flat = np.concatenate([*ids, np.zeros(0, "<u4")]).astype(np.int32)
                out.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)))
            names = [field.split()[0] for field in schema.split(", ")]
            yield pa.RecordBatch.from_arrays(out, names=names)

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(cut, schema)


def combinations(window: int, grid: int) -> np.ndarray:
    """Sets of one to three lengths that fill the window; of three, one is on the grid."""
    pairs = [(a, window - a, 0) for a in range(1, window // 2 + 1)]
    triples = {tuple(sorted((a, b, window - a - b), reverse=True))
               for a in range(grid, window, grid) for b in range(1, window - a)}
    return np.array([(window, 0, 0), *pairs, *sorted(triples)])


def least_squares(sets: np.ndarray, histogram: np.ndarray, steps: int = 400) -> np.ndarray:
    """Repeat counts >= 0 of the sets that best use up the histogram (projected gradient)."""
    counts = histogram.astype(float)
    use = lambda x: np.bincount(sets.ravel(), np.repeat(x, sets.shape[1]), len(counts))
    free = np.append(0.0, np.ones(len(counts) - 1))  # length 0 stands for an empty place
    norm = np.ones(len(sets))
    for _ in range(30):  # the largest eigenvalue bounds the step
        norm = (use(norm) * free)[sets].sum(axis=1)
        scale = np.linalg.norm(norm)
        norm /= scale
    x = ahead = np.zeros(len(sets))
    momentum = 1.0
    for _ in range(steps):
        slope = ((use(ahead) - counts) * free)[sets].sum(axis=1)
        new = np.maximum(0, ahead - slope / (1.01 * scale))
        following = (1 + (1 + 4 * momentum**2) ** 0.5) / 2
        ahead = new + (momentum - 1) / following * (new - x)
        x, momentum = new, following
    return x


def plan_windows(histogram: np.ndarray, window: int = WINDOW, grid: int = 64) -> list[tuple]:
    """How often to use which set of lengths, so that every piece has a place.

    Least squares gives the repeat counts of sets without padding. They are rounded down to
    what the histogram holds, and the rest is packed greedily, the longest piece first.
    """
    left = histogram.astype(np.int64).copy()
    left[0] = 0
    sets = combinations(window, grid)
    plan = []

    def use(lengths: list[int], most: int) -> None:
        kinds, need = np.unique(lengths, return_counts=True)
        times = int(min(most, (left[kinds] // need).min()))
        if times > 0:
            left[kinds] -= need * times
            plan.append((times, lengths))

    counts = least_squares(sets, left)
    for i in np.argsort(-counts, kind="stable"):
        if counts[i] < 1:
            break
        use([int(n) for n in sets[i] if n], int(counts[i]))
    while left.any():
        lengths, room, rest = [], window, left.copy()
        while room and (fits := np.flatnonzero(rest[:room + 1])).size:
            lengths.append(int(fits[-1]))
            rest[lengths[-1]] -= 1
            room -= lengths[-1]
        use(lengths, int(left.sum()))
    return plan


def places(plan: list[tuple], window: int) -> np.ndarray:
    """Runs of pieces of one length: length, first rank, first sequence, offset in it."""
    used, sequence, runs = np.zeros(window + 1, dtype=np.int64), 0, []
    for times, lengths in plan:
        offset = 0
        for length in lengths:
            runs.append((length, used[length], sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    return np.array(sorted(runs), dtype=np.int64).reshape(-1, 4)


def pack_documents(docs: DataFrame, tokenizer_file: str, window: int = WINDOW,
                   keep_ids: bool = False) -> DataFrame:
    """Pack all documents into sequences of at most ``window`` tokens with little padding.

    Documents are cut into full windows and one rest. The driver sees only the histogram of
    piece lengths, ``window`` numbers, and plans the sequences from it. Pieces of one length
    are interchangeable, so each finds its place by its rank among them, summed from counts
    per task; a length that most pieces share spreads over all tasks.

    Returns one row per piece: doc_id, start, length, ids_crc32, doc_tokens, sequence_id and
    offset, and with ``keep_ids`` the token ids. A null text is an empty document of one
    token, and repeated rows are packed each. Other columns are ignored.
    """
    pieces = cut_documents(docs, tokenizer_file, window, keep_ids).checkpoint()
    counts = pieces.groupBy("part", "length").agg(F.count("*").alias("pieces"))
    histogram = np.zeros(window + 1, dtype=np.int64)
    for row in counts.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect():
        histogram[row.length] = row.pieces
    runs = places(plan_windows(histogram, window), window)
    earlier = (Window.partitionBy("length").orderBy("part")
               .rowsBetween(Window.unboundedPreceding, -1))
    before = counts.select("part", "length",
                           F.coalesce(F.sum("pieces").over(earlier), F.lit(0)).alias("before"))
    keys = (runs[:, 0] << 44) + runs[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        run = runs[np.searchsorted(keys, (length.to_numpy() << 44) + rank.to_numpy(), "right") - 1]
        return pd.DataFrame({"sequence_id": run[:, 2] + rank.to_numpy() - run[:, 1],
                             "offset": run[:, 3]})

    return (pieces.join(before, ["part", "length"])
            .withColumn("place", place("length", F.col("before") + F.col("nth")))
            .select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "place.*",
                    *["ids"] * keep_ids))
