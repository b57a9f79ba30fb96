"""Exact token counts of whole texts, from a tokenizer compiled into a transducer."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyho.llm.transducer import FINAL, CountingTransducer

SPACE, LETTER, NUMBER, OTHER = range(4)
WHITE = [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029,
         0x202F, 0x205F, 0x3000]
SPECIAL = ("<|startoftext|>", "<|endoftext|>")
BATCH_CHARS = 4_000_000


@lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    """White space, letter, number or other, for each code point."""
    kinds = np.full(0x110000, OTHER, dtype=np.uint8)
    for code in range(0x110000):
        kind = unicodedata.category(chr(code))[0]
        if kind in "LN":
            kinds[code] = LETTER if kind == "L" else NUMBER
    kinds[WHITE] = SPACE
    return kinds


@lru_cache(maxsize=2)
def compiled(tokenizer_json: str) -> CountingTransducer:
    """One transducer a worker process, which keeps the transitions found so far."""
    return CountingTransducer(tokenizer_json)


def pieces(text: str, limit: int = BATCH_CHARS) -> Iterator[str]:
    """The text in parts of about ``limit`` characters, cut where white space ends a word."""
    start = 0
    while len(text) - start > limit:
        cuts = [c for mark in " \n" if (c := text.find(mark, start + limit)) >= 0]
        if not cuts:
            break
        yield text[start:min(cuts)]
        start = min(cuts)
    yield text[start:] if start else text


def normal_form(text: str) -> str:
    """Composed characters in lower case, each character lowered on its own."""
    text = unicodedata.normalize("NFC", text)
    return text.replace("Σ", "σ").lower()


def word_ends(codes: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """Marks the last character of each word.

    A word is a run of letters, one number character, a run of other characters, or one of
    the contractions 's 't 're 've 'm 'll 'd at the start of such a run.
    """
    starts = np.ones(len(codes) + 1, dtype=bool)
    starts[1:-1] = (kinds[1:] != kinds[:-1]) | (kinds[1:] == NUMBER)
    quotes = np.flatnonzero((codes == ord("'")) & starts[:-1])
    after = np.append(codes, [0, 0, 0])
    for tail in ("s", "t", "re", "ve", "m", "ll", "d"):
        hits = quotes
        for i, letter in enumerate(tail, 1):
            hits = hits[after[hits + i] == ord(letter)]
        starts[hits + 1] = False
        starts[hits + 1 + len(tail)] = True
    return starts[1:]


def token_counts(texts: list[str], transducer: CountingTransducer) -> np.ndarray:
    """Tokens of each text; strings of special tokens inside a text count as one token."""
    counts = np.zeros(len(texts), dtype=np.int64)
    clean = []
    for i, text in enumerate(texts):
        if "<|" in text:
            for mark in SPECIAL:
                counts[i] += text.count(mark)
                text = text.replace(mark, "\n")
        clean.append(normal_form(text))
    joined = "\n".join(clean)
    codes = np.frombuffer(joined.encode("utf-32-le"), dtype=np.uint32)
    kinds = character_classes()[codes]
    if not kinds.any():
        return counts
    data = np.frombuffer(joined.encode(), dtype=np.uint8)
    firsts = np.flatnonzero((data & 0xC0) != 0x80)
    lasts = np.append(firsts[1:], len(data)) - 1
    symbols = data.astype(np.int16)
    symbols[lasts[word_ends(codes, kinds)]] += FINAL
    solid = kinds != SPACE
    if len(data) > len(codes):
        solid = np.repeat(solid, lasts - firsts + 1)
    changes = np.zeros(len(data) + 1, dtype=np.int64)
    changes[1:][solid] = transducer.weights(symbols[solid])
    total = np.cumsum(changes)
    ends = np.cumsum([len(text.encode()) + 1 for text in clean])
    return counts + total[ends - 1] - total[np.append(0, ends[:-1])]


def count_tokens(text: Column, tokenizer_file: str) -> Column:
    """The number of tokens of a text column; null counts as an empty text.

    ``tokenizer_file`` holds a byte-level BPE with word-end tokens that lowers its input. The
    driver reads the file, so executors need no copy. Texts are never cut short: long ones
    run in parts that end at white space, where the count of both parts adds up.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")

    @F.pandas_udf("long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        transducer = compiled(tokenizer_json)
        for batch in batches:
            counts = np.zeros(len(batch), dtype=np.int64)
            rows, parts, size = [], [], 0
            for row, whole in enumerate(batch):
                for part in pieces(whole):
                    rows.append(row)
                    parts.append(part)
                    size += len(part)
                    if size >= BATCH_CHARS:
                        np.add.at(counts, rows, token_counts(parts, transducer))
                        rows, parts, size = [], [], 0
            if parts:
                np.add.at(counts, rows, token_counts(parts, transducer))
            yield pd.Series(counts)

    return counted(F.coalesce(text, F.lit("")))


def document_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 2048) -> DataFrame:
    """Size and token count of every document, and whether it is over ``limit`` tokens.

    Returns doc_id, n_bytes, n_tokens and over_limit, one row per row of ``docs``; other
    columns are ignored, null texts are empty, and repeated rows are counted each.
    """
    text = F.coalesce("text", F.lit(""))
    counted = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"),
                          count_tokens(F.col("text"), tokenizer_file).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
