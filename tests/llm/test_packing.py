"""Packed sequences hold every token once, without overlap and with little padding."""

import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tallyho.llm import packing
from tables import documents, read, tokenizer, with_odd_rows


def check(docs, rows, window=packing.WINDOW):
    """Compare the pieces with the library's token ids; give the share of padding."""
    library = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    texts = [(row.doc_id, row.text or "") for row in docs.collect()]
    pieces = {}
    for row in rows:
        pieces.setdefault((row.doc_id, row.start), []).append(row)
    expected = 0
    for doc_id, text in texts:
        ids = np.array([*library.encode(text, add_special_tokens=False).ids, 0], dtype="<u4")
        start = 0
        while start < len(ids):
            row = pieces[doc_id, start].pop()
            assert row.ids_crc32 == zlib.crc32(ids[start:start + row.length].tobytes())
            assert row.doc_tokens == len(ids)
            start += row.length
            expected += 1
        assert start == len(ids)
    assert expected == len(rows)
    ends = {}
    for row in sorted(rows, key=lambda row: (row.sequence_id, row.offset)):
        assert row.offset == ends.get(row.sequence_id, 0)
        ends[row.sequence_id] = row.offset + row.length
    assert not ends or max(ends.values()) <= window
    return 1 - sum(ends.values()) / max(1, len(ends) * window)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_documents_are_packed_whole(spark, scale):
    docs = read(spark, "documents", scale).dropDuplicates(["doc_id"])
    assert check(docs, packing.pack_documents(docs, tokenizer("byte_bpe_50k.json")).collect()) < 0.01


def test_odd_texts(spark):
    texts = ["", "a  b", " lead", "tail ", "tab\there", "<|endoftext|> x", "it's  'll", "🙂 é日本", "\n \n x", "a b " * 4000,
             "nbsp here   there", "x" * 30000]
    docs = documents(spark, texts)
    check(docs, packing.pack_documents(docs, tokenizer("byte_bpe_50k.json")).collect())


def test_null_repeated_and_no_rows(spark):
    docs = with_odd_rows(documents(spark, ["a b", "c", None]))
    check(docs, packing.pack_documents(docs, tokenizer("byte_bpe_50k.json")).collect())
    assert packing.pack_documents(docs.limit(0), tokenizer("byte_bpe_50k.json")).count() == 0


def test_plan_uses_every_piece_and_no_more():
    histogram = np.random.default_rng(5).integers(0, 40, packing.WINDOW + 1)
    used = np.zeros_like(histogram)
    sequences = 0
    for times, lengths in packing.plan_windows(histogram):
        assert sum(lengths) <= packing.WINDOW
        np.add.at(used, lengths, times)
        sequences += times
    assert (used[1:] == histogram[1:]).all()
    assert sequences <= 1.02 * (histogram * np.arange(len(histogram))).sum() / packing.WINDOW + 1
