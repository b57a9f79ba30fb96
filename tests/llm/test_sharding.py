"""Shards are contiguous, gapless and of nearly equal bytes."""

import zlib
from itertools import groupby

from tallyho.llm import sharding
from tables import documents, read, with_odd_rows


def test_documents_in_equal_shards(spark):
    docs = read(spark, "documents", "odd")
    rows = sharding.balanced_shards(docs, 24).collect()
    expected = sorted((row.doc_id if row.doc_id is not None else -1, len((row.text or "").encode()) + 8,
                       zlib.crc32((row.text or "").encode())) for row in docs.collect())
    place = lambda row: (row.shard, row.slot)
    ordered = [(r.doc_id if r.doc_id is not None else -1, r["size"], r.text_crc32) for r in sorted(rows, key=place)]
    assert ordered == expected
    target, largest = sum(size for _, size, _ in expected) / 24, max(size for _, size, _ in expected)
    for _, group in groupby(sorted(rows, key=place), key=lambda row: row.shard):
        group = list(group)
        assert [row.slot for row in group] == list(range(len(group)))
        assert abs(sum(row["size"] for row in group) - target) <= largest


def test_null_repeated_and_no_rows(spark):
    docs = with_odd_rows(documents(spark, ["a b", "c", None]))
    rows = sharding.balanced_shards(docs, 2).collect()
    assert sorted((row.shard, row.slot) for row in rows) == [(0, 0), (0, 1), (1, 0), (1, 1), (1, 2)]
    assert sharding.balanced_shards(docs.limit(0), 2).count() == 0
