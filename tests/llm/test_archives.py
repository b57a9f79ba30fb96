"""Pages come back from the archives as they went in, in one order over all files."""

import hashlib
import random
from base64 import b32encode

from tallyho.llm import archives
from tables import read


def digest(html):
    return b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def round_trip(spark, pages, folder, **settings):
    archives.write_archives(pages, str(folder), **settings)
    return archives.merge_runs(archives.read_runs(spark, str(folder))).collect()


def test_every_page_comes_back(spark, tmp_path):
    pages = read(spark, "pages").collect()
    rows = round_trip(spark, read(spark, "pages"), tmp_path / "warc")
    first = {}
    for page in sorted(pages, key=lambda page: page.page_id):
        first.setdefault(digest(page.html), page.page_id)
    expected = {page.page_id: (len((page.html or "").encode()), digest(page.html), first[digest(page.html)])
                for page in pages}
    assert len(rows) == len(pages)
    for row in rows:
        size, name, response = expected[row.page_id]
        assert (row.payload_bytes, row.payload_digest) == (size, name)
        assert (row.record_type, row.refers_to) == (
            ("response", None) if response == row.page_id else ("revisit", response))
    assert [row.url_key for row in rows] == sorted(row.url_key for row in rows)


def test_odd_pages(spark, tmp_path):
    pages = [(1, "http://b.org/x y", "\r\n\r\nWARC/1.1\r\n\r\n"), (2, None, None), (3, "http://a.org/é", "é" * 70000),
             (4, "http://a.b.org:80/?q=1", ""), (None, "http://a.org", "alone"), (5, "http://[bad", "\n\r\n"),
             (6, "", "é" * 70000), (6, "", "é" * 70000)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").selectExpr("*", "1 AS digest")
    rows = round_trip(spark, table, tmp_path / "warc")
    assert sorted((row.page_id or 0, row.payload_digest) for row in rows) == sorted(
        (page_id or 0, digest(html)) for page_id, _, html in pages)
    assert {row.page_id: row.refers_to for row in rows} == {1: None, 2: None, 3: None, 4: 2, None: None, 5: None, 6: 3}
    large = round_trip(spark, table, tmp_path / "large", least_bytes=1)
    assert {row.page_id for row in large if row.record_type == "revisit"} == {6}
    assert round_trip(spark, table.limit(0), tmp_path / "none") == []


def test_loser_tree_merges_runs():
    rng = random.Random(5)
    for count in range(12):
        runs = [sorted((rng.randint(0, 9),) for _ in range(rng.randint(0, 8))) for _ in range(count)]
        merged = [runs[run][place] for run, place in archives.merged_order(runs)]
        assert merged == sorted(item for run in runs for item in run)
