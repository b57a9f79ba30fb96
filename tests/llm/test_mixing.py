import re
from fractions import Fraction

from pyspark.sql import functions as F

from tallyho.llm import mixing

from tables import documents, read, with_odd_rows


def test_targets_share_what_small_sources_cannot_give():
    found = mixing.targets({"a": 10, "b": 100, "c": 890, "d": 0}, {"a": 1, "b": 2, "c": 1, "d": 5})
    assert found == {"a": 30, "b": 300, "c": 670, "d": 0}
    assert mixing.targets({"a": 5, None: 5}, {"a": 1, None: 2}) == {"a": Fraction(10, 3), None: Fraction(20, 3)}


def test_sources_come_near_their_targets(spark):
    for scale in ("sf0.01", "odd"):
        docs = read(spark, "documents", scale)
        words = {row.doc_id: len(re.findall(r"[^\x20\x09-\x0D]+", row.text or "")) for row in docs.collect()}
        found = mixing.mixed(docs).collect()
        assert len(found) == docs.count()
        assert all(row.size == words[row.doc_id] and row.taken == row.copies * row.size <= 3 * row.size for row in found)
        for source in {row.source for row in found}:
            mine = [row for row in found if row.source == source]
            assert {row.source_size for row in mine} == {sum(row.size for row in mine)}
            assert abs(sum(row.taken for row in mine) - mine[0].target) <= max(row.size for row in mine) / 2 + 1
            assert len({row.copies for row in mine if row.size}) <= 2


def test_larger_targets_keep_what_smaller_ones_take(spark):
    docs = read(spark, "documents").select("doc_id", "text", F.expr("if(source < 'src3', 'a', 'b')").alias("source"))
    taken = [{row.doc_id: row.copies for row in mixing.mixed(docs, {"a": weight, "b": 5}).where("source = 'a'").collect()}
             for weight in (1, 2, 9)]
    assert all(less[key] <= more[key] for less, more in zip(taken, taken[1:]) for key in less)
    assert sum(taken[0].values()) < sum(taken[1].values()) < sum(taken[2].values())


def test_odd_documents(spark):
    docs = documents(spark, ["one two", "", None, "three " * 50_000]).withColumn(
        "source", F.expr("if(doc_id = 0, null, 'x')"))
    found = mixing.mixed(with_odd_rows(docs)).collect()
    assert sorted(row.size for row in found) == [0, 0, 0, 0, 2, 50_000]
    assert {row.target for row in found if row.source is None} == {6.0}
    assert mixing.mixed(docs.limit(0)).count() == 0
