"""Grades of documents that the model has not seen."""

from pyspark.sql import functions as F

from tallyho.llm import quality
from tables import documents, read, with_odd_rows


def test_held_out_documents(spark):
    docs, labels = read(spark, "documents", "sf0.1"), read(spark, "labels", "sf0.1")
    held_out = F.col("doc_id") % 4 == 0
    graded = quality.grade_documents(docs, labels.where(~held_out))
    rows = graded.join(labels.where(held_out), "doc_id").collect()
    clean = [row.kept for row in rows if row.quality == 1 and row.toxic == 0]
    toxic = [row.kept for row in rows if row.toxic == 1]
    poor = [row.kept for row in rows if row.quality == 0]
    assert sum(clean) / len(clean) > 0.95
    assert sum(toxic) / len(toxic) < 0.15
    assert sum(poor) / len(poor) < 0.05


def test_null_repeated_and_no_rows(spark):
    docs = with_odd_rows(documents(spark, ["good text here"] * 20 + ["bad bad"] * 20 + [None, "", "long " * 50000]))
    labels = spark.createDataFrame([(i, int(i < 20), 0) for i in range(40)] + [(None, 1, 0), (3, None, 1)],
                                   "doc_id long, quality int, toxic int")
    rows = quality.grade_documents(docs, labels).collect()
    assert len(rows) == 45 and all(0 <= row.expected_grade <= 1 for row in rows)
    assert quality.grade_documents(docs.limit(0), labels).count() == 0
    assert {row.kept for row in quality.grade_documents(docs, labels.limit(0)).collect()} == {True}
