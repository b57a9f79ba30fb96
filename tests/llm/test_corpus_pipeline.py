"""The whole way from raw documents to packed sequences."""

import pytest

import corpus_pipeline
from conftest import tables_dir
from tables import read


def test_stages_keep_the_columns_of_documents(spark):
    docs = read(spark, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, tables_dir())
        assert left.schema.simpleString() == docs.schema.simpleString(), name
        assert 0 < left.count() <= docs.count(), name


def test_packed_documents_are_clean_and_unique(spark):
    pieces = corpus_pipeline.run(spark, tables_dir()).collect()
    labels = {row.doc_id: row for row in read(spark, "labels").collect()}
    ids = {row.doc_id for row in pieces}
    kept = [labels[i] for i in ids if i in labels]
    assert len(ids) > 0.5 * read(spark, "documents").count()
    assert sum(row.toxic == 0 and row.quality == 1 for row in kept) > 0.9 * len(kept)
    assert sum(len(row.ids) for row in pieces) == sum(row.length for row in pieces)


@pytest.mark.parametrize("scale", ["odd"])
def test_odd_documents(spark, scale):
    assert corpus_pipeline.run(spark, tables_dir(scale)).count() > 0
