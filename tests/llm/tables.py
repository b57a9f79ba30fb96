"""Small tables for the tests, and what every operator must bear."""

import os

from pyspark.sql import functions as F

from conftest import tables_dir


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read(spark, name, scale="sf0.01"):
    return spark.read.parquet(f"{tables_dir(scale)}/{name}.parquet")


def documents(spark, texts):
    """Documents 0, 1, ... with the given texts, and columns whose names an operator may use itself."""
    rows = [(i, text, i, "x", i) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, size long, bucket string, a long")


def with_odd_rows(docs):
    """The same rows with a repeated row, and one with only nulls."""
    nulls = docs.limit(1).select([F.lit(None).cast(f.dataType).alias(f.name) for f in docs.schema])
    return docs.union(docs.where("doc_id = 1")).union(nulls)
