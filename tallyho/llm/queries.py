"""The operators applied to a folder of tables, each with its production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.llm import (archives, contamination, main_text, mixing, near_duplicates, packing, personal_data,
                         phrases, quality, sharding, similar_vectors, tokens, vector_codes)
from tallyho.session import job_folder


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 24 contiguous shards of nearly equal bytes."""
    shards = sharding.balanced_shards(table(spark, tables_dir, "documents"), 24)
    return shards.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         "slot", F.lit(None).cast("int").alias("grown_shard"))


def count_document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact token counts of all documents, and which exceed a context of 2048 tokens."""
    return tokens.document_tokens(table(spark, tables_dir, "documents"),
                                  tokenizer_file("word_bpe_49k.json"))


def pack_all_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into training sequences of 1024 tokens."""
    return packing.pack_documents(table(spark, tables_dir, "documents"),
                                  tokenizer_file("byte_bpe_50k.json"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every document, and which one of each class stays."""
    return near_duplicates.near_duplicates(table(spark, tables_dir, "documents"))


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links, components and the vector that stays, over all embeddings."""
    return similar_vectors.similar_vectors(table(spark, tables_dir, "embeddings"))


def grade_all_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected quality grades of all documents, learnt from the labelled ones."""
    return quality.grade_documents(table(spark, tables_dir, "documents"),
                                   table(spark, tables_dir, "labels"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold exact or edited copies of benchmark items."""
    return contamination.contaminated(table(spark, tables_dir, "documents"),
                                      table(spark, tables_dir, "benchmark"))


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of personal data in all documents."""
    found = personal_data.personal_spans(table(spark, tables_dir, "documents"))
    count = lambda kind: F.size(F.filter("exact", lambda span: span.kind == kind)).cast("long")
    joined = lambda spans: F.array_join(F.transform(
        spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)), ",")
    return found.select("doc_id", *(count(kind).alias(f"n_{kind}") for kind in personal_data.KINDS[:4]),
                        F.sha2(joined("exact"), 256).alias("base_sha256"),
                        joined(F.concat("exact", "likely")).alias("spans"))


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written to web archives, and the ordered index read back from them."""
    folder = job_folder(spark, "archives")
    archives.write_archives(table(spark, tables_dir, "pages"), folder)
    return archives.merge_runs(archives.read_runs(spark, folder)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at")


def extract_page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of all pages."""
    return main_text.page_texts(table(spark, tables_dir, "pages"))


def encode_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The short codes of all embeddings, and what they lose."""
    return vector_codes.vector_codes(table(spark, tables_dir, "embeddings"))


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a training mix takes, with sources weighted 1, 2, 3 in turn."""
    return mixing.mixed(table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken")


def find_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return phrases.collocations(table(spark, tables_dir, "documents"))
