"""Topic readers and writers.

On a cluster the click and change topics are Kafka topics; the records carry the
partition, offset and broker timestamp that the jobs use for de-duplication and
ordering. The Kafka connector is an optional package, so these functions only build
the reader or writer; nothing here runs without it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_topic(spark: SparkSession, servers: str, topic: str, stream: bool = True,
               starting_offsets: str = "latest", with_key: bool = False) -> DataFrame:
    """Records of a Kafka topic as ``topic_partition, record_offset, record_ts, line``.

    Subscribes from the latest offset by default, as a live job would; pass
    ``starting_offsets="earliest"`` for a backfill.
    """
    reader = spark.readStream if stream else spark.read
    raw = (reader.format("kafka")
           .option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic)
           .option("startingOffsets", starting_offsets)
           .load())
    cols = [F.col("partition").cast("int").alias("topic_partition"),
            F.col("offset").alias("record_offset"),
            F.col("timestamp").alias("record_ts")]
    if with_key:
        cols.append(F.col("key").cast("string").alias("record_key"))
    cols.append(F.col("value").cast("string").alias("line"))
    return raw.select(*cols)


def write_topic(records: DataFrame, servers: str, topic: str) -> None:
    """Write ``record_key, value`` rows to a Kafka topic; equal keys share a partition."""
    (records.select(F.col("record_key").alias("key"), F.col("value"))
     .write.format("kafka")
     .option("kafka.bootstrap.servers", servers)
     .option("topic", topic)
     .save())
