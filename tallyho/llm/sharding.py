"""Contiguous shards of nearly equal size, cut from global prefix sums."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROW_BYTES = 8


def balanced_shards(docs: DataFrame, shards: int = 24) -> DataFrame:
    """Deal documents, in the order of their ids, to ``shards`` shards of nearly equal bytes.

    The rows (id, size and checksum only) are range-partitioned by id. Each partition's total
    gives the bytes that lie before it, so a running sum inside the partition is global. A
    document goes to the shard in which its middle byte falls, and no shard is further from
    its target than the size of one document.

    Returns doc_id, size (UTF-8 bytes plus 8), text_crc32, shard and slot, the gapless place
    within the shard. Null texts have no bytes, a null id comes first, and repeated rows each
    have their own slot. Other columns are ignored.
    """
    data = F.coalesce("text", F.lit("")).cast("binary")
    sized = (docs.select("doc_id", (F.octet_length(data) + F.lit(ROW_BYTES).cast("long"))
                         .alias("size"), F.crc32(data).alias("text_crc32"))
             .repartitionByRange("doc_id")
             .withColumn("part", F.spark_partition_id())
             .checkpoint())
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("part").rowsBetween(Window.unboundedPreceding,
                                                    Window.unboundedFollowing)
    # One row per partition.
    totals = (sized.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
              .select("part", F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("bytes_before"),
                      F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("rows_before"),
                      F.sum("bytes").over(everything).alias("all_bytes")))
    inside = (Window.partitionBy("part").orderBy("doc_id", "size", "text_crc32")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = (sized.withColumns({"bytes_to": F.sum("size").over(inside),
                                 "row": F.count("*").over(inside)})
              .join(F.broadcast(totals), "part")
              .withColumn("row", F.col("rows_before") + F.col("row") - 1)
              .withColumn("twice_middle", 2 * (F.col("bytes_before") + F.col("bytes_to")) - F.col("size"))
              .withColumn("shard", F.expr(f"int(twice_middle * {shards} div (2 * all_bytes))")))
    first_rows = placed.groupBy("shard").agg(F.min("row").alias("first_row"))
    return (placed.join(F.broadcast(first_rows), "shard")
            .select("doc_id", "size", "text_crc32", "shard",
                    (F.col("row") - F.col("first_row")).alias("slot")))
