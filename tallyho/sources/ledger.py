"""Which records of a topic a job has taken, kept as merged ranges of offsets.

Offsets of a topic partition have few gaps, so the ledger holds a few ranges however many records and
batches it stands for. Version ``n`` covers all batches up to ``n``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .store import VersionedTable

BLOCK = 1 << 16  # offsets that one window or join key holds at most


def merged(ranges: DataFrame) -> DataFrame:
    """The same offsets in as few ranges (part, first, last) as possible."""
    before = Window.partitionBy("part").orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy("part").orderBy("first", "last")
    starts = F.coalesce(F.col("first") > F.max("last").over(before) + 1, F.lit(True)).cast("int")
    return (ranges.withColumn("_starts", starts).withColumn("_range", F.sum("_starts").over(upto))
            .groupBy("part", "_range").agg(F.min("first").alias("first"), F.max("last").alias("last"))
            .drop("_range"))


def ranges_of(positions: DataFrame) -> DataFrame:
    """Ranges of the offsets of ``positions`` (part, offset), first within blocks of bounded size."""
    rows = positions.distinct().withColumn("_block", F.floor(F.col("offset") / BLOCK))
    place = F.row_number().over(Window.partitionBy("part", "_block").orderBy("offset"))
    return merged(rows.withColumn("_run", F.col("offset") - place).groupBy("part", "_block", "_run")
                  .agg(F.min("offset").alias("first"), F.max("offset").alias("last")).drop("_block", "_run"))


class OffsetLedger:
    """The ledger of one job below ``root``; ``position`` names the partition and the offset column."""

    def __init__(self, spark: SparkSession, root: str, position: list[str]):
        self.ranges = VersionedTable(spark, root)
        self.position = position

    def _joined(self, records: DataFrame, version: int | None, how: str) -> DataFrame:
        """Records inside (left_semi) or outside (left_anti) the ranges of a version."""
        if version is None:
            return records if how == "left_anti" else records.limit(0)
        part, offset = (records[name] for name in self.position)
        blocks = self.ranges.read(version).select(
            "*", F.explode(F.sequence(F.floor(F.col("first") / BLOCK), F.floor(F.col("last") / BLOCK))).alias("_block"))
        return records.join(blocks, (part == blocks["part"]) & (F.floor(offset / BLOCK) == blocks["_block"])
                            & offset.between(blocks["first"], blocks["last"]), how)

    def take(self, records: DataFrame, version: int) -> DataFrame:
        """The records that no version before this one covers; they are covered from now on.

        A version that exists already names the records of its batch, so a batch that was cut off is
        taken again as it was, whatever has arrived since.
        """
        before = self.ranges.latest(before=version)
        if version not in self.ranges.versions():
            part, offset = self.position
            new = ranges_of(records.select(F.col(part).alias("part"), F.col(offset).cast("long").alias("offset")))
            self.ranges.write(new if before is None else merged(self.ranges.read(before).unionByName(new)), version)
        return self._joined(self._joined(records, before, "left_anti"), version, "left_semi")

    def next_batch(self, records: DataFrame, done: int | None) -> tuple[int, DataFrame] | None:
        """The number and the records of the batch after ``done``, or nothing if no record is new."""
        latest = self.ranges.latest()
        if latest is not None and latest == done and self._joined(records, latest, "left_anti").isEmpty():
            return None
        number = 0 if done is None else done + 1
        return number, self.take(records, number)
