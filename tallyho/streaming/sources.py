"""Stream sources: topic archives read as a stream, and tables replayed as one.

A live job reads the click or change topic (:func:`tallyho.sources.topics.read_topic`).
The same jobs also run over a folder of Parquet files, a topic archive, read as a
file stream; :func:`arrival_ranges` cuts a table into the parts in which such an archive
receives it, so that a backfill goes through exactly the code the live job runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.ledger import OffsetLedger
from ..sources.store import VersionedTable
from ..sources.tables import SCHEMAS


def arrival_ranges(records: DataFrame, arrival: str, ranges: int) -> list[DataFrame]:
    """``records`` cut into ranges of about equal size, in the order of ``arrival``.

    Only the bounds between the ranges are fetched. A range keeps the partitions of ``records``, so it is read and
    written by as many tasks as they are, however large it is.
    """
    shares = [i / ranges for i in range(1, ranges)]
    bounds = records.agg(F.percentile_approx(arrival, shares)).first()[0] or []
    passed = sum((F.when(F.col(arrival) > bound, 1).otherwise(0) for bound in bounds), F.lit(0))
    return [records.filter(passed == i) for i in range(ranges)]


def read_stream(spark: SparkSession, folder: str, table: str,
                max_files_per_trigger: int | None = 1) -> DataFrame:
    """A topic archive folder of one table read as a stream, with its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


class FreshRecords:
    """Passes each record on once, over all micro-batches and restarts of a job.

    Each micro-batch commits the positions it passed on. A later batch leaves those out, however
    late a copy arrives, and a replayed batch ignores its own positions, so it gets the same
    records again. Offsets of a topic are kept as a ledger of merged ranges. Positions in a database log have
    gaps everywhere; they are kept one by one, and only the range that a batch holds is read back.
    """

    def __init__(self, spark: SparkSession, root: str, position: list[str],
                 earliest: str | None = None):
        """``earliest`` names the column whose smallest value decides between unequal copies."""
        self.ledger = OffsetLedger(spark, root, position) if earliest is None else None
        self.passed = VersionedTable(spark, root, keep=None)
        self.position, self.earliest = position, earliest

    def of(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """The records of a micro-batch that no earlier one held, each once."""
        fresh = self._one_each(batch)
        if self.ledger is not None:
            return self.ledger.take(fresh, batch_id)
        earlier = [self.passed.path(v) for v in self.passed.versions() if v < batch_id]
        if earlier:
            offset = self.position[1]
            low, high = batch.agg(F.min(offset), F.max(offset)).first()
            known = batch.sparkSession.read.parquet(*earlier)
            fresh = fresh.join(known.filter(F.col(offset).between(low, high)), self.position,
                               "left_anti")
        self.passed.apply(batch_id, lambda _: fresh.select(*self.position))
        return fresh.select(*batch.columns)

    def _one_each(self, batch: DataFrame) -> DataFrame:
        if self.earliest is None:
            return batch.dropDuplicates(self.position)
        rest = F.struct(*[c for c in batch.columns if c not in self.position])
        return (batch.groupBy(*self.position).agg(F.min_by(rest, self.earliest).alias("_row"))
                .select(*self.position, "_row.*"))
