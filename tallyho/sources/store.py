"""Tables on shared storage kept as numbered versions, one per applied batch.

A job that folds batches into a table (counter totals, visitor profiles, replicas)
writes version ``n`` as ``<root>/v=<n>`` from version ``n-1`` and batch ``n``. A
version counts as committed once Spark's Parquet commit has written its ``_SUCCESS``
marker. Applying a batch whose version is already committed is a no-op, and
re-applying a batch after a crash rewrites the same version from the same inputs, so
a replayed micro-batch can neither lose nor double-count anything. Each version is a
written table, which also cuts the lineage between batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


class VersionedTable:
    """Versions of one table under ``root`` (a folder on shared storage)."""

    def __init__(self, spark: SparkSession, root: str, keep: int | None = 3):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keep = keep
        self._written: list[int] = []

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), jvm

    def path(self, version: int) -> str:
        return f"{self.root}/v={version}"

    def versions(self) -> list[int]:
        """Committed versions in increasing order."""
        fs, jvm = self._fs()
        root = jvm.org.apache.hadoop.fs.Path(self.root)
        if not fs.exists(root):
            return []
        found = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith("v="):
                marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
                if fs.exists(marker):
                    found.append(int(name[2:]))
        return sorted(found)

    def latest(self, before: int | None = None) -> int | None:
        older = [v for v in self.versions() if before is None or v < before]
        return older[-1] if older else None

    def read(self, version: int) -> DataFrame:
        return self.spark.read.parquet(self.path(version))

    def read_all(self) -> DataFrame | None:
        """All committed versions as one table (for append-style outputs kept per batch)."""
        versions = self.versions()
        if not versions:
            return None
        return self.spark.read.parquet(*[self.path(v) for v in versions])

    def write(self, df: DataFrame, version: int, folders: str | None = None) -> DataFrame:
        """Write and commit a version; ``folders`` names a column whose values get a folder each."""
        df.write.mode("overwrite").partitionBy(*([folders] if folders else [])).parquet(self.path(version))
        self._prune(version)
        return self.read(version)

    def _prune(self, newest: int) -> None:
        """Drop versions written by this object in this run, beyond the last ``keep``."""
        self._written.append(newest)
        if self.keep is None:
            return
        fs, jvm = self._fs()
        older = sorted(v for v in set(self._written) if v < newest)
        for v in older[:max(len(older) - self.keep, 0)]:
            fs.delete(jvm.org.apache.hadoop.fs.Path(self.path(v)), True)
            self._written.remove(v)

    def apply(self, version: int, fold: Callable[[DataFrame | None], DataFrame]) -> DataFrame:
        """Commit ``version`` as ``fold(previous state)`` unless it is committed already.

        ``fold`` receives the latest committed version before ``version`` (``None`` when
        there is none) and returns the new state.
        """
        if version in self.versions():
            return self.read(version)
        previous = self.latest(before=version)
        state = fold(self.read(previous) if previous is not None else None)
        return self.write(state, version)

    def current(self) -> DataFrame | None:
        last = self.latest()
        return self.read(last) if last is not None else None


def run_writer(spark: SparkSession, folder: str, result: str) -> Callable[..., DataFrame]:
    """A function ``(name, rows, folders=None)`` that writes the tables of one run of a job below ``folder``.

    All get the version after the last finished one of ``result``, which the job has to write last. A run that
    was cut off is therefore done again under the same version, and readers never see a part of it.
    """
    version = (VersionedTable(spark, f"{folder}/{result}").latest() or 0) + 1
    return lambda name, rows, folders=None: VersionedTable(spark, f"{folder}/{name}").write(rows, version, folders)
