"""tallyho: click analytics and change-data replication on Spark DataFrames.

The package is a set of ``DataFrame -> DataFrame`` operators that serve both batch
tables and Structured Streaming micro-batches:

* ``sources``    reading raw topic records, posted bodies, binlog entries and stored tables
* ``functions``  column expressions shared by the operators (JSON, periods, change cells)
* ``operators``  decoding, visit classification, traffic metrics, change replay, counter stores
* ``plans``      whole jobs over a folder of tables, one function per report or job
* ``streaming``  the same jobs run continuously with checkpoints and idempotent sinks
"""

__version__ = "0.1.0"
