"""Connected components of a table of links, and comparisons within large groups."""

from __future__ import annotations

import uuid

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyho.session import checkpoint_root


def written(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    Unlike the rows of ``checkpoint()``, a written table has no known partitioning, so a join
    with it shuffles both sides and Spark can split the partitions of a hot key.
    """
    path = f"{checkpoint_root(df.sparkSession)}/written/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_smallest(rows: DataFrame, keys: list[str], value: str, name: str) -> DataFrame:
    """Give each row the smallest ``value`` among the rows with the same keys.

    The minimum is aggregated on each task before the shuffle, and the join back can be split
    at a hot key; a window would bring all rows of a key to one task.
    """
    smallest = written(rows.groupBy(*keys).agg(F.min(value).alias(name)))
    return rows.join(smallest, keys)


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every linked node, named by its smallest node.

    ``links`` has the columns a and b. Rounds of two steps hang each node's larger neighbours
    and then its smaller ones below the smallest of them, until every node hangs directly
    below its component's smallest node. Returns node and component.
    """
    edges = (links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .where("a <> b").distinct())
    edges = written(edges)
    before = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or state[0] == 0:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        before = state
        both = edges.union(edges.select("b", "a"))
        large = (with_smallest(both, ["a"], "b", "least").where("b > a")
                 .select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct())
        large = written(large)
        small = with_smallest(large, ["a"], "b", "least")
        edges = written(small.select(F.explode(F.array(
            F.struct("a", F.col("least").alias("b")),
            F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("edge"))
            .select("edge.*").where("a <> b").distinct())


def joined(left: np.ndarray, right: np.ndarray, size: int) -> np.ndarray:
    """The smallest of the numbers below ``size`` that each is connected with by these pairs."""
    label = np.arange(size)
    while True:
        least = np.minimum(label[left], label[right])
        new = label.copy()
        for ends in (left, right):
            np.minimum.at(new, label[ends], least)
            np.minimum.at(new, ends, least)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def in_block_pairs(rows: DataFrame, size: Column, key: Column, block: int) -> DataFrame:
    """Deal the rows of each group to tasks that together compare every pair of rows.

    A group of ``size`` rows is cut by ``key`` into blocks of about ``block`` rows. Each pair
    of blocks is one task, named by the columns low and high; ``own`` is the row's block.
    """
    return (rows.withColumn("blocks", F.ceil(size / block).cast("int"))
            .withColumn("own", F.pmod(F.xxhash64(key), F.col("blocks")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")})
            .drop("blocks", "other"))
