"""Documents mixed so that each source gets its share of the words.

Each document has a fixed place between 0 and 1, a hash. A source with a target of 2.4 times its size gives all
documents twice and those below a threshold once more. The thresholds come from sums of words per hash range,
so nothing is sorted, and a larger target keeps every document of a smaller one.
"""

from __future__ import annotations

from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyho.llm.components import written

MOST_COPIES = 3
RANGE_BITS = 12
HASH_BITS = 60


def word_count(text: Column) -> Column:
    """The number of words of a text, divided by ASCII white space (null: 0)."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(sizes: Mapping[str | None, int], weights: Mapping[str | None, int],
            most: int = MOST_COPIES) -> dict[str | None, Fraction]:
    """The words to take from each source: shares by weight, but at most ``most`` times its size.

    What a source cannot give is shared among the others by weight, until no share is above its limit.
    """
    found: dict[str | None, Fraction] = {}
    while len(found) < len(sizes):
        rest = sum(sizes.values()) - sum(found.values())
        weight = sum(weights[name] for name in sizes if name not in found)
        shares = {name: Fraction(rest) * weights[name] / weight for name in sizes if name not in found}
        above = {name: Fraction(most * sizes[name]) for name, share in shares.items() if share > most * sizes[name]}
        if not above:
            return found | shares
        found |= above
    return found


def thresholds(rows: DataFrame, goals: DataFrame) -> DataFrame:
    """The hash of each source below which documents are taken once more.

    ``rows`` has source, size and hash; ``goals`` has the source and the words still missing. The sums of 4096 hash
    ranges show in which one the goal lies. Only that range is cut again, until it holds a single hash; that
    document is taken if this comes closer to the goal.
    """
    state = goals.select("source", "missing", F.lit(0).cast("long").alias("low"))
    settled = []
    for bits in range(HASH_BITS - RANGE_BITS, -1, -RANGE_BITS):
        width = 1 << bits
        near = rows.join(state, rows["source"].eqNullSafe(state["source"])).drop(state["source"]).where(
            (F.col("hash") >= F.col("low")) & (F.col("hash") - F.col("low") < width << RANGE_BITS))
        ranges = near.groupBy("source", "missing", F.expr(f"hash div {width}").alias("range")).agg(
            F.sum("size").alias("words"), F.min("hash").alias("least"), F.max("hash").alias("greatest"))
        order = Window.partitionBy("source").orderBy("range")
        upto = ranges.withColumn("upto", F.sum("words").over(order)).where(F.col("upto") >= F.col("missing"))
        edge = written(upto.groupBy("source").agg(F.min_by(F.struct(
            "missing", "range", "words", "least", "greatest", "upto"), "range").alias("edge")).select("source", "edge.*"))
        before = F.col("upto") - F.col("words")
        closer = F.col("upto") - F.col("missing") <= F.col("missing") - before
        settled.append(edge.where("least = greatest").select(
            "source", F.when(closer, F.col("least") + 1).otherwise(F.col("least")).alias("below")))
        state = edge.where("least < greatest").select(
            "source", (F.col("missing") - before).alias("missing"), (F.col("range") * width).alias("low"))
        if state.isEmpty():
            break
    found = settled[0]
    for more in settled[1:]:
        found = found.union(more)
    return found


def mixed(docs: DataFrame, weights: Mapping[str | None, int] | None = None, most: int = MOST_COPIES) -> DataFrame:
    """How often the mix takes each document, with as many words in all as the documents have.

    ``weights`` gives each source's weight. By default, sources in the order of their names, null last, weigh 1, 2,
    3, 1, 2, 3 and so on. There is one weight and one target per source, so these pass through the driver.

    Returns doc_id, source, size (words), source_size, target (of the source), copies and taken (words, copies
    counted). Documents are taken whole, so a source misses its target by half of a document at most. A null text
    has no words. Equal rows have one place and are taken together. A source without words has a target of 0.
    """
    place = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - HASH_BITS)
    rows = written(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), place.alias("hash")))
    sizes = {row["source"]: row["size"] for row in rows.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    if weights is None:
        names = sorted(sizes, key=lambda name: (name is None, name or ""))
        weights = {name: number % 3 + 1 for number, name in enumerate(names)}
    goals = []
    for name, target in targets(sizes, weights, most).items():
        whole = int(target // sizes[name]) if sizes[name] else 0
        goals.append((name, sizes[name], float(target), whole, float(target - whole * sizes[name])))
    plan = rows.sparkSession.createDataFrame(
        goals, "source string, source_size long, target double, whole int, missing double")
    below = thresholds(rows.where("size > 0"), plan.where("missing > 0"))
    plan = written(plan.join(below.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name")), "left"))
    taken = rows.join(plan.withColumnRenamed("source", "of_source"), F.col("source").eqNullSafe(F.col("of_source")))
    copies = F.col("whole") + F.coalesce(F.col("hash") < F.col("below"), F.lit(False)).cast("int")
    return taken.select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"),
                        (copies * F.col("size")).cast("long").alias("taken"))
