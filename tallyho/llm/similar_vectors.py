"""Near-duplicate embeddings, found among vectors on the same side of random planes."""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyho.llm.components import connected_components, in_block_pairs, joined, with_smallest, written
from tallyho.llm.words import mix

COSINE = 0.95
NEIGHBOURS = 64
MISS = 1e-3
BLOCK = 1024
CELL_ROWS = 4096
STRIP = 256


def planes_and_passes(rows: int, cosine: float = COSINE, neighbours: int = NEIGHBOURS,
                      miss: float = MISS) -> tuple[int, int]:
    """Planes per pass, and passes after which a pair at the threshold was missed with chance ``miss``.

    Evenly spread vectors would have about ``neighbours`` to a cell. All vectors of a cell are compared,
    however many there are, so the chance does not depend on how the vectors are spread.
    """
    planes = math.ceil(math.log2(rows / neighbours)) if rows > CELL_ROWS else 0
    if planes <= 0:
        return 0, 1
    agree = 1 - math.acos(cosine) / math.pi
    return planes, math.ceil(math.log(miss) / math.log1p(-agree**planes))


def short(batches: Iterator[pa.RecordBatch], rows: int = 2000) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of bounded size, so memory does not depend on batch settings."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)


def unit_rows(column: pa.Array) -> np.ndarray:
    """The vectors of a batch in double precision, scaled to length one."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = flat.reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def cells_of(rows: np.ndarray, turn: int, planes: int) -> np.ndarray:
    """The cell of each vector in a pass: one bit for its side of each random plane."""
    normals = np.random.default_rng(turn).standard_normal((rows.shape[1], planes))
    sides = (rows @ normals > 0) @ (1 << np.arange(planes, dtype=np.int64))
    return sides.astype(np.int64) + (turn << planes)


def crowded_cells(vectors: DataFrame, planes: int, passes: int) -> dict[int, int]:
    """The cells with more than CELL_ROWS vectors, and into how many blocks each is cut."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in short(batches):
            rows = unit_rows(batch.column("embedding"))
            for turn in range(passes):
                cells, sizes = np.unique(cells_of(rows, turn, planes), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(sizes)], names=["cell", "size"])

    sizes = (vectors.select("embedding").mapInArrow(counted, "cell long, size long")
             .groupBy("cell").agg(F.sum("size").alias("size")).where(F.col("size") > CELL_ROWS))
    return {cell: -(-2 * size // CELL_ROWS) for cell, size in sizes.collect()}


def in_cells(vectors: DataFrame, planes: int, passes: int) -> DataFrame:
    """Each vector once per pass with its cell, or once per pair of blocks in a crowded cell."""
    crowded = crowded_cells(vectors, planes, passes)
    large = np.array(sorted(crowded), dtype=np.int64)

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in short(batches):
            rows, ids = unit_rows(batch.column("embedding")), batch.column("vec_id").to_numpy()

            def part(cells: np.ndarray, low: np.ndarray, high: np.ndarray, chosen: np.ndarray) -> pa.RecordBatch:
                taken = pa.array(chosen)
                return pa.RecordBatch.from_arrays(
                    [pa.array(cells), pa.array(low.astype(np.int32)), pa.array(high.astype(np.int32)),
                     batch.column("vec_id").take(taken), batch.column("embedding").take(taken)],
                    names=["cell", "low", "high", "vec_id", "embedding"])

            for turn in range(passes):
                cells = cells_of(rows, turn, planes)
                full = np.isin(cells, large)
                small = np.flatnonzero(~full)
                yield part(cells[small], np.zeros(len(small)), np.zeros(len(small)), small)
                for cell in np.unique(cells[full]):
                    blocks, chosen = crowded[int(cell)], np.flatnonzero(cells == cell)
                    own = (mix(ids[chosen].astype(np.uint64)) % np.uint64(blocks)).astype(np.int64)
                    for other in range(blocks):
                        apart = own != other
                        mine = own[apart]
                        yield part(np.full(len(mine), cell), np.minimum(mine, other), np.maximum(mine, other),
                                   chosen[apart])

    return vectors.select("vec_id", "embedding").mapInArrow(
        dealt, "cell long, low int, high int, vec_id long, embedding array<float>")


def cell_links(dealt: DataFrame, cosine: float) -> DataFrame:
    """Links that connect whatever pairs within a cell reach the threshold.

    The rows of a cell stand together. One link a row is enough: to the first row of the cell that
    it is connected with.
    """

    def linked(table: pa.Table, group: np.ndarray) -> pa.RecordBatch:
        rows = unit_rows(table.column("embedding").combine_chunks())
        ids, ends = table.column("vec_id").to_numpy(), np.searchsorted(group, group, "right")
        label = np.arange(len(ids))
        for low in range(0, len(ids), STRIP):
            high = ends[min(low + STRIP, len(ids)) - 1]
            i, j = np.nonzero(rows[low:low + STRIP] @ rows[low:high].T >= cosine)
            good = (j > i) & (group[low + i] == group[low + j])
            if good.any():
                label = joined(np.concatenate([low + i[good], np.arange(len(ids))]),
                               np.concatenate([low + j[good], label]), len(ids))
        own = np.flatnonzero(label != np.arange(len(ids)))
        return pa.RecordBatch.from_arrays([pa.array(ids[label[own]]), pa.array(ids[own])], names=["a", "b"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = []
        for batch in itertools.chain(short(batches), [None]):
            if batch is not None:
                waiting.append(batch)
            if not waiting or batch is not None and sum(map(len, waiting)) < CELL_ROWS:
                continue
            table = pa.Table.from_batches(waiting)
            names = np.stack([table.column(name).to_numpy() for name in ("cell", "low", "high")])
            group = np.cumsum(np.append(0, (names[:, 1:] != names[:, :-1]).any(axis=0)))[:len(table)]
            # The last cell may go on in the next batch.
            whole = len(table) if batch is None else int(np.searchsorted(group, group[-1]))
            start = 0
            while start < whole:
                end = int(np.searchsorted(group, group[min(start + CELL_ROWS, whole) - 1], "right"))
                yield linked(table.slice(start, end - start), group[start:end])
                start = end
            waiting = table.slice(whole).to_batches()

    keys = ["cell", "low", "high"]
    return dealt.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(compare, "a long, b long")


def link_counts(members: DataFrame, cosine: float) -> DataFrame:
    """For each vector of a component, the copies of other vectors within the threshold."""

    def count(table: pa.Table) -> pa.Table:
        rows = unit_rows(table.column("embedding").combine_chunks())
        own, copies = table.column("own").to_numpy(), table.column("copies").to_numpy()
        low, high = table.column("low")[0].as_py(), table.column("high")[0].as_py()
        first, second = np.flatnonzero(own == low), np.flatnonzero(own == high)
        near = rows[first] @ rows[second].T >= cosine
        found = np.zeros(len(rows), dtype=np.int64)
        if low == high:
            np.fill_diagonal(near, False)
            found[first] = near @ copies[second]
        else:
            found[first], found[second] = near @ copies[second], copies[first] @ near
        return pa.table({"vec_id": table.column("vec_id"), "links": found})

    tasks = in_block_pairs(members, F.col("size"), F.col("vec_id"), BLOCK)
    return (tasks.groupBy("component", "low", "high").applyInArrow(count, "vec_id long, links long")
            .groupBy("vec_id").agg(F.sum("links").alias("links")))


def similar_vectors(vectors: DataFrame, cosine: float = COSINE,
                    neighbours: int = NEIGHBOURS) -> DataFrame:
    """Links and components of all embeddings with a cosine of at least ``cosine``.

    Equal vectors are one from the start. Each pass deals all vectors to cells by their sides of
    new random planes and compares those of a cell, with about ``neighbours`` in a cell if they are
    evenly spread and block by block where they crowd; the union over the passes connects the
    components. A pass sees few of the links within a large component, so links are then counted
    exactly inside each component, block by block.

    Returns vec_id, n_links (other vectors linked directly), component_id (the smallest linked
    id) and kept (vec_id = component_id), one row per row of ``vectors``. Null and zero vectors,
    and those with null or non-finite parts, link with nothing; vectors of another length than
    most are compared only with their like. Rows that repeat an id count once. A null id has no
    links and is kept.
    """
    spark = vectors.sparkSession
    ids = vectors.select(F.col("vec_id").cast("long").alias("vec_id"),
                         F.col("embedding").cast("array<float>").alias("embedding"))
    usable = ids.where("vec_id is not null and size(embedding) > 0 and "
                       "forall(embedding, x -> x is not null and abs(x) < double('infinity')) and "
                       "exists(embedding, x -> x <> 0)").dropDuplicates(["vec_id"])
    # Adding 0 makes -0.0 equal to 0.0.
    digest = F.unhex(F.md5(F.concat_ws(",", F.transform("embedding", lambda x: x + F.lit(0.0)))))
    keyed = written(usable.withColumn("digest", digest).withColumn("width", F.size("embedding")))
    copies = written(with_smallest(keyed.select("vec_id", "digest"), ["digest"], "vec_id", "copy_of"))
    sizes = copies.groupBy("copy_of").agg(F.count("*").alias("copies"))
    firsts = written(keyed.join(sizes, keyed["vec_id"] == sizes["copy_of"])
                     .select("vec_id", "embedding", "copies", "width"))
    links = spark.createDataFrame([], "a long, b long")
    for width, rows in firsts.groupBy("width").count().collect():
        dealt = in_cells(firsts.where(F.col("width") == width), *planes_and_passes(rows, cosine, neighbours))
        links = links.union(cell_links(dealt, cosine))
    components = written(connected_components(links))
    totals = components.groupBy("component").agg(F.count("*").alias("size"))
    members = firsts.join(components.join(totals, "component"), F.col("vec_id") == F.col("node"))
    counts = written(link_counts(members, cosine))
    placed = (firsts.select("vec_id", "copies")
              .join(counts, "vec_id", "left")
              .join(components, F.col("vec_id") == F.col("node"), "left")
              .select(F.col("vec_id").alias("copy_of"),
                      (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component", "vec_id").alias("component_id")))
    found = copies.join(written(placed), "copy_of").select("vec_id", "n_links", "component_id")
    return (ids.select("vec_id").join(found, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))
