"""Vectors as short codes: one byte-sized index per part into codebooks learnt from all vectors.

All arithmetic is on integers, so the codebooks do not depend on how the rows are dealt out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyho.llm.components import written

SCALE = 4096
LIMIT = 1 << 24  # components are clipped to this size, so that sums of squares fit into 64 bits
PARTS = 8
ENTRIES = 16
ROUNDS = 6
ROWS = 4000


def nearest(codebook: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each row and its squared distance; ties go to the lower index.

    Entries are sorted by the sum of their components. For vectors of n components, the squared gap of two sums
    over n is never above their squared distance. So the search starts at a row's own sum, goes outwards to
    both sides, and leaves a side once that quotient exceeds the best distance.
    """
    size, width = codebook.shape
    order = np.argsort(codebook.sum(axis=1), kind="stable")
    sums, own = codebook.sum(axis=1)[order], rows.sum(axis=1)
    best = np.full(len(rows), np.iinfo(np.int64).max)
    index = np.full(len(rows), size)
    middle = np.searchsorted(sums, own)
    for step in (-1, 1):
        place = middle - 1 if step < 0 else middle.copy()
        live = np.arange(len(rows))
        while True:
            live = live[(place[live] >= 0) & (place[live] < size)]
            gap = (sums[place[live]] - own[live]).astype(float)
            live = live[gap * gap / width <= best[live] * (1 + 1e-12)]  # the margin covers rounding
            if not len(live):
                break
            entry = order[place[live]]
            apart = rows[live] - codebook[entry]
            distance = np.einsum("ij,ij->i", apart, apart)
            better = (distance < best[live]) | (distance == best[live]) & (entry < index[live])
            best[live[better]], index[live[better]] = distance[better], entry[better]
            place[live] += step
    return index, best


def whole_numbers(column: pa.Array) -> np.ndarray:
    """The vectors of a batch as rows of integers."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.clip(np.floor(SCALE * flat), -LIMIT, LIMIT).astype(np.int64).reshape(len(column), -1)


def batches_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), ROWS):
            yield batch.slice(start, ROWS)


def parts_of(rows: np.ndarray) -> np.ndarray:
    """Equal consecutive parts: (part, row, place)."""
    return rows.reshape(len(rows), PARTS, -1).transpose(1, 0, 2)


def entry_sums(vectors: DataFrame, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many vectors use each entry, and the sums of their parts: one small table from each task."""
    _, entries, width = codebooks.shape

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((PARTS, entries), np.int64)
        sums = np.zeros((PARTS, entries, width), np.int64)
        for batch in batches_of(batches):
            for part, rows in enumerate(parts_of(whole_numbers(batch.column(0)))):
                index, _ = nearest(codebooks[part], rows)
                counts[part] += np.bincount(index, minlength=entries)
                np.add.at(sums[part], index, rows)
        values = np.concatenate([counts.reshape(-1), sums.reshape(-1)])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values))), pa.array(values)], names=["place", "value"])

    totals = (vectors.select("embedding").mapInArrow(summed, "place long, value long")
              .groupBy("place").agg(F.sum("value").alias("value"))).toArrow()
    values = np.zeros(PARTS * entries * (1 + width), np.int64)
    values[totals["place"].to_numpy()] = totals["value"].to_numpy()
    counts, sums = np.split(values, [PARTS * entries])
    return counts.reshape(PARTS, entries, 1), sums.reshape(codebooks.shape)


def learnt_codebooks(vectors: DataFrame) -> np.ndarray | None:
    """Codebooks (part, entry, place) after all rounds, begun with the vectors of the smallest ids."""
    first = (vectors.where("vec_id is not null").groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
             .orderBy("vec_id").limit(ENTRIES).toArrow())
    if not len(first):
        return None
    codebooks = parts_of(whole_numbers(first["embedding"].combine_chunks()))
    for _ in range(ROUNDS):
        counts, sums = entry_sums(vectors, codebooks)
        codebooks = np.where(counts > 0, sums // np.maximum(counts, 1), codebooks)
    return codebooks


def vector_codes(vectors: DataFrame) -> DataFrame:
    """The code of each embedding, and what is lost by it.

    Components are turned into whole numbers, floor(4096 * x), and vectors into 8 equal parts. Each part has a
    codebook of 16 entries, refined in 6 rounds by the mean of the parts that are nearest to each entry.

    Returns vec_id, code (two hex digits for each part), error (the squared distance of the vector from its
    code's entries), label_error (the error summed over all rows of the same label, null being one) and
    codebooks_sha256. Rows whose vector is null or empty or has a null or non-finite component are left out, as are
    those of another length than the most common one, or the shortest of these. With a length that 8 does not
    divide, vectors are filled up with zeros. Rows that repeat an id are coded each; a null id starts no
    codebook, unless there are only such ids: then there are no rows. Components beyond 4096 are clipped.
    """
    usable = vectors.select("vec_id", "label", F.col("embedding").cast("array<float>").alias("embedding")).where(
        "size(embedding) > 0 and forall(embedding, x -> x is not null and abs(x) < double('infinity'))")
    lengths = usable.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), "length").first()
    length = lengths["length"] if lengths else PARTS
    filled = F.concat("embedding", F.array_repeat(F.lit(0.0).cast("float"), -length % PARTS))
    rows = usable.where(F.size("embedding") == length).withColumn("embedding", filled)
    codebooks = learnt_codebooks(rows)
    if codebooks is None:
        rows, codebooks = rows.limit(0), np.zeros((PARTS, 1, 1), np.int64)
    digest = hashlib.sha256(",".join(map(str, codebooks.reshape(-1).tolist())).encode()).hexdigest()

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches_of(batches):
            found = [nearest(codebook, part)
                     for codebook, part in zip(codebooks, parts_of(whole_numbers(batch.column(2))))]
            index = np.stack([index for index, _ in found], axis=1).astype(np.uint8)
            error = sum(distance for _, distance in found)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([row.tobytes().hex() for row in index], pa.string()),
                 pa.array(error)], names=["vec_id", "label", "code", "error"])

    kinds = {field.name: field.dataType.simpleString() for field in rows.schema}
    codes = written(rows.mapInArrow(coded, f"vec_id {kinds['vec_id']}, label {kinds['label']}, code string, error long"))
    totals = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(totals, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
