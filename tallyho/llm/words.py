"""Hashes of the words of many texts at once.

Words are separated by ASCII white space and compared in lower case. A prefix sum of
``byte * BASE ** position`` gives the hash of every word without a loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute

BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 1 << 64)
SLICE_CHARS = 2_000_000


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finishing steps of splitmix64)."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@lru_cache(maxsize=2)
def powers(base: int, bits: int) -> np.ndarray:
    """base ** 0, 1, ... modulo 2 ** 64, for 2 ** bits places."""
    out = np.full(1 << bits, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def word_hashes(texts: Sequence[str], prefixes: Sequence[int] = ()
                ) -> tuple[np.ndarray, ...]:
    """The hash of each word of the texts in turn, and the number of words of each text.

    For each number in ``prefixes``, the hashes of the words' first so many bytes follow.
    """
    data = [text.lower().encode() for text in texts]
    stream = np.frombuffer(b" ".join([b"", *data, b""]), dtype=np.uint8)
    solid = stream > 32
    edges = np.flatnonzero(solid[1:] != solid[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    bits = max(16, int(len(stream)).bit_length())
    sums = np.cumsum((stream + np.uint64(1)) * powers(BASE, bits)[:len(stream)], dtype=np.uint64)
    shift = powers(INVERSE, bits)[starts]
    upto = lambda last: mix((sums[last - 1] - sums[starts - 1]) * shift)
    bounds = np.cumsum([0, *(len(text) + 1 for text in data)])
    return (upto(ends), np.diff(np.searchsorted(starts, bounds)),
            *(upto(np.minimum(starts + size, ends)) for size in prefixes))


def shingles(hashes: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each run of ``size`` words of a text, and the text each belongs to.

    A text of fewer words gives one shingle of all its words, an empty text none.
    """
    owner = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(hashes)) - np.repeat(np.cumsum(counts) - counts, counts)
    total = hashes.copy()
    for step in range(1, size):
        later = np.zeros_like(hashes)
        later[:-step] = hashes[step:]
        later[place + step >= counts[owner]] = 0
        total = total * np.uint64(BASE) + later
    whole = (place + size <= counts[owner]) | (place == 0)
    return mix(total[whole]), owner[whole]


def slices(batches: Iterator[pa.RecordBatch], text: int = 1,
           chars: int = SLICE_CHARS) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of bounded text (or lists), so memory does not depend on batch settings."""
    for batch in batches:
        column = batch.column(text)
        length = pa.compute.list_value_length if pa.types.is_list(column.type) else pa.compute.binary_length
        lengths = pa.compute.fill_null(length(column), 0)
        groups = np.cumsum(lengths.to_numpy(zero_copy_only=False)) // chars
        cuts = [0, *(np.flatnonzero(np.diff(groups)) + 1).tolist(), len(batch)]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start)
