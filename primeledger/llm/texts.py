"""Whole texts inside tasks: batches of bounded size, and texts as arrays of folded characters."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

import primeledger.llm

# workers get this package's functions by value, so it need not be installed on them
cloudpickle.register_pickle_by_value(primeledger.llm)

#: Bytes of text that a worker holds as Python objects at a time, besides one longer text.
SLICE_BYTES = 8_000_000


def sliced(batches: Iterator[pa.RecordBatch], text: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut into runs of rows with at most ``most`` bytes of text each, or one row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch[text]), 0).to_pylist()
        start = held = 0
        for i, n in enumerate(sizes):
            if i > start and held + n > most:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += n
        if start < batch.num_rows:
            yield batch.slice(start)


def folded(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The lower-case code points of all texts in one array, 0 for what is no letter or digit, and each text's end."""
    fold = np.array([ord(c.lower()) if c.isalnum() and len(c.lower()) == 1 else 0
                     for c in map(chr, range(0x10000))], np.uint32)
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    out = fold[np.minimum(codes, 0xFFFF)]
    if codes.size and codes.max() > 0xFFFF:
        out = np.where(codes > 0xFFFF, codes, out)
    return out, np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)))
