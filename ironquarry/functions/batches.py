"""Size-based batching to bound Python worker memory when individual rows can be large."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2 << 20


def byte_lengths(values: pa.Array) -> np.ndarray:
    """Return the byte length of each string or binary value, or 0 for null."""
    return pc.binary_length(values).fill_null(0).to_numpy()


def split_by_bytes(
    values: pa.Array, sizes: np.ndarray, chunk_bytes: int | None = None
) -> Iterator[pa.Array]:
    """Yield consecutive slices of `values` whose `sizes` sum to roughly the chunk size."""
    chunk_ids = np.cumsum(sizes, dtype=np.int64) // (chunk_bytes or CHUNK_BYTES)
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1))
    for start, end in zip(starts, [*starts[1:], len(values)]):
        yield values[start:end]


def batch_by_bytes(values: Iterable[bytes | None]) -> Iterator[pa.Array]:
    """Batch values into Arrow arrays in order, flushing once a batch reaches `CHUNK_BYTES`."""
    batch, batch_bytes = [], 0
    for value in values:
        batch.append(value)
        batch_bytes += len(value or b"")
        if batch_bytes >= CHUNK_BYTES:
            yield pa.array(batch, pa.binary())
            batch, batch_bytes = [], 0
    if batch:
        yield pa.array(batch, pa.binary())
