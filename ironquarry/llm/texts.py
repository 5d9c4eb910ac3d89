"""Whole texts as columns, and as Arrow arrays inside Python workers."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit

from ironquarry.functions.batches import byte_lengths, split_by_bytes


def text_or_empty(column: Column | str = "text") -> Column:
    """The text, with '' for null."""
    return coalesce(column, lit(""))


def map_texts(
    text: Column | str,
    work: Callable[[pa.Array], pa.Array],
    result_type: str,
    chunk_bytes: int | None = None,
) -> Column:
    """Apply `work` to whole texts, a few megabytes at a time. It gets '' for null."""

    def in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(
                work, split_by_bytes(texts, byte_lengths(texts), chunk_bytes)
            )
            # A worker outlives its task, and should not keep one operator's memory from the next.
            pa.default_memory_pool().release_unused()

    return arrow_udf(in_chunks, result_type)(text_or_empty(text))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where pieces of these sizes begin if they are laid end to end, and where the last ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def to_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and the edges between the texts."""
    data = b"".join(texts.cast(pa.large_binary()).to_pylist())
    return np.frombuffer(data, np.uint8), sizes_to_offsets(byte_lengths(texts))


def from_bytes_and_offsets(data: np.ndarray, edges: np.ndarray) -> pa.Array:
    """The strings between the edges, without copying their bytes."""
    return pa.LargeStringArray.from_buffers(
        len(edges) - 1, pa.py_buffer(edges), pa.py_buffer(data)
    )
