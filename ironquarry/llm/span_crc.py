"""Vectorized CRC-32 over many spans of a single buffer.

A CRC is linear: a byte's contribution depends only on its value and its distance from the end. A
span's checksum is therefore the XOR of one table entry per byte and a constant for its length, so
overlapping spans need not be copied. The lookup table covers `BLOCK_SIZE` distances. Longer spans
are split into blocks, and each block's partial CRC is shifted past the blocks that follow it.
"""

import numpy as np

from ironquarry.llm.texts import sizes_to_offsets

BLOCK_SIZE = 64

# The reflected CRC-32 polynomial, and the value used for the initial register and the final XOR.
_POLYNOMIAL = np.uint32(0xEDB88320)
_ALL_ONES = np.uint32(0xFFFFFFFF)

# Sized so that a batch's intermediate arrays fit in the CPU cache.
_BLOCKS_PER_BATCH = 4096


def _build_lookup_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build the CRC contribution tables, indexed by (distance from the end, byte) and by length."""
    byte_table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        byte_table = (byte_table >> 1) ^ ((byte_table & 1) * _POLYNOMIAL)
    rows = [np.append(byte_table, _ALL_ONES)]
    for _ in range(BLOCK_SIZE):
        rows.append((rows[-1] >> 8) ^ byte_table[rows[-1] & 255])
    table = np.stack(rows)
    return table[:BLOCK_SIZE, :256].copy(), table[:, 256].copy()


_BY_DISTANCE, _BY_LENGTH = _build_lookup_tables()


def _block_sums(data: np.ndarray, ends: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """XOR the CRC contributions of the 1 to `BLOCK_SIZE` bytes before each end offset."""
    crcs = np.empty(len(ends), np.uint32)
    for start in range(0, len(ends), _BLOCKS_PER_BATCH):
        batch = slice(start, start + _BLOCKS_PER_BATCH)
        offsets = sizes_to_offsets(lengths[batch])
        distances = np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths[batch])
        values = data.take(np.repeat(ends[batch] - 1, lengths[batch]) - distances)
        crcs[batch] = np.bitwise_xor.reduceat(
            _BY_DISTANCE.take(distances * 256 + values), offsets[:-1]
        )
    return crcs


def _apply_linear_map(registers: np.ndarray, tables: np.ndarray) -> np.ndarray:
    """Apply a linear map given as one lookup table for each of a register's four bytes."""
    return np.bitwise_xor.reduce(
        [tables[i][(registers >> 8 * i) & 255] for i in range(4)]
    )


def _fold_blocks(
    data: np.ndarray, head_crcs: np.ndarray, ends: np.ndarray, block_counts: np.ndarray
) -> np.ndarray:
    """Extend the CRC register of each span's head over the span's remaining full blocks."""
    offsets = sizes_to_offsets(block_counts + 1)
    blocks_after = np.repeat(offsets[1:] - 1, block_counts + 1) - np.arange(offsets[-1])
    is_full_block = blocks_after < np.repeat(block_counts, block_counts + 1)
    block_ends = (
        np.repeat(ends, block_counts) - BLOCK_SIZE * blocks_after[is_full_block]
    )
    crcs = np.repeat(head_crcs, block_counts + 1)
    crcs[is_full_block] = _block_sums(
        data, block_ends, np.full(len(block_ends), BLOCK_SIZE)
    )

    # A register contributes like the next block's first four bytes. The shift doubles on each pass.
    shift_tables = _BY_DISTANCE[:-5:-1]
    while blocks_after.any():
        is_odd = blocks_after % 2 == 1
        crcs[is_odd] = _apply_linear_map(crcs[is_odd], shift_tables)
        blocks_after = blocks_after // 2
        shift_tables = _apply_linear_map(shift_tables, shift_tables)
    return np.bitwise_xor.reduceat(crcs, offsets[:-1])


def crc32_of_spans(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the unsigned CRC-32 of `data[start:end]` for each span. Spans must be non-empty."""
    block_counts = (ends - starts - 1) // BLOCK_SIZE
    head_ends = ends - BLOCK_SIZE * block_counts
    head_lengths = head_ends - starts
    registers = _block_sums(data, head_ends, head_lengths) ^ _BY_LENGTH[head_lengths]
    long_spans = np.flatnonzero(block_counts)
    if len(long_spans):
        registers[long_spans] = _fold_blocks(
            data, registers[long_spans], ends[long_spans], block_counts[long_spans]
        )
    return registers ^ _ALL_ONES
