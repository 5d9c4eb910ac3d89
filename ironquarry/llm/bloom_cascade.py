"""Bloom filter cascade for exact set membership over a known universe of keys.

The first filter stores the members. The second stores the first filter's false positives from the
universe, the third stores the members that pass the second, and so on until a filter has no false
positives. Members then pass an odd number of filters and non-members an even number (Larisch et
al., "CRLite", IEEE S&P 2017). This uses a few bytes per member, independent of key length and
almost independent of the size of the universe.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_count_distinct, arrow_udf, bit_or

from ironquarry.llm.sharing import broadcast_object
from ironquarry.sources.storage import materialize

# Cascades are broadcast, so larger ones are rejected. This is enough for 50 million members.
MAX_BYTES = 256 << 20


@dataclass(frozen=True)
class _Shape:
    words: int
    seeds: range

    @staticmethod
    def fitting(members: int, error_rate: float, first_seed: int) -> "_Shape":
        num_hashes = max(1, round(-math.log2(error_rate)))
        num_words = math.ceil(members * num_hashes / math.log(2) / 64)
        return _Shape(num_words, range(first_seed, first_seed + num_hashes))

    def places(self, keys: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash each key with the given seed and return its word index and bit mask."""
        hashes = np.fromiter(
            (xxhash.xxh3_64_intdigest(key, seed) for key in keys), np.uint64
        )
        word_index, bit_index = np.divmod(
            (hashes % (64 * self.words)).astype(np.int64), 64
        )
        return word_index, 1 << bit_index


@dataclass(frozen=True)
class _BloomFilterLevel:
    shape: _Shape
    bits: np.ndarray

    def contains(self, keys: np.ndarray) -> np.ndarray:
        matches = np.ones(len(keys), bool)
        for seed in self.shape.seeds:
            word_index, mask = self.shape.places(keys[matches], seed)
            matches[matches] = self.bits[word_index] & mask != 0
        return matches


def encode_keys(strings: pa.Array) -> np.ndarray:
    """Convert Arrow strings to the NumPy array of bytes that the filters expect."""
    return strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def _fill(keys: DataFrame, shape: _Shape) -> _BloomFilterLevel:
    def compute_bit_masks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = encode_keys(batch["key"])
            for seed in shape.seeds:
                yield pa.record_batch(
                    list(shape.places(members, seed)), ["word", "mask"]
                )

    masks = keys.mapInArrow(compute_bit_masks, "word long, mask long")
    words = masks.groupBy("word").agg(bit_or("mask").alias("bits")).toArrow()
    bits = np.zeros(shape.words, np.int64)
    bits[words["word"].to_numpy()] = words["bits"].to_numpy()
    return _BloomFilterLevel(shape, bits)


def _apply_bloom_filter(keys: DataFrame, level: _BloomFilterLevel) -> DataFrame:
    broadcast_level = broadcast_object(keys.sparkSession, level)

    def might_contain(strings: pa.Array) -> pa.Array:
        return pa.array(broadcast_level.value.contains(encode_keys(strings)))

    return keys.where(arrow_udf(might_contain, "boolean")("key"))


@dataclass(frozen=True)
class BloomCascade:
    """Membership test that is exact only for the members and universe it was built from."""

    levels: tuple[_BloomFilterLevel, ...]

    def contains(self, keys: np.ndarray) -> np.ndarray:
        levels_passed = np.zeros(len(keys), np.int64)
        for depth, level in enumerate(self.levels):
            is_candidate = levels_passed == depth
            levels_passed[is_candidate] += level.contains(keys[is_candidate])
        return levels_passed % 2 == 1


def build_cascade(members: DataFrame, universe: DataFrame) -> BloomCascade:
    """Build a cascade from two DataFrames with a non-null string `key` column.

    Either input may be empty or contain duplicates. The universe is scanned twice, and only the
    keys that pass the first filter are shuffled.
    """
    level_keys = materialize(members.select("key").distinct(), "members")
    num_keys = level_keys.count()
    levels = []
    previous_keys = None
    # Size the first filter to produce about as many false positives as it has members.
    error_rate = num_keys / (
        num_keys + universe.agg(approx_count_distinct("key")).first()[0] + 1
    )
    while num_keys:
        shape = _Shape.fitting(
            num_keys, error_rate, levels[-1].shape.seeds.stop if levels else 0
        )
        if 8 * (shape.words + sum(level.shape.words for level in levels)) > MAX_BYTES:
            raise ValueError(f"the cascade would be larger than {MAX_BYTES:,} bytes")
        levels.append(_fill(level_keys, shape))
        if previous_keys is None:
            candidates = _apply_bloom_filter(
                universe.select("key"), levels[0]
            ).distinct()
            false_positives = candidates.join(level_keys, "key", "left_anti")
        else:
            false_positives = _apply_bloom_filter(previous_keys, levels[-1])
        level_keys, previous_keys = materialize(false_positives, "mistakes"), level_keys
        # A false positive rate of 1/2 would minimize cascade size but need 4x as many Spark jobs.
        num_keys, error_rate = level_keys.count(), 1 / 16
    return BloomCascade(tuple(levels))
