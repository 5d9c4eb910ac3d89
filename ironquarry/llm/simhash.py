"""Detect near-duplicate texts by the Hamming distance between their 64-bit SimHash fingerprints.

If two fingerprints differ in at most k bits and are split into k // 2 + 1 segments, some segment
differs in at most one bit. Each segment is indexed once per bit, with that bit as a wildcard, so an
equi-join finds every such pair. These segments are about twice as long as those of an exact-match
index, which gives far fewer false-positive candidates.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    explode,
    expr,
    first,
    getbit,
    greatest,
    least,
    lit,
    posexplode,
    struct,
    transform,
)

from ironquarry.llm.rows import select_one_per_row_key, row_key
from ironquarry.llm.texts import map_texts
from ironquarry.operators.balance import lookup_join, get_shuffle_partitions
from ironquarry.operators.components import connected_components
from ironquarry.sources.storage import materialize

BITS = 64
HASH_SEED = 42
MAX_DISTANCE = 4

# Hot key threshold. If more fingerprints share a segment, they are linked without a self-join.
CROWD = 32

_SHINGLES_AT_ONCE = 1 << 15


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(HASH_SEED)
    )
    bit_counts = np.zeros(BITS, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_AT_ONCE), np.uint64)):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return np.packbits(2 * bit_counts > num_shingles).view(np.int64).item()


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    encoded = texts.cast(pa.large_binary()).to_pylist()
    return pa.array([_fingerprint(text, shingle_words) for text in encoded], pa.int64())


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Return a bigint SimHash with the bits set in more than half of the XXH64 shingle hashes.

    A-Z are lowercased and words are split on ASCII whitespace. Repeated shingles count each time. A
    text shorter than `shingle_words` is one shingle; null texts and texts without words hash to 0.
    """
    return map_texts(text, partial(_compute_fingerprints, shingle_words), "long")


def _masks_literal(masks: list[int]) -> Column:
    return lit(np.array(masks, np.uint64).view(np.int64))


def _segment_bit_ranges(max_distance: int) -> Iterator[range]:
    count = max_distance // 2 + 1
    return (
        range(*bounds)
        for bounds in pairwise(BITS * n // count for n in range(count + 1))
    )


def _explode_segments(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    masks = _masks_literal(
        [sum(1 << bit for bit in bits) for bits in _segment_bit_ranges(max_distance)]
    )
    values = transform(masks, lambda mask: mask.bitwiseAND(col("fingerprint")))
    return fingerprints.select(
        "fingerprint", posexplode(values).alias("segment", "value")
    )


def _explode_wildcard_variants(segments: DataFrame, max_distance: int) -> DataFrame:
    """Explode each segment into one row per bit, with that `wildcard` bit cleared in `value`."""
    bits = array(*(lit(list(bits)) for bits in _segment_bit_ranges(max_distance)))[
        col("segment")
    ]
    wildcards = segments.withColumn("wildcard", explode(bits)).drop("segment")
    return wildcards.withColumn("value", expr("value & ~shiftleft(1L, wildcard)"))


def _find_edges_by_join(variants: DataFrame, max_distance: int) -> DataFrame:
    left, right = (
        variants.withColumnRenamed("fingerprint", side) for side in ("left", "right")
    )
    diff_bits = col("left").bitwiseXOR(col("right"))
    # Identical segments match on every wildcard, so keep only the match on the first bit.
    first_bits = [bits[0] for bits in _segment_bit_ranges(max_distance)]
    is_canonical = (getbit(diff_bits, col("wildcard")) == 1) | col("wildcard").isin(
        first_bits
    )
    is_near_pair = (col("left") < col("right")) & (bit_count(diff_bits) <= max_distance)
    # The planner estimates the variants at their pre-explode size and would broadcast them.
    pairs = left.join(right.hint("shuffle_merge"), ["wildcard", "value"])
    return pairs.where(is_near_pair & is_canonical).select("left", "right")


def _find_edges_by_midpoint(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges with the same connected components as the full near-duplicate graph.

    Each fingerprint probes all values within half of `max_distance`, rounded up, and links to the
    fingerprint closest to each value, so the cost per fingerprint is fixed. Two near duplicates
    probe a common midpoint, and both are within `max_distance` of the fingerprint closest to it.
    """
    radii = range((max_distance + 1) // 2 + 1)
    masks = [
        sum(1 << bit for bit in bits)
        for n in radii
        for bits in combinations(range(BITS), n)
    ]
    fingerprint = col("fingerprint")
    mask = col("flip")
    probe_window = Window.partitionBy(fingerprint.bitwiseXOR(mask)).orderBy(
        bit_count(mask), fingerprint
    )
    return (
        fingerprints.withColumn("flip", explode(_masks_literal(masks)))
        .withColumn("hub", first(fingerprint).over(probe_window))
        .where(bit_count(fingerprint.bitwiseXOR(col("hub"))).between(1, max_distance))
        .select(
            least(fingerprint, "hub").alias("left"),
            greatest(fingerprint, "hub").alias("right"),
        )
        .distinct()
    )


def find_near_duplicate_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return (left, right) edges between distinct `fingerprint` values within `max_distance` bits.

    Every such pair is connected by a direct edge or, around a hot segment, by a path.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {MAX_DISTANCE}")
    # By input size the fingerprints would fit in a few partitions, but each explodes into 64 rows.
    repartitioned = fingerprints.repartition(
        get_shuffle_partitions(fingerprints), "fingerprint"
    )
    segments = _explode_segments(repartitioned, max_distance)
    counts = (
        _explode_segments(fingerprints, max_distance)
        .groupBy("segment", "value")
        .count()
    )
    hot_keys = _explode_wildcard_variants(
        counts.where(col("count") > CROWD).drop("count"), max_distance
    )
    hot_keys = materialize(hot_keys, "crowded")

    variants = _explode_wildcard_variants(segments, max_distance)
    join_keys = ["wildcard", "value"]
    unskewed = variants.join(hot_keys, join_keys, "left_anti")
    skewed = (
        variants.join(hot_keys, join_keys, "left_semi").select("fingerprint").distinct()
    )
    return _find_edges_by_join(unskewed, max_distance).union(
        _find_edges_by_midpoint(skewed, max_distance)
    )


def _assign_groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Return each document's `row` key, `fingerprint` and its group's canonical key (`first`)."""
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    doc_fingerprints = materialize(
        docs.select(row_key().alias("row"), fingerprint), "fingerprints"
    )
    min_key = F.min(struct(col("row.doc_id").isNull().alias("no_id"), "row")).alias(
        "least"
    )
    doc_count = F.count("*").alias("copies")
    fingerprint_stats = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(min_key, doc_count), "distinct"
    )

    edges = find_near_duplicate_edges(
        fingerprint_stats.select("fingerprint"), max_distance
    )
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    members = materialize(
        components.join(fingerprint_stats.hint("shuffle_merge"), "fingerprint"),
        "linked",
    )
    component_keys = members.groupBy("leader").agg(F.min("least").alias("first"))
    assignments = lookup_join(members, component_keys, ["leader"]).select(
        "fingerprint", "first"
    )
    canonical_key = coalesce("first", "least")["row"].alias("first")
    # Most documents have no duplicates, so omit them from the lookup table, which may be broadcast.
    has_duplicates = (col("copies") > 1) | col("first").isNotNull()
    groups = (
        fingerprint_stats.join(assignments, "fingerprint", "left")
        .where(has_duplicates)
        .select("fingerprint", canonical_key)
    )
    grouped = lookup_join(
        doc_fingerprints, materialize(groups, "groups"), ["fingerprint"]
    )
    return grouped.withColumn("first", coalesce("first", "row"))


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return (doc_id, fingerprint, component_id) for every row, including duplicate rows.

    `component_id` is the smallest doc_id reachable via edges of at most `max_distance` bits, and is
    null only if every id in the group is null. Null and empty texts are grouped like any others.
    Long texts are not truncated, other columns are ignored, and empty input gives empty output.
    """
    groups = _assign_groups(docs, shingle_words, max_distance)
    return groups.select(
        "row.doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row, with the smallest doc_id, per `find_near_duplicate_groups` group."""
    groups = _assign_groups(docs, shingle_words, max_distance)
    return select_one_per_row_key(
        docs, groups.select(col("first").alias("row")).distinct()
    )
