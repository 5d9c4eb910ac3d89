"""Build a trie of conversation prefixes and measure the savings from computing each prefix once.

Turns are hashed with SHA-256 in their input partition, so no text is shuffled. Conversations are
sorted by these digests and split into shards of bounded size, which also handles skew from common
prefixes or many duplicates. Each shard encodes its own trie as balanced parentheses and computes
its subtree statistics locally. Only the spines (boundary paths) shared by adjacent shards are
merged in a shuffle. Very long conversations are split into segments and recombined in that merge.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    inline,
    length,
    lit,
    sha2,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from ironquarry.llm.trie_segments import build_conversation_segments
from ironquarry.llm.trie_shard import ENCODED_SHARD_SCHEMA, describe, encode
from ironquarry.operators.balance import get_shuffle_partitions
from ironquarry.operators.frames import total
from ironquarry.sources.storage import materialize

# A worker needs about 300 bytes of memory per turn in the shard it is processing.
SHARD_TURNS = 250_000

# Segments are used as sort keys, which Spark samples and collects for range partitioning.
SEGMENT_TURNS = 512

# A node is keyed by the minimum conv_id of its conversations and its depth.
NODE_KEY_COLUMNS = ("conv_id", "depth")
_COUNT_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_COLUMNS = (*NODE_KEY_COLUMNS, "parent_conv_id", *_COUNT_COLUMNS)
_SHARD_NODE_SCHEMA = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
    "saved_tokens long, ends array<long>, is_shared boolean, resumes boolean, shard long"
)


def _encode_shards(segments: DataFrame, shard_turns: int) -> DataFrame:
    def split_into_shards(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, pa.RecordBatch]]:
        turn_offset = 0
        for batch in batches:
            turn_counts = batch["sizes"].value_lengths().to_numpy().astype(np.int64)
            shard_indices = (
                turn_offset + np.cumsum(turn_counts) - turn_counts
            ) // shard_turns
            turn_offset += turn_counts.sum()
            for shard_idx, start, n_rows in zip(
                *np.unique(shard_indices, True, return_counts=True)
            ):
                yield int(shard_idx), batch.slice(start, n_rows)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base_shard_id = TaskContext.get().partitionId() << 32
        for shard_idx, slices in groupby(
            split_into_shards(batches), lambda item: item[0]
        ):
            yield encode(
                base_shard_id + shard_idx,
                pa.concat_batches([batch for _, batch in slices]),
            )

    partitioned = segments.repartitionByRange(
        get_shuffle_partitions(segments), "path", "conv_id"
    )
    sorted_segments = partitioned.sortWithinPartitions("path", "conv_id")
    return sorted_segments.mapInArrow(
        encode_partition, from_arrow_schema(ENCODED_SHARD_SCHEMA)
    )


def _find_shared_spine_nodes(shards: DataFrame) -> DataFrame:
    """Return a `shared` array per shard of the spine nodes that also occur in other shards.

    Each entry has the node's global minimum conv_id and whether earlier or later shards contain it.
    """
    spines = shards.select("shard", inline("spine"))
    shard = col("shard")
    shard_ranges = spines.groupBy("prefix").agg(
        F.min("conv_id").alias("conv_id"),
        F.min(shard).alias("first"),
        F.max(shard).alias("last"),
    )
    first_shard = col("first")
    last_shard = col("last")
    overlap_flags = (first_shard < shard).alias("in_earlier"), (
        shard < last_shard
    ).alias("in_later")
    shared_nodes = spines.drop("conv_id").join(
        shard_ranges.where(first_shard < last_shard), "prefix"
    )
    node_list = collect_list(struct("node", "conv_id", *overlap_flags))
    return shared_nodes.groupBy("shard").agg(node_list.alias("shared"))


def _extract_shard_nodes(shards: DataFrame) -> DataFrame:
    def describe_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(describe, batch.to_struct_array())

    return shards.drop("spine", "cuts").mapInArrow(describe_shards, _SHARD_NODE_SCHEMA)


def _aggregate_cut_subtrees(cuts: DataFrame, shards: DataFrame) -> DataFrame:
    """Return a `below` array per shard with (node, extra leaves, extra savings) per segment cut.

    Totals for the segments that continue from a node are attributed to their minimum conv_id and
    summed cumulatively along that conversation, so each ancestor counts them exactly once.
    """
    resumed_nodes = _extract_shard_nodes(shards.where(array_max("starts") > 0)).where(
        "resumes"
    )
    increments = resumed_nodes.groupBy(*NODE_KEY_COLUMNS).agg(
        (F.sum("n_leaves") - 1).alias("leaves"), F.sum("saved_tokens").alias("saved")
    )
    depth_window = Window.partitionBy("conv_id").orderBy(desc("depth"))
    running_sums = (
        coalesce(F.sum(name).over(depth_window), lit(0)) for name in ("leaves", "saved")
    )
    cut_totals = cuts.join(increments, list(NODE_KEY_COLUMNS), "left").withColumn(
        "cut", array("node", *running_sums)
    )
    return cut_totals.groupBy("shard").agg(collect_list("cut").alias("below"))


def _digest_in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash each node's ID lists incrementally in order, since SHA-256 cannot be parallelized."""
    rows = (row for batch in batches for row in batch.to_struct_array())
    for node_key, node_rows in groupby(
        rows, lambda row: [row[name].as_py() for name in NODE_KEY_COLUMNS]
    ):
        digest = hashlib.sha256()
        for row_idx, row in enumerate(node_rows):
            digest.update(b"," if row_idx else b"")
            digest.update(row["listed"].as_buffer())
        yield pa.record_batch(
            [[value] for value in (*node_key, digest.hexdigest())],
            [*NODE_KEY_COLUMNS, "digest"],
        )


@dataclass(frozen=True)
class PrefixTrie:
    """A materialized trie: the encoded `shards`, and `pieces` with one row per node per shard."""

    shards: DataFrame
    pieces: DataFrame

    def _whole_pieces(self) -> DataFrame:
        return self.pieces.where(~col("is_shared"))

    def _merged_spines(self) -> DataFrame:
        # Resumed rows contribute only n_children; their other counts are included at the cut.
        not_resumed = ~col("resumes")
        sums = (
            total(name, None if name == "n_children" else not_resumed).alias(name)
            for name in _COUNT_COLUMNS
        )
        parent = F.max("parent_conv_id").alias("parent_conv_id")
        return (
            self.pieces.where("is_shared").groupBy(*NODE_KEY_COLUMNS).agg(parent, *sums)
        )

    def nodes(self) -> DataFrame:
        """Return one row per distinct conversation prefix, including the root at depth 0.

        `n_convs` counts the conversations that start with the prefix, and `conv_id` is their
        minimum ID. `parent_conv_id` is the parent's `conv_id`, or null for the root. `n_leaves` and
        `saved_tokens` cover the node and its descendants. Each node saves the size of its last turn
        times `n_convs - 1`.
        """
        return self._whole_pieces().select(*_COLUMNS).unionByName(self._merged_spines())

    def endings(self) -> DataFrame:
        """Return each conversation as `member` with the (conv_id, depth) of its terminal node."""
        return self.pieces.select(explode("ends").alias("member"), *NODE_KEY_COLUMNS)

    def nodes_with_end_digests(self) -> DataFrame:
        """Return `nodes` with `ends_sha256`, the digest of their sorted, comma-joined `endings`."""
        joined_ids = array_join(col("ends").cast("array<string>"), ",").alias("listed")
        local_nodes = self._whole_pieces().select(
            *_COLUMNS, sha2(joined_ids, 256).alias("ends_sha256")
        )
        digests = (
            self.pieces.where(col("is_shared") & (F.size("ends") > 0))
            .select(*NODE_KEY_COLUMNS, "shard", joined_ids)
            .repartition(*NODE_KEY_COLUMNS)
            .sortWithinPartitions(*NODE_KEY_COLUMNS, "shard")
            .mapInArrow(_digest_in_order, "conv_id long, depth long, digest string")
        )
        digest = coalesce("digest", sha2(lit(""), 256)).alias("ends_sha256")
        shared_nodes = self._merged_spines().join(
            digests, list(NODE_KEY_COLUMNS), "left"
        )
        return local_nodes.unionByName(shared_nodes.select(*_COLUMNS, digest))


def build_prefix_trie(
    turns: DataFrame,
    conv_ids: DataFrame | None = None,
    size: Column | None = None,
    shard_turns: int = SHARD_TURNS,
    segment_turns: int = SEGMENT_TURNS,
) -> PrefixTrie:
    """Build a prefix trie from `turns`, which has columns (conv_id, turn, role, text).

    `size` defaults to a turn's text length in code points; pass a token count to measure savings in
    tokens. `conv_ids` may list additional conversations, which have no turns and end at the root.

    Turns are ordered by `turn`, nulls first, with ties broken by role and then digest. Duplicate
    rows count as separate turns. A null role or text is treated as empty, and long text is not
    truncated. Rows with a null conv_id are dropped and other columns are ignored. With no
    conversations, the trie has no nodes, not even a root. Shard and segment sizes limit per-task
    memory and do not affect the result.
    """
    size = length("text") if size is None else size
    segments = build_conversation_segments(turns, conv_ids, size, segment_turns)
    shards = materialize(_encode_shards(segments, shard_turns), "trie-shards")
    joined_shards = shards.join(_find_shared_spine_nodes(shards), "shard", "left")
    enriched_shards = joined_shards.withColumn(
        "below", lit(None).cast("array<array<long>>")
    )
    cuts = shards.select("shard", inline("cuts"))
    if not cuts.isEmpty():
        enriched_shards = joined_shards.join(
            _aggregate_cut_subtrees(cuts, enriched_shards), "shard", "left"
        )
    return PrefixTrie(
        shards, materialize(_extract_shard_nodes(enriched_shards), "trie-nodes")
    )
