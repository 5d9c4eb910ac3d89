"""Encode a sorted range of conversation segments as a balanced-parentheses trie shard.

Each shard has a dummy root whose children are the nodes where segments start: either the global
trie root or a node deep in a long conversation. A shard stores the parentheses, each node's size,
the number of segments ending at each node, and the segment IDs and start offsets in order.

Two kinds of node are incomplete within a shard. Nodes on its `spine` (the paths of its first and
last segments) may have members in adjacent shards. At its `cuts`, conversations continue in
another segment.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from ironquarry.llm.parentheses import BalancedParentheses
from ironquarry.llm.texts import sizes_to_offsets, to_bytes_and_offsets

DIGEST_BYTES = 32

_INT64_LIST = pa.list_(pa.int64())
ENCODED_SHARD_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "parentheses": pa.binary(),
        "sizes": _INT64_LIST,
        "ending": _INT64_LIST,
        "ids": _INT64_LIST,
        "starts": _INT64_LIST,
        "cuts": pa.list_(
            pa.struct(dict.fromkeys(["node", "conv_id", "depth"], pa.int64()))
        ),
        "spine": pa.list_(
            pa.struct(
                {"node": pa.int64(), "prefix": pa.binary(), "conv_id": pa.int64()}
            )
        ),
    }
)


class _SubtreeRanges:
    """Index ranges of the parentheses, nodes and IDs covered by each node's subtree."""

    def __init__(self, parentheses: bytes, ending: np.ndarray, ids: np.ndarray):
        self.tree = BalancedParentheses(parentheses)
        self.opens = self.tree.openings()
        self.closes = self.tree.find_close(self.opens)
        self.next_node = self.tree.opens.rank(self.closes)
        self.on_last_path = self.next_node == len(self.opens)
        id_offsets = sizes_to_offsets(ending)
        self.first_member = id_offsets[:-1]
        id_ranges = np.column_stack(
            [self.first_member, id_offsets[self.next_node]]
        ).ravel()
        self.least_id = np.minimum.reduceat(np.append(ids, 0), id_ranges)[::2]

    def total(self, values: np.ndarray) -> np.ndarray:
        prefix_sums = sizes_to_offsets(values)
        return prefix_sums[self.next_node] - prefix_sums[:-1]

    def leaves(self) -> np.ndarray:
        return self.tree.leaves.rank(self.closes) - self.tree.leaves.rank(self.opens)

    def parents(self) -> np.ndarray:
        """Return the parent index of each non-root node."""
        node_by_close_pos = np.zeros(2 * len(self.opens), np.int64)
        node_by_close_pos[self.closes] = np.arange(len(self.opens))
        return node_by_close_pos[self.tree.find_parent_close(self.opens[1:])]


def _new_turn_mask(paths: pa.Array, lengths: np.ndarray) -> np.ndarray:
    """Return a mask of the turns beyond each segment's common prefix with the previous segment."""
    digests = (
        to_bytes_and_offsets(paths)[0].view(np.uint64).reshape(-1, DIGEST_BYTES // 8)
    )
    turn_indices = np.arange(len(digests))
    segment_offsets = np.repeat(sizes_to_offsets(lengths)[:-1], lengths)
    prev_indices = turn_indices - np.repeat(np.append(0, lengths[:-1]), lengths)
    is_mismatch = (prev_indices >= segment_offsets) | (
        digests != digests[prev_indices]
    ).any(axis=1)
    mismatch_counts = sizes_to_offsets(is_mismatch)
    return mismatch_counts[turn_indices + 1] > mismatch_counts[segment_offsets]


def _iter_prefix_hashes(path: bytes) -> Iterator[bytes]:
    """Yield a hash of each path prefix, starting with the empty one. Hashes match across shards."""
    hasher = hashlib.sha256()
    for start in range(0, len(path) + 1, DIGEST_BYTES):
        yield hasher.digest()
        hasher.update(path[start : start + DIGEST_BYTES])


def encode(shard_id: int, segments: pa.RecordBatch) -> pa.RecordBatch:
    """Encode segments, already sorted by path and conv_id, as one `ENCODED_SHARD_SCHEMA` row."""
    ids = segments["conv_id"].to_numpy()
    starts = segments["start"].to_numpy()
    paths = segments["path"]
    lengths = segments["sizes"].value_lengths().to_numpy()
    is_new = _new_turn_mask(paths, lengths)

    # Each segment opens a parenthesis per new turn and closes one per turn not shared with the next.
    open_counts = np.diff(sizes_to_offsets(is_new)[sizes_to_offsets(lengths)])
    close_counts = lengths - np.append((lengths - open_counts)[1:], 0)
    inner_bits = np.repeat(
        np.tile([True, False], len(ids)),
        np.column_stack([open_counts, close_counts]).ravel(),
    )
    parentheses = np.packbits(np.concatenate([[True], inner_bits, [False]])).tobytes()
    sizes = np.append(0, segments["sizes"].flatten().to_numpy()[is_new])
    end_nodes = np.cumsum(open_counts)
    end_counts = np.bincount(end_nodes)
    continuing_indices = np.flatnonzero(segments["goes_on"])
    cuts = [
        (end_nodes[i], ids[i], starts[i] + lengths[i] - 1) for i in continuing_indices
    ]

    subtrees = _SubtreeRanges(parentheses, end_counts, ids)
    prefix_hashes = dict(enumerate(_iter_prefix_hashes(paths[0].as_py())))
    prefix_hashes.update(
        zip(
            np.flatnonzero(subtrees.on_last_path),
            _iter_prefix_hashes(paths[-1].as_py()),
        )
    )
    spine = [
        (node, prefix_hash, subtrees.least_id[node])
        for node, prefix_hash in prefix_hashes.items()
        if node
    ]
    row = shard_id, parentheses, sizes, end_counts, ids, starts, cuts, spine
    return pa.record_batch([[value] for value in row], schema=ENCODED_SHARD_SCHEMA)


def describe(shard: pa.StructScalar) -> pa.RecordBatch:
    """Return per-node statistics for an encoded shard enriched with cross-shard metadata.

    `shared` lists nodes that also appear in adjacent shards. Their counts are partial aggregates
    that sum to the global totals: the first shard containing a node accounts for its text and counts
    it as a child, and the last counts it as a leaf. `below` holds the additional leaves and saved
    tokens under each cut. A row that `resumes` a cut covers only the segments that start there.
    """
    sizes, end_counts, ids, starts = (
        shard[name].values.to_numpy() for name in ("sizes", "ending", "ids", "starts")
    )
    subtrees = _SubtreeRanges(shard["parentheses"].as_py(), end_counts, ids)
    min_conv_ids = subtrees.least_id.copy()
    in_earlier, in_later, is_cut = np.zeros((3, len(sizes)), bool)
    for shared_node in shard["shared"].as_py() or []:
        node = shared_node["node"]
        min_conv_ids[node] = shared_node["conv_id"]
        in_earlier[node], in_later[node] = (
            shared_node["in_earlier"],
            shared_node["in_later"],
        )
    extra_leaves, extra_saved_tokens = np.zeros((2, len(sizes)), np.int64)
    for node, leaves, saved_tokens in shard["below"].as_py() or []:
        is_cut[node] = True
        extra_leaves[node] += leaves
        extra_saved_tokens[node] += saved_tokens

    conv_counts = subtrees.total(end_counts)
    parents = subtrees.parents()
    start = starts[subtrees.first_member]
    local_depth = subtrees.tree.excess(subtrees.opens) - 2
    is_continuation = (local_depth == 0) & (start > 0)
    local_leaves = subtrees.leaves() - (subtrees.on_last_path & in_later[-1])
    end_offsets = sizes_to_offsets(end_counts * ~is_cut).astype(np.int32)
    nodes = {
        "conv_id": min_conv_ids,
        "depth": start + local_depth,
        "parent_conv_id": pa.array(
            min_conv_ids[np.append(0, parents)], mask=local_depth == 0
        ),
        "n_convs": conv_counts,
        "n_children": np.bincount(parents[~in_earlier[1:]], minlength=len(sizes)),
        "n_leaves": local_leaves + subtrees.total(extra_leaves),
        "saved_tokens": subtrees.total(
            (conv_counts - 1 + in_earlier) * sizes + extra_saved_tokens
        ),
        "ends": pa.ListArray.from_arrays(
            end_offsets, ids[~np.repeat(is_cut, end_counts)]
        ),
        "is_shared": in_earlier | in_later | is_cut | is_continuation,
        "resumes": is_continuation,
        "shard": np.full(len(sizes), shard["shard"].as_py()),
    }
    return pa.record_batch(nodes).slice(1)
