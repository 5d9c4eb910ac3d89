"""Tests for the conversation prefix trie. All conversations are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import lit, size, split

from ironquarry.llm.parentheses import BalancedParentheses
from ironquarry.llm.prefix_trie import build_prefix_trie
from tests.llm.plain_trie import build_trie_nodes
from tests.llm.support import CONFLICTING_COLUMN_NAMES, table
from tests.support import assert_same_rows, make_df, rows_of, collect_column


def make_turns_df(spark, conversations):
    rows = [
        (conv_id, 10 * i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    random.Random(0).shuffle(rows)
    return table(spark, "conversations", rows)


def make_trie(spark, conversations, **options):
    ids_df = make_df(spark, [(conv_id,) for conv_id in conversations], "conv_id long")
    return build_prefix_trie(make_turns_df(spark, conversations), ids_df, **options)


def random_conversations(count):
    rng = random.Random(count)
    turns = [("user", "hi"), ("bot", "hi"), ("user", "größer 🙂")]
    ids = rng.sample(range(-50, 10 * count), count)
    return {
        conv_id: rng.choices(turns, [6, 2, 1], k=rng.randint(0, 6)) for conv_id in ids
    }


@pytest.mark.parametrize(
    "nodes, deepening", [(1, 0), (4, 1), (5_000, 0.5), (5_000, 0.9), (900, 0)]
)
def test_balanced_parentheses_match_stack_reference(nodes, deepening):
    rng, bits, stack = random.Random(nodes), [1], [0]
    close_by_open, parent_by_open = {}, {}
    while stack:
        if len(parent_by_open) < nodes - 1 and (
            len(stack) == 1 or rng.random() < deepening
        ):
            parent_by_open[len(bits)] = stack[-1]
            stack.append(len(bits))
            bits.append(1)
        else:
            close_by_open[stack.pop()] = len(bits)
            bits.append(0)
    tree = BalancedParentheses(np.packbits(bits).tobytes())
    open_positions = tree.openings()
    bit_string = "".join(map(str, bits))
    assert tree.find_close(open_positions).tolist() == [
        close_by_open[pos] for pos in open_positions
    ]
    assert tree.find_parent_close(open_positions[1:]).tolist() == [
        close_by_open[pos] for pos in parent_by_open.values()
    ]
    assert tree.leaves.rank(open_positions).tolist() == [
        bit_string.count("10", 0, pos) for pos in open_positions
    ]


def test_unbalanced_parentheses_raise():
    tree = BalancedParentheses(b"\xff" * 9)
    with pytest.raises(ValueError, match="not balanced"):
        tree.find_close(tree.openings())


@pytest.mark.parametrize(
    "shard_turns, segment_turns", [(1, 512), (17, 3), (100_000, 1), (99, 512)]
)
def test_nodes_match_brute_force_across_shard_and_segment_sizes(
    spark, as_if_large, shard_turns, segment_turns
):
    conversations = random_conversations(400)
    trie = make_trie(
        spark, conversations, shard_turns=shard_turns, segment_turns=segment_turns
    )
    expected = build_trie_nodes(conversations)
    assert_same_rows(trie.nodes_with_end_digests(), expected)
    for node in expected:
        del node["ends_sha256"]
    assert_same_rows(trie.nodes(), expected)
    endings = rows_of(trie.endings())
    assert sorted(row["member"] for row in endings) == sorted(conversations)
    for row in endings:
        assert (
            conversations[row["member"]]
            == conversations[row["conv_id"]][: row["depth"]]
        )


def test_skewed_prefix_is_split_across_shards(spark):
    shared_prefix = [("user", "hello"), ("bot", "How can I help?")]
    conversations = {
        n: shared_prefix + [("user", str(n))] * (n % 2) for n in range(6_000)
    }
    trie = make_trie(spark, conversations, shard_turns=600)
    assert max(collect_column(trie.shards, size("ids"))) <= 200
    assert_same_rows(trie.nodes_with_end_digests(), build_trie_nodes(conversations))


def test_long_conversations_are_split_across_shards(spark):
    long_conversation = [("bot", str(i % 7)) for i in range(2_048)]
    conversations = random_conversations(50) | {
        1_001: long_conversation[:1_300] + [("user", "stop")] * 600,
        1_002: long_conversation,
        1_003: long_conversation,
        1_004: long_conversation[:1_024],
    }
    trie = make_trie(spark, conversations, shard_turns=600)
    assert max(collect_column(trie.shards, size("sizes"))) < 600 + 514
    assert_same_rows(trie.nodes_with_end_digests(), build_trie_nodes(conversations))


@pytest.mark.parametrize(
    "conversations",
    [
        {},
        {7: [], 3: []},
        {
            -(2**63): [("a", "x" * 2_000_000)],
            2**63 - 1: [("a", "x" * 2_000_000), ("a", "")],
        },
        {1: [("a:", "b")], 2: [("a", ":b")], 3: [("a", "B")], 4: [("a", "b")]},
        {n: [("user", str(i)) for i in range(1_500 * n)] for n in (1, 2)},
    ],
    ids=["none", "turnless", "long texts", "similar turns", "deep"],
)
def test_edge_cases(spark, conversations):
    trie = make_trie(spark, conversations)
    assert_same_rows(trie.nodes_with_end_digests(), build_trie_nodes(conversations))


def test_handles_nulls_ties_duplicates_and_conflicting_columns(spark):
    rows = [
        *[(1, 0, "user", "b"), (1, None, None, "a"), (1, 1, "bot", None)],
        *[(2, 5, "", "a"), (2, 5, "user", "b"), (2, 6, "bot", ""), (2, 6, "bot", "")],
        (None, 0, "user", "lost"),
    ]
    extra_columns = {
        name: lit(1)
        for name in [*CONFLICTING_COLUMN_NAMES, "step", "path", "depth", "shard"]
    }
    trie = build_prefix_trie(
        table(spark, "conversations", rows).withColumns(extra_columns)
    )
    shared_prefix = [("", "a"), ("user", "b"), ("bot", "")]
    expected = build_trie_nodes({1: shared_prefix, 2: [*shared_prefix, ("bot", "")]})
    assert_same_rows(trie.nodes_with_end_digests(), expected)


def test_saved_tokens_uses_custom_size_expression(spark):
    turns_df = make_turns_df(
        spark, {n: [("user", "one two three"), ("bot", str(n))] for n in range(5)}
    )
    trie = build_prefix_trie(turns_df, size=size(split("text", " ")))
    assert collect_column(trie.nodes().where("depth = 0"), "saved_tokens") == [4 * 3]
