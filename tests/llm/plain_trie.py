"""Brute-force reference implementation of the prefix trie."""

from collections import defaultdict

from tests.llm.support import sha256


def build_trie_nodes(conversations):
    """Return the trie nodes for a dict mapping conversation IDs to lists of (role, text) turns."""
    ids_by_prefix = defaultdict(list)
    children_by_prefix = defaultdict(list)
    nodes = []
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    for prefix in sorted(ids_by_prefix, key=len, reverse=True):
        conv_ids, children = ids_by_prefix[prefix], children_by_prefix[prefix]
        saved_tokens = (len(conv_ids) - 1) * len(prefix[-1][1]) if prefix else 0
        terminal_ids = [
            str(conv_id)
            for conv_id in conv_ids
            if len(conversations[conv_id]) == len(prefix)
        ]
        nodes.append(
            {
                "conv_id": conv_ids[0],
                "depth": len(prefix),
                "parent_conv_id": ids_by_prefix[prefix[:-1]][0] if prefix else None,
                "n_convs": len(conv_ids),
                "n_children": len(children),
                "n_leaves": sum(child["n_leaves"] for child in children) or 1,
                "saved_tokens": saved_tokens
                + sum(child["saved_tokens"] for child in children),
                "ends_sha256": sha256(",".join(terminal_ids)),
            }
        )
        children_by_prefix[prefix[:-1]].append(nodes[-1])
    return nodes
