"""Connected components by randomized contraction.

Every node joins the neighbour that comes first in a random order, and the graph of these groups is
contracted in the same way. Each pass shrinks the graph by a constant factor in expectation, so even
a long chain takes a logarithmic number of passes (Boegeholz, Brand and Todor, "In-database
connected component analysis", ICDE 2020).
"""

from collections.abc import Hashable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from ironquarry.operators.balance import lookup_join
from ironquarry.sources.storage import materialize

# Once contraction has left no more edges than this, further passes would be all overhead.
MAX_LEFTOVER_EDGES = 100_000


def pick_random_node(node: str, seed: int) -> Column:
    """Aggregate: the group's first node in an order that the seed shuffles."""
    return F.min(struct(xxhash64(lit(seed), node), col(node).alias("node")))["node"]


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    ends = array("left", "right")
    neighbours = edges.select(
        explode(ends).alias("node"), explode(ends).alias("neighbour")
    )
    return neighbours.groupBy("node").agg(
        pick_random_node("neighbour", seed).alias("leader")
    )


def _relabel(
    rows: DataFrame, column: str, leaders: DataFrame, census: DataFrame
) -> DataFrame:
    renamed = leaders.select(col("node").alias(column), col("leader").alias("_leader"))
    joined = lookup_join(rows, renamed, [column], census=census)
    return joined.withColumn(column, coalesce("_leader", column)).drop("_leader")


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    moved = _relabel(_relabel(edges, "left", leaders, edges), "right", leaders, edges)
    ends = least("left", "right").alias("left"), greatest("left", "right").alias(
        "right"
    )
    return moved.where(col("left") != col("right")).select(*ends).distinct()


def _union_find_remaining_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    parents = {}

    def root(node: Hashable) -> Hashable:
        while parents.setdefault(node, node) != node:
            parents[node] = parents[parents[node]]
            node = parents[node]
        return node

    for batch in batches:
        for left, right in zip(batch["left"].to_pylist(), batch["right"].to_pylist()):
            parents[root(left)] = root(right)
    if parents:
        yield pa.record_batch(
            {"node": list(parents), "leader": [root(node) for node in parents]}
        )


def connected_components(edges: DataFrame, contract_fully: bool = False) -> DataFrame:
    """Label the names or bigints in (left, right) edges as (node, leader). An edge may be a loop.

    Two nodes have the same leader exactly if they are connected. The last few edges are united in
    one Python task, unless `contract_fully` spends more passes to stay within built-in functions.
    """
    levels = []
    leftover_edges = 0 if contract_fully else MAX_LEFTOVER_EDGES
    edges = materialize(edges, "edges")
    while not levels or edges.count() > leftover_edges:
        levels.append(materialize(_elect_leaders(edges, seed=len(levels)), "leaders"))
        edges = materialize(_contract_edges(edges, levels[-1]), "edges")

    if leftover_edges:
        labels = edges.coalesce(1).mapInArrow(
            _union_find_remaining_edges, levels[0].schema
        )
    else:
        labels = levels.pop()
    for level in reversed(levels):
        labels = _relabel(level, "leader", labels, level)
    return labels.select("node", "leader")
