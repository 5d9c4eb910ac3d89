import random
import re

import pytest
import xxhash

from ironquarry.llm import queries, simhash
from ironquarry.sources.storage import materialize
from tests.llm.support import (
    collect_by_id,
    make_document,
    find_connected_components,
    make_edge_case_documents,
    generate_text,
    stored,
    table,
)
from tests.support import assert_same_rows, make_df, rows_of, count_shuffles


def reference_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^ \t-\r]+", lowered)
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    bits = ["01"[2 * column.count("1") > len(hashes)] for column in zip(*hashes)]
    return int("".join(bits) or "0", 2)


def distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def test_groups_match_all_pairs_reference(spark, any_corpus):
    rows = stored("documents", any_corpus)
    docs = [(row["doc_id"], reference_fingerprint(row["text"])) for row in rows]
    components = find_connected_components(
        docs, lambda left, right: distance(left, right) <= 2
    )
    expected = [
        {"doc_id": doc_id, "fingerprint": f"{value:016x}", "component_id": component}
        for (doc_id, value), component in zip(docs, components)
    ]
    assert_same_rows(queries.simhash_groups(spark, any_corpus), expected)


def clustered_fingerprints():
    """Generate random walks of 1-5 bit flips per step, plus a dense cluster varying in 12 bits."""
    rng, values = random.Random(5), set()
    for _ in range(40):
        value = rng.getrandbits(64)
        for _ in range(8):
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
            values.add(value)
    cluster = [value ^ rng.getrandbits(12) for _ in range(70)]
    values.update(
        cluster,
        (member ^ 1 << rng.randrange(32, 64) ^ 1 << 20 for member in cluster[:20]),
    )
    return sorted(value - 2**63 for value in values)


@pytest.mark.parametrize("max_distance", range(simhash.MAX_DISTANCE + 1))
def test_edges_yield_same_components_as_all_pairs_reference(spark, max_distance):
    values = clustered_fingerprints()
    fingerprints = make_df(spark, [(value,) for value in values], "fingerprint long")
    edges = {
        frozenset(edge)
        for edge in simhash.find_near_duplicate_edges(
            fingerprints, max_distance
        ).collect()
    }
    assert all(distance(*edge) <= max_distance for edge in edges)
    items = list(zip(values, values))
    expected = find_connected_components(
        items, lambda left, right: distance(left, right) <= max_distance
    )
    assert (
        find_connected_components(items, lambda *pair: frozenset(pair) in edges)
        == expected
    )


def test_dense_cluster_has_far_fewer_edges_than_near_duplicate_pairs(spark):
    cluster = spark.range(1 << 12).toDF("fingerprint")
    near_pair_count = (1 << 12) * (12 + 66) // 2
    assert (
        simhash.find_near_duplicate_edges(cluster, 2).distinct().count()
        < near_pair_count / 5
    )


def test_variants_are_not_broadcast_even_for_small_input(spark):
    fingerprints = materialize(
        spark.range(500).selectExpr("xxhash64(id) AS fingerprint"), "small"
    )
    edges = simhash.find_near_duplicate_edges(fingerprints, 2)
    assert (
        count_shuffles(edges, "fingerprint", "left", "right", step="BroadcastExchange")
        == 0
    )


def test_singleton_groups_are_excluded_from_lookup_tables(spark, monkeypatch):
    sizes, lookup_join = [], simhash.lookup_join

    def lookup_join_spy(df, lookup, keys):
        sizes.append(lookup.count())
        return lookup_join(df, lookup, keys)

    monkeypatch.setattr(simhash, "lookup_join", lookup_join_spy)
    docs = table(
        spark,
        "documents",
        [make_document(n, generate_text(n % 200)) for n in range(203)],
    )
    groups = simhash.find_near_duplicate_groups(docs)
    assert collect_by_id(groups, "component_id") == {n: n % 200 for n in range(203)}
    assert max(sizes) == 3


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    rows = make_edge_case_documents()
    deduplicated = rows_of(
        simhash.drop_near_duplicates(table(spark, "documents", rows))
    )
    assert_same_rows(
        deduplicated,
        [row for n, row in enumerate(rows) if n not in (1, 2, 4, 10, 13, 15)],
    )
