"""Tests that skew handling distributes hot keys across tasks without changing results."""

import random

import pytest
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, when

from ironquarry.operators import balance, components, repos
from ironquarry.operators.balance import (
    lookup_join,
    bloom_filter_by_keys,
    explode_copies,
    repartition_for_broadcast_join,
)
from tests.support import (
    assert_same_rows,
    make_df,
    largest_partition_fraction,
    get_executed_plan,
    rows_of,
    collect_column,
)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(spark, as_if_large, how):
    keys = (
        ["hot"] * 60
        + [None] * 30
        + ["unmatched"] * 20
        + ["twice"] * 9
        + ["rare", "other"]
    )
    df = make_df(
        spark, [(key, n % 7) for n, key in enumerate(keys)], "key string, n int"
    )
    lookup_rows = [
        ("hot", 1),
        ("twice", 2),
        ("twice", 3),
        ("rare", 4),
        (None, 5),
        ("unused", 6),
    ]
    lookup_df = make_df(spark, lookup_rows, "key string, value int")
    joined_df = lookup_join(df, lookup_df, ["key"], how)
    assert "_slice" in get_executed_plan(joined_df)
    assert_same_rows(joined_df, rows_of(df.join(lookup_df, "key", how)))


def test_duplicate_hot_key_rows_are_distributed_across_partitions(spark, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    settings("spark.sql.adaptive.enabled", "false")
    df = spark.range(600_000).select(when(col("id") % 3 > 0, col("id")).otherwise(0))
    df = df.toDF("id")
    lookup_df = spark.range(600_000)
    assert largest_partition_fraction(df.join(lookup_df, "id", "left")) > 0.4
    assert largest_partition_fraction(lookup_join(df, lookup_df, ["id"])) < 0.18
    assert largest_partition_fraction(balance.cluster_by_key(df, "id")) < 0.18


def test_salted_join_matches_keys_of_different_integer_types(spark, as_if_large):
    df = make_df(spark, [(7,)] * 50 + [(8,)], "key int")
    lookup_df = make_df(
        spark, [(7, "a"), (8, "b"), (2**40, "c")], "key long, value string"
    )
    assert sorted(collect_column(lookup_join(df, lookup_df, ["key"]), "value")) == [
        "a"
    ] * 50 + ["b"]


def test_sketch_detects_all_hot_keys_with_few_false_positives(spark):
    id_col = col("id")
    key = when(id_col < 5_000 * 2_100, -1 - id_col % 5_000).otherwise(id_col)
    sketch = balance.HeavyHitters(
        spark.range(16_000_000).select(key.alias("id")), ["id"]
    )
    detected_df = sketch.with_slices(spark.range(-5_000, 1_000_000)).where(
        "_slices > 1"
    )
    true_positives, false_positives = detected_df.agg(
        count_if(id_col < 0), count_if(id_col >= 0)
    ).first()
    assert true_positives == 5_000 and false_positives < 2_000
    assert sorted(collect_column(sketch.hot_keys(), "id")) == list(range(-5_000, 0))


def test_many_low_frequency_keys_do_not_saturate_sketch(spark, monkeypatch):
    monkeypatch.setattr(balance, "ROWS_PER_SLICE", 2)
    df = spark.range(3_000_000)
    assert (
        balance.HeavyHitters(df, ["id"]).with_slices(df).where("_slices > 1").isEmpty()
    )


def test_salt_is_independent_of_row_order_within_partition(spark):
    def get_salted_rows(numbers):
        df = make_df(spark, [(n,) for n in numbers], "n int").coalesce(1)
        return rows_of(balance._with_salt(df, lit(8)))

    numbers = [n % 40 for n in range(100)]
    assert_same_rows(get_salted_rows(numbers), get_salted_rows(numbers[::-1]))


def test_rebalance_copies_distributes_explode_across_partitions(spark, as_if_large):
    df = make_df(spark, [("a", 401), ("b", 1)], "key string, copies long")
    exploded_df = explode_copies(balance.rebalance_copies(df))
    assert_same_rows(exploded_df, [{"key": "a"}] * 401 + [{"key": "b"}])
    assert largest_partition_fraction(exploded_df) < 0.3


def test_payload_join_avoids_skew_from_high_copy_counts(spark, as_if_large):
    df = make_df(
        spark, [("a", 401), ("a", 5), ("b", 1), ("c", 9)], "key string, copies long"
    )
    payloads_df = make_df(spark, [("a", "A"), ("b", "B")], "key string, text string")
    exploded_df = explode_copies(
        balance.salted_payload_join(df, payloads_df, "key")
    ).select("text")
    assert_same_rows(exploded_df, [{"text": "A"}] * 406 + [{"text": "B"}])
    assert largest_partition_fraction(exploded_df) < 0.45


def test_payload_join_avoids_skew_from_many_distinct_rows_per_key(spark, as_if_large):
    rows = [("a", f"name-{n}", 1) for n in range(400)] + [
        ("a", None, 30),
        ("b", "name-0", 1),
    ]
    df = make_df(spark, rows, "key string, name string, copies long")
    payloads_df = make_df(
        spark, [("a", "A"), ("b", "B"), (None, "C")], "key string, text string"
    )
    joined_df = explode_copies(balance.salted_payload_join(df, payloads_df, "key"))
    assert_same_rows(joined_df, rows_of(explode_copies(df.join(payloads_df, "key"))))
    assert largest_partition_fraction(joined_df) < 0.45


def test_license_join_avoids_skew_from_many_licenses_per_repo(spark, as_if_large):
    license_rows = [("many", f"name-{n}") for n in range(400)] + [
        ("many", None),
        ("one", "mit"),
    ] * 9
    licenses_df = make_df(spark, license_rows, "repo_licenses")
    files_df = make_df(
        spark, [("many",), ("one",), ("none",), (None,)], "repo_name string"
    )
    joined_df = repos.join_repo_licenses(files_df, licenses_df)
    assert_same_rows(
        explode_copies(joined_df),
        rows_of(files_df.join(licenses_df, "repo_name", "left")),
    )
    assert largest_partition_fraction(joined_df) < 0.45


def test_bloom_filter_degrades_gracefully_without_false_negatives(spark, monkeypatch):
    monkeypatch.setattr(balance, "FILTER_WORDS", 256)
    df, fp_rates = spark.range(200_000), []
    for num_keys in (100, 1_200, 10_000):
        filtered_df = bloom_filter_by_keys(df, spark.range(num_keys), "id")
        assert filtered_df.where(col("id") < num_keys).count() == num_keys
        fp_rates.append((filtered_df.count() - num_keys) / (200_000 - num_keys))
    assert fp_rates[0] < 0.002 and fp_rates[1] < 0.03 and fp_rates[2] < 0.6


def test_broadcast_join_repartitions_only_for_large_text_input(spark):
    df = spark.range(0, 10, 1, 1)
    assert repartition_for_broadcast_join(df, texts=spark.range(10)) is df
    repartitioned_df = repartition_for_broadcast_join(df, texts=spark.range(10**6))
    assert (
        repartitioned_df.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    )


@pytest.mark.parametrize("leftover_edges", [0, 30, 1_000])
def test_connected_components_of_chains_stars_and_self_loops(
    spark, monkeypatch, leftover_edges
):
    monkeypatch.setattr(components, "MAX_LEFTOVER_EDGES", leftover_edges)
    chain = [f"chain-{n}" for n in random.Random(1).sample(range(150), 150)]
    star = [f"star-{n}" for n in range(60)]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        ("loop", "loop"),
    ]
    edges_df = make_df(spark, edges + edges[:9], "left string, right string")

    members = {}
    for row in rows_of(components.connected_components(edges_df)):
        members.setdefault(row["leader"], []).append(row["node"])
    assert sorted(map(sorted, members.values())) == [
        sorted(chain),
        ["loop"],
        sorted(star),
    ]


def test_full_contraction_uses_no_python_udfs(spark):
    chain_df = spark.range(20).select(
        col("id").alias("left"), (col("id") + 1).alias("right")
    )
    labels_df = components.connected_components(chain_df, contract_fully=True)
    assert "Arrow" not in get_executed_plan(labels_df)
    assert labels_df.agg(count("node"), count_distinct("leader")).first() == (21, 1)
