from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, raise_error

from ironquarry.llm import queries, queries_sql
from ironquarry.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicate_groups,
)
from ironquarry.llm.hash_index import KEY_BITS, Directory, HashIndex, IndexLayout
from tests.llm.support import (
    collect_by_id,
    make_document,
    make_edge_case_documents,
    generate_text,
    sha256,
    query_rows,
    stored,
    table,
)
from tests.support import assert_same_rows, rows_of, collect_column


def make_duplicate_documents(spark, ids, kinds):
    return table(
        spark,
        "documents",
        [make_document(n, generate_text(n % kinds, 10)) for n in ids],
    )


def test_groups_match_sql(spark, any_corpus):
    expected = query_rows(any_corpus, queries_sql.EXACT_COPIES)
    assert_same_rows(queries.exact_copies(spark, any_corpus), expected)


def test_groups_match_pairwise_comparison(spark, any_corpus):
    docs = stored("documents", any_corpus)
    texts = [(row["text"] or "").encode().lower().decode() for row in docs]
    expected = []
    for row, text in zip(docs, texts):
        ids = [
            other["doc_id"]
            for other, other_text in zip(docs, texts)
            if other_text == text
        ]
        max_id = max(ids, key=lambda doc_id: (doc_id is not None, doc_id))
        group = {"keep_id": max_id, "group_size": len(ids), "text_sha256": sha256(text)}
        expected.append(
            {"doc_id": row["doc_id"], "kept": row["doc_id"] == max_id, **group}
        )
    assert_same_rows(queries.exact_copies(spark, any_corpus), expected)


def pages(index):
    """Map each bucket to the index generation that stores it."""
    directory = index.directory
    keys = np.arange(len(directory.depths)) << KEY_BITS - directory.depth
    return dict(zip(directory.buckets_of(keys), directory.generations))


def test_directory_doubles_only_when_splitting_bucket_at_global_depth():
    directory = Directory.empty().split(np.array([3, 1]))
    keys = np.arange(8) << KEY_BITS - 3
    assert (directory.depth, list(directory.buckets_of(keys))) == (
        2,
        [2, 2, 2, 2, 6, 6, 7, 7],
    )
    for bucket, depth in [(2, 2), (7, 3)]:
        directory = directory.split(np.array([bucket]))
        assert directory.depth == depth
    assert list(directory.buckets_of(keys)) == [4, 4, 5, 5, 6, 6, 14, 15]


def test_hash_collisions_do_not_merge_distinct_texts(spark, tmp_path):
    index = HashIndex.open(
        spark, str(tmp_path), IndexLayout(bucket_bytes=200, hash_bits=2)
    )
    groups_df = find_exact_duplicate_groups(
        make_duplicate_documents(spark, range(90), kinds=30), index
    )
    assert collect_by_id(groups_df, "keep_id") == {n: 60 + n % 30 for n in range(90)}
    assert (
        len(set(collect_column(HashIndex.open(spark, str(tmp_path)).entries(), "key")))
        == 4
    )


def test_index_grows_by_splitting_and_rewrites_only_affected_buckets(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("ironquarry.llm.hash_index._CENSUS_BITS", 2)
    index_dir = str(tmp_path)
    find_exact_duplicate_groups(
        make_duplicate_documents(spark, range(10), 100),
        HashIndex.open(spark, index_dir, IndexLayout(1_000)),
    )
    small_index = HashIndex.open(spark, index_dir)
    groups_df = find_exact_duplicate_groups(
        make_duplicate_documents(spark, range(100, 200), 100), small_index
    )
    assert collect_by_id(groups_df, "group_size") == {
        n: 1 + (n < 110) for n in range(100, 200)
    }

    large_index = HashIndex.open(spark, index_dir)
    entries = large_index.entries().toArrow()
    buckets = large_index.directory.buckets_of(entries["key"].to_numpy())
    assert len(entries) == 100 and len(pages(large_index)) > 4 * len(pages(small_index))
    assert np.bincount(buckets, entries["bytes"].to_numpy()).max() <= 1_000

    [late_row] = rows_of(
        find_exact_duplicate_groups(
            make_duplicate_documents(spark, [3], 100), large_index
        )
    )
    assert (late_row["keep_id"], late_row["group_size"], late_row["kept"]) == (
        103,
        3,
        False,
    )
    assert (
        len(
            pages(HashIndex.open(spark, index_dir)).items() - pages(large_index).items()
        )
        == 1
    )
    assert HashIndex.open(spark, index_dir).entries().count() == 100


def test_batch_replay_is_idempotent(spark, tmp_path):
    first_df = make_duplicate_documents(spark, range(6), 6)
    second_df = make_duplicate_documents(spark, range(6, 9), 6)
    for batch_df, expected_sizes in [
        (first_df, {1}),
        (first_df.repartition(3), {1}),
        (second_df, {2}),
        (second_df, {2}),
    ]:
        groups_df = find_exact_duplicate_groups(
            batch_df, HashIndex.open(spark, str(tmp_path))
        )
        assert set(collect_column(groups_df, "group_size")) == expected_sizes


def test_file_count_and_manifest_stay_small_with_many_buckets(spark, tmp_path):
    docs_df = spark.range(100_000).select(
        col("id").alias("doc_id"), F.hex("id").alias("text")
    )
    groups_df = find_exact_duplicate_groups(
        docs_df, HashIndex.open(spark, str(tmp_path), IndexLayout(bucket_bytes=70))
    )
    assert groups_df.where("kept AND group_size = 1").count() == 100_000
    directory = HashIndex.open(spark, str(tmp_path)).directory
    assert len(directory.buckets(directory.generations > 0)) > 100_000
    assert len(list(tmp_path.rglob("*.parquet"))) == 8
    assert next(tmp_path.glob("*.json")).stat().st_size < 1_000_000


def test_failed_add_leaves_index_unchanged(spark, tmp_path):
    docs_df = make_duplicate_documents(spark, range(6), 3)
    index_dir = str(tmp_path)
    find_exact_duplicate_groups(docs_df, HashIndex.open(spark, index_dir))
    index = HashIndex.open(spark, index_dir)
    addresses_df = docs_df.select(index.layout.address("text").alias("address")).select(
        "address.*"
    )
    with pytest.raises(PySparkException, match="lost"):
        index.add(
            docs_df.withColumn("text", raise_error("lost").cast("string")), addresses_df
        )
    assert collect_column(HashIndex.open(spark, index_dir).entries(), "copies") == [
        2,
        2,
        2,
    ]
    assert len(list(Path(index_dir).glob("*.json"))) == 1


def test_keeps_one_row_per_duplicate_group(spark):
    rows = make_edge_case_documents()
    deduped_rows = rows_of(drop_exact_duplicates(table(spark, "documents", rows)))
    assert_same_rows(
        deduped_rows, [row for n, row in enumerate(rows) if n not in (0, 3, 10, 13)]
    )


def test_breaks_ties_by_smallest_value_in_other_columns(spark):
    docs_df = (
        make_duplicate_documents(spark, [1], 1)
        .withColumn("a.b", explode(lit([3, 1, 2])))
        .repartition(3)
    )
    assert [row["a.b"] for row in rows_of(drop_exact_duplicates(docs_df))] == [1]
