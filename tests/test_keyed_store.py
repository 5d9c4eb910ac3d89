"""Bucketed blob and content tables produce the same records without extra shuffles or scans."""

import hashlib
import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import aes_encrypt, col, lit, raise_error, rpad, sha1

from ironquarry.operators import balance, buckets
from ironquarry.operators.archive import fetch_blobs, ingest_archive
from ironquarry.operators.repos import ingest_repos
from ironquarry.queries import repos_sql
from ironquarry.reports.repos import missed_suffix_yield, repo_filter_funnel
from ironquarry.schemas import SchemaMismatchError
from ironquarry.sources.blob_store import BlobTable
from ironquarry.sources.keyed_store import KeyedStore
from ironquarry.sources.tables import PAYLOAD_KEYS, Tables
from tests.brute_force import BruteForceOracle
from tests.support import (
    POLICY,
    assert_matches_sql,
    assert_same_rows,
    make_df,
    largest_partition_fraction,
    rows_of,
    count_shuffles,
    collect_column,
)

EXCHANGE_OR_SORT_PATTERN = "Exchange|BroadcastExchange|Sort"


@pytest.fixture(scope="module")
def bucketed(spark, odd_folder, tmp_path_factory):
    tables = Tables(spark, odd_folder)
    for name in PAYLOAD_KEYS:
        tables = tables.store_by_key(
            name, str(tmp_path_factory.mktemp(name)), buckets=5
        )
    return tables


def blob_id(number):
    return hashlib.sha1(str(number).encode()).hexdigest()


def random_blobs(spark, seeds):
    rows = [(blob_id(seed), random.Random(seed).randbytes(10)) for seed in seeds]
    return make_df(spark, rows, "archive_blobs")


def ids(spark, keys):
    return make_df(spark, [(key,) for key in keys], "blob_id string")


@pytest.mark.parametrize("broadcast_bytes", ["-1", "10m"])
def test_ingestion_does_not_exchange_or_sort_payloads(
    bucketed, odd_folder, settings, broadcast_bytes
):
    settings("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    archive_df = ingest_archive(bucketed.archive())
    repos_df = ingest_repos(bucketed.repos(), POLICY)
    for records in (archive_df, repos_df):
        assert (
            count_shuffles(
                records,
                "data",
                "content",
                "bytes",
                "read",
                step=EXCHANGE_OR_SORT_PATTERN,
            )
            == 0
        )
    assert_same_rows(archive_df, BruteForceOracle(odd_folder).ingest_archive())
    assert_matches_sql(repos_df, odd_folder, repos_sql.INGEST_REPOS)


def test_results_match_oracle_with_many_hot_keys(bucketed, odd_folder, as_if_large):
    oracle = BruteForceOracle(odd_folder)
    repos = bucketed.repos()
    assert_same_rows(ingest_archive(bucketed.archive()), oracle.ingest_archive())
    assert_same_rows(fetch_blobs(bucketed.archive()), oracle.fetch_blobs())
    assert_matches_sql(ingest_repos(repos, POLICY), odd_folder, repos_sql.INGEST_REPOS)


def test_reports_use_bucketed_joins(bucketed, odd_folder, as_if_large):
    repos = bucketed.repos()
    reports = {
        repos_sql.MISSED_SUFFIX_YIELD: missed_suffix_yield(repos.files, repos.contents),
        repos_sql.REPO_FILTER_FUNNEL: repo_filter_funnel(repos),
    }
    for sql, report in reports.items():
        assert (
            count_shuffles(report, "content", "bytes", step=EXCHANGE_OR_SORT_PATTERN)
            == 0
        )
        assert_matches_sql(report, odd_folder, sql)


@pytest.mark.parametrize("broadcast_bytes", ["-1", "10000"])
def test_hot_missing_and_null_keys_do_not_cause_skew(
    spark, tmp_path, settings, broadcast_bytes
):
    settings("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    blobs = random_blobs(spark, range(2_000))
    store = BlobTable(KeyedStore.create(blobs, str(tmp_path), "blob_id").read())
    keys_df = ids(
        spark,
        [blob_id(7), "absent", None] * 60_000 + [blob_id(n) for n in range(2_100)],
    )
    fetched_df = store.fetch(keys_df, keys_df)
    assert largest_partition_fraction(fetched_df) < 0.25
    expected_df = keys_df.join(blobs, "blob_id", "left")
    counts = (df.groupBy("blob_id", "data").count() for df in (fetched_df, expected_df))
    assert_same_rows(*map(rows_of, counts))


def test_bucketed_catalog_table_joins_without_payload_shuffle(
    spark, odd_folder, settings
):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    tables = Tables(spark, odd_folder)
    tables.read("repo_contents").write.bucketBy(3, "id").saveAsTable(
        "own_buckets", "orc"
    )
    records = ingest_repos(tables.at(repo_contents="table:own_buckets").repos(), POLICY)
    assert (
        count_shuffles(records, "content", "bytes", step=EXCHANGE_OR_SORT_PATTERN) == 0
    )
    assert_matches_sql(records, odd_folder, repos_sql.INGEST_REPOS)
    assert buckets.get_bucket_count(spark.table("own_buckets"), "size") is None


def test_small_lookup_reads_small_fraction_of_store(spark, tmp_path):
    def get_bytes_read():
        fs_stats = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        return sum(stats.getBytesRead() for stats in fs_stats)

    session = spark.newSession()
    # Hadoop filesystem statistics do not count vectored reads.
    session.conf.set("parquet.hadoop.vectored.io.enabled", "false")
    payload = aes_encrypt(rpad("id", 2_000, " "), lit("0" * 16)).alias("data")
    blobs = spark.range(100_000).select(
        sha1(col("id").cast("string")).alias("blob_id"), payload
    )
    KeyedStore.create(blobs, str(tmp_path), "blob_id", buckets=50)
    table = KeyedStore.open(session, str(tmp_path)).read()
    keys = [blob_id(number) for number in random.Random(0).sample(range(100_000), 200)]

    bytes_before = get_bytes_read()
    pruned_store = BlobTable(table).narrowed_to(
        ids(session, [*keys, *keys, "gone", None])
    )
    assert (
        0.001
        < (get_bytes_read() - bytes_before) / balance.estimated_bytes(table)
        < 0.08
    )
    assert sorted(collect_column(pruned_store.table, "blob_id")) == sorted(keys)


def test_lookup_handles_special_characters_and_falls_back_to_scan(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(buckets, "_KEYS_PER_SCAN", 3)
    monkeypatch.setattr(buckets, "_BYTES_PER_LOOKUP", 1)
    keys = [
        "",
        "it's",
        "\\",
        "' OR true --",
        "é🙂\x00",
        "x" * 40 + "a",
        "x" * 40 + "b",
        "${a}",
    ]
    blobs = make_df(
        spark, [(key, b"") for key in [*keys, *keys, None, "other"]], "archive_blobs"
    )
    table = KeyedStore.create(
        blobs, str(tmp_path / "it's [a] store %41"), "blob_id", 2
    ).read()
    matched_df = buckets.lookup_by_keys(table, ids(spark, keys), "blob_id")
    assert sorted(collect_column(matched_df, "blob_id")) == sorted(keys * 2)
    assert buckets.lookup_by_keys(table, ids(spark, []), "blob_id").isEmpty()

    monkeypatch.setattr(buckets, "MAX_LOOKUP_KEYS", len(keys) - 1)
    for df in (table, blobs):
        store = BlobTable(df)
        assert store.narrowed_to(ids(spark, keys)) is store


def test_add_inserts_only_new_keys(spark, tmp_path, as_if_large):
    store = KeyedStore.create(
        random_blobs(spark, range(50)), str(tmp_path), "blob_id", 4
    )
    batch_df = random_blobs(spark, range(30, 80))
    assert (store.add(batch_df), store.add(batch_df)) == (30, 0)
    with pytest.raises(SchemaMismatchError):
        store.add(batch_df.withColumn("data", lit("text")))

    keys_df = ids(spark, map(blob_id, range(80)))
    reopened = BlobTable(KeyedStore.open(spark, str(tmp_path)).read())
    for blobs in (reopened, reopened.narrowed_to(keys_df)):
        assert_same_rows(
            blobs.fetch(keys_df, keys_df), rows_of(random_blobs(spark, range(80)))
        )
    assert not spark.catalog.listTables(pattern="keyed_store*")


def test_create_is_atomic_and_does_not_overwrite(spark, tmp_path):
    blobs = random_blobs(spark, range(5))
    root = str(tmp_path / "store")
    failing_df = blobs.withColumn("data", raise_error("lost").cast("binary"))
    with pytest.raises(PySparkException, match="lost"):
        KeyedStore.create(failing_df, root, "blob_id")
    assert not KeyedStore.exists(spark, root)
    assert KeyedStore.create(blobs, root, "blob_id").read().count() == 5
    for existing_path in (root, str(tmp_path)):
        with pytest.raises(FileExistsError):
            KeyedStore.create(blobs, existing_path, "blob_id")
