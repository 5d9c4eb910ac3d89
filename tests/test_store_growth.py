"""Tests for keyed store appends and for lossless, shuffle-free rebucketing and compaction."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from ironquarry.cli import main
from ironquarry.operators import buckets
from ironquarry.sources.jsonl import read_output
from ironquarry.sources.keyed_store import KeyedStore
from ironquarry.sources.tables import Tables
from ironquarry.streaming.arrivals import run_available_now, read_input_stream
from ironquarry.streaming.ingest import stream_archive_ingest
from ironquarry.streaming.stores import stream_into_store
from tests.brute_force import BruteForceOracle
from tests.odd_tables import make_edge_case_tables
from tests.support import assert_same_rows, make_df, rows_of, write_table
from tests.test_keyed_store import blob_id, ids, random_blobs


def count_tasks_by_stage(spark, action):
    """Run the action and return the task count of each stage. Shuffles mark stage boundaries."""
    sc = spark.sparkContext
    sc.setJobGroup("measured", "counts its stages")
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup("measured"))
    return [
        tracker.getStageInfo(stage_id).numTasks
        for job in jobs
        for stage_id in job.stageIds
    ]


def test_compaction_and_rebucketing_run_in_one_stage(spark, tmp_path):
    old_store = KeyedStore.create(
        random_blobs(spark, range(200)), str(tmp_path), "blob_id", 3
    )
    assert old_store.add(random_blobs(spark, [*range(150, 300), 299, 299])) == 100
    snapshot_df = old_store.read()
    expected = rows_of(random_blobs(spark, range(300)))
    assert len(snapshot_df.inputFiles()) == 6

    assert count_tasks_by_stage(spark, lambda: old_store.compact(12)) == [3]
    new_store = KeyedStore.open(spark, str(tmp_path))
    assert (
        len(new_store.read().inputFiles())
        == buckets.get_bucket_count(new_store.read(), "blob_id")
        == 12
    )
    assert_same_rows(new_store.read(), expected)
    assert_same_rows(snapshot_df, expected)
    matched_df = buckets.lookup_by_keys(
        new_store.read(), ids(spark, map(blob_id, range(0, 400, 7))), "blob_id"
    )
    assert_same_rows(matched_df, expected[::7])
    assert new_store.unused_folders() == [f"{tmp_path}/{old_store.layout.folder}"]

    for stale_call in (
        old_store.compact,
        old_store.unused_folders,
        lambda: old_store.add(snapshot_df),
    ):
        with pytest.raises(RuntimeError, match="open it again"):
            stale_call()
    assert main(["rebucket", str(tmp_path), "--buckets", "18"]) == 1
    assert main(["rebucket", str(tmp_path)]) == 0
    assert KeyedStore.open(spark, str(tmp_path)).layout.generation == 2


def test_failed_compaction_leaves_store_unchanged(spark, tmp_path, monkeypatch):
    store = KeyedStore.create(
        random_blobs(spark, range(20)), str(tmp_path), "blob_id", 2
    )
    failing_df = store.read().withColumn("data", raise_error("lost").cast("binary"))
    monkeypatch.setattr(KeyedStore, "read", lambda _: failing_df)
    with pytest.raises(PySparkException, match="lost"):
        store.compact(4)
    assert KeyedStore.open(spark, str(tmp_path)) == store and not store.unused_folders()


def test_stream_deduplicates_keys_and_splits_oversized_buckets(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    root = str(tmp_path / "store")
    blobs = rows_of(random_blobs(spark, range(600)))
    batches = [blobs[:20] * 2 + [{"blob_id": None, "data": b""}], blobs[10:]]
    for index, rows in enumerate(batches):
        write_table(landing_dir / f"{index}.parquet", "archive_blobs", rows)
        stream_df = read_input_stream(spark, "archive_blobs", str(landing_dir))
        run_available_now(
            stream_into_store(
                stream_df, root, "blob_id", f"{tmp_path}/{index}", 2, 12_000
            )
        )
        store = KeyedStore.open(spark, root)
        assert (store.layout.buckets > 2) == bool(index)
    assert_same_rows(store.read(), blobs)
    with pytest.raises(ValueError, match="not keyed by data"):
        stream_into_store(stream_df, root, "data", f"{tmp_path}/other")


def test_streaming_ingestion_reads_blobs_added_after_setup(spark, odd_folder, tmp_path):
    root = str(tmp_path / "store")
    output = str(tmp_path / "output")
    KeyedStore.create(make_df(spark, [], "archive_blobs"), root, "blob_id", 2)
    for name in ("archive_meta", "archive_blobs"):
        write_table(tmp_path / name / "0.parquet", name, make_edge_case_tables()[name])
    listing = read_input_stream(spark, "archive_meta", f"{tmp_path}/archive_meta")
    blobs = Tables(spark, odd_folder).at(archive_blobs=root).blobs()
    ingestion = stream_archive_ingest(listing, blobs, output, f"{tmp_path}/ingested")

    path_args = f"{tmp_path}/archive_blobs", root, f"{tmp_path}/stored"
    assert main(["stream", "store-blobs", *path_args]) == 0
    KeyedStore.open(spark, root).compact(4)
    run_available_now(ingestion)
    assert_same_rows(
        read_output(spark, output), BruteForceOracle(odd_folder).ingest_archive()
    )
