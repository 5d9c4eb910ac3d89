"""Tests that dataset writes are atomic and scratch space uses shared storage."""

from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, lit, raise_error, when

from ironquarry.operators.frames import merge_with_existing
from ironquarry.plans.upkeep import compact_published
from ironquarry.schemas import RECORD_SCHEMA, SchemaMismatchError
from ironquarry.sources import storage
from ironquarry.sources.dataset import (
    Dataset,
    StreamBatch,
    read_published,
    write_published,
)
from tests.support import assert_same_rows, make_df, make_record

OLD_RECORDS = [
    make_record(),
    make_record(content=None, licenses=[]),
    make_record(content="", licenses=None),
]
NEW_RECORDS = [make_record(file_path=f"{n}.cbl") for n in range(8)]


@pytest.fixture
def dataset(spark, tmp_path):
    root = str(tmp_path / "my [corpus]")
    write_published(make_df(spark, OLD_RECORDS), root)
    return Dataset(spark, root)


def failing(rows):
    """Inject a failure on one row, possibly after other tasks have written their output."""
    should_fail = col("content").isNull() | (col("file_path") == "7.cbl")
    return rows.withColumn(
        "branch", when(should_fail, raise_error("lost")).otherwise("main")
    )


def test_missing_dataset_reads_as_empty(spark, tmp_path):
    df = read_published(spark, str(tmp_path / "absent"))
    assert df.schema == RECORD_SCHEMA and df.isEmpty()
    with pytest.raises(FileNotFoundError):
        compact_published(spark, str(tmp_path / "absent"))


def test_read_rejects_non_dataset_directory(spark, tmp_path):
    (tmp_path / "part-0.parquet").touch()
    with pytest.raises(FileExistsError):
        read_published(spark, str(tmp_path))


def test_readers_have_snapshot_isolation(spark, dataset):
    snapshot_df = dataset.read()
    assert dataset.append(
        make_df(spark, NEW_RECORDS).select(*reversed(RECORD_SCHEMA.names))
    ) == len(NEW_RECORDS)
    assert_same_rows(dataset.read(), OLD_RECORDS + NEW_RECORDS)
    assert dataset.rewrite(lambda rows: rows.limit(0)) == 0

    assert_same_rows(dataset.read(), [])
    assert_same_rows(snapshot_df, OLD_RECORDS)
    assert_same_rows(dataset.read(version=2), OLD_RECORDS + NEW_RECORDS)
    assert len(dataset.unused_folders()) == 2


def test_failed_writes_leave_dataset_unchanged(spark, dataset):
    with pytest.raises(SparkRuntimeException, match="lost"):
        dataset.append(failing(make_df(spark, NEW_RECORDS).repartition(4)))
    with pytest.raises(SparkRuntimeException, match="lost"):
        dataset.rewrite(failing)
    assert_same_rows(read_published(spark, dataset.root), OLD_RECORDS)


def test_schema_mismatch_is_rejected(spark, dataset):
    df = make_df(spark, NEW_RECORDS)
    for invalid_df in (df.drop("source"), df.withColumn("num_tokens", lit("5"))):
        with pytest.raises(SchemaMismatchError):
            dataset.append(invalid_df)
        with pytest.raises(SchemaMismatchError):
            merge_with_existing(df, invalid_df)
    assert merge_with_existing(None, df) is df
    assert dataset.manifest().version == 1


def test_rewrite_does_not_overwrite_concurrent_append(spark, dataset):
    def transform_with_concurrent_append(rows):
        write_published(make_df(spark, NEW_RECORDS), dataset.root)
        return rows.distinct()

    with pytest.raises(FileExistsError):
        dataset.rewrite(transform_with_concurrent_append)
    assert_same_rows(dataset.read(), OLD_RECORDS + NEW_RECORDS)


def test_batch_replay_is_idempotent(spark, dataset):
    df = make_df(spark, NEW_RECORDS)
    assert dataset.append(df, StreamBatch("crawl", 3)) == len(NEW_RECORDS)
    compact_published(spark, dataset.root)
    assert dataset.append(df, StreamBatch("crawl", 3)) == 0
    assert dataset.append(df, StreamBatch("other", 0)) == len(NEW_RECORDS)
    with pytest.raises(RuntimeError, match="older than the dataset"):
        dataset.append(df, StreamBatch("crawl", 0))
    assert_same_rows(dataset.read(), OLD_RECORDS + NEW_RECORDS + NEW_RECORDS)


def make_fake_session(master, **settings):
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: settings.get("folder")
    )
    context.setCheckpointDir = lambda path: settings.update(folder=path)
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_scratch_space_uses_shared_checkpoint_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    cluster_session = make_fake_session(
        "yarn", **{"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert storage._shared_folder(cluster_session) == "hdfs:///shared"
    assert storage._shared_folder(make_fake_session("local[8]")).startswith(
        str(tmp_path)
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage._shared_folder(make_fake_session("yarn"))
