"""Streams append to catalog tables exactly once, regardless of where a job fails."""

from contextlib import contextmanager

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from ironquarry.cli import main
from ironquarry.plans.trials import create_scratch_namespace
from ironquarry.queries import publishing_sql
from ironquarry.schemas import SchemaMismatchError
from ironquarry.sources import storage
from ironquarry.sources.catalog import CatalogDataset
from ironquarry.sources.dataset import StreamBatch
from ironquarry.sources.tables import Tables
from ironquarry.streaming import ingest
from ironquarry.streaming.arrivals import run_available_now, read_input_stream
from tests.brute_force import BruteForceOracle
from tests.odd_tables import make_edge_case_tables
from tests.support import (
    POLICY,
    assert_matches_sql,
    assert_same_rows,
    make_df,
    make_record,
    write_table,
)

FIRST, SECOND, THIRD = (StreamBatch("crawl", batch_id) for batch_id in range(3))

# Synthetic language values that could be mishandled in partition paths or SQL statements.
LANGUAGES = ["COBOL", "PL/I", None, "it's 100%41 a=b\\", "${spark.master}"]
RECORDS = [make_record(language=language) for language in LANGUAGES * 2]


@pytest.fixture
def table(spark, odd_folder):
    return CatalogDataset(
        spark, f"{create_scratch_namespace(Tables(spark, odd_folder))}.corpus"
    )


@contextmanager
def dying_at(step, call):
    """Inject and expect a failure just before call number `call` of the `storage` function `step`."""
    original_func, calls = getattr(storage, step), []

    def fail_on_nth_call(*args):
        calls.append(args)
        if len(calls) == call:
            raise OSError("power cut")
        original_func(*args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        OSError, match="power cut"
    ):
        patch.setattr(storage, step, fail_on_nth_call)
        yield


@pytest.mark.parametrize(
    "step, call", [("create_text", 1), ("rename", 1), ("rename", 2)]
)
def test_replay_completes_batch_after_failure_at_any_step(spark, table, step, call):
    df = make_df(spark, RECORDS).repartition(3)
    with dying_at(step, call):
        table.append(df, FIRST)
    assert table.read().isEmpty() == (call == 1)
    table.append(df, FIRST)
    assert table.append(df, FIRST) == 0
    assert_same_rows(spark.table(table.name), RECORDS)


def test_failed_schema_mismatched_empty_and_stale_batches_add_no_rows(spark, table):
    df = make_df(spark, RECORDS)
    assert table.append(df, FIRST) == len(RECORDS)
    with pytest.raises(PySparkException, match="lost"):
        table.append(
            df.withColumn("branch", raise_error("lost").cast("string")), SECOND
        )
    with pytest.raises(SchemaMismatchError):
        table.append(df.drop("branch"), SECOND)
    assert table.append(make_df(spark, []), SECOND) == 0
    with pytest.raises(RuntimeError, match="older than the table"):
        table.append(df, FIRST)
    assert_same_rows(table.read(), RECORDS)
    assert not spark.catalog.listTables(pattern="staged*")


def test_batches_use_table_format_partitioning_and_bucketing(spark, table, tmp_path):
    writer = make_df(spark, [make_record(language="JCL")]).write.bucketBy(
        3, "repo_name"
    )
    writer.saveAsTable(table.name, "orc", partitionBy="language")
    spark.sql(
        f"ALTER TABLE {table.name} ADD PARTITION (language = 'PL/I') LOCATION '{tmp_path}'"
    )
    with dying_at("rename", 3):
        table.append(make_df(spark, RECORDS), FIRST)
    assert table.has_applied(FIRST)
    single_bucket_df = (
        spark.newSession().table(table.name).where("repo_name = 'ops/payroll'")
    )
    assert_same_rows(single_bucket_df, [*RECORDS, make_record(language="JCL")])
    assert list(tmp_path.glob("part-*.orc"))


def test_rewrite_completes_pending_batches_and_preserves_stream_progress(spark, table):
    df = make_df(spark, RECORDS).repartition(2)
    table.append(make_df(spark, [make_record(branch="old")] * 2), FIRST)
    with dying_at("rename", 1):
        table.append(df, SECOND)
    assert (
        table.rewrite(lambda existing_df: existing_df.distinct()) == len(LANGUAGES) + 1
    )
    with pytest.raises(RuntimeError, match="older than the table"):
        table.append(df, FIRST)
    assert (table.append(df, SECOND), table.append(df, THIRD)) == (0, len(RECORDS))
    assert table.read().count() == len(LANGUAGES) + 1 + len(RECORDS)


def test_append_to_view_is_rejected(spark):
    make_df(spark, RECORDS).createOrReplaceTempView("only_a_view")
    with pytest.raises(ValueError, match="not a table of"):
        CatalogDataset(spark, "only_a_view").append(make_df(spark, RECORDS), FIRST)


def test_archive_and_repo_streams_append_to_same_table_across_replays(
    spark, odd_folder, table, tmp_path
):
    tables = Tables(spark, odd_folder)
    target = f"table:{table.name}"
    static_dfs = tables.read("repo_files"), tables.read("repo_licenses")

    def ingest_archive(df, checkpoint):
        return ingest.stream_archive_ingest(df, tables.blobs(), target, checkpoint)

    def ingest_repos(df, checkpoint):
        return ingest.stream_repo_ingest(df, *static_dfs, target, checkpoint, POLICY)

    for name, job in {
        "archive_meta": ingest_archive,
        "repo_contents": ingest_repos,
    }.items():
        landing_dir, checkpoint = tmp_path / name, tmp_path / f"{name}-state"
        for batch_id in range(2):
            write_table(
                landing_dir / f"{batch_id}.parquet",
                name,
                make_edge_case_tables()[name][batch_id::2],
            )
            run_available_now(
                job(read_input_stream(spark, name, str(landing_dir)), str(checkpoint))
            )
            (checkpoint / "commits" / str(batch_id)).unlink()
            (checkpoint / "commits" / f".{batch_id}.crc").unlink(missing_ok=True)
    assert_same_rows(
        spark.newSession().table(table.name),
        BruteForceOracle(odd_folder).build_corpus(),
    )


def test_lines_are_published_and_quarantined_by_table_name(
    spark, odd_folder, table, tmp_path
):
    write_table(
        tmp_path / "landing" / "0.parquet",
        "upload_lines",
        make_edge_case_tables()["upload_lines"],
    )
    locations = f"{tmp_path}/landing", f"table:{table.name}", f"{tmp_path}/state"
    assert main(["stream", "publish-lines", *locations]) == 0
    assert not spark.table(table.name).isEmpty()
    quarantined_df = spark.table(f"{table.name}_quarantine")
    assert_matches_sql(quarantined_df, odd_folder, publishing_sql.REJECTED_UPLOAD_LINES)
