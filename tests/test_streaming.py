"""Streaming jobs match the batch results regardless of arrival order or failure point."""

import pytest
from pyspark.errors import StreamingQueryException

from ironquarry.queries import publishing_sql, repos_sql
from ironquarry.queries.shared_sql import RECORD_COLUMNS
from ironquarry.sources import storage
from ironquarry.sources.dataset import StreamBatch, read_published
from ironquarry.sources.jsonl import read_output
from ironquarry.sources.tables import Tables
from ironquarry.streaming import ingest, publish, totals
from ironquarry.streaming.arrivals import run_available_now, read_input_stream
from tests.brute_force import BruteForceOracle
from tests.odd_tables import make_edge_case_tables
from tests.support import (
    POLICY,
    assert_matches_sql,
    assert_same_rows,
    make_df,
    write_table,
)

WINNERS_SQL = f"""
SELECT * FROM ({repos_sql.DEDUP_BY_CONTENT_ID})
JOIN (SELECT id, count(*) AS copies FROM repo_files GROUP BY id) USING (id)
"""


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def deliver(spark, tmp_path):
    """Stream a table to a job as three files, simulating a crash before the second batch commits."""

    def run(table_name, job):
        rows = make_edge_case_tables()[table_name]
        landing_dir = tmp_path / "landing"
        checkpoint = tmp_path / "state"

        def run_stream(scheme=""):
            run_available_now(
                job(
                    read_input_stream(spark, table_name, str(landing_dir), 1),
                    f"{scheme}{checkpoint}",
                )
            )

        for i in range(2):
            write_table(landing_dir / f"{i}.parquet", table_name, rows[i::3])
        run_stream()
        (checkpoint / "commits" / "1").unlink()
        (checkpoint / "commits" / ".1.crc").unlink(missing_ok=True)
        write_table(landing_dir / "2.parquet", table_name, rows[2::3])
        run_stream("file:")
        run_stream()

    return run


def test_archive_ingest(spark, odd_folder, deliver, output, tmp_path):
    blobs = Tables(spark, odd_folder).archive().blobs

    def job(listing_df, checkpoint):
        return ingest.stream_archive_ingest(listing_df, blobs, output, checkpoint)

    deliver("archive_meta", job)
    listing_df = read_input_stream(spark, "archive_meta", str(tmp_path / "landing"))
    with pytest.raises(StreamingQueryException, match="checkpoint"):
        run_available_now(job(listing_df, str(tmp_path / "other-state")))
    assert_same_rows(
        read_output(spark, output), BruteForceOracle(odd_folder).ingest_archive()
    )


def test_new_checkpoint_cannot_overwrite_single_batch_output(
    spark, odd_folder, output, tmp_path
):
    blobs = Tables(spark, odd_folder).archive().blobs
    listing_rows = make_edge_case_tables()["archive_meta"]

    def run_ingest(name, rows):
        write_table(tmp_path / name / "0.parquet", "archive_meta", rows)
        listing_df = read_input_stream(spark, "archive_meta", str(tmp_path / name))
        run_available_now(
            ingest.stream_archive_ingest(
                listing_df, blobs, output, f"{tmp_path}/{name}-state"
            )
        )

    run_ingest("first", listing_rows)
    with pytest.raises(
        StreamingQueryException, match="not written under this checkpoint"
    ):
        run_ingest("second", listing_rows[:3])
    assert_same_rows(
        read_output(spark, output), BruteForceOracle(odd_folder).ingest_archive()
    )


def test_repo_ingest(spark, odd_folder, deliver, output, as_if_large):
    repos = Tables(spark, odd_folder).repos()

    def job(contents_df, checkpoint):
        static_dfs = repos.files, repos.licenses
        return ingest.stream_repo_ingest(
            contents_df, *static_dfs, output, checkpoint, POLICY
        )

    deliver("repo_contents", job)
    assert_matches_sql(
        read_published(spark, output), odd_folder, repos_sql.INGEST_REPOS
    )


@pytest.fixture
def die_before_counting(spark, tmp_path, monkeypatch):
    """Stream a table to a job, fail between the second batch's write and stats upsert, then restart."""

    def run(table_name, job):
        landing_dir = tmp_path / "landing"
        original_upsert = totals.KeyedTable.upsert
        for i in range(3):
            write_table(
                landing_dir / f"{i}.parquet",
                table_name,
                make_edge_case_tables()[table_name][i::3],
            )

        def run_stream():
            run_available_now(
                job(
                    read_input_stream(spark, table_name, str(landing_dir), 1),
                    str(tmp_path / "state"),
                )
            )

        def failing_upsert(stats_table, updates_df, batch):
            if batch.number == 1:
                raise OSError("power cut")
            original_upsert(stats_table, updates_df, batch)

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power"
        ):
            patch.setattr(totals.KeyedTable, "upsert", failing_upsert)
            run_stream()
        run_stream()

    return run


def test_archive_stats_match_batch_report_after_crash(
    spark, odd_folder, die_before_counting, output, tmp_path, monkeypatch
):
    tables = Tables(spark, odd_folder).store_by_key(
        "archive_blobs", str(tmp_path / "blobs")
    )
    blobs = tables.archive().blobs
    stats_path = str(tmp_path / "stats")
    monkeypatch.setattr(storage, "_shared_folder", lambda _: str(tmp_path / "scratch"))

    def job(listing_df, checkpoint):
        return ingest.stream_archive_ingest(
            listing_df, blobs, output, checkpoint, stats=stats_path
        )

    die_before_counting("archive_meta", job)
    oracle = BruteForceOracle(odd_folder)
    assert_same_rows(read_output(spark, output), oracle.ingest_archive())
    stats_df = totals.archive_stats_table(spark, stats_path).read()
    assert_same_rows(stats_df, oracle.archive_ingest_stats()[:3])
    assert not list((tmp_path / "scratch").iterdir())


def test_repo_stats_match_batch_report_after_crash(
    spark, odd_folder, die_before_counting, output, tmp_path
):
    repos = Tables(spark, odd_folder).repos()
    stats_path = str(tmp_path / "stats")

    def job(contents_df, checkpoint):
        inputs = contents_df, repos.files, repos.licenses
        return ingest.stream_repo_ingest(
            *inputs, output, checkpoint, POLICY, stats=stats_path
        )

    die_before_counting("repo_contents", job)
    assert_matches_sql(
        read_published(spark, output), odd_folder, repos_sql.INGEST_REPOS
    )
    stats_df = totals.repo_stats_table(spark, stats_path).read()
    assert_matches_sql(stats_df, odd_folder, repos_sql.REPO_INGEST_STATS)


def test_publish_lines(spark, odd_folder, deliver, output, tmp_path):
    quarantine_path = str(tmp_path / "quarantine")

    def job(lines_df, checkpoint):
        return publish.stream_publish_lines(
            lines_df, output, quarantine_path, checkpoint
        )

    deliver("upload_lines", job)
    valid_records_sql = f"""
    SELECT {RECORD_COLUMNS} FROM ({publishing_sql.READ_JSONL})
    WHERE status = 'ok' AND file_name LIKE '%.jsonl'
    """
    assert_matches_sql(read_published(spark, output), odd_folder, valid_records_sql)
    quarantined_df = read_published(spark, quarantine_path)
    assert_matches_sql(quarantined_df, odd_folder, publishing_sql.REJECTED_UPLOAD_LINES)


def test_dedup_winners(spark, odd_folder, deliver, output):
    deliver(
        "repo_files",
        lambda df, checkpoint: totals.stream_dedup_winners(df, output, checkpoint),
    )
    assert_matches_sql(
        totals.winners_table(spark, output).read(), odd_folder, WINNERS_SQL
    )


def test_daily_counts(spark, odd_folder, deliver, output, as_if_large):
    blobs = Tables(spark, odd_folder).archive().blobs

    def job(listing_df, checkpoint):
        return totals.stream_daily_archive_counts(listing_df, blobs, output, checkpoint)

    deliver("archive_meta", job)
    expected = BruteForceOracle(odd_folder).daily_archive_counts()
    assert_same_rows(totals.daily_counts_table(spark, output).read(), expected)


def test_large_table_is_not_rewritten_for_every_batch(spark, output):
    table = totals.winners_table(spark, output)
    table.small_rows = 0
    schema, folder_counts = table.dataset.schema(), []
    initial_df = make_df(spark, [(str(n), "r", "a", 1) for n in range(4)], schema)
    table.upsert(initial_df, StreamBatch("s", 0))
    for batch_id, path in enumerate("cbd", start=1):
        table.upsert(
            make_df(spark, [("0", "q", path, 1)], schema), StreamBatch("s", batch_id)
        )
        folder_counts.append(len(table.dataset.manifest().folders))
        expected = {
            "id": "0",
            "repo_name": "q",
            "path": max("cbd"[:batch_id]),
            "copies": batch_id + 1,
        }
        assert_same_rows(table.read().where("id = '0'"), [expected])
    assert folder_counts == [2, 3, 1]
