"""Accuracy tests for approximate queries against exact counts and held-out rows."""

import math
from datetime import datetime
from statistics import fmean

import pytest
from pyspark.sql.functions import lit

from ironquarry.functions.languages import DEFAULT_LANGUAGES
from ironquarry.queries import archive, files, files_sql, repos, repos_sql
from ironquarry.reports.forecasts import estimate_archive_yield, fit_token_estimator
from ironquarry.sources.tables import Archive, Tables
from tests.brute_force import BruteForceOracle, group_rows, select_columns, tokens
from tests.support import (
    assert_same_rows,
    get_test_data_path,
    rows_of,
    run_sql,
    write_tables,
)

LOCATION_COLUMNS = ("blob_id", "repo_name", "path", "language")


@pytest.fixture(params=["sf0.01", "sf0.1", "odd_folder", "empty_folder"])
def folder(request):
    name = request.param
    return (
        get_test_data_path(name)
        if name.startswith("sf")
        else request.getfixturevalue(name)
    )


def crawled_early(file):
    return file["visit_date"] is not None and file["visit_date"] < datetime(2023, 4, 1)


def test_quantile_rank_error_is_within_half_a_percent(spark, folder):
    sql = f"FROM ({files_sql.COUNT_LINES_AND_TOKENS}) JOIN plain_files USING (file_id)"
    file_stats = [
        row for row in run_sql(folder, sql).to_pylist() if row["content"] is not None
    ]
    estimates = rows_of(files.approx_length_quantiles(spark, folder))
    assert len(estimates) == 14 * len(group_rows(file_stats, "language"))
    for key, rows in group_rows(estimates, "language", "measure"):
        language_stats = (
            row for row in file_stats if row["language"] == key["language"]
        )
        values = [row["num_" + key["measure"]] for row in language_stats]
        rows.sort(key=lambda row: row["percent"])
        assert rows == sorted(rows, key=lambda row: row["estimate"])
        for row in rows:
            assert row["files"] == len(values) and row["estimate"] in values
            assert (
                100 * fmean(value < row["estimate"] for value in values)
                <= row["percent"] + 0.5
            )
            assert (
                100 * fmean(value <= row["estimate"] for value in values)
                >= row["percent"] - 0.5
            )


def test_distinct_counts_are_within_five_percent(spark, folder):
    sql = f"""
    SELECT coalesce(language, 'ALL') AS language, count(*) AS files,
        count(DISTINCT id) AS contents, count(DISTINCT repo_name) AS repos
    FROM repo_files JOIN ({repos_sql.INFER_LANGUAGE}) AS paths
        ON repo_files.path IS NOT DISTINCT FROM paths.path
    GROUP BY ROLLUP (paths.language)
    """
    exact_counts = {row["language"]: row for row in run_sql(folder, sql).to_pylist()}
    estimates = rows_of(repos.approx_distinct_contents(spark, folder))
    assert sorted(row["language"] for row in estimates) == sorted(exact_counts)
    for row in estimates:
        expected = exact_counts[row["language"]]
        assert row["files"] == expected["files"]
        for column in ("contents", "repos"):
            assert abs(row[column] - expected[column]) <= max(
                2, 0.05 * expected[column]
            )


def test_yield_estimate_is_within_sampling_error(spark, folder):
    oracle = BruteForceOracle(folder)
    estimates = rows_of(archive.estimate_archive_yield(spark, folder))
    assert sorted(row["language"] for row in estimates) == list(DEFAULT_LANGUAGES)
    for row in estimates:
        num_listed, accepted_files = len(oracle.listed([row["language"]])), oracle.kept(
            [row["language"]]
        )
        assert row["listed"] == num_listed
        assert abs(row["sampled"] - num_listed / 5) <= 2 * math.sqrt(num_listed)
        assert abs(row["est_records"] - len(accepted_files)) <= 9 * math.sqrt(
            len(accepted_files)
        )
        token_l2_norm = math.hypot(*(file["num_tokens"] for file in accepted_files))
        assert abs(row["est_tokens"] - tokens(accepted_files)) <= 9 * token_l2_norm


def test_sample_depends_on_seed_but_not_partitioning(spark, odd_folder):
    original = Tables(spark, odd_folder).archive()
    repartitioned = Archive(original.listing.repartition(5), original.blobs)

    def estimate(source, **options):
        return rows_of(estimate_archive_yield(source, **options).orderBy("language"))

    assert (
        estimate(original, seed=1)
        == estimate(repartitioned, seed=1)
        != estimate(original, seed=2)
    )
    for row in estimate(original, rate=1):
        accepted_files = BruteForceOracle(odd_folder).kept([row["language"]])
        assert (row["est_records"], row["est_tokens"]) == (
            len(accepted_files),
            tokens(accepted_files),
        )


def test_regression_returns_nulls_for_zero_variance_lengths(
    spark, odd_folder, as_if_large
):
    # For most counts, dividing this length and multiplying back introduces rounding error.
    tables = Tables(spark, odd_folder)
    length = lit(2**53 - 111)
    original = tables.archive()
    constant_length_archive = Archive(
        original.listing.withColumn("length_bytes", length), original.blobs
    )
    fit_df = fit_token_estimator(constant_length_archive, tables.tokenizer()).select(
        "slope", "intercept", "rmse"
    )
    assert rows_of(fit_df) == [dict.fromkeys(fit_df.columns)] * 3


def test_predicts_probability_for_every_holdout_file(spark, folder):
    predictions = rows_of(archive.predict_fetch_yield(spark, folder))
    holdout_files = [
        file for file in BruteForceOracle(folder).listed() if not crawled_early(file)
    ]
    assert_same_rows(
        [select_columns(row, *LOCATION_COLUMNS) for row in predictions],
        [select_columns(file, *LOCATION_COLUMNS) for file in holdout_files],
    )
    assert all(0 <= row["keep_probability"] <= 1 for row in predictions)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_predictions_beat_mean_baseline_without_holdout_blobs(spark, scale, tmp_path):
    oracle = BruteForceOracle(get_test_data_path(scale))
    meta_rows = [file | {"path": str(n)} for n, file in enumerate(oracle.listed())]
    train_files = [file for file in meta_rows if crawled_early(file)]
    train_ids = {file["blob_id"] for file in train_files}
    train_blobs = [
        blob for blob in oracle.table("archive_blobs") if blob["blob_id"] in train_ids
    ]
    folder = write_tables(tmp_path, archive_meta=meta_rows, archive_blobs=train_blobs)

    predictions = rows_of(archive.predict_fetch_yield(spark, folder))
    labels = [not meta_rows[int(row["path"])]["reason"] for row in predictions]
    base_rate = fmean(not file["reason"] for file in train_files)
    brier_score = fmean(
        (row["keep_probability"] - label) ** 2
        for row, label in zip(predictions, labels)
    )
    assert brier_score <= 0.8 * fmean((base_rate - label) ** 2 for label in labels)
