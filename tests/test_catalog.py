"""Tests for alternative input formats, named input tables and catalog-backed datasets."""

import json
from datetime import datetime

import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql.functions import assert_true, lit, timestamp_micros

from ironquarry.operators.archive import ingest_archive
from ironquarry.operators.repos import ingest_repos
from ironquarry.operators.uploads import accepted_records
from ironquarry.plans import publish, upkeep
from ironquarry.plans.trials import create_scratch_namespace
from ironquarry.queries import publishing_sql, repos_sql
from ironquarry.schemas import SchemaMismatchError
from ironquarry.sources.dataset import read_published, write_published
from ironquarry.sources.tables import REPO_TABLES, Tables
from tests.brute_force import BruteForceOracle
from tests.support import (
    POLICY,
    assert_matches_sql,
    assert_same_rows,
    make_df,
    make_record,
    collect_column,
)


@pytest.fixture
def namespace(spark, odd_folder):
    return create_scratch_namespace(Tables(spark, odd_folder))


@pytest.fixture
def name(namespace):
    return f"{namespace}.corpus"


@pytest.mark.parametrize("kind", ["orc", "json", "catalog"])
def test_all_input_formats_produce_same_records(
    spark, odd_folder, tmp_path, namespace, kind
):
    table_names = [*REPO_TABLES, "archive_meta", "archive_blobs"]
    for table, file_format in zip(
        table_names, ["json", "orc", "parquet", "orc", "parquet"]
    ):
        writer = Tables(spark, odd_folder).read(table).write
        writer = writer.option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
        if kind == "catalog":
            writer.saveAsTable(f"{namespace}.{table}", file_format)
        else:
            writer.save(f"{tmp_path}/{table}.{kind}", kind)
    catalog_tables = Tables(spark, f"table:{namespace}")
    file_tables = Tables(spark, str(tmp_path), kind)
    tables = catalog_tables if kind == "catalog" else file_tables
    assert tables.license_policy() == POLICY
    assert_matches_sql(
        ingest_repos(tables.repos(), POLICY), odd_folder, repos_sql.INGEST_REPOS
    )
    assert_same_rows(
        ingest_archive(tables.archive()), BruteForceOracle(odd_folder).ingest_archive()
    )


def test_table_overrides_are_cast_to_schema_or_rejected(spark, odd_folder):
    def read_override(table, df):
        df.createOrReplaceTempView("offered")
        return Tables(spark, odd_folder).at(**{table: "table:offered"}).read(table)

    contents_df = spark.sql(
        "SELECT 5 AS Size, 'a' AS ID, false AS binary, '' AS content, 1 AS copies"
    )
    expected_dtypes = Tables(spark, odd_folder).read("repo_contents").dtypes
    assert read_override("repo_contents", contents_df).dtypes == expected_dtypes
    for invalid_df in (
        contents_df.drop("binary"),
        contents_df.withColumn("size", lit("5")),
    ):
        with pytest.raises(SchemaMismatchError, match="offered needs"):
            read_override("repo_contents", invalid_df)

    timestamp_col = timestamp_micros(lit(7))
    expected_utc = datetime(1970, 1, 1, 0, 0, 0, 7)
    listing_df = make_df(spark, [{}], "archive_meta").withColumn(
        "visit_date", timestamp_col
    )
    assert collect_column(read_override("archive_meta", listing_df), "visit_date") == [
        expected_utc
    ]
    with pytest.raises(AnalysisException, match="repo_files"):
        Tables(spark, "table:").read("repo_files")
    with pytest.raises(ValueError, match="no input table named files"):
        Tables(spark, odd_folder).at(files="table:offered")


def test_first_write_creates_table_and_later_writes_append(spark, name, tmp_path):
    initial_records = [
        make_record(),
        make_record(content="a\x00\u2028", licenses=[]),
        make_record(licenses=None, branch=""),
    ]
    assert read_published(
        spark, f"table:{name}"
    ).isEmpty() and not spark.catalog.tableExists(name)
    assert write_published(make_df(spark, initial_records), f"table:{name}") == 3
    append_df = make_df(spark, initial_records[:1])
    assert (
        write_published(append_df.select(*append_df.columns[::-1]), f"table:{name}")
        == 1
    )
    (tmp_path / "more.jsonl").write_text(json.dumps(make_record(file_path="b")))
    assert (
        publish.publish_files(spark, f"table:{name}", str(tmp_path / "more.jsonl")) == 1
    )
    assert_same_rows(
        spark.newSession().table(name),
        [*initial_records, make_record(), make_record(file_path="b")],
    )


def test_rejected_and_failed_writes_leave_table_unchanged(spark, name, tmp_path):
    df = make_df(spark, [make_record(num_tokens=n) for n in range(40)])
    target = f"table:{name}"
    failing_df = df.repartition(4).where(assert_true(df.num_tokens < 39).isNull())
    # The second line is intentionally invalid.
    (tmp_path / "bad.jsonl").write_text('{}\n{"content": 5}')
    for expected_count in (0, 40):
        with pytest.raises(PySparkException):
            write_published(failing_df, target)
        for invalid_df in (df.drop("branch"), df.withColumn("num_tokens", lit("5"))):
            with pytest.raises(SchemaMismatchError):
                write_published(invalid_df, target)
        with pytest.raises(publish.UploadRefused):
            publish.publish_files(spark, target, str(tmp_path / "bad.jsonl"))
        assert spark.catalog.tableExists(name) == bool(expected_count)
        assert read_published(spark, target).count() == expected_count
        write_published(df, target)


def test_append_preserves_table_format_and_partitioning(spark, name):
    make_df(spark, [make_record()]).write.saveAsTable(
        name, "orc", partitionBy="language"
    )
    write_published(make_df(spark, [make_record(language="PL/I")]), f"table:{name}")
    assert_same_rows(spark.table(name), [make_record(), make_record(language="PL/I")])
    assert all(
        "/language=" in path and ".orc" in path
        for path in spark.table(name).inputFiles()
    )
    with pytest.raises(ValueError, match="without partitions"):
        upkeep.compact_published(spark, f"table:{name}")


@pytest.mark.parametrize(
    "job", ["publish_new_only", "upsert_published", "compact_published"]
)
def test_catalog_merges_and_rewrites_preserve_previous_files(
    spark, odd_folder, name, job
):
    tables = Tables(spark, odd_folder)
    target = f"table:{name}"
    write_published(tables.read("published_corpus"), target)
    snapshot_df = spark.read.parquet(*spark.table(name).inputFiles())
    if job == "compact_published":
        upkeep.compact_published(spark, target)
    else:
        getattr(publish, job)(target, accepted_records(tables.read("upload_lines")))
    assert_matches_sql(
        spark.table(name), odd_folder, getattr(publishing_sql, job.upper())
    )
    assert_matches_sql(snapshot_df, odd_folder, publishing_sql.READ_PUBLISHED)
