"""Tests for physical plan properties that determine how jobs scale to large tables."""

import re

import pytest

from ironquarry.operators.archive import ingest_archive
from ironquarry.operators.repos import ingest_repos
from ironquarry.operators.uploads import accepted_records
from ironquarry.queries.catalog import QUERIES
from ironquarry.sources.tables import Tables
from tests.support import POLICY, get_plan_nodes, get_executed_plan, count_shuffles

pytestmark = pytest.mark.usefixtures("as_if_large")


def test_repo_ingestion_avoids_python_udfs_and_recomputation(spark, odd_folder):
    plan = get_executed_plan(ingest_repos(Tables(spark, odd_folder).repos(), POLICY))
    assert "Python" not in plan
    assert plan.count("unbase64") == 1
    assert plan.count("regexp_extract_all") == 2
    assert "LessThan(size,2000000)" in plan
    assert re.search("WindowGroupLimit .* Partial", plan)


def test_ingestion_planning_triggers_no_spark_jobs(spark, odd_folder):
    tables = Tables(spark, odd_folder)
    tracker = spark.sparkContext.statusTracker()

    def run_marker_job():
        spark.range(0, 1, 1, 1).collect()
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return max(tracker.getJobIdsForGroup())

    previous_job_id = run_marker_job()
    get_executed_plan(
        ingest_repos(tables.repos(), POLICY).union(ingest_archive(tables.archive()))
    )
    assert run_marker_job() == previous_job_id + 1


def test_only_ambiguous_lines_reach_python_udf(spark, odd_folder, settings):
    settings("spark.sql.adaptive.enabled", "false")
    parsed_df = QUERIES["read_jsonl"](spark, odd_folder)
    assert len(parsed_df.collect()) > 90
    (python_node,) = (
        node for node in get_plan_nodes(parsed_df) if "Python" in node.nodeName()
    )
    assert "Filter" in python_node.child().toString()
    assert 0 < python_node.metrics().apply("pythonNumRowsReceived").value() < 10

    regular_lines = (
        Tables(spark, odd_folder).read("upload_lines").where("upload_id < 10")
    )
    assert "Python" not in get_executed_plan(accepted_records(regular_lines))


@pytest.mark.parametrize(
    "rows_per_slice", [4, 2_000], ids=["many-copies", "few-copies"]
)
def test_contents_are_shuffled_once(spark, odd_folder, monkeypatch, rows_per_slice):
    monkeypatch.setattr("ironquarry.operators.balance.ROWS_PER_SLICE", rows_per_slice)
    records = ingest_repos(Tables(spark, odd_folder).repos(), POLICY)
    assert count_shuffles(records, "content", "bytes") == 1


@pytest.mark.parametrize(
    "name",
    [
        "union_sources",
        "repo_rejects",
        "repo_filter_funnel",
        "missed_suffix_yield",
        "unlisted_extension_yield",
    ],
)
def test_payloads_are_pruned_before_shuffle(
    spark, odd_folder, name, settings, monkeypatch
):
    settings("spark.sql.adaptive.enabled", "false")
    monkeypatch.setattr("ironquarry.operators.balance.FILTER_WORDS", 2)
    shuffles = []
    for node in get_plan_nodes(QUERIES[name](spark, odd_folder)):
        has_payload = re.search(r"\b(content|data)#", node.output().toString())
        if node.nodeName() == "Exchange" and has_payload:
            shuffles.append(node.toString())
    assert shuffles and all(
        re.search("BroadcastHashJoin .* LeftSemi", plan) for plan in shuffles
    )


def test_archive_ingestion_shuffles_compressed_blobs_once_and_no_text(
    spark, odd_folder
):
    records = ingest_archive(Tables(spark, odd_folder).archive())
    plan = get_executed_plan(records)
    assert plan.count("ArrowEvalPython") == 1
    assert "In(language, [COBOL,REXX,RPGLE])" in plan
    assert "visit_date" not in plan
    assert count_shuffles(records, "data") == 1
    assert count_shuffles(records, "content", "text", "read") == 0


@pytest.mark.parametrize(
    "name", ["reconcile_blob_store", "check_repo_tables", "validate_uploads"]
)
def test_validation_queries_do_not_shuffle_payloads(spark, odd_folder, name):
    payload_columns = ("data", "content", "bytes", "line_text", "object")
    assert count_shuffles(QUERIES[name](spark, odd_folder), *payload_columns) == 0


@pytest.mark.parametrize(
    "name",
    [
        "license_conflicts",
        "most_copied_contents",
        "corpus_composition",
        "attribution_manifest",
    ],
)
def test_metadata_reports_do_not_read_content_column(spark, odd_folder, name):
    assert "content:string" not in get_executed_plan(QUERIES[name](spark, odd_folder))


@pytest.mark.parametrize(
    "name",
    ["build_stats", "top_repos_by_tokens", "corpus_repeated_contents", "release_diff"],
)
def test_build_reports_decode_each_source_once(spark, odd_folder, name):
    plan = get_executed_plan(QUERIES[name](spark, odd_folder))
    assert plan.count("ArrowEvalPython") == plan.count("unbase64") == 1
    assert not re.search("Cartesian|NestedLoop", plan)


@pytest.mark.parametrize(
    "name",
    [
        "dedup_lost_contents",
        "license_conflicts",
        "license_rule_audit",
        "missed_suffix_yield",
        "repo_filter_funnel",
        "top_repos_by_tokens",
    ],
)
def test_ranking_windows_apply_group_limit_before_shuffle(spark, odd_folder, name):
    plan = get_executed_plan(QUERIES[name](spark, odd_folder))
    window_count = plan.count("Window [row_number()")
    assert window_count == len(re.findall("WindowGroupLimit .* Partial", plan)) > 0
