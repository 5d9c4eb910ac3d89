"""Check each built-in query that has an exact result against its SQL or brute-force oracle."""

import base64
import inspect
from functools import cache

import pytest

from ironquarry.queries import (
    archive_sql,
    builds_sql,
    files_sql,
    publishing_sql,
    repos_sql,
)
from ironquarry.queries.catalog import QUERIES
from tests.brute_force import BruteForceOracle
from tests.support import (
    LICENSE_KEYS,
    assert_matches_sql,
    assert_same_rows,
    get_test_data_path,
    make_source_file,
    collect_column,
    write_tables,
)

SQL = {
    name.lower(): sql
    for module in (archive_sql, builds_sql, files_sql, publishing_sql, repos_sql)
    for name, sql in inspect.getmembers(module)
    if name.isupper() and name.lower() in QUERIES
}

# These queries have no single correct result. Accuracy or round-trip tests cover them elsewhere.
APPROXIMATE_QUERIES = {
    "approx_distinct_contents",
    "approx_length_quantiles",
    "estimate_archive_yield",
    "predict_fetch_yield",
    "publish_freeform_uploads",
    "publish_inferred_schema",
}

parametrize_exact_queries = pytest.mark.parametrize(
    "name", sorted(QUERIES.keys() - APPROXIMATE_QUERIES)
)
get_oracle = cache(BruteForceOracle)


def assert_query_matches_oracle(spark, name, folder):
    result = QUERIES[name](spark, folder)
    if name in SQL:
        assert_matches_sql(result, folder, SQL[name])
    else:
        assert_same_rows(result, getattr(get_oracle(folder), name)())


@parametrize_exact_queries
def test_matches_oracle_on_sample_tables(spark, name):
    assert_query_matches_oracle(spark, name, get_test_data_path("sf0.01"))


@parametrize_exact_queries
def test_matches_oracle_on_edge_cases_with_large_table_plans(
    spark, name, odd_folder, as_if_large
):
    assert_query_matches_oracle(spark, name, odd_folder)


@parametrize_exact_queries
def test_matches_oracle_on_empty_tables(spark, name, empty_folder):
    assert_query_matches_oracle(spark, name, empty_folder)


def test_all_supplied_license_keys_are_classified_as_permissive(spark, tmp_path):
    content = base64.b64encode(make_source_file().encode()).decode()
    folder = write_tables(
        tmp_path,
        repo_files=[(key, key, "a.jcl") for key in LICENSE_KEYS],
        repo_contents=[(key, content, False, 1) for key in LICENSE_KEYS],
        repo_licenses=[(key, f" {key.upper()}") for key in LICENSE_KEYS],
    )
    expected = [
        ("classify_license", "license_type", "permissive"),
        ("build_corpus", "license_type", "permissive"),
        ("license_rule_audit", "matched_by", "key"),
    ]
    for name, column, value in expected:
        assert collect_column(QUERIES[name](spark, folder), column) == [value] * len(
            LICENSE_KEYS
        )
