"""Helpers for building small tables and comparing results."""

import math
import os
import re
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from ironquarry.functions.licenses import LicensePolicy
from ironquarry.functions.tokens import WORDS
from ironquarry.operators.gate import Gate
from ironquarry.queries.shared_sql import bind_license_keys
from ironquarry.schemas import RECORD_SCHEMA, TABLE_SCHEMAS
from ironquarry.sources.tables import LICENSES_ENV_VAR

# A few real licenses, padded with synthetic ones to a realistic list length.
LICENSE_KEYS = (
    *("mit", "apache-2.0", "isc", "unlicense", "zlib", "cc-by-4.0", "public domain"),
    *(f"house-{number}.0" for number in range(300)),
)
POLICY = LicensePolicy(LICENSE_KEYS)


def make_word_quality_gate(**limits):
    return Gate(**limits, tokenizer=WORDS)


def get_test_data_path(scale):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def make_source_file(num_lines=12, word="MOVE", line_end="\n"):
    """Return synthetic source code with three words per line."""
    return "".join(f"{word} {number} TOTAL{line_end}" for number in range(num_lines))


def make_record(**overrides):
    """Return a synthetic corpus record whose defaults pass every validation rule."""
    defaults = {
        "content": make_source_file(),
        "repo_name": "ops/payroll",
        "file_path": "src/pay.cbl",
        "language": "COBOL",
        "extension": "cbl",
        "license_type": "permissive",
        "licenses": ["MIT"],
        "host_url": "https://github.com",
        "source": "stack",
        "num_tokens": 36,
        "revision_id": "r1",
        "commit_date": "2020-02-29T10:00:00",
        "branch": "main",
    }
    return defaults | overrides


def _to_arrow_table(rows, schema):
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark, rows, schema=RECORD_SCHEMA):
    """Create a DataFrame from dicts or tuples. `schema` may also be DDL or an input table name."""
    if isinstance(schema, str):
        schema = TABLE_SCHEMAS.get(schema) or StructType.fromDDL(schema)
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def listing(spark, *blob_ids):
    defaults = {"src_encoding": "UTF-8", "language": "COBOL", "extension": "cbl"}
    return make_df(
        spark, [defaults | {"blob_id": blob_id} for blob_id in blob_ids], "archive_meta"
    )


def write_table(path, name, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, TABLE_SCHEMAS[name]), path)


def write_tables(folder, **tables):
    """Write all input tables as Parquet. Omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        write_table(f"{folder}/{name}.parquet", name, tables.get(name, []))
    return str(folder)


def rows_of(result):
    return result.toArrow().to_pylist()


def collect_column(result, column):
    return result.select(column).toArrow().column(0).to_pylist()


def largest_partition_fraction(df):
    sizes = collect_column(df.groupBy(spark_partition_id()).count(), "count")
    return max(sizes) / sum(sizes)


def run_sql(folder, sql):
    sql = bind_license_keys(
        sql, map(str.strip, os.environ[LICENSES_ENV_VAR].split(","))
    )
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def _non_float_sort_key(row):
    return repr(
        sorted((name, value) for name, value in row.items() if type(value) is not float)
    )


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, counting duplicates and allowing a float tolerance."""
    actual = actual if isinstance(actual, list) else rows_of(actual)
    actual_counts, expected_counts = (
        Counter(map(_non_float_sort_key, rows)) for rows in (actual, expected)
    )
    unexpected, missing = (
        [row[:400] for row in rows]
        for rows in (actual_counts - expected_counts, expected_counts - actual_counts)
    )
    assert (
        len(unexpected + missing) == 0
    ), f"unexpected: {unexpected[:3]}\nabsent: {missing[:3]}"
    for row, expected_row in zip(
        sorted(actual, key=_non_float_sort_key),
        sorted(expected, key=_non_float_sort_key),
    ):
        for name, value in expected_row.items():
            if type(value) is float:
                assert math.isclose(row[name], value, rel_tol=1e-8, abs_tol=1e-8), (
                    row,
                    expected_row,
                )


def assert_matches_sql(result, folder, sql):
    expected = run_sql(folder, sql)
    assert (
        result.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    assert_same_rows(result, expected.to_pylist())


def get_executed_plan(result):
    return result._jdf.queryExecution().executedPlan().toString()


def get_plan_nodes(result):
    nodes = [result._jdf.queryExecution().executedPlan()]
    for node in nodes:
        nodes += map(node.children().apply, range(node.children().size()))
    return nodes


def count_shuffles(result, *columns, step="Exchange"):
    """Count plan nodes matching `step` (shuffles by default) with any of `columns` as input."""
    mode = result.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode
    plan = result._jdf.queryExecution().explainString(mode.fromString("formatted"))
    inputs = re.findall(rf"\) (?:{step})\nInput \[\d+\]: \[(.*)\]", plan)
    assert inputs
    return sum(
        any(name.split("#")[0] in columns for name in names.split(", "))
        for names in inputs
    )
