"""DataFrame helpers shared by operators and reports."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit, when
from pyspark.sql.types import StructType

from ironquarry.schemas import require_same_columns


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the columns of `schema`."""
    return spark.range(0).select(
        *(lit(None).cast(f.dataType).alias(f.name) for f in schema)
    )


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Like `withColumn`, but evaluate the expression once per row however often it is referenced.

    Catalyst inlines a column's expression into every filter on it. It cannot push a filter below
    the generator that produces the column, so the value is exploded from a single-element array.
    """
    return df.withColumn(name, explode(array(value)))


def union_sources(sources: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by name, preserving duplicates and filling missing columns with null."""
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), sources
    )


def merge_with_existing(existing_df: DataFrame | None, new_df: DataFrame) -> DataFrame:
    """Append `new_df` to `existing_df`, if provided. Both must have the same columns."""
    if existing_df is None:
        return new_df
    require_same_columns(existing_df.schema, new_df.schema)
    return existing_df.unionByName(new_df)


def pad_groups(df: DataFrame, column: str, values: Iterable[str]) -> DataFrame:
    """Add an otherwise null row per value so that every value appears when grouping by `column`."""
    group_keys = array(*map(lit, values)).cast("array<string>")
    placeholders = df.sparkSession.range(0, 1, 1, 1).select(
        explode(group_keys).alias(column)
    )
    return union_sources([df, placeholders])


def total(value: Column | str, condition: Column | None = None) -> Column:
    """Sum `value` over rows matching `condition`, returning 0 instead of null if none match."""
    value = col(value) if isinstance(value, str) else value
    return coalesce(
        F.sum(value if condition is None else when(condition, value)), lit(0)
    )


def count_violations(df: DataFrame, **checks: Column) -> DataFrame:
    """Compute all check aggregates in one pass and return a (check_name, violations) row for each."""
    counts = df.agg(*(count.alias(name) for name, count in checks.items()))
    return counts.unpivot([], list(checks), "check_name", "violations")
