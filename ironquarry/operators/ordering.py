"""Distributed prefix sums that avoid the single-partition bottleneck of a global window."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    spark_partition_id,
)

from ironquarry.operators.balance import get_shuffle_partitions
from ironquarry.sources.storage import materialize


def _partition_prefix_sum(size: Column) -> Column:
    @arrow_udf("long")
    def exclusive_prefix_sum(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        running_total = 0
        for batch in batches:
            sizes = batch.to_numpy()
            yield pa.array(running_total + np.cumsum(sizes) - sizes)
            running_total += int(sizes.sum())

    # The result depends on row order, so the optimizer must not move or re-evaluate the UDF.
    return exclusive_prefix_sum.asNondeterministic()(size)


def with_exclusive_prefix_sum(
    df: DataFrame,
    output_col: str,
    size: Column,
    sort_keys: Sequence[Column],
    partition_keys: Sequence[Column] | None = None,
) -> DataFrame:
    """Add `output_col`, the sum of `size` over all preceding rows by `sort_keys`. Null counts as 0.

    Rows are range-partitioned in one shuffle and materialized with their per-partition prefix sums.
    Only the sizes pass through Python, and only one total per partition is collected and broadcast.
    Tied rows are accumulated one after another.

    Spark samples the sort keys to find the range boundaries. If they are wide, pass narrower
    `partition_keys` whose ordering is consistent with `sort_keys`.
    """
    size = coalesce(size.cast("long"), lit(0))
    partitioned = df.repartitionByRange(
        get_shuffle_partitions(df), *(partition_keys or sort_keys)
    )
    local_cols = {
        "_range": spark_partition_id(),
        "_size": size,
        output_col: _partition_prefix_sum(size),
    }
    local_sums = materialize(
        partitioned.sortWithinPartitions(*sort_keys).withColumns(local_cols), "ordered"
    )

    totals = (
        local_sums.groupBy("_range")
        .agg(F.sum("_size").alias("total"))
        .toArrow()
        .sort_by("_range")
    )
    sizes = totals["total"].to_numpy()
    offsets = pa.table(
        {"_range": totals["_range"], "_offset": np.cumsum(sizes) - sizes}
    )
    joined = local_sums.join(
        broadcast(df.sparkSession.createDataFrame(offsets)), "_range"
    )
    global_sums = joined.withColumn(output_col, col(output_col) + col("_offset"))
    return global_sums.drop("_range", "_size", "_offset")
