"""Pairs each document with the next one by id, avoiding an unpartitioned window."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    from_json,
    get,
    lead,
    lit,
    percentile_approx,
    posexplode,
    when,
)

from ironquarry.operators.balance import get_shuffle_partitions


def _id_range_index(max_ids: list[int]) -> Column:
    """Count the sorted `max_ids` that are less than the row's id, using binary search."""
    bounds = from_json(lit(str(max_ids)), "array<long>")
    steps = lit(
        [1 << power for power in reversed(range(len(max_ids).bit_length() + 1))]
    )

    def advance(index: Column, step: Column) -> Column:
        is_below = get(bounds, index + step - 1) < col("doc_id")
        return when(is_below, index + step).otherwise(index)

    return aggregate(steps, lit(0), advance)


def with_next_value(docs: DataFrame, column: str = "text") -> DataFrame:
    """Return (doc_id, `column`, next), where `next` is the value at the next smaller id.

    The last row wraps around to the largest id. Ids are split into one range per shuffle partition.
    Each range also gets a copy of the document that follows its last row, so a single shuffle is
    enough and tasks stay small. Duplicate ids are ordered by `column`, null ids sort last, and a
    single row is paired with itself.
    """
    num_ranges = get_shuffle_partitions(docs)
    ids = docs.select("doc_id")
    quantiles = [i / num_ranges for i in range(1, num_ranges + 1)]
    bounds = (
        ids.agg(percentile_approx("doc_id", quantiles, 20 * num_ranges)).first()[0]
        or []
    )
    range_maxima = ids.groupBy(_id_range_index(bounds)).agg(F.max("doc_id")).collect()
    max_ids = sorted(max_id for _, max_id in range_maxima if max_id is not None)

    range_id, doc_id = col("own"), col("doc_id")
    is_max = get(from_json(lit(str(max_ids)), "array<long>"), range_id).eqNullSafe(
        doc_id
    )
    target_ranges = when(
        is_max, array(range_id, (range_id + 1) % max(len(max_ids), 1))
    ).otherwise(array(range_id))
    window = Window.partitionBy("range").orderBy("is_copy", doc_id.desc(), "value")
    return (
        docs.select(
            "doc_id", col(column).alias("value"), _id_range_index(max_ids).alias("own")
        )
        .select("doc_id", "value", posexplode(target_ranges).alias("is_copy", "range"))
        .repartitionById(num_ranges, "range")
        .withColumn("next", lead("value").over(window))
        .where(col("is_copy") == 0)
        .select("doc_id", col("value").alias(column), "next")
    )
