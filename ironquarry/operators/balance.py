"""Skew-resistant joins and fan-outs.

Adaptive query execution splits join partitions by size in bytes, so it cannot detect that a few
megabytes of listing rows will fetch the same file a million times. Instead, a sketch in the query
plan detects hot keys, and their rows are salted across multiple tasks. These estimates only affect
partitioning, never the result.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    bit_or,
    broadcast,
    call_function,
    ceil,
    col,
    collect_list,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

# A key is hot if it has more than `ROWS_PER_SLICE` rows and over 1 / `MAX_HOT_KEYS` of all rows.
ROWS_PER_SLICE = 2_000
MAX_HOT_KEYS = 1 << 14

_COUNTER_BITS = 16
_TESTED_BITS = 8

_UNHASHABLE = re.compile("map<|variant")

# Maximum number of 64-bit words in a Bloom filter (about 80 MB as a broadcast hash table).
FILTER_WORDS = 1 << 21

# Compressed text below this size is not worth splitting across tasks.
_ONE_TASK_BYTES = 512 << 10


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which for a stored table is its total file size."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the session."""
    conf = rows.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or conf.get("spark.sql.shuffle.partitions"))


def can_broadcast(rows: DataFrame) -> bool:
    """Return whether `rows` fits Spark's auto-broadcast threshold, so a join needs no shuffle."""
    threshold = rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    return estimated_bytes(rows) <= threshold


def repartition_for_broadcast_join(rows: DataFrame, texts: DataFrame) -> DataFrame:
    """Repartition narrow rows before a broadcast join with `texts`.

    Based on size alone they would fit in one task, which would then decode and count every text.
    """
    if estimated_bytes(texts) < _ONE_TASK_BYTES:
        return rows
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism)


class HeavyHitters:
    """A mergeable sketch that estimates the row count or total `weight` per key in `census`.

    Each key hashes to a counter, which stores the total weight of its keys and, for several other
    hash bits, the weight of the keys with that bit set. Counters are computed per task and summed.
    A key's estimate is the minimum, over those bits, of the weight of keys sharing its bit value.
    This never underestimates and is rarely high for an infrequent key (Cormode and Muthukrishnan,
    "What's hot and what's not", 2003).

    The sketch is evaluated lazily as part of the query plan. Its heavy counters are broadcast; by
    the definition of a hot key, there are fewer than `MAX_HOT_KEYS` of them.
    """

    def __init__(
        self, census: DataFrame, keys: Sequence[str], weight: str | None = None
    ):
        self._types = {key: census.schema[key].dataType.simpleString() for key in keys}
        self._loads = census.select(
            *keys, (col(weight) if weight else lit(1)).alias("_weight")
        )
        bit_sums = (
            f"sum(getbit(_hash, {bit}) * _weight)" for bit in range(_TESTED_BITS)
        )
        counters = (
            self._hashed(self._loads)
            .groupBy("_counter")
            .agg(
                F.sum("_weight").alias("_load"),
                expr(f"array({', '.join(bit_sums)}) AS _ones"),
            )
        )
        large_counter = when(col("_load") > ROWS_PER_SLICE, struct(*counters.columns))
        slice_size = greatest(F.sum("_load") / MAX_HOT_KEYS, lit(ROWS_PER_SLICE))
        merged = counters.agg(
            collect_list(large_counter).alias("large"), slice_size.alias("_size")
        )
        self._heavy = broadcast(
            merged.select(inline("large"), "_size").where("_load > _size")
        )

    def _hashed(self, rows: DataFrame) -> DataFrame:
        # Equal values of different types, such as int and bigint, have different hashes.
        dtypes = dict(rows.dtypes)
        keys = (
            k if dtypes[k] == dtype else col(k).try_cast(dtype)
            for k, dtype in self._types.items()
        )
        key_hash = xxhash64(*keys)
        counter_index = shiftrightunsigned(key_hash, 64 - _COUNTER_BITS)
        return rows.withColumns({"_hash": key_hash, "_counter": counter_index})

    def with_slices(self, rows: DataFrame) -> DataFrame:
        """Add `_slices`, the number of salt buckets for each row's key (1 for most keys)."""
        estimates = (
            f"if(getbit(_hash, {bit}) = 1, _ones[{bit}], _load - _ones[{bit}])"
            for bit in range(_TESTED_BITS)
        )
        required_salts = expr(
            f"greatest(ceil(least({', '.join(estimates)}) / _size), 1)"
        )
        num_salts = least(required_salts, lit(8 * get_shuffle_partitions(rows))).alias(
            "_slices"
        )
        with_counters = self._hashed(rows).join(self._heavy, "_counter", "left")
        return with_counters.select(*rows.columns, num_salts)

    def hot_keys(self) -> DataFrame:
        """Return the exact set of hot keys, using a second pass that counts only candidate keys."""
        candidates = self._hashed(self._loads).join(self._heavy, "_counter")
        totals = candidates.groupBy(*self._types, "_size").agg(
            F.sum("_weight").alias("_load")
        )
        return totals.where("_load > _size").select(*self._types)


def _explode_salts() -> Column:
    return explode(sequence(lit(0), col("_slices") - 1))


def _with_salt(rows: DataFrame, num_salts: Column) -> DataFrame:
    # Salting by row position also spreads identical rows. Sorting first makes the salts
    # deterministic across task retries, regardless of input order.
    hash_cols = (
        col(c).cast("string") if _UNHASHABLE.search(dtype) else c
        for c, dtype in rows.dtypes
    )
    sorted_rows = rows.sortWithinPartitions(xxhash64(*hash_cols))
    return sorted_rows.withColumn(
        "_slice", pmod(F.hash(monotonically_increasing_id()), num_salts)
    )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    census: DataFrame | None = None,
) -> DataFrame:
    """Join potentially skewed `rows` to a `lookup` table with few rows per key.

    `how` is inner, left, left_semi or left_anti. If the lookup is too large to broadcast, its rows
    for hot keys are replicated to every salt bucket of those keys. Hot keys are detected from
    `census`, which can be a cheaper table than `rows` with all or some of the key columns.
    """
    if can_broadcast(lookup):
        return rows.join(lookup, list(keys), how)
    census = rows if census is None else census
    sketch = HeavyHitters(census, [key for key in keys if key in census.columns])
    salted = _with_salt(sketch.with_slices(rows), col("_slices")).drop("_slices")
    replicated = (
        sketch.with_slices(lookup)
        .withColumn("_slice", _explode_salts())
        .drop("_slices")
    )
    return salted.join(replicated, [*keys, "_slice"], how).drop("_slice")


def cluster_by_key(
    rows: DataFrame, key: str, census: DataFrame | None = None
) -> DataFrame:
    """Repartition and sort within partitions by `key`, salting hot keys across multiple tasks."""
    sketch = HeavyHitters(rows if census is None else census, [key])
    salted = _with_salt(sketch.with_slices(rows), col("_slices")).drop("_slices")
    repartitioned = salted.repartition(get_shuffle_partitions(rows), key, "_slice")
    return repartitioned.sortWithinPartitions(key).drop("_slice")


def _bloom_word_index(key: Column | str) -> Column:
    return pmod(xxhash64(key), lit(FILTER_WORDS))


def _bloom_bit_mask(key: Column | str) -> Column:
    positions = (
        shiftrightunsigned(xxhash64(key), shift).cast("int") for shift in (52, 58)
    )
    first, second = (
        call_function("shiftleft", lit(1).cast("long"), pos) for pos in positions
    )
    return first.bitwiseOR(second)


def bloom_filter_by_keys(
    table: DataFrame, join_keys: DataFrame, key: Column | str
) -> DataFrame:
    """Prefilter `table` before a join to `join_keys`, so most unmatched rows are never shuffled.

    Builds and broadcasts a bounded-size Bloom filter over the join keys. There are no false
    negatives. The false positive rate is 2% at ten million distinct keys and rises gradually
    beyond that.
    """
    mask = _bloom_bit_mask(key)
    words = join_keys.groupBy(_bloom_word_index(key).alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    might_match = (_bloom_word_index(key) == col("_word")) & (
        col("_bits").bitwiseAND(mask) == mask
    )
    return table.join(broadcast(words), might_match, "left_semi")


def salt_join_inputs(
    rows: DataFrame, other: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Add a `_lot` salt to both sides as an extra join key, weighting `rows` by `copies`.

    A key with a high total of `copies`, whether from one row or many, is split across several salt
    buckets. Only the rows of `other` that match such a key are replicated.
    """
    sketch = HeavyHitters(rows, [key], weight="copies")
    copies = col("copies")
    salt = col("_lot")
    num_splits = least(ceil(copies / ROWS_PER_SLICE), col("_slices"))
    split_cols = {
        "copies": floor((copies + salt) / num_splits),
        "_lot": pmod(F.hash(*rows.columns) + salt, col("_slices")),
    }
    split_rows = sketch.with_slices(rows).withColumn(
        "_lot", explode(sequence(lit(0), num_splits - 1))
    )
    replicated = sketch.with_slices(other).withColumn("_lot", _explode_salts())
    return split_rows.withColumns(split_cols).drop("_slices"), replicated.drop(
        "_slices"
    )


def rebalance_copies(rows: DataFrame) -> DataFrame:
    """Repartition narrow rows evenly across cores, splitting rows with a high `copies` count."""
    copies = col("copies")
    offsets = sequence(lit(0), copies - 1, lit(ROWS_PER_SLICE))
    return (
        rows.withColumn("_start", explode(offsets))
        .withColumn("copies", least(copies - col("_start"), lit(ROWS_PER_SLICE)))
        .drop("_start")
        .repartition(rows.sparkSession.sparkContext.defaultParallelism)
    )


def salted_payload_join(rows: DataFrame, payloads: DataFrame, key: str) -> DataFrame:
    """Join rows weighted by `copies` to the single payload for their key, salting hot keys."""
    if can_broadcast(payloads):
        return rebalance_copies(rows).join(broadcast(payloads), key)
    salted, replicated = salt_join_inputs(rows, payloads, key)
    return salted.join(replicated.hint("shuffle_merge"), [key, "_lot"]).drop("_lot")


def explode_copies(rows: DataFrame) -> DataFrame:
    """Repeat each row `copies` times without a shuffle."""
    copy = explode(array_repeat(lit(0), col("copies").cast("int")))
    return rows.withColumn("_copy", copy).drop("_copy", "copies")
