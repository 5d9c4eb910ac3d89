"""Joins and lookups that avoid shuffling the large values of a bucketed table.

Blobs and contents are by far the largest tables, and every build joins them by ID. Once they are
bucketed by that ID, only the narrow side of the join is shuffled to the task scanning the matching
bucket. This works for any table bucketed by a string key, including catalog tables.

A `KeyedStore` is also sorted within its buckets and stores each row's bucket ID in a hidden column,
so Parquet statistics can prune a scan to the page containing a key.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, pmod

from ironquarry.operators.balance import HeavyHitters, estimated_bytes
from ironquarry.operators.frames import union_sources
from ironquarry.sources.storage import materialize

BUCKET_COLUMN = "_bucket"

# Lookup keys are collected to the driver and embedded in the query plan.
MAX_LOOKUP_KEYS = 1 << 14

# Each row group is checked against every key in its scan, so limit a scan to a few buckets' keys.
_KEYS_PER_SCAN = 256

# One point lookup takes about as long as scanning this many bytes.
_BYTES_PER_LOOKUP = 2 << 20


class HotKeys(NamedTuple):
    """The `rows` with hot keys and the materialized `payloads` for only those keys."""

    rows: DataFrame
    payloads: DataFrame


def _get_table_metadata(table: DataFrame):
    """Return catalog metadata if the DataFrame reads a single stored table, otherwise None."""
    scans = table._jdf.queryExecution().analyzed().collectLeaves()
    if scans.size() != 1 or scans.head().nodeName() != "LogicalRelation":
        return None
    catalog_table = scans.head().catalogTable()
    return None if catalog_table.isEmpty() else catalog_table.get()


def get_bucket_count(table: DataFrame, key: str) -> int | None:
    """Return the bucket count if the source is one table bucketed only by `key`, otherwise None."""
    metadata = _get_table_metadata(table)
    if metadata is None or metadata.bucketSpec().isEmpty():
        return None
    bucket_spec = metadata.bucketSpec().get()
    return (
        bucket_spec.numBuckets()
        if bucket_spec.bucketColumnNames().mkString(",") == key
        else None
    )


def bucket_id_for_key(key: str, buckets: int) -> Column:
    """Return the bucket ID that Spark assigns to a key."""
    return pmod(F.hash(key), lit(buckets)).alias(BUCKET_COLUMN)


def _has_bucket_column(table: DataFrame) -> bool:
    return BUCKET_COLUMN in list(_get_table_metadata(table).schema().fieldNames())


def bucketed_hash_join(
    rows: DataFrame, table: DataFrame, key: str, how: str
) -> DataFrame:
    """Perform an inner or left join without shuffling or sorting the bucketed `table`.

    Each task builds a hash table from its partition of the narrow `rows` and probes it while
    streaming its bucket, so hot keys must be split out first.
    """
    repartitioned_df = rows.repartition(get_bucket_count(table, key), key)
    return repartitioned_df.hint("shuffle_hash").join(table, key, how)


class _LookupKey(NamedTuple):
    bucket: int
    literal: str


def _collect_keys(keys_df: DataFrame, table: DataFrame, key: str) -> list[_LookupKey]:
    """Collect keys as SQL literals sorted by bucket. Hex encoding avoids escaping data values."""
    arrow_table = keys_df.select(
        bucket_id_for_key(key, get_bucket_count(table, key)), F.hex(key)
    ).toArrow()
    return sorted(
        _LookupKey(bucket, "NULL" if hex_key is None else f"string(X'{hex_key}')")
        for bucket, hex_key in zip(*arrow_table.to_pydict().values())
    )


def _read_rows_by_keys(table: DataFrame, key: str, keys: list[_LookupKey]) -> DataFrame:
    # Parquet checks statistics against each OR predicate, but only against the min and max of an IN.
    predicates = [f"`{key}` = {k.literal}" for k in keys]
    if _has_bucket_column(table):
        # Each bucket spans the full key range, so a key alone would match a page per scanned bucket.
        predicates = [
            f"{BUCKET_COLUMN} = {k.bucket} AND {predicate}"
            for k, predicate in zip(keys, predicates)
        ]
    batches = [
        predicates[i : i + _KEYS_PER_SCAN]
        for i in range(0, len(predicates), _KEYS_PER_SCAN)
    ]
    scans = (table.where(" OR ".join(batch)) for batch in batches or [["false"]])
    return materialize(union_sources(scans), "looked-up")


def lookup_by_keys(table: DataFrame, keys_df: DataFrame, key: str) -> DataFrame | None:
    """Materialize the rows matching `keys_df`, reading only the Parquet pages that contain them.

    Return None if the table is not a `KeyedStore` or there are so many keys that a scan is cheaper.
    """
    if not get_bucket_count(table, key) or not _has_bucket_column(table):
        return None
    max_keys = min(
        max(estimated_bytes(table) // _BYTES_PER_LOOKUP, _KEYS_PER_SCAN),
        MAX_LOOKUP_KEYS,
    )
    keys = _collect_keys(
        keys_df.select(key).dropna().distinct().limit(max_keys + 1), table, key
    )
    return None if len(keys) > max_keys else _read_rows_by_keys(table, key, keys)


def split_hot_keys(
    rows: DataFrame, table: DataFrame, key: str, sketch: HeavyHitters
) -> tuple[DataFrame, HotKeys | None]:
    """Separate rows suited to a bucketed join from hot-key rows that would overload a task.

    The sketch is evaluated eagerly because the hot keys must be known up front to fetch their
    payloads with point lookups instead of a second scan.
    """
    keys = _collect_keys(sketch.hot_keys(), table, key)
    if not keys:
        return rows, None
    in_hot_keys = expr(f"`{key}` IN ({', '.join(k.literal for k in keys)})")
    is_hot = coalesce(in_hot_keys, col(key).isNull())
    return rows.where(~is_hot), HotKeys(
        rows.where(is_hot), _read_rows_by_keys(table, key, keys)
    )
