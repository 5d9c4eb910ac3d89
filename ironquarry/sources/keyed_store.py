"""A Parquet table bucketed once so that later joins can avoid shuffling or fully scanning it.

It is a standard bucketed Spark table, sorted within buckets and written with small row groups and
pages. The bucketing metadata is stored alongside the data, so any session can open it by path
without a metastore. See `operators.buckets` for the joins and lookups that use this layout.

`add` appends new keys. `compact` merges the files in each bucket and splits oversized buckets,
also without a shuffle. Compaction writes a new generation and commits it with a numbered layout
file.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StringType

from ironquarry.operators.balance import (
    estimated_bytes,
    bloom_filter_by_keys,
    get_shuffle_partitions,
)
from ironquarry.operators.buckets import (
    BUCKET_COLUMN,
    bucket_id_for_key,
    lookup_by_keys,
)
from ironquarry.schemas import require_same_columns
from ironquarry.sources import storage
from ironquarry.sources.table_files import to_sql_literal

# Spark's default limit on the number of buckets.
MAX_BUCKETS = 100_000

# Joins and compactions run one task per bucket.
MAX_BUCKET_BYTES = 1 << 30

# A lookup reads a file's footer, the index of one row group, and one page of each column.
_TABLE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 4 << 20,
    "parquet.block.row.count.limit": 2048,
    "parquet.page.size": 64 << 10,
    "parquet.page.row.count.limit": 8,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": "false",
    "parquet.statistics.truncate.length": 16,
    "parquet.columnindex.truncate.length": 16,
    # On a mounted file system every seek refills a buffer. Its size only applies to new clients.
    "io.file.buffer.size": 4 << 10,
    "fs.file.impl.disable.cache": "true",
    # Treat the store's path literally, even if it contains glob characters.
    "__globPaths__": "false",
}


@dataclass(frozen=True)
class Layout:
    """Store metadata: the schema as DDL, the bucketing spec and the data subfolder."""

    columns: str
    key: str
    buckets: int
    folder: str
    generation: int = 0


def _layout_path(root: str, generation: int) -> str:
    return f"{root}/_layout-{generation}.json" if generation else f"{root}/_layout.json"


@contextmanager
def _force_bucketed_scan(spark: SparkSession) -> Iterator[None]:
    """Force one task per bucket. By default, Spark only does this for joins and aggregations."""
    conf_key = "spark.sql.sources.bucketing.autoBucketedScan.enabled"
    previous_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "false")
    try:
        yield
    finally:
        spark.conf.set(conf_key, previous_value)


@dataclass(frozen=True)
class KeyedStore:
    """A bucketed store at `root`. Only one job should write to it at a time."""

    spark: SparkSession
    root: str
    layout: Layout

    @staticmethod
    def exists(spark: SparkSession, root: str) -> bool:
        return storage.exists(spark, _layout_path(root, 0))

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> "KeyedStore":
        """Open the latest generation of the store."""
        generation = 0
        while storage.exists(spark, _layout_path(root, generation + 1)):
            generation += 1
        metadata = json.loads(storage.read_text(spark, _layout_path(root, generation)))
        return cls(spark, root, Layout(**metadata))

    @classmethod
    def create(
        cls, df: DataFrame, root: str, key: str, buckets: int | None = None
    ) -> "KeyedStore":
        """Create a store from all rows of `df`, bucketed by a string key in a one-time shuffle.

        Joins run one task per bucket, so choose about one bucket per 128 MB to 1 GB of expected
        data; the default is the session's shuffle partition count. The store is committed only
        after all rows are written.
        """
        spark = df.sparkSession
        buckets = buckets or min(get_shuffle_partitions(df), MAX_BUCKETS)
        if df.schema[key].dataType != StringType():
            raise ValueError(f"the key {key} must be a string")
        if not all(
            name.startswith(("buckets-", "."))
            for name in storage.list_names(spark, root)
        ):
            raise FileExistsError(f"{root} is not empty")
        folder = storage.TempFolder(spark, root, "buckets")
        schema_ddl = df.schema.toNullable().toDDL()
        store = cls(spark, root, Layout(schema_ddl, key, buckets, folder.name))
        return store._fill(folder, df.repartition(buckets, key))

    def _fill(self, folder: storage.TempFolder, df: DataFrame) -> "KeyedStore":
        try:
            self._insert(df)
        except Exception:
            folder.remove()
            raise
        layout_path = _layout_path(self.root, self.layout.generation)
        storage.create_text(self.spark, layout_path, json.dumps(asdict(self.layout)))
        return self

    def _require_current(self) -> None:
        if storage.exists(
            self.spark, _layout_path(self.root, self.layout.generation + 1)
        ):
            raise RuntimeError(
                f"the store at {self.root} has been compacted; open it again"
            )

    def read(self) -> DataFrame:
        """Read a snapshot of the store with its bucketing visible to the planner."""
        with self._as_table() as table_name:
            return self.spark.table(table_name).drop(BUCKET_COLUMN)

    def add(self, df: DataFrame) -> int:
        """Append one row per new non-null key, and return the number of rows added.

        Only the store's key column is read, and for a small batch only the pages that may contain
        its keys. The call is idempotent, even after a partial failure. Each call adds a file to
        every affected bucket and lookups open them all, so run `compact` after many calls.
        """
        self._require_current()
        stored_df = self.read()
        key = self.layout.key
        observation = Observation()
        require_same_columns(stored_df.schema, df.schema)
        matched_keys = lookup_by_keys(stored_df.select(key), df, key)
        existing_keys = stored_df.select(key) if matched_keys is None else matched_keys
        new_keys = (
            df.select(key).dropna().distinct().join(existing_keys, key, "left_anti")
        )
        new_keys = storage.materialize(new_keys, "new-keys")
        candidates_df = bloom_filter_by_keys(df, new_keys, key).repartition(
            self.layout.buckets, key
        )
        new_df = candidates_df.join(new_keys, key, "left_semi").dropDuplicates([key])
        self._insert(
            new_df.select(*stored_df.columns).observe(
                observation, count("*").alias("rows")
            )
        )
        return observation.get["rows"]

    def buckets_needed(self, max_bucket_bytes: int = MAX_BUCKET_BYTES) -> int:
        """Return the bucket count, doubled until the average bucket fits `max_bucket_bytes`."""
        total_bytes = estimated_bytes(self.read())
        buckets = self.layout.buckets
        while total_bytes > buckets * max_bucket_bytes and 2 * buckets <= MAX_BUCKETS:
            buckets *= 2
        return buckets

    def compact(self, buckets: int | None = None) -> "KeyedStore":
        """Rewrite the store with one file per bucket. `buckets` defaults to `buckets_needed()`.

        The new bucket count must be a multiple of the current one. Each new bucket then derives
        from a single old bucket, so one task can sort and split each bucket without a shuffle.
        The previous generation's files are retained, so concurrent readers are unaffected.
        """
        self._require_current()
        buckets = self.buckets_needed() if buckets is None else buckets
        if buckets % self.layout.buckets or not 0 < buckets <= MAX_BUCKETS:
            raise ValueError(
                f"choose a multiple of {self.layout.buckets} up to {MAX_BUCKETS:,}"
            )
        folder = storage.TempFolder(self.spark, self.root, "buckets")
        layout = replace(
            self.layout,
            buckets=buckets,
            folder=folder.name,
            generation=self.layout.generation + 1,
        )
        with _force_bucketed_scan(self.spark):
            return replace(self, layout=layout)._fill(folder, self.read())

    def unused_folders(self) -> list[str]:
        """List the folders of earlier generations, for a retention policy to expire."""
        self._require_current()
        names = set(storage.list_names(self.spark, self.root)) - {self.layout.folder}
        return [
            f"{self.root}/{name}"
            for name in sorted(names)
            if name.startswith("buckets-")
        ]

    def _insert(self, df: DataFrame) -> None:
        with self._as_table() as table_name:
            df.select(
                "*", bucket_id_for_key(self.layout.key, self.layout.buckets)
            ).write.insertInto(table_name)

    @contextmanager
    def _as_table(self) -> Iterator[str]:
        """Temporarily register the store as an external table and yield its name.

        Spark reads bucketing metadata only from its catalog. Dropping the table keeps the files.
        """
        table_name = f"keyed_store_{uuid.uuid4().hex}"
        layout = self.layout
        location = storage.qualify_path(self.spark, f"{self.root}/{layout.folder}")
        options = ", ".join(
            f"'{option}' '{value}'" for option, value in _TABLE_OPTIONS.items()
        )
        self.spark.sql(
            f"CREATE TABLE {table_name} ({layout.columns}, {BUCKET_COLUMN} int) "
            f"USING parquet OPTIONS ({options}) "
            f"CLUSTERED BY (`{layout.key}`) SORTED BY (`{layout.key}`) "
            f"INTO {layout.buckets:d} BUCKETS LOCATION {to_sql_literal(location)}"
        )
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE {table_name}")
