"""Session catalog tables, used as inputs and as published datasets.

Wherever a job accepts a table or dataset path, `table:<name>` refers to a catalog table instead.
A dataset published this way is a regular table that any tool can open by name.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, lit, timestamp_add, unix_micros
from pyspark.sql.types import StructType

from ironquarry.operators.frames import create_empty_df
from ironquarry.schemas import RECORD_SCHEMA, SchemaMismatchError, require_same_columns
from ironquarry.sources import storage
from ironquarry.sources.batch_ledger import BatchLedger, StreamBatch
from ironquarry.sources.table_files import TableFiles, to_sql_literal

TABLE_PREFIX = "table:"

# Lossless casts, as (stored type, declared type) pairs.
_ALLOWED_UPCASTS = {("tinyint", "bigint"), ("smallint", "bigint"), ("int", "bigint")}


def parse_table_name(location: str) -> str | None:
    """Return the table name from a `table:<name>` location, or None for a path."""
    return (
        location.removeprefix(TABLE_PREFIX)
        if location.startswith(TABLE_PREFIX)
        else None
    )


def conform_to_schema(df: DataFrame, schema: StructType, name: str) -> DataFrame:
    """Select the schema's columns with their declared order and types, dropping any others.

    Integers are upcast, and timestamps are converted to timestamp_ntz in UTC. Any other mismatch
    raises, since a missing or coerced column would silently change which files a build selects.
    """
    stored_types = {col_name.lower(): data_type for col_name, data_type in df.dtypes}
    columns = []
    for field in schema:
        column = col(field.name)
        type_pair = (stored_types.get(field.name), field.dataType.simpleString())
        if type_pair == ("timestamp", "timestamp_ntz"):
            epoch = lit("1970-01-01").cast(field.dataType)
            column = timestamp_add("MICROSECOND", unix_micros(column), epoch)
        elif type_pair in _ALLOWED_UPCASTS:
            column = column.cast(field.dataType)
        elif type_pair[0] != type_pair[1]:
            raise SchemaMismatchError(
                f"{name} needs {field.simpleString()}, not {type_pair[0] or 'none'}"
            )
        columns.append(column.alias(field.name))
    return df.select(*columns)


class CatalogDataset:
    """A dataset backed by the catalog table `name`. It reads as empty until the first write."""

    def __init__(
        self, spark: SparkSession, name: str, schema: StructType = RECORD_SCHEMA
    ):
        self.spark = spark
        self.name = name
        self._declared = schema

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def read(self) -> DataFrame:
        """Refresh and read the table, including rows added by other sessions."""
        if not self.exists():
            return create_empty_df(self.spark, self._declared)
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def _ledger(self) -> BatchLedger:
        return BatchLedger(TableFiles.of(self.spark, self.name))

    def has_applied(self, batch: StreamBatch) -> bool:
        """Return whether the batch was committed, completing it if a crash left it partial."""
        return self.exists() and self._ledger().settle(batch)

    def append(
        self,
        df: DataFrame,
        batch: StreamBatch | None = None,
        verify: Callable[[], None] | None = None,
    ) -> int:
        """Append rows to the table, creating it if needed, and return the number written.

        An existing table keeps its format and partitioning, and rejects mismatched columns or
        types. A failed job commits nothing. If given, `verify` is called after the rows are
        materialized to scratch storage and can abort the append by raising. A streaming `batch` is
        appended exactly once, even if it is replayed.
        """
        if batch and self.has_applied(batch):
            return 0
        expected_schema = self.read().schema
        observation = Observation()
        require_same_columns(expected_schema, df.schema)
        observed = df.select(*expected_schema.names).observe(
            observation, count("*").alias("rows")
        )
        if verify:
            observed = storage.materialize(observed, "unverified-rows")
            verify()
        if batch:
            if not self.exists():
                self.spark.catalog.createTable(self.name, schema=expected_schema)
            self._ledger().append(observed, batch)
        elif self.exists():
            observed.write.insertInto(self.name)
        else:
            observed.write.saveAsTable(self.name)
        return observation.get["rows"]

    def rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        affected: Callable[[DataFrame], DataFrame] | None = None,
    ) -> int:
        """Replace the table's rows with the result of `transform` and return the new row count.

        The result is written to a new sibling directory and the table location is then switched to
        it, so the change is atomic for readers. The old directory is not deleted. A table is a
        single directory, so it is fully rewritten regardless of `affected`. Streams that write to
        it must pause during the rewrite and can then resume where they left off.
        """
        metadata = TableFiles.of(self.spark, self.name).about
        has_flat_layout = (
            not metadata.get("partition_columns") and "num_buckets" not in metadata
        )
        if (
            metadata.get("provider", "").lower() not in ("parquet", "orc")
            or not has_flat_layout
        ):
            raise ValueError(
                f"{self.name} is not Parquet or ORC without partitions and buckets"
            )

        parent_dir = storage.get_parent_path(self.spark, metadata["location"])
        target_dir = storage.TempFolder(self.spark, parent_dir, metadata["table_name"])
        try:
            self._ledger().carry_to(target_dir.path)
            existing, observation = self.read(), Observation()
            transformed = transform(existing)
            require_same_columns(existing.schema, transformed.schema)
            observed = transformed.select(*existing.columns).observe(
                observation, count("*").alias("rows")
            )
            observed.write.save(target_dir.path, metadata["provider"], "append")
        except Exception:
            target_dir.remove()
            raise
        self.spark.sql(
            f"ALTER TABLE {self.name} SET LOCATION {to_sql_literal(target_dir.path)}"
        )
        return observation.get["rows"]
