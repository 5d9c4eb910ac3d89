"""Aggregate tables maintained incrementally from streaming input.

The stored table is the only state. There is no watermark, so late-arriving rows are always counted.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from ironquarry.functions.languages import (
    ARCHIVE_EXTENSIONS,
    Extensions,
    Languages,
    normalize_languages,
)
from ironquarry.operators.gate import DEFAULT_QUALITY_GATE, OUTCOMES, Gate
from ironquarry.reports.archive import daily_archive_counts
from ironquarry.sources.blob_store import BlobStore
from ironquarry.sources.dataset import Dataset, StreamBatch, Transform
from ironquarry.sources.tables import Archive
from ironquarry.streaming.arrivals import for_each_batch


class KeyedTable:
    """A dataset with one row per key, where `fold` merges rows that share a key.

    Small tables are rewritten on every upsert. Large tables use merge-on-read to avoid a full
    rewrite per batch: changes are appended as deltas, then compacted once they reach half the
    base row count or span `max_folders` directories.
    """

    def __init__(
        self,
        dataset: Dataset,
        fold: Transform,
        small_rows: int = 100_000,
        max_folders: int = 64,
    ):
        self.dataset = dataset
        self.fold = fold
        self.small_rows = small_rows
        self.max_folders = max_folders

    def has_applied(self, batch: StreamBatch) -> bool:
        return self.dataset.manifest().has_applied(batch)

    def upsert(self, changes_df: DataFrame, batch: StreamBatch) -> None:
        """Merge a batch's rows into the table, unless the batch was already applied."""
        base_count, *delta_counts = list(self.dataset.manifest().folders.values()) or [
            0
        ]
        if (
            base_count <= max(self.small_rows, 2 * sum(delta_counts))
            or len(delta_counts) >= self.max_folders
        ):
            self.dataset.rewrite(
                lambda existing_df: self.fold(existing_df.unionByName(changes_df)),
                batch,
            )
        else:
            self.dataset.append(self.fold(changes_df), batch)

    def read(self) -> DataFrame:
        """Return one row per key as of the last committed batch."""
        manifest = self.dataset.manifest()
        df = self.dataset.read(manifest.version)
        return self.fold(df) if len(manifest.folders) > 1 else df


def _select_best_locations(places: DataFrame) -> DataFrame:
    copies = F.sum("copies").alias("copies")
    per_path = places.groupBy("id", "path").agg(
        F.min("repo_name").alias("repo_name"), copies
    )
    per_id = per_path.groupBy("id").agg(
        F.max(struct("path", "repo_name")).alias("best"), copies
    )
    return per_id.select("id", "best.repo_name", "best.path", "copies")


def winners_table(spark: SparkSession, root: str) -> KeyedTable:
    """Return the canonical location table maintained by `stream_dedup_winners`."""
    schema = StructType.fromDDL("id string, repo_name string, path string, copies long")
    return KeyedTable(Dataset(spark, root, schema), _select_best_locations)


def stream_dedup_winners(
    files: DataFrame, table: str, checkpoint: str
) -> DataStreamWriter:
    """Maintain the canonical location and copy count of each content id in a streaming listing."""
    locations_df = files.where(col("id").isNotNull()).withColumn(
        "copies", lit(1).cast("long")
    )
    return for_each_batch(
        locations_df, checkpoint, winners_table(files.sparkSession, table).upsert
    )


def _sums_table(
    spark: SparkSession, root: str, count_cols: Sequence[str], **key_types: str
) -> KeyedTable:
    """Return a table that sums `count_cols` by key. `key_types` maps key columns to SQL types."""

    def sum_by_key(df: DataFrame) -> DataFrame:
        return df.groupBy(*key_types).agg(
            *(F.sum(name).alias(name) for name in count_cols)
        )

    schema_ddl = ", ".join(
        map(" ".join, (key_types | dict.fromkeys(count_cols, "long")).items())
    )
    return KeyedTable(Dataset(spark, root, StructType.fromDDL(schema_ddl)), sum_by_key)


def archive_stats_table(spark: SparkSession, root: str) -> KeyedTable:
    """Return the cumulative `archive_ingest_stats` table maintained by `stream_archive_ingest`."""
    return _sums_table(spark, root, ["listed", *OUTCOMES], language="string")


def repo_stats_table(spark: SparkSession, root: str) -> KeyedTable:
    """Return the cumulative `repo_ingest_stats` table maintained by `stream_repo_ingest`."""
    return _sums_table(
        spark, root, ["candidates", "undecodable", "failed_gate", "skipped", "kept"]
    )


def daily_counts_table(spark: SparkSession, root: str) -> KeyedTable:
    """Return the table maintained by `stream_daily_archive_counts`."""
    count_cols = ["listed", "no_content", "kept", "tokens"]
    return _sums_table(spark, root, count_cols, visit_day="date", language="string")


def stream_daily_archive_counts(
    listing: DataFrame,
    blobs: BlobStore,
    table: str,
    checkpoint: str,
    languages: Languages = None,
    gate: Gate = DEFAULT_QUALITY_GATE,
    extensions: Extensions = ARCHIVE_EXTENSIONS,
) -> DataStreamWriter:
    """Maintain a running crawl's listed, unreadable and kept file counts by day and language."""
    languages, counts_table = normalize_languages(languages), daily_counts_table(
        listing.sparkSession, table
    )

    def count_batch(batch_df: DataFrame, batch: StreamBatch) -> None:
        archive = (
            Archive(batch_df, blobs, extensions).of_languages(languages).narrowed()
        )
        counts_table.upsert(daily_archive_counts(archive, languages, gate), batch)

    return for_each_batch(listing, checkpoint, count_batch)
