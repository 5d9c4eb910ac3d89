"""Stores for the archive's gzip blobs, backed by a table or a directory."""

import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby, repeat
from typing import Protocol

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from ironquarry.functions.batches import batch_by_bytes
from ironquarry.operators.balance import (
    HeavyHitters,
    cluster_by_key,
    can_broadcast,
    lookup_join,
    bloom_filter_by_keys,
    get_shuffle_partitions,
    repartition_for_broadcast_join,
)
from ironquarry.operators.buckets import (
    get_bucket_count,
    bucketed_hash_join,
    lookup_by_keys,
    split_hot_keys,
)
from ironquarry.sources.keyed_store import KeyedStore
from ironquarry.sources.prefetch import Prefetcher

# Blob IDs come from input data, so any ID that could allow path traversal is treated as missing.
_OBJECT_NAME_PATTERN = re.compile(r"\w[\w.-]*")

ColumnTransform = Callable[[Column], Column]


class BlobStore(Protocol):
    """Looks up blobs by blob_id."""

    def fetch(
        self, df: DataFrame, listing: DataFrame, condense: ColumnTransform | None = None
    ) -> DataFrame:
        """Add each row's compressed blob as `data`, or null if it is missing from the store.

        `df` is derived from `listing`, which is cheap to scan and identifies the required blobs
        and the hot keys. If given, `condense` transforms `data` in the task that already holds
        the blob.
        """

    def narrowed_to(self, listing: DataFrame) -> "BlobStore":
        """Return a store that serves the blobs of a small listing while reading little else."""


@dataclass(frozen=True)
class BlobTable:
    """A table of (blob_id, data) with one row per blob.

    Blobs are shuffled at most once. If the table is bucketed by blob_id, as a `KeyedStore` is,
    only the blobs of hot keys move between tasks, and small key sets can use point lookups.
    """

    table: DataFrame

    def fetch(
        self, df: DataFrame, listing: DataFrame, condense: ColumnTransform | None = None
    ) -> DataFrame:
        def apply_transform(blob_df: DataFrame) -> DataFrame:
            return (
                blob_df.withColumn("data", condense(col("data")))
                if condense
                else blob_df
            )

        blobs = self.table.select("blob_id", "data")
        if get_bucket_count(blobs, "blob_id"):
            return apply_transform(_fetch_from_buckets(df, blobs, listing))
        if can_broadcast(blobs):
            df = repartition_for_broadcast_join(df, texts=blobs)
        else:
            blobs = bloom_filter_by_keys(blobs, listing, "blob_id")
        return lookup_join(df, apply_transform(blobs), ["blob_id"], census=listing)

    def narrowed_to(self, listing: DataFrame) -> "BlobTable":
        matched_blobs = lookup_by_keys(self.table, listing, "blob_id")
        return self if matched_blobs is None else BlobTable(matched_blobs)


@dataclass(frozen=True)
class LiveBlobStore:
    """A blob store that reopens the `KeyedStore` at `root` on every use.

    A `BlobTable` is a snapshot taken at creation time, so a running stream would treat any blobs
    that arrive later as missing.
    """

    root: str

    def _now(self, listing: DataFrame) -> BlobTable:
        return BlobTable(KeyedStore.open(listing.sparkSession, self.root).read())

    def fetch(
        self, df: DataFrame, listing: DataFrame, condense: ColumnTransform | None = None
    ) -> DataFrame:
        return self._now(listing).fetch(df, listing, condense)

    def narrowed_to(self, listing: DataFrame) -> BlobTable:
        return self._now(listing).narrowed_to(listing)


def _fetch_from_buckets(
    df: DataFrame, blobs: DataFrame, listing: DataFrame
) -> DataFrame:
    regular_rows, hot = split_hot_keys(
        df, blobs, "blob_id", HeavyHitters(listing, ["blob_id"])
    )
    fetched = bucketed_hash_join(regular_rows, blobs, "blob_id", "left")
    if not hot:
        return fetched
    hot_rows = hot.rows.repartition(get_shuffle_partitions(df))
    return fetched.unionByName(
        lookup_join(hot_rows, hot.payloads, ["blob_id"], census=listing)
    )


@dataclass(frozen=True)
class BlobFolder:
    """A directory of blobs named by blob_id, at a path shared by executors or a `pyarrow.fs` URI.

    Executors open blobs by name, so the directory is never listed. `prefetcher` controls
    read-ahead. Only a nonexistent blob counts as missing. Any other error that persists after
    retries fails the task, because an outage must not silently shrink the corpus. If `files` is
    set, for example to a client with its own credentials, `root` is a path in that file system.
    """

    root: str
    prefetcher: Prefetcher = Prefetcher()
    files: FileSystem | None = None

    def narrowed_to(self, listing: DataFrame) -> "BlobFolder":
        return self

    def fetch(
        self, df: DataFrame, listing: DataFrame, condense: ColumnTransform | None = None
    ) -> DataFrame:
        uri = self.root if re.match(r"\w+:/", self.root) else os.path.abspath(self.root)

        @arrow_udf("binary")
        def read_objects(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            fs, base_dir = (
                (self.files, self.root) if self.files else FileSystem.from_uri(uri)
            )
            if (
                self.prefetcher.retry(fs.get_file_info, base_dir).type
                != FileType.Directory
            ):
                raise NotADirectoryError(self.root)
            for batch in batches:
                yield from batch_by_bytes(
                    self._objects(fs, base_dir, batch.to_pylist())
                )

        data = read_objects("blob_id")
        clustered = cluster_by_key(df, "blob_id", census=listing)
        return clustered.withColumn("data", condense(data) if condense else data)

    def _objects(
        self, fs: FileSystem, base_dir: str, blob_ids: list
    ) -> Iterator[bytes | None]:
        """Yield the blob for each ID. Consecutive duplicate IDs share a single read."""
        runs = [
            (blob_id or "", len(list(group))) for blob_id, group in groupby(blob_ids)
        ]
        paths = (
            f"{base_dir}/{blob_id}" if _OBJECT_NAME_PATTERN.fullmatch(blob_id) else None
            for blob_id, _ in runs
        )
        for data, (_, run_length) in zip(self.prefetcher.read(fs, paths), runs):
            yield from repeat(data, run_length)
