"""An extendible hash index of distinct texts, stored as Parquet files in a shared folder.

The leading bits of a text's key select a directory slot, which points to a bucket. A bucket that
would exceed its capacity is split on the next bit, and the directory doubles if the bucket is
already at the global depth (Fagin et al., "Extendible hashing", 1979). Each task handles one key
range. Hash collisions are resolved by chaining and byte comparison, so they cost time but never
merge two different texts.

Adding texts rewrites only the affected buckets, into a new generation of files. A generation is
committed once its manifest exists, so a failed job leaves the index unchanged. The manifest also
records a fingerprint of each batch, which makes reruns idempotent.
"""

import base64
import hashlib
import json
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass, replace
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    count,
    expr,
    least,
    lit,
    posexplode,
    shiftleft,
    shiftright,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from ironquarry.functions.batches import CHUNK_BYTES
from ironquarry.llm.sharing import broadcast_object
from ironquarry.llm.texts import map_texts, text_or_empty
from ironquarry.operators.balance import get_shuffle_partitions
from ironquarry.operators.frames import create_empty_df, union_sources
from ironquarry.sources import storage

KEY_BITS = 63

# The directory is broadcast at five bytes a slot. Buckets at this depth grow instead of splitting.
MAX_DEPTH = 24

# Extra key bits resolved by each pass that measures bucket sizes to plan splits.
_CENSUS_BITS = 8

_ENTRY_SCHEMA = pa.schema(
    {"key": "int64", "text": "binary", "copies": "int64", "last_id": "int64"}
)
_PAGE_SCHEMA = _ENTRY_SCHEMA.append(pa.field("sha256", "binary")).append(
    pa.field("bytes", "int64")
)
_BUCKET_FIELD = pa.field("bucket", "int64")
_ENTRY_OVERHEAD = 64

_BUCKET_DEPTH_SQL = "(length(bin(bucket)) - 1)"


def _normalize_texts(texts: pa.Array) -> list[bytes]:
    return pc.ascii_lower(texts).cast(pa.large_binary()).to_pylist()


@dataclass(frozen=True)
class IndexLayout:
    """The bucket capacity in bytes and the number of hash bits used in a key."""

    bucket_bytes: int = 16 << 20
    hash_bits: int = KEY_BITS

    def key(self, text: bytes) -> int:
        return (
            xxhash.xxh3_64_intdigest(text)
            >> 64 - self.hash_bits
            << KEY_BITS - self.hash_bits
        )

    def address(self, text: Column | str) -> Column:
        """Return a struct with the `key`, `sha256` and `bytes` of each text's index entry."""

        def compute_addresses(texts: pa.Array) -> pa.Array:
            rows = [
                (self.key(text), *_digest_and_size(text))
                for text in _normalize_texts(texts)
            ]
            return pa.array(
                rows, pa.struct(map(_PAGE_SCHEMA.field, ("key", "sha256", "bytes")))
            )

        return map_texts(
            text, compute_addresses, "struct<key: long, sha256: binary, bytes: long>"
        )


def _digest_and_size(text: bytes) -> tuple[bytes, int]:
    return hashlib.sha256(text).digest(), len(text) + _ENTRY_OVERHEAD


def _bucket_depths(buckets: np.ndarray) -> np.ndarray:
    return np.frexp(buckets)[1].astype(np.int64) - 1


def _bucket_partitions(buckets: np.ndarray, num_partitions: int) -> np.ndarray:
    return (buckets * num_partitions >> _bucket_depths(buckets)) - num_partitions


@dataclass(frozen=True)
class Directory:
    """Maps each slot to its bucket's local depth and the generation storing it (0 if none).

    A bucket id is a 1 bit followed by the bucket's key prefix, so bucket 1 covers all keys and
    bucket b splits into 2b and 2b + 1.
    """

    depths: np.ndarray
    generations: np.ndarray

    @staticmethod
    def empty() -> "Directory":
        return Directory(np.zeros(1, np.int8), np.zeros(1, "<i4"))

    @staticmethod
    def from_text(text: str) -> "Directory":
        data = zlib.decompress(base64.b64decode(text))
        slots = len(data) // 5
        return Directory(
            np.frombuffer(data[:slots], np.int8), np.frombuffer(data[slots:], "<i4")
        )

    def as_text(self) -> str:
        compressed = zlib.compress(self.depths.tobytes() + self.generations.tobytes())
        return base64.b64encode(compressed).decode()

    @property
    def depth(self) -> int:
        return len(self.depths).bit_length() - 1

    def split(self, buckets: np.ndarray) -> "Directory":
        """Return a copy with `buckets` split, parents first, doubling the directory as needed."""
        depths = self.depths.copy()
        generations = self.generations
        for depth, prefixes in self._by_depth(buckets):
            if len(depths) == 1 << depth:
                depths = np.repeat(depths, 2)
                generations = np.repeat(generations, 2)
            depths.reshape(1 << depth, -1)[prefixes] = depth + 1
        return Directory(depths, generations)

    def moved(self, buckets: np.ndarray, generation: int) -> "Directory":
        """Return a copy with `buckets` assigned to the given generation."""
        generations = self.generations.copy()
        for depth, prefixes in self._by_depth(buckets):
            generations.reshape(1 << depth, -1)[prefixes] = generation
        return Directory(self.depths, generations)

    @staticmethod
    def _by_depth(buckets: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        depths = _bucket_depths(buckets)
        return (
            (depth, buckets[depths == depth] - (1 << depth))
            for depth in np.unique(depths)
        )

    def buckets_of(self, keys: np.ndarray) -> np.ndarray:
        depths = self.depths[keys >> KEY_BITS - self.depth].astype(np.int64)
        return 1 << depths | keys >> KEY_BITS - depths

    def buckets(self, slot_mask: np.ndarray) -> np.ndarray:
        """Return the distinct bucket ids of the slots selected by `slot_mask`."""
        return np.unique(
            self.buckets_of(np.flatnonzero(slot_mask) << KEY_BITS - self.depth)
        )

    def locate(self, entries: DataFrame) -> DataFrame:
        """Add a `bucket` column by looking up each entry's `key`."""
        directory_bc = broadcast_object(entries.sparkSession, self)

        def lookup_buckets(keys: pa.Array) -> pa.Array:
            return pa.array(directory_bc.value.buckets_of(keys.to_numpy()))

        return entries.withColumn("bucket", arrow_udf(lookup_buckets, "long")("key"))


def _null_safe_max(left: int | None, right: int | None) -> int | None:
    return right if left is None or (right is not None and right > left) else left


def _preaggregate_entries(
    docs: DataFrame, layout: IndexLayout, directory: Directory
) -> DataFrame:
    """Aggregate duplicate texts within each Arrow batch to reduce shuffle volume."""
    directory_bc = broadcast_object(docs.sparkSession, directory)

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stats_by_text = {}
            for text, doc_id in zip(
                _normalize_texts(batch["text"]), batch["doc_id"].to_pylist()
            ):
                copies, last_id = stats_by_text.get(text, (0, None))
                stats_by_text[text] = copies + 1, _null_safe_max(last_id, doc_id)
            entries = (
                (layout.key(text), text, *stats)
                for text, stats in stats_by_text.items()
            )
            for entry_batch in _to_record_batches(entries, _ENTRY_SCHEMA):
                buckets = directory_bc.value.buckets_of(entry_batch["key"].to_numpy())
                yield entry_batch.append_column(_BUCKET_FIELD, pa.array(buckets))

    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    return texts.mapInArrow(
        combine, from_arrow_schema(_ENTRY_SCHEMA.append(_BUCKET_FIELD))
    )


def _merge_chains(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for (bucket, key), key_rows in groupby(rows, itemgetter(0, 1)):
        chain = []
        for _, _, text, copies, last_id in key_rows:
            for entry in chain:
                if entry[0] == text:
                    entry[1:] = entry[1] + copies, _null_safe_max(entry[2], last_id)
                    break
            else:
                chain.append([text, copies, last_id])
        yield from (
            (key, *entry, *_digest_and_size(entry[0]), bucket) for entry in chain
        )


def _to_record_batches(
    entries: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, buffer_bytes = [], 0
    for entry in entries:
        buffer.append(entry)
        buffer_bytes += len(entry[1]) + _ENTRY_OVERHEAD
        if buffer_bytes >= CHUNK_BYTES:
            yield pa.record_batch(list(zip(*buffer)), schema=schema)
            buffer, buffer_bytes = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer)), schema=schema)


class Generation(NamedTuple):
    """Metadata for one commit: its subfolder, partition count and batch fingerprint."""

    folder: str
    owners: int
    batch: str


def _batch_fingerprint(addresses: DataFrame) -> str:
    """Return an order-independent fingerprint of the rows."""
    hashes = xxhash64(*addresses.columns).cast("decimal(38, 0)")
    return "{}:{}".format(*addresses.agg(count("*"), F.sum(hashes)).first())


@dataclass(frozen=True)
class HashIndex:
    """A snapshot of the index at its last generation. A folder supports only one writer at a time.

    The driver holds the directory but no bucket contents.
    """

    spark: SparkSession
    folder: str
    layout: IndexLayout
    directory: Directory
    generations: tuple[Generation, ...]

    @staticmethod
    def open(
        spark: SparkSession, folder: str, layout: IndexLayout = IndexLayout()
    ) -> "HashIndex":
        """Load the latest generation in `folder`, or return an empty index with `layout`."""
        manifests = [
            name for name in storage.list_names(spark, folder) if name.endswith(".json")
        ]
        if not manifests:
            return HashIndex(spark, folder, layout, Directory.empty(), ())
        manifest = json.loads(storage.read_text(spark, f"{folder}/{manifests[-1]}"))
        directory = Directory.from_text(manifest["directory"])
        generations = tuple(map(Generation._make, manifest["generations"]))
        return HashIndex(
            spark, folder, IndexLayout(**manifest["layout"]), directory, generations
        )

    def entries(self) -> DataFrame:
        """Return one (key, text, copies, last_id, sha256, bytes) row per distinct text."""
        if len(self.generations) == 1:
            return self._read([self.generations[0].folder])
        return self._entries_in(self.directory.generations > 0)

    def _read(self, folders: list[str]) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, from_arrow_schema(_PAGE_SCHEMA))
        paths = (storage.literal_path(f"{self.folder}/{name}") for name in folders)
        reader = self.spark.read.schema(from_arrow_schema(_PAGE_SCHEMA))
        return reader.parquet(*paths, recursiveFileLookup=True)

    def _entries_in(self, slot_mask: np.ndarray) -> DataFrame:
        """Read the entries of the selected slots, skipping those superseded by later generations."""
        slot_gens = self.directory.generations * slot_mask
        shift = KEY_BITS - self.directory.depth
        if not slot_gens.any():
            return self._read([])
        scans = []
        for gen_id in np.unique(slot_gens[slot_gens > 0]).tolist():
            folder, num_partitions, _ = self.generations[gen_id - 1]
            partitions = np.unique(
                _bucket_partitions(
                    self.directory.buckets(slot_gens == gen_id), num_partitions
                )
            )
            existing_names = set(
                storage.list_names(self.spark, f"{self.folder}/{folder}")
            )
            paths = [
                f"{folder}/owner={n}"
                for n in partitions
                if f"owner={n}" in existing_names
            ]
            scans.append(self._read(paths).withColumn("generation", lit(gen_id)))
        slot_gens_bc = self.spark.sparkContext.broadcast(slot_gens)

        def lookup_generations(keys: pa.Array) -> pa.Array:
            return pa.array(slot_gens_bc.value[keys.to_numpy() >> shift])

        is_current = arrow_udf(lookup_generations, "int")("key") == col("generation")
        return union_sources(scans).where(is_current).drop("generation")

    def add(self, docs: DataFrame, addresses: DataFrame) -> "HashIndex":
        """Upsert (doc_id, text) rows as a new generation and return the updated index.

        `addresses` is a materialized table of their ids and `IndexLayout.address` fields. Splits
        are planned from it, so each text is shuffled only once, directly to the partition of its
        final bucket. Adding exactly the same batch again is a no-op.
        """
        fingerprint = _batch_fingerprint(addresses)
        if any(fingerprint == generation.batch for generation in self.generations):
            return self
        affected = (
            self.directory.locate(addresses)
            .select("bucket")
            .distinct()
            .toArrow()["bucket"]
        )
        if not len(affected):
            return self
        gen_id = len(self.generations) + 1
        directory = self.directory.moved(affected.to_numpy(), gen_id)
        existing = self._entries_in(directory.generations == gen_id)
        sizes = (
            addresses.select("key", "bytes")
            .union(existing.select("key", "bytes"))
            .distinct()
        )
        directory = self._split_overfull(directory, sizes)

        incoming = _preaggregate_entries(docs, self.layout, directory)
        entries = incoming.union(directory.locate(existing.select(_ENTRY_SCHEMA.names)))
        # A power of two aligns partitions with bucket boundaries and gives them equal key ranges.
        num_buckets = len(directory.buckets(directory.generations == gen_id))
        num_partitions = (
            1 << (min(num_buckets, get_shuffle_partitions(entries)) - 1).bit_length()
        )
        new_gen = Generation(
            self._write(entries, num_partitions), num_partitions, fingerprint
        )
        return replace(
            self, directory=directory, generations=(*self.generations, new_gen)
        )._saved()

    def _split_overfull(self, directory: Directory, sizes: DataFrame) -> Directory:
        """Split buckets until they fit or reach the depth limit. Only overfull ids are collected."""
        max_depth = min(MAX_DEPTH, self.layout.hash_bits)
        capacity = self.layout.bucket_bytes
        key_prefix = expr(
            f"shiftright(key, {KEY_BITS - _CENSUS_BITS} - {_BUCKET_DEPTH_SQL})"
        )
        sub_bucket = shiftleft("bucket", _CENSUS_BITS) + key_prefix % (
            1 << _CENSUS_BITS
        )
        ancestors = array(
            *(shiftright("part", bits) for bits in range(_CENSUS_BITS + 1))
        )
        # A single text cannot be split, so cap its size at the bucket capacity.
        load = F.sum(least("bytes", lit(capacity))).alias("load")
        while True:
            overfull = (
                directory.locate(sizes)
                .groupBy(sub_bucket.alias("part"))
                .agg(load)
                .select("load", posexplode(ancestors).alias("height", "bucket"))
                .groupBy("height", "bucket")
                .agg(F.sum("load").alias("load"))
                .where((col("load") > capacity) & (col("bucket") < 1 << max_depth))
                .select("bucket", (col("height") == 0).alias("is_unsettled"))
                .toArrow()
            )
            directory = directory.split(overfull["bucket"].to_numpy())
            if not pc.any(overfull["is_unsettled"]).as_py():
                return directory

    def _write(self, entries: DataFrame, num_partitions: int) -> str:
        """Partition entries by bucket range, merge duplicates and write one file per partition."""
        partition_id = expr(
            f"shiftright(bucket * {num_partitions}, {_BUCKET_DEPTH_SQL}) - {num_partitions}"
        ).cast("int")
        schema = _PAGE_SCHEMA.append(_BUCKET_FIELD)

        def merge_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _to_record_batches(_merge_chains(batches), schema)

        pages = (
            entries.repartitionById(num_partitions, partition_id)
            .sortWithinPartitions("key")
            .select("bucket", *_ENTRY_SCHEMA.names)
            .mapInArrow(merge_partition, from_arrow_schema(schema))
            .select(*_PAGE_SCHEMA.names, partition_id.alias("owner"))
        )
        output_folder = storage.TempFolder(self.spark, self.folder, "pages")
        pages.write.parquet(
            output_folder.path, "append", partitionBy="owner", compression="zstd"
        )
        return output_folder.name

    def _saved(self) -> "HashIndex":
        manifest = {
            "layout": asdict(self.layout),
            "generations": self.generations,
            "directory": self.directory.as_text(),
        }
        path = f"{self.folder}/{len(self.generations):010d}.json"
        storage.create_text(self.spark, path, json.dumps(manifest))
        return self
