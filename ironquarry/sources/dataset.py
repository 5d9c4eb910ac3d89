"""A versioned Parquet dataset with atomic commits.

A plain Parquet folder exposes partial appends, and a failed overwrite leaves it empty. Here every
write goes to a new folder under `data/` and is committed by a small numbered manifest under
`versions/`. Earlier versions stay readable. Only one job writes at a time; on a version conflict
the commit fails instead of overwriting the other job's changes.
"""

import json
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import element_at, split
from pyspark.sql.types import StructType

from ironquarry.operators.frames import create_empty_df
from ironquarry.schemas import RECORD_SCHEMA, require_same_columns
from ironquarry.sources import storage
from ironquarry.sources.batch_ledger import StreamBatch
from ironquarry.sources.catalog import CatalogDataset, parse_table_name

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Manifest:
    """Metadata for one version: schema, row count per folder and last batch per stream."""

    version: int
    schema: dict
    folders: dict[str, int] = field(default_factory=dict)
    batches: dict[str, int] = field(default_factory=dict)

    def has_applied(self, batch: StreamBatch | None) -> bool:
        if batch is None or batch.stream not in self.batches:
            return False
        if batch.number < self.batches[batch.stream]:
            raise RuntimeError(
                f"the checkpoint of stream {batch.stream} is older than the dataset"
            )
        return batch.number == self.batches[batch.stream]


class Dataset:
    """A versioned dataset at `root`. Before the first write, it is empty and uses `schema`."""

    def __init__(
        self, spark: SparkSession, root: str, schema: StructType = RECORD_SCHEMA
    ):
        if parse_table_name(root) is not None:
            raise ValueError(f"this job needs a dataset in a folder, not {root}")
        self.spark = spark
        self.root = root
        self._absent = Manifest(0, schema.jsonValue())
        names = storage.list_names(spark, f"{root}/versions")
        self._latest = max(
            (int(name[:-5]) for name in names if name.endswith(".json")), default=0
        )
        if not self._latest and set(storage.list_names(spark, root)) - {
            "data",
            "versions",
        }:
            raise FileExistsError(f"{root} holds files, but no dataset")

    def _manifest_path(self, version: int) -> str:
        return f"{self.root}/versions/{version:010}.json"

    def manifest(self, version: int | None = None) -> Manifest:
        """Load the manifest for `version`, defaulting to the latest."""
        if version is None:
            while storage.exists(self.spark, self._manifest_path(self._latest + 1)):
                self._latest += 1
            version = self._latest
        if version == 0:
            return self._absent
        return Manifest(
            **json.loads(storage.read_text(self.spark, self._manifest_path(version)))
        )

    def exists(self) -> bool:
        return self.manifest().version > 0

    def has_applied(self, batch: StreamBatch) -> bool:
        return self.manifest().has_applied(batch)

    def schema(self) -> StructType:
        return StructType.fromJson(self.manifest().schema)

    def read(self, version: int | None = None) -> DataFrame:
        """Read a snapshot of a version. Later writes do not affect the returned DataFrame."""
        manifest = self.manifest(version)
        return self._scan(manifest, manifest.folders)

    def _scan(self, manifest: Manifest, folders: Collection[str]) -> DataFrame:
        schema = StructType.fromJson(manifest.schema)
        if not folders:
            return create_empty_df(self.spark, schema)
        paths = (storage.literal_path(f"{self.root}/data/{name}") for name in folders)
        return self.spark.read.schema(schema).parquet(*paths)

    def append(
        self,
        df: DataFrame,
        batch: StreamBatch | None = None,
        verify: Callable[[], None] | None = None,
        extended_schema: StructType | None = None,
    ) -> int:
        """Append rows without rewriting existing data, and return the number appended.

        `verify` runs between the write and the commit, and can raise to abort the append.
        `extended_schema` adds columns to the dataset, which are null in existing rows.
        """
        base = self.manifest()
        if base.has_applied(batch):
            return 0
        if extended_schema is not None:
            base = replace(base, schema=extended_schema.jsonValue())
        return self._commit(base, df, batch, verify)

    def rewrite(
        self,
        transform: Transform,
        batch: StreamBatch | None = None,
        affected: Transform | None = None,
    ) -> int:
        """Rewrite the dataset by applying `transform`, and return the new total row count.

        If given, `affected` selects the rows to be changed. Only folders containing those rows
        are rewritten; the rest are left in place.
        """
        base = self.manifest()
        if base.has_applied(batch):
            return sum(base.folders.values())
        to_rewrite = set(base.folders)
        if affected and len(to_rewrite) > 1:
            folder_col = element_at(split("_metadata.file_path", "/"), -2).alias(
                "_folder"
            )
            affected_df = affected(self._scan(base, to_rewrite).select("*", folder_col))
            to_rewrite = {
                name
                for (name,) in affected_df.select("_folder")
                .distinct()
                .take(len(to_rewrite))
            }
        unchanged = {
            name: count
            for name, count in base.folders.items()
            if name not in to_rewrite
        }
        rewritten_df = transform(self._scan(base, to_rewrite))
        return sum(unchanged.values()) + self._commit(
            replace(base, folders=unchanged), rewritten_df, batch
        )

    def unused_folders(self) -> list[str]:
        """List folders not referenced by the current version, for a retention policy to expire."""
        names = storage.list_names(self.spark, f"{self.root}/data")
        referenced = self.manifest().folders
        return [f"{self.root}/data/{name}" for name in names if name not in referenced]

    def _commit(
        self,
        base: Manifest,
        df: DataFrame,
        batch: StreamBatch | None,
        verify: Callable[[], None] | None = None,
    ) -> int:
        require_same_columns(StructType.fromJson(base.schema), df.schema)
        version = base.version + 1
        folder = storage.TempFolder(self.spark, f"{self.root}/data", f"v{version}")
        observation = Observation()
        try:
            observed_df = df.observe(observation, F.count("*").alias("rows"))
            observed_df.write.mode("append").parquet(folder.path)
            if verify:
                verify()
        except Exception:
            folder.remove()
            raise

        row_count = observation.get["rows"]
        if not row_count:
            folder.remove()
        folders = (
            {**base.folders, folder.name: row_count} if row_count else base.folders
        )
        batches = (
            {**base.batches, batch.stream: batch.number} if batch else base.batches
        )
        manifest = Manifest(version, base.schema, folders, batches)
        storage.create_text(
            self.spark, self._manifest_path(version), json.dumps(asdict(manifest))
        )
        return row_count


def open_dataset(
    spark: SparkSession, location: str, schema: StructType = RECORD_SCHEMA
) -> Dataset | CatalogDataset:
    """Open a dataset by path, or from the catalog if the location is `table:<name>`."""
    name = parse_table_name(location)
    return (
        Dataset(spark, location, schema)
        if name is None
        else CatalogDataset(spark, name, schema)
    )


def read_published(spark: SparkSession, location: str) -> DataFrame:
    """Read a published dataset, returning an empty DataFrame if it does not exist yet."""
    return open_dataset(spark, location).read()


def write_published(records: DataFrame, location: str) -> int:
    """Append records to a published dataset, creating it if needed, and return their count."""
    return open_dataset(records.sparkSession, location).append(records)
