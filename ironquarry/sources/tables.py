"""Readers that load the input tables with their declared schemas."""

import os
from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, upper

from ironquarry.functions.charsets import find_codec
from ironquarry.functions.json_lines import STRICT_JSON_OPTIONS
from ironquarry.functions.languages import (
    ARCHIVE_EXTENSIONS,
    REPO_EXTENSIONS,
    Extensions,
    Languages,
    extension_matches_language,
    normalize_languages,
)
from ironquarry.functions.licenses import LicensePolicy, parse_license_keys
from ironquarry.functions.tokens import MergeTokenizer, ModelTokenizer
from ironquarry.operators.frames import create_empty_df, union_sources
from ironquarry.schemas import ARCHIVE_META_SCHEMA, TABLE_SCHEMAS
from ironquarry.sources import catalog, storage
from ironquarry.sources.blob_store import BlobStore, BlobTable, LiveBlobStore
from ironquarry.sources.keyed_store import KeyedStore

# Optional environment variable holding a comma-separated list of permissive license names.
LICENSES_ENV_VAR = "IRONQUARRY_PERMISSIVE_LICENSES"

# Join key for each table that holds large payloads.
PAYLOAD_KEYS = {"archive_blobs": "blob_id", "repo_contents": "id"}

REPO_TABLES = ("repo_files", "repo_contents", "repo_licenses")

# By default, the JSON reader turns a malformed line into a row of nulls.
_READER_OPTIONS = {"json": {"mode": "FAILFAST", **STRICT_JSON_OPTIONS}}


@dataclass(frozen=True)
class Archive:
    """A code archive's file listing, blob store and allowed extensions.

    Rows are classified by `folder` if the listing has that column, and by `language` otherwise.
    """

    listing: DataFrame
    blobs: BlobStore
    extensions: Extensions = field(default_factory=ARCHIVE_EXTENSIONS.copy)

    def filed_under(self) -> Column:
        """Return the column used to filter and count listing rows by language."""
        return col("folder" if "folder" in self.listing.columns else "language")

    def extension_allowed(self) -> Column:
        """Return whether a row's extension is allowed for its `filed_under` language."""
        return extension_matches_language(
            self.filed_under(), col("extension"), self.extensions
        )

    def where(self, condition: Column) -> "Archive":
        """Return a copy of the archive with its listing filtered by `condition`."""
        return replace(self, listing=self.listing.where(condition))

    def of_languages(self, languages: Languages) -> "Archive":
        """Filter the archive to the given languages, matching `filed_under` exactly."""
        return self.where(self.filed_under().isin(normalize_languages(languages)))

    def narrowed(self) -> "Archive":
        """Return a copy that reads blobs by key where supported. Intended for small listings."""
        return replace(self, blobs=self.blobs.narrowed_to(self.listing))


@dataclass(frozen=True)
class RepoRules:
    """Rules for selecting repository files and decoding their contents.

    A file's recorded size must be below `max_bytes`. `content_encoding` is either base64, whose
    bytes are decoded strictly using `charset`, or plain for contents that are already text.
    """

    extensions: Extensions = field(default_factory=REPO_EXTENSIONS.copy)
    max_bytes: int = 2_000_000
    content_encoding: str = "base64"
    charset: str = "latin-1"

    def __post_init__(self):
        if self.content_encoding not in ("base64", "plain"):
            raise ValueError(
                f"contents are base64 or plain, not {self.content_encoding}"
            )
        if not find_codec(self.charset):
            raise ValueError(f"{self.charset} is not a charset")


DEFAULT_REPO_RULES = RepoRules()


@dataclass(frozen=True)
class RepoTables:
    """A public repository dump: file paths, contents by id, declared licenses and ingest rules."""

    files: DataFrame
    contents: DataFrame
    licenses: DataFrame
    rules: RepoRules = DEFAULT_REPO_RULES


@dataclass(frozen=True)
class Tables:
    """Provides access to the input tables by name, opening each only on demand.

    `root` is either a directory containing each table as `<name>.<format>`, in any format Spark
    can read, or `table:<namespace>` for a catalog namespace. `locations` overrides the location of
    individual tables with `table:<name>`, a `KeyedStore` directory, or any other path.
    """

    spark: SparkSession
    root: str
    format: str = "parquet"
    locations: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self):
        if unknown_tables := sorted(self.locations.keys() - TABLE_SCHEMAS.keys()):
            raise ValueError(
                f"there is no input table named {', '.join(unknown_tables)}"
            )

    def _location(self, name: str) -> str:
        namespace = catalog.parse_table_name(self.root)
        if namespace is None:
            return self.locations.get(name, f"{self.root}/{name}.{self.format}")
        return self.locations.get(
            name, f"{self.root}.{name}" if namespace else self.root + name
        )

    def _is_keyed(self, name: str) -> bool:
        location = self.locations.get(name)
        is_path = location is not None and catalog.parse_table_name(location) is None
        return is_path and KeyedStore.exists(self.spark, location)

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema, regardless of how it is stored."""
        schema = TABLE_SCHEMAS[name]
        location = self._location(name)
        if table_name := catalog.parse_table_name(location):
            return catalog.conform_to_schema(
                self.spark.table(table_name), schema, table_name
            )
        if self._is_keyed(name):
            return catalog.conform_to_schema(
                KeyedStore.open(self.spark, location).read(), schema, location
            )
        options = _READER_OPTIONS.get(self.format, {})
        return self.spark.read.load(
            storage.literal_path(location), self.format, schema, **options
        )

    def at(self, **locations: str) -> "Tables":
        """Return a copy with the given table locations overridden."""
        return replace(self, locations={**self.locations, **locations})

    def store_by_key(
        self, name: str, root: str, buckets: int | None = None
    ) -> "Tables":
        """Load a payload table into the `KeyedStore` at `root` and return `Tables` that use it.

        Creates the store if it does not exist. Otherwise, inserts only the missing ids.
        """
        if KeyedStore.exists(self.spark, root):
            KeyedStore.open(self.spark, root).add(self.read(name))
        else:
            KeyedStore.create(self.read(name), root, PAYLOAD_KEYS[name], buckets)
        return self.at(**{name: root})

    def blobs(self) -> BlobStore:
        """Return the archive's blob store. If backed by a `KeyedStore`, it sees later inserts."""
        blob_table = BlobTable(self.read("archive_blobs"))
        is_keyed = self._is_keyed("archive_blobs")
        return (
            LiveBlobStore(self.locations["archive_blobs"]) if is_keyed else blob_table
        )

    def archive(self, extensions: Extensions = ARCHIVE_EXTENSIONS) -> Archive:
        return Archive(self.read("archive_meta"), self.blobs(), extensions)

    def repos(self, rules: RepoRules = DEFAULT_REPO_RULES) -> RepoTables:
        return RepoTables(*map(self.read, REPO_TABLES), rules)

    def tokenizer(self) -> MergeTokenizer:
        return MergeTokenizer(self.read("tokenizer_merges"))

    def license_policy(self) -> LicensePolicy:
        """The policy in the folder's `permissive_licenses.txt`, or else in the environment."""
        path = f"{self.root}/permissive_licenses.txt"
        is_directory = catalog.parse_table_name(self.root) is None
        if is_directory and storage.exists(self.spark, path):
            return read_license_policy(self.spark, path)
        if LICENSES_ENV_VAR in os.environ:
            return LicensePolicy(parse_license_keys(os.environ[LICENSES_ENV_VAR]))
        config_sources = (
            f"{path} or ${LICENSES_ENV_VAR}" if is_directory else f"${LICENSES_ENV_VAR}"
        )
        raise FileNotFoundError(f"list the permissive licenses in {config_sources}")


def read_license_policy(spark: SparkSession, path: str) -> LicensePolicy:
    """Read a license policy from a text file of comma- or newline-separated license keys."""
    return LicensePolicy(keys=parse_license_keys(storage.read_text(spark, path)))


def read_tokenizer(spark: SparkSession, path: str) -> ModelTokenizer:
    """The tokenizer in the `tokenizer.json` that comes with a pretrained model."""
    return ModelTokenizer(spark, storage.read_text(spark, path))


def write_language_partitions(listing: DataFrame, root: str) -> None:
    """Write an archive listing to a new path, partitioned by language.

    Each task writes its own files, so language skew does not bottleneck on a single task.
    """
    listing.write.partitionBy("language").parquet(root)


def write_language_folders(listing: DataFrame, root: str) -> None:
    """Write an archive listing to a new path using the directory layout of a downloaded archive.

    Each directory name is just the uppercased language. Rows keep their original `language` value.
    """
    spark = listing.sparkSession
    listing.withColumn("folder", upper("language")).write.partitionBy("folder").parquet(
        root
    )
    for name in storage.list_names(spark, root):
        if name.startswith("folder="):
            storage.rename(
                spark, f"{root}/{name}", f"{root}/{name.removeprefix('folder=')}"
            )


def scan_language_partitions(
    spark: SparkSession, root: str, languages: Languages, format: str = "parquet"
) -> DataFrame:
    """Read the listing partitions for the given languages and add a `folder` column.

    Other partitions are pruned without being listed. Rows in a `language=<name>` directory take
    their language from the path, while rows in a plain `<name>` directory keep their stored value.
    """
    if not storage.exists(spark, root):
        raise FileNotFoundError(root)
    reader = spark.read.schema(ARCHIVE_META_SCHEMA)
    partition_dfs = []
    for name in normalize_languages(languages):
        language_by_path = {
            storage.partition_folder(root, "language", name): lit(name),
            f"{root}/{name}": col("language"),
            f"{root}/{storage.escape_partition_value(name)}": col("language"),
        }
        for path, language in language_by_path.items():
            if storage.exists(spark, path):
                df = reader.load(storage.literal_path(path), format)
                partition_dfs.append(
                    df.withColumns({"language": language, "folder": lit(name)})
                )
    empty_df = create_empty_df(spark, ARCHIVE_META_SCHEMA).withColumn(
        "folder", col("language")
    )
    return union_sources(partition_dfs or [empty_df])
