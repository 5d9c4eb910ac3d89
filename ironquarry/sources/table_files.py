"""Locate a catalog table's data files and move staged files into the table."""

import json
import uuid
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from ironquarry.sources import storage

# Placeholder for null values in partition folder names.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def to_sql_literal(text: str) -> str:
    """Quote and escape text as a Spark SQL string literal."""
    return (
        "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{") + "'"
    )


def _partition_spec_entry(folder_name: str) -> str:
    column, value = map(unquote, folder_name.split("=", 1))
    return (
        f"`{column}` = {'NULL' if value == _NULL_PARTITION else to_sql_literal(value)}"
    )


def _describe(spark: SparkSession, target: str) -> dict:
    return json.loads(spark.sql(f"DESCRIBE EXTENDED {target} AS JSON").first()[0])


@dataclass(frozen=True)
class TableFiles:
    """The data files of the file-based table `name`. `about` holds its catalog metadata."""

    spark: SparkSession
    name: str
    about: dict

    @classmethod
    def of(cls, spark: SparkSession, name: str) -> "TableFiles":
        return cls(spark, name, _describe(spark, name))

    @property
    def location(self) -> str:
        return self.about["location"]

    @property
    def format(self) -> str:
        return self.about.get("provider", "").lower()

    def stage(self, df: DataFrame, folder: str) -> None:
        """Write rows to a folder using the table's format, options, partitioning and bucketing."""
        staging_table = f"staged_{uuid.uuid4().hex}"
        location = storage.qualify_path(self.spark, folder)
        self.spark.sql(
            f"CREATE TABLE {staging_table} LIKE {self.name} LOCATION {to_sql_literal(location)}"
        )
        try:
            df.write.insertInto(staging_table)
        finally:
            self.spark.sql(f"DROP TABLE {staging_table}")

    def take_in(self, staged_path: str) -> None:
        """Move staged files into the table. After a crash, a retry moves the remaining files."""
        self._take_in(staged_path, [])
        self.spark.catalog.refreshTable(self.name)

    def _take_in(self, folder: str, partition_spec: list[str]) -> None:
        names = storage.list_names(self.spark, folder)
        if len(partition_spec) < len(self.about.get("partition_columns", [])):
            for name in (name for name in names if "=" in name):
                self._take_in(
                    f"{folder}/{name}", [*partition_spec, _partition_spec_entry(name)]
                )
        elif part_files := [name for name in names if name.startswith("part-")]:
            target = (
                self._partition_folder(partition_spec)
                if partition_spec
                else self.location
            )
            storage.make_folder(self.spark, target)
            for name in part_files:
                storage.rename(self.spark, f"{folder}/{name}", f"{target}/{name}")

    def _partition_folder(self, partition_spec: list[str]) -> str:
        """Register the partition if new, then query its location, which may be a custom path."""
        partition_clause = f"PARTITION ({', '.join(partition_spec)})"
        try:
            # With IF NOT EXISTS, the in-memory catalog resets an existing partition's location.
            self.spark.sql(f"ALTER TABLE {self.name} ADD {partition_clause}")
        except AnalysisException as error:
            if error.getCondition() != "PARTITIONS_ALREADY_EXIST":
                raise
        return _describe(self.spark, f"{self.name} {partition_clause}")["location"]
