"""Deterministic, evenly sized JSON Lines shards: the same records produce the same files."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    count,
    expr,
    from_json,
    inline,
    left,
    lit,
    nullifzero,
    octet_length,
    regexp_extract,
    upper,
    when,
)
from pyspark.sql.types import StructType

from ironquarry.functions.json_lines import STRICT_JSON_OPTIONS
from ironquarry.functions.languages import Languages, normalize_languages
from ironquarry.operators.balance import explode_copies, get_shuffle_partitions
from ironquarry.operators.ordering import with_exclusive_prefix_sum
from ironquarry.schemas import RECORD_SCHEMA, REPO_SOURCE
from ironquarry.sources import storage
from ironquarry.sources.jsonl import read_numbered_lines

# Length of the content prefix sampled to determine range partition boundaries.
_SAMPLED_CHARACTERS = 256


@dataclass(frozen=True)
class ShardWriter:
    """Writes records or export rows as shards with about `target_bytes` of content each.

    The archive's `languages` sort first, in the given order, and the repository source last. Within
    each group, rows sort ascending by repo_name, file_path and the remaining record columns, with
    content last and nulls first. A row's shard number is the cumulative UTF-8 size of all preceding
    content divided by the target, so a shard exceeds the target by less than one row's content.
    `compression` is a Spark codec name.
    """

    target_bytes: int = 256 << 20
    languages: Languages = None
    compression: str = "none"

    def __post_init__(self):
        if self.target_bytes < 1:
            raise ValueError(f"a shard cannot have {self.target_bytes} bytes")

    def __call__(self, rows: DataFrame, path: str) -> None:
        """Write files whose names sort in shard order, replacing the output only on success."""
        spark = rows.sparkSession
        storage.require_replaceable(spark, path)
        parent = storage.get_parent_path(spark, path)
        partitioned, staging = (
            storage.TempFolder(spark, parent, ".draft") for _ in range(2)
        )
        try:
            with storage.passing_scratch(spark):
                # Materialize first so that the upstream plan and its observations run exactly once.
                shards_df = self._sorted_shards(storage.materialize(rows, "unsorted"))
                writer = shards_df.write.partitionBy("shard").option(
                    "maxRecordsPerFile", 0
                )
                writer.json(
                    partitioned.path, "append", self.compression, ignoreNullFields=False
                )
            _rename_shard_files(spark, partitioned.path, staging.path)
            storage.promote_staged_output(spark, staging.path, path, attic=parent)
        finally:
            partitioned.remove()
            staging.remove()

    def _order_before_content(self, columns: Sequence[str]) -> list[Column]:
        languages = lit(normalize_languages(self.languages)).cast("array<string>")
        case_variants = F.col("language"), upper("language")
        positions = (
            nullifzero(array_position(languages, col)) for col in case_variants
        )
        rank = coalesce(*positions, F.size(languages) + 1)
        if "source" in columns:
            rank = when(
                F.col("source") == REPO_SOURCE, F.size(languages) + 2
            ).otherwise(rank)
        sort_keys = (
            name
            for name in RECORD_SCHEMA.names
            if name in columns and name != "content"
        )
        return [rank, *map(F.col, sort_keys)]

    def _sorted_shards(self, rows: DataFrame) -> DataFrame:
        """Assign each row a `shard`, and sort each shard within a single partition.

        Duplicates are collapsed into one row with a count and expanded after repartitioning, so a
        heavily duplicated row can span many shards without skewing a single task.
        """
        sort_keys = self._order_before_content(rows.columns)
        content = F.col("content")
        size = coalesce(octet_length(content), lit(0)).cast("long")
        distinct_df = rows.groupBy(*rows.columns).agg(
            count("*").alias("copies"), size.alias("size")
        )
        range_keys = [*sort_keys, left(content, lit(_SAMPLED_CHARACTERS))]
        total_bytes = F.col("size") * F.col("copies")
        offsets_df = with_exclusive_prefix_sum(
            distinct_df, "start", total_bytes, [*sort_keys, content], range_keys
        )

        def copies_before(shard: str) -> str:
            """Build a SQL expression counting the copies of a row that start before `shard`."""
            gap_bytes = f"greatest({shard} * {self.target_bytes}L - start, 0)"
            return f"least(({gap_bytes} + size - 1) div size, copies)"

        first_shard, last_shard = (
            f"{offset} div {self.target_bytes}"
            for offset in ("start", "(start + rest)")
        )
        copies_in_shard = f"if(size = 0, copies, {copies_before('(shard + 1)')} - {copies_before('shard')})"
        shards_df = (
            offsets_df.withColumn("rest", total_bytes - F.col("size"))
            .withColumn(
                "shard", expr(f"explode(sequence({first_shard}, {last_shard}))")
            )
            .select("shard", *rows.columns, expr(copies_in_shard).alias("copies"))
            .where("copies > 0")
            .repartition(get_shuffle_partitions(rows), "shard")
        )
        return explode_copies(shards_df).sortWithinPartitions(
            "shard", *sort_keys, content
        )


def _rename_shard_files(spark: SparkSession, root: str, output: str) -> None:
    """Move each shard's single file from its partition folder to a name without the job ID."""
    for folder in storage.list_names(spark, root):
        if folder.startswith("shard="):
            (name,) = (
                n for n in storage.list_names(spark, f"{root}/{folder}") if n[0] != "."
            )
            shard_no = int(folder.removeprefix("shard="))
            suffix = name[name.index(".json") :]
            new_path = f"{output}/part-{shard_no:015}{suffix}"
            storage.rename(spark, f"{root}/{folder}/{name}", new_path)
    storage.create_text(spark, f"{output}/_SUCCESS", "")


def read_shards(
    spark: SparkSession, path: str, schema: StructType = RECORD_SCHEMA
) -> DataFrame:
    """Read `ShardWriter` output, adding each row's shard_no and 1-based line_no in that shard."""
    shard_no = regexp_extract("file_name", r"/part-(\d+)\.json[^/]*\z", 1).cast("long")
    parsed_row = from_json(
        "line_text", schema, {"mode": "FAILFAST", **STRICT_JSON_OPTIONS}
    )
    lines_df = read_numbered_lines(spark, path)
    return lines_df.select(
        shard_no.alias("shard_no"), "line_no", inline(array(parsed_row))
    )
