"""Read and write JSON Lines outputs. Each output is a folder of unordered part files."""

import re
from collections import Counter
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count_if,
    lit,
    monotonically_increasing_id,
    replace,
    url_decode,
)
from pyspark.sql.types import StructType

from ironquarry.functions.json_lines import STRICT_JSON_OPTIONS
from ironquarry.operators.balance import lookup_join
from ironquarry.operators.frames import create_empty_df, union_sources
from ironquarry.schemas import RECORD_SCHEMA
from ironquarry.sources import storage

SUFFIX = ".jsonl"

# Files that Spark and this library write to an output: part files and auxiliary non-data files.
_PART_FILE_PATTERN = re.compile(r"part-\d+.*\.json(\.(gz|bz2|deflate|lz4|snappy|zst))?")
_AUXILIARY_FILE_PATTERN = re.compile(
    r"_SUCCESS|_finished|_stream|\..+\.crc|\.(draft|replaced)-.*[0-9a-f]{32}"
)

Paths = str | Sequence[str]
Writer = Callable[[DataFrame, str], None]


def _to_path_list(paths: Paths) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def write_jsonl(rows: DataFrame, path: str) -> None:
    """Overwrite the output with one JSON object per row, including null fields."""
    storage.replace_output(
        rows, path, partial(DataFrameWriter.json, ignoreNullFields=False)
    )


def language_output_path(root: str, language: str) -> str:
    """Return the publishable output path that `write_jsonl_by_language` uses for a language."""
    return storage.partition_folder(root, "split", language + SUFFIX)


def write_jsonl_by_language(
    rows: DataFrame, root: str, languages: Sequence[str], writer: Writer | None = None
) -> dict[str, int]:
    """Overwrite the outputs of the given languages in one pass, and return their row counts.

    Outputs of other languages are unchanged. A language with no rows gets an empty output.
    A custom `writer`, such as a `ShardWriter`, writes each output from a materialized copy.
    """
    if not languages:
        return {}
    language_col = col("language")
    observation = Observation()
    counts_col = array(*(count_if(language_col == name) for name in languages))
    splits_df = (
        rows.where(language_col.isin(*languages))
        .observe(observation, counts_col.alias("rows"))
        .withColumn("split", concat(language_col, lit(SUFFIX)))
    )
    spark = rows.sparkSession
    for name in languages:
        storage.require_replaceable(spark, language_output_path(root, name))
    staging = storage.TempFolder(spark, root, ".draft")
    backup_root = storage.get_parent_path(spark, root)
    try:
        if writer:
            materialized_df = storage.materialize(splits_df.drop("split"), "splits")
            for name in languages:
                writer(
                    materialized_df.where(language_col == name),
                    language_output_path(staging.path, name),
                )
        else:
            splits_df.write.partitionBy("split").json(
                staging.path, "append", ignoreNullFields=False
            )
        counts = dict(zip(languages, observation.get["rows"]))
        for name, count in counts.items():
            staged_path = language_output_path(staging.path, name)
            if not count and not writer:
                write_jsonl(create_empty_df(spark, rows.schema), staged_path)
            storage.promote_staged_output(
                spark, staged_path, language_output_path(root, name), backup_root
            )
    finally:
        staging.remove()
    return counts


def read_output(
    spark: SparkSession, paths: Paths, schema: StructType = RECORD_SCHEMA
) -> DataFrame:
    """Read outputs written by this library. Use `read_lines` for external files."""
    reader = spark.read.options(
        mode="FAILFAST", recursiveFileLookup=True, **STRICT_JSON_OPTIONS
    )
    return reader.schema(schema).json(
        [storage.literal_path(path) for path in _to_path_list(paths)]
    )


def _require_not_hidden(path: str) -> None:
    if path.rpartition("/")[2].startswith(("_", ".")):
        raise ValueError(f"{path} has a hidden name, so Spark would skip it")


def _require_jsonl_folder(spark: SparkSession, folder: str) -> None:
    for name in storage.list_names(spark, folder):
        if _AUXILIARY_FILE_PATTERN.fullmatch(name) or _PART_FILE_PATTERN.fullmatch(
            name
        ):
            continue
        path = f"{folder}/{name}"
        _require_not_hidden(path)
        if storage.is_folder(spark, path):
            _require_jsonl_folder(spark, path)
        elif not name.endswith(SUFFIX):
            raise ValueError(f"{path} does not end in {SUFFIX}")


def require_jsonl_paths(spark: SparkSession, paths: Paths) -> None:
    """Raise for the first path that is missing, not named `*.jsonl`, or partially written.

    Folders are validated recursively, skipping Spark's part files and marker files.
    """
    if not paths:
        raise ValueError("at least one JSON Lines path is needed")
    for path in _to_path_list(paths):
        path = path.rstrip("/")
        if not storage.exists(spark, path):
            raise FileNotFoundError(path)
        if not path.endswith(SUFFIX):
            raise ValueError(f"{path} does not end in {SUFFIX}")
        _require_not_hidden(path)
        if storage.has_incomplete_write(spark, path):
            raise ValueError(f"{path} is the output of a job that has not finished")
        if storage.is_folder(spark, path):
            _require_jsonl_folder(spark, path)


def _scan_lines(spark: SparkSession, paths: Paths) -> DataFrame:
    reader = spark.read.options(lineSep="\n", recursiveFileLookup=True)
    file_name = url_decode(replace(col("_metadata.file_path"), lit("+"), lit("%2B")))
    columns = [
        file_name.alias("file_name"),
        col("_metadata.file_block_start").alias("split_start"),
        col("value").alias("line_text"),
    ]
    # A scan reads each file only once, so every repeat of a path needs an additional scan.
    path_counts = Counter(map(storage.literal_path, _to_path_list(paths)))
    return union_sources(
        reader.text([path for path, count in path_counts.items() if count > i]).select(
            *columns
        )
        for i in range(max(path_counts.values()))
    )


def read_lines(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read raw lines from files and folders as (file_name, line_text), splitting on LF only."""
    return _scan_lines(spark, paths).drop("split_start")


def read_numbered_lines(spark: SparkSession, paths: Paths) -> DataFrame:
    """Like `read_lines`, but add a 1-based line_no per file, at the cost of a materialized copy.

    Lines are numbered within each file split, then offset by the line count of preceding splits.
    The window processes only one row per split, so a large file is still read in parallel.
    """
    split_keys = ["file_name", "split_start"]
    lines_df = _scan_lines(spark, paths).withColumn(
        "position", monotonically_increasing_id()
    )
    lines_df = storage.materialize(lines_df, "lines")
    split_stats_df = lines_df.groupBy(*split_keys).agg(
        F.count("*").alias("lines"), F.max("position").alias("last")
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("split_start")
    )
    offsets_df = split_stats_df.select(
        *split_keys, (cumulative_lines - col("last")).alias("shift")
    )
    joined_df = lookup_join(
        lines_df, storage.materialize(offsets_df, "line-shifts"), split_keys
    )
    line_no = col("position") + col("shift")
    return joined_df.select("file_name", line_no.alias("line_no"), "line_text")
