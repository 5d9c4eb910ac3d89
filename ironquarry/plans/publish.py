"""Validate JSON Lines uploads and publish them atomically to a stored dataset.

The `*_files` jobs take the paths of a single upload. The `*_uploads` jobs take a DataFrame of lines
from many uploads, as (upload_id, file_name, line_text), and skip rejected uploads. The other two
take validated records, from `read_upload` for files or `accepted_records` for such a DataFrame.

A dataset of records is either a directory or a catalog table, given as `table:<name>`.
"""

import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, sha2, struct, to_json, unhex, when
from pyspark.sql.types import StructType

from ironquarry.operators import uploads
from ironquarry.operators.balance import lookup_join, bloom_filter_by_keys
from ironquarry.operators.frames import merge_with_existing
from ironquarry.operators.inference import objects_to_rows, infer_schema
from ironquarry.schemas import FILE_KEY, RECORD_SCHEMA
from ironquarry.sources.dataset import Dataset, open_dataset, write_published
from ironquarry.sources.jsonl import Paths, read_lines, require_jsonl_paths
from ironquarry.sources.storage import materialize

log = logging.getLogger(__name__)


class UploadRefused(ValueError):
    """An upload contains lines that cannot be published. The dataset is unchanged."""


class _SecondCheckNeeded(Exception):
    """Every failed line may be valid JSON that merely exceeds Spark's parser limits."""


def _raise_on_invalid_lines(invalid_lines: DataFrame, reason: str) -> None:
    example = invalid_lines.select("file_name").first()
    if example:
        raise UploadRefused(f"{example.file_name} has a line that is {reason}")


def read_upload(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read JSON Lines files or directories as a single upload. Raises if validation fails."""
    require_jsonl_paths(spark, paths)
    checked = uploads.check_lines(uploads.drop_blank_lines(read_lines(spark, paths)))
    _raise_on_invalid_lines(checked.where(col("status") != uploads.OK), "no record")
    return uploads.objects_to_records(checked).withColumn("upload_id", lit(0))


def _append_if_valid(dataset: str, lines: DataFrame, second_check: bool) -> int:
    failed_check = col("status") != uploads.OK
    observation = Observation()
    needs_recheck = lit(False) if second_check else uploads.needs_second_check()
    checked = uploads.check_lines(lines, second_check).withColumn(
        "doubtful", needs_recheck
    )
    is_invalid = failed_check & ~col("doubtful")
    observed = checked.observe(
        observation,
        count_if(is_invalid).alias("bad"),
        F.min(when(is_invalid, col("file_name"))).alias("file"),
        count_if("doubtful").alias("doubts"),
    )

    def verify_all_lines_valid() -> None:
        if observation.get["bad"]:
            raise UploadRefused(
                "{bad:,} lines are no records, some in {file}".format(**observation.get)
            )
        if observation.get["doubts"]:
            raise _SecondCheckNeeded

    records = uploads.objects_to_records(observed.where(col("status") == uploads.OK))
    return open_dataset(lines.sparkSession, dataset).append(
        records, verify=verify_all_lines_valid
    )


def publish_files(spark: SparkSession, dataset: str, paths: Paths) -> int:
    """Append records from JSON Lines files or directories and return the number added.

    Creates the dataset if it does not exist. Nothing is filtered or deduplicated. A missing path, a
    wrong suffix or a single invalid line rejects the whole upload. Lines are validated and written
    in a single pass, and committed only if all are valid. An upload is reread, with the second
    check enabled, only if a line exceeds Spark's parser limits.
    """
    require_jsonl_paths(spark, paths)
    lines = read_lines(spark, paths)
    try:
        num_added = _append_if_valid(dataset, lines, second_check=False)
    except _SecondCheckNeeded:
        num_added = _append_if_valid(dataset, lines, second_check=True)
    log.info("Added %d records to %s", num_added, dataset)
    return num_added


def publish_uploads(dataset: str, lines: DataFrame) -> int:
    """Append the records of all accepted uploads, as if calling `publish_files` on each."""
    num_added = write_published(
        uploads.accepted_records(lines).drop("upload_id"), dataset
    )
    log.info("Added %d records to %s", num_added, dataset)
    return num_added


def _append_objects(dataset: str, objects: DataFrame) -> int:
    target = Dataset(objects.sparkSession, dataset, StructType())
    schema = infer_schema(objects, target.schema())
    if not schema:
        raise UploadRefused("there is no key to make a column of")
    num_added = target.append(objects_to_rows(objects, schema), extended_schema=schema)
    log.info("Added %d rows of %s to %s", num_added, schema.simpleString(), dataset)
    return num_added


def publish_inferred_files(spark: SparkSession, dataset: str, paths: Paths) -> int:
    """Append arbitrary JSON objects using a schema inferred from all of them.

    New keys become new columns. The upload is rejected if a value is incompatible with its
    existing column type or a line is not a JSON object.
    """
    require_jsonl_paths(spark, paths)
    objects = uploads.storable_objects(
        uploads.drop_blank_lines(read_lines(spark, paths))
    )
    _raise_on_invalid_lines(objects.where(col("object").isNull()), "no JSON object")
    return _append_objects(dataset, objects)


def publish_inferred_uploads(dataset: str, lines: DataFrame) -> int:
    """Append all uploads that contain only JSON objects, using an inferred schema."""
    return _append_objects(dataset, uploads.accepted_objects(lines))


def _fingerprint() -> Column:
    """Hash all record columns. Serializing to JSON keeps null, '' and [] distinct."""
    return unhex(sha2(to_json(struct(*RECORD_SCHEMA.names)), 256)).alias("fingerprint")


def publish_new_only(dataset: str, records: DataFrame) -> int:
    """Idempotently append the distinct records that are not already in the dataset.

    Records are compared by fingerprint, and only against existing rows with an incoming file path.
    Existing content is therefore never shuffled, and incoming content is shuffled only if new.
    """
    target = open_dataset(records.sparkSession, dataset)
    incoming = materialize(
        records.select(_fingerprint(), *RECORD_SCHEMA.names), "offered-records"
    )
    existing = (
        bloom_filter_by_keys(target.read(), incoming, "file_path")
        .select(_fingerprint())
        .distinct()
    )
    new_fingerprints = (
        incoming.select("fingerprint")
        .distinct()
        .join(existing, "fingerprint", "left_anti")
    )
    new_fingerprints = materialize(new_fingerprints, "new-fingerprints")
    candidates = bloom_filter_by_keys(
        incoming, new_fingerprints, "fingerprint"
    ).dropDuplicates(["fingerprint"])
    new_records = candidates.join(new_fingerprints, "fingerprint", "left_semi")
    num_added = target.append(new_records.drop("fingerprint"))
    log.info("Added %d new records to %s", num_added, dataset)
    return num_added


def upsert_published(dataset: str, records: DataFrame) -> int:
    """Upsert by file key, replacing each file's rows with those from its highest `upload_id`.

    An upload may contain several records per file, such as one per license; all distinct ones are
    kept. Records with a null repo_name or file_path cannot identify a file and are skipped.
    Returns the dataset's row count after the upsert.
    """
    file_key = struct(*FILE_KEY).alias("file")
    keyed_records = records.dropna(subset=["repo_name", "file_path"])
    incoming = materialize(keyed_records, "offered-records").select(file_key, "*")
    latest_uploads = materialize(
        incoming.groupBy("file").agg(F.max("upload_id").alias("upload_id")),
        "latest-uploads",
    )
    candidates = bloom_filter_by_keys(
        incoming, latest_uploads, struct("file", "upload_id")
    )
    updates = lookup_join(
        candidates, latest_uploads, ["file", "upload_id"], "left_semi", incoming
    )
    updates = updates.distinct()

    def join_uploaded_keys(existing: DataFrame, how: str) -> DataFrame:
        return lookup_join(
            existing.select(file_key, "*"), latest_uploads.select("file"), ["file"], how
        )

    def find_outdated_rows(existing: DataFrame) -> DataFrame:
        return join_uploaded_keys(existing.drop("content"), "left_semi")

    def merge(existing: DataFrame) -> DataFrame:
        unchanged = join_uploaded_keys(existing, "left_anti")
        return merge_with_existing(
            unchanged.select(*RECORD_SCHEMA.names), updates.select(*RECORD_SCHEMA.names)
        )

    num_rows = open_dataset(records.sparkSession, dataset).rewrite(
        merge, affected=find_outdated_rows
    )
    log.info("%s has %d records after the merge", dataset, num_rows)
    return num_rows
