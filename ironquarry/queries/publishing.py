"""Queries over `upload_lines` and `published_corpus`, and dry runs of the publishing jobs."""

from pyspark.sql import DataFrame, SparkSession

from ironquarry.functions.languages import DEFAULT_LANGUAGES
from ironquarry.operators import frames, uploads
from ironquarry.operators.gate import DEFAULT_QUALITY_GATE, Gate
from ironquarry.plans import publish, upkeep
from ironquarry.plans.build import build_corpus, export_language_splits
from ironquarry.plans.trials import (
    build_scratch_corpus,
    create_scratch_dataset,
    create_scratch_namespace,
)
from ironquarry.reports import corpus, licenses
from ironquarry.reports import uploads as upload_reports
from ironquarry.sources import catalog, dataset
from ironquarry.sources.jsonl import language_output_path
from ironquarry.sources.storage import create_scratch_path
from ironquarry.sources.tables import REPO_TABLES, Tables


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return Tables(spark, folder).read("upload_lines")


def _read_published_corpus(spark: SparkSession, folder: str) -> DataFrame:
    return Tables(spark, folder).read("published_corpus")


def read_jsonl(spark: SparkSession, folder: str) -> DataFrame:
    """Return every non-blank uploaded line with its status and parsed record."""
    return uploads.read_jsonl(_lines(spark, folder))


def validate_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Report which uploads would be accepted and why the others are rejected."""
    return uploads.validate_uploads(_lines(spark, folder))


def rejected_upload_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return invalid upload lines with their location, text and reason so they can be fixed."""
    return uploads.rejected_lines(_lines(spark, folder))


def infer_upload_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the keys and value types present in each upload."""
    return upload_reports.infer_upload_schema(_lines(spark, folder))


def read_published(spark: SparkSession, folder: str) -> DataFrame:
    """Write the published records to a scratch dataset and read them back."""
    return dataset.read_published(spark, create_scratch_dataset(Tables(spark, folder)))


def write_published(spark: SparkSession, folder: str) -> DataFrame:
    """Create a new dataset from the accepted uploads and read it back."""
    root = create_scratch_path(spark, "dataset") + "/uploads"
    publish.publish_uploads(root, _lines(spark, folder))
    return dataset.read_published(spark, root)


def merge_with_existing(spark: SparkSession, folder: str) -> DataFrame:
    """Preview the dataset with the accepted uploads appended, without writing it."""
    accepted = uploads.accepted_records(_lines(spark, folder)).drop("upload_id")
    return frames.merge_with_existing(_read_published_corpus(spark, folder), accepted)


def publish_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dataset after publishing all accepted uploads."""
    root = create_scratch_dataset(Tables(spark, folder))
    publish.publish_uploads(root, _lines(spark, folder))
    return dataset.read_published(spark, root)


def publish_inferred_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Create a new dataset from the uploaded objects, inferring one column per key."""
    root = create_scratch_path(spark, "dataset")
    publish.publish_inferred_uploads(root, _lines(spark, folder))
    return dataset.read_published(spark, root)


def publish_freeform_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Create a dataset from `freeform_lines`, including nested, mixed-type and map-like objects."""
    root = create_scratch_path(spark, "dataset")
    publish.publish_inferred_uploads(root, Tables(spark, folder).read("freeform_lines"))
    return dataset.read_published(spark, root)


def publish_language_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Create a dataset from the COBOL export, then append the REXX and RPGLE exports."""
    work_dir = create_scratch_path(spark, "release")
    exports_dir = f"{work_dir}/exports"
    root = f"{work_dir}/dataset"
    archive = Tables(spark, folder).archive()
    export_language_splits(
        archive, exports_dir, DEFAULT_LANGUAGES, gate=DEFAULT_QUALITY_GATE
    )
    first_path, *other_paths = (
        language_output_path(exports_dir, language) for language in DEFAULT_LANGUAGES
    )
    publish.publish_files(spark, root, first_path)
    publish.publish_files(spark, root, other_paths)
    return dataset.read_published(spark, root)


def build_and_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dataset after a full release: build from both sources, validate and append."""
    root = create_scratch_dataset(Tables(spark, folder))
    publish.publish_files(spark, root, build_scratch_corpus(Tables(spark, folder)))
    return dataset.read_published(spark, root)


def release_to_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the published records to a catalog table, then append a build from catalog tables."""
    source_tables = Tables(spark, folder)
    namespace = create_scratch_namespace(source_tables)
    for name, file_format in zip(REPO_TABLES, ("orc", "parquet", "orc")):
        source_tables.read(name).write.saveAsTable(f"{namespace}.{name}", file_format)

    target = f"{catalog.TABLE_PREFIX}{namespace}.corpus"
    dataset.write_published(source_tables.read("published_corpus"), target)
    repos = Tables(spark, catalog.TABLE_PREFIX + namespace).repos()
    rules = {"gate": DEFAULT_QUALITY_GATE, "policy": source_tables.license_policy()}
    build_corpus(spark, target, None, [], repos, **rules, write=dataset.write_published)
    return spark.table(f"{namespace}.corpus")


def publish_new_only(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dataset after publishing only new records, run twice to exercise idempotency."""
    root = create_scratch_dataset(Tables(spark, folder))
    records = uploads.accepted_records(_lines(spark, folder))
    publish.publish_new_only(root, records)
    publish.publish_new_only(root, records)
    return dataset.read_published(spark, root)


def upsert_published(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dataset after upserting the latest upload of each file."""
    root = create_scratch_dataset(Tables(spark, folder))
    publish.upsert_published(root, uploads.accepted_records(_lines(spark, folder)))
    return dataset.read_published(spark, root)


def compact_published(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dataset after removing duplicate rows caused by repeated publishing."""
    root = create_scratch_dataset(Tables(spark, folder))
    upkeep.compact_published(spark, root)
    return dataset.read_published(spark, root)


def recount_published(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dataset after recounting tokens with `tokenizer_merges` and reapplying limits."""
    root = create_scratch_dataset(Tables(spark, folder))
    upkeep.recount_published(
        spark, root, Gate(tokenizer=Tables(spark, folder).tokenizer())
    )
    return dataset.read_published(spark, root)


def relabel_published(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dataset after relabeling repository records with the current license policy."""
    root = create_scratch_dataset(Tables(spark, folder))
    upkeep.relabel_published(spark, root, Tables(spark, folder).license_policy())
    return dataset.read_published(spark, root)


def validate_published(spark: SparkSession, folder: str) -> DataFrame:
    """Count the published records that violate each validation rule."""
    return corpus.validate_published(_read_published_corpus(spark, folder))


def corpus_composition(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the dataset by source, language and license label, with all subtotals."""
    return corpus.corpus_composition(_read_published_corpus(spark, folder))


def attribution_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """List every repository in the dataset with its licenses and languages."""
    return licenses.attribution_manifest(_read_published_corpus(spark, folder))
