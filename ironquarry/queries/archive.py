"""Queries over the archive: `archive_meta` and `archive_blobs`."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from ironquarry.functions import dates, languages
from ironquarry.functions.blobs import OK
from ironquarry.functions.tokens import WORDS
from ironquarry.operators import archive
from ironquarry.operators.gate import DEFAULT_QUALITY_GATE, Gate
from ironquarry.plans.build import build_corpus, write_parquet
from ironquarry.reports import archive as reports
from ironquarry.reports import forecasts, licenses
from ironquarry.schemas import RECORD_SCHEMA
from ironquarry.sources import tables as stored
from ironquarry.sources.storage import create_scratch_path
from ironquarry.sources.tables import Tables


def _read_listing(spark: SparkSession, folder: str) -> DataFrame:
    return Tables(spark, folder).read("archive_meta")


def ingest_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the default languages as corpus records. Logs files kept and skipped per language."""
    source = Tables(spark, folder).archive()
    output_path = create_scratch_path(spark, "archive-records")
    build_corpus(
        spark, output_path, source, gate=DEFAULT_QUALITY_GATE, write=write_parquet
    )
    return spark.read.schema(RECORD_SCHEMA).parquet(output_path)


def ingest_archive_folders(spark: SparkSession, folder: str) -> DataFrame:
    """Write the listing to plain language directories, then ingest the default languages and JCL."""
    work_dir = create_scratch_path(spark, "archive")
    requested = [*languages.DEFAULT_LANGUAGES, "JCL"]
    stored.write_language_folders(_read_listing(spark, folder), f"{work_dir}/data")
    listing = stored.scan_language_partitions(spark, f"{work_dir}/data", requested)
    source = replace(Tables(spark, folder).archive(), listing=listing)
    build_corpus(
        spark,
        f"{work_dir}/records",
        source,
        requested,
        gate=DEFAULT_QUALITY_GATE,
        write=write_parquet,
    )
    return spark.read.schema(RECORD_SCHEMA).parquet(f"{work_dir}/records")


def scan_language_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Partition the listing by language, then scan only the COBOL, REXX and PL/I partitions."""
    root = create_scratch_path(spark, "listing") + "/by-language"
    stored.write_language_partitions(_read_listing(spark, folder), root)
    listing = stored.scan_language_partitions(spark, root, ["COBOL", "REXX", "PL/I"])
    return archive.project_archive_metadata(listing)


def project_archive_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Return the full listing with corpus column names."""
    return archive.project_archive_metadata(_read_listing(spark, folder))


def format_commit_date(spark: SparkSession, folder: str) -> DataFrame:
    """Format each listed file's commit timestamp as it appears in corpus records."""
    commit_date = dates.format_commit_date(col("committer_date")).alias("commit_date")
    return _read_listing(spark, folder).select("blob_id", "revision_id", commit_date)


def normalize_extension(spark: SparkSession, folder: str) -> DataFrame:
    """Return each raw extension in the listing with its normalized form and file count."""
    normalized = languages.normalize_extension(col("extension")).alias(
        "normalized_extension"
    )
    return (
        _read_listing(spark, folder)
        .groupBy("extension")
        .agg(normalized, count("*").alias("files"))
    )


def filter_language_extensions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the files whose extension is allowed for their language, across all languages."""
    normalized = languages.normalize_extension(col("extension")).alias(
        "normalized_extension"
    )
    allowed_files = archive.filter_language_extensions(_read_listing(spark, folder))
    return allowed_files.select(
        "blob_id", "repo_name", "path", "language", "extension", normalized
    )


def fetch_blobs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the status, decompressed length and SHA-256 of every blob the listing references."""
    return archive.fetch_blobs(Tables(spark, folder).archive())


def decode_charset(spark: SparkSession, folder: str) -> DataFrame:
    """Strictly decode every blob with each charset declared for it in the listing."""
    return archive.decode_charset(Tables(spark, folder).archive())


def normalize_archive_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return a record for every decodable file, before language, extension or length filters."""
    files = archive.read_files(
        Tables(spark, folder).archive(), Gate.without_limits(WORDS)
    )
    return archive.normalize_archive_rows(files.where(col("status") == OK))


def archive_ingest_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Count the files kept and skipped for the default languages and HLASM."""
    requested = [*languages.DEFAULT_LANGUAGES, "HLASM"]
    return reports.archive_ingest_stats(Tables(spark, folder).archive(), requested)


def daily_archive_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the files listed, lost and kept on each day of a completed crawl."""
    return reports.daily_archive_counts(Tables(spark, folder).archive())


def archive_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Return every file rejected during ingestion, with its first failed check."""
    return reports.archive_rejects(Tables(spark, folder).archive())


def unlisted_extension_yield(spark: SparkSession, folder: str) -> DataFrame:
    """Report how much each rejected extension would add to the corpus if allowed."""
    return reports.unlisted_extension_yield(Tables(spark, folder).archive())


def charset_failure_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count decoding failures by declared charset, including how many are valid UTF-8."""
    return reports.charset_failure_report(Tables(spark, folder).archive())


def commit_year_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the corpus's archive records by language and commit year."""
    return reports.commit_year_profile(Tables(spark, folder).archive())


def reconcile_blob_store(spark: SparkSession, folder: str) -> DataFrame:
    """Report blobs that are missing, orphaned, corrupt or the wrong size."""
    tables = Tables(spark, folder)
    return reports.reconcile_blob_store(
        tables.read("archive_meta"), tables.read("archive_blobs")
    )


def archive_license_check(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the archive's license labels with the policy used for repository files."""
    tables = Tables(spark, folder)
    return licenses.archive_license_check(
        tables.read("archive_meta"), tables.license_policy()
    )


def estimate_archive_yield(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate record and token counts per language from a 20% random sample of its files."""
    return forecasts.estimate_archive_yield(Tables(spark, folder).archive())


def fit_token_estimator(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a linear model per language that predicts model token count from recorded length."""
    tables = Tables(spark, folder)
    return forecasts.fit_token_estimator(tables.archive(), tables.tokenizer())


def predict_fetch_yield(
    spark: SparkSession, folder: str, crawled_before: date = date(2023, 4, 1)
) -> DataFrame:
    """Train on the earlier crawl and predict the probability that each later file is kept."""
    return forecasts.predict_fetch_yield(
        Tables(spark, folder).archive(), crawled_before
    )
