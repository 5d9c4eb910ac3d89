"""Queries over the repository tables: `repo_files`, `repo_contents` and `repo_licenses`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from ironquarry.functions import licenses
from ironquarry.functions.languages import is_known_extension
from ironquarry.functions.tokens import count_tokens
from ironquarry.operators import repos
from ironquarry.operators.balance import rebalance_copies, explode_copies
from ironquarry.operators.frames import union_sources
from ironquarry.operators.gate import DEFAULT_QUALITY_GATE
from ironquarry.plans.build import build_corpus, write_parquet
from ironquarry.reports import licenses as license_reports
from ironquarry.reports import repos as reports
from ironquarry.schemas import RECORD_SCHEMA
from ironquarry.sources.storage import create_scratch_path
from ironquarry.sources.tables import Tables


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return Tables(spark, folder).read("repo_files")


def _read_contents(spark: SparkSession, folder: str) -> DataFrame:
    return Tables(spark, folder).read("repo_contents")


def _read_licenses(spark: SparkSession, folder: str) -> DataFrame:
    return Tables(spark, folder).read("repo_licenses")


def ingest_repos(spark: SparkSession, folder: str) -> DataFrame:
    """Build corpus records from the repository tables and log kept and skipped counts."""
    tables = Tables(spark, folder)
    output_path = create_scratch_path(spark, "repo-records")
    options = {"gate": DEFAULT_QUALITY_GATE, "policy": tables.license_policy()}
    build_corpus(
        spark, output_path, None, [], tables.repos(), **options, write=write_parquet
    )
    return spark.read.schema(RECORD_SCHEMA).parquet(output_path)


def scan_repo_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Read all three tables with their declared schemas and count rows and nulls per column."""

    def profile_table(table_name: str) -> DataFrame:
        df = Tables(spark, folder).read(table_name)
        null_counts = (
            count_if(df[column].isNull()).alias(column) for column in df.columns
        )
        counts_df = df.agg(
            lit(table_name).alias("table_name"),
            count("*").alias("num_rows"),
            *null_counts
        )
        return counts_df.unpivot(
            ["table_name", "num_rows"], df.columns, "column_name", "num_nulls"
        )

    return union_sources(
        map(profile_table, ("repo_files", "repo_contents", "repo_licenses"))
    )


def dedup_by_content_id(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate files deterministically, keeping one row per content ID."""
    return repos.dedup_by_content_id(_files(spark, folder))


def filter_path_suffix(spark: SparkSession, folder: str) -> DataFrame:
    """Return files whose path ends in a selected extension (case-sensitive)."""
    return repos.filter_path_suffix(_files(spark, folder))


def extract_extension(spark: SparkSession, folder: str) -> DataFrame:
    """Count the listed files by extension."""
    files_df = repos.with_language(_files(spark, folder))
    return files_df.groupBy("extension").agg(count("*").alias("files"))


def filter_known_extensions(spark: SparkSession, folder: str) -> DataFrame:
    """Return files with a selected extension (case-insensitive) and their inferred language."""
    return repos.filter_known_extensions(repos.with_language(_files(spark, folder)))


def infer_language(spark: SparkSession, folder: str) -> DataFrame:
    """Return the extension, language and extension check results for each distinct path."""
    paths_df = repos.with_language(_files(spark, folder).select("path").distinct())
    is_known = is_known_extension(col("extension"))
    return paths_df.withColumns(
        {"known_extension": is_known, "suffix_match": repos.suffix_selected()}
    )


def drop_binary_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ID and size of contents flagged as non-binary."""
    return repos.drop_binary_files(_read_contents(spark, folder)).select("id", "size")


def filter_file_size(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ID and size of contents below the size limit."""
    return repos.filter_file_size(_read_contents(spark, folder)).select("id", "size")


def join_file_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Join deduplicated text files to their encoded content, without filtering by suffix."""
    return repos.join_file_contents(
        dedup_by_content_id(spark, folder), _read_contents(spark, folder)
    )


def join_repo_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Left-join deduplicated files to their repository's license rows, regardless of suffix."""
    files_df = _files(spark, folder)
    licenses_df = _read_licenses(spark, folder)
    joined_df = repos.join_repo_licenses(
        repos.dedup_by_content_id(files_df), licenses_df, census=files_df
    )
    return explode_copies(rebalance_copies(joined_df)).select(
        "id", "repo_name", "path", "license"
    )


def select_repo_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Return candidate mainframe files with their encoded content and licenses."""
    return repos.select_repo_candidates(Tables(spark, folder).repos())


def decode_base64_content(spark: SparkSession, folder: str) -> DataFrame:
    """Decode Base64 content to Latin-1 text, dropping rows that fail to decode."""
    return repos.decode_base64_content(
        _read_contents(spark, folder).select("id", "content")
    )


def normalize_repo_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Convert decodable candidates to corpus records without applying the quality gate."""
    decoded_df = repos.decode_base64_content(select_repo_candidates(spark, folder))
    with_tokens_df = decoded_df.withColumn("num_tokens", count_tokens(col("content")))
    return repos.normalize_repo_rows(
        with_tokens_df, Tables(spark, folder).license_policy()
    )


def wrap_license_array(spark: SparkSession, folder: str) -> DataFrame:
    """Wrap each declared license in an array to match the record schema."""
    license_array = licenses.wrap_license_array(col("license"))
    return _read_licenses(spark, folder).withColumn("licenses", license_array)


def classify_license(spark: SparkSession, folder: str) -> DataFrame:
    """Return each declared license with its `license_type` and `licenses` array."""
    license_type = licenses.classify_license(
        col("license"), Tables(spark, folder).license_policy()
    )
    licenses_df = wrap_license_array(spark, folder)
    return licenses_df.select(
        "repo_name", "license", license_type.alias("license_type"), "licenses"
    )


def repo_ingest_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Count the candidates kept and skipped during ingestion."""
    return reports.repo_ingest_stats(Tables(spark, folder).repos())


def repo_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Return each rejected candidate file with its first failed check."""
    return reports.repo_rejects(Tables(spark, folder).repos())


def repo_filter_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count the files remaining after each ingestion stage."""
    return reports.repo_filter_funnel(Tables(spark, folder).repos())


def dedup_lost_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Find usable contents dropped because deduplication keeps a copy with an unselected suffix."""
    return reports.dedup_lost_contents(
        _files(spark, folder), _read_contents(spark, folder)
    )


def missed_suffix_yield(spark: SparkSession, folder: str) -> DataFrame:
    """Count the files and tokens that uppercase and unselected mainframe suffixes would add."""
    return reports.missed_suffix_yield(
        _files(spark, folder), _read_contents(spark, folder)
    )


def latin1_misread_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find UTF-8 files garbled by Latin-1 decoding and flag changed quality gate results."""
    return reports.latin1_misread_audit(_read_contents(spark, folder))


def check_repo_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Count integrity check violations across the three repository tables."""
    return reports.check_repo_tables(Tables(spark, folder).repos())


def most_copied_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 100 most duplicated contents."""
    return reports.most_copied_contents(
        _files(spark, folder), _read_contents(spark, folder)
    )


def approx_distinct_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct content and repository counts by language."""
    return reports.approx_distinct_contents(_files(spark, folder))


def repo_copy_families(spark: SparkSession, folder: str) -> DataFrame:
    """Find clusters of forks and mirrors that share mainframe files."""
    return reports.repo_copy_families(
        _files(spark, folder), _read_contents(spark, folder)
    )


def license_rule_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report the matching classification rule and record count for each license name."""
    tables = Tables(spark, folder)
    return license_reports.license_rule_audit(
        tables.repos(), policy=tables.license_policy()
    )


def license_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find contents whose license type depends on which repository deduplication keeps."""
    tables = Tables(spark, folder)
    return license_reports.license_conflicts(tables.repos(), tables.license_policy())


def merge_license_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate licenses per kept file and count tokens duplicated by multiple license rows."""
    tables = Tables(spark, folder)
    return license_reports.merge_license_rows(
        tables.repos(), policy=tables.license_policy()
    )
