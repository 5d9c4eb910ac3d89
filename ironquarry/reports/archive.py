"""Reports on archive ingestion counts and rejection reasons.

Listing rows are aggregated per text before any blob is fetched. Decoded content never leaves the
workers.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc_nulls_first,
    coalesce,
    col,
    count,
    explode,
    lit,
    struct,
    upper,
    when,
    year,
)

from ironquarry.functions.blobs import (
    DAMAGED,
    MALFORMED,
    MISSING,
    OK,
    UNKNOWN_CHARSET,
    describe_blob,
)
from ironquarry.functions.languages import (
    Languages,
    normalize_languages,
    normalize_extension,
)
from ironquarry.operators.archive import (
    TEXT_KEY,
    archive_outcome,
    read_texts_with_counts,
)
from ironquarry.operators.balance import lookup_join
from ironquarry.operators.frames import total, pad_groups
from ironquarry.operators.gate import (
    BAD_EXTENSION,
    DEFAULT_QUALITY_GATE,
    KEPT,
    NO_CONTENT,
    OUTCOMES,
    Gate,
)
from ironquarry.sources.tables import Archive


def _tokens() -> Column:
    return col("num_tokens") * col("copies")


def _outcomes_with_counts(
    archive: Archive, group_cols: list[str | Column], gate: Gate
) -> DataFrame:
    texts_df = read_texts_with_counts(
        archive, [*group_cols, archive.extension_allowed().alias("allowed")], gate
    )
    return texts_df.withColumn("outcome", archive_outcome(gate, col("allowed")))


def archive_ingest_stats(
    archive: Archive, languages: Languages = None, gate: Gate = DEFAULT_QUALITY_GATE
) -> DataFrame:
    """Count files per requested language by first failed check, zero-filling empty languages."""
    languages = normalize_languages(languages)
    files_df = _outcomes_with_counts(
        archive.of_languages(languages), ["language"], gate
    )
    outcome_counts = (
        total("copies", col("outcome") == name).alias(name) for name in OUTCOMES
    )
    return (
        pad_groups(files_df, "language", languages)
        .groupBy("language")
        .agg(total("copies").alias("listed"), *outcome_counts)
    )


def daily_archive_counts(
    archive: Archive, languages: Languages = None, gate: Gate = DEFAULT_QUALITY_GATE
) -> DataFrame:
    """Count listed, unreadable and kept files, plus kept tokens, by crawl date and language."""
    visit_day = col("visit_date").cast("date").alias("visit_day")
    files_df = _outcomes_with_counts(
        archive.of_languages(languages), [visit_day, "language"], gate
    )
    outcome = col("outcome")
    return files_df.groupBy("visit_day", "language").agg(
        total("copies").alias("listed"),
        total("copies", outcome == NO_CONTENT).alias("no_content"),
        total("copies", outcome == KEPT).alias("kept"),
        total(_tokens(), outcome == KEPT).alias("tokens"),
    )


def archive_rejects(
    archive: Archive, languages: Languages = None, gate: Gate = DEFAULT_QUALITY_GATE
) -> DataFrame:
    """Return each rejected archive file with its first failed check."""
    filtered_archive = archive.of_languages(languages)
    join_key = struct(*TEXT_KEY).alias("text")
    file_cols = ["blob_id", "repo_name", "path", "language"]
    metrics_df = read_texts_with_counts(filtered_archive, gate=gate)
    checks_df = metrics_df.select(join_key, "status", gate.failure().alias("failure"))
    files_df = filtered_archive.listing.select(
        join_key, *file_cols, archive.extension_allowed().alias("allowed")
    )
    reason = (
        when(col("status") != OK, col("status"))
        .when(~col("allowed"), BAD_EXTENSION)
        .otherwise(col("failure"))
    )
    joined_df = lookup_join(files_df, checks_df, ["text"]).select(
        *file_cols, reason.alias("reason")
    )
    return joined_df.where(col("reason").isNotNull())


def unlisted_extension_yield(
    archive: Archive, languages: Languages = None, gate: Gate = DEFAULT_QUALITY_GATE
) -> DataFrame:
    """Count the files and tokens each extension outside the allowlists would add to the corpus."""
    rejected_archive = archive.of_languages(languages).where(
        ~archive.extension_allowed()
    )
    extension = normalize_extension(col("extension")).alias("normalized_extension")
    files_df = read_texts_with_counts(rejected_archive, ["language", extension], gate)
    return files_df.groupBy("language", "normalized_extension").agg(
        total("copies").alias("files"),
        total("copies", gate.passes()).alias("usable"),
        total(_tokens(), gate.passes()).alias("tokens"),
    )


def charset_failure_report(archive: Archive) -> DataFrame:
    """Count files that fail to decode by declared charset, and how many of them are valid UTF-8."""
    status = col("status")
    return (
        read_texts_with_counts(archive)
        .groupBy(upper("src_encoding").alias("charset"))
        .agg(
            total("copies").alias("files"),
            total("copies", status == OK).alias("decoded"),
            total("copies", status.isin(MISSING, DAMAGED)).alias("unreadable"),
            total("copies", status.isin(UNKNOWN_CHARSET, MALFORMED)).alias("failed"),
            total("copies", col("valid_utf8")).alias("valid_utf8"),
        )
    )


def commit_year_profile(
    archive: Archive, languages: Languages = None, gate: Gate = DEFAULT_QUALITY_GATE
) -> DataFrame:
    """Count records and tokens by language and commit year.

    The running token total excludes rows with a null commit year.
    """
    allowed_archive = archive.of_languages(languages).where(archive.extension_allowed())
    group_cols = ["language", year("committer_date").alias("commit_year")]
    yearly_df = (
        read_texts_with_counts(allowed_archive, group_cols, gate)
        .where(gate.passes())
        .groupBy("language", "commit_year")
        .agg(total("copies").alias("records"), total(_tokens()).alias("tokens"))
    )
    dated_tokens = when(col("commit_year").isNotNull(), col("tokens"))
    cumulative_window = Window.partitionBy("language").orderBy(
        asc_nulls_first("commit_year")
    )
    return yearly_df.withColumn(
        "tokens_so_far", F.sum(dated_tokens).over(cumulative_window)
    )


def reconcile_blob_store(listing_df: DataFrame, blobs_df: DataFrame) -> DataFrame:
    """Return one row per blob and finding: missing, orphan, damaged or wrong_length.

    Blobs in the (blob_id, data) table are decompressed during the scan and never shuffled.
    """
    expected_df = listing_df.groupBy("blob_id").agg(
        count("*").alias("meta_rows"),
        F.min("length_bytes").alias("shortest"),
        F.max("length_bytes").alias("longest"),
    )
    actual_df = blobs_df.select("blob_id", describe_blob(col("data")).alias("blob"))
    actual_size = col("num_bytes")
    checks = {
        "missing": col("status").isNull(),
        "orphan": col("meta_rows").isNull(),
        "damaged": col("status") == DAMAGED,
        "wrong_length": (col("shortest") != actual_size)
        | (col("longest") != actual_size),
    }
    findings = array_compact(
        array(*(when(condition, name) for name, condition in checks.items()))
    )
    return expected_df.join(
        actual_df.select("blob_id", "blob.status", "blob.num_bytes"), "blob_id", "full"
    ).select(
        "blob_id",
        explode(findings).alias("finding"),
        coalesce("meta_rows", lit(0)).alias("meta_rows"),
    )
