"""Convert an archive's listing and gzip blobs into corpus records.

Only compressed blobs and narrow listing rows are shuffled. Decoding, computing metrics and writing
all happen in the stage after the join, so decoded text is never shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, when

from ironquarry.functions.blobs import (
    MISSING,
    OK,
    TextForm,
    describe_blob,
    read_blob_text,
)
from ironquarry.functions.dates import format_commit_date
from ironquarry.functions.languages import Languages, extension_matches_language
from ironquarry.operators.frames import union_sources
from ironquarry.operators.gate import (
    BAD_EXTENSION,
    DEFAULT_QUALITY_GATE,
    FAILED_GATE,
    KEPT,
    NO_CONTENT,
    SKIPPED_EXTENSION,
    Gate,
)
from ironquarry.schemas import (
    ARCHIVE_SOURCE,
    EXPORT_RECORD_SCHEMA,
    HOST_URL,
    RECORD_SCHEMA,
)
from ironquarry.sources.tables import Archive

# Listing rows with equal values in these columns decode to the same text.
TEXT_KEY = ("blob_id", "src_encoding")


def filter_language_extensions(listing: DataFrame) -> DataFrame:
    """Keep rows whose extension matches their language or whose language has no extension list."""
    return listing.where(extension_matches_language(col("language"), col("extension")))


def project_archive_metadata(listing: DataFrame, *extra_cols: Column) -> DataFrame:
    """Map the listing to corpus column names, retaining the keys needed to fetch each text."""
    return listing.select(
        *TEXT_KEY,
        col("detected_licenses").alias("licenses"),
        "license_type",
        lit(HOST_URL).alias("host_url"),
        "repo_name",
        col("path").alias("file_path"),
        "language",
        "extension",
        col("branch_name").alias("branch"),
        "revision_id",
        format_commit_date(col("committer_date")).alias("commit_date"),
        *extra_cols,
    )


def fetch_blobs(archive: Archive) -> DataFrame:
    """Return the status, decompressed size and SHA-256 of each blob referenced by the listing."""
    blob_ids = archive.listing.select("blob_id").distinct()
    return archive.blobs.fetch(
        blob_ids, archive.listing, condense=describe_blob
    ).select(
        "blob_id",
        coalesce("data.status", lit(MISSING)).alias("status"),
        "data.num_bytes",
        "data.sha256",
    )


def read_texts(
    archive: Archive, df: DataFrame, gate: Gate | None = None, form: TextForm = None
) -> DataFrame:
    """Fetch and decode the text for each row of `df`, which is derived from the archive listing.

    Adds status, valid_utf8 and num_lines. With a quality gate, also adds num_tokens and populates
    the text column (named by `form`) only for files that pass. All input rows are preserved.
    """
    limits = vars(gate) if gate else {}
    text = read_blob_text(
        col("blob_id"), col("data"), col("src_encoding"), form, **limits
    )
    fetched_df = archive.blobs.fetch(df, archive.listing)
    texts = fetched_df.select(*df.columns, text.alias("read")).select(
        *df.columns, "read.*"
    )
    return texts.withColumnRenamed("text", form) if form else texts.drop("text")


def read_texts_with_counts(
    archive: Archive,
    group_cols: Sequence[str | Column] = (),
    gate: Gate | None = None,
    form: TextForm = None,
) -> DataFrame:
    """Run `read_texts` for reports, grouped by text and `group_cols` with row counts in `copies`."""
    grouped_df = archive.listing.groupBy(*TEXT_KEY, *group_cols).agg(
        count("*").alias("copies")
    )
    return read_texts(archive, grouped_df, gate, form)


def decode_charset(archive: Archive) -> DataFrame:
    """Return the status and decoded text for each (blob, charset) pair in the listing."""
    return read_texts_with_counts(archive, form="content").select(
        *TEXT_KEY, "status", "content"
    )


def archive_outcome(gate: Gate, allowed: Column) -> Column:
    """Return the ingestion outcome of a `read_texts` row: its first failed check, or `KEPT`."""
    return (
        when(col("status") != OK, NO_CONTENT)
        .when(~allowed, BAD_EXTENSION)
        .when(gate.passes(), KEPT)
        .otherwise(FAILED_GATE)
    )


def normalize_archive_rows(files: DataFrame, *extra_cols: Column) -> DataFrame:
    """Convert projected listing rows with content and num_tokens to the corpus record schema."""
    return files.withColumn("source", lit(ARCHIVE_SOURCE)).select(
        *RECORD_SCHEMA.names, *extra_cols
    )


def read_files(archive: Archive, gate: Gate) -> DataFrame:
    """Return all listed files with corpus column names, and content for those that pass the gate."""
    metadata_df = project_archive_metadata(
        archive.listing, archive.filed_under().alias("origin")
    )
    return read_texts(archive, metadata_df, gate, "content")


def export_records(
    archive: Archive, languages: Languages, gate: Gate = DEFAULT_QUALITY_GATE
) -> DataFrame:
    """Return export records for files that decode and pass the gate, regardless of extension."""
    files = read_files(archive.of_languages(languages), gate)
    return files.where(gate.passes()).select(*EXPORT_RECORD_SCHEMA.names)


def ingest_archive(
    archive: Archive, languages: Languages = None, gate: Gate = DEFAULT_QUALITY_GATE
) -> DataFrame:
    """Return one record per listed file that has an allowed extension, decodes and passes the gate.

    A missing, corrupt or undecodable blob drops only its own rows. Duplicate rows are preserved.
    """
    filtered_archive = archive.where(archive.extension_allowed())
    return normalize_archive_rows(export_records(filtered_archive, languages, gate))


def assess_archive(
    archive: Archive, languages: Languages = None, gate: Gate = DEFAULT_QUALITY_GATE
) -> DataFrame:
    """Like `ingest_archive`, but return every listed file with its `origin` and `outcome`.

    Files with a disallowed extension are never fetched, so their outcome is `SKIPPED_EXTENSION`
    even if the blob is also unreadable.
    """
    filtered_archive = archive.of_languages(languages)
    origin = archive.filed_under().alias("origin")
    files = read_files(filtered_archive.where(archive.extension_allowed()), gate)
    outcome = archive_outcome(gate, allowed=lit(True)).alias("outcome")
    skipped_df = filtered_archive.listing.where(~archive.extension_allowed())
    return union_sources(
        [
            normalize_archive_rows(files, col("origin"), outcome),
            skipped_df.select(origin, lit(SKIPPED_EXTENSION).alias("outcome")),
        ]
    )
