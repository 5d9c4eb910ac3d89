"""Transform the repository tables into corpus records, entirely in the JVM.

Deduplication and the license join run on narrow rows. Contents are joined last, so they are
shuffled at most once (never if bucketed by id) and only the selected ones are decoded.
Duplicate license rows are collapsed into one row with a `copies` count. Reports sum that count,
and only ingestion explodes it back into rows.
"""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc,
    length,
    lit,
    octet_length,
    regexp_replace,
    row_number,
    try_to_binary,
    try_validate_utf8,
    when,
)

from ironquarry.functions.charsets import decode_column
from ironquarry.functions.languages import (
    extract_extension,
    has_selected_suffix,
    infer_language,
    is_known_extension,
)
from ironquarry.functions.licenses import (
    LicensePolicy,
    classify_license,
    wrap_license_array,
)
from ironquarry.operators.balance import (
    HeavyHitters,
    salt_join_inputs,
    can_broadcast,
    salted_payload_join,
    lookup_join,
    bloom_filter_by_keys,
    explode_copies,
    repartition_for_broadcast_join,
)
from ironquarry.operators.buckets import (
    get_bucket_count,
    bucketed_hash_join,
    split_hot_keys,
)
from ironquarry.operators.frames import with_column_evaluated_once
from ironquarry.operators.gate import (
    DEFAULT_QUALITY_GATE,
    FAILED_GATE,
    KEPT,
    NO_CONTENT,
    Gate,
    with_gate_metrics,
)
from ironquarry.schemas import HOST_URL, RECORD_SCHEMA, REPO_SOURCE
from ironquarry.sources.storage import materialize
from ironquarry.sources.tables import DEFAULT_REPO_RULES, RepoRules, RepoTables

# List every character: Java regexes use a lookup table for these, but test ranges one by one.
_NOT_BASE64 = f"[^{string.ascii_letters}{string.digits}+/=]"


def suffix_selected(rules: RepoRules = DEFAULT_REPO_RULES) -> Column:
    """Return whether `path` ends in one of the configured mainframe extensions."""
    return has_selected_suffix(col("path"), rules.extensions)


def dedup_by_content_id(files: DataFrame) -> DataFrame:
    """Deduplicate by content id, preferring the greatest path, then smallest repo_name, nulls last.

    Spark keeps only each task's top row per id before the shuffle, so hot ids do not cause skew.
    """
    window = Window.partitionBy("id").orderBy(desc("path"), asc_nulls_last("repo_name"))
    ranked = files.withColumn("_rank", row_number().over(window))
    return ranked.where(col("_rank") == 1).drop("_rank")


def filter_path_suffix(
    files: DataFrame, rules: RepoRules = DEFAULT_REPO_RULES
) -> DataFrame:
    """Keep files whose path ends in a configured extension (case-sensitive)."""
    return files.where(suffix_selected(rules))


def filter_known_extensions(files: DataFrame) -> DataFrame:
    """Keep files whose lowercased `extension` is a known extension."""
    return files.where(is_known_extension(col("extension")))


def with_language(files: DataFrame, rules: RepoRules = DEFAULT_REPO_RULES) -> DataFrame:
    """Add each path's `extension` and the `language` inferred from it."""
    with_extension = files.withColumn("extension", extract_extension(col("path")))
    return with_extension.withColumn(
        "language", infer_language(col("extension"), rules.extensions)
    )


def drop_binary_files(contents: DataFrame) -> DataFrame:
    """Drop contents whose `binary` flag is true or null."""
    return contents.where(~col("binary"))


def filter_file_size(
    contents: DataFrame, rules: RepoRules = DEFAULT_REPO_RULES
) -> DataFrame:
    """Keep contents whose recorded size is non-null and below the limit."""
    return contents.where(col("size") < rules.max_bytes)


def _filter_eligible_contents(contents: DataFrame, rules: RepoRules) -> DataFrame:
    return filter_file_size(drop_binary_files(contents), rules).select("id", "content")


def join_file_contents(
    files: DataFrame,
    contents: DataFrame,
    rules: RepoRules = DEFAULT_REPO_RULES,
    how: str = "inner",
) -> DataFrame:
    """Join deduplicated files to their encoded content, excluding binary and oversized content."""
    eligible = _filter_eligible_contents(contents, rules)
    if get_bucket_count(eligible, "id"):
        return bucketed_hash_join(files, eligible, "id", how)
    if can_broadcast(eligible):
        files = repartition_for_broadcast_join(files, texts=eligible)
    return files.join(eligible, "id", how)


def join_location_contents(
    locations: DataFrame, contents: DataFrame, rules: RepoRules
) -> DataFrame:
    """Like `join_file_contents`, but handle skew from files with many rows after the license join."""
    eligible = _filter_eligible_contents(contents, rules)
    if not get_bucket_count(eligible, "id"):
        return salted_payload_join(locations, eligible, "id")
    locations = materialize(locations, "places")
    sketch = HeavyHitters(locations, ["id"], weight="copies")
    non_skewed, skewed = split_hot_keys(locations, eligible, "id", sketch)
    joined = bucketed_hash_join(non_skewed, eligible, "id", "inner")
    return (
        joined.unionByName(salted_payload_join(skewed.rows, skewed.payloads, "id"))
        if skewed
        else joined
    )


def count_license_rows(licenses: DataFrame) -> DataFrame:
    """Count the rows per (repo_name, license) as `copies`."""
    return licenses.groupBy("repo_name", "license").agg(count("*").alias("copies"))


def join_repo_licenses(
    files: DataFrame, licenses: DataFrame, census: DataFrame | None = None
) -> DataFrame:
    """Left join files to their repository's licenses and `copies` counts.

    Unmatched files appear once with a null license. A repository is split across tasks if its file
    count in `census` (default: `files`) or its license row count is skewed. The copies of one
    license may then span several rows.
    """
    license_counts = count_license_rows(licenses)
    if can_broadcast(license_counts):
        joined = files.join(license_counts, "repo_name", "left")
    else:
        salted_licenses, replicated_files = salt_join_inputs(
            license_counts, files, "repo_name"
        )
        census = files if census is None else census
        joined = lookup_join(
            replicated_files, salted_licenses, ["repo_name", "_lot"], census=census
        ).drop("_lot")
    return joined.withColumn("copies", coalesce("copies", lit(1)))


def with_decoded_bytes(df: DataFrame) -> DataFrame:
    """Replace the base64 `content` with decoded `bytes`, or null if decoding fails.

    Line breaks and other non-base64 ASCII characters are ignored. Decoding fails on non-ASCII
    characters and on missing or misplaced padding.
    """
    encoded = col("content")
    cleaned = col("_cleaned")
    is_ascii = length(encoded) == octet_length(encoded)
    is_padded = octet_length(cleaned) % 4 == 0
    decoded = when(is_ascii & is_padded, try_to_binary(cleaned, lit("base64")))
    df = df.withColumn("_cleaned", regexp_replace(encoded, _NOT_BASE64, ""))
    return with_column_evaluated_once(df, "bytes", decoded).drop("content", "_cleaned")


def _with_decoded_content(df: DataFrame, rules: RepoRules) -> DataFrame:
    if rules.content_encoding == "plain":
        return df.withColumn("content", try_validate_utf8("content"))
    text = decode_column(col("bytes"), rules.charset)
    return with_column_evaluated_once(with_decoded_bytes(df), "content", text).drop(
        "bytes"
    )


def decode_base64_content(
    df: DataFrame, rules: RepoRules = DEFAULT_REPO_RULES
) -> DataFrame:
    """Decode `content` to text, by default one character per byte, and drop the rows that fail."""
    return _with_decoded_content(df, rules).where(col("content").isNotNull())


def assess_contents(
    df: DataFrame,
    gate: Gate = DEFAULT_QUALITY_GATE,
    rules: RepoRules = DEFAULT_REPO_RULES,
) -> DataFrame:
    """Decode `content` and add `num_lines`, `num_tokens` and `outcome` without dropping rows."""
    outcome = (
        when(gate.passes(), KEPT)
        .when(col("num_lines").isNull(), NO_CONTENT)
        .otherwise(FAILED_GATE)
    )
    return with_gate_metrics(_with_decoded_content(df, rules), gate).withColumn(
        "outcome", outcome
    )


def prefilter_by_ids(
    files: DataFrame, contents: DataFrame, predicate: Column
) -> tuple[DataFrame, DataFrame]:
    """Use a Bloom filter to drop most ids with no file matching `predicate` before any shuffle.

    All rows of a matching id are kept, so a duplicate with an unselected suffix can still be the
    one that deduplication retains. Bucketed contents need no shuffle and are returned unchanged.
    """
    if can_broadcast(contents):
        return files, contents
    ids = files.where(predicate).select("id")
    if not get_bucket_count(contents, "id"):
        contents = bloom_filter_by_keys(contents, ids, "id")
    return bloom_filter_by_keys(files, ids, "id"), contents


def select_canonical_locations(
    files: DataFrame,
    licenses: DataFrame,
    rules: RepoRules,
    census: DataFrame | None = None,
) -> DataFrame:
    """Return the canonical (id, repo_name, path, license, copies) rows for each content id.

    The suffix filter runs after deduplication, so if the retained duplicate is named `z.txt`, the
    content is dropped.
    """
    locations = files.select("id", "repo_name", "path").where(col("id").isNotNull())
    canonical = filter_path_suffix(dedup_by_content_id(locations), rules)
    census = filter_path_suffix(files if census is None else census, rules)
    return join_repo_licenses(canonical, licenses, census)


def encoded_candidates_with_counts(repos: RepoTables) -> DataFrame:
    """Return candidate files with their encoded content and a `copies` count per row.

    Files with many license rows are spread across tasks, so copies can be exploded in place.
    """
    files, contents = prefilter_by_ids(
        repos.files, repos.contents, suffix_selected(repos.rules)
    )
    locations = select_canonical_locations(
        files, repos.licenses, repos.rules, census=repos.files
    )
    return join_location_contents(locations, contents, repos.rules)


def select_repo_candidates(repos: RepoTables) -> DataFrame:
    """Return the selected mainframe files, still encoded, once per repository license row."""
    candidates = explode_copies(encoded_candidates_with_counts(repos))
    return candidates.select("id", "repo_name", "path", "content", "license")


def assessed_candidates_with_counts(
    repos: RepoTables, gate: Gate = DEFAULT_QUALITY_GATE
) -> DataFrame:
    """Return decoded candidates with their gate metrics, `outcome` and `copies` count."""
    return assess_contents(encoded_candidates_with_counts(repos), gate, repos.rules)


def normalize_repo_rows(
    files: DataFrame,
    policy: LicensePolicy,
    *extra_cols: str | Column,
    rules: RepoRules = DEFAULT_REPO_RULES,
) -> DataFrame:
    """Map (repo_name, path, license, content, num_tokens) rows to the corpus record schema.

    The repository tables have no commit metadata, so revision_id, commit_date and branch are ''.
    """
    record_cols = {
        "file_path": col("path"),
        "license_type": classify_license(col("license"), policy),
        "licenses": wrap_license_array(col("license")),
        "host_url": lit(HOST_URL),
        "source": lit(REPO_SOURCE),
        **dict.fromkeys(("revision_id", "commit_date", "branch"), lit("")),
    }
    return (
        with_language(files, rules)
        .withColumns(record_cols)
        .select(*RECORD_SCHEMA.names, *extra_cols)
    )


def assess_repos(
    repos: RepoTables, policy: LicensePolicy, gate: Gate = DEFAULT_QUALITY_GATE
) -> DataFrame:
    """Like `ingest_repos`, but return every candidate with its `origin` and `outcome`."""
    extra_cols = lit(REPO_SOURCE).alias("origin"), "outcome", "copies"
    assessed = assessed_candidates_with_counts(repos, gate)
    return explode_copies(
        normalize_repo_rows(assessed, policy, *extra_cols, rules=repos.rules)
    )


def ingest_repos(
    repos: RepoTables, policy: LicensePolicy, gate: Gate = DEFAULT_QUALITY_GATE
) -> DataFrame:
    """Return one record per candidate that decodes and passes the gate, regardless of license."""
    return (
        assess_repos(repos, policy, gate)
        .where(col("outcome") == KEPT)
        .select(*RECORD_SCHEMA.names)
    )
