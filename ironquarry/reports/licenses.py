"""Reports on license classification, license conflicts and corpus attribution."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    exists,
    lit,
    nullif,
    posexplode_outer,
    size,
    some,
    sort_array,
    when,
)

from ironquarry.functions.licenses import LicensePolicy, license_key
from ironquarry.operators.balance import lookup_join
from ironquarry.operators.frames import total
from ironquarry.operators.gate import (
    DEFAULT_QUALITY_GATE,
    KEPT,
    Gate,
    apply_quality_gate,
)
from ironquarry.operators.repos import (
    decode_base64_content,
    dedup_by_content_id,
    filter_path_suffix,
    join_file_contents,
    prefilter_by_ids,
    suffix_selected,
    assessed_candidates_with_counts,
)
from ironquarry.sources.tables import RepoRules, RepoTables


def _collect_license_names(col_name: str) -> Column:
    """Aggregate the distinct non-null, non-empty license names, sorted by code point."""
    return sort_array(collect_set(nullif(col_name, lit(""))))


def _selected_contents(
    files: DataFrame, contents: DataFrame, rules: RepoRules
) -> DataFrame:
    selected_files = filter_path_suffix(dedup_by_content_id(files), rules)
    return join_file_contents(selected_files, contents, rules)


def license_rule_audit(
    repos: RepoTables, policy: LicensePolicy, gate: Gate = DEFAULT_QUALITY_GATE
) -> DataFrame:
    """Return the matching policy rule, repository count and record count for each license key."""
    files, contents = prefilter_by_ids(
        repos.files, repos.contents, suffix_selected(repos.rules)
    )
    candidates = _selected_contents(files, contents, repos.rules)
    accepted = apply_quality_gate(decode_base64_content(candidates, repos.rules), gate)
    accepted_per_repo = accepted.groupBy("repo_name").agg(count("*").alias("files"))
    key = license_key(col("license")).alias("license_key")
    license_counts = repos.licenses.groupBy("repo_name", key).agg(
        count("*").alias("copies")
    )
    return (
        license_counts.join(accepted_per_repo, "repo_name", "left")
        .groupBy("license_key")
        .agg(
            policy.matched_by(col("license_key")).alias("matched_by"),
            count("repo_name").alias("repos"),
            total(col("copies") * col("files")).alias("records"),
        )
    )


def license_conflicts(repos: RepoTables, policy: LicensePolicy) -> DataFrame:
    """Find candidates that appear in both permissive and non-permissive repositories.

    Their license label depends on which copy deduplication keeps.
    """
    files, contents = prefilter_by_ids(
        repos.files, repos.contents, suffix_selected(repos.rules)
    )
    candidates = _selected_contents(files, contents, repos.rules)
    candidates = candidates.select("id", col("repo_name").alias("chosen_repo"))
    permissive_repos = (
        repos.licenses.where(policy.permits(col("license")))
        .select("repo_name", lit(True).alias("permissive"))
        .distinct()
    )
    content_repos = files.select("id", "repo_name").dropna()
    content_repos = lookup_join(
        content_repos, candidates, ["id"], "inner", census=repos.files
    ).distinct()
    content_repos = lookup_join(
        content_repos, permissive_repos, ["repo_name"], census=repos.files
    )
    is_permissive = col("permissive").isNotNull()
    is_chosen = col("repo_name").eqNullSafe(col("chosen_repo"))
    return (
        content_repos.groupBy("id", "chosen_repo")
        .agg(
            some(is_permissive & is_chosen).alias("chosen_permissive"),
            count_if(is_permissive).alias("permissive_repos"),
            count_if(~is_permissive).alias("other_repos"),
        )
        .where((col("permissive_repos") > 0) & (col("other_repos") > 0))
    )


def merge_license_rows(
    repos: RepoTables, policy: LicensePolicy, gate: Gate = DEFAULT_QUALITY_GATE
) -> DataFrame:
    """Return one row per accepted content ID, with all of its licenses.

    `surplus_tokens` counts the tokens duplicated by having multiple license rows.
    """
    accepted = assessed_candidates_with_counts(repos, gate).where(
        col("outcome") == KEPT
    )
    return accepted.groupBy(
        "id", "repo_name", col("path").alias("file_path"), "num_tokens"
    ).agg(
        _collect_license_names("license").alias("licenses"),
        total("copies").alias("records"),
        total("copies", policy.permits(col("license"))).alias("permissive_records"),
        (col("num_tokens") * (total("copies") - 1)).alias("surplus_tokens"),
    )


def archive_license_check(listing: DataFrame, policy: LicensePolicy) -> DataFrame:
    """Compare the archive's license labels with the policy's verdict on the detected licenses.

    Files are pre-aggregated by license list, so each distinct list is evaluated only once.
    """
    licenses = col("detected_licenses")
    counts = listing.groupBy("language", "license_type", licenses).agg(
        count("*").alias("files")
    )
    verdict = (
        when(licenses.isNull() | (size(licenses) == 0), "no_names")
        .when(policy.permits_all(licenses), "all_permissive")
        .when(exists(licenses, lambda name: policy.permits(name)), "mixed")
        .otherwise("none_permissive")
    )
    return counts.groupBy("language", "license_type", verdict.alias("verdict")).agg(
        total("files").alias("files")
    )


def attribution_manifest(records: DataFrame) -> DataFrame:
    """Return the record count, file count, licenses and languages of each repository."""
    repo_cols = ["host_url", "repo_name"]
    license_entries = posexplode_outer("licenses").alias("position", "license")
    exploded = records.select(*repo_cols, "file_path", "language", license_entries)
    return exploded.groupBy(*repo_cols).agg(
        count_if(coalesce("position", lit(0)) == 0).alias("records"),
        count_distinct("file_path").alias("files"),
        _collect_license_names("license").alias("licenses"),
        sort_array(collect_set("language")).alias("languages"),
    )
