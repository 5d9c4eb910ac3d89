"""Reports that preview a build, compare it with the published dataset and profile that dataset.

These reports never write the corpus or shuffle file content; content is compared by SHA-256 hash.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    every,
    exists,
    explode,
    first,
    grouping,
    grouping_id,
    lit,
    row_number,
    sha2,
    try_divide,
    when,
)

from ironquarry.functions.dates import is_commit_date
from ironquarry.functions.languages import Languages, normalize_languages
from ironquarry.functions.licenses import NO_LICENSE, PERMISSIVE
from ironquarry.functions.text import count_lines, is_absent
from ironquarry.operators.archive import read_texts_with_counts
from ironquarry.operators.frames import (
    count_violations,
    total,
    union_sources,
    pad_groups,
)
from ironquarry.operators.gate import DEFAULT_QUALITY_GATE, KEPT, Gate
from ironquarry.operators.repos import assessed_candidates_with_counts, with_language
from ironquarry.schemas import ARCHIVE_SOURCE, FILE_KEY, REPO_SOURCE
from ironquarry.sources.tables import Archive, RepoTables


def _build_records_with_counts(
    archive: Archive,
    repos: RepoTables,
    languages: Languages,
    gate: Gate,
    group_cols: list[str],
    with_sha256: bool = False,
) -> DataFrame:
    """Return a build's record metadata: source, `group_cols`, num_tokens and copies."""
    allowed_archive = archive.of_languages(languages).where(archive.extension_allowed())
    archive_df = read_texts_with_counts(
        allowed_archive, group_cols, gate, "sha256" if with_sha256 else None
    )
    repo_df = with_language(
        assessed_candidates_with_counts(repos, gate).where(col("outcome") == KEPT)
    )
    source_dfs = {
        ARCHIVE_SOURCE: archive_df.where(gate.passes()),
        REPO_SOURCE: repo_df.withColumn("sha256", sha2("content", 256)),
    }
    output_cols = [
        *group_cols,
        "num_tokens",
        "copies",
        *(["sha256"] if with_sha256 else []),
    ]
    return union_sources(
        df.select(lit(source).alias("source"), *output_cols)
        for source, df in source_dfs.items()
    )


def build_stats(
    archive: Archive,
    repos: RepoTables,
    languages: Languages = None,
    gate: Gate = DEFAULT_QUALITY_GATE,
) -> DataFrame:
    """Count a build's records and tokens per archive language, for repositories, and in total."""
    languages = normalize_languages(languages)
    origin = when(col("source") == REPO_SOURCE, REPO_SOURCE).otherwise(col("language"))
    build_df = _build_records_with_counts(
        archive, repos, languages, gate, ["language"]
    ).withColumn("origin", explode(array(origin, lit("total"))))
    return (
        pad_groups(build_df, "origin", [*languages, REPO_SOURCE, "total"])
        .groupBy("origin")
        .agg(
            total("copies").alias("records"),
            total(col("copies") * col("num_tokens")).alias("tokens"),
        )
    )


def top_repos_by_tokens(
    archive: Archive,
    repos: RepoTables,
    languages: Languages = None,
    gate: Gate = DEFAULT_QUALITY_GATE,
    top_n: int = 10,
) -> DataFrame:
    """Return a build's top repositories by token count per language, with their token share.

    Each language's total is ranked alongside its repositories, at `place` 0, so the build is
    computed only once and each task emits only its local top N rows.
    """
    is_total = grouping("repo_name").alias("is_total")
    totals_df = (
        _build_records_with_counts(
            archive, repos, languages, gate, ["language", "repo_name"]
        )
        .groupingSets(
            [["language", "repo_name"], ["language"]], "language", "repo_name"
        )
        .agg(
            is_total,
            total("copies").alias("records"),
            total(col("copies") * col("num_tokens")).alias("tokens"),
        )
        .where((col("is_total") == 1) | col("repo_name").isNotNull())
    )
    sort_cols = desc("is_total"), desc("tokens"), asc("repo_name")
    rank_window = Window.partitionBy("language").orderBy(*sort_cols)
    top_df = totals_df.withColumn("rank", row_number().over(rank_window)).where(
        col("rank") <= top_n + 1
    )
    token_share = try_divide("tokens", first("tokens").over(rank_window)).alias(
        "token_share"
    )
    repo_rank = (col("rank") - 1).alias("place")
    report_df = top_df.select(
        "language", repo_rank, "repo_name", "records", "tokens", token_share
    )
    return report_df.where(col("place") > 0)


def corpus_repeated_contents(
    archive: Archive,
    repos: RepoTables,
    published_df: DataFrame,
    languages: Languages = None,
    gate: Gate = DEFAULT_QUALITY_GATE,
) -> DataFrame:
    """Find contents in a build that would be duplicated in the dataset after publishing."""
    build_df = _build_records_with_counts(
        archive, repos, languages, gate, [], with_sha256=True
    )
    published_hashes_df = published_df.select(sha2("content", 256).alias("sha256"))
    source = col("source")
    counts_df = (
        union_sources([build_df, published_hashes_df])
        .groupBy("sha256")
        .agg(
            total("copies", source == ARCHIVE_SOURCE).alias("archive_records"),
            total("copies", source == REPO_SOURCE).alias("repo_records"),
            count_if(source.isNull()).alias("published_records"),
        )
    )
    new_count = col("archive_records") + col("repo_records")
    return counts_df.where((new_count > 0) & (new_count + col("published_records") > 1))


def release_diff(
    archive: Archive,
    repos: RepoTables,
    published_df: DataFrame,
    languages: Languages = None,
    gate: Gate = DEFAULT_QUALITY_GATE,
) -> DataFrame:
    """Classify each build or published file as added, removed, changed or unchanged.

    A file is unchanged if it has the same set of content hashes on both sides.
    """
    build_df = _build_records_with_counts(
        archive, repos, languages, gate, ["repo_name", "path"], with_sha256=True
    )
    input_dfs = [
        build_df.withColumnRenamed("path", "file_path").select(
            *FILE_KEY, "sha256", "copies"
        ),
        published_df.select(*FILE_KEY, sha2("content", 256).alias("sha256")),
    ]
    versions_df = (
        union_sources(input_dfs)
        .groupBy(*FILE_KEY, "sha256")
        .agg(
            count_if(col("copies").isNull()).alias("old"), total("copies").alias("new")
        )
    )
    status = (
        when(total("old") == 0, "added")
        .when(total("new") == 0, "removed")
        .when(every((col("old") > 0) & (col("new") > 0)), "unchanged")
        .otherwise("changed")
    )
    return versions_df.groupBy(*FILE_KEY).agg(
        status.alias("status"),
        total("old").alias("old_records"),
        total("new").alias("new_records"),
    )


def corpus_composition(records_df: DataFrame) -> DataFrame:
    """Count records, repositories and tokens by source, language and license type, with subtotals.

    `rolled_up` is the grouping ID bitmask (source=4, language=2, license_type=1), which
    distinguishes subtotals from actual nulls. Records are pre-aggregated per repository before
    the cube expands the rows.
    """
    dimensions = ["source", "language", "license_type"]
    per_repo_df = records_df.groupBy(*dimensions, "repo_name").agg(
        count("*").alias("records"), total("num_tokens").alias("tokens")
    )
    cube_df = per_repo_df.cube(*dimensions).agg(
        grouping_id().cast("int").alias("rolled_up"),
        total("records").alias("records"),
        count_distinct("repo_name").alias("repos"),
        total("tokens").alias("tokens"),
    )
    token_share = try_divide("tokens", records_df.select(total("num_tokens")).scalar())
    report_df = cube_df.select("rolled_up", *dimensions, "records", "repos", "tokens")
    return report_df.withColumn("token_share", token_share)


def validate_published(
    records_df: DataFrame, gate: Gate = DEFAULT_QUALITY_GATE
) -> DataFrame:
    """Count the records that violate each of the eight data quality rules."""

    def count_invalid(is_valid: Column) -> Column:
        return count_if(~coalesce(is_valid, lit(False)))

    provenance = array("repo_name", "file_path", "language", "host_url")
    no_content = is_absent(col("content"))
    commit_date = col("commit_date")
    return count_violations(
        records_df.withColumn("num_lines", count_lines(col("content"))),
        no_content=count_if(no_content),
        line_bounds=count_invalid(no_content | gate.lines_fit(col("num_lines"))),
        token_range=count_invalid(col("num_tokens").between(0, gate.max_tokens)),
        provenance=count_invalid(~exists(provenance, is_absent)),
        source=count_invalid(col("source").isin(ARCHIVE_SOURCE, REPO_SOURCE)),
        license_type=count_invalid(col("license_type").isin(PERMISSIVE, NO_LICENSE)),
        licenses=count_invalid(~exists("licenses", is_absent)),
        commit_date=count_invalid((commit_date == "") | is_commit_date(commit_date)),
    )
