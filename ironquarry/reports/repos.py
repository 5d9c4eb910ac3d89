"""Reports on the repository tables: yield, deduplication and filter losses, and data quality."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    decode,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    is_valid_utf8,
    length,
    lit,
    row_number,
    struct,
    when,
)

from ironquarry.functions.languages import (
    SELECTED_EXTENSIONS,
    UNSELECTED_EXTENSIONS,
    extract_extension,
)
from ironquarry.operators.balance import lookup_join, explode_copies
from ironquarry.operators.components import connected_components, pick_random_node
from ironquarry.operators.frames import (
    count_violations,
    total,
    union_sources,
    pad_groups,
)
from ironquarry.operators.gate import (
    DEFAULT_QUALITY_GATE,
    FAILED_GATE,
    KEPT,
    NO_CONTENT,
    Gate,
    with_line_and_token_counts,
    apply_quality_gate,
)
from ironquarry.operators.repos import (
    assess_contents,
    decode_base64_content,
    dedup_by_content_id,
    filter_path_suffix,
    join_file_contents,
    prefilter_by_ids,
    suffix_selected,
    assessed_candidates_with_counts,
    encoded_candidates_with_counts,
    with_decoded_bytes,
    with_language,
)
from ironquarry.sources.storage import materialize
from ironquarry.sources.tables import RepoTables


def candidate_counts() -> list[Column]:
    """Return aggregate expressions that count assessed candidates by outcome."""
    outcome = col("outcome")
    return [
        total("copies").alias("candidates"),
        total("copies", outcome == NO_CONTENT).alias("undecodable"),
        total("copies", outcome == FAILED_GATE).alias("failed_gate"),
        total("copies", outcome != KEPT).alias("skipped"),
        total("copies", outcome == KEPT).alias("kept"),
    ]


def repo_ingest_stats(
    repos: RepoTables, gate: Gate = DEFAULT_QUALITY_GATE
) -> DataFrame:
    """Return a single row with the `candidate_counts` of a build."""
    return assessed_candidates_with_counts(repos, gate).agg(*candidate_counts())


def repo_rejects(repos: RepoTables, gate: Gate = DEFAULT_QUALITY_GATE) -> DataFrame:
    """Return each rejected candidate, once per license row, with the first check it fails."""
    candidates = encoded_candidates_with_counts(repos).withColumn(
        "is_absent", col("content").isNull()
    )
    reason = (
        when(col("is_absent"), NO_CONTENT)
        .when(col("outcome") == NO_CONTENT, "undecodable")
        .otherwise(gate.failure())
    )
    dropped = assess_contents(candidates, gate, repos.rules).where(
        col("outcome") != KEPT
    )
    rejects = dropped.select(
        "id", "repo_name", "path", "license", reason.alias("reason"), "copies"
    )
    return explode_copies(rejects)


def _funnel_stages(files: DataFrame, first_number: int, **stages: Column) -> DataFrame:
    counts = files.agg(*(count_expr.alias(name) for name, count_expr in stages.items()))
    row_structs = (
        struct(lit(stage_no), lit(name), col(name).alias("remaining"))
        for stage_no, name in enumerate(stages, start=first_number)
    )
    return counts.select(inline(array(*row_structs))).toDF(
        "stage_no", "stage", "remaining"
    )


def repo_filter_funnel(
    repos: RepoTables, gate: Gate = DEFAULT_QUALITY_GATE
) -> DataFrame:
    """Count the files remaining after each stage, from the raw listing to the output records.

    The first six stages use only metadata columns. Content is joined only for files that pass them.
    """
    rules, is_text = repos.rules, ~col("binary")
    is_selected = is_text & suffix_selected(rules)
    is_accepted = col("outcome") == KEPT
    content_metadata = repos.contents.select(
        "id", "binary", "size", lit(True).alias("stored")
    )
    metadata_stages = _funnel_stages(
        dedup_by_content_id(repos.files).join(content_metadata, "id", "left"),
        first_number=1,
        listed=repos.files.select(count("*")).scalar(),
        deduplicated=count("*"),
        has_contents=count("stored"),
        not_binary=count_if(is_text),
        suffix=count_if(is_selected),
        size=count_if(is_selected & (col("size") < rules.max_bytes)),
    )

    files, contents = prefilter_by_ids(
        repos.files, repos.contents, suffix_selected(rules)
    )
    license_counts = repos.licenses.groupBy("repo_name").agg(
        count("*").alias("license_rows")
    )
    selected_files = filter_path_suffix(dedup_by_content_id(files), rules)
    with_licenses = lookup_join(
        selected_files, license_counts, ["repo_name"], census=repos.files
    )
    content_stages = _funnel_stages(
        assess_contents(
            join_file_contents(with_licenses, contents, rules), gate, rules
        ),
        first_number=7,
        decoded=count_if(col("outcome") != NO_CONTENT),
        gated=count_if(is_accepted),
        licensed=total(coalesce("license_rows", lit(1)), is_accepted),
    )
    return metadata_stages.union(content_stages)


def dedup_lost_contents(
    files: DataFrame, contents: DataFrame, gate: Gate = DEFAULT_QUALITY_GATE
) -> DataFrame:
    """Find usable contents lost because deduplication keeps a copy with an unselected suffix."""
    files, contents = prefilter_by_ids(files, contents, suffix_selected())
    unselected = (
        files.where(~suffix_selected())
        .groupBy("id")
        .agg(F.max("path").alias("chosen_path"))
    )
    selected_files = dedup_by_content_id(filter_path_suffix(files))
    lost = selected_files.join(unselected, "id").where(col("chosen_path") > col("path"))
    usable = apply_quality_gate(
        decode_base64_content(join_file_contents(lost, contents)), gate
    )
    return usable.select("id", "chosen_path", "repo_name", "path", "num_tokens")


def missed_suffix_yield(
    files: DataFrame, contents: DataFrame, gate: Gate = DEFAULT_QUALITY_GATE
) -> DataFrame:
    """Report the extra yield from case-insensitive matching and unselected mainframe suffixes."""
    extension = extract_extension(col("path"))
    is_missed = ~suffix_selected() & extension.isin(
        *SELECTED_EXTENSIONS, *UNSELECTED_EXTENSIONS
    )
    files, contents = prefilter_by_ids(files, contents, is_missed)
    missed = with_language(
        dedup_by_content_id(files).where(col("id").isNotNull() & is_missed)
    )
    is_usable = col("outcome") == KEPT
    return (
        assess_contents(join_file_contents(missed, contents, how="left"), gate)
        .groupBy("extension")
        .agg(
            count("*").alias("files"),
            count_if(is_usable).alias("usable"),
            total("num_tokens", is_usable).alias("tokens"),
        )
    )


def latin1_misread_audit(
    contents: DataFrame, gate: Gate = DEFAULT_QUALITY_GATE
) -> DataFrame:
    """Find UTF-8 files garbled by Latin-1 decoding and flag any change in the quality gate result.

    Latin-1 decodes bytes 0x85 and 0xA0 inside a UTF-8 character as a line break and whitespace.
    """
    utf8 = col("bytes").cast("string")
    files = with_decoded_bytes(contents.where(~col("binary"))).where(
        (length(utf8) < length("bytes")) & is_valid_utf8(utf8)
    )
    for encoding, text in (("latin1", decode("bytes", "ISO-8859-1")), ("utf8", utf8)):
        files = with_line_and_token_counts(
            files.withColumn("content", text), gate.tokenizer
        ).withColumnsRenamed(
            {"num_lines": f"{encoding}_lines", "num_tokens": f"{encoding}_tokens"}
        )
    latin1_cols = ("latin1_lines", "latin1_tokens")
    utf8_cols = ("utf8_lines", "utf8_tokens")
    gate_differs = gate.passes(*latin1_cols) != gate.passes(*utf8_cols)
    return files.select(
        "id", *latin1_cols, *utf8_cols, gate_differs.alias("gate_differs")
    )


def _count_rows_per_key(key: str, **tables: DataFrame) -> DataFrame:
    """Count the rows per non-null key in each of the named tables."""
    tagged = (df.select(key, lit(1).alias(name)) for name, df in tables.items())
    combined = union_sources(tagged).where(col(key).isNotNull())
    return combined.groupBy(key).agg(*(count(name).alias(name) for name in tables))


def check_repo_tables(repos: RepoTables) -> DataFrame:
    """Count violations of eight integrity checks across the three repository tables."""
    id_counts = _count_rows_per_key("id", files=repos.files, contents=repos.contents)
    repo_counts = _count_rows_per_key(
        "repo_name", files=repos.files, licenses=repos.licenses
    )
    file_counts = repos.files.groupBy("id", "repo_name", "path").agg(
        count("*").alias("copies")
    )
    has_null_field = (
        col("id").isNull() | col("repo_name").isNull() | col("path").isNull()
    )
    orphan_count = count_if(col("files") == 0)
    checks = [
        count_violations(
            file_counts,
            null_field=total("copies", has_null_field),
            repeated_row=total(col("copies") - 1),
        ),
        count_violations(
            id_counts,
            id_without_contents=count_if(col("contents") == 0),
            contents_without_file=orphan_count,
        ),
        count_violations(
            with_decoded_bytes(repos.contents),
            wrong_size=count_if(length("bytes") != col("size")),
        ),
        count_violations(
            repo_counts,
            repo_without_license=count_if(col("licenses") == 0),
            license_without_repo=orphan_count,
            several_license_rows=count_if(col("licenses") > 1),
        ),
    ]
    return union_sources(checks)


def most_copied_contents(
    files: DataFrame, contents: DataFrame, top_n: int = 100
) -> DataFrame:
    """Rank the most duplicated contents. Repositories and paths are counted only for the top N."""
    sort_order = [desc("copies"), asc("id")]
    counts = (
        files.where(col("id").isNotNull()).groupBy("id").agg(count("*").alias("copies"))
    )
    top_ids = broadcast(counts.orderBy(*sort_order).limit(top_n).select("id"))
    copy_stats = (
        files.join(top_ids, "id", "left_semi")
        .groupBy("id")
        .agg(
            count("*").alias("copies"),
            count_distinct("repo_name").alias("repos"),
            count_distinct("path").alias("paths"),
        )
    )
    sizes = contents.select("id", "size").join(top_ids, "id", "left_semi")
    ranking = copy_stats.join(sizes, "id", "left").orderBy(*sort_order).limit(top_n)
    return ranking.select(
        row_number().over(Window.orderBy(*sort_order)).alias("place"), "*"
    )


def approx_distinct_contents(files: DataFrame) -> DataFrame:
    """Count rows and estimate distinct contents and repositories, per language and overall (ALL).

    Only HyperLogLog sketches are shuffled. With 2^14 registers their standard error is below 1%.
    """
    languages = explode(array("language", lit("ALL"))).alias("language")
    sketches = (
        with_language(files)
        .groupBy("language")
        .agg(
            count("*").alias("files"),
            hll_sketch_agg("id", 14).alias("contents"),
            hll_sketch_agg("repo_name", 14).alias("repos"),
        )
        .select(languages, "files", "contents", "repos")
    )
    estimates = (
        hll_sketch_estimate(hll_union_agg(name)).alias(name)
        for name in ("contents", "repos")
    )
    return (
        pad_groups(sketches, "language", ["ALL"])
        .groupBy("language")
        .agg(total("files").alias("files"), *estimates)
    )


def repo_copy_families(files: DataFrame, contents: DataFrame) -> DataFrame:
    """Group repositories into families: connected components linked by shared mainframe files.

    Repositories that share a content ID are linked to a single hub rather than pairwise, which
    gives the same components with at most one edge per listing row. Empty files are ignored.
    """
    content_repos = filter_path_suffix(files).select("id", "repo_name").dropna()
    hubs = (
        content_repos.groupBy("id")
        .agg(pick_random_node("repo_name", seed=0).alias("hub"))
        .join(contents.where(col("size") > 0).select("id"), "id")
    )
    edges = (
        lookup_join(content_repos, hubs, ["id"], "inner")
        .select("repo_name", "hub")
        .distinct()
    )
    members = materialize(
        connected_components(edges.toDF("left", "right")), "family-members"
    )
    families = members.groupBy("leader").agg(
        F.min("node").alias("family"), count("*").alias("family_size")
    )
    labeled_members = lookup_join(members, families, ["leader"])
    return labeled_members.select(
        col("node").alias("repo_name"), "family", "family_size"
    )
