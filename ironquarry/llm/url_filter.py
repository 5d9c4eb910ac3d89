"""Allow or block pages by host and path rules without joining the pages to the rules.

Each URL has a candidate key for every rule that could match it: each parent domain of its host,
combined with each path prefix whose length equals that of some rule's path. The candidate keys of
all pages form the universe of a Bloom filter cascade over the rules, which gives each task an exact
membership test. A second cascade, built from the rules alone, separates block from allow rules.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_or,
    call_function,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    flatten,
    left,
    length,
    lit,
    raise_error,
    size,
    split,
    transform,
    when,
)

from ironquarry.llm.bloom_cascade import BloomCascade, encode_keys, build_cascade
from ironquarry.llm.rows import unique_column_name
from ironquarry.llm.sharing import broadcast_object
from ironquarry.llm.urls import ascii_lower, extract_host, extract_path
from ironquarry.operators.frames import with_column_evaluated_once

ALLOW, BLOCK = "allow", "block"

# The maximum DNS name length, and the maximum URL length supported by both browsers and sitemaps.
MAX_RULE_HOST_LENGTH = 253
MAX_RULE_PATH_LENGTH = 2_048

# Separates the host and path in a key. Neither can contain this character.
_SEPARATOR = "#"


def _validate_rules(rules: DataFrame) -> DataFrame:
    """Validate and deduplicate rules, returning (host, path, key, blocks) rows."""
    host = ascii_lower("host")
    path = coalesce("path", lit(""))
    action = col("action")
    is_valid = action.isin(ALLOW, BLOCK) & (length(host) <= MAX_RULE_HOST_LENGTH)
    is_valid &= length(path) <= MAX_RULE_PATH_LENGTH
    error = raise_error(
        concat_ws(" ", lit("not a valid URL rule:"), action, host, path)
    )
    return (
        rules.where(col("host") != "")
        .groupBy(host.alias("host"), path.alias("path"))
        .agg(bool_or(when(is_valid, action == BLOCK).otherwise(error)).alias("blocks"))
        .withColumn("key", concat_ws(_SEPARATOR, "host", "path"))
    )


def _candidate_keys(rules: DataFrame) -> Column:
    """Build candidate keys from `host` and `path`. Rule length limits bound the driver collect."""
    num_labels = size(split("host", r"\."))
    rule_sizes = rules.agg(collect_set(num_labels), collect_set(length("path"))).first()
    label_counts, path_lengths = (
        lit(sorted(sizes)).cast("array<int>") for sizes in rule_sizes
    )

    def build_domain_keys(label_count: Column) -> Column:
        domain = call_function("substring_index", col("host"), lit("."), -label_count)
        lengths = F.filter(path_lengths, lambda n: n <= length("path"))
        return transform(
            lengths, lambda n: concat_ws(_SEPARATOR, domain, left("path", n))
        )

    return flatten(transform(label_counts, build_domain_keys))


def _find_longest_match(
    key_lists: pa.Array, rule_cascade: BloomCascade, block_cascade: BloomCascade
) -> pa.Array:
    keys = key_lists.flatten().dictionary_encode()
    distinct_keys = encode_keys(keys.dictionary)
    key_indices = keys.indices.to_numpy()
    has_rule = rule_cascade.contains(distinct_keys)
    rules = {}
    for key_idx, is_blocked in zip(
        np.flatnonzero(has_rule), block_cascade.contains(distinct_keys[has_rule])
    ):
        host, path = distinct_keys[key_idx].decode().split(_SEPARATOR)
        rules[key_idx] = (
            len(host + path),
            len(host),
            host + path,
            BLOCK if is_blocked else ALLOW,
        )

    row_indices = np.repeat(np.arange(len(key_lists)), pc.list_value_length(key_lists))
    is_match = has_rule[key_indices]
    best_matches = [(0, 0, None, None)] * len(key_lists)
    for row_idx, key_idx in zip(row_indices[is_match], key_indices[is_match]):
        best_matches[row_idx] = max(best_matches[row_idx], rules[key_idx])
    result_type = pa.struct({"rule": pa.utf8(), "verdict": pa.utf8()})
    return pa.array([rule[2:] for rule in best_matches], result_type)


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add the `host` and `path` of each page's `url`, the best matching `rule`, and a `verdict`.

    `rules` has columns (host, path, action), where action is allow or block. A rule matches its host
    and all subdomains when its path is a prefix of the URL's path. The longest combined host and
    path takes precedence, then the longer host, then block over allow. If no rule matches, `rule`
    is null and the verdict is `default`.

    A null URL or one without `://` has an empty host and path and matches no rule. A rule without a
    host is ignored, one without a path covers the whole host, and an unknown action fails the job.
    The four output columns are overwritten if present, and duplicate rows are preserved. `pages` is
    evaluated more than once and must be deterministic. Empty input produces empty output.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"the default verdict must be {ALLOW} or {BLOCK}")
    rules = _validate_rules(rules)
    parsed_df = pages.withColumns(
        {"host": extract_host("url"), "path": extract_path("url")}
    )
    keys = _candidate_keys(rules)
    rule_cascade = build_cascade(rules, parsed_df.select(explode(keys).alias("key")))
    block_cascade = build_cascade(rules.where("blocks"), rules)
    cascades = broadcast_object(pages.sparkSession, (rule_cascade, block_cascade))

    def match_rule(key_lists: pa.Array) -> pa.Array:
        return _find_longest_match(key_lists, *cascades.value)

    match_col = unique_column_name(parsed_df, "match")
    match_udf = arrow_udf(match_rule, "struct<rule: string, verdict: string>")
    verdict = coalesce(col(match_col)["verdict"], lit(default))
    matched_df = with_column_evaluated_once(parsed_df, match_col, keys).withColumn(
        match_col, match_udf(match_col)
    )
    return matched_df.withColumns(
        {"rule": col(match_col)["rule"], "verdict": verdict}
    ).drop(match_col)
