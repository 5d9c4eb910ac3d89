"""File length statistics for choosing the quality gate's thresholds and tokenizer.

The input is any table of files with `language` and `content` columns.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    struct,
    try_divide,
)

from ironquarry.functions.tokens import count_tokens
from ironquarry.operators.frames import total
from ironquarry.operators.gate import (
    Gate,
    drop_missing_content,
    filter_line_bounds,
    with_line_and_token_counts,
)


def gate_threshold_sweep(
    files: DataFrame,
    min_lines: Sequence[int] = (1, 5, 10, 20),
    max_lines: Sequence[int] = (1_000, 10_000),
    max_tokens: Sequence[int] = (2_000, 8_000, 128_000),
) -> DataFrame:
    """Count the files and word tokens that pass each threshold combination, in a single scan."""
    num_lines = col("num_lines")
    num_tokens = col("num_tokens")
    row_structs = []
    for line_min, line_max, token_max in product(min_lines, max_lines, max_tokens):
        passes = num_lines.between(line_min, line_max) & (num_tokens <= token_max)
        thresholds = map(lit, (line_min, line_max, token_max))
        row_structs.append(
            struct(*thresholds, count_if(passes), total(num_tokens, passes))
        )
    totals = with_line_and_token_counts(drop_missing_content(files)).agg(
        array(*row_structs).alias("rows")
    )
    sweep = totals.select(inline("rows"))
    return sweep.toDF("min_lines", "max_lines", "max_tokens", "files", "tokens")


def approx_length_quantiles(
    files: DataFrame, percents: Sequence[int] = (1, 10, 25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate line and word token count quantiles per language, within 0.01% rank error."""
    fractions = [percent / 100 for percent in percents]
    quantiles = (
        with_line_and_token_counts(files.where(col("content").isNotNull()))
        .groupBy("language")
        .agg(
            count("*").alias("files"),
            percentile_approx("num_lines", fractions, 10_000).alias("lines"),
            percentile_approx("num_tokens", fractions, 10_000).alias("tokens"),
        )
        .unpivot(["language", "files"], ["lines", "tokens"], "measure", "estimates")
    )
    by_percent = explode(map_from_arrays(lit(list(percents)), "estimates"))
    estimates = quantiles.select("*", by_percent.alias("percent", "estimate"))
    return estimates.select("language", "measure", "percent", "files", "estimate")


def compare_token_counts(files: DataFrame, gate: Gate) -> DataFrame:
    """Compare word counts with the gate's tokenizer counts, for files within its line limits.

    `disputed` counts the files that exceed the token limit under one count but not the other.
    """
    token_counts = filter_line_bounds(files, gate).select(
        "language",
        count_tokens(col("content")).alias("words"),
        count_tokens(col("content"), gate.tokenizer).alias("pieces"),
    )
    outcome_differs = (col("words") > gate.max_tokens) != (
        col("pieces") > gate.max_tokens
    )
    return token_counts.groupBy("language").agg(
        count("*").alias("files"),
        total("words").alias("word_tokens"),
        total("pieces").alias("model_tokens"),
        try_divide(total("pieces"), total("words")).alias("ratio"),
        count_if(outcome_differs).alias("disputed"),
    )
