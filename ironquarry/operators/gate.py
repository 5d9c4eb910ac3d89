"""Quality gate that filters training files by line count and token count."""

import sys
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from ironquarry.functions.text import count_lines
from ironquarry.functions.tokens import WORDS, Tokenizer, count_tokens
from ironquarry.operators.frames import with_column_evaluated_once

# Possible ingestion outcomes for a listed file.
KEPT = "kept"
NO_CONTENT = "no_content"
BAD_EXTENSION = "bad_extension"
FAILED_GATE = "failed_gate"
OUTCOMES = (NO_CONTENT, BAD_EXTENSION, FAILED_GATE, KEPT)

# Builds never fetch files with a bad extension, so they cannot tell whether those have content.
SKIPPED_EXTENSION = "skipped_extension"
BUILD_OUTCOMES = (SKIPPED_EXTENSION, NO_CONTENT, FAILED_GATE, KEPT)


@dataclass(frozen=True)
class Gate:
    """Inclusive limits on line and token counts. Oversized files are dropped, never truncated.

    The tokenizer affects which files pass, so it is required: use `WORDS` or a model's tokenizer.
    """

    min_lines: int = 10
    max_lines: int = 10_000
    max_tokens: int = 128_000
    tokenizer: Tokenizer = field(kw_only=True)

    @classmethod
    def without_limits(cls, tokenizer: Tokenizer) -> "Gate":
        """Create an unbounded gate, so tokens are counted regardless of file length."""
        return cls(0, sys.maxsize, sys.maxsize, tokenizer=tokenizer)

    def lines_fit(self, num_lines: Column) -> Column:
        """Return whether the line count is within the limits. Empty files always fail."""
        return num_lines.between(max(self.min_lines, 1), self.max_lines)

    def passes(
        self, lines_col: str = "num_lines", tokens_col: str = "num_tokens"
    ) -> Column:
        """Return whether the counts in the given columns are within all limits. Never null."""
        within_limits = self.lines_fit(col(lines_col)) & (
            col(tokens_col) <= self.max_tokens
        )
        return coalesce(within_limits, lit(False))

    def failure(self) -> Column:
        """Return the first failure reason based on num_lines and num_tokens, or null if none."""
        num_lines = coalesce(col("num_lines"), lit(0))
        return (
            when(num_lines == 0, "empty")
            .when(num_lines < self.min_lines, "too_few_lines")
            .when(num_lines > self.max_lines, "too_many_lines")
            .when(col("num_tokens") > self.max_tokens, "too_many_tokens")
        )


DEFAULT_QUALITY_GATE = Gate(tokenizer=WORDS)


def _with_line_count(files: DataFrame) -> DataFrame:
    return with_column_evaluated_once(files, "num_lines", count_lines(col("content")))


def with_line_and_token_counts(
    files: DataFrame, tokenizer: Tokenizer = WORDS
) -> DataFrame:
    """Add num_lines and num_tokens, computed from each file's `content`."""
    num_tokens = count_tokens(col("content"), tokenizer)
    return with_column_evaluated_once(_with_line_count(files), "num_tokens", num_tokens)


def with_gate_metrics(files: DataFrame, gate: Gate = DEFAULT_QUALITY_GATE) -> DataFrame:
    """Add the `gate.passes` metrics to all rows, tokenizing only files within the line limits."""
    eligible_content = when(gate.lines_fit(col("num_lines")), col("content"))
    num_tokens = count_tokens(eligible_content, gate.tokenizer)
    return with_column_evaluated_once(_with_line_count(files), "num_tokens", num_tokens)


def drop_missing_content(files: DataFrame) -> DataFrame:
    """Drop files whose content is null or empty."""
    return files.where(col("content") != "")


def filter_line_bounds(
    files: DataFrame, gate: Gate = DEFAULT_QUALITY_GATE
) -> DataFrame:
    """Add num_lines and keep files within the line limits."""
    return _with_line_count(files).where(gate.lines_fit(col("num_lines")))


def filter_token_limit(
    files: DataFrame, gate: Gate = DEFAULT_QUALITY_GATE
) -> DataFrame:
    """Add num_tokens and keep files within the token limit. There is no minimum."""
    num_tokens = count_tokens(col("content"), gate.tokenizer)
    counted = with_column_evaluated_once(files, "num_tokens", num_tokens)
    return counted.where(col("num_tokens") <= gate.max_tokens)


def apply_quality_gate(
    files: DataFrame, gate: Gate = DEFAULT_QUALITY_GATE
) -> DataFrame:
    """Keep files that pass the gate and add num_tokens. Requires only a `content` column."""
    line_filtered = filter_line_bounds(drop_missing_content(files), gate).drop(
        "num_lines"
    )
    return filter_token_limit(line_filtered, gate)
