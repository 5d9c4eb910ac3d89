"""Queries over `plain_files`, which contains source files already decoded to text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ironquarry.functions import text, tokens
from ironquarry.operators import gate
from ironquarry.reports import lengths
from ironquarry.sources.tables import Tables


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return Tables(spark, folder).read("plain_files")


def count_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Count the lines in each file."""
    num_lines = text.count_lines(col("content"))
    return _files(spark, folder).select("file_id", num_lines.alias("num_lines"))


def count_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Count the word tokens in each file."""
    num_tokens = tokens.count_tokens(col("content"))
    return _files(spark, folder).select("file_id", num_tokens.alias("num_tokens"))


def count_lines_and_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Count the lines and word tokens in each file."""
    return gate.with_line_and_token_counts(_files(spark, folder)).select(
        "file_id", "num_lines", "num_tokens"
    )


def count_model_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Count the tokens in each file using the tokenizer in `tokenizer_merges`."""
    num_tokens = tokens.count_tokens(col("content"), Tables(spark, folder).tokenizer())
    return _files(spark, folder).select("file_id", num_tokens.alias("num_tokens"))


def drop_missing_content(spark: SparkSession, folder: str) -> DataFrame:
    """Drop files with null or empty content."""
    return gate.drop_missing_content(_files(spark, folder))


def filter_line_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Return the files within the line limits, with their line counts."""
    return gate.filter_line_bounds(_files(spark, folder)).drop("content")


def filter_token_limit(spark: SparkSession, folder: str) -> DataFrame:
    """Return the files within the token limit, with their word token counts."""
    return gate.filter_token_limit(_files(spark, folder)).drop("content")


def quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Return the files that pass the quality gate, with their content and word token counts."""
    return gate.apply_quality_gate(_files(spark, folder))


def gate_threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Report the corpus size for different combinations of line and token limits."""
    return lengths.gate_threshold_sweep(_files(spark, folder))


def approx_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate quantiles of line and word token counts by language."""
    return lengths.approx_length_quantiles(_files(spark, folder))


def compare_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Compare word and model token counts by language, and their effect on which files pass."""
    model_gate = gate.Gate(tokenizer=Tables(spark, folder).tokenizer())
    return lengths.compare_token_counts(_files(spark, folder), model_gate)
