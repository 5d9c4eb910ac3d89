"""Archive yield estimates, for planning before most of the blobs have been fetched."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    lit,
    log2,
    regr_intercept,
    regr_slope,
    regr_sxy,
    regr_syy,
    rint,
    shiftrightunsigned,
    sqrt,
    struct,
    upper,
    when,
    xxhash64,
)

from ironquarry.functions.blobs import OK
from ironquarry.functions.languages import Languages, normalize_languages
from ironquarry.functions.tokens import Tokenizer
from ironquarry.operators.archive import TEXT_KEY, read_texts, read_texts_with_counts
from ironquarry.operators.balance import lookup_join
from ironquarry.operators.frames import total, union_sources, pad_groups
from ironquarry.operators.gate import DEFAULT_QUALITY_GATE, Gate
from ironquarry.sources.storage import materialize
from ironquarry.sources.tables import Archive

# Pseudo-count, in files, used to smooth each group's success rate toward the overall rate.
_PRIOR_FILES = 2.0


def estimate_archive_yield(
    archive: Archive,
    languages: Languages = None,
    gate: Gate = DEFAULT_QUALITY_GATE,
    rate: float = 0.2,
    seed: int = 0,
) -> DataFrame:
    """Estimate record and token counts per language by extrapolating from a sample of files.

    Each listing row is sampled with probability `rate`, and only the blobs of sampled rows are
    decompressed. Rows guaranteed to have the same outcome form a stratum, which is sampled
    systematically from a hash-based offset. The result therefore depends on the seed and the rows,
    but not on row order or partitioning.
    """
    if not 0 < rate <= 1:
        raise ValueError("the sampling rate must be above 0 and at most 1")
    languages = normalize_languages(languages)
    listing = archive.of_languages(languages).listing
    listing = listing.withColumn("allowed", archive.extension_allowed())
    stratum_cols = [*TEXT_KEY, "language", "allowed"]
    offset = shiftrightunsigned(xxhash64(lit(seed), *stratum_cols), 11) / 2.0**53
    size_aggs = count("*").alias("listed"), floor(count("*") * rate + offset).alias(
        "sampled"
    )
    strata = materialize(listing.groupBy(*stratum_cols).agg(*size_aggs), "sample")

    sampled = strata.where(col("allowed") & (col("sampled") > 0))
    accepted = read_texts(Archive(sampled, archive.blobs), sampled, gate).where(
        gate.passes()
    )
    sample_yield = accepted.select(
        "language",
        col("sampled").alias("records"),
        (col("sampled") * col("num_tokens")).alias("tokens"),
    )
    counts = union_sources(
        [strata.select("language", "listed", "sampled"), sample_yield]
    )
    return (
        pad_groups(counts, "language", languages)
        .groupBy("language")
        .agg(
            total("listed").alias("listed"),
            total("sampled").alias("sampled"),
            rint(total("records") / rate).cast("long").alias("est_records"),
            rint(total("tokens") / rate).cast("long").alias("est_tokens"),
        )
    )


def fit_token_estimator(
    archive: Archive, tokenizer: Tokenizer, languages: Languages = None
) -> DataFrame:
    """Fit a least-squares regression of token count on recorded file length for each language.

    All decodable files are included. Each distinct text is tokenized once.
    """
    filtered_archive = archive.of_languages(languages).where(
        col("length_bytes").isNotNull()
    )
    text_key = struct(*TEXT_KEY).alias("text")
    token_counts = read_texts_with_counts(
        filtered_archive, gate=Gate.without_limits(tokenizer)
    ).select(text_key, "num_tokens")
    files = lookup_join(
        filtered_archive.listing.select(text_key, "language", "length_bytes"),
        token_counts,
        ["text"],
    )

    regr_cols = ("num_tokens", "length_bytes")
    # Floating-point error can give identical lengths a nonzero variance, so compare min and max.
    has_variance = F.min("length_bytes") < F.max("length_bytes")
    slope = when(has_variance, regr_slope(*regr_cols))
    squared_error = regr_syy(*regr_cols) - slope * regr_sxy(*regr_cols)
    return (
        files.where(col("num_tokens").isNotNull())
        .groupBy("language")
        .agg(
            count("*").alias("files"),
            slope.alias("slope"),
            when(has_variance, regr_intercept(*regr_cols)).alias("intercept"),
            sqrt(F.abs(squared_error) / count("*")).alias("rmse"),
        )
    )


def _length_bucket() -> Column:
    """Bin lengths into at most 128 log-scale buckets, each spanning a factor of about 1.4."""
    length = col("length_bytes")
    return when(length >= 0, floor(2 * log2(length + 1.0))).otherwise(-1).alias("band")


def _charset() -> Column:
    return coalesce(upper("src_encoding"), lit("")).alias("charset")


def _apply_success_rate(
    files: DataFrame,
    history: DataFrame,
    keys: list[str],
    successes_col: str,
    trials_col: str,
) -> DataFrame:
    """Multiply each file's keep_probability by its group's smoothed historical success rate."""
    overall_rate = history.agg(
        (total(successes_col) + 0.5) / (total(trials_col) + 1.0)
    ).first()[0]
    rate = (total(successes_col) + _PRIOR_FILES * overall_rate) / (
        total(trials_col) + _PRIOR_FILES
    )
    with_rates = lookup_join(
        files, history.groupBy(*keys).agg(rate.alias("rate")), keys
    )
    probability = col("keep_probability") * coalesce("rate", lit(overall_rate))
    return with_rates.withColumn("keep_probability", probability).drop("rate")


def predict_fetch_yield(
    archive: Archive,
    crawled_before: date,
    languages: Languages = None,
    gate: Gate = DEFAULT_QUALITY_GATE,
) -> DataFrame:
    """Predict the probability that ingestion keeps each file crawled on or after a cutoff date.

    The model is trained on files crawled before the cutoff and mirrors the ingestion checks. The
    extension rule is applied directly, the decode rate is estimated per charset, and the quality
    gate pass rate per language and length bucket. No blobs are fetched for the files being scored.
    Files without a crawl date are scored rather than used for training.
    """
    filtered_archive = archive.of_languages(languages)
    before_cutoff = coalesce(
        col("visit_date").cast("date") < lit(crawled_before), lit(False)
    )
    training = filtered_archive.where(before_cutoff & archive.extension_allowed())
    training_texts = read_texts_with_counts(
        training, ["language", _length_bucket()], gate
    )
    outcomes = training_texts.groupBy(_charset(), "language", "band").agg(
        total("copies").alias("files"),
        total("copies", col("status") == OK).alias("decoded"),
        total("copies", gate.passes()).alias("kept"),
    )
    history = materialize(outcomes, "fetch-history")

    file_cols = ["blob_id", "repo_name", "path", "language"]
    base_probability = (
        archive.extension_allowed().cast("double").alias("keep_probability")
    )
    files = filtered_archive.listing.where(~before_cutoff).select(
        *file_cols, _charset(), _length_bucket(), base_probability
    )
    files = _apply_success_rate(files, history, ["charset"], "decoded", "files")
    files = _apply_success_rate(files, history, ["language", "band"], "kept", "decoded")
    return files.select(*file_cols, "keep_probability")
