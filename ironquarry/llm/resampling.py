"""Select the corpus documents most similar to a target dataset using importance resampling.

The corpus and the target are each modelled as a bag of hashed word n-grams. A document's weight is
its log-likelihood ratio of target to corpus. Adding Gumbel noise and taking the top scores (Gumbel
top-k) samples without replacement in proportion to the likelihood ratio. Log values are stored as
fixed-point integers (thousandths), so sums do not depend on summation order.

Texts are scanned twice, to count features and to compute weights, and are never shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    concat,
    conv,
    desc,
    floor,
    lit,
    ln,
    sha2,
    substring,
    when,
)

from ironquarry.functions.batches import byte_lengths, split_by_bytes
from ironquarry.llm.span_crc import crc32_of_spans
from ironquarry.llm.texts import sizes_to_offsets, map_texts, text_or_empty
from ironquarry.operators.frames import union_sources
from ironquarry.operators.ordering import with_exclusive_prefix_sum
from ironquarry.sources.storage import materialize

# Capped because per-bucket counts are collected to the driver and log ratios are broadcast.
MAX_BUCKETS = 1 << 22

_LOG_SCALE = 1000
_WORDS_PER_BATCH = 1 << 16

# Word characters are ASCII letters, digits and all non-ASCII bytes. Only A-Z are lowercased.
_WORD_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()


def _tokenize_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a buffer of space-terminated words, their offsets and each text's first word index."""
    joined = b" ".join([b"", *texts.cast(pa.large_binary()).to_pylist(), b""])
    data = np.frombuffer(joined.translate(_WORD_NORMALIZATION_TABLE), np.uint8)
    in_word = data != ord(" ")
    starts, ends = np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2).T
    text_offsets = np.searchsorted(starts, sizes_to_offsets(byte_lengths(texts) + 1))
    return (
        data[1:][in_word[1:] | in_word[:-1]],
        sizes_to_offsets(ends - starts + 1),
        text_offsets,
    )


@dataclass(frozen=True)
class HashedNgrams:
    """Feature hasher that buckets space-joined n-grams of 1 to `max_words` words by CRC-32."""

    buckets: int = 10_000
    max_words: int = 3

    def __post_init__(self):
        if not 0 < self.buckets <= MAX_BUCKETS or self.max_words < 1:
            raise ValueError(
                f"features need 1 to {MAX_BUCKETS:,} buckets and at least one word"
            )

    def of(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield batches of features as (n-gram size, text indices, bucket indices)."""
        data, word_offsets, text_offsets = _tokenize_words(texts)
        for start in range(0, text_offsets[-1], _WORDS_PER_BATCH):
            word_ids = np.arange(start, min(start + _WORDS_PER_BATCH, text_offsets[-1]))
            text_ids = np.searchsorted(text_offsets, word_ids, "right") - 1
            remaining_words = text_offsets[text_ids + 1] - word_ids
            for n in range(1, self.max_words + 1):
                valid = remaining_words >= n
                checksums = crc32_of_spans(
                    data,
                    word_offsets[word_ids[valid]],
                    word_offsets[word_ids[valid] + n] - 1,
                )
                yield n, text_ids[valid], checksums % self.buckets


DEFAULT_FEATURES = HashedNgrams()


def count_features(
    docs: DataFrame, features: HashedNgrams = DEFAULT_FEATURES
) -> np.ndarray:
    """Count the features of the `text` column per bucket, including repeats and ignoring nulls."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(features.buckets, np.int64)
        for batch in batches:
            for chunk in split_by_bytes(batch[0], byte_lengths(batch[0])):
                for _, _, buckets in features.of(chunk):
                    counts += np.bincount(buckets, minlength=len(counts))
        nonzero_buckets = np.flatnonzero(counts)
        yield pa.record_batch({"bucket": nonzero_buckets, "n": counts[nonzero_buckets]})

    partial_counts = docs.select(text_or_empty()).mapInArrow(
        count_partition, "bucket long, n long"
    )
    totals = partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(features.buckets, np.int64)
    counts[totals["bucket"].to_numpy()] = totals["n"].to_numpy()
    return counts


@dataclass(frozen=True)
class ImportanceModel:
    """Importance weight model. `gains` holds each bucket's target-to-corpus log ratio."""

    features: HashedNgrams
    gains: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        target: DataFrame,
        features: HashedNgrams = DEFAULT_FEATURES,
    ) -> "ImportanceModel":
        """Fit on all texts in both DataFrames. Add-one smoothing allows either to be empty."""
        corpus_counts, target_counts = (
            count_features(df, features) + 1.0 for df in (docs, target)
        )
        ratios = (
            target_counts * corpus_counts.sum() / (corpus_counts * target_counts.sum())
        )
        return cls(features, np.floor(_LOG_SCALE * np.log(ratios)).astype(np.int64))

    def weigh(self, docs: DataFrame) -> DataFrame:
        """Return (doc_id, n_words, n_features, weight) per row, with zeros if it has no words."""
        features = self.features
        log_ratios = docs.sparkSession.sparkContext.broadcast(self.gains)

        def compute_weights(texts: pa.Array) -> pa.Array:
            word_counts, feature_counts, weights = totals = np.zeros(
                (3, len(texts)), np.int64
            )
            for n, text_ids, buckets in features.of(texts):
                ngram_counts = np.bincount(text_ids, minlength=len(texts))
                feature_counts += ngram_counts
                if n == 1:
                    word_counts += ngram_counts
                np.add.at(weights, text_ids, log_ratios.value[buckets])
            return pa.StructArray.from_arrays(
                list(totals), ["n_words", "n_features", "weight"]
            )

        stats = map_texts(
            "text", compute_weights, "n_words long, n_features long, weight long"
        )
        return docs.select("doc_id", stats.alias("weighed")).select(
            "doc_id", "weighed.*"
        )


def gumbel_noise(seed: int) -> Column:
    """Return Gumbel noise derived from the seed and doc_id, so task retries are deterministic."""
    digest = sha2(
        concat(lit(f"{seed}:"), text_or_empty(col("doc_id").cast("string"))), 256
    )
    uniform = (conv(substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2**32
    return floor(-_LOG_SCALE * ln(-ln(uniform)))


def resample(
    docs: DataFrame,
    model: ImportanceModel,
    fraction: float,
    min_words: int = 20,
    seed: int = 42,
) -> DataFrame:
    """Return (doc_id, n_words, n_features, weight, score, rank) per row, ranking only sampled rows.

    Samples the top-scoring `fraction` of rows with at least `min_words` words, rounding down. Ties
    are broken by ascending doc_id, nulls last. Duplicate rows are separate candidates and get
    consecutive ranks. Null or empty texts have weight 0, long texts are not truncated, other
    columns are ignored, and empty input gives empty output.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"a share lies between 0 and 1, unlike {fraction}")
    scored = model.weigh(docs).withColumn("score", col("weight") + gumbel_noise(seed))
    scored = materialize(scored, "importance-scores")
    is_candidate = col("n_words") >= min_words
    candidates = scored.where(is_candidate)
    sample_size = math.floor(Fraction(str(fraction)) * candidates.count())

    sort_keys = [desc("score"), asc_nulls_last("doc_id"), col("n_words")]
    ranked = with_exclusive_prefix_sum(candidates, "rank", lit(1), sort_keys)
    sampled = ranked.withColumn(
        "rank", when(col("rank") < sample_size, col("rank") + 1)
    )
    return union_sources([sampled, scored.where(~is_candidate)])
