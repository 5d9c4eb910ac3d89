"""Document-level toxicity scoring and filtering with per-language thresholds.

A network is overconfident on its training texts, so their scores would bias the thresholds.
Calibration uses their out-of-fold scores instead, so no labels need to be held out from either
training or calibration.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    explode,
    floor,
    lit,
    min_by,
    sequence,
    struct,
    when,
    xxhash64,
)

from ironquarry.functions.batches import byte_lengths, split_by_bytes
from ironquarry.llm import text_cnn
from ironquarry.llm.labelled import resolve_binary_labels, sample_labelled_documents
from ironquarry.llm.rows import row_key, exclude_by_row_key
from ironquarry.llm.sharing import broadcast_object
from ironquarry.llm.texts import map_texts, text_or_empty
from ironquarry.operators.balance import lookup_join
from ironquarry.sources.storage import materialize

DEFAULT_THRESHOLD = 0.5

# Default size limits for the training sample.
MAX_DOCUMENTS = 20_000
MAX_BYTES = 24 << 20

# Candidate thresholds are multiples of 1 / _THRESHOLD_GRID_SIZE.
_THRESHOLD_GRID_SIZE = 100

# Penalty, in errors, for each grid step away from the default threshold. This keeps languages with
# few labels at the default.
_ERRORS_PER_STEP = 0.1


@dataclass(frozen=True)
class Classifier:
    """A trained network and the out-of-fold scores of its training texts, keyed by text hash."""

    network: text_cnn.TextCNN
    out_of_fold: Mapping[int, float] = field(default_factory=dict)


def _text_hash() -> Column:
    return xxhash64(text_or_empty()).alias("text_key")


def _collect_examples(sample: DataFrame) -> pa.Table:
    examples = sample.select("*", _text_hash()).toArrow()
    return examples.sort_by([("text", "ascending"), ("label", "ascending")])


def _hashed(examples: pa.Table) -> tuple[list[np.ndarray], np.ndarray]:
    texts = examples["text"].combine_chunks()
    hashed_chunks = map(text_cnn.hash_words, split_by_bytes(texts, byte_lengths(texts)))
    return [*chain.from_iterable(hashed_chunks)], examples["label"].to_numpy()


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_DOCUMENTS,
    max_bytes: int = MAX_BYTES,
    hyperparams: text_cnn.Hyperparameters = text_cnn.DEFAULT_HYPERPARAMETERS,
) -> Classifier:
    """Train a toxicity classifier on a sample of the labelled documents.

    `labels` contains (doc_id, label) rows, where 1 means toxic. The sample is limited to
    `max_documents` untruncated texts and `max_bytes` in total. If either class is missing, the
    classifier flags nothing as toxic.
    """
    sample, positive_rate = sample_labelled_documents(
        docs, labels, max_documents, max_bytes
    )
    examples = _collect_examples(sample)
    train_args = *_hashed(examples), positive_rate, hyperparams
    scores = text_cnn.sigmoid(text_cnn.out_of_fold_logits(*train_args))
    out_of_fold = dict(zip(examples["text_key"].to_pylist(), scores.tolist()))
    return Classifier(text_cnn.train(*train_args), out_of_fold)


def compare_hyperparameters(
    docs: DataFrame,
    labels: DataFrame,
    candidates: Sequence[text_cnn.Hyperparameters],
    max_documents: int = MAX_DOCUMENTS,
    max_bytes: int = MAX_BYTES,
) -> DataFrame:
    """Cross-validate each candidate and return its (learning_rate, weight_decay, loss).

    Each candidate runs in its own task, on a broadcast copy of the sample `train_classifier` uses.
    """
    spark = docs.sparkSession
    sample, positive_rate = sample_labelled_documents(
        docs, labels, max_documents, max_bytes
    )
    broadcast_examples = broadcast_object(spark, _collect_examples(sample))

    def cross_validate(indices: pa.Array) -> pa.Array:
        train_args = *_hashed(broadcast_examples.value), positive_rate
        batch_params = [candidates[index] for index in indices.to_pylist()]
        losses = [
            text_cnn.cross_validated_loss(*train_args, params)
            for params in batch_params
        ]
        result_type = pa.struct(
            dict.fromkeys([*text_cnn.Hyperparameters._fields, "loss"], pa.float64())
        )
        return pa.array(
            [(*params, loss) for params, loss in zip(batch_params, losses)], result_type
        )

    trial_udf = arrow_udf(
        cross_validate, "learning_rate double, weight_decay double, loss double"
    )
    candidate_ids = spark.range(len(candidates), numPartitions=max(len(candidates), 1))
    return candidate_ids.select(trial_udf("id").alias("trial")).select("trial.*")


def toxicity_score(
    spark: SparkSession, model: text_cnn.TextCNN, text: Column | str
) -> Column:
    """Score toxicity from 0 to 1 using only the text. Broadcasts the model (a fixed 13 MB)."""
    broadcast_model = broadcast_object(spark, model)

    def score_batch(texts: pa.Array) -> pa.Array:
        return broadcast_model.value.score(texts)

    return map_texts(text, score_batch, "double", chunk_bytes=4 << 20)


def calibrate_thresholds(
    scored: DataFrame, labels: DataFrame, miss_cost: float = 1.0
) -> DataFrame:
    """Return the lowest-cost (lang, threshold) over all labelled (doc_id, lang, score) rows.

    A false negative (a toxic document that is kept) costs `miss_cost`; a false positive costs 1.
    """
    score_bin, cutoff = col("step"), col("cut")
    histogram = (
        scored.join(resolve_binary_labels(labels), "doc_id")
        .groupBy(
            "lang", "label", floor(col("score") * _THRESHOLD_GRID_SIZE).alias("step")
        )
        .count()
    )
    false_neg = (col("label") == 1) & (score_bin < cutoff)
    false_pos = (col("label") == 0) & (score_bin >= cutoff)
    errors = F.sum(
        col("count") * when(false_neg, miss_cost).when(false_pos, 1.0).otherwise(0.0)
    )
    cost = errors + _ERRORS_PER_STEP * F.abs(
        cutoff - DEFAULT_THRESHOLD * _THRESHOLD_GRID_SIZE
    )
    return (
        histogram.withColumn(
            "cut", explode(sequence(lit(1), lit(_THRESHOLD_GRID_SIZE - 1)))
        )
        .groupBy("lang", "cut")
        .agg(cost.alias("cost"))
        .groupBy("lang")
        .agg(
            (min_by("cut", struct("cost", "cut")) / _THRESHOLD_GRID_SIZE).alias(
                "threshold"
            )
        )
    )


def _apply_out_of_fold_scores(scored: DataFrame, model: Classifier) -> DataFrame:
    """Replace the scores of training texts and their duplicates with out-of-fold scores.

    The size of the broadcast lookup table is bounded by the training sample.
    """
    columns = {
        "text_key": pa.array(model.out_of_fold.keys(), pa.int64()),
        "out_of_fold": pa.array(model.out_of_fold.values(), pa.float64()),
    }
    out_of_fold_scores = broadcast(
        scored.sparkSession.createDataFrame(pa.table(columns))
    )
    score = coalesce("out_of_fold", "score")
    return scored.join(out_of_fold_scores, "text_key", "left").withColumn(
        "score", score
    )


def _score_and_flag(
    docs: DataFrame, labels: DataFrame, model: Classifier | None, miss_cost: float
) -> DataFrame:
    model = model or train_classifier(docs, labels)
    score = toxicity_score(docs.sparkSession, model.network, "text").alias("score")
    scored = docs.select(row_key().alias("row"), _text_hash(), "doc_id", "lang", score)
    scored = materialize(scored, "toxicity")

    lang_key = struct("lang").alias("language")
    thresholds = calibrate_thresholds(
        _apply_out_of_fold_scores(scored, model), labels, miss_cost
    )
    thresholds = materialize(thresholds.select(lang_key, "threshold"), "thresholds")
    threshold = coalesce("threshold", lit(DEFAULT_THRESHOLD))
    return lookup_join(scored.select("*", lang_key), thresholds, ["language"]).select(
        *scored.columns,
        threshold.alias("threshold"),
        (col("score") >= threshold).alias("rejected"),
    )


def classify_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    model: Classifier | None = None,
    miss_cost: float = 1.0,
) -> DataFrame:
    """Return one (doc_id, lang, score, threshold, rejected) per input row, including duplicates.

    `labels` contains (doc_id, label) rows, used to calibrate the thresholds and to train a model if
    none is provided. Scores at or above the threshold are rejected, and languages without labels
    use 0.5. Null text is scored as '', and a null `lang` is treated as a separate language. Rows
    with a null ID are unlabelled but still scored. Long texts are not truncated, other columns are
    ignored, and empty input produces empty output.
    """
    return _score_and_flag(docs, labels, model, miss_cost).drop("row", "text_key")


def drop_toxic(
    docs: DataFrame,
    labels: DataFrame,
    model: Classifier | None = None,
    miss_cost: float = 1.0,
) -> DataFrame:
    """Return the rows not rejected by `classify_toxicity`, keeping all columns and duplicates."""
    return exclude_by_row_key(
        docs, _score_and_flag(docs, labels, model, miss_cost).where("rejected")
    )
