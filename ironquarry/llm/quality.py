"""Score document quality using a text classifier and site-level priors.

The classifier's probabilities are pooled by path and host in a hierarchical model: path means vary
around their host's mean, and host means around the corpus mean. The variances are estimated from
the corpus (empirical Bayes) and determine how strongly each level shrinks towards its parent. The
posterior for a document's path replaces the classifier's flat prior, so the site determines the
outcome for borderline texts but not for confident predictions.
"""

import math
import string
import zlib
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    least,
    lit,
    log,
    struct,
    tanh,
    xxhash64,
)

from ironquarry.llm.labelled import sample_labelled_documents
from ironquarry.llm.text_cnn import sigmoid
from ironquarry.llm.texts import map_texts
from ironquarry.operators.balance import lookup_join
from ironquarry.sources.storage import materialize

_BYTE_GROUPS = (
    string.ascii_lowercase.encode() + bytes(range(0x80, 0x100)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" ",
    b"\n",
    *(char.encode() for char in string.punctuation),
)
_GROUP_OF_BYTE = np.array(
    [[byte in group for byte in range(0x100)] for group in _BYTE_GROUPS], "f"
)

_RIDGE_PENALTY = 1.0
_NEWTON_STEPS = 25

# Low enough that no site prior can compensate for blank text.
_BLANK_TEXT_LOGIT = -20.0

# Lower bounds on each level's variance and on a prior's distance from 0 and 1.
_MIN_VARIANCE = 1e-9
_MIN_PRIOR = 1e-3


def _duplicate_ratio(items: list) -> float:
    return 1 - len(set(items)) / len(items) if items else 0.0


def extract_text_features(text: bytes) -> np.ndarray:
    """Extract language-independent features for character composition, repetition and length."""
    words = text.lower().split()
    lines = [line for line in text.splitlines() if line.strip()]
    word_counts = Counter(words)
    n_bytes = max(len(text), 1)
    ratios = [
        *_GROUP_OF_BYTE
        @ np.bincount(np.frombuffer(text, np.uint8), minlength=0x100)
        / n_bytes,
        1 - len(word_counts) / max(len(words), 1),
        max(word_counts.values(), default=0) / max(len(words), 1),
        _duplicate_ratio(list(zip(words, words[1:], words[2:]))),
        _duplicate_ratio(lines),
        sum(line.rstrip().endswith((b".", b"?", b'"')) for line in lines)
        / max(len(lines), 1),
        min(len(zlib.compress(text, 1)) / n_bytes, 1),
    ]
    log_lengths = np.log1p(
        [len(words), n_bytes / (len(words) + 1), len(words) / (len(lines) + 1)]
    )
    return np.concatenate(
        [ratios, np.sqrt(ratios), log_lengths, [1 / math.sqrt(len(words) + 1)]]
    )


def _extract_batch_features(texts: pa.Array) -> list[np.ndarray]:
    return [
        extract_text_features(text)
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]


@dataclass(frozen=True)
class QualityClassifier:
    """A linear model over `extract_text_features`. `good_share` is the positive label rate."""

    weights: np.ndarray
    bias: float
    good_share: float

    def evidence(self, text: Column | str) -> Column:
        """Return the text's log-likelihood ratio of high quality to low quality."""

        def compute_log_ratios(texts: pa.Array) -> pa.Array:
            logits = np.array(_extract_batch_features(texts)) @ self.weights + self.bias
            has_word = pc.match_substring_regex(texts, r"[^\s\v]")
            return pc.if_else(has_word, logits, _BLANK_TEXT_LOGIT)

        return map_texts(text, compute_log_ratios, "double")


def _fit_logistic(features: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, float]:
    """Fit ridge logistic regression with balanced class weights, so it encodes no class prior."""
    mean = features.mean(axis=0)
    scale = features.std(axis=0) + 0.01
    design = np.column_stack([(features - mean) / scale, np.ones(len(labels))])
    sample_weights = len(labels) / (2 * np.bincount(labels)[labels])
    coefs = np.zeros(design.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(design @ coefs)
        gradient = (
            design.T @ (sample_weights * (probs - labels)) + _RIDGE_PENALTY * coefs
        )
        hessian = (design.T * (sample_weights * probs * (1 - probs))) @ design
        step = np.linalg.solve(hessian + _RIDGE_PENALTY * np.eye(len(coefs)), gradient)
        coefs -= step / max(1, np.abs(step).max())
    weights = coefs[:-1] / scale
    return weights, float(coefs[-1] - mean @ weights)


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 20_000,
    max_bytes: int = 64 << 20,
) -> QualityClassifier:
    """Train on a sample of labelled documents. `labels` has (doc_id, label), where 1 means good.

    The sample is limited to `max_documents` untruncated texts and `max_bytes` in total. Only
    features, not text, are collected to the driver. If either class is missing, the weights and
    bias are zero.
    """
    sample, good_share = sample_labelled_documents(
        docs, labels, max_documents, max_bytes
    )
    features = map_texts(
        "text", lambda texts: pa.array(_extract_batch_features(texts)), "array<double>"
    )
    sort_key = xxhash64("text", "label").alias("order")
    examples = (
        sample.select(sort_key, features.alias("features"), "label")
        .toArrow()
        .sort_by("order")
    )
    targets = examples["label"].to_numpy()
    if len(set(targets)) < 2:
        return QualityClassifier(
            np.zeros_like(extract_text_features(b"")), 0.0, good_share
        )
    weights, bias = _fit_logistic(np.stack(examples["features"].to_numpy()), targets)
    return QualityClassifier(weights, bias, good_share)


@dataclass(frozen=True)
class SitePriors:
    """The corpus mean quality and each level's prior strength, as a pseudo-count of documents."""

    mean: float
    host_strength: float
    path_strength: float


def estimate_priors(path_stats: DataFrame) -> SitePriors:
    """Estimate priors from per-path (host, n, total, squares) by nested ANOVA (method of moments).

    A level with no variance of its own gets a very strong prior and shrinks to its parent's mean.
    """
    n, total = col("n"), col("total")
    host_stats = path_stats.groupBy("host").agg(
        count("*").alias("paths"),
        *(F.sum(name).alias(name) for name in ("n", "total", "squares")),
        F.sum(total * total / n).alias("by_path"),
        F.sum(n * n).alias("path_n2"),
    )
    sums = host_stats.agg(
        count("*").alias("hosts"),
        *(F.sum(name).alias(name) for name in host_stats.columns[1:]),
        F.sum(total * total / n).alias("by_host"),
        F.sum(n * n).alias("host_n2"),
        F.sum(col("path_n2") / n).alias("nested_n"),
    ).first()
    if not sums.hosts:
        return SitePriors(0.5, 1.0, 1.0)

    def estimate_variance(sum_squares: float, divisor: float) -> float:
        return max(sum_squares / divisor if divisor > 1e-6 else 0.0, _MIN_VARIANCE)

    mean = sums.total / sums.n
    # Add one Bernoulli pseudo-observation to cover the case where no path has two documents.
    within_var = estimate_variance(
        sums.squares - sums.by_path + mean * (1 - mean), sums.n - sums.paths + 1
    )
    path_sum_squares = (
        sums.by_path - sums.by_host - (sums.paths - sums.hosts) * within_var
    )
    path_var = estimate_variance(path_sum_squares, sums.n - sums.nested_n)
    host_sum_squares = sums.by_host - sums.total * mean - (sums.hosts - 1) * within_var
    host_sum_squares -= (sums.nested_n - sums.path_n2 / sums.n) * path_var
    host_var = estimate_variance(host_sum_squares, sums.n - sums.host_n2 / sums.n)
    return SitePriors(
        mean, max(within_var / host_var, 1.0), max(within_var / path_var, 1.0)
    )


def _posterior_probability(evidence: Column, prior: Column) -> Column:
    prior = least(greatest(prior, lit(_MIN_PRIOR)), lit(1 - _MIN_PRIOR))
    return 0.5 + 0.5 * tanh(0.5 * (evidence + log(prior / (1 - prior))))


def shrink_by_site(evidence: DataFrame, good_share: float) -> DataFrame:
    """Add `text_score`, `host_posterior`, `path_posterior` and `score` to (host, path, evidence).

    Both posteriors are leave-one-out estimates, to avoid counting a document's own text twice. The
    input is scanned twice, so pass a materialized DataFrame.
    """
    text_score = col("text_score")
    scored = evidence.withColumn(
        "text_score", _posterior_probability(col("evidence"), lit(good_share))
    )
    # Wrap the join keys in structs for null-safe equality.
    keyed = scored.withColumns({"host": struct("host"), "path": struct("path")})
    path_stats = keyed.groupBy("host", "path").agg(
        count("*").cast("double").alias("n"),
        F.sum(text_score).alias("total"),
        F.sum(text_score * text_score).alias("squares"),
    )
    path_stats = materialize(path_stats, "paths")
    priors = estimate_priors(path_stats)

    def downweight(value: Column, n_docs: Column) -> Column:
        """Scale a path's contribution to its host to weigh at most `path_strength` documents."""
        return value * priors.path_strength / (n_docs + priors.path_strength)

    n, total = col("n"), col("total")
    host_stats = path_stats.groupBy("host").agg(
        F.sum(downweight(n, n)).alias("host_n"),
        F.sum(downweight(total, n)).alias("host_total"),
    )
    site_stats = materialize(lookup_join(path_stats, host_stats, ["host"]), "sites")

    n_excl_path = priors.host_strength + col("host_n") - downweight(n, n)
    total_excl_path = (
        priors.host_strength * priors.mean + col("host_total") - downweight(total, n)
    )
    host_posterior = (total_excl_path + downweight(total - text_score, n - 1)) / (
        n_excl_path + downweight(n - 1, n - 1)
    )
    path_posterior = (total - text_score + priors.path_strength * host_posterior) / (
        n - 1 + priors.path_strength
    )
    score_columns = {
        "host_posterior": host_posterior,
        "path_posterior": path_posterior,
        "score": _posterior_probability(col("evidence"), path_posterior),
    }
    joined = lookup_join(keyed, site_stats, ["host", "path"])
    unwrapped_keys = {"host": col("host.host"), "path": col("path.path")}
    return joined.withColumns(unwrapped_keys | score_columns).select(
        *scored.columns, *score_columns
    )


def score_quality(
    docs: DataFrame,
    classifier: QualityClassifier,
    host: Column,
    path: Column,
    threshold: float = 0.5,
) -> DataFrame:
    """Return doc_id, host, path, the `shrink_by_site` columns and `keep` for each input row.

    For crawled documents, `host` and `path` come from `urls.extract_host` and
    `urls.extract_section`. A null host or path forms its own group, and null, empty or blank text
    scores near 0. Duplicate rows each count towards their site's statistics. The threshold is
    inclusive. Long text is not truncated, other columns are ignored, and empty input produces empty
    output. No text is shuffled.
    """
    evidence = classifier.evidence("text").alias("evidence")
    doc_evidence = docs.select(
        "doc_id", host.alias("host"), path.alias("path"), evidence
    )
    scored = shrink_by_site(
        materialize(doc_evidence, "evidence"), classifier.good_share
    )
    return scored.withColumn("keep", col("score") >= threshold)
