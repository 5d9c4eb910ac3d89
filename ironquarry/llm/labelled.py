"""Bounded samples of labelled documents, for fitting the classifiers."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    crc32,
    lit,
    octet_length,
    xxhash64,
)

from ironquarry.llm.texts import text_or_empty
from ironquarry.sources.storage import materialize


def is_held_out(doc_id: Column | str = "doc_id") -> Column:
    """Flag a deterministic 20% of documents as the holdout set for measuring accuracy."""
    doc_id = col(doc_id) if isinstance(doc_id, str) else doc_id
    return coalesce(crc32(doc_id.cast("string")) % 5 == 0, lit(False))


def resolve_binary_labels(labels: DataFrame) -> DataFrame:
    """Return one (doc_id, label) per document. Only 0 and 1 are valid; conflicts resolve to 1."""
    valid = labels.where(
        col("doc_id").isNotNull() & col("label").cast("int").isin(0, 1)
    )
    return valid.groupBy("doc_id").agg(F.max(col("label").cast("int")).alias("label"))


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_documents: int, max_bytes: int
) -> tuple[DataFrame, float]:
    """Return a reproducible sample of distinct (text, label) rows and the positive class prior.

    The prior is Laplace-smoothed and computed over all labelled documents. The sample is
    stratified: each class gets half of `max_documents` and half of `max_bytes`, so a minority class
    is well represented. Texts are never truncated. The limits apply to everything that is collected
    to the driver or broadcast.
    """
    size = F.sum(octet_length(text_or_empty())).alias("bytes")
    doc_sizes = (
        docs.groupBy("doc_id").agg(size).join(resolve_binary_labels(labels), "doc_id")
    )
    doc_sizes = materialize(doc_sizes, "labelled")
    num_positive, num_docs = doc_sizes.agg(
        count_if(col("label") == 1), count("*")
    ).first()

    def sample_class(label: int) -> DataFrame:
        eligible = doc_sizes.where(
            (col("label") == label) & (col("bytes") <= max_bytes // 2)
        )
        sampled = (
            eligible.orderBy(xxhash64("doc_id")).limit(max_documents // 2).toArrow()
        )
        in_budget = np.cumsum(sampled["bytes"].to_numpy()) <= max_bytes // 2
        return docs.sparkSession.createDataFrame(
            sampled.slice(0, in_budget.sum()), doc_sizes.schema
        )

    sampled_ids = broadcast(sample_class(0).union(sample_class(1)))
    sample = docs.select("doc_id", text_or_empty().alias("text")).join(
        sampled_ids, "doc_id"
    )
    return sample.select("text", "label").distinct(), (num_positive + 1) / (
        num_docs + 2
    )
