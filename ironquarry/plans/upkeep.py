"""Maintenance rewrites of a published dataset. Readers see the old data until a rewrite commits."""

import logging

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, when

from ironquarry.functions.licenses import NO_LICENSE, PERMISSIVE, LicensePolicy
from ironquarry.operators.gate import Gate, apply_quality_gate
from ironquarry.schemas import REPO_SOURCE
from ironquarry.sources.dataset import Transform, open_dataset

log = logging.getLogger(__name__)


def _rewrite_dataset(spark: SparkSession, dataset: str, transform: Transform) -> int:
    target = open_dataset(spark, dataset)
    if not target.exists():
        raise FileNotFoundError(f"there is no dataset at {dataset}")
    num_rows = target.rewrite(transform)
    log.info("Rewrote %s: %d records remain", dataset, num_rows)
    return num_rows


def compact_published(spark: SparkSession, dataset: str) -> int:
    """Remove exact duplicate rows and return the remaining row count."""
    return _rewrite_dataset(spark, dataset, lambda records: records.distinct())


def recount_published(spark: SparkSession, dataset: str, gate: Gate) -> int:
    """Recompute token counts with the gate's tokenizer and drop records outside its limits.

    Returns the remaining row count.
    """
    return _rewrite_dataset(
        spark, dataset, lambda records: apply_quality_gate(records, gate)
    )


def relabel_published(spark: SparkSession, dataset: str, policy: LicensePolicy) -> int:
    """Recompute `license_type` from `licenses` for repository records and return the row count.

    A repository record is permissive if it has licenses and the policy permits them all. Other
    records keep their label from the archive. No rows are dropped.
    """
    repo_label = when(policy.permits_all(col("licenses")), PERMISSIVE).otherwise(
        NO_LICENSE
    )
    label = when(col("source") == REPO_SOURCE, repo_label).otherwise(
        col("license_type")
    )
    return _rewrite_dataset(
        spark, dataset, lambda records: records.withColumn("license_type", label)
    )
