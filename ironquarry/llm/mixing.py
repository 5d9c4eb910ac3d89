"""Mixes sources to target weights by upsampling or downsampling each one.

A source's target is filled with whole epochs first. The remainder is a weighted sample without
replacement: each document gets an exponential random key divided by its quality weight, and
documents are selected in key order until their cumulative size reaches the budget (Efraimidis and
Spirakis, "Weighted random sampling with a reservoir", 2006).

To avoid sorting a whole source, sizes are aggregated by key range, a cumulative sum locates the
range in which the budget runs out, and only that range is sorted. The result is one cutoff key per
source, so the documents themselves are never shuffled.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    nanvl,
    octet_length,
    regexp_count,
    replace,
    shiftrightunsigned,
    sqrt,
    struct,
    when,
    xxhash64,
)

from ironquarry.llm.rows import unique_column_name
from ironquarry.llm.texts import text_or_empty
from ironquarry.sources.storage import materialize

# Bounds the broadcast tables, which have one small row per weighted source.
MAX_SOURCES = 200_000

Source = str | None


@dataclass(frozen=True)
class Mixture:
    """Allocates `scale` times the corpus size across sources in proportion to their `weights`.

    The key None denotes the null source, and sources without a weight are excluded. Each source is
    capped at `max_epochs` epochs, and any shortfall is redistributed to the others by weight.
    """

    weights: Mapping[Source, float]
    scale: float = 1.0
    max_epochs: float = 4.0
    seed: int = 0

    def __post_init__(self):
        if len(self.weights) > MAX_SOURCES:
            raise ValueError(f"a mixture may name at most {MAX_SOURCES:,} sources")
        if min(self.scale, self.max_epochs, *self.weights.values()) < 0:
            raise ValueError("weights, scale and max_epochs must not be negative")

    def targets(
        self, sizes: Mapping[Source, int], corpus_size: int
    ) -> dict[Source, Fraction]:
        """Return the target output size of each weighted source, given the input sizes."""
        weights = {
            name: Fraction(self.weights[name]) for name in sizes if self.weights[name]
        }
        limits = {name: Fraction(self.max_epochs) * sizes[name] for name in weights}
        budget = Fraction(self.scale) * corpus_size
        remaining_weight = sum(weights.values())
        targets = dict.fromkeys(sizes, Fraction(0))
        for name in sorted(weights, key=lambda name: limits[name] / weights[name]):
            targets[name] = min(limits[name], budget * weights[name] / remaining_weight)
            budget = budget - targets[name]
            remaining_weight = remaining_weight - weights[name]
        return targets


def count_words(text: Column | str = "text") -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null."""
    return regexp_count(text_or_empty(text), lit(r"\S+")).cast("long")


def prose_quality_weight(text: Column | str = "text") -> Column:
    """Return a cheap quality weight: 1 for plain prose, decreasing with markup symbol density."""
    text = stripped = text_or_empty(text)
    for symbol in "#$%&*|!<>{}":
        stripped = replace(stripped, lit(symbol))
    num_symbols = octet_length(text) - octet_length(stripped)
    return 1 / (1 + 20 * (num_symbols / (octet_length(text) + 1)))


def _build_sampling_struct(
    mixture: Mixture, size: Column | None, quality: Column | None
) -> Column:
    """Build a document's (origin, size, key). `origin` is a struct to make joins null-safe."""
    size = greatest((count_words() if size is None else size).cast("long"), lit(0))
    quality = nanvl((lit(1) if quality is None else quality).cast("double"), lit(0.0))
    weight = least(greatest(quality, lit(1e-30)), lit(1e30))
    hash_bits = shiftrightunsigned(xxhash64(lit(mixture.seed), "doc_id", "text"), 12)
    # The outer logarithm preserves order and spreads out the keys even when weights are skewed.
    key = log(-log((hash_bits + 0.5) / 2.0**52) / weight)
    return struct(
        struct("source").alias("origin"), size.alias("size"), key.alias("key")
    )


def _broadcast_source_table(
    docs: DataFrame, sources: list[Source], **columns: pa.Array
) -> DataFrame:
    table = pa.table({"source": pa.array(sources, pa.utf8()), **columns})
    sources_df = docs.sparkSession.createDataFrame(table)
    return broadcast(sources_df.select(struct("source").alias("origin"), *columns))


def _compute_quotas(doc_keys: DataFrame, mixture: Mixture) -> DataFrame:
    totals = doc_keys.groupBy("origin").agg(
        F.sum("size").alias("size"), count("*").alias("rows")
    )
    stats = totals.join(
        _broadcast_source_table(doc_keys, list(mixture.weights)), "origin"
    ).collect()
    sizes = {row.origin.source: row.size for row in stats}
    targets = mixture.targets(sizes, doc_keys.agg(F.sum("size")).first()[0] or 0)
    allocations = [divmod(targets[name], size or 1) for name, size in sizes.items()]
    return _broadcast_source_table(
        doc_keys,
        list(sizes),
        rows=pa.array([row.rows for row in stats], pa.int64()),
        source_size=pa.array(sizes.values(), pa.int64()),
        target=pa.array(map(float, targets.values()), pa.float64()),
        epochs=pa.array([epochs for epochs, _ in allocations], pa.int32()),
        budget=pa.array(
            [float(remainder) for _, remainder in allocations], pa.float64()
        ),
    )


def _compute_cutoff_keys(doc_keys: DataFrame, quotas: DataFrame) -> DataFrame:
    """Find each source's cutoff key, at which the cumulative size is closest to the budget."""

    def preceding_size(order_by: str) -> Column:
        return F.sum("size").over(Window.partitionBy("origin").orderBy(order_by)) - col(
            "size"
        )

    # A source of n documents gets on the order of 10 * sqrt(n) ranges, each under sqrt(n) rows.
    key_range = floor(col("key") * sqrt("rows")).alias("range")
    binned = doc_keys.join(quotas, "origin").select(
        "origin", key_range, "key", "size", "budget"
    )
    range_sizes = binned.groupBy("origin", "range", "budget").agg(
        F.sum("size").alias("size")
    )
    remaining_budget = col("left")
    cutoff_range = (
        range_sizes.withColumn("left", col("budget") - preceding_size("range"))
        .where((remaining_budget > 0) & (remaining_budget <= col("size")))
        .select("origin", col("range").alias("last_range"), "left")
    )
    # Earlier ranges are selected in full, so collapse them into one zero-size row before sorting.
    in_cutoff = col("range") == col("last_range")
    return (
        binned.join(broadcast(cutoff_range), "origin")
        .where(col("range") <= col("last_range"))
        .groupBy("origin", "left", when(in_cutoff, col("key")).alias("own_key"))
        .agg(
            F.max("key").alias("key"),
            F.sum(col("size") * in_cutoff.cast("int")).alias("size"),
        )
        .withColumn("middle", preceding_size("key") + col("size") / 2)
        .where(col("middle") <= remaining_budget)
        .groupBy("origin")
        .agg(F.max("key").alias("last_key"))
    )


def _build_sampling_plan(
    docs: DataFrame, mixture: Mixture, sampling_col: Column
) -> tuple[DataFrame, DataFrame]:
    """Materialize the per-document sampling keys and each weighted source's quota and cutoff."""
    doc_keys = docs.select("doc_id", sampling_col.alias("draw")).select(
        "doc_id", "draw.*"
    )
    doc_keys = materialize(doc_keys, "draws")
    quotas = _compute_quotas(doc_keys, mixture)
    cutoff_keys = broadcast(_compute_cutoff_keys(doc_keys, quotas))
    return doc_keys, materialize(quotas.join(cutoff_keys, "origin", "left"), "quotas")


def _num_copies(key: Column, epochs: Column, cutoff_key: Column) -> Column:
    return coalesce(epochs, lit(0)) + when(key <= cutoff_key, 1).otherwise(0)


def plan_mixture(
    docs: DataFrame,
    mixture: Mixture,
    size: Column | None = None,
    quality: Column | None = None,
) -> DataFrame:
    """Return (doc_id, source, size, source_size, target, copies) for each input row.

    `size` defaults to the word count but can be another measure, such as model tokens. Null or
    negative sizes count as 0. `quality` is a document's sampling weight in the final, partial
    epoch. Documents with a null, NaN or non-positive weight are selected last. Each source ends up
    within half a document of its target. Rows with the same id and text get the same sampling key
    and count as one document.

    The result is deterministic for given rows and seed, regardless of row order or partitioning.
    Sources without a weight get zero copies and a null `source_size` and `target`. Long texts are
    not truncated, other columns are ignored, and empty input gives empty output.
    """
    doc_keys, quotas = _build_sampling_plan(
        docs, mixture, _build_sampling_struct(mixture, size, quality)
    )
    copies = _num_copies(col("key"), col("epochs"), col("last_key")).alias("copies")
    plan = doc_keys.join(broadcast(quotas), "origin", "left")
    return plan.select(
        "doc_id", "origin.source", "size", "source_size", "target", copies
    )


def mix_sources(
    docs: DataFrame,
    mixture: Mixture,
    size: Column | None = None,
    quality: Column | None = None,
) -> DataFrame:
    """Replicate each row by its `copies` count from `plan_mixture`, preserving all columns."""
    sampling_col = _build_sampling_struct(mixture, size, quality)
    _, quotas = _build_sampling_plan(docs, mixture, sampling_col)
    quota_name = unique_column_name(docs, "quota")
    copy_name = unique_column_name(docs, "copy")
    quota_structs = quotas.select(struct("*").alias(quota_name))
    quota = col(quota_name)
    copies = _num_copies(sampling_col["key"], quota["epochs"], quota["last_key"])
    return (
        docs.join(broadcast(quota_structs), sampling_col["origin"] == quota["origin"])
        .withColumn(copy_name, explode(array_repeat(lit(0), copies)))
        .drop(quota_name, copy_name)
    )
