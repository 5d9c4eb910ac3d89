"""Queries that run each operator over a full table, given a Spark session and a corpus folder.

Large outputs such as token IDs are returned as SHA-256 digests to make runs easy to compare.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
    try_element_at,
)

from ironquarry.llm import corpus, mixing, pii, quality, secret_scan
from ironquarry.llm.byte_bpe import encode_documents
from ironquarry.llm.corpus import Corpus
from ironquarry.llm.exact_dedup import find_exact_duplicate_groups
from ironquarry.llm.labelled import is_held_out
from ironquarry.llm.resampling import ImportanceModel, resample
from ironquarry.llm.simhash import find_near_duplicate_groups
from ironquarry.llm.spotsigs import cluster_similar_documents
from ironquarry.llm.style_tree import extract_main_text
from ironquarry.llm.toxicity import DEFAULT_THRESHOLD, classify_toxicity
from ironquarry.llm.url_filter import classify_urls


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality, using its source as the host and its language as the path."""
    tables = Corpus(spark, folder)
    docs = tables.documents()
    classifier = quality.train_classifier(docs, tables.training_labels("quality"))
    scored = quality.score_quality(
        docs, classifier, host=col("source"), path=col("lang")
    )
    return scored.withColumns(
        {"held_out": is_held_out(), "predicted": col("keep").cast("int")}
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document secret counts by kind, a digest of known-format spans, and all spans."""

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter("secrets", lambda span: span.kind == kind)
        return size(matching_spans).cast("long").alias(f"n_{kind}")

    def format_spans(spans: Column) -> Column:
        span_strings = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(span_strings, ",")

    known_spans = F.filter("secrets", lambda span: span.kind != secret_scan.NOVEL)
    return secret_scan.scan_secrets(Corpus(spark, folder).documents()).select(
        "doc_id",
        *(count_spans(kind) for kind, _, _ in secret_scan.KNOWN_SECRET_FORMATS),
        sha2(format_spans(known_spans), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        count_spans(secret_scan.NOVEL),
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum ID among its near duplicates."""
    docs = Corpus(spark, folder).documents()
    groups = find_near_duplicate_groups(
        docs, corpus.SHINGLE_WORDS, corpus.MAX_HAMMING_DISTANCE
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the verdict and matching rule for each page's URL. Unmatched URLs are allowed."""
    rules = pa.table(list(zip(*corpus.URL_RULES)), ["host", "path", "action"])
    pages = Corpus(spark, folder).pages().select("page_id", "url")
    return classify_urls(pages, spark.createDataFrame(rules)).drop("url")


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    extracted = extract_main_text(Corpus(spark, folder).pages())
    return extracted.withColumn("n_chars", length("text").cast("long"))


def round_trip_digests() -> list[Column]:
    """Return columns for the token count and the digests of `ids` and the decoded bytes."""
    return [
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]


def token_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode each document, returning digests and the number of code points covered."""
    vocabulary = corpus.load_training_vocabulary(spark)
    encoded = encode_documents(
        Corpus(spark, folder).documents(), vocabulary, decode=True
    )
    n_chars = coalesce(try_element_at("ends", lit(-1)), lit(0)).cast("long")
    return encoded.select("doc_id", *round_trip_digests(), n_chars.alias("n_chars"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Return the word count each document contributes to the training mixture, including repeats."""
    docs = Corpus(spark, folder).documents()
    mixture_plan = mixing.plan_mixture(
        docs, corpus.build_training_mixture(docs), quality=mixing.prose_quality_weight()
    )
    n_sampled_words = (col("size") * col("copies")).alias("taken")
    return mixture_plan.select(
        "doc_id", "size", "source_size", "target", n_sampled_words, "source", "copies"
    )


def signature_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Label each document with the minimum ID among documents with similar spot signatures."""
    return cluster_similar_documents(Corpus(spark, folder).documents())


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's exact-duplicate group and whether deduplication retains it."""
    return find_exact_duplicate_groups(Corpus(spark, folder).documents())


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score document toxicity. `predicted` uses a 0.5 threshold, `rejected` a per-language one."""
    tables = Corpus(spark, folder)
    return classify_toxicity(
        tables.documents(), tables.training_labels("toxic")
    ).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted"),
        "threshold",
        "rejected",
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return all PII spans for each document, plus counts and a digest for the base kinds."""

    def filter_by_kind(kind: str) -> Column:
        return F.filter("pii", lambda span: span.kind == kind)

    def format_spans(rules: Sequence[pii.PiiRule]) -> Column:
        spans = concat(*(filter_by_kind(rule.kind) for rule in rules))
        span_strings = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(span_strings, ",")

    return pii.scan_pii(Corpus(spark, folder).documents()).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in pii.BASE_KINDS
        ),
        sha2(format_spans(pii.BASE_RULES), 256).alias("base_sha256"),
        format_spans(pii.ALL_RULES).alias("spans"),
    )


def importance_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's importance weight for the benchmark, and its rank if sampled."""
    tables = Corpus(spark, folder)
    docs = tables.documents()
    resampled = resample(
        docs, ImportanceModel.fit(docs, tables.benchmark()), corpus.RESAMPLE_FRACTION
    )
    return resampled.select(
        "doc_id", "n_features", "weight", "score", "rank", "n_words"
    )
