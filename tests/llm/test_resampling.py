import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from ironquarry.llm import queries
from ironquarry.llm.resampling import HashedNgrams, ImportanceModel, resample
from ironquarry.llm.span_crc import BLOCK_SIZE, crc32_of_spans
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    make_document,
    make_edge_case_documents,
    generate_text,
    sha256,
    stored,
    table,
)
from tests.support import assert_same_rows, rows_of, collect_column


def tokenize_words(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def buckets_of(text):
    words = tokenize_words(text)
    ngrams = (words[i : i + n] for n in (1, 2, 3) for i in range(len(words) - n + 1))
    return [zlib.crc32(" ".join(ngram).encode()) % 10_000 for ngram in ngrams]


def reference_resample(docs, target_texts, percent):
    doc_buckets = [buckets_of(doc["text"]) for doc in docs]
    raw_counts = Counter(bucket for buckets in doc_buckets for bucket in buckets)
    target_counts = Counter(
        bucket for text in target_texts for bucket in buckets_of(text)
    )
    smoothed_totals = raw_counts.total() + 10_000, target_counts.total() + 10_000
    ratios = [
        (target_counts[b] + 1)
        * smoothed_totals[0]
        / ((raw_counts[b] + 1) * smoothed_totals[1])
        for b in range(10_000)
    ]
    log_ratios = [math.floor(1000 * math.log(ratio)) for ratio in ratios]
    rows = []
    for doc, buckets in zip(docs, doc_buckets):
        id_hash = int(
            sha256(f"42:{'' if doc['doc_id'] is None else doc['doc_id']}")[:8], 16
        )
        gumbel_noise = math.floor(-1000 * math.log(-math.log((id_hash + 0.5) / 2**32)))
        weight = sum(log_ratios[bucket] for bucket in buckets)
        counts = {
            "n_words": len(tokenize_words(doc["text"])),
            "n_features": len(buckets),
        }
        scores = {"weight": weight, "score": weight + gumbel_noise, "rank": None}
        rows.append({"doc_id": doc["doc_id"], **counts, **scores})
    candidates = [row for row in rows if row["n_words"] >= 20]
    candidates.sort(
        key=lambda row: (-row["score"], row["doc_id"] is None, row["doc_id"])
    )
    for rank, row in enumerate(candidates[: percent * len(candidates) // 100], start=1):
        row["rank"] = rank
    return rows


def test_checksums_match_zlib_for_short_long_and_overlapping_spans():
    rng = random.Random(3)
    data = rng.randbytes(400_000)
    lengths = [
        *range(1, 5 * BLOCK_SIZE),
        *rng.choices(range(1, 20), k=9_000),
        65_536,
        399_999,
    ]
    starts = [rng.randint(0, len(data) - length) for length in lengths]
    ends = np.add(starts, lengths)
    checksums = crc32_of_spans(np.frombuffer(data, np.uint8), np.array(starts), ends)
    assert checksums.tolist() == [
        zlib.crc32(data[start:end]) for start, end in zip(starts, ends)
    ]


def test_query_matches_brute_force(spark, any_corpus):
    target_texts = [item["text"] for item in stored("benchmark", any_corpus)]
    result_df = queries.importance_sample(spark, any_corpus)
    assert {dtype for _, dtype in result_df.dtypes} == {"bigint"}
    assert_same_rows(
        result_df, reference_resample(stored("documents", any_corpus), target_texts, 5)
    )


@pytest.mark.parametrize("percent", [0, 29, 100])
def test_ranking_handles_edge_case_rows_duplicates_and_conflicting_columns(
    spark, as_if_large, percent
):
    latin1_text = "".join(f"A{chr(code)}" for code in range(0x100))
    rows = [
        *make_edge_case_documents(),
        make_document(20, latin1_text),
        make_document(21, generate_text(1, 19)),
    ]
    rows += [make_document(22, generate_text(1, 20))] * 40 + [
        make_document(n, generate_text(2)) for n in range(30, 81)
    ]
    extra_columns = {
        name: lit(1)
        for name in [
            *CONFLICTING_COLUMN_NAMES,
            "weight",
            "weighed",
            "n_words",
            "_range",
        ]
    }
    docs_df = table(spark, "documents", rows).withColumns(extra_columns)
    target_texts = [generate_text(1), None, "", generate_text(2, 30)]
    model = ImportanceModel.fit(
        docs_df, table(spark, "benchmark", list(enumerate(target_texts)))
    )
    assert_same_rows(
        resample(docs_df, model, percent / 100),
        reference_resample(rows, target_texts, percent),
    )


def test_breaks_score_ties_by_smallest_id(spark):
    docs_df = spark.range(3_000).select(
        col("id").alias("doc_id"), lit("a").alias("text")
    )
    model = ImportanceModel(HashedNgrams(buckets=1), np.zeros(1, np.int64))
    rows = rows_of(resample(docs_df, model, 1, min_words=1).orderBy("rank"))
    assert len({row["score"] for row in rows}) < len(rows)
    assert rows == sorted(rows, key=lambda row: (-row["score"], row["doc_id"]))


def test_samples_documents_matching_target_distribution(spark):
    def make_text(seed, matches_target):
        return (
            generate_text(seed).replace("a", "ä")
            if matches_target
            else generate_text(seed)
        )

    docs_df = table(
        spark,
        "documents",
        [make_document(n, make_text(n, n % 10 == 0)) for n in range(500)],
    )
    target_df = table(
        spark, "benchmark", [(n, make_text(-n - 500, True)) for n in range(200)]
    )
    sampled_df = resample(
        docs_df, ImportanceModel.fit(docs_df, target_df), 0.08
    ).dropna(subset="rank")
    assert [doc_id % 10 for doc_id in collect_column(sampled_df, "doc_id")] == [0] * 40
