import random
from itertools import groupby

import pytest
import regex
from pyspark.sql.functions import count_distinct, lit

from ironquarry.llm import spotsigs
from ironquarry.llm.neighbours import with_next_value
from ironquarry.llm.spotsigs import (
    SpotSigs,
    compare_texts,
    fingerprint_documents,
    jaccard,
    cluster_similar_documents,
)
from tests.llm.support import (
    collect_by_id,
    make_document,
    find_connected_components,
    make_edge_case_documents,
    generate_text,
    table,
)
from tests.support import (
    assert_same_rows,
    make_df,
    largest_partition_fraction,
    get_executed_plan,
    rows_of,
)


def reference_signatures(text, config=SpotSigs()):
    words = regex.findall(r"[\p{Alphabetic}\d]+", (text or "").lower())
    anchors = set(config.anchors)
    max_run_length = min(16, 0.3 * sum(word not in anchors for word in words))
    next_words, signatures = [], set()
    for is_anchor, run in groupby(reversed(words), anchors.__contains__):
        for word in (run := list(run)):
            if next_words if is_anchor else len(run) > max_run_length:
                signatures.add(
                    (word, *next_words[config.distance - 1 :: config.distance])
                )
            if not is_anchor:
                next_words = [word, *next_words][
                    : config.distance * config.chain_length
                ]
    return signatures or {text or ""}


def reference_jaccard(left, right):
    return len(left & right) / len(left | right)


def apply_random_edits(text, seed, num_edits):
    words, rng = text.split(), random.Random(seed)
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"new{rng.random()}"
    return " ".join(words[: len(words) - rng.randrange(15)])


@pytest.mark.parametrize(
    "spots", [SpotSigs(), SpotSigs(distance=2, chain_length=3, threshold=0.5)]
)
def test_jaccard_similarity_matches_set_reference(spark, spots):
    pairs = [
        (generate_text(n), apply_random_edits(generate_text(n), n, n % 6))
        for n in range(60)
    ]
    pairs += [
        (None, ""),
        ("?", "!"),
        ("the of", "of the"),
        ("uno dos tres", "Uno, dos; tres 4"),
    ]
    left = spots.signatures("one")
    right = spots.signatures("other")
    metrics = {"likeness": jaccard(left, right), "matches": spots.matches(left, right)}
    for row in rows_of(
        make_df(spark, pairs, "one string, other string").withColumns(metrics)
    ):
        expected = reference_jaccard(
            *(reference_signatures(row[side], spots) for side in ("one", "other"))
        )
        assert (row["likeness"], row["matches"]) == (
            expected,
            expected >= spots.threshold,
        )


def test_fingerprint_ignores_navigation_boilerplate(spark):
    article = generate_text(1) + " last two words"
    docs = [
        make_document(1, article),
        make_document(2, f"Home | News | Login\n{article.upper()}\nContact"),
    ]
    assert fingerprint_documents(table(spark, "documents", docs)).agg(
        count_distinct("fingerprint")
    ).first() == (1,)


@pytest.mark.parametrize("words", [5, 400])
def test_footer_does_not_dominate_similarity_for_language_without_anchors(spark, words):
    def make_cyrillic_text(seed):
        rng = random.Random(seed)
        return " ".join(
            "".join(rng.choices("абвгдежзиклмнопрст", k=6)) for _ in range(words)
        )

    footer = " Powered by Example Engine"
    rows = [
        (
            make_cyrillic_text(n) + footer,
            make_cyrillic_text(n),
            make_cyrillic_text(n + 1) + footer,
        )
        for n in range(5)
    ]
    texts = make_df(spark, rows, "text string, bare string, other string")
    for row in rows_of(compare_texts(texts, "bare", "other")):
        assert row["near_other"] < 0.2 and not row["matches_other"]
        assert row["near_bare"] > (0.95 if words > 100 else 0.3)


@pytest.mark.parametrize("rows", [slice(None), slice(12, 14), slice(1), slice(0)])
def test_compares_each_row_with_next_for_edge_case_ids(spark, rows):
    docs = make_edge_case_documents()[rows]
    docs.sort(
        key=lambda row: (row["doc_id"] is None, -(row["doc_id"] or 0), row["text"])
    )
    expected = []
    for row, next_row in zip(docs, docs[1:] + docs[:1]):
        similarity = reference_jaccard(
            reference_signatures(row["text"]), reference_signatures(next_row["text"])
        )
        expected.append(
            {"doc_id": row["doc_id"], "next": next_row["text"], "near_next": similarity}
        )
    paired = with_next_value(
        table(spark, "documents", docs[::-1]).withColumn("own", lit(1))
    )
    assert_same_rows(
        compare_texts(paired, "next").select("doc_id", "next", "near_next"), expected
    )


@pytest.mark.parametrize("groups", [2, 3_000])
def test_pairs_of_long_posting_list_are_spread_across_partitions(
    spark, settings, groups
):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    columns = "0 AS list", "id AS set", f"id % {groups} AS leader", "0 AS extent"
    pairs = spotsigs._generate_unconnected_pairs(
        spark.range(3_000).selectExpr(*columns)
    )
    assert pairs.count() == 3_000 * (3_000 - 3_000 // groups) // 2
    assert largest_partition_fraction(pairs) < 0.3


def test_fingerprints_edge_case_texts_without_python_udf_or_shuffle(spark, odd_corpus):
    fingerprinted = fingerprint_documents(
        spark.read.parquet(f"{odd_corpus}/documents.parquet")
    )
    assert not regex.search("Python|Arrow|Exchange", get_executed_plan(fingerprinted))
    for row in rows_of(fingerprinted):
        assert len(row["signatures"]) == len(reference_signatures(row["text"]))
        assert row["fingerprint"] == ",".join(
            f"{signature % 2**64:x}" for signature in row["signatures"]
        )


@pytest.mark.parametrize("families", [0, 6])
def test_clusters_match_all_pairs_reference_without_python_udf(
    spark, families, monkeypatch
):
    def fail_on_udf(*_):
        pytest.fail("a Python function was sent to the executors")

    monkeypatch.setattr("pyspark.sql.udf._wrap_function", fail_on_udf)
    monkeypatch.setattr(spotsigs, "_BLOCK_SETS", 3)
    docs = [
        make_document(
            100 + n, apply_random_edits(generate_text(n % families, 100), n, n % 7)
        )
        for n in range(40 * families)
    ]
    docs += make_edge_case_documents() if families else []
    signature_sets = [
        (row["doc_id"], reference_signatures(row["text"])) for row in docs
    ]
    class_ids = find_connected_components(
        signature_sets, lambda left, right: reference_jaccard(left, right) >= 0.8
    )
    expected = [
        {"doc_id": row["doc_id"], "class_id": class_id}
        for row, class_id in zip(docs, class_ids)
    ]
    assert_same_rows(
        cluster_similar_documents(table(spark, "documents", docs)), expected
    )


def test_only_compares_sets_with_enough_shared_signatures(spark, monkeypatch):
    sizes = set()
    merge_matching = spotsigs._merge_matching

    def merge_matching_spy(pairs, signature_sets, config):
        sizes.add(signature_sets.count())
        return merge_matching(pairs, signature_sets, config)

    def make_text(prefix, num_signatures):
        return " ".join(f"the {prefix}{n} word" for n in range(num_signatures))

    monkeypatch.setattr(spotsigs, "_merge_matching", merge_matching_spy)
    # The first pair is exactly at the similarity threshold; the second is just below it.
    texts = [
        make_text("x", 10),
        make_text("x", 8),
        make_text("z", 10),
        make_text("z", 7),
    ]
    texts += [f"{generate_text(n, 100)} the same footer" for n in range(40)]
    docs = table(
        spark, "documents", [make_document(n, text) for n, text in enumerate(texts)]
    )
    assert collect_by_id(cluster_similar_documents(docs), "class_id") == {
        n: n for n in range(44)
    } | {1: 0}
    assert sizes == {3}
