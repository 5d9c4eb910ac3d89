from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, count_if, lit, repeat, when

from ironquarry.llm import quality, queries, urls
from ironquarry.llm.corpus import Corpus
from ironquarry.llm.style_tree import extract_main_text
from tests.llm.support import collect_by_id, stored
from tests.support import make_df, get_test_data_path, rows_of

EVIDENCE_SCHEMA = "doc_id long, host string, path string, evidence double"


def test_held_out_accuracy(spark):
    corpus_dir = get_test_data_path("sf0.1")
    labels = {row["doc_id"]: row["quality"] for row in stored("labels", corpus_dir)}
    predictions = collect_by_id(
        queries.quality_scores(spark, corpus_dir).where("held_out"), "predicted"
    )
    outcomes = [
        (labels[doc_id], prediction)
        for doc_id, prediction in predictions.items()
        if doc_id in labels
    ]
    true_pos, false_neg, true_neg, false_pos = map(
        outcomes.count, [(1, 1), (1, 0), (0, 0), (0, 1)]
    )
    assert (
        true_pos / (true_pos + false_neg) > 0.98
        and true_neg / (true_neg + false_pos) > 0.8
    )


@pytest.mark.parametrize("name", ["odd_corpus", "empty_corpus"])
def test_every_row_gets_a_score(spark, request, name):
    corpus_dir = request.getfixturevalue(name)
    rows = rows_of(queries.quality_scores(spark, corpus_dir))
    assert len(rows) == len(stored("documents", corpus_dir))
    assert all(
        0 <= row[name] <= 1 for row in rows for name in ("score", "path_posterior")
    )
    assert all(row["score"] < 1e-3 for row in rows if row["doc_id"] in (1, 2, 3))


def reference_scores(docs, classifier):
    """Yield (doc_id, score) for each (doc_id, host, path, text) using leave-one-out pooling."""

    def compute_posterior(evidence, prior):
        prior = min(max(prior, 1e-3), 1 - 1e-3)
        return 1 / (1 + np.exp(-evidence) * (1 - prior) / prior)

    evidence = {}
    site_scores = defaultdict(lambda: defaultdict(dict))
    for doc_id, host, path, text in docs:
        logit = (
            quality.extract_text_features(text.encode()) @ classifier.weights
            + classifier.bias
        )
        evidence[doc_id] = logit if text.strip() else -20
        site_scores[host][path][doc_id] = compute_posterior(
            evidence[doc_id], classifier.good_share
        )

    # Standard ANOVA variance component estimates for an unbalanced nested design.
    hosts = [
        [np.array([*path.values()]) for path in paths.values()]
        for paths in site_scores.values()
    ]
    paths = sum(hosts, [])
    pooled = [np.concatenate(host) for host in hosts]
    num_docs = len(docs)
    mean = np.concatenate(pooled).mean()
    ss_within = sum(len(path) * path.var() for path in paths) + mean * (1 - mean)
    within_variance = ss_within / (num_docs - len(paths) + 1)
    weighted_path_sizes = sum(
        len(path) ** 2 / len(host_scores)
        for host, host_scores in zip(hosts, pooled)
        for path in host
    )
    ss_between = sum(
        len(p) * (p.mean() - h.mean()) ** 2
        for host, h in zip(hosts, pooled)
        for p in host
    )
    path_variance = max(
        (ss_between - (len(paths) - len(hosts)) * within_variance)
        / (num_docs - weighted_path_sizes),
        1e-9,
    )
    ss_between = sum(len(host) * (host.mean() - mean) ** 2 for host in pooled)
    ss_between -= (len(hosts) - 1) * within_variance
    ss_between -= (
        weighted_path_sizes - sum(len(path) ** 2 for path in paths) / num_docs
    ) * path_variance
    host_variance = max(
        ss_between / (num_docs - sum(len(host) ** 2 for host in pooled) / num_docs),
        1e-9,
    )
    host_strength = max(within_variance / host_variance, 1)
    path_strength = max(within_variance / path_variance, 1)

    for doc_id, host, path, _ in docs:
        other_scores = {
            p: [s for n, s in scores_by_id.items() if n != doc_id]
            for p, scores_by_id in site_scores[host].items()
        }
        nonempty_groups = [scores for scores in other_scores.values() if scores]
        precisions = [
            host_strength,
            *(1 / (1 / len(s) + 1 / path_strength) for s in nonempty_groups),
        ]
        host_posterior = np.average(
            [mean, *map(np.mean, nonempty_groups)], weights=precisions
        )
        path_scores = other_scores[path]
        path_posterior = (sum(path_scores) + path_strength * host_posterior) / (
            len(path_scores) + path_strength
        )
        yield doc_id, compute_posterior(evidence[doc_id], path_posterior)


def trained(spark):
    corpus = Corpus(spark, get_test_data_path("sf0.01"))
    return corpus, quality.train_classifier(
        corpus.documents(), corpus.training_labels("quality")
    )


def test_scores_match_brute_force(spark):
    corpus, classifier = trained(spark)
    docs = [
        (row["doc_id"], row["source"], row["lang"], row["text"])
        for row in stored("documents")
    ]
    scores = collect_by_id(queries.quality_scores(spark, corpus.root), "score")
    assert scores == pytest.approx(dict(reference_scores(docs, classifier)), abs=1e-6)


def test_extracted_pages_are_scored_by_url_host_and_path(spark):
    corpus, classifier = trained(spark)
    host = urls.extract_host("url")
    path = urls.extract_section("url")
    # Replace most .net pages with synthetic spam so that quality varies by host.
    is_spam = host.endswith(".net") & (col("page_id") % 5 > 0)
    text = when(is_spam, repeat(lit("buy### now$$$ "), 40)).otherwise(col("text"))
    document_columns = {"doc_id": col("page_id"), "text": text}
    pages_df = extract_main_text(corpus.pages()).withColumns(document_columns)
    scored_df = quality.score_quality(pages_df, classifier, host, path)
    expected = reference_scores(
        pages_df.select("doc_id", host, path, "text").collect(), classifier
    )
    assert collect_by_id(scored_df, "score") == pytest.approx(dict(expected), abs=1e-6)
    posteriors = dict(
        scored_df.groupBy(scored_df.host.endswith(".net"))
        .avg("host_posterior")
        .collect()
    )
    assert posteriors[True] < posteriors[False] - 0.25


def test_prior_strengths_are_recovered_from_simulated_sites(spark):
    rng, path_stats = np.random.default_rng(0), []
    for host, host_mean in enumerate(rng.normal(0.6, 0.1, 600)):
        for path_mean in rng.normal(host_mean, 0.05, rng.integers(1, 8)):
            scores = rng.normal(path_mean, 0.2, rng.integers(1, 40))
            path_stats.append((str(host), len(scores), scores.sum(), scores @ scores))
    schema = "host string, n double, total double, squares double"
    priors = quality.estimate_priors(make_df(spark, path_stats, schema))
    expected = (0.6, (0.2 / 0.1) ** 2, (0.2 / 0.05) ** 2)
    assert (priors.mean, priors.host_strength, priors.path_strength) == pytest.approx(
        expected, 0.2
    )


def test_site_priors_resolve_ambiguous_texts_and_sparse_sites_shrink_to_mean(spark):
    dense_sites = [
        ("good", "a", 4),
        ("good", "b", 4),
        ("good", "junk", -4),
        ("good", "c", 4),
    ]
    dense_sites += [
        (host, path, -4) for host in ("spam", None) for path in ("a", "b", None)
    ]
    dense_sites += [("fine", path, 4) for path in "abcd"]
    cases = {
        1: ("good", "a", 0),
        2: ("good", "new", 0),
        3: ("unseen", "a", 0),
        4: ("sparse", "a", 0),
        5: ("spam", "a", 0),
        6: ("good", "junk", 0),
        7: (None, None, 0),
        8: ("spam", "a", 9),
    }
    rows = [(0, *site) for site in dense_sites * 50] + [(0, "sparse", "b", -4)]
    rows += [(doc_id, *case) for doc_id, case in cases.items()]
    scores = collect_by_id(
        quality.shrink_by_site(make_df(spark, rows, EVIDENCE_SCHEMA), good_share=0.5),
        "score",
    )
    assert scores[1] > scores[2] > scores[3] > scores[4] > scores[5]
    assert scores[3] == pytest.approx(0.5, abs=0.01)
    assert max(scores[6], scores[7]) < 0.1 < 0.9 < scores[8]


def test_site_priors_reduce_noisy_classifier_errors(spark):
    rng = np.random.default_rng(1)
    hosts = rng.integers(0, 60, 4_000)
    is_good = rng.random(4_000) < rng.beta(0.4, 0.4, 60)[hosts]
    evidence = rng.normal(np.where(is_good, 1.0, -1.0), 2**0.5)
    rows = [
        (int(good), str(host), "/", x)
        for good, host, x in zip(is_good, hosts, evidence)
    ]
    scored_df = quality.shrink_by_site(
        make_df(spark, rows, EVIDENCE_SCHEMA), good_share=0.5
    )
    label = col("doc_id") == 1
    error_counts = [
        count_if((col(name) >= 0.5) != label) for name in ("text_score", "score")
    ]
    text_only_errors, site_adjusted_errors = scored_df.agg(*error_counts).first()
    assert site_adjusted_errors < 0.8 * text_only_errors
