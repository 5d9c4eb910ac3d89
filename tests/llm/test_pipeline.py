from collections import Counter

import pytest
from pyspark.sql.functions import assert_true, col, lit

import corpus_pipeline
from ironquarry.llm import corpus, quality
from ironquarry.llm.byte_bpe import encode_documents
from ironquarry.llm.secret_scan import scan_secrets
from ironquarry.llm.spotsigs import fingerprint_documents
from ironquarry.llm.style_tree import extract_main_text
from ironquarry.llm.url_filter import classify_urls
from ironquarry.sources.storage import materialize
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    find_connected_components,
    sha256,
    stored,
    table,
)
from tests.llm.test_simhash import distance, reference_fingerprint
from tests.support import (
    make_df,
    get_test_data_path,
    rows_of,
    count_shuffles,
    collect_column,
)


def with_conflicting_columns(df):
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMN_NAMES})


def test_each_stage_processes_previous_stage_output(spark):
    corpus_dir = get_test_data_path("sf0.01")
    stage_outputs = []
    docs_df = corpus.Corpus(spark, corpus_dir).documents()
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, corpus_dir), name)
        stage_outputs.append(sorted(rows_of(docs_df), key=lambda row: row["doc_id"]))
    filtered, exact_deduped, near_deduped, mixed, encoded = stage_outputs

    retained_ids = {row["doc_id"] for row in filtered}
    outcome_counts = Counter(
        (row["toxic"], row["doc_id"] in retained_ids) for row in stored("labels")
    )
    assert (
        outcome_counts[1, False] > 5 * outcome_counts[1, True]
        and outcome_counts[0, True] > 50 * outcome_counts[0, False]
    )

    last_row_by_text = {row["text"].encode().lower(): row for row in filtered}
    assert exact_deduped == sorted(
        last_row_by_text.values(), key=lambda row: row["doc_id"]
    )

    fingerprints = [
        (row["doc_id"], reference_fingerprint(row["text"])) for row in exact_deduped
    ]
    canonical_ids = set(
        find_connected_components(
            fingerprints, lambda left, right: distance(left, right) <= 2
        )
    )
    assert near_deduped == [
        row for row in exact_deduped if row["doc_id"] in canonical_ids
    ]

    words_before, words_after = (
        sum(len(r["text"].split()) for r in rows) for rows in (near_deduped, mixed)
    )
    assert words_after == pytest.approx(1.5 * words_before, rel=0.02)
    assert set(Counter(row["doc_id"] for row in mixed).values()) == {1, 2}
    assert all(row in near_deduped for row in mixed)

    assert [row["decoded_sha256"] for row in encoded] == [
        sha256(row["text"]) for row in mixed
    ]


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()


def test_only_final_output_remains_in_scratch_space(
    spark, odd_corpus, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "ironquarry.sources.storage._shared_folder", lambda _: str(tmp_path)
    )
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[1::2])
    assert rows_of(corpus_pipeline.run(spark, odd_corpus))
    assert [path.name.rpartition("-")[0] for path in tmp_path.iterdir()] == [
        "mix_sources"
    ]


def test_failed_run_resumes_from_first_incomplete_stage(
    spark, odd_corpus, empty_corpus, tmp_path, monkeypatch
):
    def run_with_filters(first_filter, second_filter, corpus_dir=odd_corpus):
        stages = [("first", lambda _, docs_df, __: docs_df.where(first_filter))]
        stages.append(("second", lambda _, docs_df, __: docs_df.where(second_filter)))
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        return corpus_pipeline.run_with_checkpoints(spark, corpus_dir, str(tmp_path))

    failing_filter = assert_true(col("doc_id") < 0, "made-up crash").isNull()
    with pytest.raises(Exception, match="made-up crash"):
        run_with_filters("doc_id between 1 and 9", failing_filter)
    assert run_with_filters(failing_filter, "doc_id > 5") == {"first": 9, "second": 4}
    with pytest.raises(FileExistsError, match="something other"):
        run_with_filters("true", "true", empty_corpus)


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_edge_case_rows_with_conflicting_columns(spark, odd_corpus, name):
    docs_df = with_conflicting_columns(corpus.Corpus(spark, odd_corpus).documents())
    stage = dict(corpus_pipeline.STAGES)[name]
    input_rows = rows_of(docs_df)
    output_rows = rows_of(stage(spark, docs_df, odd_corpus))
    if name == "byte_bpe":
        assert [row["decoded_sha256"] for row in output_rows] == [
            sha256(r["text"] or "") for r in input_rows
        ]
    else:
        assert output_rows and all(row in input_rows for row in output_rows)


@pytest.mark.parametrize("name", ["toxicity", "exact_dedup", "simhash_near_dedup"])
def test_filter_shuffles_the_documents_once(spark, odd_corpus, name, as_if_large):
    docs_df = corpus.Corpus(spark, odd_corpus).documents()
    assert (
        count_shuffles(
            dict(corpus_pipeline.STAGES)[name](spark, docs_df, odd_corpus), "text"
        )
        == 1
    )


def test_other_operators_handle_conflicting_columns(spark):
    docs_df = with_conflicting_columns(
        table(spark, "documents", [(1, "the made-up text")])
    )
    pages_df = with_conflicting_columns(
        table(spark, "pages", [(1, "http://a.org/", "<p>text")])
    )
    rules_df = make_df(
        spark, [("org", "/", "block")], "host string, path string, action string"
    )
    classified_df = classify_urls(
        pages_df.withColumn("host", lit(0)), with_conflicting_columns(rules_df)
    )
    for result_df in (
        scan_secrets(docs_df),
        fingerprint_documents(docs_df),
        classified_df,
    ):
        [row] = rows_of(result_df)
        assert all(row[name] == name for name in CONFLICTING_COLUMN_NAMES)
    assert (row["host"], row["verdict"]) == ("a.org", "block")

    assert collect_column(
        extract_main_text(pages_df.withColumn("page", lit(0))), "text"
    ) == ["text"]
    classifier = quality.train_classifier(
        docs_df, docs_df.select("doc_id", lit(1).alias("label"))
    )
    scored_df = quality.score_quality(docs_df, classifier, col("source"), col("lang"))
    assert collect_column(scored_df, "keep") == [True]


def test_output_columns_overwrite_input_columns_with_same_name(spark):
    docs_df = make_df(
        spark, [("the made-up text", "http://a.org/")], "text string, url string"
    )
    rules_df = make_df(
        spark, [("org", "/", "block")], "host string, path string, action string"
    )
    operators = [
        scan_secrets,
        fingerprint_documents,
        lambda df: classify_urls(df, rules_df),
        lambda df: encode_documents(
            df, corpus.load_training_vocabulary(spark), decode=True
        ),
    ]
    for operator in operators:
        [expected] = rows_of(operator(docs_df))
        stale_columns = {
            name: lit(0.5) for name in expected if name not in docs_df.columns
        }
        result_df = operator(docs_df.withColumns(stale_columns))
        assert rows_of(result_df) == [expected] and len(result_df.columns) == len(
            expected
        )
