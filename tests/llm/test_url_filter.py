import random

import numpy as np
import pytest
from pyspark.errors import PySparkException

from ironquarry.llm import bloom_cascade, queries, queries_sql
from ironquarry.llm.url_filter import classify_urls
from ironquarry.llm.urls import extract_section
from tests.llm.support import query_rows, table
from tests.support import (
    assert_same_rows,
    make_df,
    get_executed_plan,
    rows_of,
    collect_column,
)

RULES_SCHEMA = "host string, path string, action string"


def test_verdicts_match_sql(spark, any_corpus):
    verdicts = queries.url_verdicts(spark, any_corpus)
    assert_same_rows(verdicts, query_rows(any_corpus, queries_sql.URL_VERDICTS))
    assert "Join" not in get_executed_plan(
        verdicts
    ) and "Exchange" not in get_executed_plan(verdicts)


def test_cascade_is_compact_and_exact_over_its_universe(spark):
    universe = spark.range(60_000).selectExpr("concat('key-', id) AS key", "id")
    cascade = bloom_cascade.build_cascade(universe.where("id % 20 = 0"), universe)
    keys = np.array([f"key-{n}".encode() for n in range(60_000)], object)
    assert list(np.flatnonzero(cascade.contains(keys))) == list(range(0, 60_000, 20))
    assert len(cascade.levels) > 2
    assert sum(level.bits.nbytes for level in cascade.levels) < 3 * 3_000


def test_oversized_cascade_raises(spark, monkeypatch):
    monkeypatch.setattr(bloom_cascade, "MAX_BYTES", 16)
    keys = spark.range(1_000).selectExpr("string(id) AS key")
    with pytest.raises(ValueError, match="larger than"):
        bloom_cascade.build_cascade(keys, keys)


def test_overlapping_rules_match_brute_force_reference(spark):
    rng = random.Random(1)

    def generate_host_and_path():
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, 3)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(0, 4)))

    rules = [
        (*generate_host_and_path(), rng.choice(["allow", "block"])) for _ in range(150)
    ]
    host_paths = [generate_host_and_path() for _ in range(500)]
    pages = table(
        spark, "pages", [(n, f"http://{h}{p}?q") for n, (h, p) in enumerate(host_paths)]
    )
    for row in rows_of(
        classify_urls(pages, make_df(spark, rules, RULES_SCHEMA), default="block")
    ):
        host, path = host_paths[row["page_id"]]
        matching_rules = [
            (len(domain + prefix), len(domain), domain + prefix, action)
            for domain, prefix, action in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        assert (row["rule"], row["verdict"]) == max(
            matching_rules, default=(0, 0, None, "block")
        )[2:]


def test_incomplete_rules(spark):
    pages = table(spark, "pages", [(1, "http://a.org"), (2, None)])
    host_paths = [("A.org", None), (None, "/"), ("", "")]
    incomplete_rules = make_df(
        spark, [(*host_path, "block") for host_path in host_paths], RULES_SCHEMA
    )
    assert collect_column(classify_urls(pages, incomplete_rules), "verdict") == [
        "block",
        "allow",
    ]
    assert collect_column(
        classify_urls(pages, make_df(spark, [], RULES_SCHEMA)), "verdict"
    ) == ["allow", "allow"]
    with pytest.raises(PySparkException, match="not a valid URL rule"):
        classify_urls(pages, make_df(spark, [("a.org", "/", "deny")], RULES_SCHEMA))


def test_extract_section(spark):
    pages = table(
        spark, "pages", [(1, "http://a.org/news/x/y"), (2, "http://a.org/x"), (3, None)]
    )
    assert collect_column(pages, extract_section("url")) == ["/news/", "", ""]
