"""Tests for PII detection and masking. All names, addresses and numbers are synthetic."""

import random
import re
import time

import pytest
from pyspark.sql.functions import lit

from ironquarry.llm import pii, queries
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    make_document,
    make_edge_case_documents,
    sha256,
    stored,
    table,
)
from tests.support import assert_same_rows, get_executed_plan, rows_of, collect_column

find_spans = pii.make_span_finder()


def extract_digits(text):
    return [int(char) for char in text if char in "0123456789"]


def is_card(text):
    luhn_terms = [n * (1 + i % 2) for i, n in enumerate(reversed(extract_digits(text)))]
    return (
        13 <= len(luhn_terms) <= 19
        and sum(n - 9 * (n > 9) for n in luhn_terms) % 10 == 0
    )


PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def find_spans_by_regex(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PII_PATTERNS.items()
        if kind != "email" or "@" in text
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def find_pii_matches(text):
    return [(kind, text[start:end]) for kind, start, end in find_spans(text)]


def test_base_spans_match_regex_reference_on_random_texts():
    rng = random.Random(1)
    fragments = [
        *"@@..  --+()019aZ_é\n🙂",
        "255",
        "256",
        "007",
        "1.2",
        "a.b",
        "4111 1111",
        "+49 30",
    ]
    fragments += ["4111111111111111", "10.0.0.1", "x@y.z", "555-0100", "٣"]
    seen_kinds = set()
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=rng.randint(0, 16)))
        base_spans = sorted(
            span for span in find_spans(text) if span.kind in PII_PATTERNS
        )
        assert base_spans == sorted(find_spans_by_regex(text)), text
        seen_kinds.update(span.kind for span in base_spans)
    assert seen_kinds == PII_PATTERNS.keys()


def test_query_matches_regex_reference(spark, any_corpus):
    expected = []
    for doc in stored("documents", any_corpus):
        spans = find_spans_by_regex(doc["text"] or "")
        counts = {
            f"n_{kind}": sum(span[0] == kind for span in spans) for kind in PII_PATTERNS
        }
        digest = sha256(",".join("{}:{}:{}".format(*span) for span in spans))
        expected.append({"doc_id": doc["doc_id"], **counts, "base_sha256": digest})
    rows = rows_of(queries.personal_data_spans(spark, any_corpus))
    for row in rows:
        base_spans = [
            span
            for span in row.pop("spans").split(",")
            if span.split(":")[0] in PII_PATTERNS
        ]
        assert sha256(",".join(base_spans)) == row["base_sha256"]
    assert_same_rows(rows, expected)


@pytest.mark.parametrize(
    "before, kind, value, after",
    [
        ("Write to ", "wide_email", "jo [at] example [dot] org", "."),
        ("", "wide_email", "jo(AT)example.org", ""),
        ("🙂 ", "wide_email", "почта@пример.рф", ", "),
        ("from ", "ipv6", "2001:db8::8a2e:370:7334", ": refused"),
        ("node:", "ipv6", "2001:DB8:0:0:0:0:2:1", "."),
        ("http://[", "ipv6", "fe80::1:2", "]:80/"),
        ("ftp://", "login", "jo:s3cret!", "@localhost/a"),
        ("Pay to ", "iban", "DE89 3704 0044 0532 0130 00", " today"),
        ("(", "iban", "GB82WEST12345698765432", ")"),
        ("SSN: ", "ssn", "219-09-9999", "."),
        ("My social security number is ", "ssn", "219099999", ""),
        ('<a href="tel:', "local_phone", "555-0100", '">'),
        ('{"phone_number": "', "local_phone", "(030) 555 0100", '"}'),
        ("Téléphone : ", "local_phone", "01 99 00 12 34", "."),
        ("Account no.: ", "account", "12-345678", " was closed"),
        ("Kontonummer ", "account", "0532 0130 00", ","),
        ("passport #", "account", "C01X00478", ""),
        ("at ", "street", "221B Old Baker Street", ", London"),
        ("", "street", "350 5th Ave", "."),
    ],
)
def test_anchors_expand_to_the_whole_value(before, kind, value, after):
    assert find_pii_matches(before + value + after) == [(kind, value)]


@pytest.mark.parametrize(
    "text",
    [
        "std::vector<int> a = Face::Add(b[::2]); at 12:30:45 on 00:1a:2b:3c:4d:5e",
        "@decorator, a @ b.c, x@localhost and word@@@ more",
        "https://example.org/@jo?to=a",
        "DE88 3704 0044 0532 0130 00 and CODE89370400440532013000",
        "SSN 666-12-3456, SSN 219-00-9999 and 219-09-9999",
        "The hotel 5550100, an account of 1234567 events, account 12345, a phone: 12",
        "256.1.1.1 and 4111 1111 1111 1112 and +1 555",
        "In 1999 Some Strange things went 3 Miles down the road",
    ],
)
def test_no_false_positives_on_pii_like_text(text):
    assert find_pii_matches(text) == []


def test_extended_span_is_added_only_when_wider_than_base_span():
    assert find_pii_matches("renée.k@example.org") == [
        ("wide_email", "renée.k@example.org"),
        ("email", "e.k@example.org"),
    ]
    assert find_pii_matches("phone +49 30 5550100") == [("phone", "+49 30 5550100")]


@pytest.mark.parametrize("unit", "a@|1|1.|1 |+1|a:|://a|de00|tel (| St".split("|"))
def test_repeated_anchors_scan_in_linear_time(unit):
    start_time = time.process_time()
    find_spans(unit * 100_000 + "@x.1.1.1")
    assert time.process_time() - start_time < 5


def test_masking_replaces_only_pii_spans(spark):
    masked_by_text = {
        "🙂 jo@example.org, 10.0.0.1.": "🙂 <EMAIL>, <IP>.",
        "ftp://jo:pw@example.org/a": "ftp://<LOGIN>/a",
        "x " * 500_000 + "4111 1111 1111 1111": "x " * 500_000 + "<CARD>",
        "": "",
        None: None,
    }
    docs_df = table(
        spark,
        "documents",
        [make_document(n, text) for n, text in enumerate(masked_by_text)],
    )
    assert collect_column(pii.mask_pii(docs_df).orderBy("doc_id"), "text") == list(
        masked_by_text.values()
    )


def test_edge_case_rows_and_conflicting_columns_pass_through_without_shuffle(spark):
    extra_columns = {
        name: lit(name) for name in [*CONFLICTING_COLUMN_NAMES, "pii", "spans"]
    }
    docs_df = table(spark, "documents", make_edge_case_documents()).withColumns(
        extra_columns
    )
    assert_same_rows(pii.mask_pii(docs_df), rows_of(docs_df))
    assert collect_column(pii.scan_pii(docs_df), "pii") == [[]] * len(
        make_edge_case_documents()
    )
    assert "Exchange" not in get_executed_plan(pii.scan_pii(docs_df))
