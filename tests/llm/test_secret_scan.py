import base64
import random
import re
import string

import pytest

from ironquarry.llm import queries, secret_scan
from ironquarry.llm.secret_scan import (
    SecretScanner,
    find_frequent_identifiers,
    scan_secrets,
)
from tests.llm.support import (
    make_document,
    generate_text,
    sha256,
    stored,
    table,
    write_corpus,
)
from tests.support import assert_same_rows, rows_of

CODE = """import requests

def fetch_report(session, report_name):
    response = session.get(base_url + report_name, headers=default_headers, timeout=30)
    response.raise_for_status()
    return response.json()
"""


def make_fake_key(seed, length=32):
    """Return a random alphanumeric string that is not a real credential."""
    return "".join(
        random.Random(seed).choices(string.ascii_letters + string.digits, k=length)
    )


def reference_scan(row):
    keyword_pattern = "(?ai)(password|passwd|secret|token|api_?key)"
    rules = [
        (
            "assign",
            keyword_pattern + r"""["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            6,
        ),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = sorted(
        (match.start(), order, match.end(), kind)
        for order, (kind, pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, row["text"] or "")
        if len(match[group]) >= min_length
    )
    counts = {f"n_{kind}": sum(span[3] == kind for span in spans) for kind, *_ in rules}
    serialized = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in spans)
    return {
        "doc_id": row["doc_id"],
        **counts,
        "base_sha256": sha256(serialized),
        "spans": serialized,
    }


def assert_known_patterns_found(spark, folder):
    actual = rows_of(queries.secret_spans(spark, folder).drop("n_novel"))
    for row in actual:
        row["spans"] = ",".join(
            span for span in row["spans"].split(",") if "novel" not in span
        )
    assert_same_rows(
        actual, [reference_scan(row) for row in stored("documents", folder)]
    )


def test_known_patterns_match_regex_reference(spark, any_corpus):
    assert_known_patterns_found(spark, any_corpus)


def test_known_patterns_handle_edge_cases(spark, tmp_path):
    # Synthetic fragments, not real credentials.
    parts = [
        "ToKeN",
        "api_key",
        "paſſwd",
        "toKen",
        "=",
        " : ",
        "'",
        "AKIA",
        "Q" * 8,
        "abc12",
        "🙂",
    ]
    rng = random.Random(2)
    texts = ["".join(rng.choices([*parts, "0f" * 6, "\n"], k=30)) for _ in range(1_000)]
    texts.append(generate_text(1, 100_000) + " password=made-up")
    docs = [make_document(n, text) for n, text in enumerate(texts)]
    assert_known_patterns_found(spark, write_corpus(tmp_path, documents=docs))


def test_assignment_span_starts_at_keyword_and_min_length_applies_to_value(spark):
    # Synthetic fragments, not real credentials.
    texts = ["🙂 Token = 'abc123'", "password=short", "api_key:" + "0f" * 12]
    docs = table(
        spark, "documents", [make_document(n, text) for n, text in enumerate(texts)]
    )
    spans = (
        scan_secrets(docs)
        .selectExpr("doc_id", "inline(secrets)")
        .where("kind != 'novel'")
    )
    expected = [(0, "assign", 2, 17), (2, "assign", 0, 32), (2, "hex", 8, 32)]
    assert sorted(spans.drop("novelty").collect()) == expected


def find_novel_strings(spark, texts):
    docs = table(
        spark, "documents", [make_document(n, text) for n, text in enumerate(texts)]
    )
    return [
        [
            row["text"][span["start"] : span["end"]]
            for span in row["secrets"]
            if span["novelty"]
        ]
        for row in rows_of(scan_secrets(docs))
    ]


def test_detects_random_keys_of_unknown_format(spark):
    templates = [
        'headers = {"Authorization": "Bearer %s"}',
        "db://app:%s@host",
        "ssh_key(%s)",
    ]
    keys = [make_fake_key(n, 24 + n) for n in range(60)]
    texts = [CODE + templates[n % 3] % key + CODE for n, key in enumerate(keys)]
    assert find_novel_strings(spark, texts) == [[key] for key in keys]


def test_detects_repeated_prefixed_and_multiline_keys(spark):
    key = make_fake_key(1)
    lines = [make_fake_key(n, 64) for n in range(2, 6)]
    texts = [
        f"bearer {key} or bearer {key}",
        f"{CODE} ghp_{key}",
        "KEY-----\n" + "\n".join(lines),
    ]
    assert (
        find_novel_strings(spark, texts * 3)
        == [[key, key], [f"ghp_{key}"], ["\n".join(lines)]] * 3
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\n    ", "\\n"])
def test_reports_private_key_as_single_span(spark, line_end):
    # Random bytes formatted as PEM private keys, not real credentials.
    payloads = (random.Random(n).randbytes(1_201 + n % 40) for n in range(50))
    bodies = [base64.b64encode(raw).decode() for raw in payloads]
    keys = [line_end.join(re.findall(".{1,64}", body)) for body in bodies]
    pem_lines = ["-----BEGIN MADE-UP KEY-----", "%s", "-----END MADE-UP KEY-----"]
    assert find_novel_strings(
        spark, [line_end.join(pem_lines) % key for key in keys]
    ) == [[k] for k in keys]


@pytest.mark.parametrize(
    "alphabet, lengths",
    [
        (string.ascii_lowercase, (16, 40, 1_000)),
        (string.ascii_uppercase, (16, 40, 1_000)),
        (string.ascii_uppercase + "234567", (40, 200, 1_000, 20_000)),
        (string.ascii_lowercase + string.digits, (40, 1_000)),
        (string.ascii_letters + string.digits + "!@#$%^&*", (16, 40)),
    ],
)
def test_recall_holds_for_any_alphabet_and_length(spark, alphabet, lengths):
    rng = random.Random(alphabet)
    for length in lengths:
        keys = ["".join(rng.choices(alphabet, k=length)) for _ in range(60)]
        detected = find_novel_strings(
            spark, [f'{CODE}login(bearer="{key}")' for key in keys]
        )
        assert sum(
            strings == [key] for strings, key in zip(detected, keys)
        ) >= 0.9 * len(keys)


def test_novel_spans_match_brute_force_reference(spark):
    has_keyword = re.compile("(?i)token|key|pass|secret").search
    docs = [row for row in stored("documents") if has_keyword(row["text"])]
    scanner = SecretScanner(find_frequent_identifiers(table(spark, "documents", docs)))
    compress = scanner.compressor().compress
    expected = []
    for row in docs:
        text = row["text"]
        for match in re.finditer(r"[A-Za-z0-9_+/~!@#$%^&*-]+={0,2}", text):
            start, end = match.span()
            keyword_regex = re.compile(secret_scan.SENSITIVE_KEYWORD_REGEX, re.ASCII)
            near_keyword = any(
                keyword_regex.match(text, pos, end)
                for pos in range(max(start - 48, 0), start + 1)
            )
            if len(match[0].rstrip("=")) >= 16 and near_keyword:
                before, after = (
                    side.replace(match[0], "") for side in (text[:start], text[end:])
                )
                context = secret_scan._LETTER_SAMPLE + after[:512] + before[-512:]
                suffixes = [
                    "",
                    match[0],
                    *secret_scan.generate_random_baselines(match[0]),
                ]
                context_size, size, *baselines = (
                    len(compress((context + suffix).encode())) for suffix in suffixes
                )
                if size - context_size >= scanner.min_novelty * (
                    sum(baselines) / len(baselines) - context_size
                ):
                    expected.append(
                        {"doc_id": row["doc_id"], "start": start, "end": end}
                    )
    spans = scan_secrets(table(spark, "documents", docs)).selectExpr(
        "doc_id", "inline(secrets)"
    )
    assert expected
    assert_same_rows(
        spans.where("kind = 'novel'").select("doc_id", "start", "end"), expected
    )


def test_ignores_identifiers_placeholders_and_strings_without_keyword(spark):
    non_secrets = [
        "auth = default_connection_provider2",
        "bearer YOUR_ACCESS_TOKEN_HERE",
        "key: " + "x" * 40,
        "key: 1212121212121212121212",
        "key_path(/service/configuration/production/v2)",
        generate_text(1) + " checksum " + make_fake_key(1),
    ]
    assert find_novel_strings(spark, [CODE + line for line in non_secrets]) == [
        []
    ] * len(non_secrets)


def test_priming_with_corpus_identifiers_lowers_their_novelty(spark):
    jargon = "zorblatt quuxify wibblenaut"
    docs = table(
        spark,
        "documents",
        [make_document(n, f"token of {jargon} {n}") for n in range(3)],
    )
    primed = SecretScanner(find_frequent_identifiers(docs))
    unprimed = SecretScanner()
    text = CODE + jargon.replace(" ", "_") + "9"
    primed_score, unprimed_score = (
        s.novelty(text, len(CODE), len(text), s.compressor())
        for s in (primed, unprimed)
    )
    assert primed_score < primed.min_novelty <= unprimed_score
