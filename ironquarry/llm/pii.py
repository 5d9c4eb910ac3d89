"""Detect and mask personally identifiable information (PII) using anchor expansion.

A single Aho-Corasick pass finds the anchors for all PII kinds: at-signs, URL schemes, digit
sequences and keywords. A small parser then expands each anchor to the full candidate value and
validates it. Text is processed within its input partition, so no shuffle is needed.
"""

import string
from collections.abc import Callable, Iterable, Sequence
from itertools import product
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from ironquarry.llm import pii_parsers as parsers
from ironquarry.llm.pii_parsers import Parser, make_keyword_parser
from ironquarry.llm.texts import map_texts


class PiiRule(NamedTuple):
    """Detection rule for one PII kind. Anchors are case-insensitive, and 0 matches any digit."""

    kind: str
    anchors: Sequence[str]
    parse: Parser


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def _expand_variants(*choices: Iterable[str]) -> list[str]:
    return ["".join(parts) for parts in product(*choices)]


# Base kinds are detected by format alone and are reported even when their spans overlap.
BASE_RULES = (
    PiiRule("email", ["@"], parsers.email),
    PiiRule("ip", ["0.0"], parsers.ipv4),
    PiiRule("card", _expand_variants("0", *[("0", " 0", "-0")] * 3), parsers.card),
    PiiRule("phone", ["+0"], parsers.phone),
)
BASE_KINDS = tuple(rule.kind for rule in BASE_RULES)

_AT_SIGNS = ["@", "[at]", "(at)", "{at}", " [at] ", " (at) ", " {at} "]
_PHONE_KEYWORDS = (
    "tel sms fax phone telephone mobile telefon téléphone teléfono".split()
)
_ACCOUNT_KEYWORDS = "account acct konto compte cuenta passport routing".split()
_STREET_KEYWORDS = "street st avenue ave road rd boulevard blvd lane drive".split()

ALL_RULES = (
    *BASE_RULES,
    PiiRule("wide_email", _AT_SIGNS, parsers.wide_email),
    PiiRule("ipv6", ["::", *_expand_variants("0abcdef", ":", "0abcdef")], parsers.ipv6),
    PiiRule("login", ["://"], parsers.login),
    PiiRule("iban", _expand_variants(parsers.IBAN_LENGTHS, ["00"]), parsers.iban),
    PiiRule(
        "ssn", ["ssn", "social security"], make_keyword_parser(parsers.social_security)
    ),
    PiiRule("local_phone", _PHONE_KEYWORDS, make_keyword_parser(parsers.local_phone)),
    PiiRule("account", _ACCOUNT_KEYWORDS, make_keyword_parser(parsers.account)),
    PiiRule("street", _expand_variants(" ", _STREET_KEYWORDS), parsers.street),
)

_NORMALIZATION_TABLE = bytes.maketrans(string.digits.encode(), b"0" * 10).lower()
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


def _normalize_text(text: str) -> str:
    """Map each code point to one ASCII character, lowercasing letters and mapping digits to 0."""
    return text.encode("ascii", "replace").translate(_NORMALIZATION_TABLE).decode()


def _drop_nested_spans(spans: list[Span]) -> list[Span]:
    """Drop spans of non-base kinds that are fully contained in another span."""
    filtered_spans, max_end = [], 0
    for span in sorted(
        spans, key=lambda s: (s.start, -s.end, s.kind not in BASE_KINDS)
    ):
        if span.kind in BASE_KINDS or span.end > max_end:
            filtered_spans.append(span)
        max_end = max(max_end, span.end)
    return filtered_spans


def make_span_finder(
    rules: Sequence[PiiRule] = ALL_RULES,
) -> Callable[[str], list[Span]]:
    """Build a function that returns a text's PII spans, sorted by start and then longest first."""
    if not rules:
        raise ValueError("at least one rule is needed")
    automaton = ahocorasick.Automaton()
    for rule_idx, rule in enumerate(rules):
        for anchor in map(_normalize_text, rule.anchors):
            automaton.add_word(
                anchor, [*automaton.get(anchor, []), (rule_idx, len(anchor))]
            )
    automaton.make_automaton()

    def find_spans(text: str) -> list[Span]:
        spans, floors = [], [0] * len(rules)
        for last_idx, matched_rules in automaton.iter(_normalize_text(text)):
            for rule_idx, anchor_length in matched_rules:
                start = last_idx + 1 - anchor_length
                floor = floors[rule_idx]
                if start >= floor and (
                    result := rules[rule_idx].parse(text, start, last_idx + 1, floor)
                ):
                    floors[rule_idx] = result.end
                    if result.is_valid:
                        spans.append(
                            Span(rules[rule_idx].kind, result.start, result.end)
                        )
        return _drop_nested_spans(spans)

    return find_spans


def scan_pii(docs: DataFrame, rules: Sequence[PiiRule] = ALL_RULES) -> DataFrame:
    """Return (doc_id, pii) for each row, where `pii` is an array of (kind, start, end) spans.

    Offsets are in code points and `end` is exclusive. Spans of the same kind never overlap, and a
    candidate that fails validation is discarded entirely. Null or empty text has no spans, and long
    text is not truncated. Duplicate rows and null IDs are preserved, other columns are ignored, and
    empty input produces empty output.
    """
    find_spans = make_span_finder(rules)

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array([find_spans(text) for text in texts.to_pylist()], _SPANS_TYPE)

    pii_spans = map_texts(
        "text", scan_batch, "array<struct<kind: string, start: long, end: long>>"
    )
    return docs.select("doc_id", pii_spans.alias("pii"))


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, max_end = [], 0
    for kind, start, end in spans:
        if start >= max_end:
            parts += [text[max_end:start], f"<{kind.upper()}>"]
        max_end = max(max_end, end)
    return "".join([*parts, text[max_end:]])


def mask_pii(docs: DataFrame, rules: Sequence[PiiRule] = ALL_RULES) -> DataFrame:
    """Replace each `scan_pii` span in `text` with a placeholder for its kind, such as <EMAIL>.

    Overlapping spans are merged into one placeholder with the first span's kind. Null text stays
    null, and all rows and other columns are preserved.
    """
    find_spans = make_span_finder(rules)

    def mask_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_mask_spans(text, find_spans(text)) for text in texts.to_pylist()],
            texts.type,
        )

    masked_text = map_texts("text", mask_batch, "string")
    return docs.withColumn("text", when(col("text").isNotNull(), masked_text))
