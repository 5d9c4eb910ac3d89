"""Detect credentials in text using known formats and a compression-based randomness score.

A random key cannot be predicted from the rest of its file. Each long string that follows a keyword
such as "password" or "bearer" is therefore appended to its context and compressed with a zstandard
dictionary of identifiers. Names, paths and placeholders add few bytes to the output, because their
substrings, or at least their letters, are common. A key adds as many bytes as a random string of
the same length and alphabet, which is the baseline each candidate is scored against.
"""

import random
import re
import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from ironquarry.llm.texts import map_texts, text_or_empty

# Known formats as (kind, pattern, minimum length), in tie-break order. A finding spans the whole
# match, so an assignment starts at its keyword. The minimum length applies to the capture group.
KNOWN_SECRET_FORMATS = (
    (
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
        6,
    ),
    ("access", r"(AKIA[A-Z0-9]+)", 20),
    ("hex", r"([0-9a-f]{24,})", 24),
)
NOVEL = "novel"
KINDS = (*(kind for kind, _, _ in KNOWN_SECRET_FORMATS), NOVEL)

# Indicators of a sensitive context: credential keywords, a URL login or a well-known token prefix.
SENSITIVE_KEYWORD_REGEX = (
    r"(?i:pass(?:word|wd|phrase)|pwd|secret|token|key|credential|auth|bearer|signature|session)"
    r"|://[\w.-]+:|\b(?:gh[opsu]_|github_pat_|glpat-|xox[abp]-|sk[_-]|AIza|eyJ)"
)

# Words commonly used in identifiers and placeholders across codebases.
COMMON_IDENTIFIERS = """
    access account address admin application authentication authorization bucket builder cache
    callback certificate change client config configuration connection content context control
    create credentials current data database default description development directory dummy enabled
    encoding encryption endpoint environment error example exception expiration factory field file
    format from function generate handler header here host http identifier index information input
    insert instance internal length list local location manager message method module name number
    object options output parameter password path placeholder private production project properties
    provider public refresh replace request required resource response result sample schema secret
    security server service session settings signature source status storage store stream string
    system table test timeout token type update user validation value variable version with your
""".split()

SPANS_TYPE = "array<struct<kind: string, start: int, end: int, novelty: double>>"
_SPAN_ARROW_TYPE = pa.struct(
    {"kind": pa.utf8(), "start": pa.int32(), "end": pa.int32(), "novelty": "double"}
)

_COMPILED_SECRET_FORMATS = [
    (kind, re.compile(pattern, re.ASCII), min_length)
    for kind, pattern, min_length in KNOWN_SECRET_FORMATS
]
_KEYWORD_PATTERN = re.compile(SENSITIVE_KEYWORD_REGEX, re.ASCII)
# Match a key wrapped across lines of 40 or more characters, or else a single token. Newlines
# may be escaped, as in JSON.
_CANDIDATE_PATTERN = re.compile(
    r"(?!(?<=\\)n)(?:"
    r"""(?:[\w+/-]{40,}+(?:\r?\n[ \t]*+|\\n))+[\w+/-]++={0,2}+(?![^\r\n"'\\])"""
    r"|[\w+/~!@#$%^&*-]{16,}+={0,2})",
    re.ASCII,
)
_URL_USER_PREFIX_PATTERN = re.compile(r"://[\w.-]+:\Z", re.ASCII)
_HEX_PATTERN = re.compile(r"[0-9a-f-]+")
_CASE_ALPHABETS = (string.ascii_lowercase, string.ascii_uppercase)
_NUM_RANDOM_BASELINES = 5

# Reversing the words avoids substring matches but still gives the compressor typical letter
# frequencies, even when a candidate's context is too short to provide them.
_LETTER_SAMPLE = " ".join(COMMON_IDENTIFIERS)[::-1]
_IDENTIFIER_PART_PATTERN = re.compile(r"[A-Za-z][a-z]{3,23}")
_PREFILTER_REGEX = "|".join(
    [SENSITIVE_KEYWORD_REGEX, *(pattern for _, pattern, _ in KNOWN_SECRET_FORMATS)]
)


def _count_identifier_parts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, counts = batch["text"], Counter()
        for text in texts.filter(
            pc.match_substring_regex(texts, SENSITIVE_KEYWORD_REGEX)
        ):
            counts.update(
                set(
                    _IDENTIFIER_PART_PATTERN.findall(
                        _CANDIDATE_PATTERN.sub(" ", text.as_py())
                    )
                )
            )
        if counts:
            yield pa.record_batch(
                {"name": list(counts), "texts": list(counts.values())}
            )


def find_frequent_identifiers(docs: DataFrame, limit: int = 2_000) -> tuple[str, ...]:
    """Return the top `limit` words by document frequency among texts with a sensitive keyword.

    Candidate secrets are excluded, so a frequently leaked key cannot enter the dictionary.
    """
    texts = docs.select(text_or_empty().alias("text"))
    counts = texts.mapInArrow(_count_identifier_parts, "name string, texts long")
    totals = (
        counts.groupBy("name")
        .agg(F.sum("texts").alias("texts"))
        .where(col("texts") > 1)
    )
    return tuple(row.name for row in totals.orderBy(desc("texts"), "name").take(limit))


@dataclass(frozen=True)
class SecretScanner:
    """Configurable scanner for secrets in text.

    A candidate is a run of 16 or more key or password characters, or all lines of a wrapped key. A
    sensitive keyword must occur at its start or in the preceding `cue_reach` characters. It is
    reported if its `novelty`, given `context` characters on each side, is at least `min_novelty`.
    """

    identifiers: tuple[str, ...] = ()
    min_novelty: float = 0.83
    cue_reach: int = 48
    context: int = 512

    def find(self, text: Column | str) -> Column:
        """Return findings as (kind, start, end, novelty), sorted by start and then `KINDS` order.

        Offsets are zero-based, end-exclusive and in code points. Findings of different kinds may
        overlap. Only `novel` findings have a novelty score. A null text has no findings.
        """
        return map_texts(text, self._scan, SPANS_TYPE)

    def _scan(self, texts: pa.Array) -> pa.Array:
        compressor = self.compressor()
        spans = [[]] * len(texts)
        for index in np.flatnonzero(pc.match_substring_regex(texts, _PREFILTER_REGEX)):
            text = texts[index].as_py()
            findings = [
                *_find_known_secrets(text),
                *self._novel_strings(text, compressor),
            ]
            spans[index] = sorted(
                findings, key=lambda span: (span[1], KINDS.index(span[0]))
            )
        return pa.array(spans, pa.list_(_SPAN_ARROW_TYPE))

    def compressor(self) -> zstandard.ZstdCompressor:
        # References to the end of the dictionary are cheapest, so put the most frequent words last.
        words = " ".join([*reversed(self.identifiers), *COMMON_IDENTIFIERS])
        case_variants = f"{words.upper()} {words.title()} {words}".replace(
            " ", "_"
        ).encode()
        dictionary = zstandard.ZstdCompressionDict(
            case_variants, zstandard.DICT_TYPE_RAWCONTENT
        )
        return zstandard.ZstdCompressor(
            level=15, dict_data=dictionary, write_content_size=False
        )

    def novelty(
        self, text: str, start: int, end: int, zstd: zstandard.ZstdCompressor
    ) -> float:
        """Return the compressed size added by `text[start:end]`, relative to a random baseline."""
        candidate = text[start:end]
        # Remove the candidate from its context, otherwise a repeated key would compress well.
        window_size = self.context + len(candidate)
        before = text[max(start - window_size, 0) : start].replace(candidate, "")[
            -self.context :
        ]
        after = text[end : end + window_size].replace(candidate, "")[: self.context]
        prefix = f"{_LETTER_SAMPLE}{after}{before}"
        # Uppercase letters are rare in most texts and would make any all-caps name look random.
        normalized = candidate.lower() if candidate.isupper() else candidate
        prefix_size, total_size, *baseline_sizes = (
            len(zstd.compress((prefix + suffix).encode()))
            for suffix in ("", normalized, *generate_random_baselines(normalized))
        )
        return (total_size - prefix_size) / max(
            sum(baseline_sizes) / len(baseline_sizes) - prefix_size, 1
        )

    def _novel_strings(
        self, text: str, zstd: zstandard.ZstdCompressor
    ) -> Iterator[tuple]:
        for candidate in _CANDIDATE_PATTERN.finditer(text):
            start, end = candidate.span()
            search_start = max(start - self.cue_reach, 0)
            keyword_match = _KEYWORD_PATTERN.search(text, search_start, end)
            if not keyword_match or keyword_match.start() > start:
                continue
            if "@" in candidate[0][16:] and _URL_USER_PREFIX_PATTERN.search(
                text, search_start, start
            ):
                end = text.rindex("@", start, end)
            novelty = self.novelty(text, start, end, zstd)
            if novelty >= self.min_novelty:
                yield NOVEL, start, end, novelty


def generate_random_baselines(candidate: str) -> list[str]:
    """Generate seeded random strings with the candidate's alphabet and digit positions.

    Digits compress worse than letters, so a key with few digits would otherwise score too low.
    """
    non_digits = set(candidate) - set(string.digits)
    rng = random.Random(candidate)
    charsets = [
        letters for letters in _CASE_ALPHABETS if not non_digits.isdisjoint(letters)
    ] or [string.punctuation]
    alphabet = sorted(
        non_digits.union(
            *(["abcdef"] if _HEX_PATTERN.fullmatch(candidate) else charsets)
        )
    )
    return [
        "".join(
            rng.choice(string.digits if char.isdigit() else alphabet)
            for char in candidate
        )
        for _ in range(_NUM_RANDOM_BASELINES)
    ]


def _find_known_secrets(text: str) -> Iterator[tuple]:
    for kind, pattern, min_length in _COMPILED_SECRET_FORMATS:
        matches = pattern.finditer(text)
        yield from (
            (kind, *match.span(), None)
            for match in matches
            if len(match[1]) >= min_length
        )


def scan_secrets(docs: DataFrame, scanner: SecretScanner | None = None) -> DataFrame:
    """Add a `secrets` column with the findings in each row's full text; see `SecretScanner.find`.

    The default scanner uses the frequent identifiers in `docs`. An existing `secrets` column is
    replaced, duplicate rows are each scanned, and empty input gives empty output. No text is
    shuffled.
    """
    scanner = scanner or SecretScanner(find_frequent_identifiers(docs))
    return docs.withColumn("secrets", scanner.find("text"))
