"""Parsers that expand an anchor match to the surrounding PII candidate and validate it.

Each parser takes the text, the anchor's span, and `floor`, the offset up to which the text has
already been consumed. It returns None if the format does not match. Otherwise it returns the
consumed span, valid or not. Later anchors inside that span are skipped, so scanning runs in linear
time.
"""

import ipaddress
import re
import string
from collections.abc import Callable
from typing import NamedTuple


class ParseResult(NamedTuple):
    start: int
    end: int
    is_valid: bool = True


Parser = Callable[[str, int, int, int], ParseResult | None]

# IBAN length by European country code.
IBAN_LENGTHS = {
    country: length
    for length, countries in {
        15: "NO",
        16: "BE",
        18: "DK FI NL",
        19: "SI",
        20: "AT EE LT LU",
        21: "CH HR LI LV",
        22: "BG DE GB IE",
        24: "AD CZ ES RO SE SK",
        25: "PT",
        26: "IS TR",
        27: "FR GR IT MC SM",
        28: "CY HU PL",
        31: "MT",
    }.items()
    for country in countries.split()
}

_EMAIL_LOCAL_CHARS = frozenset(string.ascii_letters + string.digits + "._%+-")
_IPV6_CHARS = frozenset(string.hexdigits + ":")

_DOMAIN_PATTERN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_WIDE_DOMAIN_PATTERN = re.compile(
    r"[\w-]++(?:(?:\.| ?[\[({]dot[\])}] ?)[\w-]++)++", re.IGNORECASE
)
_IPV4_TAIL_PATTERN = re.compile(r"(?:\.[0-9]++){3}")
_DIGIT_SEQUENCE_PATTERN = re.compile(r"(?:[ -]?[0-9])*+")
_PHONE_CHARS_PATTERN = re.compile(r"[ ().0-9-]*+")
_IPV6_TAIL_PATTERN = re.compile(r"[0-9A-Fa-f:]*+(?:\.[0-9]++)*+")
_USER_INFO_PATTERN = re.compile(r"[^\s/?#@]++(?=@[\w\[])")
_STREET_NAME_PATTERN = re.compile(
    r"(?<![\w.,])[0-9]{1,5}[A-Za-z]?(?: (?:[A-Z][\w'.-]*|[0-9]+\w\w)){1,3}\Z"
)
_MAX_STREET_NAME_LENGTH = 80

# Matches the text between a keyword and its value, as in `account no.: ` or `"phone_number": "`.
_KEYWORD_SUFFIX_PATTERN = re.compile(
    r"""(?:[ _.-]{0,2}(?:number|nummer|no|nr|id))?(?: is)?[ .:=#"']{1,6}""",
    re.IGNORECASE,
)
_SSN_PATTERN = re.compile(r"([0-9]{3})([ -]?)([0-9]{2})\2([0-9]{4})\b")
_ACCOUNT_PATTERN = re.compile(r"[A-Z]{0,3}[0-9](?:-?[A-Z0-9]| [0-9])*+")


def _find_run_start(
    text: str, end: int, floor: int, predicate: Callable[[str], bool]
) -> int:
    while end > floor and predicate(text[end - 1]):
        end -= 1
    return end


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _has_word_boundaries(text: str, start: int, end: int) -> bool:
    return not (
        text[max(start - 1, 0) : start].isalnum() or text[end : end + 1].isalnum()
    )


def _find_phone_end(text: str, start: int) -> int:
    return start + len(_PHONE_CHARS_PATTERN.match(text, start)[0].rstrip(" ().-"))


def passes_luhn(digits: str) -> bool:
    values = [int(digit) for digit in reversed(digits)]
    return (
        sum(values[::2]) + sum(sum(divmod(2 * value, 10)) for value in values[1::2])
    ) % 10 == 0


def email(text: str, start: int, end: int, floor: int) -> ParseResult | None:
    """Parse an email address around an at-sign: an ASCII local part and a dotted domain."""
    span_start = _find_run_start(text, start, floor, _EMAIL_LOCAL_CHARS.__contains__)
    domain = _DOMAIN_PATTERN.match(text, end)
    return (
        ParseResult(span_start, domain.end()) if domain and span_start < start else None
    )


def wide_email(text: str, start: int, end: int, floor: int) -> ParseResult | None:
    """Parse an address like `email`, also accepting Unicode and `[at]` or `[dot]` obfuscation."""
    span_start = _find_run_start(
        text, start, floor, lambda char: char.isalnum() or char in _EMAIL_LOCAL_CHARS
    )
    domain = _WIDE_DOMAIN_PATTERN.match(text, end)
    if not domain or span_start == start:
        return None
    return ParseResult(
        span_start, domain.end(), start - span_start <= 64 and domain[0][-2:].isalpha()
    )


def ipv4(text: str, start: int, end: int, floor: int) -> ParseResult | None:
    """Parse an IPv4 address anchored at a dot between digits: four octets, each at most 255."""
    tail = _IPV4_TAIL_PATTERN.match(text, start + 1)
    if not tail:
        return None
    span_start = _find_run_start(text, start, floor, string.digits.__contains__)
    octets = [part.lstrip("0") for part in text[span_start : tail.end()].split(".")]
    return ParseResult(
        span_start, tail.end(), all(len(n) <= 3 and int(n or 0) <= 255 for n in octets)
    )


def ipv6(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse an IPv6 address anchored at a colon between hex digits.

    At least three groups and one decimal digit are required, to avoid matching `Add::Face`.
    """
    span_start = _find_run_start(text, start, floor, _IPV6_CHARS.__contains__)
    span_end = _IPV6_TAIL_PATTERN.match(text, start).end()
    # An address may be directly preceded by a label such as `node:` and followed by a colon.
    if text[max(span_start - 1, 0) : span_start].isalnum():
        span_start = text.index(":", span_start) + 1
    address = re.sub(r"(?<!:):\Z", "", text[span_start:span_end])
    try:
        ipaddress.IPv6Address(address)
    except ValueError:
        return ParseResult(span_start, span_end, False)
    is_likely_address = len(
        list(filter(None, re.split("[:.]", address)))
    ) >= 3 and bool(_extract_digits(address))
    span_end = span_start + len(address)
    return ParseResult(
        span_start,
        span_end,
        is_likely_address and _has_word_boundaries(text, span_start, span_end),
    )


def card(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse a card number anchored at its leading digits.

    It must have 13 to 19 digits, optionally separated by single spaces or hyphens, and pass the
    Luhn check.
    """
    span_end = _DIGIT_SEQUENCE_PATTERN.match(text, end).end()
    digits = _extract_digits(text[start:span_end])
    return ParseResult(start, span_end, 13 <= len(digits) <= 19 and passes_luhn(digits))


def phone(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse a phone number anchored at a leading `+`: 9 to 15 digits with optional separators."""
    span_end = _find_phone_end(text, end)
    return ParseResult(
        start, span_end, 9 <= len(_extract_digits(text[start:span_end])) <= 15
    )


def login(text: str, start: int, end: int, floor: int) -> ParseResult | None:
    """Parse the username and password between a URL's scheme and host."""
    user_info = _USER_INFO_PATTERN.match(text, end)
    return user_info and ParseResult(*user_info.span())


def iban(text: str, start: int, end: int, floor: int) -> ParseResult | None:
    """Parse an IBAN anchored at its country code and check digits.

    It must have the country-specific length and pass the mod-97 check.
    """
    length = IBAN_LENGTHS[text[start : start + 2].upper()]
    tail = re.compile(f"(?: ?[A-Za-z0-9]){{{length - 4}}}").match(text, end)
    if not tail or not _has_word_boundaries(text, start, tail.end()):
        return None
    digits = "".join(
        str(int(char, 36)) for char in tail[0].replace(" ", "") + text[start:end]
    )
    return ParseResult(start, tail.end()) if int(digits) % 97 == 1 else None


def street(text: str, start: int, end: int, floor: int) -> ParseResult | None:
    """Parse a house number and capitalized street name ending in a suffix such as ` Street`."""
    name = _STREET_NAME_PATTERN.search(
        text, max(floor, start - _MAX_STREET_NAME_LENGTH), start
    )
    is_capitalized_word = (
        text[start + 1].isupper() and not text[end : end + 1].isalnum()
    )
    return ParseResult(name.start(), end) if name and is_capitalized_word else None


def make_keyword_parser(
    parse_value: Callable[[str, int], ParseResult | None],
) -> Parser:
    """Build a parser for numbers that can only be identified as PII by a preceding keyword."""

    def parse(text: str, start: int, end: int, floor: int) -> ParseResult | None:
        if text[max(start - 1, 0) : start].isalpha():
            return None
        suffix = _KEYWORD_SUFFIX_PATTERN.match(text, end)
        return suffix and parse_value(text, suffix.end())

    return parse


def local_phone(text: str, start: int) -> ParseResult:
    """Parse a phone number of 7 to 15 digits with optional separators."""
    span_end = _find_phone_end(text, start + text.startswith("+", start))
    return ParseResult(
        start, span_end, 7 <= len(_extract_digits(text[start:span_end])) <= 15
    )


def social_security(text: str, start: int) -> ParseResult | None:
    """Parse an SSN, marking it invalid if its area, group or serial number is never issued."""
    match = _SSN_PATTERN.match(text, start)
    if not match:
        return None
    area, group, serial = map(int, match.group(1, 3, 4))
    return ParseResult(
        *match.span(), 0 < area < 900 and area != 666 and group > 0 and serial > 0
    )


def account(text: str, start: int) -> ParseResult | None:
    """Parse an account or passport number with 6 to 20 digits and optional uppercase letters."""
    match = _ACCOUNT_PATTERN.match(text, start)
    if not match:
        return None
    is_whole_word = _has_word_boundaries(text, *match.span())
    return ParseResult(
        *match.span(), is_whole_word and 6 <= len(_extract_digits(match[0])) <= 20
    )
