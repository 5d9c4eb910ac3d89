"""Strict parsing and validation of individual JSON lines.

Spark's JSON reader is too permissive for validation: it coerces 5 to "5", accepts duplicate keys
and ignores trailing content after the first object. The variant type preserves JSON types and
rejects duplicate keys, so these checks use it and run entirely in the JVM.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    exists,
    from_json,
    is_valid_utf8,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    schema_of_variant,
    substring,
    to_variant_object,
    transform_values,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

# Parser options: accept only standard JSON and lift the default string length limit of 20 million
# characters.
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
}

# Match an escaped high surrogate not followed by a low one, or a low one not preceded by a high one.
_HALF = r"\\u[dD]"
_HIGH = r"[89abAB]\p{XDigit}{2}"
_LOW = r"[c-fC-F]\p{XDigit}{2}"
_LONE_SURROGATE_PATTERN = (
    f"{_HALF}(?:{_HIGH}(?!{_HALF}{_LOW})|(?<!{_HALF}{_HIGH}{_HALF}){_LOW})"
)
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_LARGE_NUMBER_PATTERN = r"-?(?:[1-9]\d{38,}+(?:\.\d++)?(?:[eE][+-]?\d++)?|(?:0|[1-9]\d*+)(?:\.\d++)?[eE]\+?\d{3,}+)"


def is_blank(line: Column) -> Column:
    """Check whether the line is empty or contains only spaces, tabs and carriage returns."""
    # The regex decodes the entire line; checking the first character usually short-circuits it.
    return ~line.startswith("{") & line.rlike(r"\A[ \t\r]*+\z")


def may_have_surrogate_escape(line: Column) -> Column:
    """Return a cheap prefilter matching every line with a surrogate escape, paired or not."""
    return line.contains("\\u") & (line.contains("\\ud") | line.contains("\\uD"))


def _normalize_escapes(line: Column) -> Column:
    """Return equivalent JSON in which every backslash starts an escape sequence."""
    return replace(line, lit("\\\\"), lit("\\u005c"))


def _has_lone_surrogate(line: Column) -> Column:
    is_candidate = may_have_surrogate_escape(line) & is_valid_utf8(line)
    return is_candidate & _normalize_escapes(line).rlike(_LONE_SURROGATE_PATTERN)


def escape_lone_surrogates(line: Column, prefix: Column | None = None) -> Column:
    """Rewrite lone surrogate escapes to parse as literal text, each with an optional `prefix`.

    A lone surrogate is not a valid character, and Spark would silently replace it with "?".
    """
    normalized = _normalize_escapes(line)
    # Lowercase hex digits so keys that differ only in the case of an escape remain equal.
    for digit in "ABCDEF":
        normalized = regexp_replace(
            normalized, rf"(?<=\\u\w{{0,3}}){digit}", digit.lower()
        )
    replacement = lit(r"\\$0") if prefix is None else concat(prefix, lit(r"\\$0"))
    escaped = regexp_replace(normalized, _LONE_SURROGATE_PATTERN, replacement)
    return when(_has_lone_surrogate(line), escaped).otherwise(line)


def _has_oversized_number(line: Column) -> Column:
    numbers = regexp_extract_all(
        regexp_replace(line, _STRING_PATTERN, ""), lit(r"\d[\d.eE+-]*+"), 0
    )

    def is_oversized(number: Column) -> Column:
        return number.rlike(r"\A\d{39,}\z") | (
            number.try_cast("double") == float("inf")
        )

    return line.rlike(r"\d{39}|\d[eE]\+?\d{3}") & exists(numbers, is_oversized)


def exceeds_variant_limits(line: Column) -> Column:
    """Check whether parsing the line as a variant would silently alter a number or string."""
    return _has_oversized_number(line) | _has_lone_surrogate(line)


def sanitize_for_variant(line: Column) -> Column:
    """Replace oversized numbers with null and escape lone surrogates."""
    prefix_pattern = rf'\G((?:{_STRING_PATTERN}|[^"\d-]++|(?!{_LARGE_NUMBER_PATTERN})[\d-][\d.eE+-]*+)*+)'
    escaped = escape_lone_surrogates(line)
    sanitized = regexp_replace(
        escaped, prefix_pattern + _LARGE_NUMBER_PATTERN, "$1null"
    )
    return when(_has_oversized_number(line) & is_valid_utf8(line), sanitized).otherwise(
        escaped
    )


def could_be_object(line: Column) -> Column:
    return (line.startswith("{") | line.rlike(r"\A[ \t\r\n]*+\{")) & is_valid_utf8(line)


def parse_line(line: Column) -> Column:
    """Parse the line as the first element of a variant array, for `extract_single_object`.

    The parser stops after the first complete value. To verify that it consumed the entire line,
    the line's own checksum is appended as a sentinel that the input cannot supply in advance.
    """
    wrapped = concat(lit("["), line, lit(","), xxhash64(line).cast("string"), lit("]"))
    parsed = from_json(wrapped, "variant", STRICT_JSON_OPTIONS)
    return when(could_be_object(line), parsed)


def extract_single_object(line: Column, parsed: Column) -> Column:
    """Return a variant if the line is exactly one JSON object with no duplicate keys, else null."""
    is_fully_parsed = try_variant_get(parsed, "$[1]", "long") == xxhash64(line)
    return when(is_fully_parsed, try_variant_get(parsed, "$[0]", "variant"))


def build_variant_object(members: Column) -> Column:
    """Build a variant object from a map of keys to JSON-encoded values."""

    def parse_value(_: Column, raw_json: Column) -> Column:
        return from_json(raw_json, "variant", STRICT_JSON_OPTIONS)

    return to_variant_object(transform_values(members, parse_value))


def _compatible_variant_types(data_type: DataType) -> list[str]:
    """Return the variant type names that match `data_type` without coercion."""
    if isinstance(data_type, ArrayType):
        return [
            "VOID",
            *(
                f"ARRAY<{element}>"
                for element in _compatible_variant_types(data_type.elementType)
            ),
        ]
    return ["VOID", data_type.simpleString().upper()]


def _field_matches_type(json_object: Column, field: StructField) -> Column:
    actual_type = schema_of_variant(
        try_variant_get(json_object, f"$.{field.name}", "variant")
    )
    return coalesce(
        actual_type.isin(_compatible_variant_types(field.dataType)), lit(True)
    )


def matches_schema(json_object: Column, schema: StructType) -> Column:
    """Check whether each schema field is missing, null or correctly typed. Ignores extra keys."""
    return reduce(and_, (_field_matches_type(json_object, field) for field in schema))


def json_type(value: Column, raw_json: Column) -> Column:
    """Return the JSON type name of a variant.

    A variant cannot distinguish an integer wider than 64 bits from a float, so `raw_json` is
    inspected only for numbers of that magnitude.
    """
    type_prefix = substring(schema_of_variant(value), 1, 4)
    exceeds_int64 = F.abs(try_variant_get(value, "$", "double")) >= 2.0**63
    return (
        when(type_prefix == "STRI", "string")
        .when(type_prefix == "BIGI", "integer")
        .when(type_prefix == "ARRA", "array")
        .when(type_prefix == "VOID", "null")
        .when(type_prefix == "BOOL", "boolean")
        .when(type_prefix == "OBJE", "object")
        .when(exceeds_int64 & raw_json.rlike(r"\A-?\d+\z"), "integer")
        .otherwise("float")
    )
