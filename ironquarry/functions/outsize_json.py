"""Fallback validation for the few JSON lines that exceed the limits of Spark's parser.

Spark's parser is recursive and fails on deep nesting and on very long numbers and keys. Such a line
is still a valid record if it is otherwise well-formed, so it is validated here without recursion.
"""

import json
import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, octet_length, replace

from ironquarry.functions.json_lines import could_be_object, may_have_surrogate_escape

# Spark's maximum nesting depth and number length. Shorter lines cannot exceed any parser limit.
PARSER_LIMIT = 1_000
_MAX_KEY_LENGTH = 50_000

_TOKEN_PATTERN = re.compile(
    r"""[ \t\r\n]*+(?:(?P<string>"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+")"""
    r"|(?P<scalar>-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?|true|false|null)"
    r"|(?P<mark>.))",
    re.DOTALL,
)

# Records need their top-level values and array elements. At deeper levels, only the type matters.
_MAX_RETAINED_DEPTH = 2
_MAX_NUMBER_LENGTH = 30


def may_exceed_limits(line: Column) -> Column:
    """Cheaply flag all objects that exceed the parser limits, with few false positives."""
    size = octet_length(line)
    size_without_openers = octet_length(replace(replace(line, lit("[")), lit("{")))
    # Marking surrogate code units can make a key up to five times as long.
    has_long_key = (size > _MAX_KEY_LENGTH) | (
        (size > _MAX_KEY_LENGTH // 5) & may_have_surrogate_escape(line)
    )
    has_long_number = line.rlike(rf"\d(?<!\d\d)\d{{{PARSER_LIMIT // 4}}}")
    is_oversized = (
        has_long_key
        | (size - size_without_openers > PARSER_LIMIT // 2)
        | has_long_number
    )
    return coalesce(
        (size > PARSER_LIMIT) & is_oversized & could_be_object(line), lit(False)
    )


def _truncate_scalar(text: str) -> str:
    if len(text) <= _MAX_NUMBER_LENGTH:
        return text
    return "9" * _MAX_NUMBER_LENGTH if text.lstrip("-").isdigit() else "0.5"


def truncate_json(line: str, exact_only: bool = False) -> dict[str, str] | None:
    """Map top-level keys to JSON text, emptying deep containers and replacing long numbers.

    Returns None unless the line is exactly one object with no duplicate keys at any level. With
    `exact_only`, members that would be modified or whose key is too long are omitted.
    """
    members, lossy_keys, expected = {}, set(), "{"
    # One entry per open container: the keys seen so far for an object, or None for an array.
    stack: list[set[str] | None] = []
    for token in _TOKEN_PATTERN.finditer(line.rstrip(" \t\r\n")):
        kind = token.lastgroup
        text = token[token.lastgroup]
        if (text if kind == "mark" else kind) not in expected.split():
            return None
        is_key = kind == "string" and "scalar" not in expected
        depth = len(stack)
        if is_key:
            key = json.loads(text)
            if key in stack[-1]:
                return None
            stack[-1].add(key)
            expected = ":"
            if depth == 1:
                member_key, members[key] = key, []
        elif text == "{":
            stack.append(set())
            expected = "string }"
        elif text == "[":
            stack.append(None)
            expected = "string scalar { [ ]"
        elif text in (",", ":"):
            expected = (
                "string"
                if text == "," and stack[-1] is not None
                else "string scalar { ["
            )
        else:
            if kind == "mark":
                stack.pop()
                depth -= 1
            expected = "" if not stack else ", ]" if stack[-1] is None else ", }"

        is_top_level_syntax = depth == 1 and (is_key or text in (",", ":"))
        if depth > _MAX_RETAINED_DEPTH:
            lossy_keys.add(member_key)
        elif depth and not is_top_level_syntax:
            members[member_key].append(
                _truncate_scalar(text) if kind == "scalar" else text
            )
            if (
                members[member_key][-1] != text
                or max(len(member_key), is_key * len(text)) > _MAX_KEY_LENGTH
            ):
                lossy_keys.add(member_key)
    output_keys = (key for key in members if not (exact_only and key in lossy_keys))
    return None if expected else {key: "".join(members[key]) for key in output_keys}


def truncate_json_column(line: Column, exact_only: bool = False) -> Column:
    """Apply `truncate_json` to each line, returning a map column. Null lines produce null."""
    map_type = pa.map_(pa.string(), pa.string())

    @arrow_udf("map<string, string>")
    def truncate_lines(lines: pa.Array) -> pa.Array:
        return pa.array(
            [text and truncate_json(text, exact_only) for text in lines.to_pylist()],
            map_type,
        )

    return truncate_lines(line)
