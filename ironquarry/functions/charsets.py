"""Strict charset decoding: invalid or unmapped bytes fail to decode and are never replaced."""

import codecs
import re
from collections.abc import Iterable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, decode, try_validate_utf8

# Python's codec lookup ignores surrounding punctuation and resolves codecs that are not charsets.
_CHARSET_NAME_PATTERN = re.compile(r"[A-Za-z0-9]+([-_.:][A-Za-z0-9]+)*")
_NON_CHARSET_CODECS = {
    "charmap",
    "idna",
    "punycode",
    "raw-unicode-escape",
    "undefined",
    "unicode-escape",
}

_BYTE_ORDER_MARKS = {
    "utf-16": (codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE),
    "utf-32": (codecs.BOM_UTF32_LE, codecs.BOM_UTF32_BE),
}


def find_codec(charset: str | None) -> str | None:
    """Return the Python codec name for a charset (case-insensitive), or None if unsupported."""
    if not _CHARSET_NAME_PATTERN.fullmatch(charset or ""):
        return None
    try:
        codec = codecs.lookup(charset).name
        "".encode(codec)  # Raises for non-text codecs such as hex.
    except (LookupError, ValueError):
        return None
    return None if codec in _NON_CHARSET_CODECS else codec


def decode_chunks(chunks: Iterable[bytes], codec: str) -> Iterator[str]:
    """Incrementally decode chunks split at any byte. Raises `UnicodeError` on invalid input."""
    chunks, prefix = iter(chunks), b""
    for chunk in chunks:
        prefix += chunk
        if len(prefix) >= len(codecs.BOM_UTF32):
            break
    if codec in _BYTE_ORDER_MARKS and not prefix.startswith(_BYTE_ORDER_MARKS[codec]):
        codec += "-le"
    for text in codecs.iterdecode(chain([prefix], chunks), codec):
        if codec == "utf-7":
            text.encode()  # Raises on lone surrogates, which only the UTF-7 decoder accepts.
        yield text


def decode_column(data: Column, charset: str) -> Column:
    """Decode a binary column using a known charset, returning null for invalid values.

    Latin-1 and UTF-8 are decoded in the JVM without a UDF.
    """
    codec = find_codec(charset)
    if codec == "iso8859-1":
        return decode(data, "ISO-8859-1")
    if codec == "utf-8":
        return try_validate_utf8(data.cast("string"))

    def try_decode(raw: bytes | None) -> str | None:
        try:
            return None if raw is None else "".join(decode_chunks([raw], codec))
        except UnicodeError:
            return None

    @arrow_udf("string")
    def decode_values(values: pa.Array) -> pa.Array:
        return pa.array([try_decode(value.as_py()) for value in values], pa.string())

    return decode_values(data)
