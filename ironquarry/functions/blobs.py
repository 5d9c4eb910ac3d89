"""Decompression and decoding of archive blobs.

Spark cannot gunzip a column or decode it with a per-row charset, so this runs in Arrow UDFs. Text
metrics are computed in the Python worker, and the text is returned to the JVM only if the caller
requests it and it is within the limits.

Large blobs are validated, hashed and counted in chunks, including subword token counts. The full
text is materialized only if it is within the limits and requested in the output.
"""

import hashlib
import math
import zlib
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from typing import Literal, NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from ironquarry.functions.batches import CHUNK_BYTES, byte_lengths, split_by_bytes
from ironquarry.functions.charsets import decode_chunks, find_codec
from ironquarry.functions.tokens import WORDS, ModelTokenizer, PieceCounter, Tokenizer

OK = "ok"
MISSING = "missing"
DAMAGED = "damaged"
UNKNOWN_CHARSET = "unknown_charset"
MALFORMED = "malformed"

_PACKED_BYTES_AT_ONCE = 64 << 10

# Output format for decoded text: the full content, the SHA-256 of its UTF-8 bytes, or nothing.
TextForm = Literal["content", "sha256"] | None


class _DecodedBlob(NamedTuple):
    status: str
    valid_utf8: bool | None = None
    lines: int | None = None
    tokens: int | None = None
    sha256: str | None = None
    text: str | None = None


def decompress_gzip(data: bytes) -> Iterator[bytes]:
    """Yield decompressed chunks from all gzip members.

    Raises `zlib.error` if the data is corrupt, truncated or followed by non-gzip bytes.
    """
    decompressor = zlib.decompressobj(wbits=31)
    for offset in range(0, len(data), _PACKED_BYTES_AT_ONCE):
        remaining = data[offset : offset + _PACKED_BYTES_AT_ONCE]
        while remaining:
            if decompressor.eof:
                decompressor = zlib.decompressobj(wbits=31)
            yield decompressor.decompress(remaining, CHUNK_BYTES)
            remaining = (
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
    if not decompressor.eof:
        raise zlib.error("the data is cut short")


def summarize_blob(data: bytes | None) -> tuple[str, int | None, str | None]:
    """Return a blob's status and the size and SHA-256 of its decompressed bytes."""
    if data is None:
        return MISSING, None, None
    num_bytes, digest = 0, hashlib.sha256()
    try:
        for chunk in decompress_gzip(data):
            num_bytes += len(chunk)
            digest.update(chunk)
    except zlib.error:
        return DAMAGED, None, None
    return OK, num_bytes, digest.hexdigest()


def _measure_text(
    pieces: Iterable[str], with_words: bool, with_sha256: bool
) -> _DecodedBlob:
    """Compute text metrics incrementally, retaining the text only if it is a single chunk."""
    num_lines = 0
    num_words = 0
    digest = hashlib.sha256()
    last_char = ""
    full_text = ""
    for chunk in filter(None, pieces):
        # Prepend the previous character so a line, word or CRLF spanning chunks is counted once.
        overlapped = last_char + chunk
        num_lines += len(overlapped.splitlines()) - len(last_char)
        if with_words:
            num_words += len(overlapped.split()) - len(last_char.split())
        if with_sha256:
            digest.update(chunk.encode())
        last_char, full_text = chunk[-1], None if last_char else chunk
    return _DecodedBlob(
        OK,
        None,
        num_lines,
        num_words if with_words else None,
        digest.hexdigest(),
        full_text,
    )


def _is_utf8(data: bytes) -> bool:
    try:
        deque(decode_chunks(decompress_gzip(data), "utf-8"), maxlen=0)
    except UnicodeError:
        return False
    return True


def decode_blob(
    data: bytes | None,
    charset: str | None,
    needs_text: Callable[[_DecodedBlob], bool],
    with_words: bool = False,
    with_sha256: bool = False,
    count_pieces: PieceCounter | None = None,
) -> _DecodedBlob:
    """Return a blob's status and metrics, plus its text if they satisfy `needs_text`.

    With `count_pieces`, tokens in multi-chunk text are counted before the text is materialized.
    """
    codec = find_codec(charset)
    if data is not None and codec:
        try:
            decoded = _measure_text(
                decode_chunks(decompress_gzip(data), codec), with_words, with_sha256
            )
        except (zlib.error, UnicodeError):
            pass
        else:
            if count_pieces and decoded.text is None and needs_text(decoded):
                decoded = decoded._replace(
                    tokens=count_pieces(decode_chunks(decompress_gzip(data), codec))
                )
            if not needs_text(decoded):
                return decoded._replace(text=None)
            return decoded._replace(
                text=decoded.text
                or "".join(decode_chunks(decompress_gzip(data), codec))
            )
    # Corruption anywhere in the blob takes precedence over a charset error.
    status, _, _ = summarize_blob(data)
    if status != OK:
        return _DecodedBlob(status)
    return _DecodedBlob(MALFORMED if codec else UNKNOWN_CHARSET, _is_utf8(data))


def _decode_distinct(
    decode: Callable[..., _DecodedBlob],
    blob_ids: pa.Array,
    blobs: pa.Array,
    charsets: pa.Array,
) -> Iterator[tuple[list[_DecodedBlob], list[int]]]:
    """For each chunk of rows, yield its distinct decoded blobs and each row's index into them."""
    index_by_key = {}
    decoded_blobs = []
    blob_indices = []
    chunk_size = 0
    for row_index, key in enumerate(zip(blob_ids.to_pylist(), charsets.to_pylist())):
        if key not in index_by_key:
            if chunk_size > CHUNK_BYTES:
                yield decoded_blobs, blob_indices
                index_by_key = {}
                decoded_blobs = []
                blob_indices = []
                chunk_size = 0
            index_by_key[key] = len(decoded_blobs)
            decoded_blobs.append(decode(blobs[row_index].as_py(), key[1]))
            chunk_size += len(decoded_blobs[-1].text or "")
        blob_indices.append(index_by_key[key])
    if blob_indices:
        yield decoded_blobs, blob_indices


def describe_blob(data: Column) -> Column:
    """Return a struct of a gzip blob's status and its decompressed num_bytes and sha256."""
    result_type = pa.struct(
        {"status": pa.string(), "num_bytes": pa.int64(), "sha256": pa.string()}
    )

    @arrow_udf("status string, num_bytes long, sha256 string")
    def unpack_blobs(blobs: pa.Array) -> pa.Array:
        return pa.array([summarize_blob(blob.as_py()) for blob in blobs], result_type)

    return unpack_blobs(data)


def read_blob_text(
    blob_id: Column,
    data: Column,
    charset: Column,
    form: TextForm = "content",
    tokenizer: Tokenizer | None = None,
    min_lines: int = 0,
    max_lines: float = math.inf,
    max_tokens: float = math.inf,
) -> Column:
    """Strictly decode a gzip blob using its declared charset and compute text metrics.

    Returns a struct with these fields:

    - status: the first applicable of missing, damaged, unknown_charset, malformed or ok;
    - valid_utf8: whether the bytes are valid UTF-8, set only on a charset error;
    - num_lines: the line count;
    - num_tokens: set if a tokenizer is given and the text is within the line limits;
    - text: in the requested form, if it is within all limits.

    Rows in a batch with the same blob ID and charset reuse the decoded result.
    """
    count_words = tokenizer == WORDS
    count_batch = tokenizer.batch_counter() if tokenizer and not count_words else None
    count_pieces = (
        tokenizer.piece_counter() if isinstance(tokenizer, ModelTokenizer) else None
    )

    def is_within_line_limits(decoded: _DecodedBlob) -> bool:
        return decoded.status == OK and min_lines <= decoded.lines <= max_lines

    def needs_text(decoded: _DecodedBlob) -> bool:
        returns_content = form == "content" and (decoded.tokens or 0) <= max_tokens
        needs_token_count = count_batch is not None and decoded.tokens is None
        return is_within_line_limits(decoded) and (returns_content or needs_token_count)

    def decode(data: bytes | None, charset: str | None) -> _DecodedBlob:
        return decode_blob(
            data, charset, needs_text, count_words, form == "sha256", count_pieces
        )

    def build_result_array(decoded_blobs: list[_DecodedBlob]) -> pa.StructArray:
        statuses, valid_utf8, line_counts, token_counts, digests, contents = zip(
            *decoded_blobs
        )
        line_limit_mask = pa.array(map(is_within_line_limits, decoded_blobs))
        texts = pa.array(contents, pa.string())
        num_tokens = pc.if_else(
            line_limit_mask, pa.array(token_counts, pa.int64()), None
        )
        if count_batch:
            num_tokens = pc.coalesce(
                num_tokens, count_batch(pc.if_else(num_tokens.is_null(), texts, None))
            )
        if form is None:
            texts = pa.nulls(len(texts), pa.string())
        elif form == "sha256":
            texts = pc.if_else(line_limit_mask, pa.array(digests, pa.string()), None)
        fields = {
            "status": pa.array(statuses, pa.string()),
            "valid_utf8": pa.array(valid_utf8, pa.bool_()),
            "num_lines": pa.array(line_counts, pa.int64()),
            "num_tokens": num_tokens,
            "text": pc.if_else(
                pc.greater(num_tokens.fill_null(0), max_tokens), None, texts
            ),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    @arrow_udf(
        "status string, valid_utf8 boolean, num_lines long, num_tokens long, text string"
    )
    def decode_blobs(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for batch in batches:
            for decoded_blobs, blob_indices in _decode_distinct(decode, *batch):
                results = build_result_array(decoded_blobs)
                sizes = byte_lengths(results.field("text"))[blob_indices]
                for indices in split_by_bytes(pa.array(blob_indices), sizes):
                    yield results.take(indices)

    # Mark the UDF nondeterministic so filtering on its result does not make Spark evaluate it twice.
    return decode_blobs.asNondeterministic()(blob_id, data, charset)
