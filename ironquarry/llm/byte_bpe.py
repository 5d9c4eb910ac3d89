"""Byte-level BPE: encode text to token ids with character offsets, and decode it back.

The `tokenizers` library applies the merges. It operates on characters, so each of the 256 bytes is
mapped to a printable character, and decoding inverts that mapping. The vocabulary is supplied as
ranks, and the token ids match those that tiktoken produces for the same ranks.
"""

import base64
import codecs
import os
import re
import string
from collections.abc import Callable, Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from tokenizers import pre_tokenizers

from ironquarry.functions.batches import byte_lengths, split_by_bytes
from ironquarry.functions.text import WHITESPACE
from ironquarry.llm.rows import unique_column_name
from ironquarry.llm.texts import (
    from_bytes_and_offsets,
    sizes_to_offsets,
    to_bytes_and_offsets,
    map_texts,
)

# The GPT-2 pre-tokenization pattern. Merges apply only within each match.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Limits the size of the broadcast vocabulary. The largest in use have a quarter of this many ids.
MAX_IDS = 1_000_000

# Larger chunks contain more duplicate words, which only need to be encoded once.
_ENCODE_CHUNK_BYTES = 4 << 20

# Each `tokenizers` call uses over 100x the memory of its input.
_BYTES_PER_CALL = 16 << 10

# Chunks a very long word where punctuation follows a letter or digit, a SPLIT_PATTERN boundary.
_LONG_WORD_CHUNK_PATTERN = re.compile(
    rf"(?s).{{1000,}}?(?:[^\W_](?=[{re.escape(string.punctuation)}、。，])|\Z)"
)

_ENCODING_SCHEMA = "ids: array<int>, starts: array<int>, ends: array<int>"


def bytes_to_unicode() -> list[str]:
    """Map each byte to its Latin-1 character if visible, otherwise to one from U+0100 onward."""
    substitutes = map(chr, range(0x100, 0x200))
    return [
        c if c.isprintable() and c != " " else next(substitutes)
        for c in map(chr, range(0x100))
    ]


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a local rank file with one base64-encoded token and its rank per line."""
    with open(path, "rb") as lines:
        pairs = (line.split() for line in lines if line.strip())
        return {base64.b64decode(token): int(rank) for token, rank in pairs}


def _find_last_merge(token: bytes, ranks: Mapping[bytes, int]) -> list[bytes] | None:
    """Return the final pair that BPE merges into the token, or None if no merge produces it.

    Surrounding context cannot reorder the merges within a token, so this pair is unique.
    """
    pieces = [token[i : i + 1] for i in range(len(token))]
    while len(pieces) > 2:
        pairs = map(bytes.__add__, pieces, pieces[1:])
        candidates = [
            (ranks[pair], pos, pair) for pos, pair in enumerate(pairs) if pair in ranks
        ]
        if not candidates:
            return None
        _, pos, pair = min(candidates)
        pieces[pos : pos + 2] = [pair]
    return pieces if len(pieces) == 2 else None


def build_tokenizer(ranks: Mapping[bytes, int]) -> tokenizers.Tokenizer:
    """Build a tokenizer that uses the given ranks as token ids and has no special tokens."""
    if any(bytes([byte]) not in ranks for byte in range(0x100)):
        raise ValueError("a byte-level vocabulary needs a token for every byte")
    if max(ranks.values()) >= MAX_IDS:
        raise ValueError(f"a vocabulary may have at most {MAX_IDS:,} ids")
    byte_encoder = bytes_to_unicode()
    token_strings = {
        token: token.decode("latin-1").translate(byte_encoder) for token in ranks
    }
    merges = filter(
        None, (_find_last_merge(token, ranks) for token in sorted(ranks, key=ranks.get))
    )
    model = tokenizers.models.BPE(
        {token_strings[token]: rank for token, rank in ranks.items()},
        [(token_strings[left], token_strings[right]) for left, right in merges],
        cache_capacity=0,
        ignore_merges=True,
    )
    tokenizer = tokenizers.Tokenizer(model)
    regex_splitter = pre_tokenizers.Split(tokenizers.Regex(SPLIT_PATTERN), "isolated")
    byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence([regex_splitter, byte_level])
    return tokenizer


def _build_token_bytes_table(tokenizer: tokenizers.Tokenizer) -> pa.Array:
    byte_decoder = {
        ord(character): byte for byte, character in enumerate(bytes_to_unicode())
    }
    token_strings = map(
        tokenizer.id_to_token, range(max(tokenizer.get_vocab().values()) + 1)
    )
    tokens = [
        None if s is None else s.translate(byte_decoder).encode("latin-1")
        for s in token_strings
    ]
    return pa.array(tokens, pa.binary())


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the offsets of text boundaries and of each space or line feed that follows a word.

    No `SPLIT_PATTERN` match spans these offsets.
    """
    split_offsets = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
    preceding_bytes = np.zeros(len(split_offsets), np.uint32)
    follows_space = np.zeros(len(split_offsets), bool)
    whitespace_codes = [int.from_bytes(space.encode()) for space in WHITESPACE]
    for i in range(3):
        preceding_bytes |= (
            data.take(split_offsets - i - 1, mode="clip").astype(np.uint32) << 8 * i
        )
        follows_space |= np.isin(preceding_bytes, whitespace_codes)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[split_offsets[~follows_space]] = is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _split_long_words(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Add split offsets for text without spaces, such as Chinese or minified code."""
    split_offsets = []
    for i in np.flatnonzero(np.diff(offsets) > _BYTES_PER_CALL):
        chunks = _LONG_WORD_CHUNK_PATTERN.findall(
            data[offsets[i] : offsets[i + 1]].tobytes().decode()
        )
        split_offsets.append(
            offsets[i] + np.cumsum([len(chunk.encode()) for chunk in chunks])
        )
    return (
        np.unique(np.concatenate([offsets, *split_offsets]))
        if split_offsets
        else offsets
    )


def _encode_words(
    tokenizer: tokenizers.Tokenizer, words: pa.Array, token_sizes: np.ndarray
) -> pa.Array:
    # Default to single-threaded tokenization, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    encode = partial(
        tokenizer.encode_batch_fast, is_pretokenized=True, add_special_tokens=False
    )
    batches = split_by_bytes(words, byte_lengths(words), _BYTES_PER_CALL)
    encoded = (
        np.array(encode([batch.to_pylist()])[0].ids, np.int32) for batch in batches
    )
    ids = np.concatenate([np.empty(0, np.int32), *encoded])
    list_offsets = np.searchsorted(
        sizes_to_offsets(token_sizes[ids]), sizes_to_offsets(byte_lengths(words))
    )
    return pa.ListArray.from_arrays(list_offsets.astype(np.int32), ids)


def _character_offsets(
    text: np.ndarray, token_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    cumulative_chars = np.cumsum(text & 0xC0 != 0x80, dtype=np.int32)
    byte_ends = np.cumsum(token_sizes)
    return (
        cumulative_chars[byte_ends - token_sizes] - 1,
        cumulative_chars[byte_ends - 1],
    )


def _encode(tokenizer: Broadcast, tokens: Broadcast, texts: pa.Array) -> pa.Array:
    token_sizes = byte_lengths(tokens.value)
    data, text_offsets = to_bytes_and_offsets(texts)
    word_offsets = _split_long_words(data, _find_word_boundaries(data, text_offsets))
    words = from_bytes_and_offsets(data, word_offsets).dictionary_encode()
    ids_by_word = _encode_words(tokenizer.value, words.dictionary, token_sizes).take(
        words.indices
    )
    ids = ids_by_word.flatten().to_numpy()
    list_offsets = ids_by_word.offsets.to_numpy()[
        np.searchsorted(word_offsets, text_offsets)
    ]

    starts = np.empty_like(ids)
    ends = np.empty_like(ids)
    for text, span in zip(
        np.split(data, text_offsets[1:-1]), map(slice, list_offsets, list_offsets[1:])
    ):
        starts[span], ends[span] = _character_offsets(text, token_sizes[ids[span]])
    fields = [
        pa.ListArray.from_arrays(list_offsets, values) for values in (ids, starts, ends)
    ]
    return pa.StructArray.from_arrays(fields, ["ids", "starts", "ends"])


def _lookup_token_bytes(tokens: pa.Array, id_lists: pa.Array) -> pa.Array:
    ids = id_lists.flatten()
    valid_ids = pc.if_else(
        pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(tokens))), ids, None
    )
    list_offsets = sizes_to_offsets(
        pc.list_value_length(id_lists).fill_null(0).to_numpy()
    ).astype(np.int32)
    return pa.ListArray.from_arrays(
        list_offsets, tokens.take(valid_ids), mask=id_lists.is_null()
    )


def _tokens_to_bytes(token_lists: pa.Array) -> pa.Array:
    return pc.binary_join(token_lists, b"")


def _tokens_to_text(token_lists: pa.Array) -> pa.Array:
    joined = _tokens_to_bytes(token_lists).to_pylist()
    return pa.array(
        [None if b is None else b.decode(errors="replace") for b in joined], pa.utf8()
    )


def _tokens_to_pieces(token_lists: pa.Array) -> pa.Array:
    def decode_tokens(tokens: list[bytes | None] | None) -> list[str] | None:
        if tokens is None or None in tokens:
            return None
        decoder = codecs.getincrementaldecoder("utf-8")("replace")
        return [
            decoder.decode(token, n == len(tokens))
            for n, token in enumerate(tokens, start=1)
        ]

    return pa.array(
        [decode_tokens(tokens.as_py()) for tokens in token_lists], pa.list_(pa.utf8())
    )


def _round_trip(tokenizer: Broadcast, tokens: Broadcast, texts: pa.Array) -> pa.Array:
    encoded = _encode(tokenizer, tokens, texts)
    decoded = _tokens_to_bytes(_lookup_token_bytes(tokens.value, encoded.field("ids")))
    fields = [*encoded.flatten(), decoded]
    return pa.StructArray.from_arrays(fields, [*encoded.type.names, "decoded"])


class ByteBPE:
    """Column functions that encode and decode with one vocabulary, loaded once per worker.

    Null and empty texts encode to no tokens. Texts are never truncated, and special token strings
    are treated as ordinary text. Decoding returns null if the array is null or contains a null or
    out-of-vocabulary id.
    """

    def __init__(self, spark: SparkSession, ranks: Mapping[bytes, int]):
        tokenizer = build_tokenizer(ranks)
        self._tokenizer = spark.sparkContext.broadcast(tokenizer)
        self._tokens = spark.sparkContext.broadcast(_build_token_bytes_table(tokenizer))

    def encode(self, text: Column | str) -> Column:
        """Encode text to a struct of `ids` and code point offsets (`starts`, exclusive `ends`).

        If a character's bytes are split across tokens, each of them spans the whole character.
        """
        encode = partial(_encode, self._tokenizer, self._tokens)
        return map_texts(
            text, encode, f"struct<{_ENCODING_SCHEMA}>", _ENCODE_CHUNK_BYTES
        )

    def round_trip(self, text: Column | str) -> Column:
        """Return the `encode` fields plus the `decoded` bytes, using one worker instead of two."""
        encode_decode = partial(_round_trip, self._tokenizer, self._tokens)
        return map_texts(
            text,
            encode_decode,
            f"struct<{_ENCODING_SCHEMA}, decoded: binary>",
            _ENCODE_CHUNK_BYTES,
        )

    def decode_bytes(self, ids: Column | str) -> Column:
        """Decode token ids to their exact bytes, even if they start or end mid-character."""
        return self._decode(ids, _tokens_to_bytes, "binary")

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text, replacing incomplete UTF-8 sequences with U+FFFD."""
        return self._decode(ids, _tokens_to_text, "string")

    def decode_pieces(self, ids: Column | str) -> Column:
        """Decode each token to a string. A split character goes to the token that completes it."""
        return self._decode(ids, _tokens_to_pieces, "array<string>")

    def _decode(
        self,
        ids: Column | str,
        convert_tokens: Callable[[pa.Array], pa.Array],
        result_type: str,
    ) -> Column:
        tokens = self._tokens

        def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for id_lists in batches:
                counts = pc.list_value_length(id_lists).fill_null(0).to_numpy()
                for chunk in split_by_bytes(id_lists, counts):
                    yield convert_tokens(_lookup_token_bytes(tokens.value, chunk))

        return arrow_udf(decode_ids, result_type)(ids)


def encode_documents(
    docs: DataFrame, vocabulary: ByteBPE, decode: bool = False
) -> DataFrame:
    """Tokenize `text`, adding `ids`, `starts` and `ends`, plus `decoded` if `decode` is set.

    See `ByteBPE.encode`. Existing columns with these names are overwritten. Duplicate rows are each
    encoded, and empty input produces empty output. No shuffle is required.
    """
    encoding_col = unique_column_name(docs, "encoding")
    encode = vocabulary.round_trip if decode else vocabulary.encode
    encoded = docs.withColumn(encoding_col, encode("text"))
    fields = {
        name: col(encoding_col)[name]
        for name in encoded.schema[encoding_col].dataType.names
    }
    return encoded.withColumns(fields).drop(encoding_col)
