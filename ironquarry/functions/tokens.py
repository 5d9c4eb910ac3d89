"""Count tokens by splitting on whitespace or with a supplied subword tokenizer."""

import codecs
import hashlib
import os
import string
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
import tokenizers
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from tokenizers import pre_tokenizers

from ironquarry.functions.batches import CHUNK_BYTES, byte_lengths, split_by_bytes
from ironquarry.functions.long_texts import count_long_text_tokens
from ironquarry.functions.text import count_words

# Limits the size of the broadcast tokenizer. The largest vocabularies in use are a quarter of this.
MAX_MERGES = 1_000_000

# Merges apply within a run of one character class. All other characters form an additional class.
_RUN_KINDS = (string.ascii_letters, string.digits, " ")

_BYTES_PER_CALL = 128 << 10

# Splitting into runs uses about 30 bytes of memory per byte of text.
_MAX_BYTES_FOR_RUNS = 8 << 20

BatchCounter = Callable[[pa.Array], pa.Array]
PieceCounter = Callable[[Iterable[str]], int]


class Tokenizer(Protocol):
    """Token counter for Spark columns and Arrow batches. Null texts have null counts."""

    name: str

    def count(self, text: Column) -> Column:
        """Count the tokens of each text in a column."""

    def batch_counter(self) -> BatchCounter:
        """Return an equivalent counter for Arrow batches already in a Python worker."""


@dataclass(frozen=True)
class WordTokenizer:
    """Tokenizer that treats each whitespace-delimited word as one token."""

    name: str = "words"

    def count(self, text: Column) -> Column:
        return count_words(text)

    def batch_counter(self) -> BatchCounter:
        def count_batch(texts: pa.Array) -> pa.Array:
            counts = [
                None if text is None else len(text.split())
                for text in texts.to_pylist()
            ]
            return pa.array(counts, pa.int64())

        return count_batch


WORDS = WordTokenizer()


def _count_in_windows(model: tokenizers.Tokenizer, text: pa.Scalar) -> int:
    data = text.as_buffer()
    chunks = (
        data[i : i + CHUNK_BYTES].to_pybytes() for i in range(0, len(data), CHUNK_BYTES)
    )
    return count_long_text_tokens(model, codecs.iterdecode(chunks, "utf-8"))


def _count_whole_texts(model: tokenizers.Tokenizer, texts: pa.Array) -> np.ndarray:
    # Encode in small batches, since an encoding uses far more memory than its input text.
    counts = []
    for batch in split_by_bytes(texts, byte_lengths(texts) + 16, _BYTES_PER_CALL):
        # Only the first text in a batch can exceed the target batch size.
        if len(batch[0].as_buffer()) > 2 * _BYTES_PER_CALL:
            counts.append(_count_in_windows(model, batch[0]))
            batch = batch[1:]
        counts += map(
            len, model.encode_batch_fast(batch.to_pylist(), add_special_tokens=False)
        )
    return np.array(counts, np.int64)


def _count_distinct_runs(model: tokenizers.Tokenizer, texts: pa.Array) -> np.ndarray:
    """Count tokens per text, encoding each distinct run once since source code is repetitive."""
    if byte_lengths(texts).sum() > _MAX_BYTES_FOR_RUNS:
        return _count_whole_texts(model, texts)
    byte_to_class = np.zeros(256, np.uint8)
    for class_id, characters in enumerate(_RUN_KINDS, start=1):
        byte_to_class[list(characters.encode())] = class_id

    data = b"".join(texts.cast(pa.large_binary()).to_pylist())
    text_offsets = np.concatenate([[0], np.cumsum(byte_lengths(texts), dtype=np.int64)])
    class_ids = byte_to_class[np.frombuffer(data, np.uint8)]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = class_ids[1:] != class_ids[:-1]
    is_boundary[text_offsets] = True
    run_offsets = np.flatnonzero(is_boundary)

    runs = pa.LargeStringArray.from_buffers(
        len(run_offsets) - 1, pa.py_buffer(run_offsets), pa.py_buffer(data)
    ).dictionary_encode()
    tokens_per_run = _count_whole_texts(model, runs.dictionary)[runs.indices.to_numpy()]
    token_offsets = np.concatenate([[0], np.cumsum(tokens_per_run)])
    return np.diff(token_offsets[np.searchsorted(run_offsets, text_offsets)])


class ModelTokenizer:
    """Counts the pieces of a tokenizer given as the text of its `tokenizer.json`.

    Whole texts are counted: truncation and padding are off and no start or end token is added.
    A long one is encoded in windows, to the same count. The model is broadcast, so a worker loads
    it once for all its tasks.
    """

    _count_texts = staticmethod(_count_whole_texts)

    def __init__(self, spark: SparkSession, definition: str):
        try:
            model = tokenizers.Tokenizer.from_str(definition)
        except Exception as error:
            raise ValueError(f"not a tokenizer definition: {error}") from error
        model.no_truncation()
        model.no_padding()
        self.name = "model-" + hashlib.sha256(definition.encode()).hexdigest()[:16]
        self._model = spark.sparkContext.broadcast(model)

    def count(self, text: Column) -> Column:
        return arrow_udf(self.batch_counter(), "long")(text)

    def batch_counter(self) -> BatchCounter:
        model = self._model
        count_texts = self._count_texts

        def count_model_tokens(texts: pa.Array) -> pa.Array:
            # Default to single-threaded tokenization, since Spark already runs one task per core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            chunks = split_by_bytes(texts.fill_null(""), byte_lengths(texts))
            counts = [count_texts(model.value, chunk) for chunk in chunks]
            null_mask = texts.is_null().to_numpy(zero_copy_only=False)
            return pa.array(
                np.concatenate([np.empty(0, np.int64), *counts]), mask=null_mask
            )

        return count_model_tokens

    def piece_counter(self) -> PieceCounter:
        """Return an equivalent counter that streams one text in chunks without loading it all."""
        model = self._model
        return lambda chunks: count_long_text_tokens(model.value, chunks)


class MergeTokenizer(ModelTokenizer):
    """BPE tokenizer built from a merge table of (merge_rank, left_piece, right_piece).

    Text is pre-tokenized into runs of ASCII letters, digits, spaces or other characters. Each run
    starts as UTF-8 bytes, and the adjacent pair with the lowest rank is merged first.
    """

    _count_texts = staticmethod(_count_distinct_runs)

    def __init__(self, merges: DataFrame):
        super().__init__(merges.sparkSession, tokenizer_definition(merges))


def tokenizer_definition(merges: DataFrame, max_merges: int = MAX_MERGES) -> str:
    """A merge table as the text of a `tokenizer.json`."""
    rows = merges.select("merge_rank", "left_piece", "right_piece").take(max_merges + 1)
    if len(rows) > max_merges:
        raise ValueError(f"a tokenizer may have at most {max_merges:,} merges")

    byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    ranked_pairs = (
        tuple(byte_level.pre_tokenize_str(token)[0][0] for token in tokens)
        for _, *tokens in sorted(rows)
        if all(tokens)
    )
    pairs = list(dict.fromkeys(ranked_pairs))
    tokens = set(byte_level.alphabet()).union(*pairs, map("".join, pairs))
    vocabulary = {token: token_id for token_id, token in enumerate(sorted(tokens))}

    model = tokenizers.Tokenizer(tokenizers.models.BPE(vocabulary, pairs))
    run_pattern = tokenizers.Regex(
        "|".join(f"[{characters}]+" for characters in _RUN_KINDS)
    )
    run_splitter = pre_tokenizers.Split(run_pattern, "isolated")
    model.pre_tokenizer = pre_tokenizers.Sequence([run_splitter, byte_level])
    return model.to_str()


def count_tokens(text: Column, tokenizer: Tokenizer = WORDS) -> Column:
    """Count the tokens in the full text. Returns 0 for '' and null for null."""
    return tokenizer.count(text)
