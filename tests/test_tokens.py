import gzip
import os
import random
import tracemalloc

import pyarrow as pa
import pytest
import tokenizers
from pyspark.sql.functions import col
from tokenizers import models, normalizers, pre_tokenizers

from ironquarry.functions import batches, blobs, long_texts
from ironquarry.functions.tokens import (
    MergeTokenizer,
    ModelTokenizer,
    tokenizer_definition,
)
from ironquarry.operators.archive import read_texts_with_counts
from ironquarry.operators.gate import Gate, apply_quality_gate
from ironquarry.sources.blob_store import BlobTable
from ironquarry.sources.tables import Archive, read_tokenizer
from tests.brute_force import make_bpe_token_counter
from tests.support import (
    make_df,
    listing,
    get_executed_plan,
    make_source_file,
    rows_of,
    collect_column,
)


def random_merges(rng):
    """Generate randomly ranked BPE merges, so a token may rank before its constituent tokens."""
    vocab, pairs = list("ab1 ;\n"), []
    for _ in range(300):
        pairs.append((rng.choice(vocab), rng.choice(vocab)))
        if len(merged := "".join(pairs[-1])) < 4:
            vocab.append(merged)
    return [
        (rank, *pair) for rank, pair in zip(rng.sample(range(1000), len(pairs)), pairs)
    ]


@pytest.mark.parametrize("seed", range(4))
def test_bpe_token_counts_match_brute_force(spark, seed):
    rng = random.Random(seed)
    merges = random_merges(rng)
    alphabets = ["ab", "a", " ", ";\n\xe9", "ab1 ;\n\x00\U0001f600"]
    texts = [
        "".join(rng.choices(rng.choice(alphabets), k=rng.randrange(40)))
        for _ in range(400)
    ]
    files_df = make_df(spark, [(text,) for text in [None, *texts]], "content string")
    merges_df = make_df(spark, merges, "tokenizer_merges")

    expected = [None, *map(make_bpe_token_counter(merges), texts)]
    for tokenizer in (
        MergeTokenizer(merges_df),
        ModelTokenizer(spark, tokenizer_definition(merges_df)),
    ):
        assert collect_column(files_df, tokenizer.count(col("content"))) == expected


def test_chunking_preserves_token_counts(spark, monkeypatch):
    count_tokens = MergeTokenizer(
        make_df(spark, [(0, "a", "a")], "tokenizer_merges")
    ).batch_counter()
    monkeypatch.setattr(batches, "CHUNK_BYTES", 4)
    texts = pa.array(["skipped", "aaa", "", None, "a" * 21, "a", "a"])[1:]
    assert count_tokens(texts).to_pylist() == [2, 0, None, 11, 1, 1]
    assert count_tokens(pa.array([None, ""], pa.string())).to_pylist() == [None, 0]
    assert count_tokens(pa.array([], pa.string())).to_pylist() == []


def test_oversized_merge_table_is_rejected(spark):
    merges_df = make_df(
        spark, [(rank, "a", "b") for rank in range(4)], "tokenizer_merges"
    )
    with pytest.raises(ValueError, match="at most 3 merges"):
        tokenizer_definition(merges_df, max_merges=3)


def test_tokenizer_file_counts_untruncated_texts_without_special_tokens(
    spark, tmp_path
):
    model = tokenizers.Tokenizer(tokenizers.models.BPE())
    model.pre_tokenizer = tokenizers.pre_tokenizers.ByteLevel(add_prefix_space=False)
    trainer = tokenizers.trainers.BpeTrainer(
        special_tokens=["<s>"], show_progress=False
    )
    model.train_from_iterator([make_source_file(30)], trainer)
    texts = [make_source_file(10), make_source_file(200), ""]
    expected = [len(model.encode(text)) for text in texts]

    model.post_processor = tokenizers.processors.TemplateProcessing(
        "<s> $A", None, [("<s>", 0)]
    )
    model.enable_truncation(64)
    model.enable_padding(length=64)
    model.save(str(tmp_path / "tokenizer.json"))

    tokenizer = read_tokenizer(spark, str(tmp_path / "tokenizer.json"))
    files_df = make_df(spark, [(text,) for text in texts], "content string")
    assert collect_column(files_df, tokenizer.count(col("content"))) == expected


def test_quality_gate_limits_model_tokens_and_tokenizes_once(spark):
    tokenizer = MergeTokenizer(make_df(spark, [], "tokenizer_merges"))
    files_df = make_df(spark, [("ab\n" * 10,), ("ab\n" * 10 + "c",)], "content string")
    accepted_df = apply_quality_gate(files_df, Gate(max_tokens=30, tokenizer=tokenizer))
    assert get_executed_plan(accepted_df).count("ArrowEvalPython") == 1
    assert collect_column(accepted_df, "num_tokens") == [30]


def load_pretrained_tokenizer(name):
    return tokenizers.Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{name}.json")


def make_tokenizer(kind):
    """Return a pretrained tokenizer or a small custom model with different splitting rules."""
    if kind == "digits in threes, blank in front":
        model = load_pretrained_tokenizer("byte_bpe_50k")
        pattern = tokenizers.Regex(r"\p{N}{1,3}| ?\p{L}+|\s*[\r\n]+|\s+(?!\S)|\s+")
        byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        model.normalizer = normalizers.Sequence(
            [normalizers.NFKC(), normalizers.Prepend(" ")]
        )
        model.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.Split(pattern, "isolated"), byte_level]
        )
    elif kind == "one endless word":
        model = load_pretrained_tokenizer("byte_bpe_50k")
        model.pre_tokenizer = pre_tokenizers.ByteLevel(use_regex=False)
    elif kind == "word pieces":
        vocab = ["?", "a", "##a", "##aa", "MOVE", "1", "##1"]
        model = tokenizers.Tokenizer(
            models.WordPiece(dict(zip(vocab, range(9))), unk_token="?")
        )
        model.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    elif kind == "unigram":
        scores = [
            ("?", -9.0),
            ("▁", -2.0),
            ("a", -3.0),
            ("aaa", -3.1),
            ("▁a", -1.0),
            ("11", -2.0),
        ]
        model = tokenizers.Tokenizer(models.Unigram(scores, 0))
        model.pre_tokenizer = pre_tokenizers.Metaspace()
    else:
        model = load_pretrained_tokenizer(kind)
    return model


@pytest.mark.parametrize(
    "kind",
    [
        "byte_bpe_50k",
        "word_bpe_49k",
        "digits in threes, blank in front",
        "one endless word",
        "word pieces",
        "unigram",
    ],
)
def test_windowed_token_count_matches_full_text_encoding(kind, monkeypatch):
    monkeypatch.setattr(long_texts, "WINDOW", 700)
    monkeypatch.setattr(long_texts, "OVERLAP", 150)
    model = make_tokenizer(kind)
    rng = random.Random(kind)
    fragments = [
        *"a1 \n=é語🙂",
        "e\u0301",
        "ﬁ",
        "\r\n",
        "'s",
        "12",
        "<|endoftext|>",
        make_source_file(2),
    ]
    for _ in range(25):
        runs = (
            rng.choice(fragments) * rng.choice([1] * 20 + [3, 40, 900])
            for _ in range(60)
        )
        text = "".join(runs)[: rng.choice([0, 700, 701, 20_000, 20_000, 20_000])]
        chunks = (text[offset : offset + 333] for offset in range(0, len(text), 333))
        expected = len(model.encode(text, add_special_tokens=False))
        assert long_texts.count_long_text_tokens(model, chunks) == expected


@pytest.mark.parametrize(
    "unit", [make_source_file(7), "a", "ab", " ", "7", "語", "QUJD+/"]
)
def test_window_size_is_bounded_for_long_repetitive_text(unit, monkeypatch):
    model = load_pretrained_tokenizer("byte_bpe_50k")
    text = unit * (400_000 // len(unit))
    window_sizes = []
    window_cls = long_texts._Window
    monkeypatch.setattr(
        long_texts,
        "_Window",
        lambda m, t: window_sizes.append(len(t)) or window_cls(m, t),
    )
    assert long_texts.count_long_text_tokens(model, [text]) == len(model.encode(text))
    assert max(window_sizes) == long_texts.WINDOW


def test_token_counts_are_exact_for_long_texts_and_blobs(spark):
    model = load_pretrained_tokenizer("byte_bpe_50k")
    over_limit_text = make_source_file(2_000, "é語" + "MOVE " * 250)
    within_limit_text = "-" * 300_000 + make_source_file()
    texts = [
        make_source_file(),
        over_limit_text,
        make_source_file(20),
        within_limit_text,
    ]
    expected = [len(model.encode(text)) for text in texts]
    tokenizer = ModelTokenizer(spark, model.to_str())
    files_df = make_df(spark, [(text,) for text in texts], "content string").coalesce(1)
    assert collect_column(files_df, tokenizer.count(col("content"))) == expected

    compressed_blobs = [
        gzip.compress(text[:9].encode()) + gzip.compress(text[9:].encode())
        for text in texts
    ]
    blob_store = BlobTable(
        make_df(spark, list(zip("0123", compressed_blobs)), "archive_blobs")
    )
    archive = Archive(listing(spark, *"0123"), blob_store)
    quality_gate = Gate(tokenizer=tokenizer)
    rows = rows_of(
        read_texts_with_counts(archive, [], quality_gate, "content").orderBy("blob_id")
    )
    assert [row["num_tokens"] for row in rows] == expected
    assert [row["content"] for row in rows] == [texts[0], None, *texts[2:]]


def test_blob_over_token_limit_is_never_fully_materialized():
    compressed_blob = gzip.compress(make_source_file(10, "A" * 2**20).encode()) * 10

    def is_within_limit(decoded):
        return (decoded.tokens or 0) <= 128_000

    def count_characters(chunks):
        return sum(map(len, chunks))

    tracemalloc.start()
    decoded = blobs.decode_blob(
        compressed_blob, "UTF-8", is_within_limit, count_pieces=count_characters
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (decoded.tokens, decoded.text) == (
        100 * (2**20 + 9),
        None,
    ) and peak_bytes < 20 << 20
