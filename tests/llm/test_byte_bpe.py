import os
import random

import pytest
import tiktoken
from pyspark.sql.functions import col
from tokenizers import pre_tokenizers

from ironquarry.llm import byte_bpe, corpus, queries
from tests.llm.support import sha256, stored
from tests.support import assert_same_rows, make_df, rows_of, collect_column


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(
        os.path.join(os.environ["TOKENIZER_DIR"], corpus.VOCABULARY_FILE)
    )


@pytest.fixture(scope="module")
def expected_ids(ranks):
    options = {
        "pat_str": byte_bpe.SPLIT_PATTERN,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("expected", **options).encode_ordinary


@pytest.fixture(scope="module")
def vocabulary(spark, ranks):
    return byte_bpe.ByteBPE(spark, ranks)


def test_round_trips_match_tiktoken(spark, any_corpus, expected_ids):
    texts = [
        (row["doc_id"], row["text"] or "") for row in stored("documents", any_corpus)
    ]
    expected = [
        {
            "doc_id": doc_id,
            "n_tokens": len(ids := expected_ids(text)),
            "ids_sha256": sha256(",".join(map(str, ids))),
            "decoded_sha256": sha256(text),
            "n_chars": len(text),
        }
        for doc_id, text in texts
    ]
    assert_same_rows(queries.token_round_trips(spark, any_corpus), expected)


def test_edge_case_texts_produce_exact_ids_offsets_and_pieces(
    spark, ranks, vocabulary, expected_ids
):
    fragments = [
        *"    \n\n\r\t\x1c\x85\xa0 　aàéß1'.\0語🙂́",
        "'s",
        "the",
        "<|endoftext|>",
    ]
    rng = random.Random(3)
    reference_tokenizer = byte_bpe.build_tokenizer(ranks)
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(5_000)
    ]
    texts += [
        "".join(rng.choices([*"語、。é²1_.(\t\u0301", "'s", "'", "ll"], k=60_000))
    ]
    encoded_df = byte_bpe.encode_documents(
        make_df(spark, zip(texts), "text string"), vocabulary
    )
    decoded_columns = {
        "decoded": vocabulary.decode("ids"),
        "pieces": vocabulary.decode_pieces("ids"),
    }
    for row in rows_of(encoded_df.withColumns(decoded_columns)):
        assert row["ids"] == expected_ids(row["text"])
        assert (
            list(zip(row["starts"], row["ends"]))
            == reference_tokenizer.encode(row["text"]).offsets
        )
        assert row["decoded"] == "".join(row["pieces"]) == row["text"]


def test_decoding_split_characters_and_unknown_ids(spark, ranks, vocabulary):
    emoji_ids = [ranks[bytes([byte])] for byte in "🙂".encode()]
    id_lists = [emoji_ids, emoji_ids[:2], [], None, [None], [-1], [10**6]]
    ids_df = make_df(spark, zip(id_lists), "ids array<int>")
    nulls = [None] * 4
    expected_bytes = ["🙂".encode(), b"\xf0\x9f", b"", *nulls]
    assert collect_column(ids_df, vocabulary.decode_bytes(col("ids"))) == expected_bytes
    assert collect_column(ids_df, vocabulary.decode("ids")) == ["🙂", "�", "", *nulls]
    expected_pieces = [["", "", "", "🙂"], ["", "�"], [], *nulls]
    assert collect_column(ids_df, vocabulary.decode_pieces("ids")) == expected_pieces


def test_byte_table_matches_byte_level_alphabet():
    assert sorted(byte_bpe.bytes_to_unicode()) == sorted(
        pre_tokenizers.ByteLevel.alphabet()
    )


def test_vocabulary_must_cover_every_byte():
    with pytest.raises(ValueError, match="every byte"):
        byte_bpe.build_tokenizer({b"a": 0})
