"""Tests that BPE encoding matches tiktoken's token IDs and that decoding restores the original text."""

from __future__ import annotations

import hashlib

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from poolscope.llm.bpe import Vocabulary, with_decoded_bytes, with_token_ids
from poolscope.llm.queries import token_round_trip
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_docs_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df

BYTE_VOCABULARY = {bytes([byte]): byte for byte in range(256)}


def build_reference_encoder(vocabulary: Vocabulary):
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens.to_pylist())}
    encoding = tiktoken.Encoding(
        "test", pat_str=vocabulary.pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@pytest.fixture(scope="module")
def encode(vocabulary):
    return build_reference_encoder(vocabulary)


@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=20),
    st.lists(st.text("ab ", max_size=30), min_size=1, max_size=10),
)
@settings(deadline=None)
def test_merges_lowest_rank_leftmost_pair_first(tokens, texts):
    small_vocab = Vocabulary(
        BYTE_VOCABULARY
        | {token.encode(): 256 + rank for rank, token in enumerate(tokens)}
    )
    texts = [
        *texts,
        " ".join(
            f"{number:09b}".translate(str.maketrans("01", "ab"))
            for number in range(0, 512, 13)
        ),
    ]
    assert small_vocab.encode(
        pa.array(texts), small_vocab.merge_table()
    ).to_pylist() == list(map(build_reference_encoder(small_vocab), texts))


def test_encoding_matches_tiktoken_for_all_assigned_characters(vocabulary, encode):
    characters = regex.findall(
        r"[^\p{Cn}\p{Cs}\p{Co}]", "".join(map(chr, range(0x110000)))
    )
    texts = [f"a{character}1 {character}'s  {character}" for character in characters]
    assert vocabulary.encode(
        pa.array(texts), vocabulary.merge_table()
    ).to_pylist() == list(map(encode, texts))


def test_edge_case_texts_round_trip(spark, vocabulary, encode):
    long_pieces = " " * 5000, generate_text(1, 3000).replace(" ", ""), "日本語" * 999
    texts = [*EDGE_CASE_TEXTS, "I'll say it's <|endoftext|>  \n\n x ", *long_pieces]
    encoded_df = with_token_ids(
        with_conflicting_columns(make_docs_df(spark, texts), "token_ids", "decoded"),
        vocabulary,
    )
    actual = collect_by_doc_id(
        with_decoded_bytes(encoded_df, vocabulary), "token_ids", "decoded"
    )
    assert actual == [(encode(text or ""), (text or "").encode()) for text in texts]


def test_invalid_utf8_encodes_as_replacement_character(spark, vocabulary, encode):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    invalid_df = spark.sql("SELECT 0 AS doc_id, string(X'61FF62') AS text")
    assert collect_by_doc_id(with_token_ids(invalid_df, vocabulary), "token_ids") == [
        encode("a�b")
    ]


def test_unknown_ids_decode_to_null(spark):
    df = make_df(
        spark,
        "doc_id INT, token_ids ARRAY<INT>",
        enumerate([[104, 195], [], None, [None], [256], [-1]]),
    )
    assert collect_by_doc_id(
        with_decoded_bytes(df, Vocabulary(BYTE_VOCABULARY)), "decoded"
    ) == [b"h\xc3", b"", None, None, None, None]


def test_handles_empty_input_and_rejects_incomplete_vocabulary(spark, vocabulary):
    assert with_decoded_bytes(
        with_token_ids(make_docs_df(spark, []), vocabulary), vocabulary
    ).isEmpty()
    with pytest.raises(ValueError):
        Vocabulary({b"a": 0})


def test_sample_digests_match_reference(spark, sample_dir, sample_docs, encode):
    def compute_digests(text: str) -> tuple:
        ids = encode(text)
        return len(ids), *(
            hashlib.sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, ids)), text)
        )

    actual = collect_by_doc_id(
        token_round_trip(spark, sample_dir), "n_tokens", "ids_sha256", "decoded_sha256"
    )
    assert actual == [compute_digests(doc["text"]) for doc in sample_docs]
