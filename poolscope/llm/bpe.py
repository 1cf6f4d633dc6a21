"""Encode and decode text with a byte-level BPE vocabulary."""

from __future__ import annotations

import base64
from collections.abc import Iterator, Mapping
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from poolscope.llm.arrays import iter_chunks, sizes_to_offsets
from poolscope.llm.columns import map_texts
from poolscope.llm.merge_tree import MergeTable

# GPT-2 style pre-tokenisation into contractions, words, numbers, punctuation and whitespace. Merges never span pieces.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and numbers added after Unicode 16. The regex package recognises them, but tiktoken 0.14 treats them
# as unassigned and groups them with adjacent punctuation.
_AFTER_UNICODE_16 = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF
    10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686
    16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2
    1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5
    1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_NEW_CHARACTER = "[" + regex.sub(r"\s*(\w+)\s*", r"\\x{\1}", _AFTER_UNICODE_16) + "]"
_TOKENS_PER_STEP = 2**19


class Vocabulary:
    """A mapping from token ids to bytes, plus the pre-tokenisation pattern. Has no special tokens."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        if len(tokens_by_rank) < len(ranks) or any(
            bytes([byte]) not in ranks for byte in range(256)
        ):
            raise ValueError(
                "A byte-level vocabulary needs a token for every byte, and a rank of its own for each."
            )
        self.pattern = pattern
        self.tokens = pa.array(
            [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)],
            pa.binary(),
        )

    @classmethod
    def from_file(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Load a rank file with one Base64 token and its rank per line. Executors do not need access to the file."""
        lines = (
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def merge_table(self) -> MergeTable:
        return MergeTable(
            {
                token: rank
                for rank, token in enumerate(self.tokens.to_pylist())
                if token is not None
            }
        )

    def encode(self, texts: pa.Array, merges: MergeTable) -> pa.ListArray:
        """Encode texts as token ids. Each distinct piece is encoded once, and in-vocabulary pieces skip merging."""
        split_texts = self._split(texts)
        pieces = (
            pa.array(list(chain.from_iterable(split_texts)), pa.string())
            .cast(pa.binary())
            .dictionary_encode()
        )
        vocab_ids = pc.index_in(pieces.dictionary, self.tokens)
        in_vocab = vocab_ids.is_valid().to_numpy(zero_copy_only=False)
        single_tokens = pa.ListArray.from_arrays(
            np.arange(in_vocab.sum() + 1), vocab_ids.drop_null()
        )
        encoded = pa.concat_arrays(
            [single_tokens, merges.merge(pieces.dictionary.filter(~in_vocab))]
        )
        ordered_ids = encoded.take(
            np.argsort(np.argsort(~in_vocab, kind="stable"))[pieces.indices.to_numpy()]
        )
        text_offsets = ordered_ids.offsets.take(
            sizes_to_offsets([len(text_pieces) for text_pieces in split_texts])
        )
        return pa.ListArray.from_arrays(text_offsets, ordered_ids.values)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        flat_ids = ids.flatten()
        valid_ids = pc.if_else(
            pc.and_(pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self.tokens))),
            flat_ids,
            None,
        )
        offsets = sizes_to_offsets(_list_lengths(ids))
        return pc.binary_join(
            pa.ListArray.from_arrays(
                offsets, self.tokens.take(valid_ids), mask=ids.is_null()
            ),
            b"",
        )

    def _split(self, texts: pa.Array) -> list[list[str]]:
        """Pre-tokenise each text. Characters added after Unicode 16 are masked so that they match as punctuation."""
        masked = pc.replace_substring_regex(
            texts, _NEW_CHARACTER, "\N{REPLACEMENT CHARACTER}"
        )
        split_texts = [regex.findall(self.pattern, text) for text in masked.to_pylist()]
        for index in pc.indices_nonzero(pc.not_equal(masked, texts)).to_pylist():
            text = texts[index].as_py()
            split_texts[index] = [
                text[slice(*match.span())]
                for match in regex.finditer(self.pattern, masked[index].as_py())
            ]
        return split_texts


def with_token_ids(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a ``token_ids`` column. When pairs have the same rank, the leftmost is merged first.

    Null or empty texts produce no ids. Long texts are never truncated, even if they consist of a single piece.
    All rows are preserved, including duplicates, and an existing ``token_ids`` column is overwritten.
    """
    merges = vocabulary.merge_table()
    fields = pa.struct({"token_ids": pa.list_(pa.int32())})
    return map_texts(docs, fields, lambda texts: [vocabulary.encode(texts, merges)])


def with_decoded_bytes(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column, which is null if the array is null or has a null or unknown id.

    The output is binary because a token sequence may end in the middle of a multi-byte character.
    """

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(
                vocabulary.decode,
                iter_chunks(batch, _list_lengths(batch), _TOKENS_PER_STEP),
            )

    return df.withColumn("decoded", arrow_udf(decode, "binary")("token_ids"))


def _list_lengths(lists: pa.ListArray) -> np.ndarray:
    return pc.list_value_length(lists).fill_null(0).to_numpy()
