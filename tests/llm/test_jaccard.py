"""Tests for the Jaccard similarity join and its components against brute-force references."""

from __future__ import annotations

import random
from itertools import combinations, product
from operator import itemgetter
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from poolscope.llm import tiles
from poolscope.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from poolscope.llm.parcels import KeyedShuffle
from poolscope.llm.shingles import shingle_sets
from poolscope.llm.signature_tree import SignatureTree, token_bitmaps
from poolscope.llm.tiles import BlockSize
from tests.llm.texts import (
    DOC_TEXT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_docs_df,
    generate_text,
    tokenize_on_whitespace,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted_tuples


def shingles(text: str | None, size: int) -> set:
    words = tokenize_on_whitespace(text)
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    }


def meets_jaccard_threshold(left: set, right: set, threshold_pct: int) -> bool:
    overlap = len(left & right)
    return overlap > 0 and 100 * overlap >= threshold_pct * (
        len(left) + len(right) - overlap
    )


def brute_force_clusters(texts: list, similarity: SimilarityConfig) -> list[tuple]:
    sets = [shingles(text, similarity.words) for text in texts]
    components, degrees = list(range(len(sets))), [0] * len(sets)
    for i, j in combinations(range(len(sets)), 2):
        if meets_jaccard_threshold(sets[i], sets[j], similarity.percent):
            degrees[i], degrees[j] = degrees[i] + 1, degrees[j] + 1
            low, high = sorted([components[i], components[j]])
            components = [
                low if component == high else component for component in components
            ]
    return list(zip(map(len, sets), components, degrees))


def generate_near_duplicate_texts() -> list[str]:
    """Generate edited copies, copies of copies, sliding-window excerpts, and texts that share only a long prefix."""
    rng, texts = random.Random(3), []
    for cluster_id, size in enumerate([120, 30, 8, 3, 2, 2, 1]):
        members = [generate_text(100 + cluster_id, rng.randint(40, 200)).split()]
        while len(members) < size:
            words = list(rng.choice(members))
            for _ in range(rng.randint(0, 3)):
                position = rng.randrange(len(words))
                words[position : position + rng.randint(0, 2)] = generate_text(
                    rng.randrange(10**6), rng.randint(0, 2)
                ).split()
            members.append(words)
        texts += map(" ".join, members)
    source_words = generate_text(200, 400).split()
    texts += [" ".join(source_words[start : start + 100]) for start in range(0, 300, 5)]
    texts += [
        f"{generate_text(201, 80)} {generate_text(seed, seed % 30)}"
        for seed in range(300, 360)
    ]
    rng.shuffle(texts)
    return texts


small_sets = st.lists(st.sets(st.integers(0, 9), min_size=1), min_size=1, max_size=40)


@given(small_sets, small_sets, st.sampled_from([1, 50, 80, 100]))
@settings(deadline=None)
def test_signature_tree_join_matches_brute_force(left_sets, right_sets, threshold_pct):
    bitmaps = token_bitmaps(
        pa.array(map(sorted, left_sets + right_sets), pa.list_(pa.int64()))
    )
    sizes = np.array([len(tokens) for tokens in left_sets + right_sets])
    n_left = len(left_sets)
    left_tree = SignatureTree(bitmaps[:n_left], sizes[:n_left])
    right_tree = SignatureTree(bitmaps[n_left:], sizes[n_left:])
    expected_join = [
        (a, b)
        for a, b in product(range(n_left), range(len(right_sets)))
        if meets_jaccard_threshold(left_sets[a], right_sets[b], threshold_pct)
    ]
    expected_self_join = [
        (a, b)
        for a, b in combinations(range(n_left), 2)
        if meets_jaccard_threshold(left_sets[a], left_sets[b], threshold_pct)
    ]
    assert sorted(zip(*left_tree.join(right_tree, threshold_pct))) == expected_join
    assert sorted(zip(*left_tree.join(left_tree, threshold_pct))) == expected_self_join


@pytest.mark.parametrize("size", [1, 3, 5])
@pytest.mark.parametrize(
    "texts",
    [[text or "" for text in EDGE_CASE_TEXTS], [""], [" ", ""]],
    ids=["odd", "empty", "blank"],
)
def test_shingle_counts(texts, size):
    sliced = pa.array(["ignored", *texts])[1:]
    assert [len(shingle_set) for shingle_set in shingle_sets(sliced, size)] == [
        len(shingles(text, size)) for text in texts
    ]


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(),
        SimilarityConfig(3, 90, BlockSize(sets=7)),
        SimilarityConfig(2, 60, BlockSize(9, 2000)),
    ],
)
def test_clusters_match_brute_force(spark, similarity):
    texts = [*generate_near_duplicate_texts(), *EDGE_CASE_TEXTS]
    clustered_df = group_near_duplicates(make_docs_df(spark, texts), similarity)
    assert collect_by_doc_id(
        clustered_df, "n_shingles", "component_id", "n_links"
    ) == brute_force_clusters(texts, similarity)


def test_large_near_duplicate_cluster_skips_pairwise_comparison(spark):
    base_text = generate_text(7, 200)
    compared_rows = spark.sparkContext.accumulator(0)
    texts = [f"{base_text} visitor{number}" for number in range(3000)]
    original_join_tile = tiles._join_tile

    def join_tile_spy(tile, percent):
        compared_rows.add(tile.num_rows)
        return original_join_tile(tile, percent)

    with mock.patch.object(tiles, "_join_tile", join_tile_spy):
        clustered_df = group_near_duplicates(
            make_docs_df(spark, texts), SimilarityConfig(block=BlockSize(sets=50))
        )
    assert set(collect_by_doc_id(clustered_df, "component_id", "n_links")) == {
        (0, 2999)
    }
    assert compared_rows.value == 0


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        "a b c d e f g h i j",
        "a b c d e f g h i",
        "k l m n o p q r s",
        "k l m n o p q r",
    ]
    assert collect_by_doc_id(
        group_near_duplicates(make_docs_df(spark, texts), SimilarityConfig(1, 90)),
        "component_id",
    ) == [0, 0, 2, 3]


def test_keeps_one_row_per_cluster_with_null_and_duplicate_ids(spark):
    text_a, text_b, text_c = (generate_text(seed, 100) for seed in range(3))
    rows = [
        (5, text_a),
        (5, text_a),
        (None, text_a),
        (7, f"{text_a} more"),
        (5, text_b),
        (None, text_c),
        (None, text_c),
    ]
    rows += [(8, None), (9, "")]
    docs_df = with_conflicting_columns(
        make_df(spark, DOC_TEXT_SCHEMA, rows), "identity", "is_first", "n_links"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected_df = make_df(
        spark,
        DOC_TEXT_SCHEMA,
        [(5, text_a), (5, text_b), (None, text_c), (8, None), (9, "")],
    )
    assert collect_sorted_tuples(
        deduplicated_df, "doc_id", "text"
    ) == collect_sorted_tuples(expected_df)


def test_handles_empty_input_and_rejects_invalid_config(spark):
    assert group_near_duplicates(make_docs_df(spark, [])).isEmpty()
    with pytest.raises(ValueError):
        SimilarityConfig(percent=0)


def test_multi_stage_shuffle_routes_entries_to_correct_buckets(spark):
    shuffle = KeyedShuffle(buckets=11, width=2, key=itemgetter(0), fan_out=3)

    def extract_entries(texts):
        keys = np.array([int(text) for text in texts.to_pylist()], np.uint64)
        return [keys, keys**6]

    def emit_bucket_rows(bucket, entries):
        columns = [np.full(len(entries[0]), bucket), *entries]
        yield pa.record_batch(
            [column.astype(np.int64) for column in columns], ["bucket", "key", "value"]
        )

    packed_df = shuffle.send_texts(
        spark.range(0, 900, 1, 4).selectExpr("string(id)"), extract_entries
    )
    result_df = shuffle.receive(
        packed_df, emit_bucket_rows, "bucket BIGINT, key BIGINT, value BIGINT"
    )
    assert collect_sorted_tuples(result_df) == sorted(
        (key % 11, key, key**6) for key in range(900)
    )
