"""Tests that shard assignments are balanced, contiguous, deterministic and stratified by source."""

from __future__ import annotations

from collections import Counter
from zlib import crc32

import pyarrow.parquet as pq
import pytest

from poolscope.llm.queries import shard_assignments
from poolscope.llm.sharding import assign_shards, write_shards
from tests.llm.texts import (
    assert_no_python_udfs_or_cross_joins,
    collect_by_doc_id,
    with_conflicting_columns,
)
from tests.support import make_df, settings, collect_sorted_tuples

DOC_SOURCE_SCHEMA = "doc_id BIGINT, source STRING"
SOURCE_ROW_COUNTS = {"hot": 1500, "large": 800, "small": 97, "tiny": 3, None: 203}


@pytest.fixture(scope="module")
def mixed(spark):
    return make_df(
        spark,
        DOC_SOURCE_SCHEMA,
        enumerate(
            source for source, size in SOURCE_ROW_COUNTS.items() for _ in range(size)
        ),
    )


def assert_shards_balanced_and_contiguous(
    assignments: list[tuple], num_shards: int
) -> None:
    shard_sizes = Counter(shard for shard, _ in assignments)
    assert sorted(assignments) == [
        (shard, slot)
        for shard in range(num_shards)
        for slot in range(shard_sizes[shard])
    ]
    assert (
        max(shard_sizes.values())
        - min(shard_sizes[shard] for shard in range(num_shards))
        <= 1
    )


def test_shards_and_consecutive_batches_preserve_source_distribution(mixed):
    assignments = collect_sorted_tuples(
        assign_shards(mixed, 7), "shard", "slot", "source"
    )
    assert_shards_balanced_and_contiguous([row[:2] for row in assignments], 7)
    shards = [[row for row in assignments if row[0] == shard] for shard in range(7)]
    for rows in [
        *shards,
        *(assignments[start : start + 50] for start in range(0, len(assignments), 50)),
    ]:
        source_counts = Counter(source for _, _, source in rows)
        assert all(
            abs(source_counts[source] - size * len(rows) / len(assignments)) <= 2
            for source, size in SOURCE_ROW_COUNTS.items()
        )


def test_order_depends_only_on_seed(spark, mixed):
    baseline = collect_sorted_tuples(assign_shards(mixed, 4))
    with settings(
        spark,
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        assert collect_sorted_tuples(assign_shards(mixed.repartition(5), 4)) == baseline
    reseeded = collect_sorted_tuples(assign_shards(mixed, 4, seed=1))
    assert (
        0.2
        < sum(
            baseline_row[2] == reseeded_row[2]
            for baseline_row, reseeded_row in zip(baseline, reseeded)
        )
        / len(baseline)
        < 0.3
    )


def test_rows_with_null_ids_are_distributed_evenly(spark):
    df = spark.range(4000).selectExpr(
        "if(id % 2 = 0, id, NULL) AS doc_id", "'web' AS source", "string(id) AS text"
    )
    null_id_counts = Counter(
        shard
        for shard, in collect_sorted_tuples(
            assign_shards(df, 4).where("doc_id IS NULL"), "shard"
        )
    )
    assert all(400 < null_id_counts[shard] < 600 for shard in range(4))


def test_heavily_duplicated_rows_are_distributed_evenly(spark):
    df = spark.range(9000).selectExpr(
        "if(id % 3 = 0, -1, id) AS doc_id", "'web' AS source"
    )
    assignments = collect_sorted_tuples(assign_shards(df, 6), "doc_id", "shard", "slot")
    assert [row[:1] for row in assignments] == collect_sorted_tuples(df, "doc_id")
    assert_shards_balanced_and_contiguous([row[1:] for row in assignments], 6)
    duplicate_counts = Counter(
        shard for doc_id, shard, _ in assignments if doc_id == -1
    )
    assert all(400 < duplicate_counts[shard] < 600 for shard in range(6))
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert (
            collect_sorted_tuples(
                assign_shards(df.repartition(5), 6), "doc_id", "shard", "slot"
            )
            == assignments
        )


def test_key_or_hash_collisions_are_not_treated_as_duplicates(spark):
    df = spark.range(8).selectExpr(
        "0 AS doc_id",
        "'web' AS source",
        "if(id % 2 = 0, 'x', NULL) AS title",
        "if(id % 2 = 0, NULL, 'x') AS text",
        "timestamp_micros(id div 4) AS seen_at",
    )
    for input_df in (df, df.selectExpr("*", "map(1, 2) AS extras")):
        sharded_df = assign_shards(input_df, 2, key=["doc_id"])
        assert Counter(sharded_df.select(df.columns).collect()) == Counter(df.collect())


def test_explicit_key_makes_assignment_independent_of_extra_columns(mixed):
    baseline_df, extended_df = (
        assign_shards(df, 4, key=["doc_id"])
        for df in (mixed, mixed.selectExpr("*", "-doc_id"))
    )
    assert collect_sorted_tuples(baseline_df) == collect_sorted_tuples(
        extended_df, *baseline_df.columns
    )


def test_handles_nulls_duplicates_long_texts_and_conflicting_columns(spark):
    rows = [
        (None, None, None),
        (None, None, None),
        (1, "a", "x" * 200_000),
        (1, "a", ""),
        (2, "", "y"),
        (2, "", "y"),
    ]
    edge_case_df = with_conflicting_columns(
        make_df(spark, f"{DOC_SOURCE_SCHEMA}, text STRING", rows),
        "shard",
        "band",
        "rank",
        "size",
    )
    sharded_df = assign_shards(edge_case_df, 8)
    assert collect_sorted_tuples(
        sharded_df.drop("shard", "slot")
    ) == collect_sorted_tuples(edge_case_df.drop("shard"))
    assert_shards_balanced_and_contiguous(
        collect_sorted_tuples(sharded_df, "shard", "slot"), 8
    )
    assert_no_python_udfs_or_cross_joins(sharded_df)
    assert_shards_balanced_and_contiguous(
        collect_sorted_tuples(
            assign_shards(edge_case_df.selectExpr("*", "map(1, 2) AS extras"), 2),
            "shard",
            "slot",
        ),
        2,
    )


def test_handles_empty_input_and_rejects_invalid_shard_count(spark):
    assert assign_shards(make_df(spark, DOC_SOURCE_SCHEMA, []), 8).isEmpty()
    with pytest.raises(ValueError):
        assign_shards(make_df(spark, DOC_SOURCE_SCHEMA, []), 0)


def test_written_shards_are_in_slot_order(mixed, tmp_path):
    write_shards(assign_shards(mixed, 3), str(tmp_path / "shards"))
    for shard in range(3):
        part_files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot
            for part_file in part_files
            for slot in pq.ParquetFile(part_file).read()["slot"].to_pylist()
        ]
        assert slots == list(range(len(slots))) and len(slots) in (867, 868)


def test_shard_assignments_on_sample_data(spark, sample_dir, sample_docs):
    assignments_df = shard_assignments(spark, sample_dir)
    contents = [doc["text"].encode() for doc in sample_docs]
    assert collect_by_doc_id(assignments_df, "size", "text_crc32") == [
        (len(content) + 1, crc32(content)) for content in contents
    ]
    assert_shards_balanced_and_contiguous(
        collect_sorted_tuples(assignments_df, "shard", "slot"), 8
    )
