"""Tests that ordered operators match a sequential reference, with and without hot-key slicing."""

from __future__ import annotations

import random
import statistics
from itertools import groupby

import pytest

from poolscope.operators.asof import latest_reading
from poolscope.operators.keys import look_up_id, filter_new_keys, with_surrogate_ids
from poolscope.operators.ranking import exact_medians, number_rows
from poolscope.operators.series import Series, running_max, last_non_null, total
from tests.support import assert_close, make_df, collect_sorted_tuples

pytestmark = pytest.mark.usefixtures("any_slicing")

_rng = random.Random(2)
# Key 1 is the hot key and has a run of nulls spanning several slices.
DISTINCT_ROWS = [
    (
        key,
        step,
        None if 40 < step < 200 or _rng.random() < 0.4 else _rng.randint(-50, 50),
    )
    for key, size in {1: 300, 2: 3, 3: 1, 4: 90, 5: 12}.items()
    for step in range(size)
]
ROWS_WITH_DUPLICATES = sorted(
    DISTINCT_ROWS + _rng.choices(DISTINCT_ROWS, k=40) + [DISTINCT_ROWS[220]] * 150,
    key=lambda row: row[:2],
)


def series(spark) -> Series:
    df = make_df(
        spark,
        "key int, step int, value int",
        _rng.sample(ROWS_WITH_DUPLICATES, len(ROWS_WITH_DUPLICATES)),
    )
    return Series.of(df, ["key"], ["step"], has_copies=True)


def iter_with_preceding_values(rows):
    for _, group in groupby(rows, key=lambda row: row[0]):
        preceding = []
        for row in group:
            yield row, list(preceding)
            preceding.append(row[2])


def test_scans_aggregate_all_preceding_rows_per_key(spark):
    scanned = (
        series(spark)
        .distinct(last=last_non_null("value"), top=running_max("value"))
        .scan(sum=total("value"))
    )
    expected = []
    for row, preceding in iter_with_preceding_values(DISTINCT_ROWS):
        non_null = [value for value in preceding if value is not None]
        expected.append(
            (
                *row,
                non_null[-1] if non_null else None,
                max(non_null, default=None),
                sum(non_null),
            )
        )
    actual = scanned.rows().toArrow()
    assert (
        collect_sorted_tuples(actual, "key", "step", "value", "last", "top", "sum")
        == expected
    )
    assert [
        (key, step)
        for key, _, step in collect_sorted_tuples(actual, "key", "ordinal", "step")
    ] == [row[:2] for row in DISTINCT_ROWS]
    assert len(set(collect_sorted_tuples(actual, "key", "ordinal"))) == len(
        DISTINCT_ROWS
    )


def test_forward_fill_preserves_duplicates_and_leading_nulls(spark):
    expected = [
        (
            key,
            step,
            next(
                (
                    candidate
                    for candidate in reversed([*preceding, value])
                    if candidate is not None
                ),
                None,
            ),
        )
        for (key, step, value), preceding in iter_with_preceding_values(
            ROWS_WITH_DUPLICATES
        )
    ]
    assert (
        collect_sorted_tuples(
            series(spark).forward_fill("value").rows(), "key", "step", "value"
        )
        == expected
    )


def test_rolling_counts_duplicates_and_looks_back_across_blocks(spark):
    def with_lagged_value(df, ordering):
        return df.selectExpr("*", f"lag(value, 7) {ordering.over()} AS old")

    lagged_df = series(spark).rolling(7, with_lagged_value)
    expected = [
        (key, step, len(preceding), preceding[-7] if len(preceding) >= 7 else None)
        for (key, step, _), preceding in iter_with_preceding_values(
            ROWS_WITH_DUPLICATES
        )
    ]
    assert (
        collect_sorted_tuples(lagged_df, "key", "step", "position", "old") == expected
    )


def test_scan_rejects_series_with_duplicates(spark):
    with pytest.raises(ValueError, match="distinct"):
        series(spark).scan(position=total("1"))
    with pytest.raises(ValueError, match="distinct"):
        series(spark).distinct(position=total("1"))


def test_row_numbering_handles_long_runs_of_ties(spark):
    rows = [(n % 7 == 0, 0.0 if n % 3 else -n / 2, n) for n in range(200)]
    numbered_df = number_rows(
        make_df(spark, "key boolean, score double, n int", rows),
        ["key"],
        ["-score", "n"],
        "rank",
    )
    sorted_rows = sorted(rows, key=lambda row: (row[0], -row[1], row[2]))
    expected_ranks = [
        (row[2], len(preceding) + 1)
        for row, preceding in iter_with_preceding_values(sorted_rows)
    ]
    assert collect_sorted_tuples(numbered_df, "n", "rank") == sorted(expected_ranks)


def test_medians_are_exact(spark):
    groups = {
        1: [3],
        2: [1, 2],
        3: [5, 5, 9, 9],
        4: [0] * 50 + [7] * 49,
        5: list(range(101)),
        6: list(range(100)),
    }
    rows = [
        (key, float(value)) for key, values in groups.items() for value in values
    ] + [(1, None)]
    medians = exact_medians(
        make_df(spark, "key int, value double", rows), ["key"], "value"
    )
    assert_close(
        collect_sorted_tuples(medians),
        [
            (key, statistics.median(values), len(values))
            for key, values in groups.items()
        ],
    )


def test_surrogate_ids_start_after_max_existing_id(spark):
    existing_df = make_df(spark, "id bigint, key string", [(3, "k01"), (40, "k02")])
    incoming_df = make_df(
        spark, "key string", [(None,), *((f"k{n:02d}",) for n in range(60, 0, -1))]
    )
    numbered_df = with_surrogate_ids(
        filter_new_keys(incoming_df, existing_df, "key"), existing_df, ["key"]
    )
    assert collect_sorted_tuples(numbered_df, "id", "key") == [
        (38 + n, f"k{n:02d}") for n in range(3, 61)
    ]


def test_id_lookup_does_not_drop_or_duplicate_rows(spark):
    lookup_df = make_df(spark, "id bigint, mint string", [(2, "a"), (1, "a")])
    joined_df = look_up_id(
        make_df(spark, "key string", [("a",), ("A",), (None,)]),
        "key",
        lookup_df,
        "mint",
        "key_id",
    )
    assert collect_sorted_tuples(joined_df) == [(None, None), ("A", None), ("a", 1)]


def test_asof_join_returns_latest_reading_at_or_before_probe_time(spark):
    readings = [
        (1, time, version, 10 * time + version)
        for time in range(10, 200, 10)
        for version in (1, 2)
    ]
    probes = [(1, 9, 0), (1, 10, 0), (1, 119, 0), (1, 500, 0), (2, 50, 0)]
    joined_df = latest_reading(
        make_df(spark, "key int, time int, version int", probes),
        make_df(spark, "key int, time int, version int, value int", readings * 2),
        "key",
        "time",
        ["version"],
    )
    assert [
        row[2]
        for row in collect_sorted_tuples(
            joined_df.select("key", "time", "reading.value")
        )
    ] == [None, 102, 1102, 1902, None]
