"""Tests for parsing, validating and cleaning pages. The malformed JSON is synthetic."""

from __future__ import annotations

from decimal import Decimal

import pytest

from poolscope.plans.ingest import (
    parse_and_materialise_pages,
    build_snapshot_from_pages,
    filter_unreadable_pages,
)
from poolscope.plans.validation import write_validation_results, validate_pages
from poolscope.schemas import LISTING_PAGES
from poolscope.sources.records import ALL_COLUMNS, explode_records, parse_pages
from tests.support import (
    START_EPOCH_SECONDS,
    at,
    body,
    make_df,
    make_api_record,
    collect_sorted_tuples,
)


def pages(spark, *bodies: str):
    return make_df(
        spark,
        LISTING_PAGES,
        [
            (1, page, START_EPOCH_SECONDS + page, text)
            for page, text in enumerate(bodies)
        ],
    )


def read(spark, text: str) -> list[dict]:
    return (
        explode_records(parse_pages(pages(spark, text)), [])
        .orderBy("pos")
        .toArrow()
        .to_pylist()
    )


def test_readable_page_requires_single_json_object_with_pairs_array(spark):
    readable = ['{"pairs": []}', ' \r\n{"pairs":\n[]}\t', '{"pairs": 1, "pairs": []}']
    malformed = [
        "",
        "null",
        '[{"pairs": []}]',
        '{"Pairs": []}',
        '{"pairs": "[]"}',
        '{"pairs": {}}',
        '{"pairs": [], "pairs": null}',
        '{"pairs": [NaN]}',
        '{"pairs": [1,]}',
        "{'pairs': []}",
        '{"pairs": ["a\nb"]}',
        '{"pairs": []} trailing',
        '{"pairs": []}]',
        '{"pairs": []}, 1',
        '{"pairs": []}, 1]',
        '{"pairs": []}{"pairs": []}',
    ]
    parsed = parse_and_materialise_pages(pages(spark, *readable, *malformed))
    assert [
        text
        for _, text in collect_sorted_tuples(
            filter_unreadable_pages(parsed), "page", "body"
        )
    ] == malformed


def test_type_mismatch_nulls_only_affected_fields(spark):
    invalid_fields = {"address": 7, "name": {}, "hide": "true", "is_blacklisted": 0}
    invalid_fields |= {"apr": True, "bin_step": 2.5, "tags": "a"}
    valid_row, invalid_row = read(
        spark, body(make_api_record(), make_api_record(**invalid_fields, fees=[1]))
    )
    null_columns = {
        *invalid_fields,
        *(name for name in ALL_COLUMNS if name.startswith(("fees_min", "fees_hour"))),
    }
    assert None not in valid_row.values()
    assert invalid_row == valid_row | dict.fromkeys(null_columns) | {"pos": 1}


def test_parses_quoted_and_unquoted_numbers_and_preserves_amount_precision(spark):
    overrides = {
        "liquidity": 1e-7,
        "current_price": " 2e3",
        "bin_step": "25",
        "reserve_x_amount": 2**64 - 1,
    }
    [row] = read(
        spark,
        body(make_api_record(**overrides, tags=["b", 1, None, "b"], name='é"\\\n🦩')),
    )
    assert [row[name] for name in overrides] == [1e-7, 2000.0, 25, Decimal(2**64 - 1)]
    assert (row["tags"], row["name"]) == (["b", None, None, "b"], 'é"\\\n🦩')


def test_keys_are_case_sensitive_and_duplicates_use_last_value(spark):
    [row] = read(
        spark,
        '{"pairs": [{"address": "first", "address": "last", "ADDRESS": "other", "Name": "A-B"}]}',
    )
    assert (row["address"], row["name"]) == ("last", None)


def test_non_object_elements_become_null_rows_at_original_positions(spark):
    rows = read(spark, body(None, 5, [make_api_record()], "text", make_api_record()))
    assert [row["address"] for row in rows] == [None, None, None, None, "pool1"]
    assert rows[2] == dict.fromkeys(ALL_COLUMNS) | {"pos": 2}


def test_snapshot_deduplicates_to_first_active_record_and_uses_last_page_timestamp(
    spark,
):
    first_page = body(
        make_api_record(daily_volume=0.0, liquidity="1"),
        make_api_record(None),
        make_api_record(None, liquidity="9"),
    )
    second_page = body(
        make_api_record(liquidity="2", hide=True),
        make_api_record(daily_volume=7.0, liquidity="3"),
    )
    snapshot = build_snapshot_from_pages(
        parse_and_materialise_pages(pages(spark, first_page, second_page, "<html>"))
    )
    assert collect_sorted_tuples(snapshot, "address", "liquidity", "created_at") == [
        (None, 1.5, at(2)),
        ("pool1", 2.0, at(2)),
    ]


def test_validation_reports_all_rejection_reasons_and_quarantines_raw_text(
    spark, tmp_path
):
    incomplete_record = {
        name: value for name, value in make_api_record().items() if name != "launchpad"
    }
    invalid_record = make_api_record(
        bin_step="x", liquidity=1.5, name=None, tags=["a", None], fees={"hour_1": 1}
    )
    bodies = [
        body(
            make_api_record(launchpad=None, liquidity="n/a", apr="3", extra=1),
            incomplete_record,
            invalid_record,
            5,
        ),
        '{"pairs": []}',
        "{",
    ]
    results = write_validation_results(
        validate_pages(pages(spark, *bodies)), str(tmp_path / "verdicts")
    )
    assert collect_sorted_tuples(results.valid(), "page", "pos") == [(0, 0)]
    rejected = collect_sorted_tuples(
        results.quarantined(), "page", "pos", "reasons", "text"
    )
    assert [row[:3] for row in rejected] == [
        (0, 1, ["missing:launchpad"]),
        (
            0,
            2,
            ["null:name", "type:bin_step", "type:fees", "type:liquidity", "type:tags"],
        ),
        (0, 3, ["bad_record"]),
        (1, -1, ["bad_page"]),
        (2, -1, ["bad_page"]),
    ]
    assert [row[3] for row in rejected[2:]] == ["5", *bodies[1:]]


@pytest.mark.parametrize("quote", ["", '"'], ids=["bare", "quoted"])
def test_integers_parse_exactly_in_any_notation(spark, quote):
    amounts = {
        "1.8446744073709551615e19": 2**64 - 1,
        "1200e-2": 12,
        "1250e-2": None,
        "0.0e-400": 0,
        "1e-400": None,
        "1e400": None,
        "7.000": 7,
        "7.0000000000000000000001": None,
    }
    template = '{"pairs": [{"bin_step": |1e-400|, "reserve_x_amount" : |%s|}]}'.replace(
        "|", quote
    )
    parsed = parse_pages(
        pages(spark, *(template % text for text in amounts)),
        ["bin_step", "reserve_x_amount"],
    )
    expected = [(page, 0, None, amount) for page, amount in enumerate(amounts.values())]
    assert collect_sorted_tuples(explode_records(parsed, ["page"])) == expected
