"""Tests for scalar expressions using hand-picked values."""

from __future__ import annotations

import datetime
import math
from decimal import Decimal

import pytest
from pyspark.sql.functions import array, expr

from poolscope.functions.names import split_pair_name
from poolscope.functions.numbers import parse_double, parse_integer
from poolscope.functions.times import HOUR, floor_time, format_utc, utc_day
from poolscope.functions.yields import daily_yield, window_label
from tests.support import (
    START_EPOCH_SECONDS,
    at,
    make_df,
    settings,
    collect_sorted_tuples,
)


def evaluate(spark, texts, expression):
    return dict(
        collect_sorted_tuples(
            make_df(spark, "text string", zip(texts)).select("text", expression)
        )
    )


def test_parse_double_accepts_only_finite_decimal_notation(spark):
    expected = {
        "1e3": 1000.0,
        " +1.5 ": 1.5,
        "-.5": -0.5,
        "5.": 5.0,
        "1.7e308": 1.7e308,
        "5e-324": 5e-324,
    }
    expected |= dict.fromkeys(
        [
            None,
            "",
            " ",
            "-",
            "x",
            "NaN",
            "Infinity",
            "1e999",
            "1,204.5",
            "1d",
            "0x1p3",
            "1\n",
        ]
    )
    assert evaluate(spark, expected, expr(parse_double("text"))) == expected


def test_parse_integer_is_exact_and_rejects_fractions_and_overflow(spark):
    int_cases = {
        "25": 25,
        " -25.0 ": -25,
        "2.5e1": 25,
        "0e99": 0,
        "2.5": None,
        "1e-30": None,
        "2147483648": None,
    }
    assert evaluate(spark, int_cases, expr(parse_integer("text", "int"))) == int_cases
    decimal_cases = {
        str(2**64 - 1): Decimal(2**64 - 1),
        f"{2**64}.5": None,
        "1e20": None,
        "1e999999999": None,
        "x": None,
    }
    assert (
        evaluate(spark, decimal_cases, expr(parse_integer("text", "decimal(20,0)")))
        == decimal_cases
    )


def test_pair_names_split_at_last_ascii_hyphen(spark):
    expected = {
        "A-B": ["A", "B"],
        "A-B-C": ["A-B", "C"],
        "-B": ["", "B"],
        "A-": ["A", ""],
        " 🦩 - é": [" 🦩 ", " é"],
    }
    expected |= dict.fromkeys(["AB", "A–B", "", None], [None, None])
    assert evaluate(spark, expected, array(*split_pair_name("text"))) == expected


def test_daily_yield_is_infinite_for_nonzero_fees_and_zero_liquidity(spark):
    cases = [
        (None, 1.0, None),
        (-1.0, 0.0, -math.inf),
        (0.0, 0.0, None),
        (1.0, None, None),
        (1.0, 0.0, math.inf),
    ]
    df = make_df(
        spark,
        "fees double, liquidity double, expected double",
        [*cases, (6.0, 100.0, 1728.0)],
    )
    for expected, actual in df.selectExpr(
        "expected", daily_yield("fees", "liquidity", 5)
    ).collect():
        assert actual == expected


def test_window_labels_are_unique():
    assert [window_label(n) for n in (5, 60, 90, 720, 1440, 2880)] == [
        "5m",
        "1h",
        "90m",
        "12h",
        "1d",
        "2d",
    ]
    assert len({window_label(n) for n in range(1, 5000)}) == 4999
    with pytest.raises(ValueError):
        window_label(0)


def test_timestamps_are_floored_in_utc_regardless_of_session_time_zone(spark):
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Kathmandu"}):
        timestamps = make_df(
            spark, "time timestamp", [(at(-1),), (at(-START_EPOCH_SECONDS - 1),)]
        )
        floored = timestamps.select(
            floor_time("time", HOUR),
            utc_day("time"),
            format_utc("time", "yyyy-MM-dd'T'HH"),
        )
        assert collect_sorted_tuples(floored) == [
            (
                at(-START_EPOCH_SECONDS - HOUR),
                datetime.date(1969, 12, 31),
                "1969-12-31T23",
            ),
            (at(-HOUR), datetime.date(2023, 12, 31), "2023-12-31T23"),
        ]
