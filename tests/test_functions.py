"""Test column expressions against hand-calculated values. Phone numbers and corrupted text are synthetic."""

from __future__ import annotations

import csv
import hashlib
import io
import json
import math
from datetime import date
from functools import partial

import pytest
from hypothesis import Phase, example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import apply_column_function, make_df, parse_utc
from wardcast.functions import accuracy, bands, clock, contacts, parsing, states
from wardcast.sources.tables import ALERT_LEDGER

# Skip shrinking: each example runs a Spark job, so shrinking a failure would take minutes.
few_examples = settings(
    max_examples=8,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.explicit, Phase.generate],
)
ordinary_floats = st.floats(-1e9, 1e9)


def assert_column_results(spark, function, data_type, cases):
    assert apply_column_function(spark, function, data_type, cases) == list(
        cases.values()
    )


def test_parse_date(spark):
    leap_day = date(2024, 2, 29)
    valid = dict.fromkeys(
        ["2024-02-29", "  2024-02-29 ", "2024-02-29T99", "2024-02-29 any\nthing"],
        leap_day,
    )
    invalid = dict.fromkeys(
        [
            "2025-02-29",
            "2024-2-29",
            "2024",
            "2024-02-290",
            "2024-02-29\n",
            "29/02/2024",
            "",
            None,
        ]
    )
    assert_column_results(spark, parsing.parse_date, "string", valid | invalid)


def test_parse_number(spark):
    valid = {
        " 12.50 ": 12.5,
        "-999": -999,
        "+.5": 0.5,
        "7.": 7,
        "1.2E+01": 12,
        "1e-999": 0,
    }
    invalid = dict.fromkeys(
        [
            "NaN",
            "Infinity",
            "1e999",
            "1d",
            "0x10",
            "12,5",
            "١٢",
            "\t5",
            "5\n",
            ".",
            "",
            None,
        ]
    )
    assert_column_results(spark, parsing.parse_number, "string", valid | invalid)


def test_parse_integer(spark):
    valid = {" +4 ": 4, "0": 0, "-2147483648": -(2**31), "000000000000011": 11}
    assert_column_results(
        spark,
        parsing.parse_integer,
        "string",
        valid | dict.fromkeys(["4.0", "high", "2147483648", "4 4", ""]),
    )


def test_parse_timestamp_uses_utc(spark):
    valid = {
        "2025-06-01 09:30:05": parse_utc("2025-06-01 09:30:05"),
        " 2025-06-01T23:59:59 ": parse_utc("2025-06-01 23:59:59"),
        "2025-06-01": parse_utc("2025-06-01"),
    }
    invalid = dict.fromkeys(
        [
            "2025-06-01 24:00:00",
            "2025-06-01 10:00:60",
            "2025-06-01 10:00",
            "2025-06-31",
            "n/a",
        ]
    )
    assert_column_results(spark, parsing.parse_timestamp, "string", valid | invalid)


def test_timestamps_round_down_in_utc_including_pre_epoch(spark):
    post_epoch = parse_utc("2026-01-15 23:59:59.999999")
    pre_epoch = parse_utc("1969-12-31 23:59:59.5")
    assert_column_results(
        spark,
        clock.utc_date,
        "timestamp",
        {post_epoch: date(2026, 1, 15), pre_epoch: date(1969, 12, 31), None: None},
    )
    assert_column_results(
        spark,
        clock.whole_minute,
        "timestamp",
        {
            post_epoch: parse_utc("2026-01-15 23:59"),
            pre_epoch: parse_utc("1969-12-31 23:59"),
        },
    )
    assert_column_results(
        spark,
        clock.utc_time_text,
        "timestamp",
        {post_epoch: "23:59:59", pre_epoch: "23:59:59", None: None},
    )


def test_months_before_clamps_to_month_end(spark):
    earlier = clock.months_before(parse_utc("2025-08-31 06:25:00.5"), 6)
    assert apply_column_function(spark, lambda _: earlier, "int", [0]) == [
        parse_utc("2025-02-28 06:25:00.5")
    ]


def test_bands_and_labels(spark):
    cases = {
        None: 1,
        -1: 1,
        11: 1,
        11.5: 2,
        23: 2,
        35: 3,
        35.01: 4,
        53: 6,
        53.01: 7,
        70: 9,
        70.01: 10,
        math.nan: 10,
    }
    assert_column_results(spark, bands.band, "double", cases)
    labels = ["Low"] * 3 + ["Moderate"] * 3 + ["High"] * 3 + ["Very High"]
    assert apply_column_function(spark, bands.band_label, "int", range(1, 11)) == labels


def test_band_supports_sparse_and_empty_scales(spark):
    assert_column_results(
        spark,
        partial(bands.band, scale={5: 20, 2: 10}),
        "double",
        {10: 2, 15: 5, 21: 10},
    )
    assert_column_results(spark, partial(bands.band, scale={}), "double", {0: 10})


@few_examples
@given(st.lists(st.floats(-10, 90), min_size=30))
def test_band_is_monotonic(spark, values):
    actual = apply_column_function(spark, bands.band, "double", sorted(values))
    assert actual == sorted(actual)


def test_phone_masking(spark):
    recognized = {
        "+999123456789": "+999123456***",
        "+99 9123 456789 / +999000111222": "+99 9123 456*** / +999000111***",
    }
    unrecognized = ["09123456789", "+99 9123 456 789", ""]
    assert_column_results(
        spark,
        contacts.mask_phone,
        "string",
        recognized | {phone: phone for phone in [*unrecognized, None]},
    )
    redacted = dict.fromkeys(unrecognized, "***") | {None: None}
    assert_column_results(
        spark,
        partial(contacts.mask_phone, strict=True),
        "string",
        recognized | redacted,
    )
    assert_column_results(
        spark,
        contacts.hide_phone,
        "string",
        dict.fromkeys([*recognized, *unrecognized], "***") | {None: None},
    )


@pytest.mark.parametrize(
    "actuals, predictions, smape, mae",
    [
        ([10, 0, 20], [30, 0, 20], 100 / 3, 20 / 3),
        ([0], [5], 200, 5),
        ([None, 10], [99, 30], 100, 20),
        ([None], [1], None, None),
    ],
)
def test_mean_errors(spark, actuals, predictions, smape, mae):
    df = make_df(spark, "y array<double>, yhat array<double>", [(actuals, predictions)])
    errors = [
        accuracy.mean_error(df.y, df.yhat, metric)
        for metric in (accuracy.percentage_error, accuracy.absolute_error)
    ]
    assert tuple(df.select(*errors).first()) == pytest.approx((smape, mae))


@few_examples
@given(st.lists(st.tuples(ordinary_floats, ordinary_floats), min_size=20))
@example([(0.0, 5e-324), (0.0, 3.0529304225546e-310), (-1.0, 1.0)])
def test_percentage_error_is_symmetric_and_bounded(spark, pairs):
    def compute_errors(pair):
        return F.array(
            accuracy.percentage_error(pair[0], pair[1]),
            accuracy.percentage_error(pair[1], pair[0]),
        )

    assert all(
        0 <= forward == reverse <= 200
        for forward, reverse in apply_column_function(
            spark, compute_errors, "array<double>", pairs
        )
    )


@pytest.mark.parametrize(
    "family, state, expected",
    [
        ("seasonal_naive", {"tail": [1, None, 3]}, [1, None, 3, 1]),
        ("seasonal_naive", {"tail": []}, [None] * 4),
        ("additive", {"frozen": [1, 2, 3]}, [1, 2, 3, 3]),
        ("lag_mlp", {"frozen": [1, 2, 3, 4, 5]}, [1, 2, 3, 4]),
        (
            "auto_ets",
            {"level": 10, "trend": 1, "season": [0.5, -0.5]},
            [11.5, 11.5, 13.5, 13.5],
        ),
        (
            "auto_ets",
            {"level": 0, "trend": 16, "damping": 0.5, "season": [0], "factors": [1, 2]},
            [8, 24, 14, 30],
        ),
        ("auto_ets", {"level": 10, "season": [1]}, [None] * 4),
        (
            "auto_arima",
            {"level": 10, "tail": [None, 26], "ar": [0.5]},
            [18, 14, 12, 11],
        ),
        ("auto_arima", {"level": 10, "tail": [14], "ar": [0, 0.5]}, [10, 12, 10, 11]),
        (
            "auto_arima",
            {"level": 0, "tail": [5], "ar": [1], "carry": [3, 1]},
            [8, 9, 10, 11],
        ),
        ("auto_arima", {"level": 10, "tail": [None, 26], "ar": [0.5, 0]}, [None] * 4),
    ],
)
def test_forecast_from_model_state(spark, family, state, expected):
    predict = states.STATE_PREDICTORS[family]
    assert apply_column_function(
        spark,
        lambda state_col: predict(state_col, F.lit(4)),
        states.MODEL_STATE_SCHEMA,
        [state],
    ) == [expected]
