"""Tests for scalar functions, especially where they differ from the Spark built-in of the same name."""

import hashlib
from collections import Counter
from datetime import date

import numpy as np
import pytest

from duecast.functions import csv_text
from duecast.functions.expressions import date_literal, is_in, literal
from duecast.functions.months import month_number, month_start, months_apart
from duecast.functions.numeric import clip, finite, round_half_even, zero_if_below
from duecast.functions.sampling import (
    assign_fold,
    sample_period,
    period_start,
    sampling_hash,
)
from duecast.models.cash_error import predicted_month
from tests.support import day


@pytest.fixture
def evaluate(spark):
    return lambda expressions: list(spark.range(1).selectExpr(*expressions).first())


def test_literals_round_trip(evaluate):
    samples = [
        0.1,
        -1e-300,
        7,
        True,
        date(2020, 2, 29),
        "it's a \\ 'test'",
        "${spark.app.name}",
        "%_\n",
    ]
    assert evaluate(map(literal, samples)) == samples


def test_membership_in_an_empty_list_is_false(evaluate):
    assert evaluate([is_in("'a'", []), is_in("'a'", ["b", "a"])]) == [False, True]


def test_month_differences_count_boundaries_and_ignore_days(evaluate):
    date_ranges = [
        ("01-31", "02-01"),
        ("01-01", "01-31"),
        ("02-01", "01-31"),
        ("2019-12-31", "2021-01-01"),
        (None, "01-01"),
    ]
    pairs = [
        (date_literal(day(start)), date_literal(day(end))) for start, end in date_ranges
    ]
    assert evaluate(months_apart(*pair) for pair in pairs) == [1, 0, -1, 13, None]
    assert evaluate(month_number(*pair) for pair in pairs) == [2, 1, 0, 14, None]
    assert evaluate([month_start("DATE '2020-02-29'")]) == [day("02-01")]


def test_month_differences_are_exact_over_the_full_date_range(spark):
    start_dates_expr = "explode(array(DATE '0001-01-31', DATE '1903-02-28', DATE '2096-03-01', DATE '9999-12-31')) AS start"
    date_ranges_df = spark.range(9999 * 12).selectExpr(
        "add_months(DATE '0001-01-15', int(id)) AS day", start_dates_expr
    )
    expected_expr = "(year(day) - year(start)) * 12 + month(day) - month(start)"
    assert date_ranges_df.where(
        f"{months_apart('start', 'day')} <> {expected_expr}"
    ).isEmpty()


def test_rounding_matches_numpy_on_every_tie(spark):
    ties_df = spark.range(10_001).selectExpr(
        "(id + 0.5D) / 10000 AS tie", f"{round_half_even('tie', 4)} AS rounded"
    )
    actual_pdf = ties_df.toPandas()
    assert (actual_pdf.rounded == np.round(actual_pdf.tie, 4)).all()


def test_rounding_to_integers_uses_half_even(evaluate):
    assert evaluate(
        round_half_even(literal(value)) for value in (0.5, 1.5, 2.5, 4.5)
    ) == [0, 2, 2, 4]


def test_numeric_helpers_preserve_nulls(evaluate):
    assert evaluate(clip(value, 1, 13) for value in ("-4", "5", "99", "int(NULL)")) == [
        1,
        5,
        13,
        None,
    ]
    assert evaluate(
        zero_if_below(value) for value in ("1e-12", "1e-3", "double(NULL)")
    ) == [0, 1e-3, None]
    edge_cases = (float("nan"), float("inf"), float("-inf"), -1.7e308)
    assert evaluate(finite(literal(value)) for value in edge_cases) == [
        None,
        None,
        None,
        -1.7e308,
    ]


def test_sampling_hash_is_the_md5_prefix_of_seed_and_key(evaluate):
    expected = int(hashlib.md5(b"42:-17").hexdigest()[:15], 16)
    assert evaluate([sampling_hash("-17", 42), sampling_hash("'-17'", 42)]) == [
        expected,
        expected,
    ]


def test_sample_period_is_null_for_an_empty_or_null_range(evaluate):
    end_dates = map(date_literal, [day("02-05"), day("01-31"), None])
    assert evaluate(
        sample_period("12345L", "DATE '2020-02-01'", end) for end in end_dates
    ) == [day("02-01"), None, None]


@pytest.mark.parametrize(
    ("period", "end", "choices"),
    [
        ("month", "03-02", ["01-01", "02-01", "03-01"]),
        ("day", "02-01", ["01-30", "01-31", "02-01"]),
    ],
)
def test_sample_period_is_uniform_over_the_range(spark, period, end, choices):
    sample_expr = sample_period(
        sampling_hash("id", 42),
        period_start("DATE '2020-01-30'", period),
        date_literal(day(end)),
        period,
    )
    counts = Counter(
        row[0] for row in spark.range(3000).selectExpr(sample_expr).collect()
    )
    assert sorted(counts) == list(map(day, choices))
    assert all(900 < count < 1100 for count in counts.values())


def test_unknown_period_is_rejected():
    with pytest.raises(ValueError, match="period"):
        period_start("invoice_date", "fortnight")


def test_fold_is_the_same_for_numeric_and_string_keys(evaluate):
    assert (
        len(
            set(
                evaluate(
                    [assign_fold("123456789012L", 5), assign_fold("'123456789012'", 5)]
                )
            )
        )
        == 1
    )


def test_rates_and_months_are_decoded_by_target(evaluate):
    rates = [1.0, 0.4, 0.25, 7.0, 0.0, -0.2, 1e-30, float("nan")]
    decoded = evaluate(
        predicted_month(literal(rate), "collected_per_month") for rate in rates
    )
    assert decoded == [1, 2, 4, 1, None, None, None, None]
    months = [0.2, 2.5, 3.5, 1e19, float("inf")]
    assert evaluate(
        predicted_month(literal(month), "month_collected") for month in months
    ) == [1, 2, 4, None, None]


def test_only_plain_finite_decimals_parse_as_doubles(evaluate):
    valid_inputs = {
        "1": 1.0,
        " -2.50 ": -2.5,
        "+.5": 0.5,
        "3.": 3.0,
        "1E3": 1000.0,
        "2e-2": 0.02,
    }
    invalid_inputs = [
        "NaN",
        "Infinity",
        "-inf",
        "1e999",
        "1,5",
        "1d",
        "0x10",
        ".",
        "1 2",
        "\t1",
        "1\n",
        "١٢",
        "ten",
    ]
    actual = evaluate(
        csv_text.parse_typed_value(literal(text), "double")
        for text in [*valid_inputs, *invalid_inputs]
    )
    assert actual == [*valid_inputs.values(), *[None] * len(invalid_inputs)]


def test_only_valid_iso_dates_are_parsed(evaluate):
    valid_inputs = ["2020-02-29", "2020-02-29 23:59:59", "2020-02-29T10:11:12+14:00"]
    invalid_inputs = [
        "2021-02-29",
        "2020-2-9",
        "29/02/2020",
        " 2020-02-29",
        "2020-13-01",
        "0000-01-01",
        "2020",
    ]
    actual = evaluate(
        csv_text.parse_typed_value(literal(text), "date")
        for text in [*valid_inputs, *invalid_inputs]
    )
    assert actual == [day("02-29")] * len(valid_inputs) + [None] * len(invalid_inputs)
