from __future__ import annotations

import random
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from pyspark.sql.functions import array, avg, coalesce, col, lit, unix_seconds, when
from pyspark.sql.types import DateType, DecimalType, IntegerType, LongType, StringType

from careledger.domain import BILLED_FLOOR
from careledger.functions import utc
from careledger.functions.cells import parse_cell
from careledger.functions.derived import (
    age_band,
    is_at_floor,
    billed_band,
    calendar_fields,
)
from careledger.functions.draws import bernoulli_draw
from careledger.functions.exact import rounded_ratio
from careledger.functions.json_values import decode_strict_object, string_or_null


def evaluate(spark, data_type, values, build_expr):
    df = spark.createDataFrame([(value,) for value in values], f"x {data_type}")
    return dict(
        zip(values, (row[0] for row in df.select(build_expr(col("x"))).collect()))
    )


@pytest.mark.parametrize("places", [1, 2, 6])
def test_rounded_ratio_rounds_exact_value_half_away_from_zero(spark, places):
    rng = random.Random(1)
    pairs = [
        (Decimal(rng.randint(-(10**6), 10**6)) / 100, rng.choice([1, 2, 8, 40, 333]))
        for _ in range(300)
    ]
    pairs += [(Decimal("1.15"), 1), (Decimal("-0.01"), 999)]
    pairs += [(Decimal(499_999_999), 10**10), (Decimal(9 * 10**27), 10**9)]
    with localcontext(prec=60):
        expected = {
            pair: float(
                (pair[0] / pair[1]).quantize(Decimal(10) ** -places, ROUND_HALF_UP)
            )
            for pair in pairs
        }
    expected |= {(Decimal(1), 0): None, (None, 3): None}
    data_type = "struct<a: decimal(32,2), b: bigint>"
    assert (
        evaluate(
            spark,
            data_type,
            list(expected),
            lambda x: rounded_ratio(x["a"], x["b"], places),
        )
        == expected
    )


@pytest.mark.parametrize(
    ("data_type", "expected"),
    [
        (
            StringType(),
            {" a ": " a ", "nan": "nan", "\t": "\t", "NaN": None, "  ": None, "": None},
        ),
        (
            IntegerType(),
            {
                " 42 ": 42,
                "42.7": 42,
                "-42.7": -42,
                "4.2e1": 42,
                "007": 7,
                ".5": 0,
                "0." + "9" * 40: 0,
            },
        ),
        (
            IntegerType(),
            dict.fromkeys(
                [
                    "12,400",
                    "30d",
                    "Infinity",
                    "2147483648",
                    "1e400",
                    "\t4",
                    "4\n",
                    ".",
                    "e5",
                ]
            ),
        ),
        (
            LongType(),
            {
                str(2**63 - 1): 2**63 - 1,
                f"{2**63 - 1}.9": 2**63 - 1,
                str(2**63): None,
                "1e-999999999": 0,
            },
        ),
        (
            DecimalType(6, 2),
            {
                "0.125": Decimal("0.13"),
                "-0.125": Decimal("-0.13"),
                "9999.995": None,
                "1e999999": None,
            },
        ),
        (
            DateType(),
            {
                "2024-3-5": date(2024, 3, 5),
                "2023-02-29": None,
                "2024-03-05 ": None,
                "0000-01-01": None,
            },
        ),
    ],
)
def test_parse_cell_returns_typed_value_or_null(spark, data_type, expected):
    assert (
        evaluate(spark, "string", list(expected), lambda x: parse_cell(x, data_type))
        == expected
    )


def test_bands_include_lower_bound(spark):
    amounts = {
        4999.99: "<5k",
        5000.0: "5k-15k",
        15000.0: "15k-30k",
        30000.0: "30k+",
        None: None,
    }
    ages = {17: "0-17", 18: "18-34", 35: "35-49", 64: "50-64", 65: "65+"}
    assert evaluate(spark, "double", list(amounts), billed_band) == amounts
    assert evaluate(spark, "int", list(ages), age_band) == ages


def test_is_at_floor_applies_relative_tolerance(spark):
    expected = {500.0: True, 500.005: True, 499.995: True, 500.01: False, 499.99: False}
    assert (
        evaluate(
            spark, "double", list(expected), lambda x: is_at_floor(x, BILLED_FLOOR)
        )
        == expected
    )


def test_calendar_fields_use_iso_weeks_starting_on_monday(spark):
    def get_week_and_day(x):
        return array(*map(calendar_fields(x).get, ("week_of_year", "day_of_week")))

    expected = {
        date(2024, 12, 29): [52, 6],
        date(2024, 12, 30): [1, 0],
        date(2021, 1, 1): [53, 4],
    }
    assert evaluate(spark, "date", list(expected), get_week_and_day) == expected


def test_timestamp_arithmetic_ignores_session_time_zone(spark):
    leap_day_ts = lit(datetime(2024, 2, 29, 0, 45, tzinfo=UTC))
    exprs = [
        unix_seconds(utc.floor_timestamp(leap_day_ts, utc.HOUR)),
        unix_seconds(utc.add_utc_months(leap_day_ts, -24)),
    ]
    hour_start, two_years_earlier, day = (
        spark.range(1).select(*exprs, utc.utc_date(leap_day_ts)).first()
    )
    assert hour_start == datetime(2024, 2, 29, tzinfo=UTC).timestamp()
    assert two_years_earlier == datetime(2022, 2, 28, 0, 45, tzinfo=UTC).timestamp()
    assert day == date(2024, 2, 29)


def test_strict_decode_accepts_only_a_single_complete_json_object(spark):
    def extract_text(x):
        decoded = decode_strict_object(x, "a: variant")
        return when(
            decoded.isNotNull(), coalesce(string_or_null(decoded["a"]), lit("no text"))
        )

    expected = {
        ' {"\\u0061" : "x"} ': "x",
        '{"a": 5}': "no text",
        '{"a": null}': "no text",
        "{}": "no text",
    }
    expected |= dict.fromkeys(
        [
            "",
            "[]",
            "null",
            '{"a": "x"',
            '{"a": "x"} b',
            "{},{}",
            "{}]",
            "{'a': 1}",
            '{"a": NaN}',
        ]
    )
    assert evaluate(spark, "string", list(expected), extract_text) == expected


def test_bernoulli_draws_match_probability_and_are_independent(spark):
    first = bernoulli_draw("id", 0.45, "first")
    second = bernoulli_draw("id", 0.55, "second")
    observed_rates = (
        spark.range(100_000)
        .agg(*[avg(draw.cast("int")) for draw in (first, second, first & second)])
        .first()
    )
    assert list(observed_rates) == pytest.approx([0.45, 0.55, 0.45 * 0.55], abs=0.006)
