from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, IntegerType, LongType

from tests.deliveries import day
from tillroll.functions.dates import calendar_features, date_key, week_ending
from tillroll.functions.measures import growth_pct
from tillroll.functions.money import from_cents, to_cents
from tillroll.functions.text import full_name, null_if_token, parse_value
from tillroll.runtime import create_local_df


def evaluate(spark, expression, values, data_type="string") -> list:
    df = create_local_df(spark, [(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(expression).collect()]


def test_calendar_features_match_python_datetime(spark):
    days = [day(offset) for offset in range(-3, 370)]
    features = F.array(*calendar_features("value").values())
    assert evaluate(spark, features, days, "date") == [
        [d.weekday(), d.day, d.month, (d.month + 2) // 3, d.year, int(d.weekday() >= 5)]
        for d in days
    ]


def test_week_ending_returns_monday_on_or_after_date(spark):
    assert evaluate(spark, week_ending("value"), [day(0), day(1), day(6)], "date") == [
        day(0),
        day(7),
        day(7),
    ]


def test_date_key_uses_yyyymmdd_format(spark):
    assert evaluate(spark, date_key("value"), [date(2024, 2, 9), None], "date") == [
        20240209,
        None,
    ]


def test_summing_cents_avoids_floating_point_error(spark):
    prices_df = spark.range(100_000).select(F.lit(4.35).alias("value"))
    exact_sum, float_sum = prices_df.agg(
        from_cents(F.sum(to_cents(F.col("value")))), F.sum("value")
    ).first()
    assert exact_sum == 435_000
    assert float_sum != 435_000


def test_growth_pct_is_null_for_non_positive_base(spark):
    assert evaluate(spark, growth_pct(F.lit(6), F.col("value")), [4, 0, -4], "int") == [
        50.0,
        None,
        None,
    ]


def test_null_if_token_replaces_only_exact_matches(spark):
    texts = ["", "N/A", "#N/A N/A", "None", "none", " NA", "NAN"]
    text_col = F.col("value")
    assert evaluate(spark, null_if_token(text_col), texts) == [
        None,
        None,
        None,
        None,
        "none",
        " NA",
        "NAN",
    ]
    assert evaluate(
        spark, null_if_token(text_col, keep=["None"]), ["None", "NULL"]
    ) == ["None", None]


def test_full_name_is_null_only_when_both_parts_are_null(spark):
    names = [("Ada", "Moss"), (None, "Moss"), ("", "Moss"), (None, None)]
    df = create_local_df(spark, names, "first_name string, last_name string").select(
        full_name()
    )
    assert [row[0] for row in df.collect()] == ["Ada Moss", "Moss", " Moss", None]


@pytest.mark.parametrize(
    ("data_type", "fitting", "unfit"),
    [
        (
            LongType(),
            {"007": 7, str(-(2**63)): -(2**63)},
            [str(2**63), "+7", " 7", "7\n", "7.0", "٧", "2E3"],
        ),
        (IntegerType(), {"-3": -3}, [str(2**31)]),
        (
            DoubleType(),
            {"-2.50": -2.5, "3": 3.0},
            [".5", "5.", "1e3", "1d", "Infinity", "9" * 400],
        ),
        (
            DateType(),
            {"2024-02-29": date(2024, 2, 29)},
            ["2023-02-29", "2024-1-1", "2024-01-01 10:00"],
        ),
    ],
)
def test_parse_value_enforces_strict_formats(spark, data_type, fitting, unfit):
    parsed = evaluate(spark, parse_value(F.col("value"), data_type), [*fitting, *unfit])
    assert parsed == [*fitting.values(), *[None] * len(unfit)]
