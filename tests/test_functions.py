"""Boundary tests for the calendar, text normalization and data cleansing rules."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from starwright.functions import text
from starwright.functions.dates import (
    Calendar,
    add_hours,
    timestamp_ntz_literal,
    hours_between,
)
from starwright.functions.measures import is_mean_out_of_range
from starwright.functions.shipping import encode_status, shipping_cost, shipping_rate
from starwright.model import rules
from starwright.operators.frames import literal_table
from starwright.operators.repairs import fill_missing
from starwright.plans.cleansing import clean_durations, clean_products, clean_stock
from starwright.plans.dimensions import dim_date
from tests.support import assert_rows, collect_column


def evaluate(spark, *columns):
    return tuple(spark.range(1).select(*columns).first())


def test_calendar_spans_one_year_back_to_four_years_ahead():
    assert Calendar.around(datetime(2025, 1, 1, 8)) == Calendar(
        date(2024, 1, 1), date(2029, 1, 1)
    )
    assert Calendar.around(date(2024, 2, 29)) == Calendar(
        date(2023, 2, 28), date(2028, 2, 29)
    )


def test_date_dimension_matches_python_reference(spark):
    calendar = Calendar(date(1999, 1, 1), date(2029, 1, 1))
    expected, week = [], 0
    for day_offset in range(calendar.day_count):
        day = calendar.first_day + timedelta(day_offset)
        week = 1 if (day.month, day.day) == (1, 1) else week + (day.isoweekday() == 7)
        quarter = (day.month + 2) // 3
        is_holiday = f"{day:%m-%d}" in ("01-01", "05-01", "07-20", "12-25")
        expected.append(
            (
                day_offset + 1,
                day,
                day.year,
                quarter,
                day.month,
                f"{day:%B}",
                week,
                day.day,
            )
            + (
                day.isoweekday() % 7 + 1,
                f"{day:%A}",
                is_holiday,
                f"Trimestre {quarter} de {day.year}",
            )
        )
    assert max(row[6] for row in expected) == 54
    assert_rows(dim_date(spark, calendar), expected)


def test_date_dimension_accepts_custom_names_and_holidays(spark):
    sunday = date(2024, 2, 4)
    row = dim_date(
        spark,
        Calendar(sunday, sunday),
        [(2, 4)],
        ["enero", "febrero"],
        ["domingo", "lunes"],
    ).first()
    assert (row.month_name, row.weekday_name, row.is_holiday) == (
        "febrero",
        "domingo",
        True,
    )


def test_hour_arithmetic_ignores_dst_in_session_time_zone(spread_out):
    start = timestamp_ntz_literal(datetime(2024, 3, 10, 0, 30))
    end = timestamp_ntz_literal(datetime(2024, 3, 10, 2, 45))
    actual = evaluate(
        spread_out,
        hours_between(start, end),
        hours_between(end, start),
        add_hours(start, lit(2)),
    )
    assert actual == (2, -2, datetime(2024, 3, 10, 2, 30))


@pytest.mark.parametrize(
    ("function", "examples"),
    [
        (
            text.standard_category,
            {
                "ELECTRONICS": "Electrónicos",
                "Electrónica": "Electrónica",
                "mobile phone": "Muebles",
                "MÓVILES": "Celulares",
                None: None,
            },
        ),
        (
            text.standard_city,
            {
                "CALI ": "Cali",
                " cali": " cali",
                "Calima": "Calima",
                "Cartago": "Cartagena",
            },
        ),
        (
            text.normalize_phone,
            {"+57 (1) 555-01.2": "+571555012", "( )": "", None: None},
        ),
        (text.normalize_email, {" ÑU@Example.com ": " ñu@example.com "}),
        (text.text_key, {" Á  ": " á", "a\t": "a\t", "a ": "a "}),
        (text.filled_key, {"  ": None, "": None, "A ": "a"}),
        (
            text.assign_region,
            {"BOGOTÁ ": "Andina", "Bogota": "Otra", "cali": "Pacífica", None: "Otra"},
        ),
        (
            encode_status,
            {
                "ENTREGADO ": 3,
                "En tránsito": 2,
                "Retrasado": 1,
                "Cancelado": 1,
                None: 1,
            },
        ),
    ],
)
def test_text_rules(spark, function, examples):
    input_df = literal_table(spark, [(value,) for value in examples], "given string")
    assert dict(input_df.select("given", function("given")).collect()) == examples


def test_shipping_cost_matches_rate_card(spark):
    orders = [
        ("express ", 24),
        ("Estándar", 24),
        (None, 24),
        ("Express", None),
        ("Express", 2**31 - 1),
    ]
    priced_df = literal_table(
        spark, orders, "ship_method string, estimated_hours int"
    ).withColumns(shipping_rate())
    assert collect_column(priced_df, shipping_cost()) == [
        44_000,
        22_000,
        22_000,
        None,
        (2**31 + 19) * 1000,
    ]


@pytest.mark.parametrize(
    ("clean", "schema", "examples"),
    [
        (
            clean_products,
            "category string, price decimal(18,2)",
            {
                ("electronics", Decimal("999.99")): ("Electrónicos", 50_000),
                ("ELECTRÓNICOS ", Decimal(1)): ("ELECTRÓNICOS ", 50_000),
                ("Electrónicos", Decimal(1000)): ("Electrónicos", 1000),
                ("Ropa", Decimal(1)): ("Ropa", 1),
                ("Ropa", Decimal(10_000_000)): ("Ropa", 10_000_000),
                (None, Decimal("10000000.01")): (None, 5_000_000),
            },
        ),
        (
            clean_stock,
            "quantity int",
            {(-1,): (0,), (1000,): (1000,), (1001,): (100,), (None,): (None,)},
        ),
        (
            clean_durations,
            "estimated_hours int, actual_hours int",
            {
                (168, 240): (168, 240),
                (169, 241): (72, 72),
                (10, 0): (10, 10),
                (200, None): (72, None),
                (None, 0): (None, None),
            },
        ),
    ],
)
def test_cleansing_replaces_only_out_of_range_values_and_is_idempotent(
    spark, clean, schema, examples
):
    df = literal_table(spark, examples, schema)
    assert clean(df).dtypes == df.dtypes
    assert_rows(clean(df), list(examples.values()))
    assert_rows(clean(clean(df)), list(examples.values()))


def test_fill_missing_replaces_only_nulls(spark):
    df = literal_table(spark, [(None, None), ("", 0)], "name string, size int")
    assert_rows(fill_missing(df, {"name": "?", "size": -1}), [("?", -1, 2), ("", 0, 0)])


def test_mean_range_check_does_not_round(spark):
    row_count = 10**12
    totals = [
        (10_000 * row_count, row_count),
        (Decimal(10_000 * row_count) - Decimal("0.01"), row_count),
        (10**7, 1),
        (None, 0),
    ]
    totals_df = literal_table(spark, totals, "total decimal(38,2), n bigint")
    assert collect_column(
        totals_df, is_mean_out_of_range("total", "n", *rules.MEAN_TOTAL_BOUNDS)
    ) == [False, True, False, False]
