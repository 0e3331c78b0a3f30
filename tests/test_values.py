"""Tests for parsing numbers, timestamps and customer IDs, and for summing monetary amounts."""

import math
from datetime import datetime
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql import functions as F

from tests import by_hand
from tests.comparing import collect_rows
from tillbook.functions.dates import Period
from tillbook.functions.money import exact_sum, round_to_cents
from tillbook.functions.sql_text import sql_string
from tillbook.functions.values import read_customer, read_instant, read_number
from tillbook.operators.cleaning import stringify_keys

# Synthetic test values; many are intentionally malformed.
NUMBERS = [
    "6",
    "-6",
    "+6",
    "6.0",
    "3.",
    ".85",
    "1.5E1",
    " 2 ",
    "007.9",
    "-0.5",
    "1e20",
    "1e-999",
    "1d",
    "2f",
    "2,50",
    "0x10",
    "0x1p3",
    "inf",
    "Infinity",
    "NAN",
    "1e999",
    "",
    " ",
    ".",
    "1e",
    "1 2",
    "\t1",
    "1\n",
    "١٢",
    "1_000",
    None,
]
TIMESTAMPS = [
    "2010-12-01",
    "2010-12-01 08:26:00",
    "2010-12-01 08:26:00.5",
    "2012-02-29 23:59:59.999999",
    "2011-03-13 02:30:00",
    "2011-02-29",
    "2010-12-01 24:00:00",
    "2010-12-01 23:59:60",
    "0000-01-01",
    "2010-12-01T08:26:00",
    "2010-12-01 08:26",
    "2010-12-01 08:26:00.1234567",
    "2010-12-1",
    "2010",
    " 2010-12-01",
    "2010-12-01\n",
    "2010-12-01 08:26:00Z",
    "08:26:00",
    "now",
    "",
    None,
]


def parse_all(spark, parser, raw_values):
    df = spark.createDataFrame([(text,) for text in raw_values], "`raw text` string")
    return [value for (value,) in collect_rows(df.select(parser("raw text")))]


def generate_mutations(raw_values, alphabet):
    """Return the inputs plus random variants with one character inserted or replaced."""
    rng = Random(3)
    variants = list(raw_values)
    for text in [text for text in raw_values if text] * 30:
        pos = rng.randrange(len(text))
        variants.append(
            text[:pos] + rng.choice(alphabet) + text[pos + rng.randrange(2) :]
        )
    return variants


def test_parses_numbers(spark):
    raw_values = generate_mutations(NUMBERS, "0159.+-eE dx")
    assert parse_all(spark, read_number, raw_values) == [
        by_hand.parse_number(text) for text in raw_values
    ]


def test_parses_customer_ids(spark):
    assert parse_all(spark, read_customer, NUMBERS) == [
        by_hand.parse_customer_id(text) for text in NUMBERS
    ]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_parses_timestamps_as_utc_regardless_of_session_time_zone(
    spark, configure, zone
):
    configure("spark.sql.session.timeZone", zone)
    raw_values = generate_mutations(TIMESTAMPS, "01239-:. T")
    assert parse_all(spark, read_instant, raw_values) == [
        by_hand.parse_timestamp(text) for text in raw_values
    ]


def test_timestamp_parsing_falls_back_to_additional_formats(spark, configure):
    configure("spark.sql.session.timeZone", "Asia/Tokyo")
    raw_values = ["12/1/2010 8:26", "2010-12-01 08:26:00", "01.12.2010"]
    actual = parse_all(
        spark, lambda column: read_instant(column, ["M/d/yyyy H:mm"]), raw_values
    )
    assert actual == [datetime(2010, 12, 1, 8, 26), datetime(2010, 12, 1, 8, 26), None]


@pytest.mark.parametrize("partitions", [1, 7])
def test_exact_sum_is_independent_of_row_order(spark, partitions):
    rng = Random(1)
    amounts = [
        rng.randrange(-50, 999) * rng.randrange(99999) / 1000 for _ in range(3000)
    ]
    amounts += [9e14, 4e-7, -6e-7]
    rows = [(amount,) for amount in (*amounts, math.nan, -math.inf, None)]
    df = spark.createDataFrame(rows, "sales_amount double").repartition(partitions)
    assert df.agg(exact_sum()).first()[0] == sum(round(Decimal(a), 6) for a in amounts)


def test_round_to_cents_rounds_half_up(spark):
    df = spark.createDataFrame([(1.005,)], "sales_amount double")
    assert df.agg(round_to_cents(exact_sum())).first()[0] == 1.01


def test_sql_string_round_trips_special_characters(spark):
    text = "it's \\ \\n ${spark.app.name} {x} \n ü"
    assert spark.range(1).select(F.expr(sql_string(text))).first()[0] == text


def test_period_rejects_end_before_start():
    with pytest.raises(ValueError, match="before its start"):
        Period.of("2011-01-02", "2011-01-01")


@pytest.mark.parametrize(
    ("amounts", "total"),
    [
        ([0.0078125], Decimal("0.007813")),
        ([-0.0078125, float("nan"), float("-inf"), None], Decimal("-0.007813")),
        ([1e20, 0.25], Decimal("100000000000000000000.25")),
        ([1e300, 5.0], None),
    ],
)
def test_exact_sum_rounds_half_away_from_zero_and_includes_all_finite_amounts(
    spark, amounts, total
):
    df = spark.createDataFrame(zip(amounts), "sales_amount double")
    assert df.agg(exact_sum()).first()[0] == total


def test_stringify_keys_uses_plain_decimal_notation(spark):
    rows = [(536365, 12345678.0), (None, 1.5), (-1, float("nan")), (2, None)]
    keys_df = stringify_keys(
        spark.createDataFrame(rows, "invoice_no long, stock_code double")
    )
    expected = [("536365", "12345678"), (None, "1.5"), ("-1", "NaN"), ("2", None)]
    assert [tuple(row) for row in keys_df.collect()] == expected
