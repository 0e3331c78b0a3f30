"""Sketch estimates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import timedelta

import pytest

from tests import by_hand
from tests.comparing import assert_same_rows, collect_rows, read_table_rows
from tillbook.operators.sketches import QUANTILES, approx_frequent_values
from tillbook.plans import customers, profiling
from tillbook.schema import NUMERIC_FIELDS, RAW_FIELDS, TEXT_FIELDS


@pytest.fixture(params=["odd_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def approx_count(values):
    return pytest.approx(len(values), rel=0.05, abs=2) if values else 0


def test_approx_quantiles_are_within_rank_error(spark, data_dir):
    groups = {}
    for row in read_table_rows(data_dir, "invoice_lines"):
        for column in NUMERIC_FIELDS:
            if (value := by_hand.parse_number(row[column])) is not None:
                groups.setdefault((column, row["file_date"]), []).append(value)
                groups.setdefault((column, None), []).append(value)
    summary_rows = collect_rows(profiling.approx_describe_numeric(spark, data_dir))
    stats_by_key = {row[:2]: row[2:] for row in summary_rows}
    assert stats_by_key.keys() == groups.keys()
    for key, (count, min_value, *estimates, max_value) in stats_by_key.items():
        values = sorted(groups[key])
        assert (count, min_value, max_value) == (len(values), values[0], values[-1])
        assert estimates == sorted(estimates)
        for quantile, estimate in zip(QUANTILES.values(), estimates, strict=True):
            assert estimate in values
            assert bisect_left(values, estimate) <= (quantile + 0.005) * count
            assert bisect_right(values, estimate) >= (quantile - 0.005) * count


def test_approx_column_cardinality_is_within_tolerance(spark, data_dir):
    lines = read_table_rows(data_dir, "invoice_lines")
    assert sorted(
        collect_rows(profiling.approx_column_cardinality(spark, data_dir))
    ) == [
        (
            field,
            sum(row[field] is not None for row in lines),
            approx_count(by_hand.distinct(lines, field)),
        )
        for field in sorted(RAW_FIELDS)
    ]


@pytest.mark.parametrize("folder", ["odd_dir", "small_dir"])
def test_frequent_values_are_exact_within_sketch_capacity(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = []
    lines = read_table_rows(data_dir, "invoice_lines")
    for field in TEXT_FIELDS:
        counts = Counter(row[field] for row in lines if row[field] is not None)
        total = counts.total()
        expected += [
            (field, value, n, total) for value, n in counts.items() if 200 * n >= total
        ]
    assert_same_rows(profiling.approx_frequent_values(spark, data_dir), expected)


def test_frequent_values_are_detected_when_cardinality_exceeds_sketch_capacity(spark):
    value_expr = """CASE WHEN id >= 400000 THEN NULL WHEN id % 200 = 0 THEN 'just enough'
                    WHEN id % 256 = 1 THEN 'too rare' WHEN id < 40000 THEN 'early'
                    ELSE string(id) END"""
    df = spark.range(0, 500_000, numPartitions=7).selectExpr(
        f"{value_expr} AS x", "string(NULL) AS y"
    )
    exact_counts = dict(df.where("x > 'a'").groupBy("x").count().collect())
    assert sorted(collect_rows(approx_frequent_values(df, ["x", "y"]))) == [
        ("x", value, pytest.approx(exact_counts[value], abs=200), 400_000)
        for value in ("early", "just enough")
    ]


def test_counts_distinct_customers_and_invoices_per_period(spark, data_dir):
    truncate_by_grain = {
        "day": lambda day: day,
        "week": lambda day: day - timedelta(day.weekday()),
        "month": lambda day: day.replace(day=1),
        "all": lambda day: None,
    }
    groups = {}
    for row in by_hand.filter_sales(read_table_rows(data_dir, "fact_lines")):
        for grain, truncate_date in truncate_by_grain.items():
            key = grain, truncate_date(row["invoice_ts"].date()), row["country"]
            groups.setdefault(key, []).append(row)
    actual = collect_rows(customers.approx_unique_customers(spark, data_dir))
    assert {row[:3]: row[3:] for row in actual} == {
        key: (
            len(rows),
            *(
                approx_count(by_hand.distinct(rows, c))
                for c in ("customer_id", "invoice_no")
            ),
        )
        for key, rows in groups.items()
    }
