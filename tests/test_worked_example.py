"""End-to-end tests on 14 synthetic lines, from daily file to reports, with hand-computed results."""

from datetime import date

import pytest
from pyspark.errors import PySparkException

from tests.building import daily, make_raw_line, create_raw_df, write_folder
from tests.comparing import collect_rows
from tillbook.functions.dates import Period
from tillbook.jobs.loading import append_fact
from tillbook.operators import cleaning, profiling, reports
from tillbook.operators.marts import DAILY_SUMMARY, WEEKDAY_PATTERN, register_marts
from tillbook.sources.landing import read_landing
from tillbook.storage import checkpoint

CSV_CONTENT = b"""InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country
1001,10A,MUG,6,2010-12-01 08:00:00,2.5,17001.0,United Kingdom
1001,10A,MUG,6,2010-12-01 08:00:00,2.5,17001.0,United Kingdom
1002,9,"7"" FRAME, RED ",2,2010-12-01 09:00:00,5.0,,United Kingdom
1003,10A,MUG LARGE,4,2010-12-01 10:00:00,1.25,17002.0,France
C1004,10A,MUG,-6,2010-12-01 11:00:00,2.5,17001.0,United Kingdom
1005,20,,3,2010-12-01 12:00:00,0.0,,Germany
1006,20,LAMP,-2,2010-12-02 08:00:00,4.0,17003.0,France
1007,20,LAMP,-2,2010-12-02 09:00:00,-4.0,17003.9,France
1008,20,LAMP,many,2010-12-02 10:00:00,4.0,17003.0,France
1009,20,LAMP,1,unknown,4.0,17003.0,France
1010,20,LAMP,1,2010-12-02 11:00:00,NaN,17003.0,France
c1011,30,NA,1,2010-12-05 10:00:00,7.0,,Germany
1012,30,BAG,1,2011-02-28 00:00:00,3.0,17001.0,United Kingdom
1013,30,BAG,1,2011-02-28 09:00:00,3.0,17001.0,United Kingdom
"""


@pytest.fixture(scope="module")
def lines(spark, tmp_path_factory):
    landing_dir = write_folder(
        tmp_path_factory.mktemp("example"), {daily("shop"): CSV_CONTENT}
    )
    return checkpoint(read_landing(spark, landing_dir))


def collect_invoice_numbers(df):
    return sorted(row.invoice_no for row in df.collect())


def test_period_ends_at_midnight_unless_whole_end_day_is_set(lines):
    invoices_to_midnight = collect_invoice_numbers(
        cleaning.filter_period(lines, Period.of("2010-12-05", "2011-02-28"))
    )
    whole_day_period = Period.of("2010-12-05", "2011-02-28", whole_end_day=True)
    assert invoices_to_midnight == ["1012", "c1011"]
    assert collect_invoice_numbers(cleaning.filter_period(lines, whole_day_period)) == [
        "1012",
        "1013",
        "c1011",
    ]


def test_cleaning_drops_cancellations_and_incomplete_lines_only(lines):
    cleaned_df = cleaning.clean_transactions(lines)
    assert (
        collect_invoice_numbers(cleaned_df)
        == "1001 1001 1002 1003 1005 1006 1007 1012 1013 c1011".split()
    )
    assert cleaned_df.where("invoice_no = '1007'").first().customer_id == "17003"


def test_profiling_counts_anomalies_missing_values_and_rows_per_weekday(lines):
    assert collect_rows(profiling.anomaly_counts(lines)) == [(3, 2, 1, 1)]
    assert collect_rows(profiling.missing_profile(lines).drop("missing_rate"))[:4] == [
        ("customer_id", 3, "21.4%", 1),
        ("description", 2, "14.3%", 2),
        ("unit_price", 1, "7.1%", 3),
        ("country", 0, "0.0%", 4),
    ]
    weekday_counts = [
        count for *_, count in collect_rows(profiling.weekday_row_counts(lines))
    ]
    assert weekday_counts == [2, None, 6, 4, None, None, 1]


def test_mart_views_are_sorted_and_reflect_later_loads(spark, lines, warehouse):
    register_marts(spark, warehouse.fact_table().name, warehouse.namespace)
    assert append_fact(warehouse, cleaning.clean_transactions(lines)) == 10
    assert collect_rows(spark.table(f"{warehouse.namespace}.v_daily_summary")) == [
        (date(2010, 12, 1), "United Kingdom", 40.0, 14, 2, 1),
        (date(2010, 12, 1), "France", 5.0, 4, 1, 1),
        (date(2010, 12, 2), "France", 8.0, -2, 1, 1),
        (date(2010, 12, 5), "Germany", 7.0, 1, 1, 0),
        (date(2011, 2, 28), "United Kingdom", 6.0, 2, 2, 1),
    ]
    assert collect_rows(spark.table(f"{warehouse.namespace}.v_weekday_pattern")) == [
        ("Sunday", 1, 7.0, 1),
        ("Monday", 2, 6.0, 2),
        ("Wednesday", 4, 45.0, 3),
        ("Thursday", 5, 8.0, 1),
    ]


def test_reports_aggregate_sales_by_day_weekday_and_country(lines):
    fact_df = cleaning.clean_transactions(lines)
    daily_df = DAILY_SUMMARY.with_exact_amount(fact_df)
    weekday_df = WEEKDAY_PATTERN.with_exact_amount(fact_df)
    assert [total for *_, total in collect_rows(reports.daily_totals(daily_df))] == [
        45.0,
        8.0,
        7.0,
        6.0,
    ]
    assert [row[2] for row in collect_rows(reports.weekday_report(weekday_df))] == [
        7.0,
        6.0,
        45.0,
        8.0,
    ]
    assert collect_rows(reports.top_countries(daily_df, limit=2)) == [
        ("United Kingdom", 46.0, 4, 1),
        ("France", 13.0, 2, 2),
    ]


def test_quartiles_are_interpolated(spark):
    raw_df = create_raw_df(
        spark,
        [make_raw_line(quantity=q, unit_price="free") for q in ("1", "2", "3.0", "10")],
    )
    stats_by_column = {
        row[0]: row[1:] for row in collect_rows(profiling.describe_numeric(raw_df))
    }
    assert stats_by_column["quantity"][3:] == (1.0, 1.75, 2.5, 4.75, 10.0)
    assert stats_by_column["unit_price"] == (0, *[None] * 7)


def test_strict_parsing_error_includes_invalid_value(spark):
    raw_df = create_raw_df(spark, [make_raw_line(invoice_ts="soon", customer_id="abc")])
    with pytest.raises(PySparkException, match="unreadable invoice_ts: soon"):
        cleaning.coerce_timestamp(raw_df, strict=True).collect()
    with pytest.raises(PySparkException, match="unreadable customer_id: abc"):
        cleaning.normalize_customer_id(raw_df).collect()
