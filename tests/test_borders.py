"""Tests for tie-breaking and boundary cases in reports, using hand-computed expected results."""

from datetime import date, datetime

import pytest

from tests.building import make_raw_line, make_sale, write_parquet
from tests.comparing import assert_same_rows
from tillbook.plans import named_queries
from tillbook.schema import TABLE_SCHEMAS


@pytest.fixture
def query(spark, tmp_path):
    """Return a function that runs a named query against only the given tables."""

    def run_query(name, **tables):
        for table, rows in tables.items():
            write_parquet(tmp_path / f"{table}.parquet", rows, TABLE_SCHEMAS[table])
        return named_queries()[name].run(spark, str(tmp_path))

    return run_query


def december(day):
    return date(2010, 12, day)


def make_december_sale(amount, day=1, **overrides):
    return make_sale(
        str(december(day)), quantity=1, unit_price=float(amount), **overrides
    )


def make_product_master(*products):
    return [
        {"stock_code": code, "description": description}
        for code, description in products
    ]


def test_cancellation_matches_latest_sale_with_ties_broken_by_max_invoice_string(query):
    lines = [
        make_raw_line(invoice_no="10", quantity="50"),
        make_raw_line(invoice_no="9", quantity="2"),
        make_raw_line(invoice_no="9", quantity="3"),
        make_raw_line(invoice_no="99", invoice_ts="2010-12-01 08:00:01"),
        make_raw_line(invoice_no="C1", quantity="-3", customer_id="017001"),
        make_raw_line(invoice_no="C2", quantity="-4"),
        make_raw_line(invoice_no="C3", invoice_ts="2010-12-01 07:59:59"),
        make_raw_line(invoice_no="C4", customer_id=None),
    ]
    result_df = query("match_cancellations", invoice_lines=lines)
    assert_same_rows(
        result_df.select(
            "invoice_no", "sale_invoice_no", "sale_quantity", "exceeds_sale"
        ),
        [
            ("C1", "9", 3.0, False),
            ("C2", "9", 3.0, True),
            ("C3", *[None] * 3),
            ("C4", *[None] * 3),
        ],
    )


def test_net_sales_subtract_cancellations_regardless_of_sign(query):
    lines = [
        make_raw_line(invoice_no=None),
        make_raw_line(quantity="-1"),
        make_raw_line(invoice_no="C1", quantity="-8"),
    ]
    lines += [
        make_raw_line(invoice_no="C2", quantity="2"),
        make_raw_line(invoice_no="c3", country=None),
    ]
    assert_same_rows(
        query("net_sales_by_day_country", invoice_lines=lines).drop("invoice_date"),
        [("France", 15.0, 25.0, 2, -10.0), (None, 15.0, 0.0, 0, 15.0)],
    )


def test_rollup_counts_multi_country_invoice_once(query):
    fact_rows = [
        make_december_sale(1),
        make_december_sale(3, country="Spain", customer_id=None),
        make_december_sale(0, invoice_no="free"),
    ]
    assert_same_rows(
        query("sales_rollup", fact_lines=fact_rows)
        .where("month_start IS NULL")
        .drop("month_start"),
        [
            ("country", "France", 1.0, 0.0, 1, 1, 1.0),
            ("country", "Spain", 3.0, 1.0, 1, 0, 3.0),
            ("all", None, 4.0, 0.75, 1, 1, 4.0),
        ],
    )


def test_prior_week_sales_are_null_for_non_trading_day_and_zero_for_inactive_country(
    query,
):
    fact_rows = [
        make_december_sale(2, 1),
        make_december_sale(1, 2, country="Spain"),
        make_december_sale(4, 8),
        make_december_sale(8, 9),
        make_december_sale(16, 10),
    ]
    assert_same_rows(
        query("country_sales_trend", fact_lines=fact_rows)
        .where("country = 'France'")
        .drop("country"),
        [
            (december(1), 2.0, 2.0, 2.0, None, None),
            (december(2), 0.0, 2.0, 2.0, None, None),
            (december(8), 4.0, 4.0, 6.0, 2.0, 2.0),
            (december(9), 8.0, 12.0, 14.0, 0.0, None),
            (december(10), 16.0, 28.0, 30.0, None, None),
        ],
    )


def test_invoice_totals_use_lexicographic_min_customer_and_country(query):
    fact_rows = [
        make_december_sale(1, customer_id="9"),
        make_december_sale(2, 2, customer_id="10", country="Zambia"),
    ]
    fact_rows += [
        make_december_sale(4, customer_id=None, stock_code="2"),
        make_december_sale(-8, 3, country="Albania"),
    ]
    timestamps = datetime(2010, 12, 1), datetime(2010, 12, 2)
    result_df = query("invoice_totals", fact_lines=fact_rows)
    assert_same_rows(result_df, [("1", *timestamps, "10", "France", 3, 2, 3, 7.0)])


def test_dashboard_weeks_start_on_sunday_and_ties_break_by_name(query):
    fact_rows = [
        make_december_sale(0.1, 4, country="b"),
        make_december_sale(0.2, 5, country="b"),
        make_december_sale(0.3, 5, country="a"),
    ]
    assert_same_rows(
        query("dashboard_datasets", fact_lines=fact_rows),
        [
            ("by_date", 1, "2010-12-04", 0.1),
            ("by_date", 2, "2010-12-05", 0.5),
            ("by_weekday", 1, "Sunday", 0.5),
            ("by_weekday", 2, "Saturday", 0.1),
            ("top_countries", 1, "a", 0.3),
            ("top_countries", 2, "b", 0.3),
        ],
    )


def test_rfm_ties_get_equal_scores_and_reference_date_includes_guest_sales(query):
    fact_rows = [
        make_december_sale(0.3, customer_id="a"),
        make_december_sale(9, 3, customer_id="c"),
        make_december_sale(1, 5, customer_id=None),
    ]
    fact_rows += [
        make_december_sale(0.1, customer_id="b"),
        make_december_sale(0.2, customer_id="b", invoice_no="2"),
    ]
    assert_same_rows(
        query("customer_rfm", fact_lines=fact_rows),
        [
            ("a", 4, 1, 0.3, 1, 1, 1),
            ("b", 4, 2, 0.3, 1, 4, 1),
            ("c", 2, 1, 9.0, 4, 1, 4),
        ],
    )


def test_cohort_week_ends_on_sunday(query):
    fact_rows = [
        make_december_sale(1, 5),
        make_december_sale(2, 6),
        make_december_sale(4, 1, customer_id="b"),
        make_december_sale(8, 6, customer_id="c"),
    ]
    monday = date(2010, 11, 29)
    assert_same_rows(
        query(
            "cohort_retention",
            fact_lines=[*fact_rows, make_december_sale(16, customer_id=None)],
        ),
        [(monday, 0, 2, 2, 1.0, 5.0), (monday, 1, 2, 1, 0.5, 2.0)]
        + [(december(6), 0, 1, 1, 1.0, 8.0)],
    )


def test_price_at_exactly_four_times_lower_median_is_not_outlier(query):
    fact_rows = [
        make_december_sale(price) for price in (0, 0.49, 0.5, 2, 2, 3, 8, 8.5, 8.5)
    ]
    result_df = query("price_outliers", fact_lines=fact_rows).select(
        "unit_price", "median_price"
    )
    assert_same_rows(result_df, [(0.49, 2.0), (8.5, 2.0), (8.5, 2.0)])


def test_abc_class_ends_when_preceding_cumulative_share_equals_threshold(query):
    amounts = {"a": 0.7, "b": 0.1, "c": 0.1, "d": 0.05, "e": 0.05}
    fact_rows = [
        make_december_sale(amount, stock_code=code) for code, amount in amounts.items()
    ]
    result_df = query("product_abc_classes", fact_lines=fact_rows).drop(
        "total_sales_amount"
    )
    assert_same_rows(
        result_df, zip("abcde", range(1, 6), (0.7, 0.8, 0.9, 0.95, 1.0), "AABBC")
    )


def test_price_interval_spans_gaps_and_reverted_price_starts_new_interval(query):
    fact_rows = [
        make_december_sale(2, 1),
        make_december_sale(3, 1),
        make_december_sale(2, 4),
        make_december_sale(3, 5),
        make_december_sale(3, 5),
        make_december_sale(2, 5),
        make_december_sale(2, 9),
    ]
    assert_same_rows(
        query("product_price_history", fact_lines=fact_rows).drop("stock_code"),
        [
            (december(1), december(5), 2.0, 2),
            (december(5), december(9), 3.0, 1),
            (december(9), None, 2.0, 1),
        ],
    )


def test_product_description_prefers_sales_and_falls_back_to_master(query):
    fact_rows = [
        make_december_sale(1, stock_code="1", description=description)
        for description in ("b", "Z", None, None)
    ]
    fact_rows += [
        make_december_sale(1, stock_code="2", description=None),
        make_december_sale(1, stock_code="4", description=None),
    ]
    master_rows = make_product_master(
        ("1", "A"), ("2", "y"), ("2", "x"), ("3", None), (None, "lost")
    )
    result_df = query(
        "product_dimension", fact_lines=fact_rows, product_list=master_rows
    )
    assert_same_rows(
        result_df.drop("first_sold", "last_sold"),
        [("1", "Z", 3, 4, True), ("2", "x", 2, 1, True), ("3", None, 0, 0, True)]
        + [("4", None, 0, 1, False)],
    )


def test_top_products_exclude_eleventh_tied_product_but_count_it_in_country_total(
    query,
):
    codes = sorted(map(str, range(11)))
    result_df = query(
        "top_products_by_country",
        fact_lines=[make_december_sale(1, stock_code=c) for c in codes],
    )
    expected = [(position, code, 1 / 11) for position, code in enumerate(codes[:10], 1)]
    assert_same_rows(
        result_df.select("position", "stock_code", "country_share"), expected
    )


def test_master_coverage_uses_null_safe_description_match(query):
    fact_rows = [
        make_sale(description=None),
        make_sale(description="mug"),
        make_sale(country="france"),
    ]
    result_df = query(
        "master_coverage",
        fact_lines=fact_rows + [make_sale(stock_code="10a")] * 2,
        product_list=make_product_master(("10A", "MUG"), ("10A", None), (None, None)),
        country_list=[{"country": "France"}, {"country": None}],
    )
    assert_same_rows(result_df, [(december(1), 5, 2, 1, 1, 1)])


def test_invoice_reconciles_only_when_each_line_has_same_occurrence_count(query):
    lines = [
        make_raw_line(invoice_no=invoice_no, quantity="2.0") for invoice_no in "1223"
    ] + [make_raw_line(country=None)]
    fact_rows = [make_sale(invoice_no=invoice_no) for invoice_no in "124"]
    assert_same_rows(
        query("reconcile_landing_with_fact", invoice_lines=lines, fact_lines=fact_rows),
        [
            ("1", 1, 1, 2, 2, "equal"),
            ("2", 2, 1, 4, 2, "different"),
            ("3", 1, 0, 2, 0, "not_loaded"),
            ("4", 0, 1, 0, 2, "not_landed"),
        ],
    )


def test_drift_baseline_aggregates_previous_seven_days(query):
    day_customer_pairs = [
        (1, None),
        (2, "1"),
        (2, "1"),
        (2, "1"),
        (8, None),
        (9, "1"),
        (16, None),
        (24, None),
    ]
    lines = [
        make_raw_line(file_date=december(day), customer_id=customer_id)
        for day, customer_id in day_customer_pairs
    ]
    result_df = query("daily_quality_drift", invoice_lines=lines).where(
        "measure = 'guest'"
    )
    assert_same_rows(
        result_df.selectExpr("day(file_date)", "prior_rate", "rate_ratio"),
        [
            (1, None, None),
            (2, 1.0, 0.0),
            (8, 0.25, 4.0),
            (9, 0.25, 0.0),
            (16, 0.0, None),
        ]
        + [(24, None, None)],
    )


def test_duplicate_report_matches_exact_strings_and_counts_source_locations(query):
    locations = [("a", 1), ("a", 1), ("a", 2), ("b", 1)]
    lines = [
        make_raw_line(source_file=file_name, line_no=line_no, country=None)
        for file_name, line_no in locations
    ]
    result_df = query(
        "duplicate_line_report",
        invoice_lines=[*lines, make_raw_line(), make_raw_line(quantity="6.0")],
    )
    assert_same_rows(
        result_df.select("country", "copies", "places", "file_count"), [(None, 4, 3, 2)]
    )


def test_line_at_last_microsecond_of_previous_day_is_late(query):
    late_line = make_raw_line(invoice_ts="2010-11-30 23:59:59.999999", invoice_no=None)
    lines = [
        late_line,
        late_line,
        make_raw_line(invoice_ts="2010-12-01"),
        make_raw_line(invoice_ts="2010-12-02"),
    ]
    result_df = query("late_line_report", invoice_lines=lines).drop(
        "invoice_date", "file_date"
    )
    assert_same_rows(result_df, [(1, 2, 0, 1), (-1, 1, 1, 1)])


def test_unparseable_values_are_counted_per_column(query):
    lines = [
        make_raw_line(quantity="1d", unit_price="1d", customer_id=None),
        make_raw_line(quantity=" 3. "),
    ]
    lines += [
        make_raw_line(
            quantity="1d", source_file="b", file_date=december(3), invoice_ts=""
        )
    ]
    assert_same_rows(
        query("unreadable_values", invoice_lines=lines),
        [
            ("quantity", "1d", 2, 2, december(1), december(3)),
            ("unit_price", "1d", 1, 1, december(1), december(1)),
            ("invoice_ts", "", 1, 1, december(3), december(3)),
        ],
    )


def test_type_inference_picks_first_type_matching_all_values(query):
    values = [
        ("a", "6", None),
        ("b", "6.0", "2010-12-01"),
        ("c", "9223372036854775808", "1"),
    ]
    lines = [
        make_raw_line(source_file=file_name, quantity=qty, invoice_ts=ts)
        for file_name, qty, ts in values
    ]
    result_df = query("column_types", invoice_lines=lines)
    assert_same_rows(
        result_df.where("column_name IN ('quantity', 'invoice_ts')"),
        [("quantity", "double", 1, 2, 0, 0), ("invoice_ts", "string", 2, 0, 1, 0)],
    )


def test_most_frequent_value_breaks_ties_by_code_point(query):
    lines = [
        make_raw_line(country=country, customer_id=None)
        for country in ("a", "a", "Z", "Z", "A", None)
    ]
    result_df = query("describe_categorical", invoice_lines=lines)
    assert_same_rows(
        result_df.where("column_name IN ('country', 'customer_id')"),
        [("country", 5, 3, "Z", 2), ("customer_id", 0, 0, None, None)],
    )


def test_load_audit_counts_incomplete_cancellation_as_cancelled(query):
    lines = [
        make_raw_line(invoice_no="C1", quantity=None),
        make_raw_line(invoice_no=None, unit_price="x"),
    ]
    lines += [
        make_raw_line(
            invoice_no=" C1", country=None, source_file="b", invoice_ts="2011-01-01"
        )
    ]
    assert_same_rows(
        query("load_audit", invoice_lines=lines), [(december(1), 2, 3, 1, 1, 1)]
    )
