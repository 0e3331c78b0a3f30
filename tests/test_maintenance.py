"""Fact table maintenance jobs are idempotent and only rewrite the affected date partitions."""

from collections import Counter
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.building import make_raw_line, create_raw_df, make_sale, seed_fact_table
from tests.comparing import assert_same_rows, collect_rows
from tests.shuffling import table_writes
from tests.stopping import BEFORE_COMMIT, BEFORE_DONE, stopped_at
from tillbook.jobs import derived, maintenance
from tillbook.operators.marts import daily_summary


def list_partition_files(table, day):
    partition_dir = Path(table.location.removeprefix("file:")) / f"invoice_date={day}"
    file_names = sorted(path.name for path in partition_dir.glob("*.parquet"))
    assert file_names
    return file_names


@pytest.mark.parametrize("place", [BEFORE_COMMIT, "invoice_date=2010-12-03"])
def test_upsert_replaces_previous_invoice_version(spark, warehouse, place):
    seed_fact_table(
        warehouse,
        [make_sale(invoice_no="moves"), make_sale("2010-12-02", invoice_no="stays")],
    )
    files_before = list_partition_files(warehouse.fact_table(), "2010-12-02")
    corrected = make_raw_line(
        invoice_no="moves", source_file="b.csv", invoice_ts="2010-12-03", quantity="1"
    )
    lines = [
        make_raw_line(invoice_no="moves"),
        corrected,
        corrected,
        {**corrected, "quantity": "1.0"},
        make_raw_line(invoice_no="moves", source_file="c.csv", unit_price="free"),
    ]
    with stopped_at(place):
        maintenance.upsert_invoices(warehouse, create_raw_df(spark, lines))
    assert_same_rows(
        maintenance.upsert_invoices(warehouse, create_raw_df(spark, lines)),
        [("moves", "replaced", 2, 2, 5.0), ("stays", "kept", 1, 2, 5.0)],
    )
    assert list_partition_files(warehouse.fact_table(), "2010-12-02") == files_before


def test_large_upsert_shuffles_new_and_retained_lines_once(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("tillbook.operators.skew.BROADCAST_BYTES", 1000)
    monkeypatch.setattr("tillbook.session.MAX_ROWS_PER_SLICE", 50, raising=False)
    seed_fact_table(
        warehouse, [make_sale(invoice_no="0"), make_sale(invoice_no="stays")]
    )
    lines = [make_raw_line(invoice_no=str(n)) for n in range(100)] * 2
    lines.append(make_raw_line(invoice_no="0", source_file="b.csv", quantity="1"))
    with table_writes() as writes:
        merged_df = maintenance.upsert_invoices(warehouse, create_raw_df(spark, lines))
    inserted = [(str(n), "inserted", 1, 6, 15.0) for n in range(1, 100)]
    assert_same_rows(
        merged_df,
        [("0", "replaced", 1, 1, 2.5), ("stays", "kept", 1, 2, 5.0), *inserted],
    )
    wide_shuffles = [
        columns
        for shuffles in writes
        for columns in shuffles
        if "description" in columns
    ]
    assert sorted("line_no" in columns for columns in wide_shuffles) == [False, True]


@pytest.mark.usefixtures("as_on_a_cluster")
def test_upsert_can_replace_all_invoices_in_one_batch(spark, warehouse):
    seed_fact_table(warehouse, [make_sale(invoice_no=str(n)) for n in range(20)])
    lines = [
        make_raw_line(invoice_no=str(n), source_file=file_name, quantity=quantity)
        for n in range(20)
        for file_name, quantity in [("b.csv", "1"), ("a.csv", "9"), ("c.csv", "many")]
    ]
    assert_same_rows(
        maintenance.upsert_invoices(warehouse, create_raw_df(spark, lines)),
        [(str(n), "replaced", 1, 1, 2.5) for n in range(20)],
    )


def test_upsert_scans_input_once_for_versions_and_once_for_lines(spark, warehouse):
    seed_fact_table(warehouse, [make_sale(invoice_no="0")])
    lines_df = create_raw_df(
        spark,
        [make_raw_line(invoice_no=str(n % 100), line_no=n) for n in range(60_000)],
    )
    rows_read = spark.sparkContext.accumulator(0)
    instrumented_df = spark.createDataFrame(
        lines_df.rdd.map(lambda row: rows_read.add(1) or row), lines_df.schema
    )
    merged_df = maintenance.upsert_invoices(warehouse, instrumented_df)
    assert sum(row.line_count for row in merged_df.collect()) == 60_000
    assert rows_read.value == 2 * 60_000


@pytest.mark.parametrize(
    ("quantity", "varying"),
    [("6", "line_no"), ("many", "line_no"), ("6", "stock_code")],
)
def test_upsert_spreads_skewed_invoice_across_partitions_regardless_of_validity(
    spark, warehouse, monkeypatch, quantity, varying
):
    monkeypatch.setattr("tillbook.session.MAX_ROWS_PER_SLICE", 10_000)
    field_type = type(make_raw_line()[varying])
    skewed_lines = [
        make_raw_line(**{varying: field_type(n)}, quantity=quantity if n else "6")
        for n in range(39_000)
    ]
    other_lines = [
        make_raw_line(invoice_no=f"A{n}", invoice_ts=f"2010-12-{10 + n % 9}")
        for n in range(1000)
    ]
    deduplicate = maintenance.sorted_distinct
    partition_sizes = Counter()

    def deduplicate_spy(*args, **kwargs):
        distinct_df = deduplicate(*args, **kwargs)
        partition_sizes.update(collect_rows(distinct_df.select(F.spark_partition_id())))
        return distinct_df

    monkeypatch.setattr(maintenance, "sorted_distinct", deduplicate_spy)
    assert (
        maintenance.upsert_invoices(
            warehouse, create_raw_df(spark, skewed_lines + other_lines)
        ).count()
        == 1001
    )
    assert len(partition_sizes) == 4
    assert max(partition_sizes.values()) < partition_sizes.total() / 3
    assert len(list_partition_files(warehouse.fact_table(), "2010-12-14")) == 1


@pytest.mark.usefixtures("either_join")
def test_upsert_ignores_invalid_lines_when_selecting_invoice_version(spark, warehouse):
    seed_fact_table(
        warehouse, [make_sale(invoice_no="stays"), make_sale(invoice_no="spans")]
    )
    newer_version = {"invoice_no": "spans", "source_file": "b.csv", "quantity": "1"}
    # The invalid values are synthetic.
    invalid_lines = [
        make_raw_line(invoice_no=None),
        make_raw_line(invoice_no="C1"),
        make_raw_line(invoice_no="stays", invoice_ts=None),
        make_raw_line(invoice_no="stays", invoice_ts="soon"),
        make_raw_line(invoice_no="stays", invoice_ts="2010-12-01 25:00:00"),
        make_raw_line(invoice_no="spans", source_file="c.csv", country=None),
        make_raw_line(**newer_version, invoice_ts="2010-12-03", stock_code=None),
    ]
    valid_lines = [
        make_raw_line(invoice_no="spans", invoice_ts="2010-12-02"),
        make_raw_line(invoice_no="spans", invoice_ts="2010-12-04"),
        make_raw_line(
            **newer_version,
            invoice_ts="2010-12-01 23:59:59",
            description=None,
            customer_id=None,
        ),
        make_raw_line(**newer_version, invoice_ts="2010-12-02", line_no=None),
    ]
    unchanged = [("stays", "kept", 1, 2, 5.0), ("spans", "kept", 1, 2, 5.0)]
    for lines in ([], invalid_lines):
        assert_same_rows(
            maintenance.upsert_invoices(warehouse, create_raw_df(spark, lines)),
            unchanged,
        )
    assert_same_rows(
        maintenance.upsert_invoices(
            warehouse, create_raw_df(spark, (invalid_lines + valid_lines) * 2)
        ),
        [unchanged[0], ("spans", "replaced", 2, 2, 5.0)],
    )


def test_double_load_repair_preserves_legitimate_duplicates(warehouse):
    def make_daily_sales(day, *copy_counts):
        return [
            make_sale(day, stock_code=str(code))
            for code, n in enumerate(copy_counts)
            for _ in range(n)
        ]

    seed_fact_table(
        warehouse,
        make_daily_sales("2010-12-01", 4, 6)
        + make_daily_sales("2010-12-02", 2, 3)
        + make_daily_sales("2010-12-03", 1, 2),
    )
    files_before = list_partition_files(warehouse.fact_table(), "2010-12-02")
    assert sorted(collect_rows(maintenance.repair_double_loads(warehouse))) == [
        (date(2010, 12, 1), 2, 10, 5, 10),
        (date(2010, 12, 2), 1, 5, 5, 10),
        (date(2010, 12, 3), 1, 3, 3, 6),
    ]
    assert {
        row.load_count for row in maintenance.repair_double_loads(warehouse).collect()
    } == {1}
    assert list_partition_files(warehouse.fact_table(), "2010-12-02") == files_before


def test_compaction_merges_small_files_only(warehouse):
    seed_fact_table(warehouse, [make_sale(), make_sale("2010-12-02")])
    seed_fact_table(warehouse, [make_sale()])
    files_before = list_partition_files(warehouse.fact_table(), "2010-12-02")
    assert (
        maintenance.compact_fact_table(warehouse, small_bytes=10)
        .where("compacted")
        .isEmpty()
    )
    assert sorted(collect_rows(maintenance.compact_fact_table(warehouse))) == [
        (date(2010, 12, 1), 2, 2, 1, True),
        (date(2010, 12, 2), 1, 1, 1, False),
    ]
    assert list_partition_files(warehouse.fact_table(), "2010-12-02") == files_before


def test_refresh_rewrites_partitions_with_late_data_and_recovers_from_failure(
    spark, warehouse
):
    seed_fact_table(warehouse, [make_sale(invoice_no="1001"), make_sale("2010-12-02")])
    derived.write_daily_summary(warehouse)
    files_before = list_partition_files(warehouse.daily_summary_table(), "2010-12-02")
    late_df = create_raw_df(
        spark, [make_raw_line(), make_raw_line(invoice_ts="2010-12-05", unit_price="0")]
    )
    with stopped_at(BEFORE_DONE):
        derived.refresh_daily_summary(warehouse, late_df, "delivery-1")
    refreshed_dates = derived.refresh_daily_summary(warehouse, late_df, "delivery-1")
    fact_df = warehouse.fact_table().read()
    assert refreshed_dates == [date(2010, 12, 1), date(2010, 12, 5)]
    assert fact_df.count() == 4
    assert_same_rows(derived.read_daily_summary(warehouse), daily_summary(fact_df))
    assert (
        list_partition_files(warehouse.daily_summary_table(), "2010-12-02")
        == files_before
    )
