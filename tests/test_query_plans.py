"""Tests for the physical plan properties that the jobs need in order to scale."""

import re
from datetime import date

import pytest

from tests.building import (
    make_csv_bytes,
    daily,
    make_raw_line,
    make_sale,
    seed_fact_table,
    write_folder,
)
from tillbook.functions.dates import Period
from tillbook.operators.cleaning import filter_period
from tillbook.operators.marts import register_marts
from tillbook.plans import cleaning, landing, marts, quality
from tillbook.sources.landing import read_day
from tillbook.sources.stores import list_files
from tillbook.storage import create_scratch_folder


@pytest.fixture
def plan(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def test_cleaning_has_no_shuffle_and_parses_each_number_once(spark, small_dir, plan):
    plan_text = plan(cleaning.clean_transactions(spark, small_dir))
    assert "Exchange" not in plan_text
    assert len(re.findall(r"RLIKE\((quantity|unit_price|invoice_ts)#", plan_text)) == 3


def test_csv_parsing_uses_no_python_udfs(spark, small_dir, plan):
    assert not re.search(
        "Python|Arrow|Pandas", plan(landing.read_landing_files(spark, small_dir))
    )


def test_report_uses_column_pruning_and_predicate_pushdown(spark, small_dir, plan):
    plan_text = plan(marts.daily_totals(spark, small_dir))
    assert (
        "struct<invoice_ts:timestamp,country:string,sales_amount:double>" in plan_text
    )
    assert "GreaterThan(sales_amount,0.0)" in plan_text
    assert "Expand" not in plan_text


def test_file_listing_does_not_read_file_contents(spark, small_dir, plan):
    assert "file_bytes" not in plan(quality.landing_calendar_gaps(spark, small_dir))


def test_read_day_lists_only_files_for_requested_date(spark, tmp_path, monkeypatch):
    listed_paths = []

    def list_files_spy(*args):
        listed_paths.extend(row.file_path for row in list_files(*args).collect())
        return list_files(*args)

    monkeypatch.setattr("tillbook.sources.files.list_files", list_files_spy)
    files = {
        daily("a", day): make_csv_bytes([make_raw_line()])
        for day in ("2010-12-01", "2010-12-02")
    }
    assert (
        read_day(spark, write_folder(tmp_path, files), date(2010, 12, 1)).count() == 1
    )
    assert listed_paths == [daily("a")]


def test_partition_pruning_applies_to_views_and_period_filters(spark, warehouse, plan):
    seed_fact_table(warehouse, [make_sale(), make_sale("2010-12-02")])
    fact_table = warehouse.fact_table()
    view_df = register_marts(spark, fact_table.name, warehouse.namespace)[
        "v_daily_summary"
    ]
    period_df = filter_period(
        fact_table.read(), Period.of("2010-12-01", "2010-12-01 12:00")
    )
    for df in (view_df.where("invoice_date = '2010-12-01'"), period_df):
        assert re.search(r"PartitionFilters: .*2010-12-01", plan(df))


def test_scratch_folder_is_under_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in create_scratch_folder(
        spark, "trial"
    )
