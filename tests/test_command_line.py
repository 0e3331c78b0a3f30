"""Tests for the CLI commands, invoked as a scheduler would call them."""

import shlex

import pyarrow.parquet as pq
import pytest

from tests.building import (
    make_csv_bytes,
    daily,
    make_raw_line,
    write_folder,
    write_parquet,
)
from tests.spreadsheets import build_workbook_from_lines
from tillbook.cli import DONE, DONE_WITH_FAULTS, REFUSED, main
from tillbook.cli.commands import COMMANDS
from tillbook.schema import DELIVERED_LINES_SCHEMA
from tillbook.streaming.marts import MART_NAME


@pytest.fixture
def run(spark, warehouse):
    """Yield a command runner that replaces ``TABLES`` with the test warehouse's arguments."""
    warehouse_args = f"--warehouse {warehouse.folder} --namespace {warehouse.namespace}"
    yield lambda command: main(shlex.split(command.replace("TABLES", warehouse_args)))
    spark.catalog.setCurrentDatabase("default")


@pytest.mark.parametrize(
    "name", [command.__name__.replace("_", "-") for command in COMMANDS]
)
def test_every_command_prints_help(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([name, "--help"])
    assert f"usage: tillbook {name}" in capsys.readouterr().out


def test_end_to_end_from_workbooks_to_report(run, tmp_path, capsys):
    lines = [
        make_raw_line(),
        make_raw_line(invoice_no="C1"),
        make_raw_line(invoice_ts="2010-12-02 09:00:00", country="Spain"),
    ]
    workbook_dir = write_folder(tmp_path, {"a.xlsx": build_workbook_from_lines(lines)})
    landing_dir = tmp_path / "landing"
    period_args = "--start 2010-12-01 --end 2010-12-02 --whole-end-day"
    assert (
        run(
            f"split-workbooks --source {workbook_dir} --target {landing_dir} {period_args}"
        )
        == DONE
    )
    assert run(f"profile --source {landing_dir} --target {tmp_path}/profile") == DONE
    assert run(f"publish --source {landing_dir} --target {tmp_path}/raw") == DONE
    check_args = f"--target {tmp_path}/checks --start 2010-12-01 --end 2010-12-02"
    assert (
        run(f"check-landing --source {landing_dir} --layout days {check_args}") == DONE
    )
    assert run(f"load-day TABLES --source {landing_dir} --day 2010-12-01") == DONE
    assert run(f"resume-backfill TABLES --source {landing_dir}") == DONE
    assert run(f"store-products TABLES --masters {landing_dir}") == DONE
    assert run("store-sketches TABLES --days 2010-12-01") == DONE
    assert run("predict TABLES --model sales --cutoff 2010-12-02") == DONE
    assert run(f"report TABLES --report top-countries --output {tmp_path}/top") == DONE
    assert pq.read_table(tmp_path / "top")["country"].to_pylist() == ["France", "Spain"]
    assert pq.read_table(tmp_path / "profile/summary")[
        "cancelled_rows"
    ].to_pylist() == [1]
    capsys.readouterr()
    assert (
        run("sql TABLES --statement 'SELECT day_of_week FROM v_weekday_pattern'")
        == DONE
    )
    assert "Thursday" in capsys.readouterr().out


def test_raw_line_commands_update_warehouse_tables(run, tmp_path, warehouse):
    rows = [make_raw_line(), make_raw_line(quantity="many")]
    lines_path = write_parquet(tmp_path / "lines.parquet", rows, DELIVERED_LINES_SCHEMA)
    for command, expected_count in {
        f"load-with-quarantine TABLES --lines {lines_path}": 1,
        f"refresh-summary TABLES --lines {lines_path}": 2,
        "compact TABLES": 2,
        "repair-double-loads TABLES": 1,
        f"upsert-invoices TABLES --lines {lines_path}": 1,
    }.items():
        assert run(command) == DONE
        assert warehouse.fact_table().read().count() == expected_count
    assert (
        run(f"stream-lines TABLES --stream daily-summary --lines {lines_path}") == DONE
    )
    assert (
        warehouse.daily_summary_table(MART_NAME).read().first().total_sales_amount == 15
    )


def test_exit_codes_distinguish_data_errors_from_rejected_commands(run, tmp_path):
    source = write_folder(
        tmp_path, {daily("a"): make_csv_bytes([make_raw_line(country=None)])}
    )
    assert (
        run(f"load-day TABLES --source {source} --day 2010-12-01") == DONE_WITH_FAULTS
    )
    assert run(f"publish --source {source} --target {tmp_path}/raw") == DONE_WITH_FAULTS
    assert run(f"load-day TABLES --source {source} --day 2010-12-02") == REFUSED
    assert run(f"publish --source {source} --target ''") == REFUSED
    with pytest.raises(SystemExit, match="2"):
        run(f"load-day TABLES --source {source}")


def test_full_reload_does_not_overwrite_landing_files(run, tmp_path):
    shop_dir = (
        write_folder(tmp_path, {daily("a"): make_csv_bytes([make_raw_line()])}) + "/a"
    )
    assert (
        run(
            f"full-reload --source {shop_dir} --warehouse {shop_dir} --namespace overlaid"
        )
        == REFUSED
    )
    assert (tmp_path / "files" / daily("a")).exists()


def test_check_landing_writes_reports(run, tmp_path):
    source = write_folder(
        tmp_path,
        {daily("a"): make_csv_bytes([make_raw_line()], ["stock_code", "Till"])},
    )
    period_args = "--start 2010-12-01 --end 2010-12-05"
    assert (
        run(f"check-landing --source {source} --target {tmp_path} {period_args}")
        == DONE
    )
    for report, column, expected in (
        ("gaps", "missing_days", 3),
        ("header_drift", "extra_columns", "Till"),
        ("punctuality", "late_files", 1),
        ("master_staleness", "unlisted_entries", 1),
    ):
        assert pq.read_table(tmp_path / report)[column].to_pylist() == [expected]


def test_named_queries_are_listed_and_run(run, small_dir, capsys):
    assert run("queries") == DONE
    assert "monthly_row_counts" in capsys.readouterr().out
    assert run(f"query --name monthly_row_counts --data {small_dir}") == DONE
    assert run(f"query --name nothing --data {small_dir}") == REFUSED
