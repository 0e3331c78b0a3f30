"""Tests for the workbook reader and the jobs that ingest workbooks."""

from contextlib import suppress
from datetime import datetime
from random import Random
from zipfile import BadZipFile

import pytest

from tests import by_hand
from tests.building import make_raw_line, write_archive, write_folder
from tests.comparing import assert_same_rows, collect_rows, read_table_rows
from tests.odd_tables import make_workbook_lines
from tests.spreadsheets import (
    error,
    number_cell,
    shared_string_cell,
    text,
    build_workbook,
    build_workbook_from_lines,
)
from tillbook.jobs.rebuild import rebuild_from_workbooks
from tillbook.plans import landing, loading
from tillbook.plans.settings import REPORTING_PERIOD
from tillbook.schema import RAW_FIELDS
from tillbook.sources.workbooks import read_workbooks


def read(spark, tmp_path, content, *fields):
    lines_df = read_workbooks(spark, write_folder(tmp_path, {"a.xlsx": content})).lines
    return sorted(collect_rows(lines_df.select("row_no", *fields)))


def expected_workbook_lines():
    lines = (row for rows in make_workbook_lines().values() for row in rows)
    return [
        {field: by_hand.none_if_missing(row[field]) for field in RAW_FIELDS}
        for row in lines
    ]


def group_period_lines_by_day(lines):
    timestamped_rows = [
        (by_hand.parse_timestamp(row["invoice_ts"]) or datetime.min, row)
        for row in lines
    ]
    period_rows = [
        row
        for ts, row in timestamped_rows
        if datetime(2010, 12, 1) <= ts <= datetime(2011, 2, 28)
    ]
    return by_hand.group_by(
        period_rows, lambda row: by_hand.parse_timestamp(row["invoice_ts"]).date()
    )


def test_reads_all_cell_types(spark, tmp_path):
    shared_strings = [
        "<t>Description</t>",
        "<r><t>RED </t></r><r><rPr/><t>MUG</t></r><rPh><t>a reading aid</t></rPh>",
        "<t>A_x000D_B</t>",
    ]
    rows = {
        1: [
            text("Quantity"),
            None,
            shared_string_cell(0),
            text("Quantity"),
            text("Till"),
        ],
        2: [number_cell("6.0"), None, shared_string_cell(1), number_cell("99")],
        3: [],
        5: [error("#DIV/0!"), None, text(" <a> & b ")],
        6: [text("N/A"), None, shared_string_cell(2)],
        7: [None, None, None, None, number_cell("4")],
    }
    assert read(
        spark,
        tmp_path,
        build_workbook(rows, shared_strings),
        "quantity",
        "description",
        "country",
    ) == [
        (2, "6.0", "RED MUG", None),
        (5, None, " <a> & b ", None),
        (6, None, "A\rB", None),
        (7, None, None, None),
    ]


@pytest.mark.parametrize(
    ("from_1904", "day"), [(False, "2010-12-01"), (True, "2014-12-02")]
)
def test_converts_serial_dates_and_preserves_text_dates(
    spark, tmp_path, from_1904, day
):
    cells = [
        text("InvoiceDate"),
        number_cell("40513.3513888888"),
        number_cell("40512.999999"),
        text("40513"),
    ]
    content = build_workbook(
        {row_no: [cell] for row_no, cell in enumerate(cells, 1)}, (), from_1904
    )
    assert read(spark, tmp_path, content, "invoice_ts") == [
        (2, f"{day} 08:26:00"),
        (3, f"{day} 00:00:00"),
        (4, "40513"),
    ]


@pytest.mark.parametrize("write", [write_folder, write_archive])
def test_corrupt_workbooks_are_reported_and_skipped(spark, tmp_path, write):
    valid_workbook = build_workbook_from_lines([make_raw_line()])
    # Intentionally corrupted.
    corrupt_files = {
        "cut.xlsx": valid_workbook[:200],
        "empty.xlsx": b"",
        "sub/late_fault.xlsx": build_workbook(
            {1: [text("Country")], 2: [text("Spain")], 3: [shared_string_cell(9)]}
        ),
    }
    result = read_workbooks(
        spark, write(tmp_path, {"sound.xlsx": valid_workbook, **corrupt_files})
    )
    assert collect_rows(result.lines.select("file_path")) == [("sound.xlsx",)]
    assert sorted(row.file_path for row in result.broken.collect()) == sorted(
        corrupt_files
    )
    assert result.broken_count == 3


def test_random_corruption_causes_no_job_failure_or_partial_reads(spark, tmp_path):
    rng = Random(13)
    valid_workbook = build_workbook_from_lines([make_raw_line(), make_raw_line()])

    def corrupt_random_byte():
        content = bytearray(valid_workbook)
        content[rng.randrange(len(content))] = rng.choice((0, 1, 12, 14, 99, 255))
        return bytes(content)

    files = {f"{i}.xlsx": corrupt_random_byte() for i in range(20_000)}
    result = read_workbooks(spark, write_archive(tmp_path, files))
    assert result.lines.count() == 2 * (len(files) - result.broken_count)


def test_edge_case_text_round_trips(spark, odd_dir):
    assert_same_rows(
        landing.read_workbooks(spark, odd_dir),
        [
            (
                name,
                row_no,
                *(by_hand.none_if_missing(row[field]) for field in RAW_FIELDS),
            )
            for name, rows in make_workbook_lines().items()
            for row_no, row in enumerate(rows, start=2)
        ],
    )


def test_sample_workbooks_match_reference_xml_parser(spark, large_dir):
    expected = []
    for file in read_table_rows(large_dir, "workbooks"):
        with suppress(BadZipFile):
            lines = by_hand.parse_sheet_lines(file["file_bytes"])
            expected += [
                (file["file_path"], row_no, *fields) for row_no, fields in lines.items()
            ]
    assert expected
    assert_same_rows(landing.read_workbooks(spark, large_dir), expected)


def test_split_workbooks_returns_expected_summary(spark, odd_dir):
    rows_by_day = group_period_lines_by_day(expected_workbook_lines())
    period_rows = [row for rows in rows_by_day.values() for row in rows]
    assert collect_rows(landing.split_workbooks_to_landing(spark, odd_dir)) == [
        (
            1,
            sum(
                by_hand.parse_timestamp(row["invoice_ts"]) is not None
                for row in expected_workbook_lines()
            ),
            len(period_rows),
            min(rows_by_day),
            max(rows_by_day),
            len(rows_by_day),
            len({(row["stock_code"], row["description"]) for row in period_rows}),
            len(by_hand.distinct(period_rows, "country")),
        )
    ]


def test_end_to_end_pipeline_builds_mart_from_accepted_days(spark, odd_dir):
    daily_loads = [
        by_hand.expected_fact_rows(rows)
        for rows in group_period_lines_by_day(expected_workbook_lines()).values()
    ]
    assert None in daily_loads
    expected = by_hand.daily_summary(row for rows in daily_loads for row in rows or [])
    assert_same_rows(loading.workbooks_to_daily_summary(spark, odd_dir), expected)


def test_rebuild_is_idempotent(warehouse, tmp_path):
    lines = [make_raw_line(), make_raw_line(invoice_ts="2010-12-02", country=None)]
    source = write_folder(tmp_path, {"a.xlsx": build_workbook_from_lines(lines)})
    for _ in range(2):
        result = rebuild_from_workbooks(
            warehouse, source, f"{tmp_path}/landing", REPORTING_PERIOD
        )
        assert collect_rows(
            result.marts["v_daily_summary"].select("total_sales_amount")
        ) == [(15.0,)]
        assert sorted(row.status for row in result.days.collect()) == [
            "loaded",
            "rejected",
        ]
