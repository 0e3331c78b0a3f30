"""Tests for the jobs that load daily files and raw lines into the fact table."""

import json
from contextlib import suppress
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tests import by_hand
from tests.building import (
    make_csv_bytes,
    daily,
    make_raw_line,
    create_raw_df,
    make_sale,
    seed_fact_table,
    write_archive,
)
from tests.comparing import assert_same_rows, collect_rows, read_table_rows
from tests.stopping import BEFORE_COMMIT, stopped_at
from tillbook.jobs import loading
from tillbook.jobs.quarantine import load_with_quarantine
from tillbook.operators.cleaning import clean_transactions
from tillbook.operators.validation import FactSchemaError
from tillbook.plans.loading import load_mixed_date_formats, serve_load_requests
from tillbook.plans.settings import DATE_FORMATS
from tillbook.sources.landing import Landing
from tillbook.sources.partitioned import PartitionedTable

DAY = date(2010, 12, 1)


@pytest.fixture
def source(tmp_path):
    """Write an archive of four files: valid with a late line, invalid, empty and later-dated."""
    valid_lines = [
        make_raw_line(invoice_no="new"),
        make_raw_line(invoice_no="C1"),
        make_late_line("late", "2010-11-30"),
    ]
    files = {
        daily("sound"): make_csv_bytes(valid_lines),
        daily("faulty"): make_csv_bytes(
            [make_raw_line(invoice_no="held"), make_raw_line(quantity="1.5")]
        ),
        daily("empty"): b"",
        daily("sound", "2010-12-03"): make_csv_bytes(
            [make_late_line("later", "2010-12-02")]
        ),
    }
    return write_archive(tmp_path, files)


def make_late_line(invoice_no, day):
    return make_raw_line(invoice_no=invoice_no, invoice_ts=day)


def loaded_invoice_numbers(warehouse):
    return " ".join(
        sorted(row.invoice_no for row in warehouse.fact_table().read().collect())
    )


def test_load_day_appends_whole_files_on_every_run(warehouse, source):
    loading.load_day(warehouse, source, DAY)
    report_df = loading.load_day(warehouse, source, "2010-12-01")
    assert_same_rows(
        report_df.select("file_path", "status", "rows_before", "rows_loaded"),
        [
            (daily("sound"), "loaded", 3, 2),
            (daily("faulty"), "rejected", 2, 0),
            (daily("empty"), "loaded", 0, 0),
        ],
    )
    assert loaded_invoice_numbers(warehouse) == "late late new new"
    assert (
        loading.read_load_history(warehouse).where("non_integer_quantity = 1").count()
        == 2
    )


@pytest.mark.parametrize("job", [loading.load_day, loading.replace_day])
def test_invalid_arguments_leave_fact_table_unchanged(warehouse, source, job):
    seed_fact_table(warehouse, [make_sale("2010-12-02", invoice_no="old")])
    with pytest.raises(ValueError, match="source, day"):
        job(warehouse, "", None)
    with pytest.raises(FileNotFoundError):
        job(warehouse, source, "2010-12-02")
    assert loaded_invoice_numbers(warehouse) == "old"


def test_replace_day_is_idempotent(warehouse, source):
    seed_fact_table(
        warehouse,
        [make_sale(invoice_no="gone"), make_sale("2010-11-30", invoice_no="old")],
    )
    for _ in range(2):
        report_df = loading.replace_day(warehouse, source, DAY)
        assert loaded_invoice_numbers(warehouse) == "new old"
    assert collect_rows(report_df.groupBy().sum("rows_loaded", "other_day_rows")) == [
        (1, 1)
    ]


def test_replace_day_clears_partition_when_no_lines_match_date(warehouse, source):
    seed_fact_table(
        warehouse,
        [make_sale("2010-12-03", invoice_no="gone"), make_sale(invoice_no="old")],
    )
    loading.replace_day(warehouse, source, "2010-12-03")
    assert loaded_invoice_numbers(warehouse) == "old"


def test_full_reload_is_idempotent(warehouse, source):
    seed_fact_table(warehouse, [make_sale("2009-01-01", invoice_no="gone")])
    for _ in range(2):
        loading.full_reload(warehouse, source)
        assert loaded_invoice_numbers(warehouse) == "late later new"


def test_backfill_loads_only_requested_dates(warehouse, source):
    loading.backfill(warehouse, source, ["2010-12-03"])
    assert loaded_invoice_numbers(warehouse) == "later"


@pytest.mark.parametrize("place", [BEFORE_COMMIT, "invoice_date=2010-12-02"])
def test_resume_backfill_loads_each_file_exactly_once_after_interruption(
    warehouse, source, place
):
    with stopped_at(place):
        loading.resume_backfill(warehouse, source)
    for _ in range(2):
        loading.resume_backfill(warehouse, source)
        assert loaded_invoice_numbers(warehouse) == "late later new"


def test_single_invalid_row_fails_entire_append(spark, warehouse):
    lines_df = create_raw_df(
        spark, [make_raw_line(), make_raw_line(invoice_no=None, quantity="1.5")]
    )
    with pytest.raises(FactSchemaError) as exc_info:
        loading.append_fact(warehouse, clean_transactions(lines_df))
    assert exc_info.value.violations == {
        "null_invoice_no": 1,
        "non_integer_quantity": 1,
    }
    assert loaded_invoice_numbers(warehouse) == ""


def test_loaded_and_quarantined_counts_sum_to_input_count(spark, warehouse, odd_dir):
    rows = read_table_rows(odd_dir, "invoice_lines")
    for _ in range(2):
        quarantine_df = load_with_quarantine(warehouse, create_raw_df(spark, rows))
    stored_df = warehouse.fact_table().read().drop("invoice_date")
    expected = [
        fact_row for row in rows for fact_row in by_hand.expected_fact_rows([row]) or []
    ]
    assert_same_rows(
        stored_df,
        [tuple(row[column] for column in stored_df.columns) for row in expected],
    )
    assert quarantine_df.count() == len(rows) - len(expected)


def test_load_requests_require_strict_json_object_with_date(spark, warehouse, source):
    # Synthetic request bodies, most of them intentionally malformed.
    expected_status_by_body = {
        ' {"date": "2010-12-01", "more": [1, {"a": null}]} ': "loaded",
        '{"date": "x", "d\\u0061te": "2010\\u002d12-01"}': "loaded",
        '{"date": "2010-12-01", "date": null}': "not_found",
        '{"date": ["2010-12-01"]}': "not_found",
        '{"date": 20101201}': "not_found",
        '{"date": "2010-12-0*"}': "not_found",
        '{"Date": "2010-12-01"}': "bad_request",
        '{"inner": {"date": "2010-12-01"}}': "bad_request",
        '[{"date": "2010-12-01"}]': "bad_request",
        '{"date": "2010-12-01"} trailing': "bad_request",
        '{"date": "2010-12-01"},{"date": "2010-12-01"}': "bad_request",
        '{"date": "2010-12-01"},{}]': "bad_request",
        '{"date": "2010-12-01",}': "bad_request",
        '{"date": "2010-12-01", "n": NaN}': "bad_request",
        '{"date": "2010-12-01", "n": 01}': "bad_request",
        '{"date": "2010-12-01"': "bad_request",
        "{'date': '2010-12-01'}": "bad_request",
        '"date"': "bad_request",
        "null": "bad_request",
        "": "bad_request",
    }
    requests_df = spark.createDataFrame(
        [
            (request_id, "sound", body)
            for request_id, body in enumerate(expected_status_by_body)
        ],
        "request_id bigint, shop string, request_body string",
    )
    for _ in range(2):
        responses = sorted(
            loading.serve_load_requests(
                warehouse, source, requests_df, "log-1"
            ).collect()
        )
        assert (
            dict(zip(expected_status_by_body, (row.status for row in responses)))
            == expected_status_by_body
        )
        assert loaded_invoice_numbers(warehouse) == "late late new new"


@pytest.mark.parametrize("folder", ["odd_dir", "medium_dir"])
def test_load_request_responses_match_reference_implementation(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    files = {
        row["file_path"]: row["file_bytes"]
        for row in read_table_rows(data_dir, "landing_files")
    }

    def get_expected_response(shop, body):
        try:
            day = json.loads(body or "")["date"]
        except (ValueError, KeyError, TypeError):
            return "bad_request", None, None
        if not shop or daily(shop, day) not in files:
            return "not_found" if shop else "not_configured", None, None
        lines = by_hand.parse_csv_lines(files[daily(shop, day)])
        fact_rows = by_hand.expected_fact_rows(lines)
        return (
            "rejected" if fact_rows is None else "loaded",
            len(lines),
            len(fact_rows or []),
        )

    load_requests = read_table_rows(data_dir, "load_requests")
    expected = [
        (row["request_id"], *get_expected_response(row["shop"], row["request_body"]))
        for row in load_requests
    ]
    assert_same_rows(serve_load_requests(spark, data_dir), expected)


def test_full_reload_preserves_existing_rows_on_write_failure(
    tmp_path, warehouse, monkeypatch
):
    seed_fact_table(
        warehouse,
        [make_sale(invoice_no="old"), make_sale("2010-12-05", invoice_no="old")],
    )
    source = write_archive(tmp_path, {daily("a"): make_csv_bytes([make_raw_line()])})
    failing_predicate = F.assert_true(F.col("quantity") < 0, "the write fails").isNull()
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="the write fails"
    ):
        patch.setattr(
            PartitionedTable, "_arranged", lambda _, df: df.where(failing_predicate)
        )
        loading.full_reload(warehouse, source)
    assert (
        collect_rows(warehouse.fact_table().read().select("invoice_no"))
        == [("old",)] * 2
    )
    for _ in range(2):
        loading.full_reload(warehouse, source)
    assert collect_rows(warehouse.fact_table().read().select("invoice_no")) == [
        ("1001",)
    ]
    assert loading.read_load_history(warehouse).count() == 1


def test_ambiguous_dates_resolve_to_candidate_nearest_file_date(tmp_path, warehouse):
    valid_timestamps = {
        "2010-12-01 08:00:00": datetime(2010, 12, 1, 8),
        "12/1/2010 8:26": datetime(2010, 12, 1, 8, 26),
        "01/12/2010 08:27": datetime(2010, 12, 1, 8, 27),
        "13/1/2010 0:00": datetime(2010, 1, 13),
    }
    invalid_timestamps = [
        "2/30/2010 8:26",
        "1/12/2010 24:00",
        "001/12/2010 8:26",
        "1/12/10 8:26",
        "1/12/2010 8:6",
    ]
    invalid_timestamps += [
        " 1/12/2010 8:26",
        "1/12/2010 8:26Z",
        "1/12/0000 8:26",
        "1/12/2010",
        None,
    ]
    files = {
        daily("a"): make_csv_bytes(
            make_raw_line(invoice_ts=text)
            for text in [*valid_timestamps, *invalid_timestamps]
        ),
        daily("tie", "2011-02-16"): make_csv_bytes(
            [make_raw_line(invoice_ts="3/2/2011 1:00")]
        ),
        daily("tie", "2012-02-01"): make_csv_bytes(
            [make_raw_line(invoice_ts="3/1/2012 1:00")]
        ),
    }
    source = write_archive(tmp_path, files)
    load_result = loading.load_mixed_dates(warehouse, source, DATE_FORMATS)
    expected_timestamps = [
        *valid_timestamps.values(),
        datetime(2011, 2, 3, 1),
        datetime(2012, 3, 1, 1),
    ]
    assert_same_rows(
        warehouse.fact_table().read().select("invoice_ts"), zip(expected_timestamps)
    )
    assert dict(collect_rows(load_result.days))[date(2010, 12, 1)] == 2
    report_df = loading.load_day(
        warehouse, Landing(source, date_formats=DATE_FORMATS), "2010-12-01"
    )
    assert collect_rows(
        report_df.select("rows_before", "undated_rows", "rows_loaded")
    ) == [(14, 10, 4)]


def test_loads_sample_files_with_slash_separated_dates(spark, medium_dir):
    def normalize_timestamp(raw_line, file_date):
        candidates = []
        for date_format in ("%m/%d/%Y %H:%M", "%d/%m/%Y %H:%M"):
            with suppress(ValueError):
                candidates.append(
                    datetime.strptime(raw_line["invoice_ts"] or "", date_format)
                )
        nearest = min(
            candidates, key=lambda ts: abs(ts.date() - file_date), default=None
        )
        return (
            {**raw_line, "invoice_ts": str(nearest), "recovered": True}
            if nearest
            else raw_line
        )

    fact_rows = [
        row
        for file in by_hand.daily_files(read_table_rows(medium_dir, "landing_files"))
        for lines in [by_hand.parse_csv_lines(file["file_bytes"])]
        for row in by_hand.expected_fact_rows(
            normalize_timestamp(raw_line, file["file_date"]) for raw_line in lines
        )
        or []
    ]
    expected = []
    for day, day_rows in by_hand.group_by(
        fact_rows, lambda row: row["invoice_ts"].date()
    ).items():
        timestamps = [row["invoice_ts"] for row in day_rows]
        total_quantity = sum(row["quantity"] for row in day_rows)
        recovered_count = sum("recovered" in row for row in day_rows)
        expected.append(
            (
                day,
                len(day_rows),
                recovered_count,
                min(timestamps),
                max(timestamps),
                total_quantity,
            )
        )
    assert any(row[2] for row in expected)
    assert_same_rows(load_mixed_date_formats(spark, medium_dir), expected)
