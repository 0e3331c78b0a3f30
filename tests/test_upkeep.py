"""Tests for quarantine replay, value standardization, the star schema and data retention."""

from datetime import date
from pathlib import Path

import pytest

from tests.building import (
    make_csv_bytes,
    daily,
    make_raw_line,
    create_raw_df,
    make_sale,
    seed_fact_table,
    write_folder,
)
from tests.comparing import assert_same_rows, collect_rows
from tests.spreadsheets import build_workbook_from_lines
from tests.stopping import BEFORE_COMMIT, stopped_at
from tillbook.functions.dates import Period
from tillbook.jobs.conforming import conform_to_masters
from tillbook.jobs.quarantine import load_with_quarantine, replay_quarantine
from tillbook.jobs.rebuild import publish_workbooks_to_raw_zone
from tillbook.jobs.retention import erase_lapsed_customers
from tillbook.jobs.star import build_star_schema, sales_table
from tillbook.schema import DELIVERED_LINES_SCHEMA
from tillbook.sources import shop_csv
from tillbook.sources.tables import read_parquet

REPAIRABLE_LINES = [
    make_raw_line(invoice_no="1", customer_id=None),
    make_raw_line(
        invoice_no="1", line_no=2, invoice_ts="soon", country=None, customer_id="?"
    ),
    make_raw_line(invoice_no="1", line_no=3, quantity="1.5"),
    make_raw_line(invoice_no="2", country="Spain"),
    make_raw_line(invoice_no="2"),
    make_raw_line(invoice_no="2", line_no=4, country=None),
    make_raw_line(invoice_no="3", line_no=5, invoice_ts=None),
    make_raw_line(invoice_no="C1", line_no=6),
]


def create_master_dfs(spark, stock_codes, countries):
    return (
        spark.createDataFrame(zip(stock_codes), "stock_code string"),
        spark.createDataFrame(zip(countries), "country string"),
    )


@pytest.mark.parametrize("place", [BEFORE_COMMIT, f"quarantine/{BEFORE_COMMIT}"])
def test_interrupted_replay_does_not_lose_or_duplicate_lines(spark, warehouse, place):
    expected_quarantined = collect_rows(
        load_with_quarantine(warehouse, create_raw_df(spark, REPAIRABLE_LINES)).where(
            "line_no > 2"
        )
    )
    with stopped_at(place):
        replay_quarantine(warehouse)
    report_df = replay_quarantine(warehouse)
    assert_same_rows(
        report_df.where("status = 'held'").select("line_no"), [(3,), (4,), (5,)]
    )
    valid_row, repaired_row = collect_rows(
        warehouse.fact_table().read().where("invoice_no = '1'")
    )
    assert valid_row == repaired_row
    quarantine_df = warehouse.quarantine_table().read()
    assert_same_rows(
        quarantine_df.select(*REPAIRABLE_LINES[0], "reason"), expected_quarantined
    )


def test_corrupt_input_leaves_fact_and_quarantine_tables_unchanged(
    spark, tmp_path, warehouse
):
    load_with_quarantine(warehouse, create_raw_df(spark, REPAIRABLE_LINES))
    corrupt_dir = write_folder(tmp_path, {"lines.parquet": b"made up, and no Parquet"})
    with pytest.raises(Exception, match="lines.parquet"):
        load_with_quarantine(
            warehouse, read_parquet(spark, corrupt_dir, DELIVERED_LINES_SCHEMA)
        )
    assert warehouse.fact_table().read().count() == 3
    assert warehouse.quarantine_table().read().count() == 5


def test_conform_prefers_master_spelling_then_most_frequent(spark, warehouse):
    stock_codes = ["1a", "1a", " 1A", "2b", "2b", "2B", "3É", "3é"]
    seed_fact_table(
        warehouse,
        [make_sale(stock_code=code, country="FRANCE ") for code in stock_codes],
    )
    master_dfs = create_master_dfs(spark, ["1A", "1A", None], ["France"])
    assert_same_rows(
        conform_to_masters(warehouse, *master_dfs).drop("column_name"),
        [
            ("1a", "1A", True, 2, 3),
            (" 1A", "1A", True, 1, 3),
            ("2b", "2b", False, 2, 3),
            ("2B", "2b", False, 1, 3),
            ("3É", "3É", False, 1, 2),
            ("3é", "3É", False, 1, 2),
            ("FRANCE ", "France", True, 8, 8),
        ],
    )
    files_before = warehouse.fact_table().read().inputFiles()
    conform_to_masters(warehouse, *master_dfs)
    assert warehouse.fact_table().read().inputFiles() == files_before


def test_dimension_keys_are_stable_across_loads(spark, warehouse):
    master_dfs = create_master_dfs(spark, ["unsold", None], [None])
    seed_fact_table(warehouse, [make_sale()])
    members_before = collect_rows(build_star_schema(warehouse, *master_dfs))
    seed_fact_table(
        warehouse,
        [make_sale("2010-11-29", stock_code="0", customer_id=None, quantity=-1)] * 2,
    )
    members_after = collect_rows(build_star_schema(warehouse, *master_dfs))
    assert {row[:3] for row in members_before} < {row[:3] for row in members_after}
    assert len({(row[0], row[2]) for row in members_after}) == len(members_after)
    assert_same_rows(
        [(*row[:2], *row[3:]) for row in members_after],
        [
            ("product", "10A", 1, 1, 2),
            ("product", "0", 2, 1, -2),
            ("product", "unsold", 0, 0, 0),
            ("country", "France", 3, 1, 0),
            ("customer", "7", 1, 1, 2),
            ("customer", None, 2, 1, -2),
            ("date", "2010-11-29", 2, 1, -2),
            ("date", "2010-11-30", 0, 0, 0),
            ("date", "2010-12-01", 1, 1, 2),
        ],
    )
    assert "stock_code" not in sales_table(warehouse).read().columns


@pytest.mark.parametrize("chunk_bytes", [9, 10**6])
def test_erasure_changes_only_lapsed_customer_ids(
    tmp_path, warehouse, monkeypatch, chunk_bytes
):
    monkeypatch.setattr(shop_csv, "CHUNK_BYTES", chunk_bytes)
    rows = [
        make_sale(customer_id="7"),
        make_sale(customer_id="8"),
        make_sale("2011-01-31", customer_id="9"),
    ]
    seed_fact_table(warehouse, rows)
    original_csv = b'\xef\xbb\xbf7,CustomerID,Note\r\n7,"07.9","a,\n""7"""\r\n\n1,9\n2,seven\n3\n4,7,x,y'
    files = {
        daily("a"): original_csv,
        daily("b"): b"CustomerID\n7\n",
        daily("a", "2011-01-31"): make_csv_bytes([make_raw_line(customer_id="8.0")]),
    }
    landing_dir = Path(write_folder(tmp_path, files))
    original_inode = (landing_dir / daily("a", "2011-01-31")).stat().st_ino
    first_day = date(2010, 12, 1)
    cutoff = date(2011, 1, 31)
    assert_same_rows(
        erase_lapsed_customers(warehouse, str(landing_dir), cutoff),
        [
            ("fact", first_day, 1, 2, 1, 1),
            ("fact", cutoff, 0, 1, 0, 1),
            ("landing", first_day, 3, 6, 4, 1),
            ("landing", cutoff, 0, 1, 0, 1),
        ],
    )
    files[daily("a")] = original_csv.replace(b'"07.9"', b'""').replace(b"4,7", b'4,""')
    files[daily("b")] = b'CustomerID\n""\n'
    actual_paths = filter(Path.is_file, landing_dir.rglob("*"))
    assert {
        str(path.relative_to(landing_dir)): path.read_bytes() for path in actual_paths
    } == files
    assert (landing_dir / daily("a", "2011-01-31")).stat().st_ino == original_inode


def test_workbooks_are_landed_published_and_profiled(spark, tmp_path):
    lines = [
        make_raw_line(),
        make_raw_line(),
        make_raw_line(invoice_ts="2011-01-02 09:00:00", country=None),
    ]
    workbook_dir = write_folder(tmp_path, {"_a.xlsx": build_workbook_from_lines(lines)})
    period = Period.of("2010-12-01", "2011-02-28")
    report_df = publish_workbooks_to_raw_zone(
        spark, workbook_dir, f"{tmp_path}/landing", f"{tmp_path}/out", period
    )
    assert_same_rows(
        report_df.where("size_bytes > 0").drop("size_bytes"),
        [
            ("daily", date(2010, 12, 1), 2, 1),
            ("daily", date(2011, 1, 2), 1, 1),
            ("products", None, 1, 1),
            ("countries", None, 2, 1),
        ],
    )
    monthly_counts_df = spark.read.parquet(f"{tmp_path}/out/profile/lines_per_month")
    assert collect_rows(monthly_counts_df) == [
        (date(2010, 12, 1), 2),
        (date(2011, 1, 1), 1),
    ]
