"""Generate a small dataset with many edge-case values, ties and duplicates.

All rows are synthetic, and much of their text is deliberately malformed.
"""

import csv
import json
import math
from datetime import date
from pathlib import Path
from random import Random

from tests.building import (
    make_csv_bytes,
    daily,
    make_raw_line,
    make_sale,
    write_archive,
    write_parquet,
)
from tests.spreadsheets import build_workbook_from_lines
from tillbook.functions.dates import as_instant
from tillbook.schema import RAW_FIELDS, TABLE_SCHEMAS

DAYS = (
    "2010-11-30",
    "2010-12-01",
    "2010-12-01",
    "2010-12-04",
    "2010-12-08",
    "2011-01-25",
    "2011-01-31",
    "2011-02-15",
    "2011-02-28",
)
TIMES = ("00:00:00", "08:00:00", "08:30:00", "09:00:00.000001", "23:45:00")
EXTREME_TIMESTAMPS = (
    "1582-10-10 12:00:00",
    "1899-12-30",
    "1969-12-31 23:59:59.5",
    "9999-12-31 23:59:59",
)
STOCK_CODES = (
    "10",
    "010",
    "9",
    "10a",
    "10A",
    " 10A",
    "POST",
    "",
    "É",
    "\U0001f381",
    "Ａ",
)
DESCRIPTIONS = (
    "MUG",
    "MUG",
    "mug",
    " LAMP ",
    '7" FRAME, RED',
    "TWO\r\nLINES",
    "BACK\\SLASH\\",
    "CAFÉ",
    "CAFÉ",
    "NA",
    "'",
    "",
    " ",
    None,
    "LONG " * 2000,
)
COUNTRIES = (
    "France",
    "France",
    "france",
    "Korea, Republic of",
    "Åland",
    "Spain ",
    "",
    "NULL",
)

_VALID_VALUES = {
    "invoice_no": ("1", "2", "3", "4", "50", "051", "C7", "C8", "c9", " C9"),
    "stock_code": STOCK_CODES,
    "description": DESCRIPTIONS,
    "quantity": ("6", "6.0", "1e1", " 2 ", "-3", "0", "+1"),
    "unit_price": ("2.5", "3.", ".85", "1.5E1", "0", "-4", "1.005"),
    "customer_id": ("7.0", "7", "007.9", "8.0", "-0.5", None),
    "country": COUNTRIES,
}
_DROPPED_LINE_VALUES = {
    "quantity": ("1d", "0x10", "", "1e999", None),
    "unit_price": ("2,50", "inf", "NAN", "\t1", "1\n", "١", None),
    "invoice_ts": (
        "08:26:00",
        "2011-02-30",
        "2010-12-01T08:00:00",
        "2010-12-01 24:00:00",
        None,
    ),
}
_REJECTED_FILE_VALUES = {
    "invoice_no": (None,),
    "stock_code": (None,),
    "country": (None,),
    "quantity": ("1.5",),
    "customer_id": ("abc",),
}


def write_edge_case_tables(data_dir: Path) -> None:
    rng = Random(11)
    tables = {
        "invoice_lines": make_edge_case_lines(rng),
        "fact_lines": make_edge_case_sales(rng),
        "load_requests": _make_requests(rng),
        "product_list": [
            {"stock_code": code, "description": name}
            for code in ("10", "9", "", "RETIRED", None)
            for name in ("MUG", "", None)
        ],
        "country_list": [
            {"country": name} for name in ("France", "Atlantis", "", None)
        ],
    }
    for name, rows in tables.items():
        write_parquet(data_dir / f"{name}.parquet", rows, TABLE_SCHEMAS[name])
    write_archive(data_dir, _make_landing_files(rng), "landing_files")
    workbooks = {
        name: build_workbook_from_lines(lines)
        for name, lines in make_workbook_lines().items()
    }
    write_archive(data_dir, {**workbooks, "broken.xlsx": b"PK no archive"}, "workbooks")


def make_edge_case_lines(rng: Random) -> list[dict]:
    """Generate raw lines for multiple source files, including one duplicate delivery."""
    rows = []
    for file_no, day in enumerate(DAYS * 2):
        lines = _random_lines(rng, day, 20, faulty=file_no % 3 == 0)
        file_metadata = {
            "source_file": f"file_{file_no}.csv",
            "file_date": date.fromisoformat(day),
        }
        rows += [
            {**row, **file_metadata, "line_no": line_no}
            for line_no, row in enumerate(lines + lines[:2], 1)
        ]
    rows += [make_raw_line(invoice_ts=ts) for ts in EXTREME_TIMESTAMPS]
    return rows + [row for row in rows if row["source_file"] == "file_5.csv"]


def make_edge_case_sales(rng: Random) -> list[dict]:
    """Generate fact rows with one day missing and another loaded three times."""
    prices = (2.5, 2.5, 2.5, 0.1, 1.005, 25.0, 0.0, -4.0, math.nan, math.inf)
    rows = [
        make_sale(
            f"{day} {rng.choice(TIMES)}",
            invoice_no=str(rng.randrange(40)),
            stock_code=rng.choice(STOCK_CODES),
            description=rng.choice(DESCRIPTIONS),
            quantity=rng.choice((1, 2, 2, 12, 0, -2)),
            unit_price=rng.choice(prices),
            customer_id=rng.choice(("7", "7", "8", "10", "11", "12", "13", "", None)),
            country=rng.choice(COUNTRIES),
        )
        for day in DAYS * 40
        if day != "2010-12-04"
    ]
    rows += [
        make_sale(stock_code=f"L{n}", description=text)
        for n, text in enumerate((" ", " ", None))
    ]
    rows += [make_sale(ts, customer_id="8") for ts in EXTREME_TIMESTAMPS]
    return rows + 2 * [
        row for row in rows if row["invoice_ts"].date() == date(2010, 12, 8)
    ]


def make_workbook_lines() -> dict[str, list[dict]]:
    """Generate the raw lines of each readable workbook, keyed by file name."""
    rng = Random(5)
    return {
        f"book_{file_no}.xlsx": _random_lines(rng, day, 25, faulty=file_no == 4)
        for file_no, day in enumerate(DAYS)
    }


def _random_lines(rng: Random, day: str, count: int, faulty: bool) -> list[dict]:
    def make_line() -> dict:
        invoice_day = day if rng.random() < 0.8 else rng.choice(DAYS)
        row = make_raw_line(
            invoice_ts=f"{invoice_day} {rng.choice(TIMES)}".removesuffix(" 00:00:00")
        )
        row.update(
            {field: rng.choice(values) for field, values in _VALID_VALUES.items()}
        )
        for invalid_values, error_rate in (
            (_DROPPED_LINE_VALUES, 0.06),
            (_REJECTED_FILE_VALUES, 0.04 * faulty),
        ):
            row.update(
                {
                    f: rng.choice(v)
                    for f, v in invalid_values.items()
                    if rng.random() < error_rate
                }
            )
        return row

    return [make_line() for _ in range(count)]


def _make_landing_files(rng: Random) -> dict[str, bytes]:
    layouts = (
        RAW_FIELDS,
        RAW_FIELDS[::-1],
        ("Till", *RAW_FIELDS, "country"),
        RAW_FIELDS[:6],
    )
    files = {
        daily(shop, day): rng.choice((b"", b"\xef\xbb\xbf"))
        + make_csv_bytes(
            _random_lines(rng, day, 15, faulty=rng.random() < 0.3),
            rng.choice(layouts),
            quoting=rng.choice((csv.QUOTE_MINIMAL, csv.QUOTE_ALL)),
        )
        for shop in ("north", "North", "süd 1+1")
        for day in DAYS
    }
    return {
        **files,
        daily("empty"): b"",
        daily("empty", "2010-12-02"): make_csv_bytes([]),
        daily("stray", "2011-02-30"): make_csv_bytes([make_raw_line()]),
        daily("north") + ".bak": make_csv_bytes([make_raw_line()]),
        "north/products.csv": make_csv_bytes(
            _random_lines(rng, DAYS[0], 30, False), RAW_FIELDS[1:3]
        ),
        "closed/countries.csv": make_csv_bytes([make_raw_line()], ["country"]),
    }


def _make_requests(rng: Random) -> list[dict]:
    bodies = [json.dumps({"date": day}) for day in (*DAYS, "2010-12-*", None)] + [
        "{",
        None,
    ]
    return [
        {
            "request_id": request_id,
            "received_at": as_instant("2011-03-01"),
            "shop": rng.choice(
                ("north", "North", "süd 1+1", "empty", "nowhere", "", None)
            ),
            "request_body": rng.choice(bodies),
        }
        for request_id in range(80)
    ]
