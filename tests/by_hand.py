"""Pure-Python reference implementation of the parsing and load rules, to verify the Spark jobs."""

import csv
import io
import math
import re
from collections.abc import Iterable
from contextlib import suppress
from datetime import date, datetime, timedelta
from fractions import Fraction
from xml.dom import minidom
from zipfile import ZipFile

from tillbook.schema import HEADER_NAMES

# Strings that represent null in source files, defined independently of the code under test.
NULL_MARKERS = (
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


def parse_number(text: str | None) -> float | None:
    if text is None or not set(text) <= set("0123456789+-.eE "):
        return None
    try:
        value = float(text)
    except ValueError:
        return None
    return value if math.isfinite(value) else None


def parse_timestamp(text: str | None) -> datetime | None:
    mask = "".join("9" if char in "0123456789" else char for char in text or "")
    if len(mask) not in (10, 19, *range(21, 27)):
        return None
    try:
        matches_format = "9999-99-99 99:99:99.999999".startswith(mask)
        return datetime.fromisoformat(text) if matches_format else None
    except ValueError:
        return None


def parse_customer_id(text: str | None) -> str | None:
    return None if parse_number(text) is None else str(int(parse_number(text)))


def none_if_missing(text: str | None) -> str | None:
    return None if text in ("", *NULL_MARKERS) else text


def daily_files(files: Iterable[dict]) -> list[dict]:
    """Filter archive rows to daily files, adding ``shop`` and ``file_date`` from each path."""
    pattern = r"([^/]+)/transactions/transactions_([-\d]{10})\.csv"
    matched_files = []
    for file in files:
        if match := re.fullmatch(pattern, file["file_path"]):
            with suppress(ValueError):
                matched_files.append(
                    {
                        **file,
                        "shop": match[1],
                        "file_date": date.fromisoformat(match[2]),
                    }
                )
    return matched_files


def parse_csv_lines(content: bytes) -> list[dict]:
    reader = csv.reader(io.StringIO(content.decode("utf-8-sig"), newline=""))
    header, *records = [record for record in reader if record] or [[]]
    rows = [dict(reversed(list(zip(header, record)))) for record in records]
    return [
        {field: none_if_missing(row.get(name)) for field, name in HEADER_NAMES.items()}
        for row in rows
    ]


def parse_sheet_lines(content: bytes) -> dict[int, list]:
    """Return the first sheet's raw fields by row number. Assumes standard XLSX part names."""
    archive = ZipFile(io.BytesIO(content))

    def read_elements(part, tag):
        xml = archive.read(part) if part in archive.namelist() else "<absent/>"
        return minidom.parseString(xml).getElementsByTagName(tag)

    def get_text(element, tag):
        return "".join(
            n.data for e in element.getElementsByTagName(tag) for n in e.childNodes
        )

    def parse_cell(cell, column_name):
        cell_type = cell.getAttribute("t")
        raw_value = get_text(cell, "v")
        if cell_type in ("s", "inlineStr", "e"):
            return (
                shared_strings[int(raw_value)]
                if cell_type == "s"
                else get_text(cell, "t")
            )
        is_date = raw_value and column_name == "InvoiceDate"
        return (
            str(epoch + timedelta(seconds=round(Fraction(raw_value) * 86400)))
            if is_date
            else raw_value
        )

    def get_cells(row):
        return {
            cell.getAttribute("r").rstrip("0123456789"): cell for cell in row.childNodes
        }

    shared_strings = [
        get_text(item, "t") for item in read_elements("xl/sharedStrings.xml", "si")
    ]
    date1904 = read_elements("xl/workbook.xml", "workbookPr")[0].getAttribute(
        "date1904"
    )
    epoch = (
        datetime(1904, 1, 1) if date1904 in ("1", "true") else datetime(1899, 12, 30)
    )
    relationships = read_elements("xl/_rels/workbook.xml.rels", "Relationship")
    targets = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }
    first_sheet_path = targets[
        read_elements("xl/workbook.xml", "sheet")[0].getAttribute("r:id")
    ]
    header, *rows = read_elements(f"xl/{first_sheet_path.removeprefix('/xl/')}", "row")
    names = {
        column: parse_cell(cell, None) for column, cell in get_cells(header).items()
    }
    lines = {}
    for row in rows:
        record = {
            names.get(c): parse_cell(cell, names.get(c))
            for c, cell in get_cells(row).items()
        }
        if any(record.values()):
            fields = [
                none_if_missing(record.get(name)) for name in HEADER_NAMES.values()
            ]
            lines[int(row.getAttribute("r"))] = fields
    return lines


def expected_fact_rows(lines: Iterable[dict]) -> list[dict] | None:
    """Return the expected fact rows for one file's lines, or None if the file is rejected."""
    rows = []
    for raw in lines:
        quantity = parse_number(raw["quantity"])
        price = parse_number(raw["unit_price"])
        invoice_ts = parse_timestamp(raw["invoice_ts"])
        customer_id = parse_customer_id(raw["customer_id"])
        if (raw["invoice_no"] or "").startswith("C") or None in (
            quantity,
            price,
            invoice_ts,
        ):
            continue
        has_null_key = None in (raw["invoice_no"], raw["stock_code"], raw["country"])
        if (
            has_null_key
            or quantity % 1
            or (customer_id is None and raw["customer_id"] is not None)
        ):
            return None
        measures = {
            "quantity": int(quantity),
            "unit_price": price,
            "sales_amount": quantity * price,
        }
        rows.append(
            {**raw, **measures, "invoice_ts": invoice_ts, "customer_id": customer_id}
        )
    return rows


def filter_sales(fact_rows: Iterable[dict]) -> list[dict]:
    return [row for row in fact_rows if 0 < row["sales_amount"] < math.inf]


def group_by(rows: Iterable, key) -> dict:
    groups = {}
    for row in rows:
        groups.setdefault(key(row), []).append(row)
    return groups


def distinct(rows: Iterable[dict], column: str) -> set:
    return {row[column] for row in rows} - {None}


def daily_summary(fact_rows: Iterable[dict]) -> list[tuple]:
    groups = group_by(
        filter_sales(fact_rows), lambda row: (row["invoice_ts"].date(), row["country"])
    )
    return [
        (
            *key,
            sum(row["sales_amount"] for row in rows),
            sum(row["quantity"] for row in rows),
            len(distinct(rows, "invoice_no")),
            len(distinct(rows, "customer_id")),
        )
        for key, rows in groups.items()
    ]
