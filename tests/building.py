"""Builders for small synthetic test inputs: raw lines, fact rows, CSV files and tables."""

import csv
import io
from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.dates import as_instant
from tillbook.operators.cleaning import with_invoice_date
from tillbook.schema import (
    DELIVERED_LINES_SCHEMA,
    FACT_SCHEMA,
    FILES_SCHEMA,
    HEADER_NAMES,
    RAW_FIELDS,
)
from tillbook.sources.warehouse import Warehouse

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "binary": pa.binary(),
}


def make_raw_line(**overrides) -> dict:
    """Build a valid raw line with optional field overrides."""
    return {
        "source_file": "a.csv",
        "file_date": date(2010, 12, 1),
        "line_no": 1,
        "invoice_no": "1001",
        "stock_code": "10A",
        "description": "MUG",
        "quantity": "6",
        "invoice_ts": "2010-12-01 08:00:00",
        "unit_price": "2.5",
        "customer_id": "17001.0",
        "country": "France",
        **overrides,
    }


def make_sale(timestamp: str = "2010-12-01 08:00:00", **overrides) -> dict:
    """Build a fact row at the given timestamp with optional column overrides."""
    row = {
        "invoice_no": "1",
        "stock_code": "10A",
        "description": "MUG",
        "quantity": 2,
        "invoice_ts": as_instant(timestamp),
        "unit_price": 2.5,
        "customer_id": "7",
        "country": "France",
        **overrides,
    }
    return {"sales_amount": row["quantity"] * row["unit_price"], **row}


def make_basket_sales(baskets: Iterable[Iterable[str]]) -> list[dict]:
    """Build fact rows with one invoice per basket of stock codes."""
    return [
        make_sale(invoice_no=str(invoice_no), stock_code=stock_code)
        for invoice_no, basket in enumerate(baskets)
        for stock_code in basket
    ]


def to_arrow_table(rows: Iterable[dict], schema: str) -> pa.Table:
    columns = [column.split() for column in schema.split(",")]
    fields = [(name, _ARROW_TYPES[data_type]) for name, data_type in columns]
    return pa.Table.from_pylist(list(rows), pa.schema(fields))


def create_raw_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(rows, DELIVERED_LINES_SCHEMA))


def create_fact_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(rows, FACT_SCHEMA))


def seed_fact_table(warehouse: Warehouse, rows: Iterable[dict]) -> None:
    """Append fact rows to a warehouse's fact table."""
    warehouse.fact_table().append(
        with_invoice_date(create_fact_df(warehouse.spark, rows))
    )


def write_parquet(path: Path, rows: Iterable[dict], schema: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(to_arrow_table(rows, schema), path)
    return str(path)


def make_csv_bytes(
    lines: Iterable[dict], fields: Sequence[str] = RAW_FIELDS, **dialect
) -> bytes:
    """Serialize lines as CSV with a header. Fields outside the raw schema keep their own names."""
    buffer = io.StringIO()
    writer = csv.writer(buffer, **dialect)
    writer.writerow(HEADER_NAMES.get(field, field) for field in fields)
    writer.writerows([row.get(field) for field in fields] for row in lines)
    return buffer.getvalue().encode()


def daily(shop: str, day: str | date = "2010-12-01") -> str:
    """Return the relative path of a shop's daily transactions file."""
    return f"{shop}/transactions/transactions_{day}.csv"


def write_folder(parent: Path, files: Mapping[str, bytes]) -> str:
    """Write files to the ``files`` subdirectory of ``parent`` and return its path."""
    for name, content in files.items():
        path = parent / "files" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
    return str(parent / "files")


def write_archive(parent: Path, files: Mapping[str, bytes], name: str = "files") -> str:
    """Write files to a Parquet archive and return its path."""
    modified_at = as_instant("2010-12-03 06:00:00")
    rows = [
        {"file_path": path, "modified_at": modified_at, "file_bytes": content}
        for path, content in files.items()
    ]
    return write_parquet(parent / f"{name}.parquet", rows, FILES_SCHEMA)
