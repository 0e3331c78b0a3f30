"""Read a collection of xlsx workbooks as raw lines.

Workbooks are not splittable, but the format limits a sheet to about a million rows, so parsing is
parallelized by file. Tasks only extract the cells; Spark handles dates and missing-value markers.
"""

import logging
import sys
from collections.abc import Iterable, Iterator
from itertools import batched
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillbook.functions.values import null_if_missing, read_number
from tillbook.schema import HEADER_NAMES, RAW_FIELDS
from tillbook.sources import xlsx
from tillbook.sources.files import Files
from tillbook.storage import checkpoint_with_metrics

# Pickle these modules by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(xlsx)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

logger = logging.getLogger(__name__)

_BATCH_ROWS = 10_000
_PARSED_SCHEMA = pa.schema(
    [
        ("file_path", pa.string()),
        ("row_no", pa.int64()),
        *((field, pa.string()) for field in RAW_FIELDS),
        ("day_zero", pa.string()),
        ("problem", pa.string()),
    ]
)


class Workbooks(NamedTuple):
    """Parsed ``lines`` (``file_path``, ``row_no``, raw fields) and errors for ``broken`` files."""

    lines: DataFrame
    broken: DataFrame
    broken_count: int


def read_workbooks(spark: SparkSession, source: str) -> Workbooks:
    """Read the first sheet of every workbook in a folder or archive.

    Each workbook is parsed once. Even a partially corrupt workbook produces no lines.
    """
    contents_df = Files.at(spark, source, r"\.xlsx\z").contents()
    parsed_df, metrics = checkpoint_with_metrics(
        contents_df.mapInArrow(_parse_workbooks, from_arrow_schema(_PARSED_SCHEMA)),
        broken=F.count("problem"),
        example=F.min(F.when(F.isnotnull("problem"), F.col("file_path"))),
    )
    if metrics["broken"]:
        logger.warning(
            "%(broken)d workbooks cannot be opened, among them %(example)s", metrics
        )
    field_exprs = {field: null_if_missing(field) for field in RAW_FIELDS}
    field_exprs["invoice_ts"] = F.coalesce(
        _serial_date_text(), field_exprs["invoice_ts"]
    )
    return Workbooks(
        lines=parsed_df.where(F.isnull("problem"))
        .withColumns(field_exprs)
        .drop("day_zero", "problem"),
        broken=parsed_df.where(F.isnotnull("problem")).select("file_path", "problem"),
        broken_count=metrics["broken"],
    )


def _serial_date_text() -> Column:
    """Format an Excel serial date (days since ``day_zero``) to the second; null if out of range."""
    days = read_number("invoice_ts")
    seconds = F.when(F.abs(days) < 4_000_000, F.floor(days * 86400 + 0.5))
    timestamp = F.col("day_zero").cast("timestamp_ntz") + seconds * F.expr(
        "INTERVAL 1 SECOND"
    )
    return F.when(F.year(timestamp).between(1, 9999), timestamp.cast("string"))


def _parse_workbooks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(*batch.columns):
            try:
                parsed = list(
                    _to_record_batches(
                        _parse_sheet_lines(path.as_py(), content.as_py())
                    )
                )
            except xlsx.DAMAGE as error:
                parsed = _to_record_batches(
                    [{"file_path": path.as_py(), "problem": repr(error)}]
                )
            yield from parsed


def _to_record_batches(rows: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    return (
        pa.RecordBatch.from_pylist(batch, _PARSED_SCHEMA)
        for batch in batched(rows, _BATCH_ROWS)
    )


def _parse_sheet_lines(path: str, content: bytes) -> Iterator[dict]:
    uses_1904_epoch, rows = xlsx.read_first_sheet(content)
    epoch = "1904-01-01" if uses_1904_epoch else "1899-12-30"
    field_indices = {}
    for row_no, cells in rows:
        if row_no == 1:
            header_indices = {
                cells[column][0]: column for column in sorted(cells, reverse=True)
            }
            field_indices = {
                field: header_indices.get(header)
                for field, header in HEADER_NAMES.items()
            }
            continue
        line = {
            field: cells[index][0]
            for field, index in field_indices.items()
            if index in cells
        }
        if "invoice_ts" in line and cells[field_indices["invoice_ts"]][1]:
            line["day_zero"] = epoch
        yield {"file_path": path, "row_no": row_no, **line}
