"""Parse shop CSV files into raw lines, resolving field positions from each file's header."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions import csv_text
from tillbook.functions.values import null_if_missing
from tillbook.operators.frames import with_columns_once
from tillbook.operators.skew import Lookup, join_lookup
from tillbook.schema import HEADER_NAMES
from tillbook.sources.files import Files
from tillbook.sources.large_csv import find_record_boundaries

# Larger files are split into chunks of about this size. Splitting does not affect the parsed lines.
CHUNK_BYTES = 8 * 1024 * 1024

_TEXT = "string(file_bytes) AS text"


def read_headers(files: Files) -> DataFrame:
    """Return each file's ``file_path`` and ``header`` (its list of column names)."""
    first_chunks_df = read_chunks(files).where("offset = 0")
    return first_chunks_df.select("file_path", csv_text.names("header").alias("header"))


def read_lines(files: Files, fields: Sequence[str], *origin: Column) -> DataFrame:
    """Return each line's ``file_path``, any ``origin`` columns derived from it, and ``fields``."""
    chunk_columns = {
        "origin": F.struct("file_path", *origin),
        "places": field_indices(fields),
    }
    records_df = with_columns_once(read_chunks(files), chunk_columns).select(
        "origin", "places", "offset", F.posexplode_outer(csv_text.records("text"))
    )
    lines_df = records_df.where("col IS NOT NULL AND (offset > 0 OR pos > 0)")
    split_df = lines_df.withColumn("fields", csv_text.split_fields("col"))
    field_exprs = [
        f"get(fields, places[{index}]) AS {name}" for index, name in enumerate(fields)
    ]
    unquoted_df = with_columns_once(
        split_df.selectExpr("origin.*", *field_exprs),
        {name: csv_text.unquote_field(name) for name in fields},
    )
    return unquoted_df.withColumns({name: null_if_missing(name) for name in fields})


def read_chunks(files: Files) -> DataFrame:
    """Read files as record-aligned ``text`` chunks, each with its ``offset`` and ``header``."""
    is_large = F.col("size_bytes") > CHUNK_BYTES
    small_files_df = replace(files, rows=files.rows.where(~is_large)).contents()
    chunks_df = _with_header(
        small_files_df.selectExpr("file_path", "0L AS offset", _TEXT)
    )
    large_files = replace(files, rows=files.rows.where(is_large))
    if not large_files.rows.count():
        return chunks_df
    boundaries = Lookup.of(
        find_record_boundaries(large_files, CHUNK_BYTES), "file_path"
    )
    large_files = replace(large_files, rows=boundaries.join_to(large_files.rows))
    first_chunks_df = large_files.ranges(F.slice("borders", 1, 2)).selectExpr(
        "file_path", _TEXT
    )
    with_header_df = join_lookup(
        large_files.rows, _with_header(first_chunks_df).drop("text"), ["file_path"]
    )
    large_chunks_df = replace(large_files, rows=with_header_df).ranges(
        F.col("borders"), "header"
    )
    return chunks_df.unionByName(
        large_chunks_df.selectExpr("file_path", "offset", _TEXT, "header")
    )


def field_indices(fields: Sequence[str]) -> Column:
    """Return each field's first index in the ``header`` record, or -1 if it is missing."""
    expected_names = F.lit([HEADER_NAMES[field] for field in fields])
    names = csv_text.names("header")
    return F.transform(
        expected_names, lambda name: (F.array_position(names, name) - 1).cast("int")
    )


def _with_header(df: DataFrame) -> DataFrame:
    return with_columns_once(df, {"header": csv_text.extract_header_record("text")})
