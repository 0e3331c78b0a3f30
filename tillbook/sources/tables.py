"""Batch and streaming readers for the Parquet tables in a data folder."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tillbook.filesystem import FileSystem
from tillbook.schema import TABLE_SCHEMAS

# By default a file stream ignores files a week older than the newest one it has seen.
_MAX_FILE_AGE = "36500d"


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path in ``data_dir``, which may be a Parquet file or a folder of them."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table from ``data_dir``."""
    return read_parquet(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])


def read_parquet(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """Read the Parquet files at ``path``. The explicit schema avoids a schema inference job."""
    return spark.read.schema(schema).parquet(escape_glob(path))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table as a file stream."""
    return stream_parquet(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])


def stream_parquet(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream all Parquet files at ``path``, including late-arriving ones."""
    path = path.rstrip("/")
    pattern = escape_glob(path)
    if not FileSystem(spark, path).is_folder(path):
        # A file stream requires a folder or a glob, so wrap a single file's name in a glob.
        folder, slash, name = pattern.rpartition("/")
        pattern = f"{folder}{slash}{{{name}}}"
    return file_stream_reader(spark, files_per_batch).schema(schema).parquet(pattern)


def file_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    """Return a file stream reader that processes files regardless of their age."""
    reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def escape_glob(path: str) -> str:
    """Escape the characters that Spark's readers would interpret as glob syntax."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", path)
