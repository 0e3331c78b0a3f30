"""Collections of files as DataFrames.

A collection is either a folder or an archive: a Parquet table with one row per file, used when
there are too many small files for a file system to list. Both produce the same rows.
"""

from dataclasses import dataclass
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.filesystem import FileSystem
from tillbook.schema import FILES_SCHEMA
from tillbook.session import task_count
from tillbook.sources.stores import list_files, read_ranges
from tillbook.sources.tables import (
    file_stream_reader,
    escape_glob,
    read_parquet,
    stream_parquet,
)
from tillbook.storage import checkpoint


@dataclass(frozen=True)
class Files:
    """A file collection whose ``rows`` hold ``file_path``, ``modified_at`` and ``size_bytes``.

    Paths are relative to ``root``. An archive has no root, and its rows also hold ``file_bytes``.
    ``narrow`` is true if the archive scan has too few partitions to keep the cluster busy.
    """

    rows: DataFrame
    root: str | None = None
    narrow: bool = False

    @classmethod
    def at(cls, spark: SparkSession, path: str, name_pattern: str = "") -> "Files":
        """Return all files in an archive, or the files in a folder whose path matches the regex."""
        if is_archive(path):
            return cls.in_archive(read_parquet(spark, path, FILES_SCHEMA))
        files = cls.in_folder(spark, path)
        return cls(files.rows.where(F.col("file_path").rlike(name_pattern)), files.root)

    @classmethod
    def in_archive(cls, archive_df: DataFrame) -> "Files":
        """Create a file collection from the rows of an archive."""
        size_expr = "bigint(octet_length(file_bytes)) AS size_bytes"
        files_df = archive_df.selectExpr(
            "file_path", "modified_at", size_expr, "file_bytes"
        )
        return cls(files_df, narrow=_has_few_partitions(archive_df))

    @classmethod
    def in_folder(
        cls, spark: SparkSession, root: str, within: str = "", only: str = ""
    ) -> "Files":
        """Snapshot the current ``list_files`` listing without opening any files."""
        file_system = FileSystem(spark, root)
        if not file_system.is_folder(f"{root}/{within}"):
            raise FileNotFoundError(f"there is no folder {root}/{within}")
        root = file_system.qualified(root)
        return cls(checkpoint(list_files(spark, root, within, only)), root)

    def contents(self) -> DataFrame:
        """Return each ``file_path`` with its full ``file_bytes``, distributed across tasks."""
        files_df = self.spread(self.rows, "file_path")
        if self.root:
            ranges_df = files_df.selectExpr(
                "file_path", "0L AS offset", "size_bytes AS length"
            )
            files_df = read_ranges(ranges_df, self.root)
        return files_df.select("file_path", "file_bytes")

    def ranges(self, boundaries: Column, *keep: str) -> DataFrame:
        """Return ``offset`` and ``file_bytes`` for each byte range between adjacent ``boundaries``.

        Boundaries must be ascending. For a folder, each range is read independently. For an
        archive, each file's bytes are split by the task that scans its row.
        """
        ranges_df = self.rows.withColumn("_borders", boundaries).selectExpr(
            "*",
            "inline(transform(slice(_borders, 2, size(_borders)),"
            " (next, i) -> struct(_borders[i] AS offset, next - _borders[i] AS length)))",
        )
        partitioning = (task_count(ranges_df.sparkSession), "file_path", "offset")
        if self.root:
            splits_df = ranges_df.select(
                "file_path", "offset", "length", *keep
            ).repartition(*partitioning)
            return read_ranges(splits_df, self.root).drop("length")
        chunk = F.expr(
            "substring(file_bytes, int(offset + 1), int(length)) AS file_bytes"
        )
        return ranges_df.select("file_path", "offset", *keep, chunk).repartition(
            *partitioning
        )

    def spread(self, df: DataFrame, *keys: str) -> DataFrame:
        """Repartition by unique ``keys`` if the source is a listing or under-partitioned scan."""
        spark = df.sparkSession
        if self.root:
            return df.repartition(task_count(spark), *keys)
        num_cores = spark.sparkContext.defaultParallelism
        return df.repartition(num_cores, *keys) if self.narrow else df


def is_archive(path: str) -> bool:
    """Return whether the path is an archive, identified by its ``.parquet`` suffix."""
    if not path:
        raise ValueError("a source folder or archive is required")
    return path.rstrip("/").endswith(".parquet")


def stream_files(
    spark: SparkSession, path: str, glob: str, files_per_batch: int | None = None
) -> Files:
    """Stream new rows from an archive, or new files matching the glob from a folder.

    Spark skips empty files in a folder.
    """
    if is_archive(path):
        return Files(stream_parquet(spark, path, FILES_SCHEMA, files_per_batch))
    root = FileSystem(spark, path).qualified(path)
    stream_df = file_stream_reader(spark, files_per_batch).load(
        f"{escape_glob(root)}/{glob}",
        format="binaryFile",
        schema="path string, modificationTime timestamp, length bigint, content binary",
        recursiveFileLookup=True,
    )
    listing_df = stream_df.select(_relative_path(root), "modificationTime", "length")
    return Files(listing_df.toDF("file_path", "modified_at", "size_bytes"), root)


def _has_few_partitions(df: DataFrame) -> bool:
    return (
        df.rdd.getNumPartitions() < 2 * df.sparkSession.sparkContext.defaultParallelism
    )


def _relative_path(root: str) -> Column:
    """Return the URL-decoded path of a scanned file, relative to ``root``."""
    path = urlsplit(root.replace("?", "_").replace("#", "_")).path
    depth = len([segment for segment in path.split("/") if segment])
    root_pattern = rf"\A[^:/]+:(?://[^/]*)?(?:/[^/]+){{{depth}}}/"
    encoded_path = F.regexp_replace("_metadata.file_path", root_pattern, "")
    return F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))
