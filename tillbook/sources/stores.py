"""List, read and write a folder's files on the executors.

Spark's built-in readers list all files on one machine, skip empty files and names starting with
``_`` or ``.``, and cannot read byte ranges. Its writers give no control over file names. Tasks
therefore access these files through Arrow. Writes are atomic and idempotent: a file appears under
its final name only when complete, and a retried task writes the same bytes.
"""

import posixpath
import sys
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from tillbook.filesystem import FileSystem
from tillbook.session import task_count

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Hadoop URI schemes that have a different name in Arrow.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_CHUNK_BYTES = 8 * 1024 * 1024
_BATCH_ROWS = 10_000
_LISTING_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "modified_at": pa.timestamp("us", "UTC"),
        "size_bytes": pa.int64(),
    }
)
_WRITE_RESULT_SCHEMA = "file_path string, size_bytes bigint"

Batches = Iterator[pa.RecordBatch]


def list_files(
    spark: SparkSession, root: str, subdir: str = "", only_path: str = ""
) -> DataFrame:
    """List ``file_path``, ``modified_at`` and ``size_bytes`` for all files in ``root/subdir``.

    One task lists the top-level folder, and its subfolders are distributed across all tasks. If
    ``only_path`` is set, only that path is looked up in each subfolder.
    """

    def list_top_level(_: Batches) -> Batches:
        fs, folder = resolve_arrow_filesystem(root)
        return _to_listing_batches(
            fs.get_file_info(pyarrow.fs.FileSelector(f"{folder}/{subdir}")), folder
        )

    def list_subfolders(batches: Batches) -> Batches:
        fs, folder = resolve_arrow_filesystem(root)
        for batch in batches:
            yield batch.filter(batch["size_bytes"].is_valid()).cast(_LISTING_SCHEMA)
            for name in batch.filter(batch["size_bytes"].is_null())[
                "file_path"
            ].to_pylist():
                selector = pyarrow.fs.FileSelector(f"{folder}/{name}", recursive=True)
                entries = fs.get_file_info(
                    [f"{folder}/{name}/{only_path}"] if only_path else selector
                )
                yield from _to_listing_batches(
                    (entry for entry in entries if entry.is_file), folder
                )

    schema = from_arrow_schema(_LISTING_SCHEMA)
    top_level_df = spark.range(1, numPartitions=1).mapInArrow(list_top_level, schema)
    return top_level_df.repartition(task_count(spark), "file_path").mapInArrow(
        list_subfolders, schema
    )


def read_ranges(ranges_df: DataFrame, root: str) -> DataFrame:
    """Add ``file_bytes`` by reading ``length`` bytes at ``offset`` from each ``file_path``."""

    def read_batches(batches: Batches) -> Batches:
        for batch in batches:
            for index, stream in enumerate(open_contents(batch, root)):
                with stream:
                    data = stream.read_at(
                        *(batch[c][index].as_py() for c in ("length", "offset"))
                    )
                yield batch.slice(index, 1).append_column(
                    "file_bytes", pa.array([data])
                )

    return ranges_df.mapInArrow(
        read_batches, f"{ranges_df.schema.toDDL()}, file_bytes binary"
    )


def copy_files(
    files_df: DataFrame, target: str, source: str | None = None
) -> DataFrame:
    """Copy each file to its ``copy_path`` under ``target`` and return the new paths and sizes.

    If ``source`` is set, content of any size is streamed from ``file_path`` in that folder.
    Otherwise it comes from ``file_bytes``. Copying is lazy and runs when the result is evaluated.
    """
    target = _ensure_folder(files_df.sparkSession, target)

    def copy_batches(batches: Batches) -> Batches:
        fs, folder = resolve_arrow_filesystem(target)
        for batch in batches:
            for path, stream in zip(
                batch["copy_path"].to_pylist(), open_contents(batch, source)
            ):
                with stream:
                    yield _write_file(
                        fs, folder, path, iter(partial(stream.read, _CHUNK_BYTES), b"")
                    )

    to_copy_df = files_df.select("copy_path", "file_path" if source else "file_bytes")
    return to_copy_df.mapInArrow(copy_batches, _WRITE_RESULT_SCHEMA)


def write_files(chunks_df: DataFrame, target: str, *order_by: str) -> DataFrame:
    """Lazily write each ``file_path`` from its ``piece`` values, sorted by ``order_by``."""
    target = _ensure_folder(chunks_df.sparkSession, target)

    def write_batches(batches: Batches) -> Batches:
        fs, folder = resolve_arrow_filesystem(target)
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for path, file_rows in groupby(rows, itemgetter(0)):
            yield _write_file(fs, folder, path, map(itemgetter(1), file_rows))

    sorted_df = chunks_df.repartition("file_path").sortWithinPartitions(
        "file_path", *order_by
    )
    return sorted_df.selectExpr("file_path", "binary(piece) AS piece").mapInArrow(
        write_batches, _WRITE_RESULT_SCHEMA
    )


def open_contents(batch: pa.RecordBatch, source: str | None) -> Iterator[pa.NativeFile]:
    """In a task, open each ``file_path`` under ``source`` if set, otherwise its ``file_bytes``."""
    if not source:
        return (pa.BufferReader(content.as_buffer()) for content in batch["file_bytes"])
    fs, folder = resolve_arrow_filesystem(source)
    return (
        fs.open_input_file(f"{folder}/{path}")
        for path in batch["file_path"].to_pylist()
    )


def resolve_arrow_filesystem(root: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a qualified Hadoop path to an Arrow file system and the path within it."""
    scheme, _, rest = root.partition(":")
    if scheme == "file":
        return pyarrow.fs.LocalFileSystem(), rest
    return pyarrow.fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{rest}"
    )


def _to_listing_batches(entries: Iterable[pyarrow.fs.FileInfo], folder: str) -> Batches:
    """Convert file metadata to record batches. Subfolders have a null size."""
    rows = (
        (entry.path[len(folder) :].lstrip("/"), entry.mtime, entry.size)
        for entry in entries
    )
    for batch_rows in batched(rows, _BATCH_ROWS):
        yield pa.record_batch(list(zip(*batch_rows)), _LISTING_SCHEMA)


def _ensure_folder(spark: SparkSession, folder: str) -> str:
    fs = FileSystem(spark, folder)
    fs.make_folder(folder)
    return fs.qualified(folder)


def _write_file(
    fs: pyarrow.fs.FileSystem, folder: str, path: str, chunks: Iterable[bytes]
) -> pa.RecordBatch:
    final_path = f"{folder}/{path}"
    temp_path = f"{posixpath.dirname(final_path)}/.partial-{uuid.uuid4().hex}"
    fs.create_dir(posixpath.dirname(final_path))
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 16
    ) as stream:
        stream.writelines(chunks)
    fs.move(temp_path, final_path)
    return pa.record_batch(
        {"file_path": [path], "size_bytes": [fs.get_file_info(final_path).size]}
    )
