"""A partitioned Parquet table in Spark's catalog, with crash recovery for writes.

Spark commits a write file by file, so a job that crashes while committing leaves a partial write.
Appends and rewrites therefore use a three-step commit protocol inside the table's folder:

1. Spark writes the new rows to ``_changes/staged-*``, which readers ignore.
2. A manifest in ``_changes/pending`` marks the staged data as complete.
3. Idempotent operations publish the data, and the manifest moves to ``_changes/applied``.

A crash before step 2 leaves the table unchanged; after it, ``recover`` completes the commit. A
commit can include a change to another table by marking that table's manifest as pending in its own
step 3. Each table assumes a single writer at a time.
"""

import json
import logging
import re
import uuid
from collections.abc import Collection, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillbook.filesystem import FileSystem
from tillbook.functions.sql_text import is_in_values, sql_string
from tillbook.session import clone_session, slice_count
from tillbook.sources.tables import escape_glob, read_parquet

logger = logging.getLogger(__name__)

# A partition value or its string representation.
Partition = date | int | str

_CHANGE_LOG_PATH = "_changes/log"
_MAX_CONCURRENT_MOVES = 16


class WriteResult(NamedTuple):
    """The number of rows written and the partitions they were written to."""

    row_count: int
    partitions: list[Partition]


class PartitionedTable:
    """A table partitioned by a single non-null date or integer column."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        schema: str,
        partition_column: str,
        location: str,
    ):
        """Create the table if it is not in the catalog, keeping existing files at ``location``."""
        if not re.fullmatch(r"\w+(\.\w+){0,2}", name):
            raise ValueError(
                f"a table name such as retail.transactions is required, not {name!r}"
            )
        self.spark = spark
        self.name = name
        self.partition_column = partition_column
        self._files = FileSystem(spark, location)
        self.location = self._files.qualified(location)
        self._pending = f"{self.location}/_changes/pending"
        self._applied = f"{self.location}/_changes/applied"
        self._open(schema)
        self.schema = spark.table(name).schema
        self._partition_type = self.schema[partition_column].dataType.simpleString()

    def read(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """Read the given partitions, or the whole table by default."""
        df = self.spark.table(self.name)
        if partitions is None:
            return df
        return df.where(
            is_in_values(self.partition_column, partitions, self._partition_type)
        )

    def partitions(self) -> list[Partition]:
        """List the partitions that have a folder, in sorted order. Some may be empty."""
        folders = (name.partition("=") for name in self._files.names(self.location))
        return self._typed(
            value for column, _, value in folders if column == self.partition_column
        )

    def read_log(self, schema: str) -> DataFrame:
        """Read all change log entries appended since the table was last truncated."""
        self._files.make_folder(f"{self.location}/{_CHANGE_LOG_PATH}")
        return read_parquet(self.spark, f"{self.location}/{_CHANGE_LOG_PATH}", schema)

    def append(
        self,
        df: DataFrame,
        change_id: str | None = None,
        log: DataFrame | None = None,
        arranged: bool = False,
    ) -> WriteResult:
        """Append ``df`` and its ``log`` entries in one all-or-nothing commit.

        Appends are idempotent per ``change_id``: a retry just returns the original result.
        Set ``arranged`` to skip the shuffle when each task already holds few table partitions.
        """
        change_id = change_id or uuid.uuid4().hex
        if not self.has_applied(change_id):
            with self._staged(df, log=log, arranged=arranged) as manifest_path:
                self._commit(manifest_path, change_id)
        manifest = json.loads(self._files.read_text(f"{self._applied}/{change_id}"))
        return WriteResult(manifest["row_count"], self._typed(manifest["partitions"]))

    def rewrite(
        self,
        df: DataFrame,
        partitions: Iterable[Partition],
        along: "Rewrite | None" = None,
        arranged: bool = False,
    ) -> None:
        """Clear ``partitions`` and append ``df``, which may span other partitions, in one commit.

        Use this for rows derived from the replaced partitions, which a rerun could not recompute.
        ``along`` is a rewrite of another table that commits if and only if this one does. After a
        crash, recover this table first, then the other. See ``append`` for ``arranged``.
        """
        if along is None:
            with self._staged(df, partitions, arranged=arranged) as manifest_path:
                self._commit(manifest_path)
            return
        with along.table._staged(along.rows, along.partitions) as other_manifest_path:
            handover = [
                other_manifest_path,
                along.table._pending_path(uuid.uuid4().hex),
            ]
            with self._staged(
                df, partitions, handover=handover, arranged=arranged
            ) as manifest_path:
                self._commit(manifest_path)
            along.table.recover()

    def refill(self, df: DataFrame, log: DataFrame | None = None) -> None:
        """Fully refresh the table from ``df``, replacing the change log with ``log`` if given.

        Spark writes all partitions before replacing any, so a failed write leaves the old rows.
        """
        self.recover()
        self.overwrite(df, self.partitions())
        if log is not None:
            self.replace_log(log)

    def replace_log(self, log: DataFrame) -> None:
        """Overwrite the change log with the given entries."""
        log.write.parquet(f"{self.location}/{_CHANGE_LOG_PATH}", mode="overwrite")

    def overwrite(self, df: DataFrame, partitions: Iterable[Partition] = ()) -> None:
        """Overwrite the partitions in ``df`` and clear any of ``partitions`` that receive no rows.

        This skips staging, so use it only for rows that a rerun can recompute.
        """
        written_partitions = self._write(
            self._arranged(df), self.location, "overwrite"
        )["partitions"]
        self._empty({str(value) for value in partitions}.difference(written_partitions))
        self._register(written_partitions)

    def truncate(self) -> None:
        """Delete all rows and change history. ``TRUNCATE TABLE`` would reject an external table."""
        self.recover()
        self._no_rows().write.insertInto(self.name, overwrite=True)
        if not self.read().isEmpty():
            raise RuntimeError(
                f"{self.name} can only be emptied in static overwrite mode"
            )

    def has_applied(self, change_id: str) -> bool:
        """Return whether an append with this ID has been applied."""
        self.recover()
        return self._files.exists(f"{self._applied}/{_validate_change_id(change_id)}")

    def recover(self) -> None:
        """Complete interrupted commits. Call this before planning work from the table's data."""
        for change_id in self._files.names(self._pending):
            manifest = json.loads(self._files.read_text(f"{self._pending}/{change_id}"))
            self._put_in_place(manifest)
            self._files.make_folder(self._applied)
            self._files.move(
                f"{self._pending}/{change_id}", f"{self._applied}/{change_id}"
            )

    @contextmanager
    def _staged(
        self,
        df: DataFrame,
        partitions: Iterable[Partition] = (),
        log: DataFrame | None = None,
        handover: list[str] | None = None,
        arranged: bool = False,
    ) -> Iterator[str]:
        """Stage a change (step 1) and yield its manifest path. The with block must commit it."""
        self.recover()
        df = df.to(self.schema)
        requested = set(map(str, partitions))
        to_replace = (
            sorted(requested.intersection(map(str, self.partitions())))
            if requested
            else []
        )
        staging_dir = self._files.new_folder(f"{self.location}/_changes", "staged")
        try:
            metrics = self._write(
                df if arranged else self._arranged(df), staging_dir.path, "append"
            )
            if log is not None:
                log.write.parquet(f"{staging_dir.path}/{_CHANGE_LOG_PATH}")
        except Exception:
            staging_dir.remove()
            raise
        name = staging_dir.path.rpartition("/")[2]
        manifest = {
            **metrics,
            "staged": name,
            "replaces": to_replace,
            "handover": handover,
        }
        self._files.write_text(f"{staging_dir.path}/_note", json.dumps(manifest))
        yield f"{staging_dir.path}/_note"
        staging_dir.remove()
        logger.info("wrote %d rows to %s", metrics["row_count"], self.name)

    def _commit(self, manifest_path: str, change_id: str | None = None) -> None:
        self._files.move(
            manifest_path, self._pending_path(change_id or uuid.uuid4().hex)
        )
        self.recover()

    def _pending_path(self, change_id: str) -> str:
        self._files.make_folder(self._pending)
        return f"{self._pending}/{change_id}"

    def _put_in_place(self, manifest: dict) -> None:
        """Overwrite each replaced partition with one staged file via Spark, then move the rest."""
        staging_dir = f"{self.location}/_changes/{manifest['staged']}"
        written = set(manifest["partitions"])
        replaced = set(manifest["replaces"])
        to_copy = []
        to_move = [_CHANGE_LOG_PATH, *map(self._folder, written - replaced)]
        for folder in map(self._folder, written & replaced):
            smallest_file, *other_files = self._files_by_size(f"{staging_dir}/{folder}")
            to_copy.append(escape_glob(f"{staging_dir}/{folder}/{smallest_file}"))
            to_move.extend(f"{folder}/{name}" for name in other_files)

        # Repeating the overwrite during recovery would delete files that were already moved in.
        overwrite_marker = f"{staging_dir}/_overwritten"
        if to_copy and not self._files.exists(overwrite_marker):
            # Each task sorts its rows before writing, and a default-sized file split would spill.
            num_splits = slice_count(self.spark, manifest["row_count"])
            session = clone_session(
                self.spark, {"spark.sql.files.minPartitionNum": str(num_splits)}
            )
            reader = session.read.schema(self.schema).option("basePath", staging_dir)
            self._write(reader.parquet(*to_copy), self.location, "overwrite")
            self._files.make_folder(overwrite_marker)
        self._empty(replaced - written)

        def move_to_table(path: str) -> None:
            self._files.move(f"{staging_dir}/{path}", f"{self.location}/{path}")

        with ThreadPoolExecutor(_MAX_CONCURRENT_MOVES) as pool:
            list(pool.map(move_to_table, to_move))
        self._register(written)
        if handover := manifest.get("handover"):
            self._files.move(*handover)

    def _files_by_size(self, folder: str) -> list[str]:
        """List a partition's data file names by ascending size, breaking ties by name."""
        sizes = self._files.sizes(folder)
        names = (name for name in sizes if not name.startswith(("_", ".")))
        return sorted(names, key=lambda name: (sizes[name], name))

    def _write(self, df: DataFrame, folder: str, mode: str) -> dict:
        """Write partitioned Parquet and return the ``row_count`` and ``partitions`` (strings)."""
        observation = Observation()
        values = F.collect_set(self.partition_column).cast("array<string>")
        observed_df = df.observe(
            observation, F.count("*").alias("row_count"), values.alias("partitions")
        )
        observed_df.write.option("partitionOverwriteMode", "dynamic").parquet(
            folder, mode, partitionBy=self.partition_column
        )
        return observation.get

    def _empty(self, partitions: Iterable[str]) -> None:
        for value in partitions:
            self.spark.sql(
                f"INSERT OVERWRITE TABLE {self.name} {self._clause(value)}"
                f" SELECT * EXCEPT ({self.partition_column}) FROM {{nothing}}",
                nothing=self._no_rows(),
            )

    def _arranged(self, df: DataFrame) -> DataFrame:
        """Rebalance to avoid small files. Unlike ``repartition``, this splits skewed partitions."""
        return df.to(self.schema).hint("rebalance", self.partition_column)

    def _register(self, partitions: Collection[str]) -> None:
        if partitions:
            clauses = " ".join(self._clause(value) for value in partitions)
            self.spark.sql(f"ALTER TABLE {self.name} ADD IF NOT EXISTS {clauses}")
        self.spark.catalog.refreshTable(self.name)

    def _typed(self, values: Iterable[str]) -> list[Partition]:
        return sorted(
            map(date.fromisoformat if self._partition_type == "date" else int, values)
        )

    def _folder(self, value: str) -> str:
        return f"{self.partition_column}={value}"

    def _clause(self, value: str) -> str:
        return f"PARTITION ({self.partition_column} = {sql_string(value)})"

    def _no_rows(self) -> DataFrame:
        nulls = [
            F.lit(None).cast(field.dataType).alias(field.name) for field in self.schema
        ]
        return self.spark.range(0).select(*nulls)

    def _open(self, schema: str) -> None:
        """Open or create the table. Reject unrelated files, which truncation would delete."""
        names = self._files.names(self.location)
        if unrelated := [
            name for name in names if not name.startswith(("_", ".", self._folder("")))
        ]:
            raise ValueError(
                f"{self.location} holds {unrelated[0]}, which is no part of {self.name}"
            )
        if self.spark.catalog.tableExists(self.name):
            details = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name}").collect()
            catalog_path = dict(row[:2] for row in details)["Location"]
            if (
                FileSystem(self.spark, catalog_path).qualified(catalog_path)
                != self.location
            ):
                raise ValueError(
                    f"{self.name} lies at {catalog_path}, not at {self.location}"
                )
            return
        self._files.make_folder(self.location)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({schema}) USING parquet"
            f" OPTIONS (partitionOverwriteMode 'static') PARTITIONED BY ({self.partition_column})"
            f" LOCATION {sql_string(self.location)}"
        )
        if names:
            self.spark.catalog.recoverPartitions(self.name)


class Rewrite(NamedTuple):
    """The arguments of a rewrite that is committed together with another table's rewrite."""

    table: PartitionedTable
    rows: DataFrame
    partitions: Iterable[Partition]


def _validate_change_id(change_id: str) -> str:
    if not re.fullmatch(r"\w[\w.-]*", change_id):
        raise ValueError(
            f"a change id holds letters, digits, dots and dashes, not {change_id!r}"
        )
    return change_id
