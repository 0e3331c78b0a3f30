"""Partitioned table writes are atomic, idempotent, and limited to the target partitions."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, collect_rows
from tests.shuffling import table_writes
from tests.stopping import BEFORE_COMMIT, BEFORE_DONE, stopped_at
from tillbook.session import build_session
from tillbook.sources.warehouse import Warehouse

SCHEMA = "name string, part int"


@pytest.fixture
def rows(spark):
    """Return a DataFrame factory for names ending in their partition value, such as ``a1``."""
    return lambda names: spark.createDataFrame(
        [(n, int(n[-1])) for n in names.split()], SCHEMA
    )


@pytest.fixture
def table(warehouse, rows):
    table = warehouse.table("things", SCHEMA, "part")
    table.append(rows("a1 a2 a3"))
    return table


def names(table):
    return " ".join(sorted(name for name, _ in collect_rows(table.read())))


def test_append_is_idempotent_per_change_id(table, rows):
    assert table.append(rows("b1 b4"), "delivery-1") == (2, [1, 4])
    assert table.append(rows("c2"), "delivery-1") == (2, [1, 4])
    assert names(table) == "a1 a2 a3 b1 b4"


def test_failed_write_leaves_table_unchanged(table, rows):
    failing_df = rows("b1 b2").where(F.assert_true(F.col("part") == 1).isNull())
    with pytest.raises(PySparkException):
        table.append(failing_df)
    assert names(table) == "a1 a2 a3"


@pytest.mark.parametrize("place", [BEFORE_COMMIT, "part=4", BEFORE_DONE])
def test_interrupted_append_can_be_retried(table, rows, place):
    with stopped_at(place):
        table.append(rows("b1 b4"), "delivery-1", log=rows("entry0"))
    table.append(rows("b1 b4"), "delivery-1", log=rows("entry0"))
    assert names(table) == "a1 a2 a3 b1 b4"
    assert collect_rows(table.read_log(SCHEMA)) == [("entry0", 0)]


@pytest.mark.parametrize(
    ("place", "expected"),
    [
        (BEFORE_COMMIT, "a1 a2 a3"),
        ("part=3", "a3 b1 b3 b4"),
        (BEFORE_DONE, "a3 b1 b3 b4"),
    ],
)
def test_interrupted_rewrite_is_atomic(table, rows, place, expected):
    with stopped_at(place):
        table.rewrite(rows("b1 b3 b4"), [1, 2, 4])
    table.recover()
    assert names(table) == expected


def test_rewrite_rereads_only_smallest_file_per_partition(spark, table, rows):
    large_df = spark.range(900, numPartitions=3).selectExpr(
        "string(id) AS name", "1 AS part"
    )
    replacement_df = large_df.union(rows("b1 b2"))
    with table_writes(lambda df: df.count()) as row_counts:
        table.rewrite(replacement_df, [1, 2], arranged=True)
    assert row_counts == [902, 2]
    assert_same_rows(table.read(), replacement_df.union(rows("a3")))


@pytest.mark.parametrize("place", ["part=2/", "part=4", BEFORE_DONE])
def test_interrupted_rewrite_does_not_lose_or_duplicate_files(
    configure, table, rows, place
):
    configure("spark.sql.files.maxRecordsPerFile", "1")
    with stopped_at(place):
        table.rewrite(rows("b1 b1 c1 b2 c2 b4"), [1, 2, 3])
    with stopped_at(BEFORE_DONE):
        table.recover()
    table.recover()
    assert names(table) == "b1 b1 b2 b4 c1 c2"


def test_rewrite_recovers_from_failure_right_after_overwrite(
    configure, monkeypatch, table, rows
):
    configure("spark.sql.files.maxRecordsPerFile", "1")
    original_write = table._write

    def failing_write(df, folder, mode):
        result = original_write(df, folder, mode)
        if mode == "overwrite":
            raise OSError("stopped by the test")
        return result

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="stopped by the test"
    ):
        patch.setattr(table, "_write", failing_write)
        table.rewrite(rows("b1 b1 c1"), [1])
    table.recover()
    assert names(table) == "a2 a3 b1 b1 c1"


@pytest.mark.parametrize("mode", ["static", "dynamic"])
def test_overwrite_and_truncate_ignore_session_partition_overwrite_mode(
    configure, table, rows, mode
):
    configure("spark.sql.sources.partitionOverwriteMode", mode)
    table.overwrite(rows("b1"), [1, 2])
    assert names(table) == "a3 b1"
    table.truncate()
    assert names(table) == ""


def test_large_rewrite_increases_write_parallelism(
    spark, configure, monkeypatch, table
):
    monkeypatch.setattr("tillbook.session.MAX_ROWS_PER_SLICE", 10, raising=False)
    configure("spark.sql.parquet.compression.codec", "gzip")
    large_df = spark.range(120).selectExpr("'a' AS name", "int(id % 12) AS part")
    table.append(large_df)
    conf_before = spark.conf.getAll
    with table_writes(lambda df: df.rdd.getNumPartitions()) as task_counts:
        table.rewrite(large_df, range(12))
    assert task_counts[-1] == 12
    assert_same_rows(table.read(), large_df)
    assert all(path.endswith(".gz.parquet") for path in table.read().inputFiles())
    assert spark.conf.getAll == conf_before


def test_rewrite_works_after_session_is_built_twice(table, rows):
    build_session(settings={"spark.task.maxFailures": "7"})
    table.rewrite(rows("b1"), [1])
    assert names(table) == "a2 a3 b1"


def test_truncate_clears_change_history(table, rows):
    table.append(rows("b1"), "delivery-1", log=rows("entry0"))
    table.truncate()
    assert table.read_log(SCHEMA).isEmpty()
    assert not table.has_applied("delivery-1")


def test_table_missing_from_catalog_discovers_existing_files(spark, warehouse, table):
    reopened = Warehouse.open(spark, warehouse.folder, f"{warehouse.namespace}_again")
    assert names(reopened.table("things", SCHEMA, "part")) == names(table)


def test_rejects_table_registered_at_different_location(
    spark, tmp_path, warehouse, table
):
    other_warehouse = Warehouse.open(
        spark, str(tmp_path / "other"), warehouse.namespace
    )
    with pytest.raises(ValueError, match="lies at"):
        other_warehouse.table("things", SCHEMA, "part")


def test_warehouse_path_supports_spaces_and_quotes(spark, tmp_path, rows):
    warehouse = Warehouse.open(spark, str(tmp_path / "the shop's tables"), "spaced")
    table = warehouse.table("things", SCHEMA, "part")
    table.append(rows("a1 a2"))
    table.rewrite(rows("b1"), [1])
    assert names(table) == "a2 b1"
