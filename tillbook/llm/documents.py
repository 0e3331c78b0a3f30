"""Document table helpers shared by several operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.skew import Lookup
from tillbook.sources.tables import escape_glob, table_path
from tillbook.storage import checkpoint_as_table


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``, inferring its schema."""
    return spark.read.parquet(escape_glob(table_path(data_dir, name)))


def sanitize_text(column: str = "text") -> Column:
    """Convert the column to valid UTF-8, replacing null with an empty string."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def select_id_and_text(
    docs: DataFrame, *extra_columns: Column | str, id_column: str = "doc_id"
) -> DataFrame:
    """Select the id cast to long, the sanitized text and any ``extra_columns``."""
    identifier = F.col(id_column).cast("long").alias(id_column)
    return docs.select(identifier, sanitize_text().alias("text"), *extra_columns)


def materialize_lookup(df: DataFrame, *keys: str) -> Lookup:
    """Checkpoint ``df`` to shared storage as a lookup with size statistics for skew-safe joins."""
    return Lookup.of(df, *keys, keep=checkpoint_as_table)


def pack_rows(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and a ``row`` struct of all columns, avoiding temporary column collisions."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.struct("*").alias("row")
    )
