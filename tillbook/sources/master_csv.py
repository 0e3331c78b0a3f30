"""Read and write master data as sorted CSV in ``products/`` and ``countries/``.

Strings are quoted and otherwise unchanged. Only an unquoted empty field represents null, even if
that produces a blank line. Spark's CSV writer and reader would skip blank lines, so records are
formatted and parsed as plain text.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.filesystem import FileSystem
from tillbook.functions import csv_text
from tillbook.operators.frames import with_columns_once
from tillbook.schema import HEADER_NAMES
from tillbook.sources.tables import escape_glob

MASTER_COLUMNS = {"products": ("stock_code", "description"), "countries": ("country",)}

# monotonically_increasing_id() stores the row number within a partition in its lower 33 bits.
_IDS_PER_TASK = 1 << 33


def write_master_csv(df: DataFrame, root: str, name: str) -> None:
    """Overwrite a master table. Read in name order, parts are sorted by code point, nulls last."""
    columns = MASTER_COLUMNS[name]
    folder = f"{root}/{name}"
    record = F.when(F.col("is_entry"), F.concat_ws(",", *map(csv_text.quoted, columns)))
    # Add a placeholder row so that the header is written even for an empty table.
    padded_df = df.select(*columns, F.lit(True).alias("is_entry")).unionByName(
        df.sparkSession.range(1, numPartitions=1).select(), allowMissingColumns=True
    )
    is_first_row = F.monotonically_increasing_id() % _IDS_PER_TASK == 0
    header = F.when(is_first_row, ",".join(HEADER_NAMES[column] for column in columns))
    (
        padded_df.orderBy(*(F.asc_nulls_last(column) for column in columns))
        .withColumn("header", header)
        .select(F.explode(F.array("header", record)))
        .dropna()
        .write.options(maxRecordsPerFile=0, compression="none")
        .mode("overwrite")
        .text(folder)
    )
    fs = FileSystem(df.sparkSession, folder)
    for part_path in fs.matches(f"{escape_glob(folder)}/part-*.txt"):
        fs.move(part_path, f"{part_path.removesuffix('.txt')}.csv")


def read_master_csv(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a master table, preserving values exactly as they were written."""
    columns = MASTER_COLUMNS[name]
    parts_df = spark.read.text(escape_glob(f"{root}/{name}"), wholetext=True)
    records_df = parts_df.select(
        F.posexplode(csv_text.split_terminated_records("value"))
    ).where("pos > 0")
    fields_df = with_columns_once(
        records_df, {"fields": csv_text.split_fields("col")}
    ).selectExpr(
        *(
            f"nullif(get(fields, {index}), '') AS {column}"
            for index, column in enumerate(columns)
        )
    )
    return fields_df.select(
        *(csv_text.unquote_field(column).alias(column) for column in columns)
    )
