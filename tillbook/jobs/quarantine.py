"""Load valid lines, quarantine invalid ones, and replay them once they can be repaired.

The fact and quarantine tables are always updated together, so an interrupted run never loses or
duplicates a line.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.sql_text import is_in_values
from tillbook.functions.values import is_cancellation, read_customer
from tillbook.operators.cleaning import coerce_timestamp
from tillbook.operators.skew import join_lookup
from tillbook.operators.validation import (
    as_fact_rows,
    rejected_lines,
    validate_lines,
    loadable_rows,
)
from tillbook.sources.partitioned import PartitionedTable, Rewrite
from tillbook.sources.warehouse import Warehouse
from tillbook.storage import checkpoint_with_metrics

# Fields shared by all lines of an invoice, so a missing value can be imputed from the other lines.
_INVOICE_LEVEL_FIELDS = ("invoice_ts", "country", "customer_id")


def load_with_quarantine(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Rebuild the fact table from the loadable lines, so one bad line does not reject a whole file.

    All other lines are written unchanged, with their ``reason``, to the ``quarantine`` table, whose
    rows are returned. Both tables keep their old rows until both replacements are written.
    """
    fact, quarantine = _recover_tables(warehouse)
    quarantine_rewrite = Rewrite(
        quarantine, rejected_lines(lines), quarantine.partitions()
    )
    fact.rewrite(loadable_rows(lines), fact.partitions(), along=quarantine_rewrite)
    fact.replace_log(warehouse.spark.range(0))
    return quarantine.read().select(*lines.columns, "reason")


def replay_quarantine(warehouse: Warehouse) -> DataFrame:
    """Repair quarantined lines from their invoice's fact rows, and load those that become valid.

    A missing timestamp or country, or an unparseable customer id, is imputed if all those rows have
    the same value. Returns every non-cancellation line, ``loaded`` with its new values or ``held``.
    """
    fact, quarantine = _recover_tables(warehouse)
    is_valid = F.isnull("reason")
    lines, metrics = checkpoint_with_metrics(
        validate_lines(
            _repair_lines(
                quarantine.read().withColumn("held", F.struct("*")), fact.read()
            )
        ),
        dates=F.collect_set(F.when(is_valid, F.col("file_date").cast("string"))),
    )
    if metrics["dates"]:
        invalid_lines = lines.where(
            ~is_valid & is_in_values("file_date", metrics["dates"], "date")
        ).select("held.*")
        quarantine_rewrite = Rewrite(quarantine, invalid_lines, metrics["dates"])
        fact.rewrite(as_fact_rows(lines.where(is_valid)), [], along=quarantine_rewrite)
    return lines.where(~is_cancellation()).select(
        "source_file",
        "line_no",
        "invoice_no",
        F.when(is_valid, "loaded").otherwise("held").alias("status"),
        *(
            F.when(is_valid, F.col(name)).alias(name)
            for name in (*_INVOICE_LEVEL_FIELDS, "sales_amount")
        ),
    )


def _recover_tables(warehouse: Warehouse) -> tuple[PartitionedTable, PartitionedTable]:
    tables = warehouse.fact_table(), warehouse.quarantine_table()
    for table in tables:
        table.recover()
    return tables


def _repair_lines(lines: DataFrame, fact: DataFrame) -> DataFrame:
    def get_unique_value(field: str) -> Column:
        # Wrap the value in a struct so that min and max do not skip nulls.
        value = F.struct(F.col(field).alias("value"))
        return F.when(F.min(value) == F.max(value), F.min(value)).alias(field)

    matching_fact_rows = join_lookup(
        fact, lines.select("invoice_no").distinct(), ["invoice_no"], "semi"
    )
    invoice_values = (
        matching_fact_rows.select("invoice_no", *_INVOICE_LEVEL_FIELDS)
        .distinct()
        .groupBy("invoice_no")
        .agg(F.struct(*map(get_unique_value, _INVOICE_LEVEL_FIELDS)).alias("agreed"))
    )
    is_unparseable = F.isnotnull("customer_id") & read_customer("customer_id").isNull()
    invoice_customer = F.col("agreed.customer_id")
    imputed_customer = F.when(
        is_unparseable & invoice_customer.isNotNull(), invoice_customer["value"]
    )
    return join_lookup(
        coerce_timestamp(lines), invoice_values, ["invoice_no"], "left"
    ).withColumns(
        {
            "invoice_ts": F.coalesce("invoice_ts", "agreed.invoice_ts.value"),
            "country": F.coalesce("country", "agreed.country.value"),
            "customer_id": imputed_customer.otherwise(F.col("customer_id")),
        }
    )
