"""Parse raw, all-string invoice lines into typed lines. None of these transforms shuffle."""

from collections.abc import Sequence
from itertools import starmap
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, StringType, TimestampType

from tillbook.functions.dates import Period, utc_day
from tillbook.functions.money import is_sale
from tillbook.functions.values import (
    CANCELLATION_PREFIX,
    is_cancellation,
    read_customer,
    read_instant,
    read_number,
    parse_timestamp_with_format,
)
from tillbook.operators.frames import with_columns_once
from tillbook.schema import NUMERIC_FIELDS

# Required to derive a line's sales amount and invoice date.
ESSENTIAL_FIELDS = ("quantity", "unit_price", "invoice_ts")


def coerce_timestamp(
    lines: DataFrame,
    column: str = "invoice_ts",
    strict: bool = False,
    formats: Sequence[str] = (),
) -> DataFrame:
    """Parse a column as UTC timestamps. Unparseable values become null, or raise if ``strict``.

    ``formats`` lists additional patterns to accept, such as ``M/d/yyyy H:mm``.
    """
    if isinstance(lines.schema[column].dataType, TimestampType):
        return lines
    parsed = read_instant(column, formats)
    return with_columns_once(
        lines, {column: _raise_if_unparsed(parsed, column) if strict else parsed}
    )


def recover_timestamps(lines: DataFrame, formats: Sequence[str]) -> DataFrame:
    """Parse ``invoice_ts``, flagging rows that need the fallback ``formats`` as ``recovered``.

    If several formats match, as for 1/2/2011, use the date closest to ``file_date``, breaking ties
    by format order.
    """
    candidates = {
        f"_reading_{i}": parse_timestamp_with_format("invoice_ts", fmt)
        for i, fmt in enumerate(formats)
    }
    parsed = with_columns_once(
        lines, {"invoice_ts": read_instant("invoice_ts"), **candidates}
    )

    def rank_candidate(rank: int, column: str) -> Column:
        distance = F.abs(F.datediff(utc_day(column), "file_date"))
        fields = (
            distance.alias("days"),
            F.lit(rank).alias("rank"),
            F.col(column).alias("instant"),
        )
        return F.when(F.isnotnull(column), F.struct(*fields))

    best_match = F.array_min(F.array(*starmap(rank_candidate, enumerate(candidates))))[
        "instant"
    ]
    is_recovered = F.isnull("invoice_ts") & best_match.isNotNull()
    updates = {
        "invoice_ts": F.coalesce("invoice_ts", best_match),
        "recovered": is_recovered,
    }
    return parsed.withColumns(updates).drop(*candidates)


def coerce_numeric(
    lines: DataFrame, columns: Sequence[str] = NUMERIC_FIELDS
) -> DataFrame:
    """Parse columns as doubles. Unparseable values become null."""
    return with_columns_once(lines, {column: read_number(column) for column in columns})


def normalize_customer_id(
    lines: DataFrame, on_error: Literal["raise", "null"] = "raise"
) -> DataFrame:
    """Normalize customer IDs to plain digits. Guests stay null.

    An unparseable ID raises by default, since null would silently turn a customer into a guest.
    """
    if on_error not in ("raise", "null"):
        raise ValueError(f"on_error must be 'raise' or 'null', not {on_error!r}")
    customer_id = read_customer("customer_id")
    if on_error == "raise":
        customer_id = _raise_if_unparsed(customer_id, "customer_id")
    return with_columns_once(lines, {"customer_id": customer_id})


def stringify_keys(
    lines: DataFrame, columns: Sequence[str] = ("invoice_no", "stock_code")
) -> DataFrame:
    """Cast key columns to strings, for sources that inferred an all-digit column as numeric.

    Whole numbers become plain digits, without the decimal point or exponent Spark would print.
    """

    def format_key(column: str) -> Column:
        if not isinstance(lines.schema[column].dataType, FractionalType):
            return _as_string(column)
        digits = F.col(column).try_cast("decimal(38, 0)").cast("string")
        return F.coalesce(F.when(F.col(column) % 1 == 0, digits), _as_string(column))

    return lines.withColumns({column: format_key(column) for column in columns})


def drop_undated(lines: DataFrame, column: str = "invoice_ts") -> DataFrame:
    """Parse the timestamp column and drop lines where it is null or unparseable."""
    return coerce_timestamp(lines, column).where(F.col(column).isNotNull())


def filter_period(lines: DataFrame, period: Period) -> DataFrame:
    """Parse ``invoice_ts`` and keep the lines that fall within the period."""
    # Unlike the exact filter, these coarse ones allow partition pruning and row group skipping.
    start_date = period.start.date()
    end_date = period.end.date()
    if "invoice_date" in lines.columns:
        lines = lines.where(F.col("invoice_date").between(start_date, end_date))
    if isinstance(lines.schema["invoice_ts"].dataType, StringType):
        lines = lines.where(
            F.col("invoice_ts").between(f"{start_date}", f"{end_date} 24")
        )
    return coerce_timestamp(lines).where(period.holds(F.col("invoice_ts")))


def select_cancellations(
    lines: DataFrame, prefix: str = CANCELLATION_PREFIX
) -> DataFrame:
    """Keep the cancellation lines."""
    return lines.where(F.col("invoice_no").startswith(prefix))


def exclude_cancellations(
    lines: DataFrame, prefix: str = CANCELLATION_PREFIX
) -> DataFrame:
    """Drop the cancellation lines. The sales they reverse are kept, so totals are gross."""
    return lines.where(~is_cancellation(prefix=prefix))


def is_complete(columns: Sequence[str] = ESSENTIAL_FIELDS) -> Column:
    """Return a predicate that is true when all of ``columns`` are non-null in a typed line."""
    return F.expr(" AND ".join(f"`{column}` IS NOT NULL" for column in columns))


def drop_incomplete(
    lines: DataFrame, columns: Sequence[str] = ESSENTIAL_FIELDS
) -> DataFrame:
    """Drop typed lines missing a required value. Guests and null descriptions are kept."""
    return lines.where(is_complete(columns))


def with_sales_amount(lines: DataFrame) -> DataFrame:
    """Add the signed, unrounded amount of each typed line."""
    return lines.withColumn("sales_amount", F.col("quantity") * F.col("unit_price"))


def with_invoice_date(lines: DataFrame) -> DataFrame:
    """Add the UTC date of each typed line, unless it already exists as a partition column."""
    return (
        lines
        if "invoice_date" in lines.columns
        else lines.withColumn("invoice_date", utc_day())
    )


def type_values(lines: DataFrame) -> DataFrame:
    """Cast every field and derive the amount. Invalid values become null; no rows are dropped."""
    return (
        lines.transform(stringify_keys)
        .transform(coerce_numeric)
        .transform(coerce_timestamp)
        .transform(normalize_customer_id, on_error="null")
        .transform(with_sales_amount)
    )


def clean_transactions(lines: DataFrame) -> DataFrame:
    """Return typed lines, excluding cancellations and incomplete lines.

    Cleaning does not deduplicate, trim strings or validate signs. Extra columns pass through.
    """
    return (
        lines.transform(exclude_cancellations)
        .transform(type_values)
        .transform(drop_incomplete)
    )


def positive_sales(fact: DataFrame) -> DataFrame:
    """Return the fact rows with a finite, positive amount, including their ``invoice_date``."""
    return with_invoice_date(fact.where(is_sale()))


def _as_string(column: str) -> Column:
    return F.col(column).cast("string")


def _raise_if_unparsed(parsed: Column, column: str) -> Column:
    error = F.raise_error(F.concat(F.lit(f"unreadable {column}: "), _as_string(column)))
    return F.when(F.col(column).isNotNull(), F.coalesce(parsed, error))
