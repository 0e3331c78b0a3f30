"""Render SQL identifiers and literals for places where Spark does not accept query parameters."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote_identifier(name: str) -> str:
    """Quote an identifier with backticks, escaping any it contains."""
    return "`" + name.replace("`", "``") + "`"


def sql_string(text: str) -> str:
    """Return a SQL string literal, escaping dollar signs to prevent Spark variable substitution."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def is_in_values(
    column: str, values: Iterable[object], data_type: str = "string"
) -> Column:
    """Build the equivalent of ``isin`` in one call, bypassing Java's legacy calendar for dates."""
    values_sql = ", ".join(f"{data_type}({sql_string(str(value))})" for value in values)
    return F.expr(
        f"{quote_identifier(column)} IN ({values_sql})" if values_sql else "false"
    )
