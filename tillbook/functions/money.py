"""The sale predicate and deterministic monetary sums that are independent of row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark orders NaN above infinity. Two simple comparisons exclude both and push down to Parquet.
IS_SALE_SQL = "sales_amount > 0 AND sales_amount < CAST('Infinity' AS DOUBLE)"


def is_sale() -> Column:
    """Check whether a fact row's ``sales_amount`` is finite and positive."""
    return F.expr(IS_SALE_SQL)


def exact_sum_sql(amount: str = "sales_amount") -> str:
    """Return SQL for the decimal sum of amounts, each rounded to six decimal places.

    Whole units and millionths are summed separately. Both sums are exact for totals below 9e15, so
    ranks and ties are deterministic without the cost of per-row decimal arithmetic. Halves round
    away from zero. All finite amounts are included, and a total of 1e28 or more is null.
    """
    finite_amount = f"if(abs({amount}) < double('Infinity'), {amount}, 0d)"
    units_sum = f"try_cast(sum(rint({finite_amount})) AS DECIMAL(28, 0))"
    rounded_millionths = (
        f"floor((abs({finite_amount}) - rint(abs({finite_amount}))) * 1e6 + 0.5d)"
    )
    millionths_sum = f"sum(if({amount} < 0, -1, 1) * {rounded_millionths})"
    return f"({units_sum} + {millionths_sum} * 0.000001)"


def exact_sum(amount: str = "sales_amount") -> Column:
    """Return the ``exact_sum_sql`` aggregate for a column name or SQL expression."""
    return F.expr(exact_sum_sql(amount))


def round_to_cents(exact_total: Column) -> Column:
    """Round an exact total half up to two decimal places and cast it to double."""
    return F.round(exact_total, 2).cast("double")
