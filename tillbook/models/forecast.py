"""Forecast daily sales per country as shared weekly seasonality times a per-country level."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.frames import union_batches
from tillbook.operators.sales import daily_country_sales, fill_trading_days
from tillbook.storage import checkpoint_with_metrics

# Day weights must be integers. The most recent day gets this weight, and the minimum is 1.
_FULL_WEIGHT = 1_000_000


def forecast_daily_sales(
    fact: DataFrame,
    first_day: date,
    days_ahead: int = 14,
    half_life_days: float = 28,
    shrinkage: float = 0.25,
) -> DataFrame:
    """Forecast daily sales from ``first_day`` onward for every country with earlier sales.

    Seasonality and level are recency-weighted medians over all earlier days. Medians minimize
    absolute error and are robust to holidays, duplicate loads and very large orders. A small
    market's daily median is 0, so ``shrinkage`` pulls each level toward the country's long-run
    share. Sales from ``first_day`` onward only appear as ``actual_amount``.
    """
    day = F.col("invoice_date")
    daily_sales, metrics = checkpoint_with_metrics(
        daily_country_sales(fact),
        first=F.min(F.when(day < first_day, day)),
        last=F.max(F.when(day < first_day, day)),
        total=F.sum(F.when(day < first_day, F.col("day_amount"))),
    )
    history_end = metrics["last"] or first_day - timedelta(1)
    decay = F.pow(0.5, F.datediff(F.lit(history_end), day) / half_life_days)
    weight = F.greatest(F.ceil(_FULL_WEIGHT * decay), F.lit(1))
    history = fill_trading_days(daily_sales.where(day < first_day))

    seasonality = _median_weekday_totals(
        history, metrics["first"] or history_end, history_end, weight
    )
    median_level = F.percentile(
        F.try_divide("day_amount", seasonality[F.weekday(day)]), 0.5, weight
    )
    share = F.nanvl(F.sum("day_amount") / (metrics["total"] or 1.0), F.lit(0.0))
    level = (1 - shrinkage) * F.coalesce(median_level, F.lit(0.0)) + shrinkage * share
    forecast_dates = _explode_date_range(
        first_day, first_day + timedelta(days_ahead - 1)
    )
    return (
        history.groupBy("country")
        .agg(level.alias("level"))
        .select("*", forecast_dates)
        .join(daily_sales, ["country", "invoice_date"], "left")
        .select(
            "country",
            day.alias("forecast_date"),
            (F.col("level") * seasonality[F.weekday(day)]).alias("forecast_amount"),
            F.coalesce("day_amount", F.lit(0.0)).alias("actual_amount"),
        )
    )


def _median_weekday_totals(
    history: DataFrame, start: date, end: date, weight: Column
) -> Column:
    """Return an array of the weighted median all-country total for each weekday, Monday first."""
    calendar = history.sparkSession.range(1).select(_explode_date_range(start, end))
    by_date = union_batches(history, calendar).groupBy("invoice_date")
    medians = (
        by_date.agg(F.coalesce(F.sum("day_amount"), F.lit(0.0)).alias("total"))
        .groupBy(F.weekday("invoice_date"))
        .agg(F.percentile("total", 0.5, weight))
    )
    median_by_weekday = dict(medians.collect())
    average = sum(median_by_weekday.values()) / len(median_by_weekday)
    return F.lit([median_by_weekday.get(weekday, average) for weekday in range(7)])


def _explode_date_range(start: date, end: date) -> Column:
    return F.explode(F.sequence(F.lit(start), F.lit(end))).alias("invoice_date")
