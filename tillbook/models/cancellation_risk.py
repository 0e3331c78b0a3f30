"""Predict the probability that a purchase is cancelled within a time window."""

from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import Period, as_instant
from tillbook.models.logistic import fit_probability
from tillbook.operators import cleaning
from tillbook.operators.skew import Lookup, join_lookups
from tillbook.session import run_concurrently
from tillbook.storage import checkpoint, checkpoint_with_metrics

_CUSTOMER_PRODUCT_KEY = ("customer_id", "stock_code")
_EVENT_KEY = (*_CUSTOMER_PRODUCT_KEY, "invoice_ts")
_ONE_MICROSECOND = timedelta(microseconds=1)

# Grouping columns for the cancellation history features. The product family (the first word of
# the description) provides a signal for products with too few sales of their own.
_GROUP_COLUMNS = ("customer_id", "stock_code", "family")
_LIFT_COLUMNS = tuple(f"{group}_lift" for group in _GROUP_COLUMNS)


def cancellation_risk_model(
    lines: DataFrame, cutoff: date | datetime, window: timedelta = timedelta(days=14)
) -> DataFrame:
    """Score purchases from ``cutoff`` onward and flag those ``cancelled`` within ``window``.

    The model is trained on purchases whose window closed before the cutoff. Its features are the
    cancellation lift of the customer, product and product family, and how often the customer had
    bought the product.
    """
    cutoff = as_instant(cutoff)
    cancellations = _cancellations_by_slot(lines, window)
    periods = Period.of(date.min, cutoff - window - _ONE_MICROSECOND), Period.of(
        cutoff, datetime.max
    )
    training, holdout = (
        _label_purchases(_aggregate_purchases(lines, period), cancellations, window)
        for period in periods
    )
    history, totals = checkpoint_with_metrics(
        training.groupBy(*_CUSTOMER_PRODUCT_KEY).agg(
            F.min("family").alias("family"),
            F.count("*").alias("bought"),
            F.count_if("cancelled").alias("taken_back"),
        ),
        bought=F.sum("bought"),
        taken_back=F.sum("taken_back"),
    )
    base_rate = ((totals["taken_back"] or 0) + 1) / ((totals["bought"] or 0) + 2)
    holdout, purchase_counts, *group_totals = run_concurrently(
        lines.sparkSession,
        partial(checkpoint, holdout),
        partial(
            Lookup.of,
            history.select(*_CUSTOMER_PRODUCT_KEY, "bought"),
            *_CUSTOMER_PRODUCT_KEY,
        ),
        *(partial(_build_group_totals, history, group) for group in _GROUP_COLUMNS),
    )
    features = join_lookups(
        holdout, [purchase_counts, *group_totals], "left"
    ).withColumns(
        {**_log_lift_features(base_rate), "habit": F.log1p(F.zeroifnull("bought"))}
    )
    probability = _fit_cancellation_probability(history, group_totals, base_rate)
    return features.select(*_EVENT_KEY, probability.alias("probability"), "cancelled")


def _fit_cancellation_probability(
    history: DataFrame, group_totals: list[Lookup], base_rate: float
) -> Column:
    # Exclude each example's own customer-product pair from the totals to avoid target leakage.
    lifts = _log_lift_features(base_rate, F.col("bought"), F.col("taken_back"))
    examples = (
        join_lookups(history, group_totals)
        .withColumns(lifts)
        .selectExpr(
            *_LIFT_COLUMNS,
            "log(bought) AS habit",
            "stack(2, true, taken_back, false, bought - taken_back) AS (label, weight)",
        )
    )
    return fit_probability(
        examples.where("weight > 0"), [*_LIFT_COLUMNS, "habit"], penalty=0.005
    )


def _lines_with_complete_keys(lines: DataFrame) -> DataFrame:
    typed = cleaning.normalize_customer_id(
        cleaning.coerce_timestamp(lines), on_error="null"
    )
    return cleaning.drop_incomplete(typed, ["invoice_no", *_EVENT_KEY])


def _aggregate_purchases(lines: DataFrame, period: Period) -> DataFrame:
    """Return one row per customer, product and purchase time, with the product's ``family``."""
    in_period = cleaning.filter_period(cleaning.exclude_cancellations(lines), period)
    purchases = cleaning.coerce_numeric(
        _lines_with_complete_keys(in_period), ["quantity"]
    ).where("quantity > 0")
    family = F.xxhash64(F.upper(F.substring_index(F.trim("description"), " ", 1)))
    return purchases.groupBy(*_EVENT_KEY).agg(F.min(family).alias("family"))


def _cancellations_by_slot(lines: DataFrame, window: timedelta) -> Lookup:
    """Build a cancellation lookup keyed by customer, product and time slot of length ``window``.

    Each row holds the slot's last cancellation and the next slot's first. These are enough to label
    any purchase in the slot, which avoids joining it to every cancellation of its customer-product
    pair.
    """
    cancelled = _with_time_slot(
        _lines_with_complete_keys(cleaning.select_cancellations(lines)), window
    )
    stack_expr = "stack(2, slot, time, NULL, slot - 1, NULL, time) AS (slot, own, next)"
    slots = cancelled.selectExpr(*_CUSTOMER_PRODUCT_KEY, stack_expr).groupBy(
        *_CUSTOMER_PRODUCT_KEY, "slot"
    )
    cancellation_times = slots.agg(
        F.max("own").alias("last_own"), F.min("next").alias("first_next")
    )
    return Lookup.of(cancellation_times, *_CUSTOMER_PRODUCT_KEY, "slot")


def _label_purchases(
    purchases: DataFrame, cancellations: Lookup, window: timedelta
) -> DataFrame:
    label_expr = f"(last_own >= time OR first_next - time <= {window // _ONE_MICROSECOND}) IS TRUE AS cancelled"
    joined = cancellations.join_to(_with_time_slot(purchases, window), "left")
    return joined.selectExpr(*purchases.columns, label_expr)


def _with_time_slot(df: DataFrame, window: timedelta) -> DataFrame:
    time_expr = "unix_micros(invoice_ts)"
    window_micros = window // _ONE_MICROSECOND
    slot_expr = (
        f"({time_expr} - pmod({time_expr}, {window_micros})) DIV {window_micros}"
    )
    return df.selectExpr("*", f"{time_expr} AS time", f"{slot_expr} AS slot")


def _build_group_totals(history: DataFrame, group: str) -> Lookup:
    totals = history.groupBy(group).agg(
        F.sum("bought").alias(f"{group}_bought"),
        F.sum("taken_back").alias(f"{group}_taken_back"),
    )
    return Lookup.of(totals, group)


def _log_lift_features(
    base_rate: float,
    excluded_purchases: Column | int = 0,
    excluded_cancellations: Column | int = 0,
) -> dict[str, Column]:
    """Return each group's log ratio of observed to expected cancellations, add-one smoothed."""

    def log_lift(group: str) -> Column:
        observed = F.zeroifnull(f"{group}_taken_back") - excluded_cancellations
        expected = base_rate * (F.zeroifnull(f"{group}_bought") - excluded_purchases)
        return F.log1p(observed) - F.log1p(expected)

    return dict(zip(_LIFT_COLUMNS, map(log_lift, _GROUP_COLUMNS)))
