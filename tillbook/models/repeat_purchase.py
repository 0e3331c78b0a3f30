"""Predict the probability that an existing customer buys again within a time horizon."""

import math
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.models.logistic import fit_probability
from tillbook.operators.customers import customer_sales
from tillbook.storage import checkpoint

# Half-lives of the short-term and long-term exponentially decayed purchase rates.
HALF_LIFE_DAYS = {"recent_pace": 7, "steady_pace": 21}


def repeat_purchase_model(
    fact: DataFrame, cutoff: date, horizon_days: int = 28
) -> DataFrame:
    """Score customers seen before ``cutoff`` and include the actual ``bought_again`` outcome.

    The model is trained on a snapshot from one horizon earlier, whose labels are fully observed by
    the cutoff.
    """
    invoices = checkpoint(
        customer_sales(fact)
        .select("customer_id", "invoice_date", "invoice_no")
        .distinct()
    )
    training = _customer_features_as_of(
        invoices, cutoff - timedelta(horizon_days), horizon_days
    )
    examples = training.withColumns(
        {"label": F.col("bought_again"), "weight": F.lit(1.0)}
    )
    probability = fit_probability(examples, list(HALF_LIFE_DAYS), penalty=0.05)
    return _customer_features_as_of(invoices, cutoff, horizon_days).select(
        "customer_id",
        "prior_invoices",
        probability.alias("probability"),
        "bought_again",
    )


def _customer_features_as_of(
    invoices: DataFrame, cutoff: date, horizon_days: int
) -> DataFrame:
    """Return the invoice count, log purchase rates and label per customer as of ``cutoff``."""
    age_days = F.datediff(F.lit(cutoff), "invoice_date")

    def log_purchase_rate(half_life: int) -> Column:
        decay = math.log(2) / half_life
        invoices_per_day = decay * F.sum(F.when(age_days > 0, F.exp(-decay * age_days)))
        return F.log(invoices_per_day + 1e-4)

    return (
        invoices.groupBy("customer_id")
        .agg(
            F.count_distinct(F.when(age_days > 0, F.col("invoice_no"))).alias(
                "prior_invoices"
            ),
            *(
                log_purchase_rate(half_life).alias(name)
                for name, half_life in HALF_LIFE_DAYS.items()
            ),
            F.bool_or(age_days.between(1 - horizon_days, 0)).alias("bought_again"),
        )
        .where("prior_invoices > 0")
    )
