"""Logistic regression that returns the fitted model as a plain column expression."""

import logging
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.storage import checkpoint_with_metrics

logger = logging.getLogger(__name__)

# Divided by the example count and added to the penalty, to shrink coefficients on small samples.
_PRIOR_EXAMPLES = 2


def fit_probability(
    examples: DataFrame,
    features: Sequence[str],
    penalty: float = 0.01,
    bin_width: float = 0.05,
) -> Column:
    """Fit the probability of ``label`` on examples weighted by ``weight``.

    If either class is missing, no model is fitted and a constant smoothed rate is returned.

    Examples whose features round to the same multiples of ``bin_width`` are aggregated first. Every
    example still contributes, but the cost of each solver iteration is independent of their number.
    """
    rounded = [
        (F.rint(F.col(name) / bin_width) * bin_width).alias(name) for name in features
    ]
    binned = examples.groupBy(
        F.col("label").cast("double").alias("label"), *rounded
    ).agg(F.sum("weight").alias("weight"), F.count("*").alias("examples"))
    training, class_counts = checkpoint_with_metrics(
        binned.withColumn("features", array_to_vector(F.array(*features))),
        positive=F.expr("zeroifnull(sum(examples * label))"),
        negative=F.expr("zeroifnull(sum(examples * (1 - label)))"),
    )
    count = sum(class_counts.values())
    if not all(class_counts.values()):
        logger.warning(
            "the %d examples do not show both outcomes, so no model is fitted", count
        )
        return F.lit((class_counts["positive"] + 1) / (count + 2))
    penalty += _PRIOR_EXAMPLES / count
    model = LogisticRegression(weightCol="weight", regParam=penalty, tol=1e-5).fit(
        training
    )
    terms = (
        float(coef) * F.col(name) for coef, name in zip(model.coefficients, features)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
