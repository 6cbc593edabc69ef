"""Shared training utilities: the holdout split, linear regression and evaluation reports."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, percentile_approx, substring

from wakeline.session import materialize_with_metrics

logger = logging.getLogger(__name__)

_HELD_OUT_SUFFIXES = ("1", "2", "3", "4")
_MEDIAN_ACCURACY = 1000


@dataclass(frozen=True)
class EvaluationResult:
    """A model's predictions and evaluation metrics."""

    predictions: DataFrame
    report: dict


def is_held_out() -> Column:
    """Return whether the aircraft is in the 25% holdout set. Splitting by aircraft prevents track leakage."""
    return substring("icao24", -1, 1).isin(*_HELD_OUT_SUFFIXES)


def approx_median(value: Column) -> Column:
    """Approximate the median using a mergeable quantile sketch of bounded size."""
    return percentile_approx(value, 0.5, _MEDIAN_ACCURACY)


def fit_correction(
    df: DataFrame,
    features: Sequence[str],
    residual: Column,
    path: str,
    intercept: bool = False,
) -> Column:
    """Fit and save a linear model of a baseline's ``residual``, and return its prediction as a column expression.

    If there are no labels, or they are constant and ``intercept`` is false, skip the fit and return a zero correction.
    """
    training, label_stats = materialize_with_metrics(
        df.select(*features, residual.cast("double").alias("label")),
        lowest=F.min("label"),
        highest=F.max("label"),
    )
    if label_stats["lowest"] is None or (
        label_stats["lowest"] == label_stats["highest"] and not intercept
    ):
        return lit(0.0)
    regression = LinearRegression(
        solver="normal", regParam=1e-6, fitIntercept=intercept
    )
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(features), outputCol="features"),
            regression,
        ]
    ).fit(training)
    model.save(path)
    fitted = model.stages[-1]
    return (
        sum(
            col(name) * float(weight)
            for name, weight in zip(features, fitted.coefficients)
        )
        + fitted.intercept
    )


def write_report(metrics: DataFrame, path: str) -> dict:
    """Write a single row of evaluation metrics as JSON, log it and return it as a dict."""
    metrics.write.option("ignoreNullFields", False).json(path)
    report = (
        metrics.sparkSession.read.schema(metrics.schema).json(path).first().asDict()
    )
    logger.info("%s: %s", path, report)
    return report
