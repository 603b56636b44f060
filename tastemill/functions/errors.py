"""Prediction error metrics. Aggregates over empty input return null, never zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def rmse(error: Column) -> Column:
    """Aggregate: the root mean square of the non-null errors."""
    return F.sqrt(F.avg(error * error))


def variance(values: Column) -> Column:
    """Aggregate: the population variance. Constant input gives exactly 0, which `var_pop` may not due to rounding."""
    return F.when(F.min(values) == F.max(values), 0.0).otherwise(F.var_pop(values))


def constant_rmse(constant: Column, rating: Column) -> Column:
    """Aggregate: the RMSE of always predicting `constant`, which may itself be an aggregate.

    Mean squared error is variance plus squared bias, so computing the constant needs no separate pass.
    """
    return F.sqrt(variance(rating) + F.pow(F.avg(rating) - constant, 2))


def improvement_pct(baseline_rmse: Column, model_rmse: Column) -> Column:
    """Return the percentage reduction in RMSE relative to the baseline, or null if the baseline is zero."""
    return F.try_divide(100 * (baseline_rmse - model_rmse), baseline_rmse)


def format_percent(percent: Column) -> Column:
    return F.when(percent.isNotNull(), F.format_string("%.2f%%", percent))
