"""Forecast error metrics, as aggregate expressions that work with any grouping."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, sqrt, when

# Errors in holiday weeks are weighted five times as heavily as errors in other weeks.
HOLIDAY_WEIGHT = 5.0
NON_HOLIDAY_WEIGHT = 1.0

ErrorMetric = Callable[[str, str], Column]
"""A function that builds an aggregate expression from the actual and predicted column names."""


def holiday_weight(flag: str = "is_holiday") -> Column:
    """Return the row weight for a boolean or 0/1 holiday flag."""
    return when(col(flag).cast("boolean"), HOLIDAY_WEIGHT).otherwise(NON_HOLIDAY_WEIGHT)


def absolute_error(actual: str, predicted: str) -> Column:
    return F.abs(col(predicted) - col(actual))


def mse(actual: str, predicted: str) -> Column:
    error = absolute_error(actual, predicted)
    return avg(error * error)


def rmse(actual: str, predicted: str) -> Column:
    return sqrt(mse(actual, predicted))


def mae(actual: str, predicted: str) -> Column:
    return avg(absolute_error(actual, predicted))


def wmae(actual: str, predicted: str, flag: str = "is_holiday") -> Column:
    """Return the holiday-weighted mean absolute error, ignoring nulls as the other metrics do."""
    error = absolute_error(actual, predicted)
    weight = holiday_weight(flag)
    return F.sum(weight * error) / F.sum(when(error.isNotNull(), weight))
