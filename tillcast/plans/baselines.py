"""Naive baseline forecasts used to benchmark trained models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    isnotnull,
    lit,
    struct,
    try_divide,
)

from tillcast.functions.columns import forecast_id
from tillcast.functions.metrics import rmse, wmae
from tillcast.models.base import PREDICTION
from tillcast.models.validation import ScoreSummary
from tillcast.operators.folds import FOLD, assign_series_folds
from tillcast.schemas import LABEL, SERIES_KEY, SERIES_WEEK_KEY
from tillcast.session import run_concurrently, create_small_dataframe
from tillcast.sources.forecast_files import write_forecast
from tillcast.sources.scratch import (
    checkpoint,
    resolve_output_folder,
    materialize_to_parquet,
)
from tillcast.sources.stored import write_table
from tillcast.sources.tables import Tables

# Exactly 52 weeks, so the prior-year date falls on the same weekday.
YEAR_IN_DAYS = 364

_BASELINE_SCORES_SCHEMA = (
    "fold int, holdout_rows long, rmse double, wmae double, "
    "mean_wmae double, std_wmae double, min_wmae double, max_wmae double, is_best boolean"
)


def _sales_totals(sales: DataFrame, *keys: str | Column) -> DataFrame:
    return sales.groupBy(*keys).agg(
        F.sum(LABEL).alias("total"), count("*").alias("n_rows")
    )


def baseline_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate a baseline that predicts each series' mean over the other four folds."""
    df = assign_series_folds(Tables(spark, data_dir).history.filter(isnotnull(LABEL)))
    df = checkpoint(df.select(*SERIES_KEY, FOLD, LABEL, "is_holiday"))

    def sum_out_of_fold(column: str) -> Column:
        return F.sum(column).over(Window.partitionBy(*SERIES_KEY)) - col(column)

    mean = (sum_out_of_fold("total") / sum_out_of_fold("n_rows")).alias(PREDICTION)
    scores = sorted(
        df.join(
            _sales_totals(df, *SERIES_KEY, FOLD).select(*SERIES_KEY, FOLD, mean),
            [*SERIES_KEY, FOLD],
        )
        .groupBy(FOLD)
        .agg(count("*"), rmse(LABEL, PREDICTION), wmae(LABEL, PREDICTION).alias("wmae"))
        .collect()
    )
    if not scores:
        return create_small_dataframe(spark, [], _BASELINE_SCORES_SCHEMA)
    summary = ScoreSummary.of(score.wmae for score in scores)
    best = min(scores, key=lambda score: score.wmae)
    return create_small_dataframe(
        spark, [(*s, *summary, s is best) for s in scores], _BASELINE_SCORES_SCHEMA
    )


def _estimate(basis: str, total: Column, n_rows: Column) -> Column:
    mean = try_divide(total.cast("double"), n_rows).alias(LABEL)
    return struct(mean, lit(basis).alias("basis"), n_rows.cast("long").alias("n_rows"))


def seasonal_estimates(history: DataFrame, requests: DataFrame) -> DataFrame:
    """Estimate each request as the mean historical sales at the finest grain that has data."""
    sales = history.filter(isnotnull(LABEL))
    sum_exprs = [F.sum(name).alias(name) for name in ("total", "n_rows")]
    by_series, (min_date, max_date) = run_concurrently(
        history.sparkSession,
        [
            lambda: materialize_to_parquet(_sales_totals(sales, *SERIES_KEY)),
            lambda: requests.agg(F.min("week_date"), F.max("week_date")).first(),
        ],
    )
    by_dept = materialize_to_parquet(by_series.groupBy("dept").agg(*sum_exprs))
    total, n_rows = by_dept.agg(*sum_exprs).first()

    prior_year_bounds = (
        date_sub(lit(day).cast("date"), YEAR_IN_DAYS) for day in (min_date, max_date)
    )
    prior_year_sales = sales.filter(col("week_date").between(*prior_year_bounds))
    by_week = _sales_totals(
        prior_year_sales,
        *SERIES_KEY,
        date_add("week_date", YEAR_IN_DAYS).alias("week_date"),
    )

    fallback_levels = {
        "last_year": (by_week, SERIES_WEEK_KEY),
        "series": (by_series, SERIES_KEY),
        "dept": (by_dept, ["dept"]),
    }
    for basis, (totals, join_keys) in fallback_levels.items():
        estimate = _estimate(basis, col("total"), col("n_rows")).alias(f"by_{basis}")
        requests = requests.join(
            totals.select(*join_keys, estimate), list(join_keys), "left"
        )
    overall = _estimate("overall", lit(total), lit(n_rows or 0))
    finest_estimate = coalesce(
        *(f"by_{basis}" for basis in fallback_levels), overall
    ).alias("narrowest")
    return requests.select(forecast_id().alias("id"), finest_estimate).select(
        "id", "narrowest.*"
    )


def seasonal_baseline_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a seasonal naive forecast using sales from the same week of the prior year.

    Falls back to the series mean, then the department mean, then the overall mean.
    """
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "seasonal-baseline")
    estimates = seasonal_estimates(tables.history, tables.requests)
    estimates = write_table(estimates, f"{folder}/estimates")
    write_forecast(estimates, f"{folder}/forecast")
    return estimates
