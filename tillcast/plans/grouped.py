"""Per-group models: a ridge regression per series, or a decision tree per store."""

from __future__ import annotations

from math import isqrt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    first,
    isnotnull,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tillcast.functions.metrics import wmae
from tillcast.models.base import PREDICTION
from tillcast.models.linear import Ridge, linear_prediction
from tillcast.operators.folds import SERIES_FOLDS, split_by_date
from tillcast.plans import series, suite
from tillcast.plans.history import StoredHistory
from tillcast.plans.preparation import (
    SERIES_MARKDOWNS,
    SERIES_PREDICTORS,
    SeriesPreparation,
    filter_complete_rows,
)
from tillcast.schemas import (
    FORECAST_REQUESTS_SCHEMA,
    LABEL,
    SALES_HISTORY_SCHEMA,
    SERIES_KEY,
    SERIES_WEEK_KEY,
)
from tillcast.session import run_concurrently
from tillcast.sources import files
from tillcast.sources.scratch import (
    checkpoint,
    resolve_output_folder,
    materialize_to_parquet,
)
from tillcast.sources.stored import MergedTable
from tillcast.sources.tables import Tables

# The series predictors that can vary within one series.
WITHIN_SERIES_PREDICTORS = ("is_holiday", "temperature", *SERIES_MARKDOWNS, "month")

# `reports` is a hash of the report IDs a forecast is based on, or null if there are none.
_STORED_FORECASTS_SCHEMA = (
    "store long, dept long, week_date date, is_holiday boolean, previous_sales double, "
    "weekly_sales double, reports long, bucket int"
)
_REQUEST_COLUMNS = FORECAST_REQUESTS_SCHEMA.names
# Target ratio of rows per bucket to the number of buckets.
_BUCKET_SHAPE = 500


def forecast_per_series(
    tables: Tables, history: DataFrame, requests: DataFrame
) -> DataFrame:
    """Add the series' `train_rows` count and a forecast to each request.

    The forecast is null if the series has too few training rows.
    """
    preparation = SeriesPreparation(tables)
    train = filter_complete_rows(preparation.history(history))
    models = Ridge(alpha=0.05).fit_per_group(
        train, SERIES_KEY, WITHIN_SERIES_PREDICTORS, LABEL
    )
    forecast = linear_prediction("terms", WITHIN_SERIES_PREDICTORS)
    return (
        preparation.requests(requests.withColumn("request", struct("*")))
        .join(models, list(SERIES_KEY), "left")
        .select(
            "request.*",
            coalesce("train_rows", lit(0)).alias("train_rows"),
            when(col("train_rows") > SERIES_FOLDS, forecast).alias(LABEL),
        )
    )


def per_series_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a ridge model for every store and department, and forecast its requested weeks."""
    tables = Tables(spark, data_dir)
    return forecast_per_series(tables, tables.history, tables.requests).drop(
        "is_holiday"
    )


class StoredForecasts:
    """Per-series forecasts, hash-bucketed by series so updates rewrite only the affected buckets.

    Staleness is tracked entirely in the stored rows, so any interrupted step is safe to retry.
    Joins with requests use a sort-merge hint: millions of requests compress into a Parquet file
    so small that the planner would otherwise collect them on the driver for a broadcast join.
    """

    def __init__(self, tables: Tables, path: str):
        spark = tables.spark
        layout_path = f"{path}/layout.json"
        if (layout := files.find_json(spark, layout_path)) is None:
            layout = {"buckets": isqrt(tables.requests.count() // _BUCKET_SHAPE) + 1}
            files.save_json(spark, layout_path, layout)
        self._tables = tables
        self._n_buckets = layout["buckets"]
        self.table = MergedTable(
            spark, path, StructType.fromDDL(_STORED_FORECASTS_SCHEMA), "bucket"
        )

    def add_requests(self) -> None:
        """Forecast new requests from the original history and upsert the results."""
        tables = self._tables
        new_requests = materialize_to_parquet(
            tables.requests.join(self._stored(), _REQUEST_COLUMNS, "left_anti")
        )
        if not new_requests.isEmpty():
            initial_columns = {
                "previous_sales": col(LABEL),
                "reports": lit(None).cast("long"),
                "bucket": pmod(xxhash64(*SERIES_KEY), lit(self._n_buckets)).cast("int"),
            }
            forecasts = self._forecast(new_requests, tables.history).withColumns(
                initial_columns
            )
            self.table.upsert(forecasts, SERIES_WEEK_KEY)

    def refit(self, merged_history: DataFrame) -> None:
        """Recompute forecasts for series whose merged reports changed since their last forecast."""
        reports_by_series = merged_history.filter(isnotnull("report_id")).groupBy(
            *SERIES_KEY
        )
        hashes = materialize_to_parquet(
            reports_by_series.agg(bit_xor(xxhash64("report_id")).alias("current"))
        )
        stale = (
            self._stored()
            .join(hashes, list(SERIES_KEY))
            .filter("NOT reports <=> current")
        )
        stale = materialize_to_parquet(
            stale.drop(LABEL, "reports").withColumnRenamed("current", "reports")
        )
        if not stale.isEmpty():
            history = merged_history.select(*SALES_HISTORY_SCHEMA.names)
            self.table.upsert(self._forecast(stale, history), SERIES_WEEK_KEY)

    def read(self) -> DataFrame:
        """Return the stored forecasts for the current requests."""
        forecasts = self._stored().join(
            self._tables.requests, _REQUEST_COLUMNS, "left_semi"
        )
        is_refreshed = isnotnull("reports").alias("refreshed")
        return forecasts.select(*SERIES_WEEK_KEY, "previous_sales", LABEL, is_refreshed)

    def _stored(self) -> DataFrame:
        return self.table.read().hint("merge")

    def _forecast(self, requests: DataFrame, history: DataFrame) -> DataFrame:
        """Add a forecast to each request, fitting models only for the requested series."""
        series_keys = requests.select(*SERIES_KEY).distinct().hint("merge")
        series_history = history.join(series_keys, list(SERIES_KEY), "left_semi")
        return forecast_per_series(self._tables, series_history, requests).drop(
            "train_rows"
        )


def refresh_forecasts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the sales reports, refit only the affected series and upsert their forecasts.

    The first run writes `history` and `forecasts` under `output_dir`. Later runs add new requests
    and new reports, and rewrite nothing if there are none. An interrupted run is safe to retry.
    """
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "refresh")
    history = StoredHistory(spark, f"{folder}/history")
    forecasts = StoredForecasts(tables, f"{folder}/forecasts")

    def merge_reports() -> None:
        history.create_if_absent(tables.history)
        history.merge(tables.reports)

    run_concurrently(spark, [forecasts.add_requests, merge_reports])
    forecasts.refit(history.read())
    return forecasts.read()


def per_store_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a tree per store, regardless of size, and score it on that store's post-cutoff weeks."""
    train, holdout = split_by_date(
        checkpoint(series.training_rows(Tables(spark, data_dir)))
    )
    model = suite.TREE.fit_per_group(train, "store", SERIES_PREDICTORS, LABEL)
    store_trees = model.trees.withColumnsRenamed(
        {"group": "store", "n_rows": "train_rows"}
    )
    return (
        model.predict(holdout)
        .join(store_trees, "store")
        .groupBy("store", "train_rows")
        .agg(
            count("*").alias("holdout_rows"),
            wmae(LABEL, "mean_label").alias("baseline_wmae"),
            first("n_leaves").alias("n_leaves"),
            wmae(LABEL, PREDICTION).alias("wmae"),
        )
    )
