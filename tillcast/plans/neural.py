"""Neural pipeline: a stacked LSTM on scaled predictors, validated on the weeks after a cutoff."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, lit

from tillcast.functions.columns import forecast_id
from tillcast.models.base import PREDICTION
from tillcast.models.lstm import SCALED_PREDICTION, Lstm, LstmModel
from tillcast.operators.folds import split_by_date
from tillcast.operators.profiling import null_counts, preview
from tillcast.plans.preparation import NEURAL_PREDICTORS, NeuralPreparation
from tillcast.schemas import LABEL, SERIES_WEEK_KEY
from tillcast.session import create_small_dataframe
from tillcast.sources.forecast_files import KEYED_LAYOUT, write_forecast
from tillcast.sources.scratch import resolve_output_folder, materialize_to_parquet
from tillcast.sources.stored import write_tables
from tillcast.sources.tables import Tables

_TRAINING_HISTORY_SCHEMA = (
    "epoch int, train_rows long, validation_rows long, baseline_loss double, "
    "loss double, val_loss double"
)


def train_network(
    preparation: NeuralPreparation, seed: int
) -> tuple[LstmModel, DataFrame]:
    """Train on the weeks through the cutoff; return the model and post-cutoff validation set."""
    train, validation = split_by_date(materialize_to_parquet(preparation.history()))
    return Lstm(seed=seed).fit(train, NEURAL_PREDICTORS, LABEL, validation), validation


def _build_training_history(spark: SparkSession, model: LstmModel) -> DataFrame:
    dataset_stats = (model.train.n_rows, model.validation.n_rows, model.train.variance)
    epoch_rows = [(epoch, *dataset_stats, *losses) for epoch, *losses in model.history]
    return create_small_dataframe(spark, epoch_rows, _TRAINING_HISTORY_SCHEMA)


def neural_training_history(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Return the LSTM's training and validation loss per epoch, with a training-mean baseline."""
    model, _ = train_network(NeuralPreparation.fit(Tables(spark, data_dir)), seed)
    return _build_training_history(spark, model)


def neural_holdout_predictions(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Return the LSTM's predictions for the validation weeks, both scaled and in sales units."""
    model, validation = train_network(
        NeuralPreparation.fit(Tables(spark, data_dir)), seed
    )
    label_min, label_max = model.scale.ranges[LABEL]
    return model.predict_scaled(validation).select(
        *SERIES_WEEK_KEY,
        LABEL,
        lit(label_min).alias("label_min"),
        lit(label_max).alias("label_max"),
        SCALED_PREDICTION,
        model.in_label_units(SCALED_PREDICTION).alias(PREDICTION),
    )


def neural_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = 0
) -> DataFrame:
    """Forecast every request with the LSTM; store types unseen in the history get a null forecast.

    Within `output_dir`, forecasts go to `forecast` and requests with unseen store types to
    `quarantine`. `reports` holds a preview of the stores, the null counts of the conditions and
    the training history.
    """
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "neural")
    preparation = NeuralPreparation.fit(tables)
    model, _ = train_network(preparation, seed)
    requests = preparation.requests()
    outputs = {
        "quarantine": requests.filter(isnull("type_code")),
        "reports/first_stores": preview(tables.stores, ["store"]),
        "reports/null_counts": null_counts(tables.conditions),
        "reports/training_history": _build_training_history(spark, model),
    }
    write_tables(spark, outputs, folder)
    forecast = model.predict(requests, LABEL).withColumn("id", forecast_id())
    return write_forecast(forecast, f"{folder}/forecast", KEYED_LAYOUT)
