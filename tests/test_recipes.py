"""End-to-end tests for the three forecasting pipelines and the model selection jobs."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import AnalysisException

from tests.plain_models import query_pandas, predict, rmse
from tests.support import (
    assert_same_rows,
    csv_headers,
    weighted_error,
    write_inputs,
)
from tillcast import cli
from tillcast.operators.folds import CUTOFF
from tillcast.plans import grouped, neural, preparation
from tillcast.plans.preparation import SERIES_PREDICTORS, SUITE_PREDICTORS
from tillcast.plans.preparation_sql import (
    NEURAL_PREPARED_ROWS,
    SERIES_TRAINING_ROWS,
    SUITE_PREPARED_ROWS,
)
from tillcast.schemas import CSV_HEADERS, LABEL, MODEL_INPUTS
from tillcast.sources.tables import Tables

SUITE = list(SUITE_PREDICTORS)
SERIES = list(SERIES_PREDICTORS)


def write_csv_inputs(
    data_dir: str, csv_dir, column_mapping, line_sep: str = "\n"
) -> str:
    csv_dir.mkdir()
    for name in MODEL_INPUTS:
        pdf = query_pandas(data_dir, f"FROM {name}").rename(columns=column_mapping)
        pdf.to_csv(
            csv_dir / f"{name}.csv", index=False, na_rep="NA", lineterminator=line_sep
        )
    return str(csv_dir)


def test_imputation_and_clipping_order_per_pipeline(spark, tmp_path):
    week1 = date(2012, 9, 21)
    week2 = date(2012, 9, 28)
    future_week = date(2012, 11, 2)
    markdowns = {
        (1, week1): -30.0,
        (1, week2): None,
        (2, week1): 90.0,
        (2, future_week): 60.0,
    }
    input_dir = write_inputs(
        tmp_path,
        stores=[(1, "A", 1_000), (2, "B", 500), (3, "C", 200)],
        store_weeks=[
            (*key, 1, 1, 1, m, 1, 1, 1, 1, 1, False) for key, m in markdowns.items()
        ],
        sales_history=[
            (s, 1, week, 1.0, False) for s, week in [*list(markdowns)[:3], (3, week1)]
        ],
    )

    def collect_markdown2(job):
        return [
            row.markdown2
            for row in job(spark, input_dir).sort("store", "week_date").collect()
        ]

    assert collect_markdown2(preparation.suite_prepared_rows) == [0, 40, 90, None]
    assert collect_markdown2(preparation.series_prepared_rows) == [-30, 0, 90, 0]
    assert collect_markdown2(preparation.neural_prepared_rows) == [0, 0, 90, 0]


def test_neural_pipeline_runs_from_csv_with_consistent_job_outputs(
    spark, small_dir, tmp_path
):
    data = dict(list(query_pandas(small_dir, NEURAL_PREPARED_ROWS).groupby("dataset")))
    low, high = data["train"][LABEL].agg(["min", "max"])
    csv_dir = write_csv_inputs(small_dir, tmp_path / "in", CSV_HEADERS)
    out_dir = tmp_path / "out"
    forecast = neural.neural_forecast(spark, csv_dir, str(out_dir)).toPandas()[LABEL]
    n_unseen = data["request"].type_code.isna().sum()
    assert (
        len(forecast) == len(data["request"])
        and forecast.dropna().between(low, high).all()
    )
    assert (
        forecast.isna().sum()
        == len(pd.read_parquet(out_dir / "quarantine"))
        == n_unseen
        > 0
    )
    assert csv_headers(out_dir) == {"Store,Dept,Date,ID,Weekly_Sales"}

    history = neural.neural_training_history(spark, small_dir)
    assert_same_rows(
        history, spark.read.parquet(f"{out_dir}/reports/training_history"), rtol=1e-4
    )
    last = history.where("epoch = 25").first()
    assert (last.train_rows, last.validation_rows) == (
        len(data["train"]),
        len(data["validation"]),
    )
    assert last.baseline_loss == pytest.approx(
        data["train"][LABEL].var(ddof=0) / (high - low) ** 2
    )

    val = neural.neural_holdout_predictions(spark, small_dir).toPandas()
    np.testing.assert_allclose(
        val.predicted_sales, val.scaled_prediction * (high - low) + low
    )
    val_rmse = rmse(val, val.predicted_sales)
    assert (val_rmse / (high - low)) ** 2 == pytest.approx(last.val_loss, rel=1e-4)
    assert val_rmse < rmse(val, (low + high) / 2)


def test_network_reduces_loss_and_beats_mean_baseline_on_large_dataset(
    spark, large_dir
):
    prepared = preparation.NeuralPreparation.fit(Tables(spark, large_dir))
    model, _ = neural.train_network(prepared, seed=0)
    first = model.history[0]
    last = model.history[-1]
    val_stats = model.validation
    assert model.train.n_rows > 300_000
    assert last.loss < first.loss and last.val_loss < first.val_loss
    assert last.val_loss < 0.95 * (
        val_stats.variance + (val_stats.mean - model.train.mean) ** 2
    )


def test_store_trees_beat_mean_baseline_and_small_stores_have_one_leaf(
    spark, medium_dir
):
    result = (
        grouped.per_store_tree_scores(spark, medium_dir).toPandas().set_index("store")
    )
    expected = {}
    for store, pdf in query_pandas(medium_dir, SERIES_TRAINING_ROWS).groupby("store"):
        train = pdf[pdf.week_date <= CUTOFF]
        val = pdf[pdf.week_date > CUTOFF]
        if len(train) and len(val):
            expected[store] = (
                len(train),
                len(val),
                weighted_error(val, train[LABEL].mean()),
            )
    assert sorted(result.index) == list(expected)
    np.testing.assert_allclose(result.sort_index().iloc[:, :3], list(expected.values()))
    small = result[result.train_rows < 200]
    assert (small.n_leaves == 1).all() and (small.wmae == small.baseline_wmae).all()
    assert result.wmae.sum() < result.baseline_wmae.sum()


def test_cli_passes_typed_options_to_job(spark, small_dir, tmp_path):
    options = [
        "--data-dir",
        small_dir,
        "--cutoff",
        "2000-01-01",
        "--result",
        f"{tmp_path}/result",
    ]
    cli.main(["time_split", *options])
    assert set(pd.read_parquet(tmp_path / "result").dataset) == {"validation"}
    with pytest.raises(AnalysisException, match="already exists"):
        cli.main(["time_split", *options])
