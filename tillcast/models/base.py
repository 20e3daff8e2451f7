"""Base interfaces that make regressors and fitted models interchangeable across jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillcast.operators.folds import training_rows
from tillcast.operators.profiling import union_all
from tillcast.session import run_concurrently

PREDICTION = "predicted_sales"


class Model(ABC):
    """A fitted regressor."""

    @abstractmethod
    def predict(self, df: DataFrame, output_col: str = PREDICTION) -> DataFrame:
        """Set `output_col` to each row's prediction, or to null if any feature is null."""

    @classmethod
    def predict_each(
        cls,
        models: Mapping[int, Model],
        df: DataFrame,
        key_col: str,
        output_col: str = PREDICTION,
    ) -> DataFrame:
        """Score each row with the model for its `key_col` value. Unmatched rows are dropped."""
        predict_tasks = (
            partial(model.predict, df.filter(col(key_col) == key), output_col)
            for key, model in models.items()
        )
        return union_all(run_concurrently(df.sparkSession, predict_tasks))


class Regressor(ABC):
    """An unfitted estimator and its hyperparameters. Training data must not contain nulls."""

    @abstractmethod
    def fit(self, df: DataFrame, feature_cols: Sequence[str], label_col: str) -> Model:
        """Fit a single model on all rows of `df`."""

    def fit_folds(
        self,
        df: DataFrame,
        feature_cols: Sequence[str],
        label_col: str,
        holdouts: Sequence[int | None],
    ) -> dict[int | None, Model]:
        """Fit one model per fold in `holdouts`, excluding that fold. None trains on all rows.

        Subclasses override this when the fits can share passes over the data.
        """
        fit_tasks = (
            partial(self.fit, training_rows(df, k), feature_cols, label_col)
            for k in holdouts
        )
        return dict(zip(holdouts, run_concurrently(df.sparkSession, fit_tasks)))
