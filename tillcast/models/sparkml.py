"""Adapters for using any `pyspark.ml` regressor in place of the built-in ones."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Transformer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, transform, when, zeroifnull

from tillcast.functions.columns import all_not_null, as_vector
from tillcast.models.base import PREDICTION, Model, Regressor

_FEATURES = "_features"
_PREDICTION = "_prediction"


@dataclass(frozen=True)
class SparkMLModel(Model):
    fitted: Transformer
    predictors: Sequence[str]

    def predict(self, df: DataFrame, output_col: str = PREDICTION) -> DataFrame:
        # Vectors cannot hold nulls, so zero-fill missing features and null out those predictions.
        values = transform(as_vector(self.predictors), lambda value: zeroifnull(value))
        return (
            self.fitted.transform(df.withColumn(_FEATURES, array_to_vector(values)))
            .withColumn(
                output_col, when(all_not_null(self.predictors), col(_PREDICTION))
            )
            .drop(_FEATURES, _PREDICTION)
        )


@dataclass(frozen=True)
class SparkMLRegressor(Regressor):
    """Wraps an unfitted estimator such as `GBTRegressor()`, overriding its column params."""

    estimator: Estimator

    def fit(
        self, df: DataFrame, feature_cols: Sequence[str], label_col: str
    ) -> SparkMLModel:
        columns = {
            "featuresCol": _FEATURES,
            "labelCol": label_col,
            "predictionCol": _PREDICTION,
        }
        param_map = {
            self.estimator.getParam(name): column for name, column in columns.items()
        }
        features = array_to_vector(as_vector(feature_cols)).alias(_FEATURES)
        return SparkMLModel(
            self.estimator.fit(df.select(features, label_col), param_map), feature_cols
        )
