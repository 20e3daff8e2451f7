"""Least squares and ridge regression, solved from moments that Spark aggregates in one pass."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr

from tillcast.functions.columns import literal, quoted
from tillcast.models.base import PREDICTION, Model, Regressor
from tillcast.operators.moments import Moments, merge_all, moments_by, total_moments
from tillcast.session import create_small_dataframe
from tillcast.sources import files

# Relative singular value cutoff below which the normalized features are treated as collinear.
_COLLINEARITY_TOLERANCE = 1e-9


def solve_ridge(
    moments: Moments, alpha: float, feature_mask: np.ndarray | bool = True
) -> np.ndarray:
    """Regress the last column on the others and return the intercept followed by the slopes.

    The penalty is `alpha` times the sum of squared slopes, with features centered and scaled to unit
    norm. Collinear features get the minimum-norm solution on that scale. Features that are constant
    or excluded by `feature_mask` get a slope of 0.
    """
    norms = moments.spread[:-1]
    active = np.flatnonzero((norms > 0) & feature_mask)
    slopes = np.zeros(len(norms))
    if len(active):
        normalized = moments.factor[:, active] / norms[active]
        design = np.vstack([normalized, np.sqrt(alpha) * np.eye(len(active))])
        target = np.concatenate([moments.factor[:, -1], np.zeros(len(active))])
        solution = (
            np.linalg.lstsq(design, target, rcond=_COLLINEARITY_TOLERANCE)[0]
            / norms[active]
        )
        # Give identical features the same slope so that rounding error cannot affect their ranking.
        ranges = (moments.high - moments.low)[active]
        distances = np.abs(normalized[:, :, None] - normalized[:, None, :]).max(axis=0)
        slopes[active] = solution[
            ((distances < 1e-12) & (ranges[:, None] == ranges)).argmax(axis=1)
        ]
    return np.concatenate([[moments.mean[-1] - slopes @ moments.mean[:-1]], slopes])


def linear_prediction(coefs_expr: str, feature_cols: Sequence[str]) -> Column:
    """Build the prediction column from `coefs_expr`, a SQL array of the intercept and slopes."""
    products = (
        f"{coefs_expr}[{i}] * double({quoted(name)})"
        for i, name in enumerate(feature_cols, 1)
    )
    return expr(" + ".join([f"{coefs_expr}[0]", *products]))


@dataclass(frozen=True)
class LinearModel(Model):
    predictors: Sequence[str]
    intercept: float
    slopes: Sequence[float]

    @classmethod
    def from_terms(cls, feature_cols: Sequence[str], coefs: np.ndarray) -> LinearModel:
        return cls(list(feature_cols), float(coefs[0]), coefs[1:].tolist())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LinearModel:
        return cls(**files.load_json(spark, path))

    def save(self, spark: SparkSession, path: str) -> None:
        files.save_json(spark, path, asdict(self))

    def predict(self, df: DataFrame, output_col: str = PREDICTION) -> DataFrame:
        coefs = ", ".join(map(literal, (self.intercept, *self.slopes)))
        return df.withColumn(
            output_col, linear_prediction(f"array({coefs})", self.predictors)
        )

    @classmethod
    def predict_each(
        cls,
        models: Mapping[int, LinearModel],
        df: DataFrame,
        key_col: str,
        output_col: str = PREDICTION,
    ) -> DataFrame:
        coef_rows = [
            (key, [model.intercept, *model.slopes]) for key, model in models.items()
        ]
        lookup_df = create_small_dataframe(
            df.sparkSession, coef_rows, f"{key_col} int, _terms array<double>"
        )
        feature_cols = next((model.predictors for model in models.values()), [])
        prediction = linear_prediction("_terms", feature_cols)
        return (
            df.join(broadcast(lookup_df), key_col)
            .withColumn(output_col, prediction)
            .drop("_terms")
        )

    def rmse_on(self, moments: Moments) -> float:
        """Compute the root mean squared error on the data summarized by `moments`."""
        residual_coefs = np.append(self.slopes, -1.0)
        bias = self.intercept + residual_coefs @ moments.mean
        residual_std = np.linalg.norm(moments.factor @ residual_coefs) / np.sqrt(
            moments.n_rows
        )
        return float(np.hypot(bias, residual_std))

    def coefficients(self, spark: SparkSession) -> DataFrame:
        """Return each `term` with its `coefficient` and `rank_no` (1 for the lowest slope)."""
        sorted_slopes = sorted(zip(self.slopes, self.predictors))
        ranked = [
            (name, slope, rank) for rank, (slope, name) in enumerate(sorted_slopes, 1)
        ]
        schema = "term string, coefficient double, rank_no int"
        return create_small_dataframe(
            spark, [*ranked, ("intercept", self.intercept, None)], schema
        )


def merge_training_moments(
    fold_moments: Mapping[int, Moments], holdout: int | None
) -> Moments:
    return merge_all(
        moments for fold, moments in fold_moments.items() if fold != holdout
    )


@dataclass(frozen=True)
class Ridge(Regressor):
    """Ridge regression on normalized features. Setting `alpha` to 0 gives ordinary least squares."""

    alpha: float = 0.05

    def solve(self, moments: Moments, feature_cols: Sequence[str]) -> LinearModel:
        return LinearModel.from_terms(feature_cols, solve_ridge(moments, self.alpha))

    def fit(
        self, df: DataFrame, feature_cols: Sequence[str], label_col: str
    ) -> LinearModel:
        return self.solve(total_moments(df, [*feature_cols, label_col]), feature_cols)

    def fit_per_group(
        self,
        df: DataFrame,
        key_cols: Sequence[str],
        feature_cols: Sequence[str],
        label_col: str,
    ) -> DataFrame:
        """Fit one model per group of the integer `key_cols`, returning its `train_rows` and `terms`.

        The models are not collected to the driver; join them to the data and apply `linear_prediction`.
        """
        alpha = self.alpha
        # Rebalance by key to produce fewer partial aggregates; large groups are still split.
        rebalanced_df = df.select(
            *dict.fromkeys([*key_cols, *feature_cols, label_col])
        ).hint("rebalance", *key_cols)
        models_df = moments_by(
            rebalanced_df.sortWithinPartitions(*key_cols),
            key_cols,
            [*feature_cols, label_col],
            finish=lambda moments: np.append(
                moments.n_rows, solve_ridge(moments, alpha)
            ),
        )
        return models_df.select(
            *(col("key")[i].alias(name) for i, name in enumerate(key_cols)),
            col("values")[0].cast("long").alias("train_rows"),
            F.slice("values", 2, len(feature_cols) + 1).alias("terms"),
        )
