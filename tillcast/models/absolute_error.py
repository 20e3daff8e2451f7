"""A linear model that minimizes the holiday-weighted absolute error directly."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillcast.functions.metrics import holiday_weight
from tillcast.models.base import Regressor
from tillcast.models.linear import LinearModel
from tillcast.operators.arrays import (
    Summaries,
    aggregate_arrays,
    collect_arrays,
    pack_matrices,
    unpack_matrices,
)
from tillcast.operators.moments import Moments, total_moments
from tillcast.sources.scratch import checkpoint

# IRLS steps are stable but small, so each pass runs a line search over these step multipliers.
_STEP_LENGTHS = np.array([1.0, 1.5, 2.0, 3.0, 5.0, 10.0, 30.0])
# Residuals below this fraction of the MAE are smoothed, raising it by at most half that fraction.
_SMOOTHING = 0.002


def _whitening_matrix(moments: Moments) -> np.ndarray:
    """Return a matrix that whitens centered features, dropping redundant directions."""
    scale = np.divide(
        1, moments.spread, np.zeros_like(moments.mean), where=moments.spread > 0
    )[:-1]
    _, singular_values, components = np.linalg.svd(
        moments.factor[:, :-1] * scale, full_matrices=False
    )
    mask = singular_values > 1e-7
    return (
        scale[:, None]
        * components[mask].T
        / singular_values[mask]
        * np.sqrt(moments.n_rows)
    )


def _evaluate_candidates(
    df: DataFrame,
    means: np.ndarray,
    whitening: np.ndarray,
    candidates: np.ndarray,
    min_residual: float,
) -> tuple[np.ndarray, float, np.ndarray]:
    """Return the best candidate coefficients, their weighted MAE and next IRLS step, in one pass."""

    def summarize(batch: pa.RecordBatch) -> Summaries:
        for values in unpack_matrices([batch]):
            design = np.column_stack(
                [np.ones(len(values)), (values[:, :-2] - means) @ whitening]
            )
            labels, weights = values[:, -2], values[:, -1]
            for candidate_idx, residuals in enumerate(labels - candidates @ design.T):
                weighted_design = design.T * (
                    weights / np.maximum(np.abs(residuals), min_residual)
                )
                totals = [weights @ np.abs(residuals), weights.sum()]
                normal_equations = np.column_stack(
                    [weighted_design @ design, weighted_design @ residuals]
                )
                yield (candidate_idx,), np.append(totals, normal_equations)

    sums = list(collect_arrays(aggregate_arrays(df, summarize)).values())
    best_idx = int(np.argmin([candidate[0] for candidate in sums]))
    normal_equations = sums[best_idx][2:].reshape(candidates.shape[1], -1)
    step = np.linalg.lstsq(normal_equations[:, :-1], normal_equations[:, -1])[0]
    return candidates[best_idx], sums[best_idx][0] / sums[best_idx][1], step


@dataclass(frozen=True)
class WeightedAbsoluteError(Regressor):
    """Iteratively reweighted least squares (IRLS), initialized from the least-squares fit.

    Training stops when the relative decrease in error over one pass falls below `tolerance`.
    """

    holiday_flag: str = "is_holiday"
    tolerance: float = 2e-5
    max_passes: int = 200

    def fit(
        self, df: DataFrame, feature_cols: Sequence[str], label_col: str
    ) -> LinearModel:
        moments = total_moments(df, [*feature_cols, label_col])
        means = moments.mean[:-1]
        whitening = _whitening_matrix(moments)
        covariances = moments.factor[:, :-1].T @ moments.factor[:, -1] / moments.n_rows
        coefs = np.append(moments.mean[-1], covariances @ whitening)
        if moments.std[-1] > 0:
            weighted_df = df.withColumn("_weight", holiday_weight(self.holiday_flag))
            packed_df = checkpoint(
                pack_matrices(weighted_df, [*feature_cols, label_col, "_weight"])
            )
            coefs = self._descend(packed_df, means, whitening, coefs, moments.std[-1])
        slopes = whitening @ coefs[1:]
        return LinearModel.from_terms(
            feature_cols, np.append(coefs[0] - slopes @ means, slopes)
        )

    def _descend(
        self,
        df: DataFrame,
        means: np.ndarray,
        whitening: np.ndarray,
        coefs: np.ndarray,
        label_std: float,
    ) -> np.ndarray:
        candidates, prev_error = coefs[None], np.inf
        for _ in range(self.max_passes):
            min_residual = _SMOOTHING * min(prev_error, label_std)
            coefs, error, step = _evaluate_candidates(
                df, means, whitening, candidates, min_residual
            )
            if error > prev_error * (1 - self.tolerance) or error < 1e-13 * label_std:
                return coefs
            candidates = coefs + _STEP_LENGTHS[:, None] * step
            prev_error = error
        raise RuntimeError(
            f"The error was still falling after {self.max_passes} passes"
        )
