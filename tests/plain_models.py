"""Single-node reference implementations of models and metrics."""

import numpy as np
import pandas as pd

from tests.support import run_sql, weighted_error
from tillcast.plans.preparation_sql import SERIES_TRAINING_ROWS
from tillcast.plans.splits_sql import series_folds_sql
from tillcast.schemas import LABEL


def query_pandas(data_dir: str, sql: str) -> pd.DataFrame:
    return run_sql(data_dir, sql).to_pandas()


def fit_ridge(pdf: pd.DataFrame, predictors: list[str], alpha: float) -> pd.Series:
    """Return ridge coefficients by term, using the minimum-norm solution on the full dataset."""
    centred = pdf[predictors] - pdf[predictors].mean()
    norms = np.sqrt((centred**2).sum()).replace(0, np.inf)
    design = np.vstack([centred / norms, np.sqrt(alpha) * np.eye(len(predictors))])
    target = np.append(pdf[LABEL] - pdf[LABEL].mean(), np.zeros(len(predictors)))
    slopes = np.linalg.lstsq(design, target)[0] / norms
    intercept = pdf[LABEL].mean() - slopes @ pdf[predictors].mean()
    return pd.Series({**slopes, "intercept": intercept})


def predict(coefficients: pd.Series, pdf: pd.DataFrame) -> pd.Series:
    return pdf.assign(intercept=1)[coefficients.index] @ coefficients


def rmse(pdf: pd.DataFrame, predicted) -> float:
    return np.sqrt(np.mean((pdf[LABEL] - predicted) ** 2))


def baseline_by_fold(data_dir: str) -> list[tuple]:
    pdf = query_pandas(data_dir, series_folds_sql(f"({SERIES_TRAINING_ROWS})"))
    return [
        (fold, len(train), len(holdout), weighted_error(holdout, train[LABEL].mean()))
        for fold, holdout in pdf.groupby("fold")
        for train in [pdf[pdf.fold != fold]]
    ]
