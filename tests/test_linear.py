"""Tests for moments and linear models against NumPy reference solutions."""

from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from tests.support import weighted_error
from tillcast.functions.metrics import mae
from tillcast.models.absolute_error import WeightedAbsoluteError
from tillcast.models.linear import LinearModel, Ridge
from tillcast.operators.moments import Moments

PREDICTORS = ["a", "b", "c"]
LABEL = "weekly_sales"


def sample(n_rows: int = 400, seed: int = 0) -> pd.DataFrame:
    rng = np.random.default_rng(seed)
    pdf = pd.DataFrame(
        rng.normal(size=(n_rows, 3)) * [1, 100, 0.01], columns=PREDICTORS
    )
    pdf[LABEL] = 5 + pdf @ [2, -0.03, 70] + rng.lognormal(size=n_rows)
    return pdf.assign(fold=pdf.index % 4, is_holiday=rng.random(n_rows) < 0.2)


def solve(pdf: pd.DataFrame, alpha: float, predictors=PREDICTORS) -> LinearModel:
    return Ridge(alpha).solve(
        Moments.of(pdf[[*predictors, LABEL]].to_numpy()), predictors
    )


def predict(model: LinearModel, pdf: pd.DataFrame) -> pd.Series:
    return model.intercept + pdf[list(model.predictors)] @ model.slopes


@given(arrays(float, (9, 3), elements=st.integers(-1_000, 1_000)), st.integers(1, 8))
def test_merged_moments_match_full_dataset_moments(values, split):
    parts = (
        Moments.unpack(Moments.of(part).pack())
        for part in (values[:split], values[split:])
    )
    merged = Moments.merge(*parts)
    assert merged.n_rows == 9
    np.testing.assert_allclose(merged.mean, values.mean(axis=0), atol=1e-9)
    np.testing.assert_allclose(
        merged.factor.T @ merged.factor / 8, np.cov(values.T), atol=1e-6
    )
    assert ((merged.spread == 0) == (np.ptp(values, axis=0) == 0)).all()


@pytest.mark.parametrize("alpha", [0, 0.05, 3])
def test_fit_solves_penalized_normal_equations(spark, alpha):
    pdf = sample()
    centred = pdf - pdf.mean()
    scatter = centred[PREDICTORS].T @ centred[PREDICTORS]
    penalized = scatter + alpha * np.diag(np.diag(scatter))
    model = Ridge(alpha).fit(
        spark.createDataFrame(pdf).repartition(7), PREDICTORS, LABEL
    )
    expected = np.linalg.solve(penalized, centred[PREDICTORS].T @ centred[LABEL])
    np.testing.assert_allclose(model.slopes, expected)
    assert (predict(model, pdf) - pdf[LABEL]).sum() == pytest.approx(0, abs=1e-8)


def test_single_predictor_ridge_shrinks_ols_slope():
    ols_slope, ridge_slope = (
        solve(sample(), alpha, ["a"]).slopes[0] for alpha in (0, 0.05)
    )
    assert ridge_slope == pytest.approx(ols_slope / 1.05)


def test_collinear_predictors_share_effect_and_constants_have_zero_slope(spark):
    pdf = sample().assign(twin=lambda r: r.a, tenfold=lambda r: 10 * r.a, constant=0.1)
    base_slope = solve(pdf, 0, ["a"]).slopes[0]
    model = solve(pdf, 0, ["twin", "constant", "tenfold", "a"])
    assert model.slopes == pytest.approx(
        [base_slope / 3, 0, base_slope / 30, base_slope / 3]
    )
    assert model.slopes[0] == model.slopes[3] and model.slopes[1] == 0
    ranked = [(row.term, row.rank_no) for row in model.coefficients(spark).collect()]
    assert ranked == [
        ("constant", 1),
        ("tenfold", 2),
        ("a", 3),
        ("twin", 4),
        ("intercept", None),
    ]


def test_exact_fit_is_numerically_stable_with_large_offset():
    pdf = sample().assign(a=lambda r: 1e9 + r.index)
    pdf[LABEL] = 3 * (pdf.a - 1e9) + 1_000 * pdf.b
    model = solve(pdf, 0)
    assert model.slopes == pytest.approx([3, 1_000, 0], abs=1e-7)
    assert model.rmse_on(Moments.of(pdf[[*PREDICTORS, LABEL]].to_numpy())) < 1e-5


def test_model_save_load_round_trip(spark, tmp_path):
    model = solve(sample(), 0.05)
    model.save(spark, f"{tmp_path}/model.json")
    assert LinearModel.load(spark, f"{tmp_path}/model.json") == model


def test_fit_rejects_nulls_in_training_data(spark):
    df = spark.createDataFrame([(1.0, 2.0), (None, 3.0)], ["a", LABEL])
    with pytest.raises(Exception, match="complete rows only"):
        Ridge().fit(df, ["a"], LABEL)


@pytest.mark.parametrize("seed", range(3))
def test_absolute_error_fit_is_close_to_brute_force_optimum(spark, seed):
    pdf = sample(24, seed).assign(twin=lambda r: r.a, constant=3.0)
    pdf.loc[0, LABEL] = 10.0 ** (1 + 2 * seed)
    design = np.column_stack([np.ones(24), pdf[PREDICTORS]])
    subsets = np.array(list(combinations(range(24), 4)))
    coefficients = np.linalg.solve(
        design[subsets], pdf[LABEL].to_numpy()[subsets, None]
    )[..., 0]
    errors = np.abs(coefficients @ design.T - pdf[LABEL].to_numpy())
    min_wmae = np.average(errors, axis=1, weights=np.where(pdf.is_holiday, 5, 1)).min()

    predictors = [*PREDICTORS, "twin", "constant"]
    model = WeightedAbsoluteError().fit(spark.createDataFrame(pdf), predictors, LABEL)
    assert weighted_error(pdf, predict(model, pdf)) <= 1.003 * min_wmae
    assert model.slopes[-1] == 0


@pytest.mark.parametrize("slope", [0, 3])
def test_absolute_error_fit_recovers_exact_coefficients(spark, slope):
    pdf = sample(30).assign(**{LABEL: lambda r: 1 + slope * r.a})
    model = WeightedAbsoluteError().fit(spark.createDataFrame(pdf), PREDICTORS, LABEL)
    assert [model.intercept, *model.slopes] == pytest.approx([1, slope, 0, 0], abs=1e-9)
