"""Tests that approximate aggregations stay within their error bounds."""

import numpy as np
import pytest

from tests.support import run_sql, collect_tuples
from tillcast.plans import planners, quality
from tillcast.plans.history_sql import ENRICHED_SALES
from tillcast.plans.planners_sql import PLAN_PAIRS


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def is_near_quantile(
    values: np.ndarray, estimate: float, quantile: float, rel_err: float
) -> bool:
    """Check that the estimate is in the sorted values and within the quantile's rank tolerance."""
    first = values.searchsorted(estimate) + 1
    last = values.searchsorted(estimate, "right")
    tolerance = rel_err * len(values) + 1
    return (
        first <= last
        and first - tolerance <= quantile * len(values) <= last + tolerance
    )


def test_predictor_percentiles(spark, data_dir):
    sales_pdf = run_sql(data_dir, ENRICHED_SALES).to_pandas()
    result = (
        quality.approx_predictor_quantiles(spark, data_dir)
        .toPandas()
        .sort_values("pct")
    )
    assert result.column_name.nunique() == 11
    for column, group in result.groupby("column_name"):
        values = np.sort(sales_pdf[column].dropna())
        assert list(group.pct) == list(range(1, 100)) and set(group.n_values) == {
            len(values)
        }
        assert group.estimate.is_monotonic_increasing
        for row in group.itertuples():
            assert is_near_quantile(values, row.estimate, row.pct / 100, 0.001)


def test_series_counts(spark, data_dir):
    exact_counts_sql = """
        SELECT period, count(*), count(DISTINCT store), count(DISTINCT dept),
            count(DISTINCT (store, dept))
        FROM (SELECT *, unnest([(week_date::TEXT)[:7], (week_date::TEXT)[:4], 'all']) AS period
              FROM sales_history)
        GROUP BY period ORDER BY period"""
    expected = run_sql(data_dir, exact_counts_sql).to_pandas().to_numpy()
    result = (
        quality.approx_series_counts(spark, data_dir)
        .sort("period")
        .toPandas()
        .to_numpy()
    )
    assert (result[:, :2] == expected[:, :2]).all()
    assert (
        abs(result[:, 2:] - expected[:, 2:]) <= np.maximum(0.05 * expected[:, 2:], 2)
    ).all()


def test_series_counts_above_sketch_size_ignore_order_and_duplicates(spark, tmp_path):
    df = spark.range(100_000).selectExpr(
        "id div 3 AS store",
        "id % 3 AS dept",
        "DATE '2012-01-20' + int(id % 4) * 7 AS week_date",
        "1D AS weekly_sales",
        "false AS is_holiday",
    )

    def estimate_counts(history_df, input_dir):
        history_df.write.parquet(str(input_dir / "sales_history.parquet"))
        return collect_tuples(
            quality.approx_series_counts(spark, str(input_dir)).drop("n_rows")
        )

    counts = estimate_counts(df.coalesce(1), tmp_path / "once")
    assert counts == estimate_counts(df.union(df).repartition(5), tmp_path / "twice")
    assert counts[-1][1:] == pytest.approx((33_334, 3, 100_000), rel=0.03)


def test_error_bands(spark, data_dir):
    pairs = run_sql(data_dir, PLAN_PAIRS).to_pandas()
    residuals = (pairs.weekly_sales - pairs.planned_sales).groupby(
        [pairs.planner, pairs.dept]
    )
    bands = planners.approx_error_bands(spark, data_dir).collect()
    assert len(bands) == residuals.ngroups
    for band in bands:
        sorted_residuals = np.sort(residuals.get_group((band.planner, band.dept)))
        assert (
            band.n_pairs == len(sorted_residuals) and band.p05 <= band.p50 <= band.p95
        )
        for name, quantile in planners.ERROR_BANDS.items():
            assert is_near_quantile(sorted_residuals, band[name], quantile, 0.005)
