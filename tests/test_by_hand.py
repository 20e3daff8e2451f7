"""Tests for exact jobs against hand-computed results on small tables."""

import pytest

from tests.support import friday, collect_tuples, write_inputs
from tillcast.plans import baselines, planners, quality


def conditions(store: int, week: int, is_holiday: bool = False) -> tuple:
    return store, friday(week), *[1.0] * 9, is_holiday


def test_input_validation_counts_violations_per_check(spark, tmp_path):
    input_dir = write_inputs(
        tmp_path,
        stores=[(1, "A", 10), (2, "a", 10)],
        store_weeks=[
            conditions(1, 0),
            conditions(1, 0),
            conditions(1, 9, True),
            conditions(7, 0),
        ],
        sales_history=[
            (1, 1, friday(0), 5.0, False),
            (1, 1, friday(0), -5.0, True),
            (1, 1, friday(0), None, True),
            (1, 1, friday(1), 0.0, False),
            (3, 1, friday(0), 1.0, False),
        ],
        forecast_requests=[(store, 1, friday(9), False) for store in (1, 2, 4)],
    )
    assert collect_tuples(quality.validate_inputs(spark, input_dir)) == [
        ("forecast_requests", "holiday_mismatch", 3, 1),
        ("forecast_requests", "no_history", 3, 2),
        ("forecast_requests", "no_store_week", 3, 2),
        ("forecast_requests", "repeated_key", 3, 0),
        ("forecast_requests", "unknown_store", 3, 1),
        ("forecast_requests", "unseen_type", 3, 1),
        ("sales_history", "holiday_mismatch", 5, 2),
        ("sales_history", "negative_sales", 5, 1),
        ("sales_history", "no_store_week", 5, 2),
        ("sales_history", "null_sales", 5, 1),
        ("sales_history", "repeated_key", 5, 2),
        ("sales_history", "unknown_store", 5, 1),
        ("store_weeks", "repeated_key", 4, 1),
        ("store_weeks", "unknown_store", 4, 1),
    ]


def test_series_profile_handles_gaps_single_week_and_no_history(spark, tmp_path):
    sales = [(0, 10.0), (0, 10.0), (1, -2.0), (4, None), (5, 1.0), (6, 1.0)]
    history = [(1, 1, friday(week), amount, False) for week, amount in sales]
    input_dir = write_inputs(
        tmp_path,
        sales_history=[*history, (1, 2, friday(3), None, False)],
        forecast_requests=[(1, 1, friday(8), False), (2, 1, friday(8), False)],
    )
    assert collect_tuples(quality.series_profile(spark, input_dir)) == [
        (1, 1, 6, 5, 1, friday(0), friday(6), 21, 4.0, 1, False),
        (1, 2, 1, 1, 1, friday(3), friday(3), None, None, 0, True),
        (2, 1, 0, 0, 0, None, None, None, None, 1, True),
    ]


def test_best_planner_has_lowest_wmae_with_ties_broken_by_name(spark, tmp_path):
    plans = {"a": (10.0, 16.0), "B": (10.0, 4.0), "c": (12.0, 10.0)}
    rows = [
        (name, 1, 1, friday(week), plan[week])
        for name, plan in plans.items()
        for week in (0, 1)
    ]
    history = [(1, 1, friday(0), 10.0, True), (1, 1, friday(1), 10.0, False)]
    input_dir = write_inputs(
        tmp_path,
        sales_history=[*history, *[(1, 2, friday(0), 1.0, False)] * 2],
        sales_plans=[
            *rows,
            *rows,
            ("c", 1, 2, friday(0), 4.0),
            ("a", 1, 2, friday(0), None),
        ],
    )
    best_df = planners.best_planner_per_series(spark, input_dir)
    assert collect_tuples(best_df) == [
        (1, 1, "B", 1.0, 2, 3, 1.0),
        (1, 2, "c", 3.0, 2, 1, None),
    ]


def test_baseline_predicts_out_of_fold_series_mean(spark, tmp_path):
    sales = [
        (1, 1, friday(week), amount, False)
        for week, amount in enumerate([0.0] * 5 + [20.0])
    ]
    scores = baselines.baseline_cross_validation(
        spark, write_inputs(tmp_path, sales_history=sales)
    )
    assert collect_tuples(scores.select("fold", "holdout_rows", "wmae", "is_best")) == [
        (0, 2, 5.0, False),
        (1, 1, 4.0, True),
        (2, 1, 4.0, False),
        (3, 1, 4.0, False),
        (4, 1, 20.0, False),
    ]
