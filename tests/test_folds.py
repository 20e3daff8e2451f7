"""Tests for row numbering and holdout splits, including skewed series and duplicate rows."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit, spark_partition_id

from tests.support import (
    assert_same_rows,
    friday,
    run_sql,
    collect_tuples,
    write_inputs,
)
from tillcast.operators.folds import assign_all_series_folds, assign_series_folds
from tillcast.operators.ordering import with_position
from tillcast.plans import baselines, baselines_sql, splits, splits_sql
from tillcast.schemas import SALES_HISTORY_SCHEMA


def create_series_df(spark, lengths):
    rows = [
        (1, dept, friday(week), 1.0, False)
        for dept, length in enumerate(lengths)
        for week in range(length)
    ]
    return spark.createDataFrame(rows, SALES_HISTORY_SCHEMA)


def folds_by_dept(folds_df) -> dict[int, list[int]]:
    return (
        folds_df.toPandas()
        .sort_values("week_date")
        .groupby("dept")
        .fold.agg(list)
        .to_dict()
    )


def test_series_folds_are_contiguous_with_larger_folds_first(spark):
    folds = folds_by_dept(assign_series_folds(create_series_df(spark, range(60))))
    assert sorted(folds) == list(range(6, 60))
    assert folds[7] == [0, 0, 1, 1, 2, 3, 4]
    for length, fold_ids in folds.items():
        assert fold_ids == sorted(i % 5 for i in range(length))


def test_short_series_folds_are_distinct_balanced_and_deterministic_per_seed(spark):
    df = create_series_df(spark, [1, 2, 3, 4, 5] * 200)
    folds = folds_by_dept(assign_all_series_folds(df, seed=1))
    assert all(len(set(fold_ids)) == dept % 5 + 1 for dept, fold_ids in folds.items())
    all_fold_ids = [fold for fold_ids in folds.values() for fold in fold_ids]
    assert all(
        abs(all_fold_ids.count(fold) - 600) < 2 * 3_000**0.5 for fold in range(5)
    )
    assert folds == folds_by_dept(assign_all_series_folds(df.repartition(3), seed=1))
    assert folds != folds_by_dept(assign_all_series_folds(df, seed=2))


def test_including_short_series_preserves_long_series_folds(spark, awkward_dir):
    all_series_df = splits.short_series_folds(spark, awkward_dir)
    long_series_df = all_series_df.where("NOT is_short").drop("is_short")
    assert_same_rows(long_series_df, run_sql(awkward_dir, splits_sql.SERIES_FOLDS))
    history = run_sql(awkward_dir, "FROM sales_history")
    assert_same_rows(all_series_df.select(*SALES_HISTORY_SCHEMA.names), history)


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (splits.series_folds, splits_sql.SERIES_FOLDS),
        (splits.global_folds, splits_sql.GLOBAL_FOLDS),
        (baselines.baseline_cross_validation, baselines_sql.SERIES_MEAN_FOLD_SCORES),
    ],
    ids=["series", "global", "baseline"],
)
def test_folds_are_exact_when_series_spans_partitions(
    spark, configure, limit_task_rows, awkward_dir, job, sql
):
    limit_task_rows(66)
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    assert_same_rows(job(spark, awkward_dir), run_sql(awkward_dir, sql))


def test_row_numbering_distributes_duplicates_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    skewed_df = spark.range(8_000).select(greatest("id", lit(6_000)).alias("value"))
    numbered_df, row_count = with_position(skewed_df, ["value"], "position")
    assert row_count == 8_000
    assert collect_tuples(numbered_df) == [(max(i, 6_000), i) for i in range(8_000)]
    partition_counts = numbered_df.groupBy(spark_partition_id()).count()
    assert partition_counts.agg(F.max("count")).first()[0] < 1_600


def test_global_folds_require_at_least_one_row_per_fold(spark, tmp_path):
    rows = [(1, 1, friday(week), 1.0, False) for week in range(20)]
    folds_df = splits.global_folds(
        spark, write_inputs(tmp_path / "20", sales_history=rows)
    )
    assert collect_tuples(folds_df.select("row_pos", "fold")) == [
        (n, n) for n in range(20)
    ]
    with pytest.raises(ValueError, match="19 rows into 20 folds"):
        splits.global_folds(
            spark, write_inputs(tmp_path / "19", sales_history=rows[1:])
        )


def test_time_split_includes_cutoff_in_train_and_rerun_overwrites_both_sets(
    spark, tmp_path
):
    rows = [(1, 1, friday(week), 1.0, False) for week in range(4)]
    input_dir = write_inputs(tmp_path / "in", sales_history=rows)
    output_dir = str(tmp_path / "out")

    def split_and_count(cutoff):
        splits.time_split(spark, input_dir, output_dir, cutoff)
        return [
            spark.read.parquet(f"{output_dir}/{name}").count()
            for name in ("train", "validation")
        ]

    assert split_and_count(friday(2)) == [3, 1]
    assert split_and_count(date(2000, 1, 1)) == [0, 4]
