"""Tests for physical plan properties that affect job scalability."""

import re
from pathlib import Path

import pytest
from pyspark.sql.functions import lit
from tillcast.operators.joins import distinct_conditions, enrich
from tillcast.plans import (
    grouped,
    neural,
    planners,
    preparation,
)
from tillcast.session import RUNTIME_SETTINGS, get_work_partition_count
from tillcast.sources import raw_csv, stored
from tillcast.sources.tables import Tables
from tillcast.streaming import reports, requests
from tillcast.streaming.runner import replay_as_stream, await_queries

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": -1}
LOW_SKEW_THRESHOLDS = {
    **NO_BROADCASTS,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "40k",
}


def executed_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def test_both_enrichment_joins_split_skewed_store_week(spark, configure, medium_dir):
    configure(LOW_SKEW_THRESHOLDS)
    tables = Tables(spark, medium_dir)
    hot_key = {
        "store": lit(1).cast("long"),
        "week_date": lit("2012-09-21").cast("date"),
    }
    sales_df = tables.history.union(tables.history.withColumns(hot_key)).repartition(8)
    plan = executed_plan(
        enrich(sales_df, tables.stores, distinct_conditions(tables.conditions))
    )
    assert plan.count("skew=true") == 2


def test_report_stream_uses_skew_joins_in_caller_provided_session(
    spark, medium_dir, tmp_path, monkeypatch
):
    session, plans = spark.newSession(), []
    for name in RUNTIME_SETTINGS:
        session.conf.unset(name)
    for name, value in (
        LOW_SKEW_THRESHOLDS | {"spark.sql.maxMetadataStringLength": 1_000}
    ).items():
        session.conf.set(name, value)
    monkeypatch.setattr(
        reports, "write_table", lambda df, _: plans.append(executed_plan(df))
    )

    tables = Tables(session, medium_dir)
    skewed_df = session.range(-30_000, 0).selectExpr(
        "id", "timestamp(id)", "1L", "id", "date('2012-09-21')", "double(id)", "false"
    )
    stream = replay_as_stream(
        tables.reports.union(skewed_df), str(tmp_path / "landing"), batches=1
    )
    await_queries([reports.start_prepare_reports(tables, stream, str(tmp_path))])
    assert [plan.count("skew=true") for plan in plans] == [2]
    assert re.search(r"store_weeks.*PushedFilters: \[[^]]*In\(week_date", plans[0])
    assert all(
        session.conf.get(name) == value for name, value in RUNTIME_SETTINGS.items()
    )


def test_scans_push_down_date_filters_and_prune_columns(spark, configure, small_dir):
    configure({"spark.sql.maxMetadataStringLength": 1_000})
    df = preparation.series_prepared_rows(spark, small_dir).filter(
        "week_date > '2012-09-25'"
    )
    plan = executed_plan(df)
    assert len(re.findall(r"PushedFilters: [^\]]*GreaterThan\(week_date", plan)) >= 3
    assert "fuel_price" not in plan


def test_worst_series_applies_window_group_limit_before_shuffle(spark, small_dir):
    plan = executed_plan(planners.worst_planned_series(spark, small_dir))
    assert re.search("WindowGroupLimit.*Partial", plan)


def test_refresh_does_not_broadcast_requests_or_forecasts(
    spark, awkward_dir, monkeypatch
):
    plans = []
    original_write = stored._write_partitions

    def spy_write(df, path, *args):
        if "/forecasts/" in path:
            plans.append(executed_plan(df))
        original_write(df, path, *args)

    monkeypatch.setattr(stored, "_write_partitions", spy_write)
    plans.append(executed_plan(grouped.refresh_forecasts(spark, awkward_dir)))
    assert ["BroadcastExchange" in plan for plan in plans] == [False] * 3


def test_network_inputs_avoid_row_based_rdd_scans(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(neural.Lstm, "fit", lambda _, df, *args: df)
    prepared = preparation.NeuralPreparation.fit(Tables(spark, awkward_dir))
    for df in neural.train_network(prepared, seed=0):
        assert "ExistingRDD" not in executed_plan(df)


def test_small_request_files_are_packed_into_partitions(
    spark, configure, tmp_path, monkeypatch
):
    configure({"spark.sql.files.maxPartitionBytes": "16m"})
    (landing_dir := tmp_path / "landing").mkdir()
    for i in range(200):
        (landing_dir / f"{i}.csv").write_text(f"header\n{i},1,2013-01-04,true\n")
    partition_counts = []
    original_reading_order = raw_csv.in_reading_order

    def spy_reading_order(lines_df):
        partition_counts.append(lines_df.rdd.getNumPartitions())
        return original_reading_order(lines_df)

    monkeypatch.setattr(raw_csv, "in_reading_order", spy_reading_order)
    await_queries(
        [query := requests.start_request_files(spark, str(landing_dir), str(tmp_path))]
    )
    assert requests.open_request_table(spark, str(tmp_path)).read().count() == 200
    assert partition_counts == [min(50, get_work_partition_count(spark))]
    tracker = spark.sparkContext.statusTracker()
    listing_job = tracker.getJobInfo(min(tracker.getJobIdsForGroup(str(query.runId))))
    assert tracker.getStageInfo(listing_job.stageIds[0]).numTasks <= 64
