"""Tests for stored tables: reruns, partial rebuilds and recovery from failed merges."""

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import second
from pyspark.sql.types import StructType

from tests.awkward import build_edge_case_tables
from tests.support import (
    assert_same_rows,
    parquet_mtimes,
    friday,
    run_sql,
    collect_tuples,
    write_inputs,
)
from tillcast.plans import grouped, grouped_sql, history, history_sql
from tillcast.sources import files
from tillcast.sources.scratch import ScratchFolder
from tillcast.sources.stored import MergedTable
from tillcast.sources.tables import Tables

SCHEMA = "key int, value int, part string"


class SimulatedFailure(Exception):
    pass


@pytest.fixture
def table(spark, tmp_path):
    merged_table = MergedTable(spark, str(tmp_path), StructType.fromDDL(SCHEMA), "part")
    merged_table.write(
        spark.createDataFrame([(1, 0, "a"), (2, 0, "a"), (3, 0, "b")], SCHEMA)
    )
    return merged_table


def test_upsert_rewrites_only_affected_partitions(spark, table, tmp_path):
    mtimes_before = parquet_mtimes(tmp_path)
    snapshot_df = table.read()
    table.upsert(spark.createDataFrame([(1, 5, "a"), (4, 6, "c")], SCHEMA), ["key"])
    expected = [(1, 5, "a"), (2, 0, "a"), (3, 0, "b"), (4, 6, "c")]
    assert collect_tuples(table.read()) == expected and snapshot_df.count() == 3
    changed_files = mtimes_before.items() ^ parquet_mtimes(tmp_path).items()
    assert sorted(path.parts[-3] for path, _ in changed_files) == ["part=a", "part=c"]


def test_slots_are_reused_and_emptied_partition_has_no_stale_rows(
    spark, table, tmp_path
):
    for value in (1, 2, 3):
        table.upsert(spark.createDataFrame([(3, value, "b")], SCHEMA), ["key"])
    assert (
        collect_tuples(table.read())[2:] == [(3, 3, "b")]
        and len(parquet_mtimes(tmp_path)) == 3
    )
    table.merge(
        spark.createDataFrame([(0, 0, "b")], SCHEMA), lambda target, _: target.limit(0)
    )
    assert collect_tuples(table.read()) == [(1, 0, "a"), (2, 0, "a")]


def stop(*arguments, **options):
    raise SimulatedFailure


def test_merge_is_atomic_on_failure_and_idempotent_on_retry(
    spark, table, tmp_path, monkeypatch
):
    def append():
        new_df = spark.createDataFrame([(9, 9, "a")], SCHEMA)
        table.merge(
            new_df, lambda target, source: target.unionByName(source), change_id=7
        )

    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(MergedTable, "_commit", stop)
        append()
    mtimes_after_failure = {
        path: path.stat().st_mtime_ns for path in tmp_path.rglob("*")
    }
    assert table.read().count() == 3
    assert {
        path: path.stat().st_mtime_ns for path in tmp_path.rglob("*")
    } == mtimes_after_failure
    append()
    append()
    assert collect_tuples(table.read()) == [
        (1, 0, "a"),
        (2, 0, "a"),
        (3, 0, "b"),
        (9, 9, "a"),
    ]


def test_truncated_manifest_causes_no_data_loss(spark, table, tmp_path):
    (tmp_path / "manifest.json").write_text("")
    table.upsert(spark.createDataFrame([(4, 6, "c")], SCHEMA), ["key"])
    assert table.read().count() == 4


def test_month_rebuild_overwrites_only_its_partition_even_when_empty(spark, tmp_path):
    september, october, november = (
        (1, 1, friday(week), 1.0, False) for week in (0, 4, 8)
    )
    output_dir = tmp_path / "out"
    first_dir = write_inputs(
        tmp_path / "first", sales_history=[september, october, november]
    )
    history.publish_enriched_sales(spark, first_dir, str(output_dir))
    mtimes_before = parquet_mtimes(
        output_dir / "enriched_sales" / "sales_month=2012-09"
    )

    second_dir = write_inputs(tmp_path / "second", sales_history=[october, october])
    history.publish_enriched_sales(spark, second_dir, str(output_dir), month="2012-10")
    sales_df = history.publish_enriched_sales(
        spark, second_dir, str(output_dir), month="2012-11"
    )
    assert collect_tuples(sales_df.select("sales_month")) == [
        ("2012-09",),
        ("2012-10",),
        ("2012-10",),
    ]
    assert (
        parquet_mtimes(output_dir / "enriched_sales" / "sales_month=2012-09")
        == mtimes_before
    )


def test_report_merge_handles_out_of_order_and_replayed_batches(
    spark, awkward_dir, tmp_path
):
    tables = Tables(spark, awkward_dir)
    target = history.StoredHistory(spark, str(tmp_path))
    target.create_if_absent(tables.history)
    is_late = second("reported_at") >= 2
    for batch_filter in (is_late, ~is_late, is_late):
        target.merge(tables.reports.filter(batch_filter))
    assert_same_rows(target.read(), run_sql(awkward_dir, history_sql.MERGED_HISTORY))


def test_reports_with_null_sales_are_quarantined(spark, awkward_dir, tmp_path):
    history.merge_sales_reports(spark, awkward_dir, str(tmp_path))
    expected = run_sql(
        awkward_dir, "SELECT report_id FROM sales_reports WHERE weekly_sales IS NULL"
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/quarantine").select("report_id"), expected
    )


def test_refresh_applies_new_input_recovers_from_failure_and_is_noop_when_unchanged(
    spark, awkward_dir, tmp_path, monkeypatch
):
    tables, output_dir = build_edge_case_tables(), tmp_path / "out"
    tables |= {
        name: tables[name][:99] for name in ("sales_reports", "forecast_requests")
    }
    grouped.refresh_forecasts(
        spark, write_inputs(tmp_path / "in", **tables), str(output_dir)
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(grouped.StoredForecasts, "refit", stop)
        grouped.refresh_forecasts(spark, awkward_dir, str(output_dir))
    expected = run_sql(awkward_dir, grouped_sql.REFRESHED_FORECASTS)
    assert_same_rows(
        grouped.refresh_forecasts(spark, awkward_dir, str(output_dir)), expected
    )

    mtimes_before = parquet_mtimes(output_dir)
    assert_same_rows(
        grouped.refresh_forecasts(spark, awkward_dir, str(output_dir)), expected
    )
    assert parquet_mtimes(output_dir) == mtimes_before


def test_scratch_folder_uses_configured_checkpoint_dir(spark):
    scratch = ScratchFolder(spark, "test")
    assert spark.conf.get("spark.checkpoint.dir", "tillcast-") in scratch.path
    assert files.exists(spark, scratch.path)
    scratch.release()
    assert not files.exists(spark, scratch.path)


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    mock_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ScratchFolder(SimpleNamespace(sparkContext=mock_context, conf={}), "anything")
