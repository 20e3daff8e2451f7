"""Tests for CSV ingestion and export: valid inputs, malformed files and forecast files."""

import os
from datetime import date

import pytest

from tests.awkward import build_edge_case_tables
from tests.support import (
    assert_same_rows,
    csv_headers,
    friday,
    run_sql,
    collect_tuples,
    write_inputs,
)
from tillcast.errors import SchemaError
from tillcast.plans import (
    deliveries,
    deliveries_sql,
    inference,
    inference_sql,
    ingest,
    ingest_sql,
    planners,
    quality,
)
from tillcast.schemas import SALES_HISTORY_SCHEMA, STORES_SCHEMA
from tillcast.sources.file_ids import identify
from tillcast.sources.tables import (
    Tables,
    read_csv_by_name,
    read_csv_by_position,
    read_csv_inferred,
)

HEADER = "Store,Dept,Date,Weekly_Sales,IsHoliday"


def write(path, text: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())
    return str(path)


def test_schema_inference_handles_cr_line_endings_and_missing_values(spark, tmp_path):
    path = write(
        tmp_path / "a.csv", "k,t,z,f\r1,A,1.5,TRUE\r2,B,NA,FALSE\r3,,NaN,\r4,NA,,true"
    )
    df = read_csv_inferred(spark, path)
    assert df.dtypes == [
        ("k", "int"),
        ("t", "string"),
        ("z", "double"),
        ("f", "boolean"),
    ]
    assert collect_tuples(df) == [
        (1, "A", 1.5, True),
        (2, "B", None, False),
        (3, None, None, None),
        (4, None, None, True),
    ]


def test_explicit_schema_resolves_columns_by_name_or_position(spark, tmp_path):
    reordered = write(
        tmp_path / "a.csv", '\ufeffSIZE,note,store_type,Store\n10,"x, y",A,1\n'
    )
    renamed = write(tmp_path / "b.csv", "site,format,area\r1,A,10")
    assert collect_tuples(read_csv_by_name(spark, reordered, STORES_SCHEMA)) == [
        (1, "A", 10)
    ]
    assert collect_tuples(read_csv_by_position(spark, renamed, STORES_SCHEMA)) == [
        (1, "A", 10)
    ]
    assert collect_tuples(Tables(spark, "", paths={"stores": reordered}).stores) == [
        (1, "A", 10)
    ]
    with pytest.raises(SchemaError, match="store_size should be int but is missing"):
        read_csv_by_name(spark, renamed, STORES_SCHEMA)


def test_input_paths_resolve_conventional_file_names(spark, tmp_path):
    write(tmp_path / "train.csv", f"{HEADER}\n1,2,2012-09-21,NA,TRUE\n")
    tables = Tables(spark, str(tmp_path))
    assert collect_tuples(tables.history) == [(1, 2, friday(0), None, True)]
    with pytest.raises(
        FileNotFoundError, match="neither stores.parquet nor stores.csv"
    ):
        tables.path("stores")


def test_explicit_schema_read_fails_on_invalid_date(spark, tmp_path):
    path = write(tmp_path / "a.csv", f"{HEADER}\n1,1,2012-13-01,1,true\n")
    with pytest.raises(Exception, match="MALFORMED_RECORD|FAILED_READ_FILE"):
        read_csv_by_name(spark, path, SALES_HISTORY_SCHEMA).collect()


def test_reports_accept_timestamp_ntz(spark, small_dir, tmp_path):
    reports = Tables(spark, small_dir).reports
    ntz_df = reports.withColumn(
        "reported_at", reports.reported_at.cast("timestamp_ntz")
    )
    ntz_df.write.parquet(str(tmp_path / "sales_reports.parquet"))
    assert_same_rows(Tables(spark, str(tmp_path)).reports, reports)


def test_schema_validation_reports_all_missing_or_mistyped_columns(spark, tmp_path):
    invalid_df = spark.createDataFrame([], "store string, store_type string")
    invalid_df.write.parquet(str(tmp_path / "stores.parquet"))
    errors = (
        "store should be bigint but is string; store_size should be int but is missing"
    )
    with pytest.raises(SchemaError, match=f"stores: {errors}"):
        quality.validate_inputs(spark, str(tmp_path))


@pytest.mark.parametrize(
    ("kind", "job", "sql"),
    [
        ("history", ingest.load_history_csv, ingest_sql.VALID_HISTORY_LINES),
        ("history", ingest.quarantine_history_csv, ingest_sql.REJECTED_HISTORY_LINES),
        ("features", ingest.load_features_csv, ingest_sql.VALID_CONDITION_LINES),
        ("stores", ingest.load_stores_csv, ingest_sql.LATEST_STORE_LINES),
        (
            "forecast",
            deliveries.check_forecast_files,
            deliveries_sql.FORECAST_FILE_CHECKS,
        ),
        (None, inference.infer_csv_types, inference_sql.INFERRED_COLUMN_TYPES),
    ],
    ids=["history", "quarantine", "features", "stores", "checks", "types"],
)
def test_directory_load_matches_archive_load(
    spark, awkward_dir, tmp_path, kind, job, sql
):
    for file_id, file_kind, text in build_edge_case_tables()["csv_files"]:
        if kind in (file_kind, None):
            write(tmp_path / f"export 2010 {file_id}.csv", text)
    assert_same_rows(
        job(spark, "", csv_folder=str(tmp_path)), run_sql(awkward_dir, sql)
    )


def test_unnumbered_files_are_ordered_by_modification_time(spark, tmp_path):
    for name, mtime in {"new": 2_000_000_000, "old": 1_000_000_000}.items():
        path = write(tmp_path / f"{name}.csv", f"Store,Type,Size\r1,{name},5")
        os.utime(path, (mtime, mtime))
    assert (
        ingest.load_stores_csv(spark, "", csv_folder=str(tmp_path)).first().store_type
        == "new"
    )


def test_dates_in_file_names_are_not_parsed_as_sequence_numbers(spark, tmp_path):
    for mtime, day in enumerate(["2010-12-31", "2011-01-05"], 1_000_000_000):
        path = write(tmp_path / f"stores_{day}.csv", f"Store,Type,Size\r1,{day},5")
        os.utime(path, (mtime, mtime))
    stores_df = ingest.load_stores_csv(spark, "", csv_folder=str(tmp_path))
    assert collect_tuples(stores_df) == [(1, "2011-01-05", 5, 2)]


@pytest.mark.parametrize(
    ("known", "expected"),
    [
        ({}, {"a/x_10.csv": 10, "a/x_9.csv.gz": 9}),
        ({}, {"file_id=-4/part-0.txt": -4, "file_id=7/part-1.txt": 7}),
        ({}, {"a/x_5.csv": 1, "b/x_5.csv": 2}),
        ({}, {"x_05.csv": 1, "x_5.csv": 2}),
        ({"x_5.csv": 5}, {"x_3.csv": 3}),
        ({"x_5.csv": 5}, {"y_5.csv": 6}),
    ],
)
def test_file_ids_use_sequence_numbers_only_when_unambiguous(spark, known, expected):
    new = spark.createDataFrame(
        [(f"file:/{p}", 0) for p in expected], "path string, modified int"
    )
    known = [(f"file:/{path}", file_id) for path, file_id in known.items()]
    ids = identify(new, spark.createDataFrame(known, "path string, file_id long"))
    assert {
        row.path.removeprefix("file:/"): row.file_id for row in ids.collect()
    } == expected


def test_directory_load_infers_schema_by_majority_vote(spark, tmp_path):
    file_contents = [
        "N,Flag\n1,true\n2\n",
        "n,line_no\nNA,x\n3,y\n",
        "flag,n\nFALSE,four\n,5\n",
    ]
    for file_id, text in enumerate(file_contents, 1):
        write(tmp_path / "mine" / f"{file_id}.csv", text)
    report_df = inference.load_inferred_csv(
        spark, "", f"{tmp_path}/out", f"{tmp_path}/mine/"
    )
    assert collect_tuples(report_df.drop("kind")) == [
        ("flag", "boolean", 2, 2, 1, 0, None, None),
        ("line_no", "string", 1, 2, 0, 0, None, None),
        ("n", "integer", 3, 3, 1, 1, 1.0, 5.0),
    ]

    def read_output(name):
        return spark.read.parquet(f"{tmp_path}/out/{name}")

    assert read_output("tables/mine").columns == [
        "file_id",
        "line_no",
        "flag",
        "line_no_1",
        "n",
    ]
    assert collect_tuples(read_output("tables/mine")) == [
        (1, 2, True, None, 1),
        (2, 2, None, "x", None),
        (2, 3, None, "y", 3),
        (3, 2, False, None, None),
        (3, 3, None, None, 5),
    ]
    assert collect_tuples(read_output("quarantine/values")) == [
        ("mine", 3, 2, "n", "integer", "four")
    ]
    assert collect_tuples(read_output("quarantine/lines")) == [(1, 3, "2")]
    assert read_output("file_types").count() == 6


@pytest.mark.parametrize("from_folder", [False, True], ids=["archive", "folder"])
def test_line_numbers_are_preserved_across_partitions(
    spark, configure, tmp_path, from_folder
):
    configure({"spark.sql.files.maxPartitionBytes": 10_000})
    lines = [
        f"{n},1,2010-01-01,1,{'no' if n % 7 == 0 else 'true'}" for n in range(2, 6_002)
    ]
    text = "\r\n\r\n".join([HEADER, *lines])
    write(tmp_path / "files" / "9.csv", text)
    input_dir = write_inputs(tmp_path / "in", csv_files=[(9, "history", text)])
    csv_dir = str(tmp_path / "files") if from_folder else None

    loaded_df = ingest.load_history_csv(
        spark, input_dir, str(tmp_path / "out"), csv_dir
    )
    assert collect_tuples(loaded_df.select("store")) == [
        (n,) for n in range(2, 6_002) if n % 7
    ]
    rejected_df = spark.read.parquet(str(tmp_path / "out" / "quarantine"))
    assert collect_tuples(rejected_df) == [
        (9, n, "bad_holiday", lines[n - 2]) for n in range(7, 6_002, 7)
    ]


def test_quarantine_records_first_error_per_line_and_rerun_overwrites(spark, tmp_path):
    # Deliberately malformed lines, mapped to their expected rejection reasons.
    reasons = {
        "x,x,x,x": "field_count",
        "NA,x,x,x,x": "bad_store",
        "1,1.0,x,x,x": "bad_dept",
        "1,1,2011-02-29,x,x": "bad_date",
        "1,1,2012-02-29,inf,x": "bad_sales",
        "1,1,2012-02-29,NA,": "bad_holiday",
    }
    text = "\n".join([HEADER, *reasons, '01," 2",2012-02-29,-1E2,TRUE'])
    output_dir = str(tmp_path / "out")
    quarantine = str(tmp_path / "out" / "quarantine")

    input_dir = write_inputs(tmp_path / "first", csv_files=[(1, "history", text)])
    loaded_df = ingest.load_history_csv(spark, input_dir, output_dir)
    assert collect_tuples(loaded_df) == [(1, 1, 2, date(2012, 2, 29), -100.0, True)]
    assert (
        dict(spark.read.parquet(quarantine).select("raw_line", "reason").collect())
        == reasons
    )

    assert ingest.load_history_csv(
        spark, write_inputs(tmp_path / "second"), output_dir
    ).isEmpty()
    assert spark.read.parquet(quarantine).isEmpty()


def test_export_writes_one_sorted_file_per_planner_and_rerun_overwrites(
    spark, tmp_path
):
    plans = [("B team", store, 1, friday(0), store or None) for store in (10.0, 0, 2.0)]
    plans = [(planner, int(store), *rest) for planner, store, *rest in plans]
    output_dir = tmp_path / "out"
    first_dir = write_inputs(
        tmp_path / "first", sales_plans=[*plans, ("a", 1, 1, friday(0), 1.0)]
    )
    planners.export_forecast_csv(spark, first_dir, str(output_dir))
    assert csv_headers(output_dir) == {"ID,Weekly_Sales"}
    assert len({path.parent for path in output_dir.rglob("*.csv")}) == 2

    second_dir = write_inputs(tmp_path / "second", sales_plans=plans)
    planners.export_forecast_csv(spark, second_dir, str(output_dir), single_file=True)
    (csv_file,) = output_dir.rglob("*.csv")
    assert csv_file.read_text().splitlines() == [
        "ID,Weekly_Sales",
        "0_1_2012-09-21,",
        "2_1_2012-09-21,2.0",
        "10_1_2012-09-21,10.0",
    ]
