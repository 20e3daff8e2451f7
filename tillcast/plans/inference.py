"""Infer the schemas of CSV files and load them using each column's most common type."""

from __future__ import annotations

from functools import partial
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    get,
    greatest,
    lit,
    map_from_entries,
    min_by,
    posexplode,
    size,
    struct,
    translate,
    when,
    zeroifnull,
)

from tillcast.functions import parsing
from tillcast.functions.columns import deduplicate_names, safe_folder_name
from tillcast.session import run_concurrently
from tillcast.sources import raw_csv
from tillcast.sources.scratch import resolve_output_folder, materialize_to_parquet
from tillcast.sources.stored import write_table, write_tables
from tillcast.sources.tables import Tables

# Field parser for each candidate column type, narrowest type first.
_TYPE_PARSERS = {
    "integer": parsing.as_integer,
    "double": parsing.as_double,
    "boolean": parsing.as_flag,
    "string": parsing.as_text,
}
# Tie-break order for types inferred by the same number of files, highest priority first.
_TYPE_PRECEDENCE = ("string", "double", "integer", "boolean")
_NUMERIC_TYPES = ("integer", "double")
_FILE_REPORT_COLUMNS = (
    "file_id",
    "column_pos",
    "column_name",
    "inferred_type",
    "n_values",
    "n_missing",
)
MAX_COLUMNS = 10_000


def _read_lines(tables: Tables, csv_folder: str | None) -> DataFrame:
    """Read and split all lines; `fields` is null if the field count differs from the header's."""
    if csv_folder:
        lines = raw_csv.read_folder_lines(tables.spark, csv_folder, size)
    else:
        lines = raw_csv.read_archive_lines(tables.archive, size)
    split_lines = lines.withColumn("fields", parsing.split_fields(col("raw_line")))
    return split_lines.withColumn(
        "fields", F.expr("if(size(fields) = header, fields, NULL)")
    )


def _explode_fields(lines: DataFrame) -> DataFrame:
    return lines.select(
        "file_id", "line_no", posexplode("fields").alias("column_pos", "field")
    )


def _infer_file_column_types(lines: DataFrame) -> DataFrame:
    """Infer each file's column types, with parsed value counts and ranges per candidate type."""
    field = col("field")
    is_header = col("line_no") == 1
    partial_stats = (
        _explode_fields(lines)
        .withColumns(
            {
                name: when(~is_header, parse(field))
                for name, parse in _TYPE_PARSERS.items()
            }
        )
        .groupBy("file_id", "column_pos", when(is_header, field).alias("column_name"))
        .agg(
            count_if(~is_header & parsing.is_missing(field)).alias("n_missing"),
            *(count(name).alias(f"n_{name}") for name in _TYPE_PARSERS),
            *(
                F.min(name).cast("double").alias(f"min_{name}")
                for name in _NUMERIC_TYPES
            ),
            *(
                F.max(name).cast("double").alias(f"max_{name}")
                for name in _NUMERIC_TYPES
            ),
        )
    )
    # Combine the header group (column name) with the data group (statistics).
    column_stats = partial_stats.groupBy("file_id", "column_pos").agg(
        *(F.max(name).alias(name) for name in partial_stats.columns[2:])
    )
    inferred_type = when(col("n_string") == 0, "empty")
    for name in _TYPE_PARSERS:
        inferred_type = inferred_type.when(col(f"n_{name}") == col("n_string"), name)
    return column_stats.withColumns(
        {"inferred_type": inferred_type, "n_values": col("n_string")}
    )


def infer_csv_types(
    spark: SparkSession, data_dir: str, csv_folder: str | None = None
) -> DataFrame:
    """Infer the column types of every raw file to detect schema drift before loading.

    Lines whose field count differs from the header's are ignored. A single value that fails to
    parse as a type rules out that type for the column.
    """
    return _infer_file_column_types(
        _read_lines(Tables(spark, data_dir), csv_folder)
    ).select(*_FILE_REPORT_COLUMNS)


def _deduplicate_file_columns(file_columns: DataFrame) -> DataFrame:
    """Lowercase column names, drop unnamed columns and keep the first column per file and name."""
    lowercase_name = translate("column_name", ascii_uppercase, ascii_lowercase)
    named_columns = file_columns.withColumn("column_name", lowercase_name).filter(
        "column_name != ''"
    )
    first_occurrence = min_by(struct("*"), "column_pos").alias("first")
    return (
        named_columns.groupBy("file_id", "column_name")
        .agg(first_occurrence)
        .select("first.*")
    )


def _select_by_column_type(exprs_by_type: dict[str, Column]) -> Column:
    return coalesce(
        *(
            when(col("column_type") == name, expr)
            for name, expr in exprs_by_type.items()
        )
    )


def _resolve_column_types(file_columns: DataFrame) -> DataFrame:
    """Pick the most common inferred type per kind and column, and compute its load statistics."""
    votes = [
        struct(count_if(col("inferred_type") == name), lit(-rank), lit(name))
        for rank, name in enumerate(_TYPE_PRECEDENCE)
    ]
    # "empty" outranks only types with zero votes, so it applies when no file has a value.
    top_vote = greatest(struct(lit(0).cast("long"), lit(1), lit("empty")), *votes)
    totals = file_columns.groupBy("kind", "column_name").agg(
        top_vote["col3"].alias("column_type"),
        count("*").alias("n_files"),
        *(
            F.sum(f"n_{name}").alias(f"n_{name}")
            for name in (*_TYPE_PARSERS, "missing")
        ),
        *(F.min(f"min_{name}").alias(f"min_{name}") for name in _NUMERIC_TYPES),
        *(F.max(f"max_{name}").alias(f"max_{name}") for name in _NUMERIC_TYPES),
    )
    n_loaded = zeroifnull(
        _select_by_column_type({name: col(f"n_{name}") for name in _TYPE_PARSERS})
    )
    return totals.select(
        "kind",
        "column_name",
        "column_type",
        "n_files",
        n_loaded.alias("n_loaded"),
        "n_missing",
        (col("n_string") - n_loaded).alias("n_misfit"),
        _select_by_column_type(
            {name: col(f"min_{name}") for name in _NUMERIC_TYPES}
        ).alias("min_value"),
        _select_by_column_type(
            {name: col(f"max_{name}") for name in _NUMERIC_TYPES}
        ).alias("max_value"),
    )


def _find_type_mismatches(lines: DataFrame, typed: DataFrame) -> DataFrame:
    """Return the non-missing values that cannot be parsed as their column's resolved type."""
    mismatched_columns = typed.filter(
        "inferred_type NOT IN (column_type, 'empty') AND column_type != 'string'"
    )
    field = col("field")
    parse_failed = _select_by_column_type(
        {name: parse(field).isNull() for name, parse in _TYPE_PARSERS.items()}
    )
    return (
        _explode_fields(
            lines.join(mismatched_columns, "file_id", "left_semi").filter("line_no > 1")
        )
        .join(mismatched_columns, ["file_id", "column_pos"])
        .filter(parse_failed & ~parsing.is_missing(field))
        .select(
            "kind",
            "file_id",
            "line_no",
            "column_name",
            "column_type",
            field.alias("value"),
        )
    )


def _write_typed_table(lines: DataFrame, typed: DataFrame, path: str) -> None:
    """Write the files in `typed`, all of one kind, as a table with the union of their columns."""
    columns = sorted(
        typed.select("column_name", "column_type").distinct().take(MAX_COLUMNS + 1)
    )
    if len(columns) > MAX_COLUMNS:
        raise ValueError(
            f"The files for {path} have over {MAX_COLUMNS} different columns"
        )
    positions = map_from_entries(collect_list(struct("column_name", "column_pos")))
    names = deduplicate_names(
        [name for name, _ in columns], taken=["file_id", "line_no"]
    )
    values = (
        _TYPE_PARSERS.get(column_type, parsing.as_text)(
            get("fields", col("places")[name])
        )
        for name, column_type in columns
    )
    data_lines = lines.filter("line_no > 1 AND fields IS NOT NULL")
    lines_with_positions = data_lines.join(
        typed.groupBy("file_id").agg(positions.alias("places")), "file_id"
    )
    write_table(
        lines_with_positions.select("file_id", "line_no", *values).toDF(
            "file_id", "line_no", *names
        ),
        path,
    )


def load_inferred_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_folder: str | None = None,
) -> DataFrame:
    """Load CSV files with headers and any schema into typed tables, and report on each column.

    Each `kind` in the archive, or all of `csv_folder` if given, becomes one table. Columns are
    matched by name and use the most common type across files; unparseable values become null.

    Within `output_dir`, tables are written under `tables` and listed in `catalog`. Per-file types
    go to `file_types`, unparseable values to `quarantine/values`, and lines with the wrong field
    count to `quarantine/lines`.
    """
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "inferred")
    lines = materialize_to_parquet(_read_lines(tables, csv_folder))
    file_columns = _infer_file_column_types(lines)
    if csv_folder:
        kind = csv_folder.rstrip("/").rpartition("/")[2]
        file_columns = materialize_to_parquet(
            file_columns.withColumn("kind", lit(kind))
        )
    else:
        file_columns = materialize_to_parquet(
            file_columns.join(tables.archive.drop("csv_text"), "file_id")
        )
    unique_columns = _deduplicate_file_columns(file_columns)
    report = materialize_to_parquet(_resolve_column_types(unique_columns))
    resolved_types = report.select("kind", "column_name", "column_type")
    typed = materialize_to_parquet(
        unique_columns.join(resolved_types, ["kind", "column_name"])
    )

    malformed_lines = lines.filter("line_no > 1 AND fields IS NULL").select(
        "file_id", "line_no", "raw_line"
    )
    outputs = {
        "catalog": report.select("kind")
        .distinct()
        .withColumn("table", safe_folder_name("kind")),
        "file_types": file_columns.select("kind", *_FILE_REPORT_COLUMNS),
        "quarantine/values": _find_type_mismatches(lines, typed),
        "quarantine/lines": malformed_lines,
    }
    write_tasks = (
        partial(
            _write_typed_table,
            lines,
            typed.filter(col("kind") == kind),
            f"{folder}/tables/{table}",
        )
        for kind, table in write_tables(spark, outputs, folder)[
            "catalog"
        ].toLocalIterator()
    )
    run_concurrently(spark, write_tasks)
    return report
