"""Line-by-line parsing of dirty CSV files that records each rejected line's position and reason.

Spark's CSV reader cannot do this: it assumes one header for all files and has no line numbers.
Files are read from an archive table or from a folder; both produce the same *line table*:

    file_id, line_no, raw_line, header

Lines end at CR, LF or CRLF. A leading byte-order mark and empty lines are dropped, and `line_no`
numbers the rest, starting at 1 for the header. `header` is `read_header` applied to its fields.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    col,
    count,
    explode,
    first,
    get,
    greatest,
    isnotnull,
    isnull,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructType

from tillcast import schemas
from tillcast.functions.parsing import as_type, is_missing, split_fields
from tillcast.session import create_small_dataframe, get_work_partition_count
from tillcast.sources import file_ids
from tillcast.sources.scratch import checkpoint, materialize_to_parquet

HeaderReader = Callable[[Column], Column]

LINES_PER_CHUNK = 2_000

_REASON_NAMES = {"week_date": "date", "weekly_sales": "sales", "is_holiday": "holiday"}


def read_archive_lines(archive_df: DataFrame, read_header: HeaderReader) -> DataFrame:
    """Build the line table from `(file_id, csv_text)` rows. An empty file yields one null line.

    Large files are split into chunks of lines first so they can be parsed in parallel.
    """
    text = regexp_replace("csv_text", r"\A\x{FEFF}", "")
    lines = col("lines")
    chunk_starts = sequence(lit(1), greatest(size(lines), lit(1)), lit(LINES_PER_CHUNK))
    chunks = transform(
        chunk_starts, lambda start: F.slice(lines, start, LINES_PER_CHUNK)
    )
    line_no = col("chunk_no").cast("long") * LINES_PER_CHUNK + col("offset") + 1
    return (
        archive_df.select(
            "file_id", regexp_extract_all(text, lit(r"[^\r\n]+"), 0).alias("lines")
        )
        .withColumn("header", read_header(split_fields(get(lines, 0))))
        .select("file_id", "header", posexplode(chunks).alias("chunk_no", "chunk"))
        .repartition(
            get_work_partition_count(archive_df.sparkSession), "file_id", "chunk_no"
        )
        .select("*", posexplode_outer("chunk").alias("offset", "raw_line"))
        .select("file_id", line_no.alias("line_no"), "raw_line", "header")
    )


def locate_lines(text: DataFrame) -> DataFrame:
    """Return the non-empty lines of a batch or streaming source with file and split metadata."""
    return text.filter(col("value") != "").select(
        file_ids.normalize_file_path(col("_metadata.file_path")),
        col("_metadata.file_modification_time").alias("modified"),
        col("_metadata.file_block_start").alias("split"),
        col("value").alias("raw_line"),
    )


def in_reading_order(located: DataFrame) -> DataFrame:
    """Add `serial`, an ID that increases within each split. Checkpoint or persist before use."""
    return located.withColumn("serial", monotonically_increasing_id())


def number_lines(
    ordered_df: DataFrame, ids: DataFrame, read_header: HeaderReader
) -> DataFrame:
    """Build the line table from lines in reading order. `ids` maps each `path` to its `file_id`.

    The per-file window runs over one summary row per split, so a file of any size stays
    distributed across tasks.
    """
    file_window = Window.partitionBy("path").orderBy("split")
    preceding_line_count = F.sum("n_lines").over(file_window) - col("n_lines")
    splits_df = (
        ordered_df.groupBy("path", "split")
        .agg(
            count("*").alias("n_lines"),
            F.min("serial").alias("first_serial"),
            min_by("raw_line", "serial").alias("first_line"),
        )
        .withColumns(
            {
                "shift": preceding_line_count + 1 - col("first_serial"),
                "header_line": first("first_line").over(file_window),
            }
        )
        .join(ids, "path")
        .select(
            "path",
            "split",
            "shift",
            "file_id",
            read_header(split_fields(col("header_line"))).alias("header"),
        )
    )
    line_no = col("serial") + col("shift")
    return ordered_df.join(splits_df, ["path", "split"]).select(
        "file_id", line_no.alias("line_no"), "raw_line", "header"
    )


def read_folder_lines(
    spark: SparkSession, folder: str, read_header: HeaderReader
) -> DataFrame:
    """Build the line table from all files under `folder`. An empty file yields one null line."""
    text_df = spark.read.text(folder, recursiveFileLookup=True)
    ordered_df = checkpoint(in_reading_order(locate_lines(text_df)))
    paths_df = create_small_dataframe(spark, zip(text_df.inputFiles()), "path string")
    files_df = paths_df.select(file_ids.normalize_file_path(col("path"))).join(
        ordered_df.select("path", "modified").distinct(), "path", "left"
    )
    ids_df = materialize_to_parquet(file_ids.identify(files_df))
    missing_header = read_header(lit(None).cast("array<string>")).alias("header")
    empty_files_df = ids_df.filter(isnull("modified")).select("file_id", missing_header)
    return number_lines(ordered_df, ids_df, read_header).unionByName(
        empty_files_df, allowMissingColumns=True
    )


@dataclass(frozen=True)
class CsvLayout:
    """Schema and validation rules for one kind of CSV file.

    Fields are matched by case-insensitive header name if `by_name` is set, otherwise by position.
    Only the `optional` columns may have missing values.
    """

    kind: str
    schema: StructType
    optional: tuple[str, ...] = ()
    by_name: bool = False

    def read_header(self, fields: Column) -> Column:
        """Return the expected field count and each column's 1-based position (0 if absent)."""
        if self.by_name:
            header_names = transform(fields, lambda field: lower(field))
            expected_names = [
                schemas.CSV_HEADERS[name].lower() for name in self.schema.names
            ]
            field_count = size(fields)
            positions = array(
                *(
                    array_position(header_names, name).cast("int")
                    for name in expected_names
                )
            )
        else:
            field_count = lit(len(self.schema))
            positions = sequence(lit(1), field_count)
        return struct(field_count.alias("width"), positions.alias("positions"))

    def parse(self, lines_df: DataFrame) -> DataFrame:
        """Parse data lines into typed columns. `reason` is the first validation error, or null."""
        fields = col("fields")
        positions = col("header.positions")
        raw_values = {
            name: get(fields, positions[i] - 1)
            for i, name in enumerate(self.schema.names)
        }
        reason = when(array_contains(positions, 0), "missing_column").when(
            size(fields) != col("header.width"), "field_count"
        )
        for name, raw_value in raw_values.items():
            is_null = isnull(name)
            is_invalid = (
                is_null & ~is_missing(raw_value) if name in self.optional else is_null
            )
            reason = reason.when(is_invalid, f"bad_{_REASON_NAMES.get(name, name)}")
        # Use a generator to split each line once. A filter on `reason` would re-split it per check.
        split_once = explode(array(split_fields(col("raw_line"))))
        return (
            lines_df.filter(col("line_no") > 1)
            .withColumn("fields", split_once)
            .withColumns(
                {c.name: as_type(raw_values[c.name], c.dataType) for c in self.schema}
            )
            .select(
                "file_id",
                "line_no",
                reason.alias("reason"),
                "raw_line",
                *self.schema.names,
            )
        )


def filter_valid_lines(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(isnull("reason")).drop("reason", "raw_line")


def filter_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(isnotnull("reason")).select(
        "file_id", "line_no", "reason", "raw_line"
    )


HISTORY_LAYOUT = CsvLayout(
    "history", schemas.SALES_HISTORY_SCHEMA, optional=(schemas.LABEL,), by_name=True
)
REQUEST_LAYOUT = CsvLayout("requests", schemas.FORECAST_REQUESTS_SCHEMA)
CONDITION_LAYOUT = CsvLayout(
    "features", schemas.STORE_WEEKS_SCHEMA, optional=schemas.MEASURES
)
STORE_LAYOUT = CsvLayout("stores", schemas.STORES_SCHEMA)
