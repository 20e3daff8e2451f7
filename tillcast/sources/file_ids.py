"""Assign unique IDs to the files in a folder, with higher IDs for newer files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    lit,
    regexp_extract,
    regexp_replace,
    row_number,
    when,
)

# Captures the path prefix and the sequence number, as in `file_id=42/...` or `history_42.csv`.
_FILE_ID_PATTERN = (
    r"\A(.*/file_id=(?=-?[0-9]+/[^/]*\z)|.*?(?=[0-9]+(?:\.[A-Za-z][^/]*)?\z))(-?[0-9]+)"
)


def normalize_file_path(uri: Column) -> Column:
    """Return the URI as `path`, normalizing `scheme:///` to `scheme:/` since Spark uses both."""
    return regexp_replace(uri, r"\A(\w+):///", "$1:/").alias("path")


def identify(new_df: DataFrame, known_df: DataFrame | None = None) -> DataFrame:
    """Add a `file_id` to new files (`path`, `modified`), given the existing IDs in `known_df`.

    If the paths differ only by a sequence number, that number is the ID. Other naming schemes, such
    as dates, do not guarantee an order, so those files are numbered by modification time and then
    path, continuing from the highest existing ID. The windows process only one row per file.
    """
    files_df = new_df.withColumn("given", lit(None).cast("long"))
    if known_df is not None:
        files_df = files_df.unionByName(
            known_df.selectExpr("path", "file_id AS given"), True
        )
    sanitized_path = regexp_replace("path", "%[0-9A-F]{2}", "_")
    prefix, digits = (
        regexp_extract(sanitized_path, _FILE_ID_PATTERN, group) for group in (1, 2)
    )
    files_df = files_df.withColumns({"stem": prefix, "number": digits.try_cast("long")})

    global_window = Window.partitionBy(lit(0))
    seq_num = col("number")
    existing_id = col("given")
    is_unique = count(seq_num).over(Window.partitionBy(seq_num)) == 1
    is_serial = is_unique & (col("stem") == F.min("stem").over(global_window))
    files_df = files_df.withColumn(
        "is_serial", is_serial & (coalesce(existing_id, seq_num) == seq_num)
    )

    mtime_rank = row_number().over(
        global_window.orderBy(existing_id.isNotNull(), "modified", "path")
    )
    fallback_id = coalesce(F.max(existing_id).over(global_window), lit(0)) + mtime_rank
    file_id = when(bool_and("is_serial").over(global_window), seq_num).otherwise(
        fallback_id
    )
    return (
        files_df.withColumn("file_id", file_id)
        .filter(existing_id.isNull())
        .select(*new_df.columns, "file_id")
    )
