"""Ordinal and one-hot encoding, fitted on one table and applied to others."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, count, initcap, isnotnull, lit, nullif
from pyspark.sql.types import BooleanType

from tillcast.functions.columns import explode_range
from tillcast.operators.ordering import with_group_position
from tillcast.session import create_small_dataframe
from tillcast.sources.scratch import checkpoint
from tillcast.sources.stored import write_table

# Maximum number of levels to collect to the driver or expand into indicator columns.
MAX_LISTED_LEVELS = 10_000

_CODES_SCHEMA = "column_name string, level_text string, code long, n_rows long"


def _level_text(df: DataFrame, column: str) -> Column:
    """Cast a column to string, formatting booleans as 'False' and 'True'."""
    text = col(column).cast("string")
    return initcap(text) if df.schema[column].dataType == BooleanType() else text


@dataclass(frozen=True)
class CategoryCodes:
    """Zero-based ordinal codes for each column's distinct values, as strings in code-point order.

    `table` has the columns column_name, level_text, code and n_rows.
    """

    table: DataFrame

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> CategoryCodes:
        counts = (
            df.select(*(_level_text(df, name).alias(name) for name in columns))
            .unpivot([], list(columns), "column_name", "level_text")
            .filter(isnotnull("level_text"))
            .groupBy("column_name", "level_text")
            .agg(count("*").alias("n_rows"))
        )
        collected_levels = sorted(counts.take(MAX_LISTED_LEVELS + 1))
        if len(collected_levels) > MAX_LISTED_LEVELS:
            codes = with_group_position(
                checkpoint(counts), ["column_name"], ["level_text"], "code", "n_levels"
            )
            return cls(
                checkpoint(codes.select("column_name", "level_text", "code", "n_rows"))
            )
        codes = [
            (name, level.level_text, code, level.n_rows)
            for name, levels in groupby(
                collected_levels, key=lambda level: level.column_name
            )
            for code, level in enumerate(levels)
        ]
        return cls(create_small_dataframe(df.sparkSession, codes, _CODES_SCHEMA))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> CategoryCodes:
        return cls(spark.read.schema(_CODES_SCHEMA).parquet(path))

    def save(self, path: str) -> None:
        write_table(self.table.hint("rebalance"), path)

    def encode(self, df: DataFrame, column: str, output_col: str) -> DataFrame:
        """Add the ordinal code of `column` as `output_col`. Null and unseen values map to null."""
        codes = self.table.filter(col("column_name") == column).select(
            col("level_text").alias("_level"), col("code").cast("int").alias(output_col)
        )
        return df.join(codes, _level_text(df, column) == col("_level"), "left").drop(
            "_level"
        )

    def indicators(self, df: DataFrame, column: str, prefix: str) -> DataFrame:
        """One-hot encode `column` in long format, which supports any cardinality.

        Each input row yields one row per level, with `indicator`, `indicator_pos` and `is_set`.
        """
        levels = self.table.filter(col("column_name") == column).select(
            "code", "level_text"
        )
        exploded_code = explode_range(nullif(lit(levels.count()), lit(0)))
        return (
            df.withColumn("code", exploded_code)
            .join(levels, "code")
            .select(
                *(name for name in df.columns if name != column),
                concat(lit(prefix), "level_text").alias("indicator"),
                col("code").alias("indicator_pos"),
                _level_text(df, column)
                .eqNullSafe(levels.level_text)
                .cast("int")
                .alias("is_set"),
            )
        )

    def levels(self, column: str) -> list[str]:
        """Return a column's levels in code order. Raises if there are over `MAX_LISTED_LEVELS`."""
        levels = self.table.filter(col("column_name") == column).take(
            MAX_LISTED_LEVELS + 1
        )
        if len(levels) > MAX_LISTED_LEVELS:
            raise ValueError(
                f"{column} has over {MAX_LISTED_LEVELS} levels; use ordinal codes"
            )
        return sorted(level.level_text for level in levels)


def one_hot_encode(
    df: DataFrame, column: str, indicators: Mapping[str, str]
) -> DataFrame:
    """Drop `column` and append 0/1 indicator columns; `indicators` maps their names to levels.

    No reference level is dropped. Null and unlisted values are encoded as all zeros.
    """
    text = _level_text(df, column)
    flags = [
        text.eqNullSafe(level).cast("int").alias(name)
        for name, level in indicators.items()
    ]
    return df.select(*(name for name in df.columns if name != column), *flags)
