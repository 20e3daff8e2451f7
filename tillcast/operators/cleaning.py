"""Null imputation and clipping of negative values. These operators never drop rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import BooleanType, NumericType, StringType

from tillcast.functions.columns import quoted

_ZEROS = {NumericType: 0, BooleanType: False, StringType: "0"}


def column_means(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Compute column means in one pass, ignoring nulls. A column with no values maps to None."""
    return dict(
        zip(columns, df.selectExpr(*(f"avg({quoted(c)})" for c in columns)).first())
    )


def fill_values(df: DataFrame, values: Mapping[str, float | None]) -> DataFrame:
    """Replace each column's nulls with its entry in `values`, skipping entries that are None."""
    return df.fillna(
        {quoted(name): value for name, value in values.items() if value is not None}
    )


def fill_zero(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Replace nulls with the zero value for the column's type: 0, false or '0'.

    `columns` defaults to all numeric, boolean and string columns.
    """
    zeros = {
        field.name: zero
        for field in df.schema
        for data_type, zero in _ZEROS.items()
        if isinstance(field.dataType, data_type)
        and (columns is None or field.name in columns)
    }
    return fill_values(df, zeros)


def clip_negative(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Clip negative values to zero. Unlike `greatest`, this preserves nulls."""
    return df.withColumns(
        {c: expr(f"if({quoted(c)} < 0, 0, {quoted(c)})") for c in columns}
    )
