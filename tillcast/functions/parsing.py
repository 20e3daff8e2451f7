"""Strict parsers for CSV fields. Each typed parser returns null for malformed input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    concat,
    lit,
    lower,
    regexp_extract_all,
    split,
    transform,
    when,
)
from pyspark.sql.types import DataType

NULL_TEXT = "NA"

# Spark's built-in casts are more lenient: they accept "1.5d", "inf", "2012-1-2" and "yes".
_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_CSV_FIELD_PATTERN = r'( *"[^"]*" *|[^,]*),'


def split_fields(line: Column) -> Column:
    """Split a CSV line into fields, stripping surrounding quotes and spaces."""
    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(_CSV_FIELD_PATTERN), 1)
    stripped = transform(raw_fields, lambda field: btrim(field, lit('" ')))
    return when(line.contains('"') | line.contains(" "), stripped).otherwise(
        split(line, ",")
    )


def is_missing(field: Column) -> Column:
    return field.isNull() | field.isin("", NULL_TEXT)


def as_text(field: Column) -> Column:
    return when(~is_missing(field), field)


def as_integer(field: Column, data_type: str = "bigint") -> Column:
    return when(field.rlike(_INTEGER_PATTERN), field.try_cast(data_type))


def as_double(field: Column) -> Column:
    """Parse a finite decimal number with an optional exponent."""
    number = field.try_cast("double")
    return when(field.rlike(_DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number)


def as_date(field: Column) -> Column:
    """Parse a valid calendar date in strict yyyy-MM-dd format."""
    return when(field.rlike(_DATE_PATTERN), field.try_cast("date"))


def as_flag(field: Column) -> Column:
    """Parse "true" or "false" as a boolean, ignoring case."""
    lowercased = lower(field)
    return when(lowercased.isin("true", "false"), lowercased == "true")


def as_type(field: Column, data_type: DataType) -> Column:
    """Parse a field with the strict parser for its declared type."""
    type_name = data_type.simpleString()
    if type_name in ("int", "bigint"):
        return as_integer(field, type_name)
    parsers = {
        "string": as_text,
        "double": as_double,
        "date": as_date,
        "boolean": as_flag,
    }
    return parsers[type_name](field)
