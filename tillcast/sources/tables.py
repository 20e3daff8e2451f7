"""Readers for input tables stored as Parquet or well-formed CSV files."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, nanvl
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tillcast import schemas
from tillcast.functions.columns import quoted
from tillcast.functions.parsing import NULL_TEXT
from tillcast.session import apply_runtime_defaults
from tillcast.sources import files

# Conventional names of exported CSV files, accepted in addition to the table names.
CSV_ALIASES = {
    "sales_history": "train",
    "forecast_requests": "test",
    "store_weeks": "features",
}

CSV_OPTIONS = {
    "header": True,
    "nullValue": NULL_TEXT,
    "dateFormat": "yyyy-MM-dd",
    "escape": '"',
    "ignoreLeadingWhiteSpace": True,
    "ignoreTrailingWhiteSpace": True,
    "mode": "FAILFAST",
}


def _nan_to_null(df: DataFrame) -> DataFrame:
    double_columns = [
        column.name for column in df.schema if column.dataType == DoubleType()
    ]
    return df.withColumns(
        {name: nanvl(quoted(name), lit(None)) for name in double_columns}
    )


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV with a header and infer its schema, which takes an extra pass over the data."""
    return _nan_to_null(spark.read.csv(path, inferSchema=True, **CSV_OPTIONS))


def read_csv_by_position(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read CSV, skipping the header and mapping columns to `schema` by position."""
    return _nan_to_null(spark.read.csv(path, schema, **CSV_OPTIONS))


def read_csv_by_name(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV with a header, matching each `schema` column by its name or its CSV header alias.

    Case and column order do not matter and extra columns are ignored, but all files under `path`
    must have the same header.
    """
    fields_by_name = {column.name: column for column in schema}
    fields_by_name |= {
        schemas.CSV_HEADERS.get(c.name, c.name).lower(): c for c in schema
    }
    header = spark.read.csv(path, **CSV_OPTIONS).columns
    resolved_fields = [
        fields_by_name.get(name.lower(), StructField(name, StringType()))
        for name in header
    ]
    schemas.require_columns(path, StructType(resolved_fields), schema)
    read_schema = StructType(
        [StructField(name, c.dataType) for name, c in zip(header, resolved_fields)]
    )
    df = spark.read.csv(path, read_schema, enforceSchema=False, **CSV_OPTIONS)
    return _nan_to_null(
        df.toDF(*(column.name for column in resolved_fields)).select(*schema.names)
    )


@dataclass
class Tables:
    """The input tables in `folder`, loaded lazily and validated against their declared schemas.

    A table is read from `<name>.parquet`, falling back to `<name>.csv`; either may be a file or a
    folder. `paths` overrides the location of individual tables. A malformed line fails the job, so
    use `sources.raw_csv` for dirty CSV.
    """

    spark: SparkSession
    folder: str
    paths: Mapping[str, str] = field(default_factory=dict)
    csv_by_position: bool = False

    def __post_init__(self):
        apply_runtime_defaults(self.spark)

    def path(self, name: str) -> str:
        if name in self.paths:
            return self.paths[name]
        for file_name in (
            f"{name}.parquet",
            f"{name}.csv",
            f"{CSV_ALIASES.get(name, name)}.csv",
        ):
            if files.exists(self.spark, path := f"{self.folder}/{file_name}"):
                return path
        raise FileNotFoundError(
            f"{self.folder} holds neither {name}.parquet nor {name}.csv"
        )

    def stored(self, name: str) -> DataFrame:
        """Read a table, keeping any undeclared columns if it is stored as Parquet."""
        path = self.path(name)
        if not path.rstrip("/").endswith(".csv"):
            return self.spark.read.parquet(path)
        read_csv = read_csv_by_position if self.csv_by_position else read_csv_by_name
        return read_csv(self.spark, path, schemas.TABLE_SCHEMAS[name])

    def declared(self, name: str) -> DataFrame:
        """Read a table's declared columns. Raises `SchemaError` if one is missing or mistyped."""
        df = self.stored(name)
        schema = schemas.TABLE_SCHEMAS[name]
        schemas.require_columns(name, df.schema, schema)
        return df.to(schema)

    @cached_property
    def history(self) -> DataFrame:
        return self.declared("sales_history")

    @cached_property
    def requests(self) -> DataFrame:
        return self.declared("forecast_requests")

    @cached_property
    def conditions(self) -> DataFrame:
        return self.declared("store_weeks")

    @cached_property
    def stores(self) -> DataFrame:
        return self.declared("stores")

    @cached_property
    def reports(self) -> DataFrame:
        return self.declared("sales_reports")

    @cached_property
    def plans(self) -> DataFrame:
        return self.declared("sales_plans")

    @cached_property
    def archive(self) -> DataFrame:
        return self.declared("csv_files")
