"""Input table schemas and column groups shared across jobs."""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tillcast.errors import SchemaError

LABEL = "weekly_sales"
SERIES_KEY = ("store", "dept")
SERIES_WEEK_KEY = ("store", "dept", "week_date")
STORE_WEEK_KEY = ("store", "week_date")
MARKDOWNS = ("markdown1", "markdown2", "markdown3", "markdown4", "markdown5")
MEASURES = ("temperature", "fuel_price", *MARKDOWNS, "cpi", "unemployment")

_STORE_FIELD = StructField("store", LongType())
_DEPT_FIELD = StructField("dept", LongType())
_WEEK_FIELD = StructField("week_date", DateType())
_SALES_FIELD = StructField(LABEL, DoubleType())
_HOLIDAY_FIELD = StructField("is_holiday", BooleanType())

SALES_HISTORY_SCHEMA = StructType(
    [_STORE_FIELD, _DEPT_FIELD, _WEEK_FIELD, _SALES_FIELD, _HOLIDAY_FIELD]
)
FORECAST_REQUESTS_SCHEMA = StructType(
    [_STORE_FIELD, _DEPT_FIELD, _WEEK_FIELD, _HOLIDAY_FIELD]
)
STORE_WEEKS_SCHEMA = StructType(
    [
        _STORE_FIELD,
        _WEEK_FIELD,
        *(StructField(name, DoubleType()) for name in MEASURES),
        _HOLIDAY_FIELD,
    ]
)
STORES_SCHEMA = StructType(
    [
        _STORE_FIELD,
        StructField("store_type", StringType()),
        StructField("store_size", IntegerType()),
    ]
)
SALES_REPORTS_SCHEMA = StructType(
    [
        StructField("report_id", LongType()),
        StructField("reported_at", TimestampType()),
        *SALES_HISTORY_SCHEMA,
    ]
)
SALES_PLANS_SCHEMA = StructType(
    [
        StructField("planner", StringType()),
        _STORE_FIELD,
        _DEPT_FIELD,
        _WEEK_FIELD,
        StructField("planned_sales", DoubleType()),
    ]
)
CSV_FILES_SCHEMA = StructType(
    [
        StructField("file_id", LongType()),
        StructField("kind", StringType()),
        StructField("csv_text", StringType()),
    ]
)

TABLE_SCHEMAS = {
    "sales_history": SALES_HISTORY_SCHEMA,
    "forecast_requests": FORECAST_REQUESTS_SCHEMA,
    "store_weeks": STORE_WEEKS_SCHEMA,
    "stores": STORES_SCHEMA,
    "sales_reports": SALES_REPORTS_SCHEMA,
    "sales_plans": SALES_PLANS_SCHEMA,
    "csv_files": CSV_FILES_SCHEMA,
}
MODEL_INPUTS = ("sales_history", "forecast_requests", "store_weeks", "stores")

# Maps each column name to its header in imported and exported CSV files.
CSV_HEADERS = {
    "store": "Store",
    "dept": "Dept",
    "week_date": "Date",
    "weekly_sales": "Weekly_Sales",
    "is_holiday": "IsHoliday",
    "store_type": "Type",
    "store_size": "Size",
    "temperature": "Temperature",
    "fuel_price": "Fuel_Price",
    "markdown1": "MarkDown1",
    "markdown2": "MarkDown2",
    "markdown3": "MarkDown3",
    "markdown4": "MarkDown4",
    "markdown5": "MarkDown5",
    "cpi": "CPI",
    "unemployment": "Unemployment",
}


def require_columns(
    table_name: str, actual_schema: StructType, expected_schema: StructType
) -> None:
    """Raise `SchemaError` listing any expected columns that are missing or have the wrong type."""
    # Report timestamps are only compared with each other, so TIMESTAMP_NTZ is also accepted.
    actual_types = {
        field.name: field.dataType.simpleString().removesuffix("_ntz")
        for field in actual_schema
    }
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} "
        f"but is {actual_types.get(field.name, 'missing')}"
        for field in expected_schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaError(f"Table {table_name}: {'; '.join(mismatches)}")
