"""Helpers for building test inputs and comparing results."""

from datetime import date, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tillcast.schemas import TABLE_SCHEMAS


def friday(week_offset: int) -> date:
    """Return the Friday of the given week, where week 0 is the last before the cutoff."""
    return date(2012, 9, 21) + timedelta(weeks=week_offset)


def write_inputs(data_dir: Path, **tables) -> str:
    """Write all input tables as Parquet from lists of tuples; omitted tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        table = pa.Table.from_pylist(rows, to_arrow_schema(schema))
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return conn.sql(sql).to_arrow_table()


def _sort_rows(data) -> pa.Table:
    """Sort by non-double columns, then by doubles cast to float32 to ignore rounding noise."""
    table = data if isinstance(data, pa.Table) else data.toArrow()
    doubles = [
        c.cast(pa.float32(), safe=False)
        for c in table.columns
        if c.type == pa.float64()
    ]
    columns = [c for c in table.columns if c.type != pa.float64()] + doubles
    sort_keys = pa.table(columns, [str(i) for i in range(len(columns))])
    indices = pc.sort_indices(
        sort_keys, [(name, "ascending") for name in sort_keys.column_names]
    )
    return table.take(indices)


def assert_same_rows(actual, expected, rtol: float = 1e-8) -> None:
    """Assert that two Spark or Arrow tables match in columns, types and rows, in any row order."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert len(actual) == len(expected)
    for name, col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        if col.type == pa.float64():
            assert col.is_null() == expected_col.is_null(), name
            np.testing.assert_allclose(
                col, expected_col, rtol=rtol, atol=1e-9, err_msg=name
            )
        else:
            assert col.to_pylist() == expected_col.to_pylist(), name


def collect_tuples(df) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, nulls first."""
    return sorted(
        map(tuple, df.collect()), key=lambda row: [(v is not None, v) for v in row]
    )


def csv_headers(directory: Path) -> set[str]:
    return {path.read_text().splitlines()[0] for path in directory.rglob("*.csv")}


def parquet_mtimes(directory: Path) -> dict[Path, int]:
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*.parquet")}


def weighted_error(pdf, predicted, holiday_col="is_holiday") -> float:
    errors = np.abs(pdf["weekly_sales"] - predicted)
    return np.average(errors, weights=np.where(pdf[holiday_col], 5, 1))
