"""Single-pass column profiling and ranking helpers for small reports."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, lit, row_number

from tillcast.functions.columns import literal, quoted


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def stack(dfs: Mapping[str, DataFrame], name_col: str) -> DataFrame:
    """Union named DataFrames, adding each one's name as the leading column `name_col`."""
    return union_all(
        df.select(lit(name).alias(name_col), "*") for name, df in dfs.items()
    )


def per_column(
    columns: Iterable[str],
    name_col: str,
    stat_exprs: Callable[[str], Mapping[str, str]],
) -> Column:
    """Build an aggregate with one row per column: its name in `name_col`, then its statistics.

    `stat_exprs` returns the named SQL aggregates for a column. The input is aggregated in wide
    format and only the result is unpivoted.
    """

    def build_struct_sql(column: str) -> str:
        fields = {name_col: literal(column), **stat_exprs(column)}
        return (
            f"struct({', '.join(f'{sql} AS {name}' for name, sql in fields.items())})"
        )

    return F.expr(f"inline(array({', '.join(map(build_struct_sql, columns))}))")


def _missing_count_exprs(column: str) -> dict[str, str]:
    return {"n_rows": "count(*)", "n_missing": f"count(*) - count({quoted(column)})"}


def null_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return `column_name`, `n_rows`, `n_missing` and `rank_no` (1 = most nulls) per column."""
    counts = df.agg(
        per_column(columns or df.columns, "column_name", _missing_count_exprs)
    )
    rank_window = Window.partitionBy("n_rows").orderBy(desc("n_missing"), "column_name")
    return counts.withColumn("rank_no", row_number().over(rank_window))


def describe_columns(df: DataFrame) -> DataFrame:
    """Return `column_name`, `column_pos`, `data_type`, `n_rows` and `n_missing` per column."""
    dtypes = dict(df.dtypes)

    def build_profile_exprs(column: str) -> dict[str, str]:
        position = str(df.columns.index(column))
        return {
            "column_pos": position,
            "data_type": literal(dtypes[column]),
            **_missing_count_exprs(column),
        }

    return df.agg(per_column(df.columns, "column_name", build_profile_exprs))


def fingerprint(df: DataFrame) -> str:
    """Compute a checksum that is independent of row order. Collisions are very unlikely."""
    # xxhash64 skips nulls, so include a null indicator for each column.
    hash_inputs = [
        expr for name in map(quoted, df.columns) for expr in (name, f"isnull({name})")
    ]
    hash_sum = F.expr(
        f"sum(CAST(xxhash64({', '.join(hash_inputs)}) AS DECIMAL(28, 0)))"
    )
    return "{}:{}".format(*df.agg(count("*"), hash_sum).first())


def preview(df: DataFrame, order: Sequence[str], n_rows: int = 5) -> DataFrame:
    """Return the first `n_rows` rows by `order` without a full sort."""
    return df.orderBy(*order).limit(n_rows)
