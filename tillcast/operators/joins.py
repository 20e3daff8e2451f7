"""Left joins from sales to the store and weekly conditions dimension tables.

Both dimensions grow with the number of stores, so neither has a broadcast hint. Spark broadcasts a
side when its measured size allows, and otherwise shuffles and splits partitions skewed by a store.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillcast.functions.columns import quoted
from tillcast.schemas import STORE_WEEK_KEY


def left_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str] | None = None,
    suffixes: tuple[str, str] = ("_x", "_y"),
) -> DataFrame:
    """Left join two DataFrames, placing the columns of `right` after those of `left`.

    The join keys default to all shared column names. If `on` is given, shared non-key columns are
    disambiguated with `suffixes`.
    """
    shared_cols = [name for name in left.columns if name in right.columns]
    join_keys = list(shared_cols if on is None else on)
    if not join_keys:
        raise ValueError(f"No join keys between {left.columns} and {right.columns}")
    if ambiguous_cols := [name for name in shared_cols if name not in join_keys]:
        left, right = (
            df.withColumnsRenamed({name: name + suffix for name in ambiguous_cols})
            for df, suffix in zip((left, right), suffixes)
        )
    columns = [
        *left.columns,
        *(name for name in right.columns if name not in join_keys),
    ]
    return left.join(right, join_keys, "left").selectExpr(*map(quoted, columns))


def distinct_conditions(
    conditions: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Deduplicate to one row per store and week, optionally keeping only the key and `columns`.

    Duplicates are exact copies, so whole rows are compared. Grouping by the key alone would let the
    next join reuse that partitioning, which prevents Spark from splitting skewed partitions.
    """
    return (
        conditions if columns is None else conditions.select(*STORE_WEEK_KEY, *columns)
    ).distinct()


def enrich(sales: DataFrame, stores: DataFrame, conditions: DataFrame) -> DataFrame:
    """Join store attributes and already deduplicated conditions, keeping each sales row once."""
    return left_join(left_join(sales, stores, ["store"]), conditions, STORE_WEEK_KEY)
