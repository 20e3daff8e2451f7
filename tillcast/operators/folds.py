"""Validation splits: a date cutoff, contiguous per-series folds and contiguous global folds.

With folds, a model can train on weeks after its holdout. Only the date cutoff is a true backtest.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    get,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillcast.operators.ordering import with_group_position, with_position
from tillcast.schemas import LABEL, SERIES_KEY

# Last training date (inclusive) and the number of folds in each scheme.
CUTOFF = date(2012, 9, 25)
SERIES_FOLDS = 5
GLOBAL_FOLDS = 20

FOLD = "fold"
WEEK_ORDER = ("week_date", LABEL, "is_holiday")


def dataset_by_date(cutoff: date = CUTOFF) -> Column:
    """Label rows 'train' on or before the cutoff date and 'validation' otherwise."""
    return when(col("week_date") <= cutoff, "train").otherwise("validation")


def split_by_date(
    rows: DataFrame, cutoff: date = CUTOFF
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those on or before the cutoff date and those after it."""
    return rows.filter(col("week_date") <= cutoff), rows.filter(
        col("week_date") > cutoff
    )


def training_rows(rows: DataFrame, holdout_fold: int | None) -> DataFrame:
    """Return the rows outside `holdout_fold`, or all rows if it is None."""
    return rows if holdout_fold is None else rows.filter(col(FOLD) != holdout_fold)


def _block_index(position: Column, size: Column, n_blocks: int) -> Column:
    """Map a position to one of `n_blocks` contiguous blocks; leading blocks get the extra rows."""

    def int_div(dividend: Column, divisor: Column) -> Column:
        return call_function("div", dividend, divisor)

    block_size = int_div(size, lit(n_blocks))
    remainder = size % n_blocks
    in_larger_block = position < remainder * (block_size + 1)
    block = when(in_larger_block, int_div(position, block_size + 1))
    return block.otherwise(int_div(position - remainder, block_size)).cast("int")


def _shuffled_fold(
    keys: Sequence[str], position: Column, folds: int, seed: int
) -> Column:
    """Return the fold at `position` in a seeded, per-series permutation of the folds."""
    hashed_folds = [
        struct(xxhash64(lit(seed), *keys, lit(fold)), lit(fold).alias(FOLD))
        for fold in range(folds)
    ]
    return get(sort_array(array(*hashed_folds)), position.cast("int"))[FOLD]


def assign_all_series_folds(
    rows: DataFrame,
    folds: int = SERIES_FOLDS,
    seed: int = 0,
    keys: Sequence[str] = SERIES_KEY,
    order: Sequence[str] = WEEK_ORDER,
) -> DataFrame:
    """Add `series_pos`, `is_short` and `fold` to every row.

    A series is short if it has at most `folds` rows, which are assigned to distinct random folds.
    All other series are split into contiguous blocks.
    """
    position = col("series_pos")
    size = col("_size")
    is_short = size <= folds
    fold = when(is_short, _shuffled_fold(keys, position, folds, seed))
    return (
        with_group_position(rows, keys, order, "series_pos", "_size")
        .withColumns(
            {
                "is_short": is_short,
                FOLD: fold.otherwise(_block_index(position, size, folds)),
            }
        )
        .drop("_size")
    )


def assign_series_folds(
    rows: DataFrame,
    folds: int = SERIES_FOLDS,
    keys: Sequence[str] = SERIES_KEY,
    order: Sequence[str] = WEEK_ORDER,
) -> DataFrame:
    """Drop short series and add `series_pos` and a contiguous `fold` to the remaining rows."""
    assigned = assign_all_series_folds(rows, folds, keys=keys, order=order)
    return assigned.filter(~col("is_short")).drop("is_short")


def assign_global_folds(
    rows: DataFrame,
    folds: int = GLOBAL_FOLDS,
    order: Sequence[str] = (*SERIES_KEY, *WEEK_ORDER),
    allow_empty_folds: bool = False,
) -> DataFrame:
    """Add `row_pos` and a `fold` that splits the globally sorted table into contiguous blocks."""
    indexed_df, n_rows = with_position(rows, order, "row_pos")
    if n_rows < folds and not allow_empty_folds:
        raise ValueError(
            f"Cannot cut {n_rows} rows into {folds} folds: fewer rows than folds"
        )
    return indexed_df.withColumn(FOLD, _block_index(col("row_pos"), lit(n_rows), folds))
