"""Column expression helpers shared across jobs."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    date_format,
    explode,
    expr,
    left,
    lit,
    pmod,
    regexp_replace,
    sequence,
    sha2,
    when,
)

from tillcast.schemas import SERIES_WEEK_KEY


def quoted(name: str) -> str:
    """Quote a column name for SQL. Expressions over many columns are cheaper to build as SQL."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Return the column with this exact name, even if it contains dots or backticks."""
    return col(quoted(name))


def deduplicate_names(
    candidates: Sequence[str], taken: Sequence[str] = ()
) -> list[str]:
    """Make column names distinct from each other and from `taken`, ignoring case as Spark does.

    Each colliding name gets its index as a suffix, such as Type_A_0 and Type_a_1.
    """
    names = list(candidates)
    while True:
        counts = Counter(name.casefold() for name in (*taken, *names))
        if all(counts[name.casefold()] == 1 for name in names):
            return names
        names = [
            f"{n}_{i}" if counts[n.casefold()] > 1 else n for i, n in enumerate(names)
        ]


def literal(value: str | float | None) -> str:
    """Format a string or a full-precision double as a SQL literal."""
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def forecast_id(keys: Sequence[str] = SERIES_WEEK_KEY) -> Column:
    """Build a forecast ID by concatenating its keys with underscores, such as 1_2_2012-11-02."""
    return concat_ws("_", *(col(key).cast("string") for key in keys))


def month_label(date_col: str = "week_date") -> Column:
    """Format a date column as yyyy-MM."""
    return date_format(date_col, "yyyy-MM")


def safe_folder_name(name: str) -> Column:
    """Convert a column's values to unique directory names that are safe on any file system.

    Simple lowercase values are unchanged; others are sanitised and given a hash suffix.
    """
    sanitized = left(regexp_replace(name, "[^A-Za-z0-9]+", "_"), lit(60))
    with_hash = concat_ws("-", sanitized, left(sha2(name, 256), lit(16)))
    return when(col(name).rlike(r"\A[a-z0-9_]{1,60}\z"), col(name)).otherwise(with_hash)


def all_not_null(columns: Sequence[str]) -> Column:
    return expr(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns))


def as_doubles(columns: Sequence[str]) -> list[Column]:
    """Cast numeric and boolean columns to double, preserving their names."""
    return [expr(f"double({name}) AS {name}") for name in map(quoted, columns)]


def as_vector(columns: Sequence[str]) -> Column:
    """Assemble numeric and boolean columns into an array of doubles named `vector`."""
    return expr(
        f"array({', '.join(f'double({quoted(name)})' for name in columns)}) AS vector"
    )


def explode_range(count: Column | int) -> Column:
    """Explode a row into one row per index from 0 to `count` - 1. `count` must be positive."""
    return explode(sequence(lit(0), lit(count) - 1))


def round_robin_partition_id(
    group_col: str, chunk_index: Column, n_partitions: int
) -> Column:
    """Return a partition ID for `repartitionById` that distributes a group's chunks round-robin.

    Hash partitioning a few expensive chunks would put some on the same task and leave others idle.
    """
    return pmod(F.hash(group_col).cast("long") + chunk_index, lit(n_partitions)).cast(
        "int"
    )
