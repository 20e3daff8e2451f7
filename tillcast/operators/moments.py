"""Second moments of numeric columns: sufficient statistics for linear regression and correlation.

Moments of disjoint row sets can be merged, so computing them per fold in a single pass covers every
fold, penalty and feature subset without rescanning the table for each fit.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from math import isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array

from tillcast.errors import NoTrainingRows
from tillcast.functions.columns import as_vector
from tillcast.operators.arrays import (
    Summaries,
    aggregate_arrays,
    collect_arrays,
    to_matrix,
    require_no_missing,
    split_by_key,
)


def _triangular_factor(values: np.ndarray) -> np.ndarray:
    factor = np.zeros((values.shape[1], values.shape[1]))
    upper = np.linalg.qr(values, mode="r")
    factor[: len(upper)] = upper
    return factor


class Moments(NamedTuple):
    """Mergeable statistics for a set of rows, including the count and per-column mean, min and max.

    `factor` is the R factor from a QR decomposition of the centred rows, so `factor.T @ factor` is
    the scatter matrix. Merging R factors instead of scatter matrices (tall-skinny QR; Demmel
    et al., 2012) preserves full precision for collinear columns and near-perfect fits.
    """

    n_rows: int
    mean: np.ndarray
    low: np.ndarray
    high: np.ndarray
    factor: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> Moments:
        mean = require_no_missing(values).mean(axis=0)
        factor = _triangular_factor(values - mean)
        return cls(len(values), mean, values.min(axis=0), values.max(axis=0), factor)

    @classmethod
    def unpack(cls, packed: np.ndarray) -> Moments:
        matrix = packed[1:].reshape(-1, isqrt(len(packed)) - 1)
        return cls(int(packed[0]), *matrix[:3], matrix[3:])

    def pack(self) -> np.ndarray:
        return np.concatenate(
            [[self.n_rows], self.mean, self.low, self.high, self.factor.ravel()]
        )

    def merge(self, other: Moments) -> Moments:
        n_rows = self.n_rows + other.n_rows
        mean_delta = other.mean - self.mean
        between_group_term = mean_delta * np.sqrt(self.n_rows * other.n_rows / n_rows)
        return Moments(
            n_rows,
            self.mean + mean_delta * (other.n_rows / n_rows),
            np.minimum(self.low, other.low),
            np.maximum(self.high, other.high),
            _triangular_factor(
                np.vstack([self.factor, other.factor, between_group_term])
            ),
        )

    @property
    def spread(self) -> np.ndarray:
        """Each column's root sum of squared deviations; exactly 0 for a constant column."""
        return np.linalg.norm(self.factor, axis=0) * (self.high > self.low)

    @property
    def std(self) -> np.ndarray:
        """Population standard deviations."""
        return self.spread / np.sqrt(self.n_rows)

    @property
    def correlations(self) -> np.ndarray:
        """Pearson correlation matrix; NaN for a constant column."""
        normalized = self.factor / np.where(self.spread > 0, self.spread, np.nan)
        return np.clip(normalized.T @ normalized, -1, 1)


def merge_all(partials: Iterable[Moments]) -> Moments:
    partials = list(partials)
    if not partials:
        raise NoTrainingRows
    return reduce(Moments.merge, partials)


def moments_by(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    finish: Callable[[Moments], np.ndarray] = Moments.pack,
) -> DataFrame:
    """Group by the integer `keys` and return `(key, values)` with `values = finish(moments)`."""

    def summarize(batch: pa.RecordBatch) -> Summaries:
        values = to_matrix(batch["vector"])
        groups = (
            split_by_key(to_matrix(batch["key"]), values) if keys else [((), values)]
        )
        return [(key, Moments.of(group).pack()) for key, group in groups]

    return aggregate_arrays(
        df.select(array(*keys).cast("array<long>").alias("key"), as_vector(columns)),
        summarize,
        merge=lambda a, b: Moments.unpack(a).merge(Moments.unpack(b)).pack(),
        finish=lambda key, packed: finish(Moments.unpack(packed)),
    )


def collect_moments(
    df: DataFrame, key: str, columns: Sequence[str]
) -> dict[int, Moments]:
    """Collect moments grouped by a low-cardinality integer column, such as the fold."""
    packed_by_key = collect_arrays(moments_by(df, [key], columns))
    return {value: Moments.unpack(packed) for (value,), packed in packed_by_key.items()}


def total_moments(df: DataFrame, columns: Sequence[str]) -> Moments:
    """Compute moments over all rows. Raises `NoTrainingRows` if `df` is empty."""
    return merge_all(
        map(Moments.unpack, collect_arrays(moments_by(df, [], columns)).values())
    )
