"""Feature preparation for the suite, series and neural pipelines.

Each preparation fits its state (means, type codes) once and applies it to history, requests and
later reports. All input rows and any extra columns are preserved.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, month

from tillcast.functions.columns import all_not_null
from tillcast.operators.cleaning import (
    clip_negative,
    column_means,
    fill_values,
    fill_zero,
)
from tillcast.operators.encoding import CategoryCodes, one_hot_encode
from tillcast.operators.folds import dataset_by_date
from tillcast.operators.joins import distinct_conditions, enrich, left_join
from tillcast.schemas import (
    LABEL,
    MARKDOWNS,
    MEASURES,
    SERIES_KEY,
    SERIES_WEEK_KEY,
    STORE_WEEK_KEY,
)
from tillcast.session import run_concurrently, rebalance_if_underpartitioned
from tillcast.sources import files
from tillcast.sources.scratch import materialize_to_parquet
from tillcast.sources.tables import Tables

# Predictor columns for each pipeline, in model input order.
SUITE_PREDICTORS = (
    "is_holiday_x",
    "type_code",
    "store_size",
    *MEASURES,
    "is_holiday_y",
)
SERIES_MARKDOWNS = ("markdown1", "markdown2", "markdown4", "markdown5")
TYPE_INDICATORS = {"type_a": "A", "type_b": "B", "type_c": "C"}
SERIES_PREDICTORS = (
    *SERIES_KEY,
    "is_holiday",
    "store_size",
    "temperature",
    *SERIES_MARKDOWNS,
    *TYPE_INDICATORS,
    "month",
)
NEURAL_PREDICTORS = (
    *SERIES_KEY,
    "unemployment",
    "is_holiday",
    "type_code",
    "store_size",
    "temperature",
    "fuel_price",
    *MARKDOWNS,
    "cpi",
)

SERIES_COLUMNS = tuple(
    dict.fromkeys([*SERIES_WEEK_KEY, LABEL, *SERIES_PREDICTORS, "complete"])
)

# Columns that the suite mean-imputes, and columns whose negative values are clipped to 0.
MEAN_FILLED = (*MARKDOWNS, "cpi", "unemployment")
CLIPPED_IN_HISTORY = (LABEL, "markdown2", "markdown3")
CLIPPED_IN_REQUESTS = ("markdown1", "markdown2", "markdown3", "markdown5")


def filter_complete_rows(prepared_df: DataFrame) -> DataFrame:
    return prepared_df.filter("complete").drop("complete")


def filter_incomplete_rows(prepared_df: DataFrame) -> DataFrame:
    return prepared_df.filter("NOT complete").drop("complete")


def _cast_flags_to_int(*flags: str) -> dict[str, Column]:
    return {flag: col(flag).cast("int") for flag in flags}


def get_stores_with_history(tables: Tables) -> DataFrame:
    """Return the stores with sales history, with a null type for those missing from `stores`."""
    return left_join(tables.history.select("store").distinct(), tables.stores)


def _read_full_history(tables: Tables) -> DataFrame:
    return rebalance_if_underpartitioned(tables.history, STORE_WEEK_KEY)


def _union_history_and_requests(
    history_df: DataFrame, requests_df: DataFrame, history_dataset: Column
) -> DataFrame:
    requests_df = requests_df.withColumn("dataset", lit("request"))
    history_df = history_df.withColumn("dataset", history_dataset)
    return history_df.unionByName(requests_df, allowMissingColumns=True)


def build_suite_table(history_df: DataFrame, requests_df: DataFrame) -> DataFrame:
    df = _union_history_and_requests(history_df, requests_df, lit("history"))
    return df.select("dataset", *SERIES_WEEK_KEY, LABEL, *SUITE_PREDICTORS, "complete")


@dataclass(frozen=True)
class SuitePreparation:
    """Mean-impute the weekly conditions, join, clip negatives and encode the categories.

    Imputation runs before the join, so unmatched rows stay incomplete.
    """

    tables: Tables
    means: Mapping[str, float | None]
    codes: CategoryCodes

    @classmethod
    def fit(cls, tables: Tables) -> SuitePreparation:
        means, codes = run_concurrently(
            tables.spark,
            [
                lambda: column_means(
                    distinct_conditions(tables.conditions), MEAN_FILLED
                ),
                lambda: CategoryCodes.fit(
                    get_stores_with_history(tables), ["store_type"]
                ),
            ],
        )
        return cls(tables, means, codes)

    @classmethod
    def load(cls, tables: Tables, folder: str) -> SuitePreparation:
        means = files.load_json(tables.spark, f"{folder}/means.json")
        return cls(tables, means, CategoryCodes.load(tables.spark, f"{folder}/codes"))

    def save(self, folder: str) -> None:
        files.save_json(self.tables.spark, f"{folder}/means.json", self.means)
        self.codes.save(f"{folder}/codes")

    def history(self, df: DataFrame | None = None) -> DataFrame:
        df = _read_full_history(self.tables) if df is None else df
        return self._prepare(df, CLIPPED_IN_HISTORY, [*SUITE_PREDICTORS, LABEL])

    def requests(self) -> DataFrame:
        return self._prepare(
            self.tables.requests, CLIPPED_IN_REQUESTS, SUITE_PREDICTORS
        )

    def all_rows(self) -> DataFrame:
        return build_suite_table(self.history(), self.requests())

    def _prepare(
        self, df: DataFrame, clip_cols: Sequence[str], required_cols: Sequence[str]
    ) -> DataFrame:
        conditions_df = fill_values(
            distinct_conditions(self.tables.conditions), self.means
        )
        cleaned_df = clip_negative(
            enrich(df, self.tables.stores, conditions_df), clip_cols
        )
        return (
            self.codes.encode(cleaned_df, "store_type", "type_code")
            .drop("store_type")
            .withColumns(_cast_flags_to_int("is_holiday_x", "is_holiday_y"))
            .withColumn("complete", all_not_null(required_cols))
        )


@dataclass(frozen=True)
class SeriesPreparation:
    """Join, zero-fill markdowns, one-hot encode the store type and add the month. Stateless.

    Requests also have a null size or temperature zero-filled, so every request can be forecast.
    """

    tables: Tables

    def history(self, df: DataFrame | None = None) -> DataFrame:
        df = _read_full_history(self.tables) if df is None else df
        prepared_df = self._prepare(df, SERIES_MARKDOWNS)
        return prepared_df.withColumn(
            "complete", all_not_null(["store_size", "temperature", LABEL])
        )

    def requests(self, df: DataFrame | None = None) -> DataFrame:
        zero_fill_cols = [*SERIES_MARKDOWNS, "store_size", "temperature"]
        prepared_df = self._prepare(
            self.tables.requests if df is None else df, zero_fill_cols
        )
        return prepared_df.withColumn("complete", lit(True))

    def all_rows(self) -> DataFrame:
        df = _union_history_and_requests(
            self.history(), self.requests(), lit("history")
        )
        return df.select("dataset", *SERIES_COLUMNS)

    def _prepare(self, df: DataFrame, zero_fill_cols: Sequence[str]) -> DataFrame:
        conditions_df = distinct_conditions(
            self.tables.conditions, ["temperature", *SERIES_MARKDOWNS]
        )
        if df.isStreaming:
            # Materialize once to avoid deduplicating the conditions in every micro-batch.
            conditions_df = materialize_to_parquet(conditions_df)
        filled_df = fill_zero(
            enrich(df, self.tables.stores, conditions_df), zero_fill_cols
        )
        derived_cols = {**_cast_flags_to_int("is_holiday"), "month": month("week_date")}
        return one_hot_encode(filled_df, "store_type", TYPE_INDICATORS).withColumns(
            derived_cols
        )


@dataclass(frozen=True)
class NeuralPreparation:
    """Join, zero-fill all nulls, clip negatives and encode the store type.

    History keeps its own holiday flag, while requests take theirs from the weekly conditions. Only
    `type_code` can remain null, for store types not seen in the history.
    """

    tables: Tables
    codes: CategoryCodes

    @classmethod
    def fit(cls, tables: Tables) -> NeuralPreparation:
        return cls(
            tables,
            CategoryCodes.fit(
                fill_zero(get_stores_with_history(tables)), ["store_type"]
            ),
        )

    def history(self, df: DataFrame | None = None) -> DataFrame:
        df = _read_full_history(self.tables) if df is None else df
        return self._prepare(df, MEASURES, CLIPPED_IN_HISTORY)

    def requests(self) -> DataFrame:
        df = self.tables.requests.drop("is_holiday")
        return self._prepare(df, [*MEASURES, "is_holiday"], CLIPPED_IN_REQUESTS)

    def all_rows(self) -> DataFrame:
        df = _union_history_and_requests(
            self.history(), self.requests(), dataset_by_date()
        )
        return df.select(
            *dict.fromkeys(["dataset", *SERIES_WEEK_KEY, *NEURAL_PREDICTORS, LABEL])
        )

    def _prepare(
        self, df: DataFrame, condition_cols: Sequence[str], clip_cols: Sequence[str]
    ) -> DataFrame:
        conditions_df = distinct_conditions(self.tables.conditions, condition_cols)
        cleaned_df = clip_negative(
            fill_zero(enrich(df, self.tables.stores, conditions_df)), clip_cols
        )
        encoded_df = self.codes.encode(cleaned_df, "store_type", "type_code").drop(
            "store_type"
        )
        return encoded_df.withColumns(_cast_flags_to_int("is_holiday"))


def suite_prepared_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the suite feature table from the history and the requests."""
    return SuitePreparation.fit(Tables(spark, data_dir)).all_rows()


def series_prepared_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the series feature table from the history and the requests."""
    return SeriesPreparation(Tables(spark, data_dir)).all_rows()


def neural_prepared_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the neural feature table, with the history split into train and validation sets."""
    return NeuralPreparation.fit(Tables(spark, data_dir)).all_rows()
