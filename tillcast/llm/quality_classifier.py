"""An interpretable text quality classifier that scores by summing lookup table entries."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, broadcast, col, lit, xxhash64

from tillcast.functions.columns import named
from tillcast.llm.additive_model import AdditiveModel, CyclicBoosting
from tillcast.llm.quality_features import Features, feature_matrix
from tillcast.llm.texts import map_chunks, sanitize_text
from tillcast.session import create_small_dataframe
from tillcast.sources.scratch import materialize_to_parquet


@dataclass(frozen=True)
class QualityModel:
    """Lookup tables over text Features, small enough (a few KB) to serialize with each task."""

    tables: AdditiveModel

    def score(self, text: str = "text") -> Column:
        """Return the probability that a text is high quality, based only on its full content.

        Null is scored as empty text, whose features are all 0. Identical texts get the same score.
        """

        def score_chunk(texts: pa.Array) -> pa.Array:
            return pa.array(self.tables.probabilities(feature_matrix(texts)))

        return map_chunks(score_chunk, sanitize_text(text), "double")

    def describe(self, spark: SparkSession) -> DataFrame:
        """Return each term's `features` and log-odds contribution range (`least` to `most`)."""
        rows = [
            (
                [Features._fields[f] for f in term.features],
                term.table.min(),
                term.table.max(),
            )
            for term in self.tables.terms
        ]
        return create_small_dataframe(
            spark, rows, "features array<string>, least double, most double"
        )


@dataclass(frozen=True)
class QualityEstimator:
    """Fits a QualityModel on a uniform sample of at most `max_training_rows` labelled documents.

    Features are computed on the executors, so raw text is never collected. The sample is determined
    by `seed` and the ids, independent of partitioning and row order.
    """

    boosting: CyclicBoosting = CyclicBoosting()
    max_training_rows: int = 50_000
    seed: int = 0

    def fit(
        self,
        docs: DataFrame,
        labels: DataFrame,
        label: str = "quality",
        doc_id: str = "doc_id",
        text: str = "text",
    ) -> QualityModel:
        """Train on the documents labelled 0 or 1 in `labels`.

        Other label values, null ids, unmatched labels and extra columns are ignored. Multiple
        labels for an id are averaged, and duplicate documents count as separate examples. With no
        training data, the model scores every text 0.5.
        """
        join_key = named(doc_id).alias("id")
        sample_hash = xxhash64(lit(self.seed), "id")
        texts = docs.select(join_key, sanitize_text(text).alias("text"))
        sample = materialize_to_parquet(
            labels.select(join_key, named(label).cast("double").alias("label"))
            .filter("label IN (0, 1)")
            .groupBy("id")
            .agg(avg("label").alias("label"))
            .join(texts.select("id").distinct(), "id", "left_semi")
            .orderBy(sample_hash, "id")
            .limit(self.max_training_rows)
        )
        features = map_chunks(
            lambda chunk: pa.array(list(feature_matrix(chunk))),
            col("text"),
            "array<double>",
        )
        # The first limit caps the broadcast; the second caps collected rows if ids are duplicated.
        examples = (
            texts.join(broadcast(sample), "id")
            .select("id", "label", features.alias("values"))
            .orderBy(sample_hash, "id", "values")
            .limit(self.max_training_rows)
            .toArrow()
        )
        feature_values = np.reshape(
            pc.list_flatten(examples["values"]), (-1, len(Features._fields))
        )
        return QualityModel(
            self.boosting.fit(feature_values, examples["label"].to_numpy())
        )
