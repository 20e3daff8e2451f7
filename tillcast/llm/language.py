"""Language identification by the lowest cross-entropy under per-language character models."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    ceil,
    col,
    count,
    element_at,
    lit,
    log2,
    percentile,
    transform,
    when,
    xxhash64,
)

from tillcast.functions.columns import named
from tillcast.llm.kneser_ney import (
    CharacterModels,
    count_all_orders,
    count_ngrams,
    estimate,
)
from tillcast.llm.texts import (
    map_chunks,
    shared,
    to_struct_array,
    sanitize_text,
    with_fields,
)
from tillcast.sources.scratch import ScratchFolder

UNDETERMINED = "und"

_PREDICTION_SCHEMA = (
    "lang_pred string, score double, cross_entropy double, accepted_lang string, "
    "evidence array<double>"
)
_SHARPNESS_GRID = [2 ** (step / 2) for step in range(-8, 9)]
_STEPS_PER_BIT = 100


@dataclass(frozen=True)
class LanguageModel:
    """Character models with a softmax `sharpness` and per-language cross-entropy thresholds."""

    characters: CharacterModels
    sharpness: float
    limits: Mapping[str, float]

    def identify(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add language prediction columns, using only the text and without a shuffle.

        * `lang_pred` has the lowest `cross_entropy` (bits per character). Ties are broken by name.
        * `score` is its calibrated probability among the known languages.
        * `accepted_lang` is `lang_pred`, or `und` if the cross-entropy exceeds its threshold.

        Texts that are null, empty or have no letters get `und`, score 0 and a null cross-entropy,
        as do all texts if the model has no languages. Texts are never truncated, duplicate rows get
        identical results, and empty input produces empty output. Existing columns are preserved
        unless they share a name with an output column.
        """
        return with_fields(
            docs, self.verdict(docs.sparkSession, text).dropFields("evidence")
        )

    def verdict(self, spark: SparkSession, text: str) -> Column:
        """Return a struct of the `identify` columns plus the `evidence` against each language."""
        model = shared(spark, self)
        return map_chunks(
            lambda texts: model.value._judge(texts),
            sanitize_text(text),
            _PREDICTION_SCHEMA,
        )

    def _judge(self, texts: pa.Array) -> pa.StructArray:
        entropies, lengths = self.characters.cross_entropies(texts)
        languages = self.characters.languages
        if not languages:
            entropies, lengths, languages = (
                np.zeros((len(texts), 1)),
                0 * lengths,
                [UNDETERMINED],
            )
        best_idx = entropies.argmin(axis=1)
        min_entropy = entropies.min(axis=1)
        # A cross-entropy difference is a per-character mean, so its noise scales as 1/sqrt(length).
        evidence = (entropies - min_entropy[:, None]) * np.sqrt(lengths)[:, None]
        predicted_langs = np.where(
            lengths > 0, np.take(languages, best_idx), UNDETERMINED
        )
        is_accepted = min_entropy <= np.take(
            [self.limits.get(lang, np.inf) for lang in languages], best_idx
        )
        return to_struct_array(
            lang_pred=predicted_langs,
            score=(lengths > 0) / np.exp2(-self.sharpness * evidence).sum(axis=1),
            cross_entropy=pa.array(min_entropy, mask=lengths == 0),
            accepted_lang=np.where(is_accepted, predicted_langs, UNDETERMINED),
            evidence=list(evidence),
        )


@dataclass(frozen=True)
class LanguageEstimator:
    """Fits a Kneser-Ney character `order`-gram model per language on all labelled documents.

    One in `calibration_every` texts is initially held out for calibration. This set determines the
    sharpness (inverse temperature) that minimises log loss, and the threshold that rejects a
    `false_rejection` fraction of each language's correctly classified texts. A language with too
    few samples gets no threshold. The final models are refit with the calibration set included.

    Each model has at most `order / min_share` entries. All models are broadcast, so fitting raises
    an error if their combined size exceeds `max_entries`.
    """

    order: int = 4
    min_share: float = 1e-6
    calibration_every: int = 20
    false_rejection: float = 0.002
    max_entries: int = 10_000_000

    def fit(
        self, docs: DataFrame, text: str = "text", lang: str = "lang"
    ) -> LanguageModel:
        """Fit a model, ignoring rows with no label or no letters. Rows are not deduplicated."""
        labelled = (
            docs.select(
                named(lang).cast("string").alias("lang"),
                sanitize_text(text).alias("text"),
            )
            .filter("lang IS NOT NULL")
            .withColumn("calibrates", xxhash64("text") % self.calibration_every == 0)
        )
        scratch = ScratchFolder(docs.sparkSession, "language")
        counts = scratch.table(
            count_ngrams(labelled, ["lang", "calibrates"], self.order)
        )
        initial_models = self._models(counts.filter("NOT calibrates"), scratch)
        calibration = self._calibrate(initial_models, labelled.filter("calibrates"))
        model = LanguageModel(self._models(counts, scratch), *calibration)
        scratch.release()
        return model

    def _models(self, counts: DataFrame, scratch: ScratchFolder) -> CharacterModels:
        ngrams = scratch.table(count_all_orders(counts, self.order))
        entries = scratch.table(estimate(ngrams, self.min_share))
        if (size := entries.count()) > self.max_entries:
            raise ValueError(
                f"{size} n-grams are too many to broadcast; raise min_share"
            )
        return CharacterModels(entries.toArrow(), self.order)

    def _calibrate(
        self, models: CharacterModels, docs: DataFrame
    ) -> tuple[float, dict]:
        """Calibrate the sharpness and cross-entropy thresholds on the held-out `docs`."""
        prediction_col = LanguageModel(models, 1.0, {}).verdict(
            docs.sparkSession, "text"
        )
        predictions = with_fields(
            docs.filter(col("lang").isin(models.languages)), prediction_col
        )
        label_position = array_position(
            lit(models.languages).cast("array<string>"), col("lang")
        )
        evidence_against_label = element_at("evidence", label_position.cast("int"))

        def log_loss(sharpness: float) -> Column:
            odds = transform("evidence", lambda x: F.pow(2, -sharpness * x))
            normalizer = aggregate(odds, lit(0.0), lambda acc, x: acc + x)
            return F.sum(sharpness * evidence_against_label + log2(normalizer))

        # Quantize so the exact percentile holds only a few thousand distinct values in memory.
        entropy_bin = ceil(col("cross_entropy") * _STEPS_PER_BIT)
        bin_if_correct = when(col("lang_pred") == col("lang"), entropy_bin)
        lang_stats = (
            predictions.filter("cross_entropy IS NOT NULL")
            .groupBy("lang")
            .agg(
                array(*map(log_loss, _SHARPNESS_GRID)).alias("losses"),
                count(bin_if_correct).alias("n_own"),
                percentile(bin_if_correct, 1 - self.false_rejection).alias("limit"),
            )
            .collect()
        )
        # Weak regularization towards 1 keeps the sharpness finite when no text is misclassified.
        losses = sum(
            (np.array(row.losses) for row in lang_stats), np.log2(_SHARPNESS_GRID) ** 2
        )
        thresholds = {
            row.lang: row.limit / _STEPS_PER_BIT
            for row in lang_stats
            if row.n_own * self.false_rejection >= 1
        }
        return _SHARPNESS_GRID[losses.argmin()], thresholds
