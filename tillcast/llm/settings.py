"""Inputs, models and configuration shared by the corpus jobs and pipeline stages."""

from __future__ import annotations

import os
import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from tillcast.llm.byte_bpe import ByteBpe, read_ranks
from tillcast.llm.mixing import Level, Mixture, map_lookup
from tillcast.llm.quality_classifier import QualityEstimator, QualityModel
from tillcast.session import apply_runtime_defaults

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# Dropping a good document is worse than keeping a borderline one, so the threshold is below 0.5.
MIN_QUALITY = 0.3

PSEUDONYM_KEY_CONF = "spark.tillcast.pseudonymSecret"
_DEMO_KEY = "for trials only"

# The standard data mixture. Unlisted sources are treated as web crawls and weighted equally.
SOURCE_DOMAINS = {
    **{f"src{i}": "books" for i in range(10, 15)},
    **{f"src{i}": "encyclopedias" for i in range(15, 20)},
}
DOMAIN_WEIGHTS = {"web": 0.6, "books": 0.25, "encyclopedias": 0.15}
LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.17, "fr": 0.17, "es": 0.16}
OTHER_LANGUAGE_WEIGHT = 0.02
MAX_EPOCHS = 2


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return apply_runtime_defaults(spark).read.parquet(f"{data_dir}/{name}.parquet")


def is_holdout() -> Column:
    """Flag the 20% of documents that are held out from training to evaluate accuracy."""
    return (crc32(col("doc_id").cast("string")) % 5 == 0).alias("held_out")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the local path of a vocabulary file. The directory defaults to $TOKENIZER_DIR."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def standard_bpe(spark: SparkSession, tokenizer_dir: str | None = None) -> ByteBpe:
    return ByteBpe(
        spark, read_ranks(tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir))
    )


def standard_mixture(total_tokens: int | None = None, seed: int = 0) -> Mixture:
    levels = [
        Level(map_lookup(col("source"), SOURCE_DOMAINS, "web"), DOMAIN_WEIGHTS),
        Level("lang", LANGUAGE_WEIGHTS, OTHER_LANGUAGE_WEIGHT),
        Level("source"),
    ]
    return Mixture(levels, total_tokens, MAX_EPOCHS, seed)


def fit_quality_model(docs: DataFrame, data_dir: str) -> QualityModel:
    """Fit a quality classifier on the labeled documents in `docs`, excluding the holdout set."""
    labels = table(docs.sparkSession, data_dir, "labels")
    return QualityEstimator().fit(docs, labels.filter(~is_holdout()))


def pseudonym_key(spark: SparkSession) -> str:
    """Return the session's pseudonymization secret, or warn and fall back to an insecure demo key."""
    if key := spark.conf.get(PSEUDONYM_KEY_CONF, None):
        return key
    warnings.warn(
        f"{PSEUDONYM_KEY_CONF} is not set, so anyone can reverse the pseudonyms",
        stacklevel=2,
    )
    return _DEMO_KEY
