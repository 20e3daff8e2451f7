"""Pipeline stages that transform raw documents into training tokens.

Each stage takes a SparkSession, the previous stage's output and the input directory. All but the
last return exactly the columns `doc_id`, `text`, `lang`, `source` and `n_chars`; extra input columns
are ignored regardless of name. Every stage processes texts untruncated and accepts empty input.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillcast.llm import settings
from tillcast.llm.jaccard import JaccardJoin
from tillcast.llm.mixing import word_count
from tillcast.llm.pseudonyms import pseudonymize
from tillcast.llm.settings import DOCUMENT_COLUMNS
from tillcast.session import apply_runtime_defaults

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _select_document_columns(spark: SparkSession, docs: DataFrame) -> DataFrame:
    apply_runtime_defaults(spark)
    return docs.select(*DOCUMENT_COLUMNS)


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the `labels` table in `data_dir`.

    A score equal to the threshold passes, and null text is scored as an empty string. Duplicate rows
    are kept or dropped together. If none of the documents has a label, all are kept.
    """
    docs = _select_document_columns(spark, docs)
    return docs.filter(
        settings.fit_quality_model(docs, data_dir).score() >= settings.MIN_QUALITY
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the lowest id in each cluster.

    Rows with a null id and documents with no words never match as duplicates and are kept.
    """
    return JaccardJoin().deduplicate(_select_document_columns(spark, docs))


def mask_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Replace PII with pseudonyms, preserving all rows and the length of each text."""
    masked_df = pseudonymize(
        _select_document_columns(spark, docs), settings.pseudonym_key(spark)
    )
    return masked_df.select(*DOCUMENT_COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Downsample or upsample documents to the standard weights, targeting the input word count.

    Documents with no words are dropped. A null language or source forms its own group.
    """
    mixed_df = settings.standard_mixture().draw(
        _select_document_columns(spark, docs), word_count()
    )
    return mixed_df.select(*DOCUMENT_COLUMNS)


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize each text into `token_ids`, with `round_trips` flagging whether they decode to it.

    All rows are kept, including duplicates. Null and empty texts produce no tokens.
    """
    encoded_df = settings.standard_bpe(spark).round_trip(
        _select_document_columns(spark, docs)
    )
    round_trips = expr("decoded = binary(coalesce(text, '')) AS round_trips")
    return encoded_df.select(
        "doc_id", "lang", "source", "n_tokens", "token_ids", round_trips
    )


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    output_dir: str,
) -> DataFrame:
    """Run the named stages on the `documents` table in `data_dir` and return the final output.

    Each stage's output is written to a new Parquet table in `output_dir` for the next stage to read.
    """
    docs = settings.table(spark, data_dir, "documents")
    for stage_number, (name, stage) in enumerate(stages, 1):
        path = f"{output_dir}/{stage_number}-{name}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
