"""Build a filtered, deduplicated, pseudonymized, mixed and tokenized corpus from raw documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillcast.llm import stages
from tillcast.sources.scratch import resolve_output_folder

STAGES = [
    ("quality_classifier", stages.drop_low_quality),
    ("jaccard_join", stages.drop_near_copies),
    ("pii", stages.mask_personal_data),
    ("source_mixing", stages.mix_sources),
    ("byte_bpe", stages.encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Apply STAGES to the documents in `sf_dir`, writing each stage's output to `output_dir`."""
    return stages.run_stages(
        spark, STAGES, sf_dir, resolve_output_folder(spark, output_dir, "corpus")
    )
