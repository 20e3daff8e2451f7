"""Jobs that apply each corpus operator to a full stored table with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    floor,
    format_string,
    length,
    sha2,
    size,
    transform,
)

from tillcast.llm import settings
from tillcast.llm.chat import ChatTemplate, assemble_conversations
from tillcast.llm.encoders import WordEncoder
from tillcast.llm.jaccard import JaccardJoin
from tillcast.llm.language import LanguageEstimator
from tillcast.llm.mixing import word_count
from tillcast.llm.pivot_search import PivotIndex, is_valid_vector
from tillcast.llm.pseudonyms import pseudonymize
from tillcast.llm.repetition import RepetitionRules
from tillcast.llm.settings import is_holdout, table
from tillcast.llm.token_files import TokenFiles
from tillcast.sources.scratch import resolve_output_folder

END_OF_DOCUMENT = 1


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the top k other embeddings by inner product for each id divisible by `query_every`.

    Components are rounded down to multiples of 1/256, which makes scores exact integers.
    """
    quantized = transform("embedding", lambda x: floor(x.cast("double") * 256))
    embeddings = table(spark, data_dir, "embeddings").filter(
        is_valid_vector(col("embedding"))
    )
    vectors = embeddings.select("vec_id", quantized.alias("vector"))
    queries = vectors.filter(col("vec_id") % query_every == 0)
    neighbors = PivotIndex.build(vectors, "vec_id", "vector").search(
        queries, "vec_id", "vector", k
    )
    return neighbors.withColumnRenamed("id", "vec_id")


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize the PII in each document and report the number and types of matches."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    masked = pseudonymize(docs, settings.pseudonym_key(spark))
    return masked.select(
        "doc_id", "text", size("pii_kinds").alias("n_pii"), "pii_kinds"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with models trained on the non-holdout documents."""
    docs = table(spark, data_dir, "documents")
    model = LanguageEstimator().fit(docs.filter(~is_holdout()))
    return model.identify(docs.select("doc_id", is_holdout(), "text")).drop("text")


def chat_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split all conversations into segments with loss flags and validate their turn order."""
    return ChatTemplate().segments(table(spark, data_dir, "conversations"))


def chat_digests(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format and re-parse conversations, returning digests to audit their turns and loss mask."""
    formatted = assemble_conversations(template.segments(turns))
    loss_texts = F.filter("segments", lambda segment: segment["loss"])["text"]
    parsed = formatted.withColumns(
        {
            "turns": template.parse(col("formatted")),
            "learned": template.unescape(array_join(loss_texts, "")),
        }
    )
    lines = transform(
        "turns", lambda turn: format_string("%s\n%s\n", turn.role, turn.text)
    )
    return parsed.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("learned").cast("long").alias("loss_chars"),
        sha2("learned", 256).alias("loss_sha256"),
        length("formatted").cast("long").alias("formatted_chars"),
        "valid",
        "complete",
        "first_bad_turn",
    )


def mixed_documents(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Sample the standard data mixture, returning one row per sampled document and epoch."""
    docs = table(spark, data_dir, "documents")
    token_counts = docs.select(
        "doc_id", "lang", "source", word_count().cast("long").alias("n_tokens")
    )
    return settings.standard_mixture(seed=seed).draw(token_counts, col("n_tokens"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality and flag whether it meets the minimum threshold."""
    docs = table(spark, data_dir, "documents")
    score = settings.fit_quality_model(docs, data_dir).score().alias("score")
    scored = docs.select("doc_id", is_holdout(), score)
    return scored.withColumn(
        "predicted", (col("score") >= settings.MIN_QUALITY).cast("int")
    )


def export_token_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to token files and read back each document's offset and checksum."""
    token_files = TokenFiles(
        spark, resolve_output_folder(spark, output_dir, "token-files")
    )
    encoder = WordEncoder(settings.tokenizer_file("word_bpe_49k.json", tokenizer_dir))
    token_files.write(table(spark, data_dir, "documents"), encoder, END_OF_DOCUMENT)
    return token_files.read().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def similarity_classes(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Cluster exact and near duplicates, and count the documents similar to each document."""
    return JaccardJoin(threshold).classes(table(spark, data_dir, "documents"))


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded bytes."""
    bpe = settings.standard_bpe(spark, tokenizer_dir)
    return bpe.round_trip(table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_tokens",
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's repetition metrics and whether it passes the quality rules."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return RepetitionRules().apply(docs).drop("text", "repeat_spans")
