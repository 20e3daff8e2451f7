import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_sorted,
    generate_prose,
    write_table,
)
from tillcast.llm.settings import DOCUMENT_COLUMNS, PSEUDONYM_KEY_CONF
from tillcast.session import create_small_dataframe

# Synthetic email address.
EMAIL_ADDRESS = "someone@example.com"


@pytest.fixture(autouse=True)
def key(configure):
    configure({PSEUDONYM_KEY_CONF: "a key for tests"})


@pytest.fixture
def unlabelled_dir(tmp_path):
    empty_column = pa.array([], pa.int64())
    return write_table(tmp_path, "labels", doc_id=empty_column, quality=empty_column)


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    clean_texts = [
        f"{generate_prose(seed, 150)} {EMAIL_ADDRESS}" for seed in range(120)
    ]
    spam_texts = [f"BUY{seed}!! " * 80 for seed in range(40)]
    texts = [
        *clean_texts,
        *spam_texts,
        *clean_texts[:10],
        *(text + " again" for text in clean_texts[:20]),
    ]
    ids = list(range(len(texts)))
    sources = ["src15" if doc_id % 12 == 0 else "src0" for doc_id in ids]
    columns = {
        "lang": ["en"] * len(ids),
        "source": sources,
        "n_chars": list(map(len, texts)),
    }
    write_table(tmp_path, "documents", doc_id=ids, text=texts, **columns)
    write_table(
        tmp_path,
        "labels",
        doc_id=ids[::2],
        quality=[int(t not in spam_texts) for t in texts[::2]],
    )

    result = collect_sorted(
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
    )
    tables = [
        pq.read_table(path).sort_by("doc_id")
        for path in sorted((tmp_path / "out").iterdir())
    ]
    filtered, deduplicated, masked, mixed, encoded = (
        table.to_pydict() for table in tables
    )
    assert all(tuple(table.column_names) == DOCUMENT_COLUMNS for table in tables[:-1])
    assert filtered["text"] == [text for text in texts if text not in spam_texts]
    assert deduplicated["text"] == clean_texts
    (pseudonym,) = {re.search(r"\S+@\S+", text)[0] for text in masked["text"]} - {
        EMAIL_ADDRESS
    }
    assert masked["text"] == [
        text.replace(EMAIL_ADDRESS, pseudonym) for text in clean_texts
    ]
    assert set(mixed["text"]) < set(masked["text"])
    assert (mixed["source"].count("src15"), mixed["source"].count("src0")) == (20, 100)
    assert encoded["doc_id"] == mixed["doc_id"] == [row["doc_id"] for row in result]
    assert all(
        row["round_trips"] and row["n_tokens"] == len(row["token_ids"]) > 150
        for row in result
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_conflicting_columns_and_empty_input(
    spark, unlabelled_dir, name, stage
):
    texts = [*EDGE_CASE_TEXTS, generate_prose(0, 50_000)]
    rows = [(doc_id, text, None, None, None) for doc_id, text in enumerate(texts)]
    rows += [(None, "no id", None, None, 5), rows[3]]
    conflicting_columns = (
        "id",
        "row",
        "score",
        "class_id",
        "pii_kinds",
        "epoch",
        "token_ids",
        "n_tokens",
    )
    docs_df = create_small_dataframe(spark, rows, DOCUMENTS_SCHEMA).withColumns(
        {column: lit("x") for column in conflicting_columns}
    )
    n_dropped = {"jaccard_join": 1, "source_mixing": 3}.get(name, 0)
    assert len(stage(spark, docs_df, unlabelled_dir).collect()) == len(rows) - n_dropped
    assert stage(spark, docs_df.filter("doc_id < 0"), unlabelled_dir).collect() == []
