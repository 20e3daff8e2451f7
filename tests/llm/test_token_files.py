import io
import zlib

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    create_docs_df,
    generate_prose,
    stored,
)
from tillcast.llm.encoders import TextEncoder, WordEncoder
from tillcast.llm.jobs import export_token_files
from tillcast.llm.plane_format import Layout, PlaneReader, PlaneWriter
from tillcast.llm.settings import tokenizer_file
from tillcast.llm.token_files import TokenFiles
from tillcast.session import create_small_dataframe


@pytest.fixture(scope="module")
def encoder():
    return WordEncoder(tokenizer_file("word_bpe_49k.json"))


@pytest.fixture(scope="module")
def expected_ids():
    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def serialize_documents(documents, layout):
    stream = io.BytesIO()
    writer = PlaneWriter(stream, layout)
    for doc_id, ids in enumerate(documents):
        writer.append(
            np.array([doc_id]), np.array([len(ids)]), np.array(ids, np.uint32)
        )
    writer.finish()
    return stream.getvalue()


@given(
    st.lists(st.lists(st.integers(0, 2**32 - 1))),
    st.integers(1, 20),
    st.sampled_from([1, 8]),
)
def test_token_ids_round_trip_through_bit_and_byte_planes(
    documents, ids_per_block, plane_bits
):
    reader = PlaneReader(
        io.BytesIO(serialize_documents(documents, Layout(ids_per_block, plane_bits)))
    )
    assert reader.doc_ids.tolist() == list(range(len(documents)))
    assert [
        reader.ids(*span).tolist() for span in zip(reader.starts, reader.starts[1:])
    ] == documents


def test_to_planes_splits_ids_by_bit_or_byte_position():
    ids = np.array([0x04030201, 0x08070605])
    assert Layout(plane_bits=8).to_planes(ids).tolist() == [
        [1, 5],
        [2, 6],
        [3, 7],
        [4, 8],
    ]
    assert Layout(plane_bits=1).to_planes(ids)[:3].tolist() == [
        [0b11000000],
        [0],
        [0b01000000],
    ]


@pytest.mark.parametrize("plane_bits", [1, 8])
def test_unused_high_planes_compress_to_negligible_size(plane_bits):
    ids = np.random.default_rng(0).integers(0, 1024, 200_000)
    assert (
        len(serialize_documents([ids], Layout(plane_bits=plane_bits)))
        < len(ids) * 11 / 8
    )


def test_rejects_truncated_and_corrupted_files():
    # The files are corrupted on purpose.
    file_bytes = serialize_documents([range(1000)], Layout())
    with pytest.raises(ValueError, match="complete"):
        PlaneReader(io.BytesIO(file_bytes[:-1]))
    with pytest.raises(zstandard.ZstdError):
        PlaneReader(io.BytesIO(file_bytes[:40] + b"\xff\xff" + file_bytes[42:])).ids(
            0, 1
        )


@given(st.lists(st.text() | st.text(" \n\u00a0\u0301'sSΣÉe1.!"), min_size=1))
def test_per_word_encoding_matches_full_text_encoding(encoder, expected_ids, texts):
    assert encoder.encode(pa.array(texts)).to_pylist() == [
        expected_ids(text) for text in texts
    ]


def test_whitespace_sensitive_tokenizers_require_text_encoder():
    path = tokenizer_file("byte_bpe_50k.json")
    with pytest.raises(ValueError, match="word by word"):
        WordEncoder(path)
    ids = TextEncoder(path).encode(pa.array(["a  b", ""])).to_pylist()
    assert ids == [Tokenizer.from_file(path).encode("a  b").ids, []]


def test_edge_case_rows_are_written_in_order_across_files(
    spark, tmp_path, encoder, expected_ids, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 2})
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(0, 100_000),
        *(generate_prose(seed, 30) for seed in range(60)),
    ]
    rows = [(7 * i - 20, text) for i, text in enumerate(texts)]
    rows += [(3, "same id"), (3, "same id"), (3, "another text"), (3, "yet another")]
    docs_df = create_small_dataframe(
        spark, [*reversed(rows), (None, "no id")], "doc_id long, text string"
    )
    corpus = TokenFiles(spark, str(tmp_path / "with space"))
    corpus.write(
        docs_df.withColumn("id", lit("clash")),
        encoder,
        1,
        layout=Layout(64, 1),
        file_tokens=1,
    )

    expected, start = [], 0
    for doc_id, text in sorted(rows):
        ids = np.array([*expected_ids(text), 1], "<u4")
        expected.append(
            {
                "doc_id": doc_id,
                "start": start,
                "n_tokens": len(ids),
                "ids": ids.tobytes(),
            }
        )
        start += len(ids)
    assert collect_sorted(corpus.read(), "start") == expected
    assert collect_sorted(corpus.read(3, 100), "start") == [
        r for r in expected if 3 <= r["doc_id"] <= 100
    ]
    assert corpus.manifest().count() >= len(rows) / 2


def test_ignores_files_not_in_manifest_and_rejects_overwrite(spark, tmp_path, encoder):
    (tmp_path / "left-by-a-lost-task.planes").write_bytes(b"TOKP")
    corpus = TokenFiles(spark, str(tmp_path))
    docs_df = create_docs_df(spark, ["one", "two"])
    corpus.write(docs_df, encoder, 1)
    with pytest.raises(FileExistsError):
        corpus.write(docs_df, encoder, 1)
    assert corpus.read().count() == 2


def test_empty_input_produces_empty_corpus(spark, tmp_path, encoder):
    corpus = TokenFiles(spark, str(tmp_path))
    corpus.write(create_docs_df(spark, []), encoder, 1)
    assert collect_sorted(corpus.read()) == []


def test_job_output_matches_reference_tokenizer(spark, small_dir, expected_ids):
    expected, start = [], 0
    for doc in sorted(stored(small_dir, "documents"), key=lambda doc: doc["doc_id"]):
        ids = np.array([*expected_ids(doc["text"]), 1], "<u4")
        expected.append((doc["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert [
        tuple(row.values())
        for row in collect_sorted(export_token_files(spark, small_dir))
    ] == expected
