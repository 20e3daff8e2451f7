import sys
import unicodedata
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    create_docs_df,
    generate_prose,
    stored,
)
from tillcast.llm.byte_bpe import (
    SPLIT_PATTERN,
    ByteBpe,
    Vocabulary,
    merge_bytes,
    read_ranks,
)
from tillcast.llm.jobs import bpe_round_trip
from tillcast.llm.perfect_hash import NOT_FOUND, PerfectHash
from tillcast.llm.settings import tokenizer_file


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def expected_ids(ranks):
    encoding = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@pytest.fixture(scope="module")
def vocabulary(ranks):
    return Vocabulary(ranks)


@given(st.sets(st.binary(max_size=4), min_size=1), st.lists(st.binary(max_size=4)))
def test_hash_is_minimal_and_perfect(keys, lookup_keys):
    table = PerfectHash(pa.array(keys, pa.binary()))
    assert sorted(table.slots(pa.array(keys, pa.binary()))) == list(range(len(keys)))
    is_found = table.slots(pa.array(lookup_keys, pa.binary())) != NOT_FOUND
    assert is_found.tolist() == [key in keys for key in lookup_keys]


def test_equal_ranks_merge_left_to_right():
    assert merge_bytes(b"aaaaa", {b"a": 0, b"aa": 1}) == [1, 1, 0]


@given(st.lists(st.text() | st.text(" \n'stre1é"), min_size=1))
def test_encoding_matches_tiktoken_and_round_trips(vocabulary, expected_ids, texts):
    ids = vocabulary.encode(pa.array(texts))
    assert ids.to_pylist() == [expected_ids(text) for text in texts]
    assert vocabulary.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_character_classes_match_tiktoken_for_assigned_code_points(
    vocabulary, expected_ids
):
    # The two regex engines use different Unicode versions, both newer than Python's.
    characters = map(chr, range(sys.maxunicode + 1))
    texts = [
        f"{c}'s" for c in characters if unicodedata.category(c) not in ("Cn", "Cs")
    ]
    actual = vocabulary.encode(pa.array(texts)).to_pylist()
    assert [
        hex(ord(text[0]))
        for text, ids in zip(texts, actual)
        if ids != expected_ids(text)
    ] == []


def test_encodes_edge_case_long_and_duplicate_texts(spark, ranks, expected_ids):
    texts = [
        *EDGE_CASE_TEXTS,
        "twice",
        "twice",
        "ab" * 20_000,
        generate_prose(0, 200_000),
    ]
    docs_df = create_docs_df(spark, texts).withColumns(
        {"token_ids": lit("old"), "n_tokens": lit(0.5)}
    )
    bpe = ByteBpe(spark, ranks)
    for row in collect_sorted(
        bpe.encode(docs_df).withColumn("decoded", bpe.decode(col("token_ids")))
    ):
        assert row["token_ids"] == expected_ids(row["text"] or "")
        assert row["n_tokens"] == len(row["token_ids"])
        assert row["decoded"].decode() == (row["text"] or "")
    assert collect_sorted(bpe.encode(docs_df.filter("doc_id < 0"))) == []


def test_unknown_and_null_ids_decode_to_null(vocabulary):
    id_lists = pa.array(
        [None, [], [64], [64, None], [-1], [10**6]], pa.list_(pa.int32())
    )
    assert vocabulary.decode(id_lists).to_pylist() == [
        None,
        b"",
        b"a",
        None,
        None,
        None,
    ]


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        Vocabulary({b"a": 0})


def test_job_digests_match_tiktoken(spark, medium_dir, expected_ids):
    expected = [
        {
            "doc_id": doc["doc_id"],
            "n_tokens": len(ids := expected_ids(doc["text"])),
            "ids_sha256": sha256(np.array(ids, "<u4")).hexdigest(),
            "decoded_sha256": sha256(doc["text"].encode()).hexdigest(),
        }
        for doc in stored(medium_dir, "documents")
    ]
    assert collect_sorted(bpe_round_trip(spark, medium_dir)) == sorted(
        expected, key=lambda r: r["doc_id"]
    )
