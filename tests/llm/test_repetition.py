import re
from collections import Counter
from os.path import commonprefix

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    create_docs_df,
    generate_prose,
    stored,
)
from tillcast.llm.jobs import repetition_verdicts
from tillcast.llm.repetition import RepetitionRules
from tillcast.llm.suffix_array import repeat_mask, longest_repeats, suffix_array

SYMBOL_LISTS = st.lists(st.integers(0, 2), max_size=40)


def repeated_ngram_positions(words, n):
    ngrams = [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]
    counts = Counter(ngrams)
    return {
        i + j for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(n)
    }


def brute_force_metrics(text):
    words, lines = re.findall(r"[^\x20\x09-\x0d]+", text or ""), (text or "").split(
        "\n"
    )
    lines = [line for line in lines if re.search(r"[^\x20\x09-\x0d]", line)]
    n_repeat_words = len(repeated_ngram_positions(words, 3))
    word_chars = sum(map(len, words))
    covered_fraction = sum(
        len(words[i]) for i in repeated_ngram_positions(words, 8)
    ) / max(word_chars, 1)
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return {
        "n_words": len(words),
        "word_chars": word_chars,
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "covered_fraction": covered_fraction,
        "kept": not (
            base_failed
            or covered_fraction > 0.3
            or covered_fraction
            and repeated_ngram_positions(words, 201)
        ),
    }


@given(SYMBOL_LISTS)
def test_suffix_array_matches_naive_sort(symbols):
    order, lcp = suffix_array(np.array(symbols, np.int64))
    suffixes = [symbols[start:] for start in order]
    assert suffixes == sorted(symbols[start:] for start in range(len(symbols)))
    assert lcp.tolist() == [
        len(commonprefix(pair)) for pair in zip([[], *suffixes], suffixes)
    ]


@given(SYMBOL_LISTS, st.integers(1, 5))
def test_repeat_mask_matches_repeated_ngram_positions(symbols, n):
    mask = repeat_mask(longest_repeats(np.array(symbols, np.int64)), n)
    assert set(np.flatnonzero(mask)) == repeated_ngram_positions(symbols, n)


def test_edge_case_long_and_duplicate_texts_match_brute_force(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(1, 300),
        generate_prose(1, 300),
        "spam " * 100_000,
        generate_prose(2, 300_000),
    ]
    for row in collect_sorted(RepetitionRules().apply(create_docs_df(spark, texts))):
        assert brute_force_metrics(row["text"]).items() <= row.items()


def test_job_matches_brute_force(spark, medium_dir):
    texts = {doc["doc_id"]: doc["text"] for doc in stored(medium_dir, "documents")}
    rows = collect_sorted(repetition_verdicts(spark, medium_dir))
    assert len(rows) == len(texts)
    assert all(
        brute_force_metrics(texts[row["doc_id"]]).items() <= row.items() for row in rows
    )


def test_thresholds_are_inclusive_upper_bounds(spark):
    def build_repeated_text(n_repeated, n_unique):
        words = [f"w{i:04}" for i in range(n_repeated + n_unique)]
        return " ".join(words + words[:n_repeated])

    texts = [
        build_repeated_text(15, 70),
        build_repeated_text(15, 69),
        build_repeated_text(200, 2000),
        build_repeated_text(201, 2000),
    ]
    rows = collect_sorted(RepetitionRules().apply(create_docs_df(spark, texts)))
    assert [row["kept"] for row in rows] == [True, False, True, False]
    assert not any(row["base_failed"] for row in rows)
    assert [row["longest_repeat"] for row in rows] == [15, 15, 200, 201]
    assert rows[0]["repeat_spans"] == [
        {"start": 0, "end": 15},
        {"start": 85, "end": 100},
    ]


def test_handles_conflicting_columns_and_empty_input(spark):
    docs_df = create_docs_df(spark, ["a b"]).withColumns(
        {"kept": lit("old"), "other": lit(7)}
    )
    (row,) = collect_sorted(RepetitionRules().apply(docs_df))
    assert (row["kept"], row["other"], row["n_words"]) == (False, 7, 2)
    assert collect_sorted(RepetitionRules().apply(docs_df.filter("doc_id < 0"))) == []
