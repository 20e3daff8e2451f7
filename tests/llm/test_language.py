import re
import sys
from collections import Counter
from math import log2

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    create_docs_df,
    generate_prose,
    stored,
)
from tillcast.llm.jobs import document_languages
from tillcast.llm.language import LanguageEstimator
from tillcast.session import create_small_dataframe

LABELLED_SCHEMA = "lang string, text string"
ALPHABETS = {"first": "aaabbcdeé", "second": "abcddeeéé"}


def char_ngrams(text, order):
    normalized = " " * (order - 1) + "".join(
        word + " " for word in re.findall(r"[^\W\d_]+", text.lower())
    )
    return [
        normalized[start : start + order]
        for start in range(len(normalized) - order + 1)
    ]


def reference_kneser_ney(texts, order):
    counts = {
        order: Counter(ngram for text in texts for ngram in char_ngrams(text, order))
    }
    for length in range(order - 1, 0, -1):
        counts[length] = Counter(ngram[1:] for ngram in counts[length + 1])

    def probability(ngram):
        if not ngram:
            return 1 / (sys.maxunicode + 1)
        ngram_counts = counts[len(ngram)]
        backoff_prob = probability(ngram[1:])
        n1, n2 = (
            list(ngram_counts.values()).count(frequency) + 1 for frequency in (1, 2)
        )
        discount = n1 / (n1 + 2 * n2)
        if not (
            context_counts := [
                n for other, n in ngram_counts.items() if other[:-1] == ngram[:-1]
            ]
        ):
            return backoff_prob
        return (
            max(ngram_counts[ngram] - discount, 0)
            + discount * len(context_counts) * backoff_prob
        ) / sum(context_counts)

    return probability


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, generate_prose(i, 80, alphabet))
        for lang, alphabet in ALPHABETS.items()
        for i in range(400)
    ]
    rows += [(None, "unlabelled"), ("mute", "123"), ("mute", None), *rows[:5]]
    estimator = LanguageEstimator(
        min_share=1e-4, calibration_every=3, false_rejection=0.05
    )
    return estimator.fit(
        create_small_dataframe(spark, rows, LABELLED_SCHEMA).withColumn(
            "calibrates", lit("clash")
        )
    )


def test_cross_entropy_matches_reference_and_ties_break_alphabetically(spark):
    texts = [generate_prose(0, 60, "abcé"), "Ab, 12 AB!", "b"]
    rows = [(lang, text) for lang in ("twin", "other twin") for text in texts]
    model = LanguageEstimator(order=3, min_share=0).fit(
        create_small_dataframe(spark, rows, LABELLED_SCHEMA)
    )
    probability = reference_kneser_ney(texts, 3)
    for row in collect_sorted(
        model.identify(
            create_docs_df(spark, [*texts, generate_prose(1, 20, "abcxyz"), "日本"])
        )
    ):
        expected = np.mean(
            [-log2(probability(ngram)) for ngram in char_ngrams(row["text"], 3)]
        )
        assert row["cross_entropy"] == pytest.approx(expected)
        assert (row["lang_pred"], row["score"]) == ("other twin", pytest.approx(0.5))


def test_pruned_model_probabilities_sum_to_one(model):
    for context in ("   ", "aab", "ccc", "xyz"):
        ngrams = np.empty((sys.maxunicode + 1, 4), np.uint32)
        ngrams[:, :3], ngrams[:, 3] = [*map(ord, context)], np.arange(len(ngrams))
        assert model.characters.probabilities(ngrams).sum(axis=1) == pytest.approx(
            [1, 1]
        )


def test_unseen_texts_are_classified_with_calibrated_rejection_rate(spark, model):
    assert model.characters.languages == list(ALPHABETS)
    alphabets = ALPHABETS | {"unknown": "cccabdeé"}
    rows = [
        (lang, generate_prose(seed, 80, alphabet))
        for lang, alphabet in alphabets.items()
        for seed in range(500, 900)
    ]
    predictions_pdf = model.identify(
        create_small_dataframe(spark, rows, LABELLED_SCHEMA)
    ).toPandas()
    known_pdf = predictions_pdf[predictions_pdf.lang != "unknown"]
    assert (
        known_pdf.lang_pred == known_pdf.lang
    ).all() and known_pdf.score.mean() > 0.95
    assert 0.01 < (known_pdf.accepted_lang == "und").mean() < 0.1
    assert (
        predictions_pdf[predictions_pdf.lang == "unknown"].accepted_lang == "und"
    ).all()


def test_handles_edge_case_long_and_duplicate_texts_with_conflicting_columns(
    spark, model
):
    long_text = generate_prose(0, 100, ALPHABETS["first"]) + generate_prose(
        1, 300_000, ALPHABETS["second"]
    )
    docs_df = create_docs_df(
        spark, [*EDGE_CASE_TEXTS, "\u0301", long_text, long_text]
    ).withColumn("score", lit("old"))
    rows = collect_sorted(model.identify(docs_df.withColumn("evidence", lit(1))))
    for row in rows:
        has_letter = any(map(str.isalpha, row["text"] or ""))
        assert (
            (row["lang_pred"] != "und")
            == (row["cross_entropy"] is not None)
            == has_letter
        )
        assert 0.5 <= row["score"] <= 1 if has_letter else row["score"] == 0
    assert rows[-1] | {"doc_id": 0} == rows[-2] | {
        "doc_id": 0,
        "lang_pred": "second",
        "evidence": 1,
    }
    assert collect_sorted(model.identify(docs_df.where("doc_id < 0"))) == []


def test_cross_entropy_is_independent_of_batching(model):
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    batched, _ = model.characters.cross_entropies(pa.array(texts))
    unbatched = [
        model.characters.cross_entropies(pa.array([text]))[0][0] for text in texts
    ]
    np.testing.assert_array_equal(batched, unbatched)


def test_predicts_undetermined_without_training_data(spark):
    model = LanguageEstimator().fit(create_small_dataframe(spark, [], LABELLED_SCHEMA))
    (row,) = collect_sorted(model.identify(create_docs_df(spark, ["some words"])))
    assert (row["lang_pred"], row["score"]) == ("und", 0)


def test_job_is_accurate_on_held_out_documents(spark, medium_dir):
    labels = {doc["doc_id"]: doc["lang"] for doc in stored(medium_dir, "documents")}
    rows = collect_sorted(document_languages(spark, medium_dir))
    assert [row["doc_id"] for row in rows] == sorted(labels)
    assert (
        np.mean(
            [
                row["lang_pred"] == labels[row["doc_id"]]
                for row in rows
                if row["held_out"]
            ]
        )
        > 0.97
    )
