import math
from collections import Counter

import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    collect_sorted,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tillroll.llm import jobs, language
from tillroll.llm.language import LONGEST_NGRAM, SMOOTHING, LanguageModel
from tillroll.runtime import create_local_df

EXAMPLES = [
    ("the cat sat on the mat", "en"),
    ("the dog", "en"),
    ("Der Hund aß", "de"),
    (None, "xx"),
    ("zzz", None),
]


def fit_language_model(spark, examples=EXAMPLES, **options) -> LanguageModel:
    return LanguageModel.fit(
        create_local_df(spark, examples, "text string, lang string"), **options
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(spark, bucket_bits=22)


def ngrams(text: str) -> list[str]:
    padded = f" {text.lower()}" + " " * LONGEST_NGRAM
    return [
        padded[start : start + size + 1]
        for start in range(len(text) + 1)
        for size in range(LONGEST_NGRAM)
    ]


def test_accuracy_on_held_out_documents(spark, medium_dir):
    labels = dict(read_sample_rows(medium_dir, "documents", "doc_id", "lang"))
    rows = jobs.document_languages(spark, medium_dir).collect()
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert len(rows) == len(labels) and len(is_correct) > len(rows) / 6
    assert sum(is_correct) / len(is_correct) > 0.98


def test_scores_match_reference_naive_bayes_across_block_boundaries(
    spark, model, monkeypatch
):
    monkeypatch.setattr(language, "_BLOCK_CHARACTERS", 4)
    texts = ["the hund", "der cat", "d", "sat aß dog hu"]
    for row in model.identify(documents(spark, enumerate(texts))).collect():
        scores = {}
        for lang, prior in (("en", 2), ("de", 1)):
            ngram_counts = Counter(
                ngram
                for text, label in EXAMPLES
                if label == lang
                for ngram in ngrams(text)
            )
            total = ngram_counts.total() + SMOOTHING * 2**22
            log_likelihood = sum(
                math.log((ngram_counts[ngram] + SMOOTHING) / total)
                for ngram in ngrams(row.text)
            )
            scores[lang] = prior * math.exp(log_likelihood / LONGEST_NGRAM)
        assert row.lang_pred == max(scores, key=scores.get)
        assert row.score == pytest.approx(
            scores[row.lang_pred] / sum(scores.values()), abs=1e-5
        )


def test_long_text_is_scored_without_truncation(spark, model):
    text = "the cat " * 10_000 + "der hund aß " * 30_000
    assert model.identify(documents(spark, [(1, text)])).first().lang_pred == "de"


def test_scores_all_edge_case_rows_and_preserves_other_columns(spark, model):
    input_df = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    rows = model.identify(input_df).collect()
    assert collect_sorted(row[:2] for row in rows) == collect_sorted(EDGE_CASE_ROWS)
    assert sorted(
        (row.doc_id, row.score) for row in rows if row.lang_pred == "und"
    ) == [(n, 0) for n in range(4)]
    assert all(
        0 <= row.score <= 1 and row["a.b"] == row["_record"] == "mine" for row in rows
    )
    with_letters_df = input_df.filter("doc_id IS NULL OR doc_id NOT BETWEEN 0 AND 3")
    assert collect_sorted(model.keep_identified(input_df)) == collect_sorted(
        with_letters_df
    )


def test_filters_to_requested_languages(spark, model):
    filtered_df = model.keep_identified(
        documents(spark, [(1, "the mat"), (2, "der hund")]), wanted=["de"]
    )
    assert collect_sorted(filtered_df) == [(2, "der hund")]


def test_breaks_ties_alphabetically(spark):
    tied_model = fit_language_model(
        spark, [(generate_text(1, 9), "b"), (generate_text(1, 9), "a")]
    )
    assert tied_model.identify(documents(spark, [(1, "ka")])).first()[2:] == ("a", 0.5)


def test_handles_empty_input_and_empty_training_set(spark, model):
    assert model.identify(documents(spark, [])).isEmpty()
    empty_model = fit_language_model(spark, [])
    docs_df = documents(spark, [(1, "word"), (2, "1")])
    assert {row[2:] for row in empty_model.identify(docs_df).collect()} == {("und", 0)}
    assert collect_sorted(empty_model.keep_identified(docs_df)) == [(1, "word")]


def test_rejects_model_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(language, "MOST_MODEL_BYTES", 4 << 10)
    with pytest.raises(ValueError, match="More than 1 languages"):
        fit_language_model(spark, bucket_bits=10)
