"""Tests for lexicon-based toxicity scoring. All insults and obfuscated spellings are synthetic test data."""

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    collect_sorted,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tillroll.llm import jobs
from tillroll.llm.folding import normalise_words
from tillroll.llm.toxicity import PRIOR_WORDS, Lexicon
from tillroll.runtime import create_local_df

LEXICON = Lexicon(
    {"idiot*": 1.0, "idiots": 2.0, "loser": 0.5, "trash": 0.25, "shut up": 4.0},
    ["trash can"],
    0.01,
)


def labels(spark, rows):
    return create_local_df(spark, rows, "doc_id long, toxic int")


@pytest.mark.parametrize(
    ("text", "words"),
    [
        ("ІDІОT ｉｄｉｏｔ 𝐢𝐝𝐢𝐨𝐭 id\u200biot", "idiot idiot idiot idiot"),
        ("l0$3r 5cum worthle$$ st!nk", "loser scum worthless stink"),
        ("IDIOT!! idiot$$$ !idiot", "idiot idiot idiot"),
        ("costs 455 or $5, déjà_vu", "costs 455 or 5 déjà vu"),
    ],
)
def test_normalise_words(text, words):
    assert normalise_words(text) == words.split()


def test_score_is_based_on_weighted_term_density(spark):
    weights = {
        "idiot idiot": 2.0,
        "what idiotic idiots": 3.0,
        "1d10t 1oser tr@sh @idiot": 2.75,
        "closer antidiotic trashy": 0.0,
        "trash can trash": 0.25,
        "Shut,\n UP": 4.0,
        "fine " * 99_999 + "loser": 0.5,
    }
    for row in LEXICON.score(documents(spark, enumerate(weights))).collect():
        density = weights[row.text] / (len(row.text.split()) + PRIOR_WORDS)
        assert row.score == pytest.approx(
            density / (density + LEXICON.threshold)
        ), row.text[:30]
        assert row.predicted == (density >= LEXICON.threshold)


def test_score_at_threshold_is_toxic(spark):
    boundary_df = documents(spark, [(1, "fine " * 49 + "idiot")])
    assert LEXICON.score(boundary_df).first()[2:] == (0.5, 1)
    assert LEXICON.keep_clean(boundary_df).isEmpty()


def test_held_out_precision_and_recall_exceed_90_percent(spark, large_dir):
    true_labels = dict(read_sample_rows(large_dir, "labels", "doc_id", "toxic"))
    rows = [
        row
        for row in jobs.toxicity_scores(spark, large_dir).collect()
        if row.held_out and row.doc_id in true_labels
    ]
    true_positives = sum(row.predicted and true_labels[row.doc_id] for row in rows)
    assert true_positives > 0.9 * sum(true_labels[row.doc_id] for row in rows)
    assert true_positives > 0.9 * sum(row.predicted for row in rows)


def test_fit_learns_stem_but_no_terms_from_near_duplicates(spark):
    clean = [(doc_id, generate_text(doc_id, 40)) for doc_id in range(60)]
    toxic = [
        (100 + i, f"{generate_text(100 + i, 40)} grob{suffix} grob{suffix}")
        for i, suffix in enumerate("abcdef")
    ]
    duplicates = [
        (doc_id, f"{generate_text(7, 200)} harmless idiot {doc_id}")
        for doc_id in range(200, 230)
    ]
    label_rows = [
        (doc_id, int(doc_id >= 100)) for doc_id, _ in clean + toxic + duplicates
    ] + [(0, None), (None, 1), (100, 0)]
    lexicon = Lexicon().fit(
        documents(spark, clean + toxic + duplicates + [(1, None)]),
        labels(spark, label_rows),
    )
    assert set(lexicon.weights) - set(Lexicon().weights) == {"grob*"}
    unseen_df = documents(
        spark,
        [
            (1, f"{generate_text(1_000, 40)} gr0bxyz"),
            (2, f"{generate_text(1_001, 40)} harmless"),
        ],
    )
    assert collect_sorted(lexicon.score(unseen_df).select("doc_id", "predicted")) == [
        (1, 1),
        (2, 0),
    ]


def test_edge_case_rows_are_not_toxic_and_extra_columns_are_preserved(spark):
    input_df = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    scored_df = Lexicon().score(input_df).select("score", "predicted", F.col("`a.b`"))
    assert collect_sorted(scored_df) == [(0.0, 0, "mine")] * len(EDGE_CASE_ROWS)
    assert collect_sorted(Lexicon().keep_clean(input_df)) == collect_sorted(input_df)


def test_handles_empty_tables_and_empty_lexicon(spark):
    assert Lexicon().fit(documents(spark, []), labels(spark, [])) == Lexicon()
    assert (
        Lexicon().fit(
            documents(spark, [(1, ""), (2, None)]), labels(spark, [(1, 1), (2, 0)])
        )
        == Lexicon()
    )
    assert Lexicon().score(documents(spark, [])).isEmpty()
    assert Lexicon({}, ()).score(documents(spark, [(1, "idiot")])).first().score == 0
