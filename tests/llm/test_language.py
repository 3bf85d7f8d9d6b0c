import numpy as np
import pytest

from nextshelf.llm.language import (
    LanguageSettings,
    identify_languages,
    train_language_model,
)
from tests.llm.support import collect_by_id, documents, prose, with_conflicting_columns
from tests.support import collect_sorted

# Synthetic languages with mostly overlapping alphabets.
ALPHABETS = {"aa": "aeinrstk", "bb": "aeinrstö", "cc": "aeinrsжz"}
SETTINGS = LanguageSettings(max_examples=90, steps=600)


def make_labelled_docs(first_id, docs_per_language, n_words):
    languages = list(ALPHABETS) * docs_per_language
    return [
        (i, prose(i, n_words, ALPHABETS[lang]), lang)
        for i, lang in enumerate(languages, first_id)
    ]


@pytest.fixture(scope="module")
def training(spark):
    edge_cases = [
        (None, None, "aa"),
        (None, "123", "dd"),
        (0, "text", None),
        *make_labelled_docs(0, 1, 200) * 50,
    ]
    return with_conflicting_columns(
        documents(spark, make_labelled_docs(0, 40, 200) + edge_cases), "draw", "rank"
    )


@pytest.fixture(scope="module")
def model(training):
    return train_language_model(training, SETTINGS)


def test_identifies_language_of_unseen_texts(spark, model):
    rows = make_labelled_docs(1_000, 50, 40) + make_labelled_docs(2_000, 1, 30_000)
    predictions_df = identify_languages(documents(spark, rows).drop("lang"), model)
    assert collect_by_id(predictions_df, "lang_pred", "rejected") == {
        i: (lang, False) for i, _, lang in rows
    }


def test_rejects_low_confidence_predictions_on_short_texts(spark, model):
    pdf = identify_languages(
        documents(spark, make_labelled_docs(3_000, 300, 2)), model
    ).toPandas()
    is_correct = pdf.lang == pdf.lang_pred
    assert 0.05 < pdf.rejected.mean() < 0.9
    assert is_correct[~pdf.rejected].mean() > 0.95 > is_correct[pdf.rejected].mean()
    assert pdf.score.mean() == pytest.approx(is_correct.mean(), abs=0.12)


def test_model_is_independent_of_partitioning(training, model):
    retrained_model = train_language_model(training.repartition(3), SETTINGS)
    assert retrained_model.languages == tuple(ALPHABETS)
    assert np.array_equal(retrained_model.embeddings, model.embeddings)


def test_texts_without_letters_are_undetermined(spark, model):
    rows = [(None, None), (1, ""), (1, ""), (2, " 12 … 😀 ")]
    predictions_df = identify_languages(
        with_conflicting_columns(documents(spark, rows), "score", "_fields"), model
    )
    assert (
        collect_sorted(predictions_df.select("lang_pred", "score", "rejected"))
        == [("und", 0.0, True)] * 4
    )


def test_handles_empty_and_single_row_inputs(spark):
    empty_df = documents(spark, [])
    single_row_df = documents(spark, [(1, "word", "aa")])
    model = train_language_model(empty_df)
    assert identify_languages(empty_df, model).count() == 0
    assert collect_by_id(identify_languages(single_row_df, model), "lang_pred") == {
        1: "und"
    }
    assert collect_by_id(
        identify_languages(single_row_df, train_language_model(single_row_df)),
        "lang_pred",
    ) == {1: "aa"}
