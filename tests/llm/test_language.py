"""Tests for training the language identifier and classifying each document on its own full text."""

import zlib

import pytest

from tests.comparing import assert_same_rows, read_table_rows
from tests.llm.corpus import collect_by_doc_id, create_docs_df, random_text
from tillbook.llm import language, queries

# Synthetic languages. Alphabets within a language family differ by a single letter.
LETTERS = {
    "da": "abcdeæ",
    "no": "abcdeø",
    "sv": "abcdeä",
    "es": "lmnopñ",
    "pt": "lmnopã",
    "xx": "αβγ",
}
SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, random_text(n, 40, LETTERS[lang]), lang)
        for lang in LETTERS
        for n in range(30)
    ]
    rows += [
        (1, None, "da"),
        (2, "12 34", "digits"),
        (None, "abc", None),
        *[rows[0]] * 50,
    ]
    return language.fit_language_model(
        create_docs_df(spark, rows, SCHEMA), examples_per_class=24
    )


def test_fits_classifiers_between_and_within_language_families(model):
    assert model.between.labels == ["germanic", "romance", "xx"]
    assert {
        family: sorted(classifier.machines)
        for family, classifier in model.within.items()
    } == {
        "germanic": [("da", "no"), ("da", "sv"), ("no", "sv")],
        "romance": [("es", "pt")],
        "xx": [],
    }


def test_distinguishes_similar_languages_in_unseen_texts(spark, model):
    expected_labels = dict(enumerate([*LETTERS] * 10))
    rows = [
        (n, random_text(1000 + n, 30, LETTERS[lang]), "wrong")
        for n, lang in expected_labels.items()
    ]
    predictions = collect_by_doc_id(
        language.identify_languages(create_docs_df(spark, rows, SCHEMA), model)
    )
    assert {n: row.lang_pred for n, row in predictions.items()} == expected_labels
    assert all(0.5 < row.score <= 1 for row in predictions.values())


def test_prediction_uses_full_text_and_ignores_adjacent_rows(spark, model):
    long_text = (
        random_text(1, 20_000, LETTERS["es"])
        + " "
        + random_text(2, 250_000, LETTERS["sv"])
    )
    rows = [(1, "ññ"), (2, long_text), (3, "αβ"), (None, "ññ"), (1, "ññ")]
    predictions = language.identify_languages(
        create_docs_df(spark, rows).coalesce(1), model
    ).collect()
    assert predictions[1].lang_pred == "sv"
    assert predictions[0][1:] == predictions[3][1:] == predictions[4][1:]


def test_texts_without_letters_are_undetermined(spark, model):
    docs = create_docs_df(spark, enumerate([None, "", " 12 ?! ", "😀"]))
    predictions_df = language.identify_languages(docs, model)
    assert_same_rows(predictions_df, [(n, "und", 0.0, "und") for n in range(4)])


def test_model_trained_on_empty_input_predicts_undetermined(spark):
    empty_df = create_docs_df(spark, [], SCHEMA)
    model = language.fit_language_model(empty_df)
    assert language.identify_languages(empty_df, model).count() == 0
    predictions_df = language.identify_languages(
        create_docs_df(spark, [(1, "words")]), model
    )
    assert_same_rows(predictions_df, [(1, "und", 0.0, "und")])


def test_query_meets_held_out_accuracy_threshold(spark, medium_dir):
    predictions = collect_by_doc_id(queries.document_languages(spark, medium_dir))
    docs = read_table_rows(medium_dir, "documents")
    held_out = [doc for doc in docs if zlib.crc32(str(doc["doc_id"]).encode()) % 4 == 2]
    assert len(predictions) == len(docs)
    assert {n for n, row in predictions.items() if row.held_out} == {
        doc["doc_id"] for doc in held_out
    }
    num_correct = sum(
        predictions[doc["doc_id"]].lang_pred == doc["lang"] for doc in held_out
    )
    assert num_correct >= 0.97 * len(held_out)
