"""Test the toxicity classifier chain, where later models use earlier predictions as features."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tests.llm.corpus import collect_by_doc_id, create_docs_df, random_text, words
from tillbook.llm import toxicity
from tillbook.llm.documents import read_corpus_table
from tillbook.llm.linear import Sparse

CATEGORIES = ["insult", "threat", "toxic"]
LABEL_SCHEMA = "doc_id long, insult int, threat int, toxic int"
# These abusive words are made up for the test.
INSULTS = ["zorfwit", "quuxling"] * 10 + [
    f"zorf{suffix}" for suffix in words(0, 20, "klmnop")
]
THREATS = ["vrawl", "wyrmax"]


def make_labelled_rows(count):
    rng = random.Random(0)
    for n in range(count):
        has_insult = rng.random() < 0.1
        has_threat = rng.random() < 0.1
        toxic_words = [rng.choice(INSULTS)] * has_insult + [
            rng.choice(THREATS)
        ] * has_threat
        text = " ".join([random_text(n, rng.randint(5, 200), "abcd"), *toxic_words])
        labels = (
            int(has_insult),
            None if n % 9 == 0 else int(has_threat),
            int(has_insult or has_threat),
        )
        yield (n, text), (n, *labels)


@pytest.fixture(scope="module")
def chain(spark):
    docs, labels = map(list, zip(*make_labelled_rows(900)))
    docs += [(-1, None), (None, "zorfwit"), docs[0]]
    labels += [
        (-1, 0, 0, 0),
        (None, 1, 1, 1),
        (-2, 1, 1, 1),
        (5, None, None, None),
        labels[0],
    ]
    input_dfs = create_docs_df(spark, docs), create_docs_df(spark, labels, LABEL_SCHEMA)
    return toxicity.fit_toxicity_chain(*input_dfs, CATEGORIES, max_examples=800)


def test_detects_each_category_regardless_of_word_position(spark, chain):
    filler = random_text(5000, 50, "abcd")
    texts = [filler, f"{filler},ZORFWIT!", f"vrawl {filler}", f"{filler} zorfish"]
    texts += [
        random_text(1, 200_000, "abcd"),
        random_text(1, 200_000, "abcd") + " quuxling wyrmax",
    ]
    scores = collect_by_doc_id(
        toxicity.score_toxicity(create_docs_df(spark, enumerate(texts)), chain)
    )
    predictions = [
        (r.p_insult > 0.5, r.p_threat > 0.5, r.is_toxic)
        for _, r in sorted(scores.items())
    ]
    assert predictions == [
        (0, 0, 0),
        (1, 0, 1),
        (0, 1, 1),
        (1, 0, 1),
        (0, 0, 0),
        (1, 1, 1),
    ]


def test_repeated_insult_scores_higher_than_single_occurrence(spark, chain):
    texts = ["zorfish abc abc abc", "zorfish zorfish zorfish abc"]
    scores = collect_by_doc_id(
        toxicity.score_toxicity(create_docs_df(spark, enumerate(texts)), chain)
    )
    assert scores[0].p_insult < scores[1].p_insult


def test_last_model_uses_earlier_probabilities_as_features(chain):
    sizes = [len(chain.weights[category]) for category in CATEGORIES]
    assert np.diff(sizes).tolist() == [1, 1]
    assert (chain.weights["toxic"][-2:] > 1).all()


def test_out_of_fold_predictions_have_no_label_leakage():
    positive_indices = np.arange(0, 300, 5)
    features = Sparse(
        positive_indices, np.zeros(60, int), np.ones(60), (300, 1)
    ).with_column(np.ones(300))
    target = (np.arange(300) % 5 == 0).astype(float)
    folds = np.arange(300) % 3
    baseline_probs = toxicity.predict_out_of_fold(features, target, folds, 1)
    flipped_probs = toxicity.predict_out_of_fold(
        features, np.where(folds == 0, 1 - target, target), folds, 1
    )
    assert np.array_equal(baseline_probs > 0.5, target == 1)
    assert np.array_equal(baseline_probs[folds == 0], flipped_probs[folds == 0])
    assert not np.allclose(baseline_probs[folds == 1], flipped_probs[folds == 1])


def test_only_toxic_rows_are_dropped(spark, chain):
    rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, "abc"),
        (4, "abc"),
        (5, "vrawl"),
        (None, "zorfwit"),
    ]
    docs_df = create_docs_df(spark, rows)
    assert_same_rows(toxicity.drop_toxic(docs_df, chain), docs_df.where("doc_id < 5"))
    scores = collect_by_doc_id(toxicity.score_toxicity(docs_df, chain))
    assert [scores[n].p_toxic for n in (1, 2, 3)] == [0, 0, 0]
    assert toxicity.drop_toxic(create_docs_df(spark, []), chain).collect() == []


def test_predicts_non_toxic_when_labels_are_empty(spark):
    docs_df = create_docs_df(spark, [(1, "zorfwit")])
    chain = toxicity.fit_toxicity_chain(
        docs_df, create_docs_df(spark, [], LABEL_SCHEMA), CATEGORIES
    )
    assert_same_rows(
        toxicity.score_toxicity(docs_df, chain), [(1, False, 0.0, 0.0, 0.0)]
    )


def test_holdout_precision_and_recall(spark, large_dir):
    docs_df, labels_df = (
        read_corpus_table(spark, large_dir, name) for name in ("documents", "labels")
    )
    is_holdout = F.col("doc_id") % 3 == 0
    chain = toxicity.fit_toxicity_chain(
        docs_df, labels_df.where(~is_holdout), ["quality", "toxic"]
    )
    scored = (
        toxicity.score_toxicity(docs_df, chain)
        .join(labels_df.where(is_holdout), "doc_id")
        .collect()
    )
    true_positives = sum(row.is_toxic and row.toxic for row in scored)
    assert true_positives >= 0.97 * sum(row.is_toxic for row in scored)
    assert true_positives >= 0.85 * sum(row.toxic for row in scored)
