"""Score toxicity with a classifier chain (Read et al., Machine Learning 2011).

Each category has a logistic regression over the full text's word and stem counts and the predicted
probabilities of earlier categories. Training uses out-of-fold probabilities, so later models do not
rely on them more than their accuracy on unseen documents warrants.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.documents import select_id_and_text, materialize_lookup, sanitize_text
from tillbook.llm.linear import Sparse, fit_logistic, sigmoid
from tillbook.llm.words import (
    TokenizedTexts,
    chunk_batches,
    normalize_text,
    split_words,
)
from tillbook.storage import checkpoint_as_table

_STEM_LENGTHS = (4, 5, 6, 7)
_MIN_EVIDENCE = 2.0
_WEAK_PRIOR_VARIANCE = 100.0


@dataclass(frozen=True)
class ToxicityChain:
    """A fitted classifier chain, with each category's ``weights`` in prediction order."""

    terms: list[str]
    weights: dict[str, np.ndarray]

    def probabilities(self, features: Sparse) -> dict[str, np.ndarray]:
        predictions = {}
        for category, weights in self.weights.items():
            predictions[category] = sigmoid(features.times(weights))
            features = features.with_column(predictions[category])
        return predictions


def fit_toxicity_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_examples: int = 40_000,
    terms_per_category: int = 4000,
    num_folds: int = 3,
) -> ToxicityChain:
    """Fit a chain on ``docs`` for the binary ``categories`` columns of ``labels``, in order.

    At most ``max_examples`` labelled documents are sampled by id hash. Texts are deduplicated so
    none appears in two folds, and a text is positive if any duplicate is. A null label excludes the
    example from that category's fit only. A category without positive examples scores near 0.
    """
    if not categories or num_folds < 2:
        raise ValueError("a chain needs a category or more, and two folds or more")
    sample = checkpoint_as_table(
        _sample_training_examples(docs, labels, categories, max_examples)
    )
    terms = _select_top_terms(sample, len(categories), terms_per_category)
    features, targets, text_hashes = _build_design_matrix(
        sample, terms, len(categories)
    )
    weights = {}
    for category, target in zip(categories, targets.T):
        weights[category] = _fit_category_model(features, target, len(terms))
        if category != categories[-1]:
            oof_probs = predict_out_of_fold(
                features, target, text_hashes % num_folds, len(terms)
            )
            features = features.with_column(oof_probs)
    return ToxicityChain(terms, weights)


def score_toxicity(
    docs: DataFrame, chain: ToxicityChain, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``is_toxic`` and the ``p_<category>`` columns for each row of ``docs``.

    A document is toxic if the probability of the chain's last category exceeds ``threshold``.
    Text that is null or has no words gets probability 0 in every category.
    """
    scored = select_id_and_text(docs).withColumn("p", _predict_probabilities(chain))
    prob_cols = [
        F.col("p")[index].alias(f"p_{name}") for index, name in enumerate(chain.weights)
    ]
    return scored.select(
        "doc_id", (F.element_at("p", -1) > threshold).alias("is_toxic"), *prob_cols
    )


def drop_toxic(
    docs: DataFrame, chain: ToxicityChain, threshold: float = 0.5
) -> DataFrame:
    """Filter out toxic rows. Each row is scored on its own text, without a shuffle."""
    return docs.where(F.element_at(_predict_probabilities(chain), -1) <= threshold)


def predict_out_of_fold(
    features: Sparse, target: np.ndarray, fold_ids: np.ndarray, term_count: int
) -> np.ndarray:
    """Return each example's out-of-fold probability. NaN targets are treated as unlabelled."""
    probabilities = np.zeros(len(target))
    for fold in np.unique(fold_ids):
        held_out = fold_ids == fold
        weights = _fit_category_model(
            features, np.where(held_out, np.nan, target), term_count
        )
        probabilities[held_out] = sigmoid(features.times(weights))[held_out]
    return probabilities


def _predict_probabilities(chain: ToxicityChain) -> Column:
    """Return an array column of per-category probabilities for ``text``."""

    @F.arrow_udf("array<double>")
    def score(texts: pa.Array) -> pa.Array:
        terms = pa.array(chain.terms, pa.string())
        scores = []
        for chunk in chunk_batches([pa.record_batch({"text": texts})]):
            counts, doc_lengths = _count_terms_and_words(chunk["text"], terms)
            predictions = chain.probabilities(_build_features(counts, doc_lengths))
            scores += (
                np.round([*predictions.values()], 6) * (doc_lengths > 0)
            ).T.tolist()
        return pa.array(scores, pa.list_(pa.float64()))

    return score(sanitize_text())


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, categories: Sequence[str], limit: int
) -> DataFrame:
    binary_labels = F.array(
        *((F.col(name).cast("double") > 0).cast("double") for name in categories)
    )
    sampled_labels = (
        labels.select(F.col("doc_id").cast("long"), binary_labels.alias("labels"))
        .where(F.isnotnull("doc_id") & F.exists("labels", F.isnotnull))
        .orderBy(F.xxhash64("doc_id"), "labels")
        .limit(limit)
    )
    merged_labels = F.array(
        *(F.max(F.col("labels")[i]) for i in range(len(categories)))
    )
    labelled = materialize_lookup(sampled_labels, "doc_id").join_to(
        select_id_and_text(docs)
    )
    return labelled.groupBy("text").agg(merged_labels.alias("labels"))


def _evidence_score(positives, totals, base_rate):
    """Return a term's z-score against twice the base odds. Accepts arrays or Spark columns."""
    null_rate = 2 * base_rate / (1 + base_rate)
    return (positives - totals * null_rate) / (
        totals * null_rate * (1 - null_rate) + 1
    ) ** 0.5


def _select_top_terms(sample: DataFrame, category_count: int, limit: int) -> list[str]:
    """Return the sorted union of each category's top ``limit`` terms by evidence score."""

    def extract_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            words = split_words(normalize_text(chunk["text"]))
            terms = pa.concat_arrays(_word_and_stem_forms(words)).unique()
            counts = _count_terms(words, terms)
            term_lists = _to_row_lists(counts, terms.take(counts.columns))
            yield chunk.select(["labels"]).append_column("terms", term_lists)

    labels = [F.col("labels")[i] for i in range(category_count)]
    base_rates = sample.agg(*map(F.avg, labels)).first()
    evidence = [
        _evidence_score(F.sum(label), F.count(label), rate or 0.0).alias(
            f"evidence_{i}"
        )
        for i, (label, rate) in enumerate(zip(labels, base_rates))
    ]
    term_scores = (
        sample.mapInArrow(extract_terms, "labels array<double>, terms array<string>")
        .select("labels", F.explode("terms").alias("term"))
        .groupBy("term")
        .agg(F.array(*evidence).alias("evidence"))
    )
    significant_terms = checkpoint_as_table(
        term_scores.where(F.array_max("evidence") >= _MIN_EVIDENCE)
    )
    terms = set()
    for i in range(category_count):
        top_terms = significant_terms.orderBy(
            F.col("evidence")[i].desc(), "term"
        ).limit(limit)
        terms.update(row["term"] for row in top_terms.collect())
    return sorted(terms)


def _build_design_matrix(
    sample: DataFrame, terms: list[str], category_count: int
) -> tuple[Sparse, np.ndarray, np.ndarray]:
    """Return features, targets and text hashes. Only in-vocabulary term counts are collected."""

    def vectorize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = pa.array(terms, pa.string())
        for chunk in chunk_batches(batches):
            counts, doc_lengths = _count_terms_and_words(chunk["text"], vocabulary)
            yield (
                chunk.select(["lot", "labels"])
                .append_column(
                    "terms", _to_row_lists(counts, pa.array(counts.columns, pa.int32()))
                )
                .append_column(
                    "counts", _to_row_lists(counts, pa.array(counts.values, pa.int32()))
                )
                .append_column("size", pa.array(doc_lengths))
            )

    schema = (
        "lot long, labels array<double>, terms array<int>, counts array<int>, size long"
    )
    vectorized = sample.withColumn("lot", F.xxhash64("text")).mapInArrow(
        vectorize, schema
    )
    table = vectorized.toArrow().sort_by("lot")
    rows = pc.list_parent_indices(table["terms"]).to_numpy()
    entries = (pc.list_flatten(table[name]).to_numpy() for name in ("terms", "counts"))
    counts = Sparse(rows, *entries, (table.num_rows, len(terms)))
    features = _build_features(counts, table["size"].to_numpy())
    targets = pc.list_flatten(table["labels"]).to_numpy().reshape(-1, category_count)
    return features, targets, table["lot"].to_numpy()


def _fit_category_model(
    features: Sparse, target: np.ndarray, term_count: int
) -> np.ndarray:
    """Fit one model, regularizing discriminative terms less (Wang and Manning, ACL 2012)."""
    is_labelled = ~np.isnan(target)
    is_positive = target == 1
    if not is_positive.any():
        return -_WEAK_PRIOR_VARIANCE * (np.arange(features.shape[1]) == term_count)
    positives, totals = (
        features.transposed().times(mask)[:term_count]
        for mask in (is_positive, is_labelled)
    )
    base_rate = is_positive.sum() / (is_labelled.sum() + 1)
    log_ratio = np.log(
        (positives / base_rate + 1) / ((totals - positives) / (1 - base_rate) + 1)
    )
    is_significant = _evidence_score(positives, totals, base_rate) >= _MIN_EVIDENCE
    variances = np.full(features.shape[1], _WEAK_PRIOR_VARIANCE)
    variances[:term_count] = np.where(is_significant, log_ratio**2, 0)
    return fit_logistic(features, is_positive, is_labelled, variances)


def _build_features(counts: Sparse, doc_lengths: np.ndarray) -> Sparse:
    """Build features from log-scaled term counts, an intercept and document length.

    Length is included because long texts match terms by chance.
    """
    log_counts = counts._replace(values=1 + np.log(counts.values))
    return log_counts.with_column(np.ones(len(doc_lengths))).with_column(
        np.log1p(doc_lengths / 1000)
    )


def _count_terms_and_words(
    texts: pa.Array, terms: pa.Array
) -> tuple[Sparse, np.ndarray]:
    words = split_words(normalize_text(texts))
    return _count_terms(words, terms), np.diff(words.starts)


def _word_and_stem_forms(words: TokenizedTexts) -> list[pa.Array]:
    """Return the distinct words and their stems. Stems end in a hyphen, which no word contains."""
    full_words = words.vocabulary.cast(pa.string())
    stems = [pc.utf8_slice_codeunits(full_words, 0, length) for length in _STEM_LENGTHS]
    return [full_words, *(pc.binary_join_element_wise(stem, "", "-") for stem in stems)]


def _count_terms(words: TokenizedTexts, terms: pa.Array) -> Sparse:
    """Return a sparse document-term count matrix with entries sorted by row."""
    rows, flat_indices = words.rows(), []
    for form in _word_and_stem_forms(words):
        columns = pc.index_in(form, terms).fill_null(-1).to_numpy()[words.ids]
        in_vocabulary = columns >= 0
        flat_indices.append(rows[in_vocabulary] * len(terms) + columns[in_vocabulary])
    unique_indices, counts = np.unique(np.concatenate(flat_indices), return_counts=True)
    shape = len(words.starts) - 1, len(terms)
    return Sparse(*np.divmod(unique_indices, max(len(terms), 1)), counts, shape)


def _to_row_lists(matrix: Sparse, entries: pa.Array) -> pa.ListArray:
    """Group ``entries``, aligned with the stored entries of ``matrix``, into one list per row."""
    offsets = np.searchsorted(matrix.rows, np.arange(matrix.shape[0] + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), entries)
