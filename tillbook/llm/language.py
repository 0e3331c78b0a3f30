"""Identify languages in two stages: first the family, then the language within it.

Both stages use one-vs-one linear support vector machines (SVMs) over hashed byte n-grams. The SVM
for two closely related languages is trained only on their examples, so its weights focus on the
features that distinguish that pair.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.documents import select_id_and_text, materialize_lookup, sanitize_text
from tillbook.llm.linear import fit_svm, sigmoid
from tillbook.llm.words import CHUNK_BYTES, chunk_batches, normalize_text
from tillbook.storage import checkpoint_as_table

UNDETERMINED = "und"

# ISO 639-1 codes of related languages. Any other label is treated as its own family.
LANGUAGE_FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "finnic": ("et", "fi"),
    "malayic": ("id", "ms"),
    "turkic": ("az", "kk", "tr", "uz"),
}

_FEATURE_BITS = 12
_NUM_FEATURES = 1 << _FEATURE_BITS
_MAX_NGRAM_LENGTH = 3
_WHITESPACE_NGRAMS = np.array([0x20, 0x2020, 0x202020], np.uint32)
_MARGIN_TO_LOG_ODDS = 4.0
_SAMPLING_BUCKETS = 32


@dataclass(frozen=True)
class OneVsOneClassifier:
    """One linear SVM per pair of ``labels``. The last element of each weight vector is the bias."""

    labels: list[str]
    machines: dict[tuple[str, str], np.ndarray]

    def decide(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's most-voted label and a confidence based on its minimum margin.

        Ties are broken by the larger minimum margin, then by label order.
        """
        votes = np.zeros((len(self.labels), len(features)))
        min_margins = np.full_like(votes, np.inf)
        for (first, second), weights in self.machines.items():
            margin = np.einsum("ij,j->i", features, weights[:-1]) + weights[-1]
            for label, label_margin in ((first, margin), (second, -margin)):
                label_index = self.labels.index(label)
                votes[label_index] += label_margin > 0
                min_margins[label_index] = np.minimum(
                    min_margins[label_index], label_margin
                )
        confidence = sigmoid(_MARGIN_TO_LOG_ODDS * min_margins)
        best = np.argmax(votes + confidence / 2, axis=0)
        return (
            np.array(self.labels, object)[best],
            confidence[best, np.arange(len(features))],
        )


@dataclass(frozen=True)
class LanguageModel:
    """A family classifier (``between``) and one language classifier per family (``within``)."""

    between: OneVsOneClassifier
    within: dict[str, OneVsOneClassifier]

    def predict(self, texts: pa.Array) -> dict[str, pa.Array]:
        families = np.full(len(texts), UNDETERMINED, object)
        languages = families.copy()
        scores = np.zeros(len(texts))
        has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        if self.within:
            features = _extract_features(texts)
            families[has_letters], scores[has_letters] = self.between.decide(
                features[has_letters]
            )
            for family, classifier in self.within.items():
                in_family = has_letters & (families == family)
                languages[in_family], confidence = classifier.decide(
                    features[in_family]
                )
                scores[in_family] *= confidence
        return {
            "lang_pred": pa.array(languages, pa.string()),
            "score": pa.array(scores.round(6)),
            "family_pred": pa.array(families, pa.string()),
        }


def fit_language_model(
    labelled: DataFrame,
    families: Mapping[str, Sequence[str]] = LANGUAGE_FAMILIES,
    examples_per_class: int = 1000,
) -> LanguageModel:
    """Train a model on the ``text`` and ``lang`` columns, fitting each SVM in its own task.

    Each SVM uses at most ``examples_per_class`` full texts from each of its two languages or
    families, sampled by text hash. Texts are deduplicated, and rows with no label or no letters
    are ignored.
    """
    examples = checkpoint_as_table(
        _sample_training_examples(labelled, families, examples_per_class)
    )
    languages_by_family: dict[str, list[str]] = {}
    for family, language in sorted(
        examples.select("family", "lang").distinct().collect()
    ):
        languages_by_family.setdefault(family, []).append(language)
    # The top-level family classifier belongs to no family, so its key is None.
    labels_by_classifier = {None: list(languages_by_family), **languages_by_family}
    label_pairs = labelled.sparkSession.createDataFrame(
        [
            ((key, label), *pair)
            for key, labels in labels_by_classifier.items()
            for pair in combinations(labels, 2)
            for label in pair
        ],
        "entrant struct<arena: string, label: string>, first string, second string",
    )
    family_examples = _sample_per_label(examples, "family", examples_per_class)
    training_inputs = _assign_classifier_inputs(
        family_examples, F.lit(None).cast("string"), "family"
    ).union(_assign_classifier_inputs(examples, F.col("family"), "lang"))
    fitted = (
        training_inputs.join(label_pairs, "entrant")
        .select("entrant.*", "first", "second", "lot", "features")
        .groupBy("arena", "first", "second")
        .applyInArrow(
            _fit_pairwise_svm,
            "arena string, first string, second string, weights binary",
        )
    )
    classifiers = {
        key: OneVsOneClassifier(labels, {})
        for key, labels in labels_by_classifier.items()
    }
    for key, first, second, weights in fitted.collect():
        classifiers[key].machines[first, second] = np.frombuffer(weights, np.float32)
    return LanguageModel(classifiers.pop(None), classifiers)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and ``family_pred`` for each row of ``docs``.

    Predictions use the full text and no other input. The score ranges from 0 to 1 and increases
    with the margins of both stages. The result is ``und`` with a score of 0 if the text is null or
    has no letters, or if the model had no training examples.
    """

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], **model.predict(chunk["text"])}
            )

    schema = "doc_id long, lang_pred string, score double, family_pred string"
    return select_id_and_text(docs).mapInArrow(predict, schema)


def _sample_training_examples(
    labelled: DataFrame, families: Mapping[str, Sequence[str]], limit: int
) -> DataFrame:
    """Sample each language and extract ``features``. Sampling shuffles hashes instead of texts."""
    valid_rows = (
        labelled.select(F.col("lang").cast("string"), sanitize_text().alias("text"))
        .where(F.isnotnull("lang") & F.col("text").rlike(r"\p{L}"))
        .withColumn("lot", F.xxhash64("text"))
    )
    sampled_keys = _sample_per_label(
        valid_rows.select("lang", "lot").distinct(), "lang", limit
    )
    sample = (
        materialize_lookup(sampled_keys, "lang", "lot")
        .join_to(valid_rows, "semi")
        .distinct()
    )

    def featurize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            features = [
                row.tobytes()
                for row in _extract_features(chunk["text"]).astype(np.float16)
            ]
            yield chunk.select(["lang", "lot"]).append_column(
                "features", pa.array(features)
            )

    family_cases = [
        F.when(F.col("lang").isin(*codes), name) for name, codes in families.items()
    ]
    featurized = sample.mapInArrow(featurize, "lang string, lot long, features binary")
    return featurized.withColumn("family", F.coalesce(*family_cases, "lang"))


def _sample_per_label(df: DataFrame, label_col: str, limit: int) -> DataFrame:
    """Return the first ``limit`` rows per label, ordered by the ``lot`` hash.

    Ranking runs in two stages so that no single task processes all rows of a label.
    """
    for partition_keys in ([label_col, F.pmod("lot", _SAMPLING_BUCKETS)], [label_col]):
        rank = F.row_number().over(
            Window.partitionBy(*partition_keys).orderBy("lot", "lang")
        )
        df = df.withColumn("place", rank).where(F.col("place") <= limit).drop("place")
    return df


def _assign_classifier_inputs(
    examples: DataFrame, classifier_key: Column, label_col: str
) -> DataFrame:
    join_key = F.struct(classifier_key.alias("arena"), F.col(label_col).alias("label"))
    return examples.select(join_key.alias("entrant"), "lot", "features")


def _fit_pairwise_svm(examples: pa.Table) -> pa.Table:
    ordered = examples.sort_by([("lot", "ascending"), ("label", "ascending")])
    features = [
        np.frombuffer(row.as_buffer(), np.float16) for row in ordered["features"]
    ]
    is_positive = pc.equal(ordered["label"], ordered["first"]).to_numpy()
    weights = fit_svm(np.array(features, np.float32), is_positive)
    group_key = ordered.select(["arena", "first", "second"]).slice(0, 1)
    return group_key.append_column("weights", pa.array([weights.tobytes()]))


def _extract_features(texts: pa.Array) -> np.ndarray:
    """Return a unit vector per text: square roots of relative hashed byte n-gram frequencies."""
    # Pad each text so that any n-gram crossing into the next text is all whitespace.
    padding, separator = (
        pa.scalar(" " * n, texts.type) for n in (_MAX_NGRAM_LENGTH - 1, 0)
    )
    padded = pc.binary_join_element_wise(
        padding, normalize_text(texts), padding, separator
    )
    data = np.frombuffer(padded.buffers()[2], np.uint8)
    offsets = np.cumsum([0, *pc.binary_length(padded).to_pylist()])
    counts = np.zeros(len(texts) * _NUM_FEATURES, np.float32)
    for start in range(0, offsets[-1], CHUNK_BYTES):
        lengths = np.diff(np.clip(offsets, start, start + CHUNK_BYTES))
        row_starts = np.repeat(np.arange(len(texts)) * _NUM_FEATURES, lengths)
        ngrams = np.zeros(len(row_starts), np.uint32)
        for n in range(_MAX_NGRAM_LENGTH):
            last_bytes = data[start + n : offsets[-1]][: len(ngrams)]
            ngrams = ngrams[: len(last_bytes)] << 8 | last_bytes
            flat_indices = row_starts[: len(ngrams)] + _hash_ngrams(ngrams)
            counts += np.bincount(flat_indices, minlength=len(counts))
    counts = counts.reshape(len(texts), _NUM_FEATURES)
    counts[:, _hash_ngrams(_WHITESPACE_NGRAMS)] = 0
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def _hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    return (ngrams * np.uint32(0x9E3779B1)) >> (32 - _FEATURE_BITS)
