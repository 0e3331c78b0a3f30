"""Queries that run each operator on a data directory's full tables, given ``(spark, data_dir)``."""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm import (
    decontamination,
    jaccard,
    language,
    mixing,
    pii,
    secret_scan,
    token_counts,
    toxicity,
    vector_search,
)
from tillbook.llm.documents import read_corpus_table

SOURCE_WEIGHTS = (5, 2, 1)
VOCABULARY_FILE = "piece_bpe_32k.model"


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a corpus-sized weighted mix."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return mixing.mix_sources(
        docs, mixing.cyclic_weights(docs, SOURCE_WEIGHTS)
    ).shares()


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the corpus from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = language.identify_languages(
        docs, language.fit_language_model(docs.where(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "family_pred"
    )


def near_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.85 on four-word shingles."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return jaccard.cluster_near_duplicates(docs, shingle_words=4, threshold=0.85)


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 5
"""


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbors of every fiftieth embedding by quantized inner product."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", vector_search.quantize("embedding", 256).alias("vector")
    )
    return vector_search.top_inner_products(
        vectors.where("vec_id % 50 = 0"), vectors, k=5
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the credentials detected in each document."""
    detections = secret_scan.scan_secrets(
        read_corpus_table(spark, data_dir, "documents")
    )
    return _build_span_report(
        detections, [rule.kind for rule in secret_scan.BASE_RULES]
    )


def document_tokens(
    spark: SparkSession, data_dir: str, vocabulary_path: str | None = None
) -> DataFrame:
    """Count unigram and model tokens per document. The default model is in TOKENIZER_DIR."""
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    docs = read_corpus_table(spark, data_dir, "documents")
    return token_counts.count_tokens(
        docs, token_counts.Vocabulary.read(path), compare=True
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII detected in each document."""
    detections = pii.detect_pii(read_corpus_table(spark, data_dir, "documents"))
    return _build_span_report(
        detections, [recognizer.kind for recognizer in pii.BASE_RECOGNIZERS]
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, and report which item matched."""
    docs = read_corpus_table(spark, data_dir, "documents")
    items = read_corpus_table(spark, data_dir, "benchmark")
    return decontamination.flag_contaminated(
        docs, decontamination.find_benchmark_matches(docs, items)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity flag and per-category probabilities."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return toxicity.score_toxicity(docs, train_toxicity_chain(spark, data_dir))


def train_toxicity_chain(spark: SparkSession, data_dir: str) -> toxicity.ToxicityChain:
    """Train a classifier chain on the labels table: ``junk`` (low quality), then ``toxic``."""
    docs = read_corpus_table(spark, data_dir, "documents")
    labels = read_corpus_table(spark, data_dir, "labels")
    binary_labels = labels.select(
        "doc_id", (F.col("quality") == 0).alias("junk"), "toxic"
    )
    return toxicity.fit_toxicity_chain(docs, binary_labels, ["junk", "toxic"])


def _build_span_report(detections: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    """Return span counts per base kind, a SHA-256 of those spans, and all spans as a string."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return detections.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(serialize_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )
