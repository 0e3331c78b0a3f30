"""Build a training mix from raw documents: filter, deduplicate, decontaminate, redact and mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory with the labels
and the benchmark, and processes the full output of the previous stage. All stages except the last
preserve their input columns. Documents without words pass every filter but are excluded from the
mix. Empty input produces empty output. See each operator for how it handles null and duplicate IDs.
"""

from pyspark.sql import DataFrame, SparkSession

from tillbook.llm import decontamination, jaccard, mixing, pii, toxicity
from tillbook.llm.documents import read_corpus_table
from tillbook.llm.queries import SOURCE_WEIGHTS, train_toxicity_chain
from tillbook.storage import checkpoint_as_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier chain trained on the labelled data in ``sf_dir``."""
    return toxicity.drop_toxic(docs, train_toxicity_chain(spark, sf_dir))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates."""
    return jaccard.drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an exact or edited copy of a benchmark item from ``sf_dir``."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders without dropping any documents."""
    return pii.redact_pii(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return documents in training order, each up to three times, with position and epoch."""
    return mixing.mix_sources(
        docs, mixing.cyclic_weights(docs, SOURCE_WEIGHTS)
    ).applied_to(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("pii", redact_personal_data),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each stage's output to shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_as_table(stage(spark, docs, sf_dir))
    return docs
