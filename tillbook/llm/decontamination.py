"""Find benchmark items in training documents, allowing word substitutions, insertions and deletions.

The items' word n-grams (*seeds*) are the join keys between documents and items. The passage around
the seed hits is aligned with the item using Smith-Waterman. Case and punctuation are ignored.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.documents import select_id_and_text, materialize_lookup, sanitize_text
from tillbook.llm.words import (
    chunk_batches,
    distinct,
    to_long_list_array,
    hash_ngrams,
    normalize_text,
    split_words,
)
from tillbook.operators.skew import Lookup
from tillbook.storage import checkpoint_as_table

MATCH, MISMATCH, GAP = 2, -1, -1

# Minimum matching seeds for a passage to be aligned. Items with fewer seeds must match them all.
_SEEDS_PER_PASSAGE = 2
_FILTER_BITS_PER_SEED = 1024
_MAX_FILTER_BITS = 1 << 29
_KEY_TYPE = "struct<id: long, text_hash: long>"


def find_benchmark_matches(
    docs: DataFrame,
    items: DataFrame,
    seed_words: int = 3,
    *,
    min_similarity: float = 0.5,
    sure_words: int = 13,
) -> DataFrame:
    """Return the (``doc_id``, ``item_id``) pairs whose best alignment indicates contamination.

    ``score`` is the alignment score, ``similarity`` its ratio to the score of an exact copy, and
    ``end_word`` the word offset in the document where the alignment ends. A pair matches if it
    reaches ``min_similarity`` or the score of ``sure_words`` consecutive matching words.

    A passage is aligned if it contains two of an item's seeds, or seeds covering ``sure_words``
    consecutive words. Frequent seeds are not filtered out, so each document's result is independent
    of the other documents.

    Items shorter than ``seed_words`` words match only a document of exactly those words. Null and
    blank texts match nothing. ``text_hash`` distinguishes texts with a null or duplicate
    ``doc_id``. For items that share an id, the best score is used.
    """
    texts = docs.select(_text_key("doc_id").alias("doc"), sanitize_text().alias("text"))
    item_texts = select_id_and_text(items, id_column="item_id").distinct()
    item_texts = item_texts.select(_text_key("item_id").alias("item"), "text")
    item_lookup = materialize_lookup(_featurize_items(item_texts, seed_words), "item")
    hits = checkpoint_as_table(
        _find_seed_hits(texts, _build_seed_filter(item_lookup.rows), seed_words)
    )
    seed_lookup = _build_seed_lookup(
        item_lookup.rows, min(_SEEDS_PER_PASSAGE, sure_words - seed_words + 1)
    )
    passages = _extract_passages(
        _find_candidate_windows(seed_lookup.join_to(hits)).join_to(texts)
    )
    alignments = _align_passages(
        item_lookup.selecting("item", "words").join_to(checkpoint_as_table(passages))
    )

    is_match = (F.col("similarity") >= min_similarity) | (
        F.col("score") >= MATCH * sure_words
    )
    best_alignment = F.max(
        F.struct("score", "similarity", (-F.col("end_word")).alias("earliness"))
    )
    return (
        alignments.where(is_match)
        .groupBy("doc", "item_id")
        .agg(best_alignment.alias("best"))
        .selectExpr(
            "doc.id AS doc_id",
            "item_id",
            "best.score",
            "best.similarity",
            "-best.earliness AS end_word",
            "doc.text_hash",
        )
    )


def flag_contaminated(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Return a ``contaminated`` flag and the number of matched items for each row of ``docs``.

    ``item_id`` and ``similarity`` describe the most similar item, with ties broken by smallest id.
    They are null and 0 for clean documents. Each row is evaluated on its own text, even if its id
    is null or duplicated.
    """
    best_item_id = F.min(F.struct(-F.col("similarity"), "item_id"))["item_id"]
    match_stats = matches.groupBy(_match_join_key()).agg(
        F.count("*").alias("n_items"),
        best_item_id.alias("item_id"),
        F.max("similarity").alias("similarity"),
    )
    joined = materialize_lookup(match_stats, "key").join_to(
        docs.select(_text_key("doc_id")), "left"
    )
    flag_expr = "n_items IS NOT NULL AS contaminated"
    flagged = joined.selectExpr(
        "key.id AS doc_id", flag_expr, "n_items", "item_id", "similarity"
    )
    return flagged.fillna(0, ["n_items", "similarity"])


def drop_contaminated(docs: DataFrame, items: DataFrame, **match_options) -> DataFrame:
    """Drop documents matched by ``find_benchmark_matches``, keeping clean texts regardless of id."""
    contaminated_keys = (
        find_benchmark_matches(docs, items, **match_options)
        .select(_match_join_key())
        .distinct()
    )
    keyed_docs = docs.select(_text_key("doc_id"), F.struct("*").alias("row"))
    return (
        materialize_lookup(contaminated_keys, "key")
        .join_to(keyed_docs, "anti")
        .select("row.*")
    )


def smith_waterman(item: np.ndarray, passage: np.ndarray) -> tuple[int, int]:
    """Return the best local alignment's score and its end offset in the passage.

    Only one row of the scoring matrix is stored. The gap penalty is linear, so a cumulative maximum
    resolves all gaps along the row in one pass.
    """
    gap_penalties = GAP * np.arange(len(passage) + 1)
    row = np.zeros(len(passage) + 1, np.int64)
    best_scores = row.copy()
    for word in item:
        diagonal_scores = row[:-1] + np.where(passage == word, MATCH, MISMATCH)
        row[1:] = np.maximum(np.maximum(diagonal_scores, row[1:] + GAP), 0)
        row = np.maximum.accumulate(row - gap_penalties) + gap_penalties
        np.maximum(best_scores, row, out=best_scores)
    return int(best_scores.max()), int(best_scores.argmax())


def _text_key(id_column: str) -> Column:
    """Build an (id, text hash) key that distinguishes texts with a null or duplicate id."""
    identifier = F.col(id_column).cast("long").alias("id")
    return F.struct(identifier, F.xxhash64(sanitize_text()).alias("text_hash")).alias(
        "key"
    )


def _match_join_key() -> Column:
    return F.struct(F.col("doc_id").alias("id"), "text_hash").alias("key")


def _words(texts: pa.Array) -> list[np.ndarray]:
    return split_words(normalize_text(texts)).hashes()


def _featurize_items(items: DataFrame, seed_words: int) -> DataFrame:
    def featurize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            words = _words(chunk["text"])
            seeds = to_long_list_array(
                [distinct(hash_ngrams(hashes, seed_words)) for hashes in words]
            )
            yield pa.record_batch(
                {
                    "item": chunk["item"],
                    "words": to_long_list_array(words),
                    "seeds": seeds,
                }
            )

    return items.mapInArrow(
        featurize, f"item {_KEY_TYPE}, words array<long>, seeds array<long>"
    )


def _build_seed_filter(items: DataFrame) -> np.ndarray:
    """Build a bitmap filter of at most 64 MB, indexed by the low bits of each seed hash."""
    seeds = items.select(F.explode("seeds").alias("seed"))
    target_bits = _FILTER_BITS_PER_SEED << seeds.count().bit_length()
    bitmap = np.zeros(min(target_bits, _MAX_FILTER_BITS) // 64, np.int64)
    block_index = F.pmod(F.shiftright("seed", 6), len(bitmap))
    block_masks = (
        seeds.groupBy(block_index)
        .agg(F.expr("bit_or(shiftleft(1L, int(seed & 63)))"))
        .toArrow()
    )
    bitmap[block_masks[0].to_numpy()] = block_masks[1].to_numpy()
    return bitmap


def _find_seed_hits(
    texts: DataFrame, seed_filter: np.ndarray, seed_words: int
) -> DataFrame:
    """Return each candidate ``seed`` and its ``position`` per document, including false positives."""
    broadcast_filter = texts.sparkSession.sparkContext.broadcast(seed_filter)

    def find_hits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap = broadcast_filter.value
        for chunk in chunk_batches(batches):
            ngrams_by_doc = [
                hash_ngrams(hashes, seed_words) for hashes in _words(chunk["text"])
            ]
            ngrams = np.concatenate(ngrams_by_doc).view(np.int64)
            doc_offsets = np.cumsum([0, *map(len, ngrams_by_doc)])
            hit_indices = np.flatnonzero(
                bitmap[(ngrams >> 6) & (len(bitmap) - 1)] >> (ngrams & 63) & 1
            )
            row_indices = np.searchsorted(doc_offsets, hit_indices, side="right") - 1
            yield pa.record_batch(
                {
                    "doc": chunk["doc"].take(row_indices),
                    "seed": ngrams[hit_indices],
                    "position": hit_indices - doc_offsets[row_indices],
                }
            )

    return texts.mapInArrow(find_hits, f"doc {_KEY_TYPE}, seed long, position long")


def _build_seed_lookup(items: DataFrame, seeds_per_passage: int) -> Lookup:
    length = F.size("words").alias("length")
    required_seeds = F.least(F.size("seeds"), F.lit(seeds_per_passage)).alias("needed")
    item_seeds = items.select("item", length, required_seeds, "seeds")
    return materialize_lookup(
        item_seeds.withColumn("seed", F.explode("seeds")).drop("seeds"), "seed"
    )


def _find_candidate_windows(hits: DataFrame) -> Lookup:
    """Find the word ranges in each document where enough of one item's seeds cluster together.

    Two consecutive hits always qualify, since a run of one repeated word has only one distinct seed.
    """
    position_window = Window.partitionBy("doc", "item").orderBy("position")
    max_distance = 2 * F.col("length")
    spans = (
        hits.repartition("doc")
        .withColumn("step", F.col("position") - F.lag("position").over(position_window))
        .withColumn(
            "stretch", F.count_if(F.col("step") > max_distance).over(position_window)
        )
        .groupBy("doc", "item", "length", "needed", "stretch")
        .agg(
            F.greatest(F.min("position") - max_distance, F.lit(0)).alias("start"),
            (F.max("position") + max_distance).alias("end"),
            F.count_distinct("seed").alias("seeds"),
            F.bool_or(F.col("step") == 1).alias("has_run"),
        )
        .where("seeds >= needed OR has_run")
    )
    windows = F.collect_list(F.struct("item", "start", "end")).alias("windows")
    return materialize_lookup(spans.groupBy("doc").agg(windows), "doc")


def _extract_passages(texts: DataFrame) -> DataFrame:
    """Extract each text's candidate windows so that the item join does not shuffle full documents."""

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            words = _words(chunk["text"])
            row_indices = np.repeat(
                np.arange(chunk.num_rows), chunk["windows"].value_lengths()
            )
            items, starts, ends = chunk["windows"].flatten().flatten()
            bounds = zip(row_indices, starts.to_numpy(), ends.to_numpy())
            yield pa.record_batch(
                {
                    "doc": chunk["doc"].take(row_indices),
                    "item": items,
                    "start": starts,
                    "passage": to_long_list_array(
                        [words[row][start:end] for row, start, end in bounds]
                    ),
                }
            )

    return texts.mapInArrow(
        extract, f"doc {_KEY_TYPE}, item {_KEY_TYPE}, start long, passage array<long>"
    )


def _align_passages(passages: DataFrame) -> DataFrame:
    @F.arrow_udf("array<long>")
    def align(items: pa.Array, passages: pa.Array) -> pa.Array:
        pairs = (
            (a.values.to_numpy(), b.values.to_numpy()) for a, b in zip(items, passages)
        )
        return pa.array([smith_waterman(*pair) for pair in pairs], pa.list_(pa.int64()))

    # Mark the UDF nondeterministic so that a filter on the score does not evaluate it twice.
    alignments = passages.withColumn(
        "found", align.asNondeterministic()("words", "passage")
    )
    score, end = F.col("found")[0], F.col("found")[1]
    return alignments.select(
        "doc",
        F.col("item.id").alias("item_id"),
        score.alias("score"),
        (score / (MATCH * F.size("words"))).alias("similarity"),
        (F.col("start") + end).alias("end_word"),
    )
