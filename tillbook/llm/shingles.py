"""Prefix filtering (rarest shingles first) and exact pair verification for shingle sets.

Shingles are 64-bit hashes. Sets are never stored or shuffled, since a text is smaller than its
set; the few sets needed for verification are recomputed from their texts.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.tally import slot_indices, count_hashes
from tillbook.llm.words import (
    chunk_batches,
    distinct,
    to_long_list_array,
    hash_ngrams,
    split_words,
)
from tillbook.operators.skew import Lookup
from tillbook.session import task_count
from tillbook.storage import CheckpointFn

# A prefix token packs a shingle's frequency bucket above the low bits of its hash.
_HASH_BITS = 58
FIRST_FREQUENT_TOKEN = 1 << _HASH_BITS

# Prefix length and required prefix overlap both grow by one token per this many shingles.
_SHINGLES_PER_EXTRA_TOKEN = 64

_SIGNATURE_WORDS = range(8)

_MEMBERS_PER_BUNDLE = 256
# Processing cost of one text, measured in ordinary rows.
_ROWS_PER_TEXT = 200


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if their sets of ``words``-word shingles reach a Jaccard ``threshold``."""

    words: int
    threshold: Fraction

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles in ascending order."""
        words = split_words(pc.ascii_lower(texts))
        return [distinct(hash_ngrams(hashes, self.words)) for hashes in words.hashes()]

    def links(self, left: np.ndarray, right: np.ndarray) -> bool:
        overlap = len(np.intersect1d(left, right, assume_unique=True))
        return overlap > 0 and overlap >= self.threshold * (
            len(left) + len(right) - overlap
        )

    def prefix_length(self, size: int) -> int:
        return (
            size - ceil(self.threshold * size) + 1 + size // _SHINGLES_PER_EXTRA_TOKEN
        )

    def least_overlap(self, size: Column, other_size: Column) -> Column:
        """Return the minimum shingle overlap for sets of these sizes to match."""
        numerator, denominator = self.threshold.as_integer_ratio()
        ceil_dividend = numerator * (size.cast("long") + other_size) + (
            numerator + denominator - 1
        )
        return F.call_function("div", ceil_dividend, F.lit(numerator + denominator))

    def least_early(self, size: Column, other_size: Column) -> Column:
        """Return how many shared tokens must pass ``is_early`` in both sets for them to match."""
        prefix_overlap = 1 + F.floor(
            F.least(size, other_size) / _SHINGLES_PER_EXTRA_TOKEN
        )
        return F.least(prefix_overlap, self.least_overlap(size, other_size))

    def is_early(self, posting: Column, other_size: Column) -> Column:
        """Check whether a posting passes the length and position filters for ``other_size``."""
        size = posting["size"]
        min_overlap = self.least_overlap(size, other_size)
        min_prefix_overlap = self.least_early(size, other_size)
        return (size >= min_overlap) & (
            posting["position"] < size - min_overlap + min_prefix_overlap
        )

    def may_link(self, left: Column, right: Column) -> Column:
        """Apply all filters to two postings of a token. A null ``signature`` prunes nothing."""
        xor_words = (
            left["signature"][i].bitwiseXOR(right["signature"][i])
            for i in _SIGNATURE_WORDS
        )
        sizes = left["size"], right["size"]
        exceeds_hamming_bound = sum(map(F.bit_count, xor_words)) > sum(
            sizes
        ) - 2 * self.least_overlap(*sizes)
        in_both_prefixes = self.is_early(left, right["size"]) & self.is_early(
            right, left["size"]
        )
        return in_both_prefixes & ~exceeds_hamming_bound.eqNullSafe(True)


def compute_prefixes(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ``size``, ``fingerprint``, ``signature``, ``prefix`` and ``group`` per ``doc_id``.

    The prefix holds the set's rarest shingles, and the group is a hash of size and prefix. Any
    global shingle order gives the same matches; rarest-first just keeps boilerplate out of the
    join.
    """
    counts = count_hashes(texts, similarity.sets)
    buckets = texts.sparkSession.sparkContext.broadcast(_frequency_buckets(counts))

    def build_prefix(shingles: np.ndarray) -> np.ndarray:
        bucket_bits = buckets.value[slot_indices(shingles)].astype(
            np.uint64
        ) << np.uint64(_HASH_BITS)
        tokens = bucket_bits | (shingles & np.uint64(FIRST_FREQUENT_TOKEN - 1))
        return np.sort(tokens)[: similarity.prefix_length(len(tokens))]

    def summarize_sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            sets = similarity.sets(chunk["text"])
            fingerprints = np.fromiter(map(xxhash.xxh3_64_intdigest, sets), np.uint64)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "size": pa.array(map(len, sets), pa.int32()),
                    "fingerprint": fingerprints.view(np.int64),
                    "signature": to_long_list_array(
                        [_bitmap_signature(shingles) for shingles in sets]
                    ),
                    "prefix": to_long_list_array(
                        [build_prefix(shingles) for shingles in sets]
                    ),
                }
            )

    schema = "doc_id long, size int, fingerprint long, signature array<long>, prefix array<long>"
    return texts.mapInArrow(summarize_sets, schema).withColumn(
        "group", F.xxhash64("size", "prefix")
    )


def verified(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig, keep: CheckpointFn
) -> DataFrame:
    """Return the materialized ``(member, pivot)`` pairs whose texts meet the Jaccard threshold.

    Texts are shuffled once, salted so each group has a pivot and a bounded number of its members.
    """
    num_salts = F.ceil(F.count("*") / _MEMBERS_PER_BUNDLE).alias("ways")
    hot_pivots = Lookup.of(
        pairs.groupBy("pivot").agg(num_salts).where("ways > 1"), "pivot", keep=keep
    )
    salt = F.pmod(F.hash("member"), F.coalesce("ways", F.lit(1))).alias("way")
    pair_doc_id = F.explode(F.array("member", "pivot")).alias("doc_id")
    assignments = (
        hot_pivots.join_to(pairs, "left").select("pivot", salt, pair_doc_id).distinct()
    )
    assignments = Lookup.of(assignments, "doc_id", keep=keep)

    def verify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_pivot, pivot_sets = None, []
        for chunk in chunk_batches(batches):
            id_pairs = zip(chunk["doc_id"].to_pylist(), chunk["pivot"].to_pylist())
            match_mask = []
            for (doc_id, pivot), shingles in zip(
                id_pairs, similarity.sets(chunk["text"])
            ):
                if pivot != current_pivot:
                    current_pivot, pivot_sets = pivot, []
                if doc_id == pivot:
                    pivot_sets.append(shingles)
                match_mask.append(
                    any(similarity.links(shingles, other) for other in pivot_sets)
                )
            yield chunk.select(["doc_id", "pivot"]).filter(match_mask)

    num_partitions = task_count(
        texts.sparkSession, assignments.row_count * _ROWS_PER_TEXT
    )
    return (
        assignments.join_to(texts)
        .repartition(num_partitions, "pivot", "way")
        .sortWithinPartitions("pivot", F.col("doc_id") != F.col("pivot"))
        .mapInArrow(verify, "doc_id long, pivot long")
    )


def _bitmap_signature(shingles: np.ndarray) -> np.ndarray:
    """Build a bitmap signature in which each shingle flips one bit.

    The Hamming distance of two signatures is a lower bound on the number of differing shingles.
    This is the bitmap filter of Sandes, Teodoro and Melo (Information Systems, 2020).
    """
    num_bits = 64 * len(_SIGNATURE_WORDS)
    flip_counts = np.bincount(slot_indices(shingles) % num_bits, minlength=num_bits)
    return np.packbits(flip_counts & 1).view(np.uint64)


def _frequency_buckets(counts: np.ndarray) -> np.ndarray:
    """Bucket each slot by log2 of its excess over the median count, or 0 if within noise."""
    median = float(np.median(counts))
    excess = counts - median
    is_frequent = excess > 4 * np.sqrt(median + 1)
    buckets = np.zeros(len(counts), np.uint8)
    buckets[is_frequent] = np.minimum(np.log2(excess[is_frequent]), 31)
    return buckets
