"""Tests that the grouped prefix join finds the same clusters as brute-force pairwise comparison."""

import random
import re
from fractions import Fraction
from itertools import combinations

import pytest

from tests.comparing import assert_same_rows, read_table_rows
from tests.llm.corpus import create_docs_df, replace_random_words, random_text, words
from tillbook.llm import jaccard, queries

EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n"),
    (9004, "Two words"),
    (9005, " two\x0bWORDS\n"),
    (9006, "two words more"),
    (9007, "É two"),
    (9008, "é two"),
    (9009, "two words"),
    (9010, "la " * 50),
    (9011, "la " * 7),
    (9011, "la " * 7),
    (-5, "two words"),
    (None, "two words"),
]


def brute_force_clusters(rows, shingle_words, threshold):
    def extract_shingles(text):
        tokens = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
        starts = range(max(len(tokens) - shingle_words, 0) + 1) if tokens else []
        return {tuple(tokens[start : start + shingle_words]) for start in starts}

    shingle_sets = [(doc_id, extract_shingles(text)) for doc_id, text in rows]
    clusters = {doc_id: {doc_id} for doc_id, _ in shingle_sets}
    for (left_id, left), (right_id, right) in combinations(
        [row for row in shingle_sets if row[0] is not None], 2
    ):
        overlap = len(left & right)
        if overlap and overlap >= Fraction(str(threshold)) * (
            len(left) + len(right) - overlap
        ):
            merged = clusters[left_id] | clusters[right_id]
            clusters.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(shingles), min(clusters[doc_id]))
        for doc_id, shingles in shingle_sets
    ]


def make_near_duplicates():
    """Build edited, truncated, chained and shared-boilerplate texts that straddle any threshold."""
    rng, texts = random.Random(1), []
    for seed in range(25):
        original = random_text(seed, rng.choice([6, 12, 24, 60, 150, 400]))
        num_words = len(original.split())
        texts += [original] * rng.randint(0, 2)
        texts += [
            replace_random_words(original, n, rng.randint(0, 1 + num_words // 25))
            for n in range(5)
        ]
        texts += [
            " ".join(original.split()[: int(num_words * rng.uniform(0.7, 1))])
            for _ in range(3)
        ]
    tokens = words(100, 300)
    texts += [" ".join(tokens[start : start + 100]) for start in range(0, 200, 7)]
    texts += [
        f"{random_text(200, 40)} {random_text(300 + n, n % 12)}" for n in range(60)
    ]
    texts += [
        random_text(400, 30_000),
        replace_random_words(random_text(400, 30_000), 1, 100),
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.fixture
def verified_counts(monkeypatch):
    pair_counts, real_verified = [], jaccard.verified

    def verified_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return real_verified(pairs, *args)

    monkeypatch.setattr(jaccard, "verified", verified_spy)
    return pair_counts


def test_matches_brute_force_on_near_duplicates_and_edge_cases(spark):
    rows = make_near_duplicates() + EDGE_CASE_ROWS
    clusters_df = jaccard.cluster_near_duplicates(create_docs_df(spark, rows), 4, 0.85)
    assert_same_rows(clusters_df, brute_force_clusters(rows, 4, 0.85))


@pytest.mark.usefixtures("as_on_a_cluster")
def test_matches_brute_force_when_all_shingles_are_frequent(spark):
    rng = random.Random(2)
    rows = [
        (n, " ".join(rng.choices("abcde", k=rng.randint(1, 16)))) for n in range(250)
    ]
    clusters_df = jaccard.cluster_near_duplicates(create_docs_df(spark, rows), 2, 0.7)
    assert_same_rows(clusters_df, brute_force_clusters(rows, 2, 0.7))


def test_query_matches_brute_force(spark, small_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(small_dir, "documents")
    ]
    clusters_df = queries.near_copy_classes(spark, small_dir)
    assert_same_rows(clusters_df, brute_force_clusters(rows, 4, 0.85))


def test_large_cluster_is_connected_without_comparing_all_pairs(spark, verified_counts):
    rows = [(n, replace_random_words(random_text(0, 200), n, 1)) for n in range(1500)]
    clusters_df = jaccard.cluster_near_duplicates(create_docs_df(spark, rows))
    assert {row.component_id for row in clusters_df.collect()} == {0}
    assert sum(verified_counts) < 10 * len(rows)


def test_near_misses_are_not_compared_with_every_cluster_member(spark, verified_counts):
    def make_edited_row(doc_id, span_length):
        tokens, start = words(0, 150), 5 + doc_id % 120
        tokens[start : start + span_length] = words(
            doc_id + 1, span_length, "xyz0123456789"
        )
        return doc_id, " ".join(tokens)

    rows = [make_edited_row(n, 1 if n < 500 else 12) for n in range(600)]
    clusters_df = jaccard.cluster_near_duplicates(create_docs_df(spark, rows))
    assert_same_rows(clusters_df, brute_force_clusters(rows, 5, 0.8))
    assert sum(verified_counts) < 100 * 500 / 3


def test_keeps_one_document_per_cluster_with_inclusive_threshold(spark):
    first_tokens = words(1, 24)
    second_tokens = words(2, 24)
    rows = [
        (1, " ".join(first_tokens)),
        (1, " ".join(first_tokens)),
        (2, " ".join(first_tokens[:20])),
        (3, " ".join(second_tokens)),
        (4, " ".join(second_tokens[:19])),
        (5, None),
        (6, None),
        (None, " ".join(first_tokens)),
    ]
    docs = create_docs_df(spark, rows)
    deduplicated_df = jaccard.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(deduplicated_df.select("doc_id", "text"), [rows[0], *rows[3:]])


def test_empty_input_produces_empty_output(spark):
    assert jaccard.drop_near_duplicates(create_docs_df(spark, [])).count() == 0


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        jaccard.cluster_near_duplicates(create_docs_df(spark, []), threshold=0)
