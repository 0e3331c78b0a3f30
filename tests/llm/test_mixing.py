"""Tests that the mix meets its targets in every prefix, for any input order or partitioning."""

import random
from collections import Counter

import pytest

from tests.comparing import assert_same_rows
from tests.llm.corpus import create_docs_df, random_text, uses_python_udf
from tillbook.llm import mixing, queries

SCHEMA = "doc_id long, text string, source string"


def reference_targets(sizes, weights):
    targets, remaining_budget = {}, sum(sizes.values())
    while True:
        uncapped = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }
        shares = {
            source: remaining_budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if shares[source] > 3 * sizes[source]
        }
        if not capped:
            return targets | shares
        targets |= capped
        remaining_budget -= sum(capped.values())


def assert_meets_targets(shares):
    sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for row in shares:
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
        max_doc_sizes[row.source] = max(max_doc_sizes[row.source], row.size)
    sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = reference_targets(
        sizes, {s: (5, 2, 1)[n % 3] for n, s in enumerate(sources)}
    )
    for row in shares:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert row.taken == row.copies * row.size <= 3 * row.size
    assert all(
        abs(sampled_sizes[source] - targets[source]) <= max_doc_sizes[source]
        for source in sizes
    )
    assert (
        sizes.total() - max(max_doc_sizes.values())
        <= sampled_sizes.total()
        <= sizes.total()
    )


def build_mix(docs):
    return mixing.mix_sources(docs, mixing.cyclic_weights(docs, (5, 2, 1)))


@pytest.fixture(scope="module")
def rows():
    """Build a skewed corpus. ``B`` is capped first, and ``😀`` only after redistribution."""
    counts = {"B": 3, "a": 400, "b": 60, "c": 70, "Ａ": 50, "😀": 10, None: 40}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rng = random.Random(0)
    base_rows = [
        (n, random_text(n, rng.randint(5, 25)), source)
        for n, source in enumerate(sources)
    ]
    return [
        *base_rows,
        (-1, None, "a"),
        (-2, " \n", "blank"),
        (None, "no id", "a"),
        base_rows[0],
    ]


@pytest.fixture(scope="module")
def mix(spark, rows):
    return build_mix(create_docs_df(spark, rows, SCHEMA))


def test_targets_are_capped_redistributed_and_met(mix, rows):
    shares = mix.shares().collect()
    assert len(shares) == len(rows)
    assert_meets_targets(shares)
    assert not uses_python_udf(mix.shares())


def test_every_prefix_of_mix_matches_target_proportions(spark, mix, rows):
    shares = mix.shares().collect()
    mixed_rows = mix.applied_to(create_docs_df(spark, rows, SCHEMA)).collect()
    assert [row.mix_position for row in mixed_rows] == list(
        range(1, len(mixed_rows) + 1)
    )
    expected_counts = Counter(row.doc_id for row in shares for _ in range(row.copies))
    assert Counter(row.doc_id for row in mixed_rows) == expected_counts
    assert {row.key for row in mixed_rows} == {"extra"}
    budget = sum(row.size for row in shares)
    running_sizes = Counter()
    targets = {row.source: row.target for row in shares}
    for row in mixed_rows:
        running_sizes[row.source] += len(row.text.split())
        assert all(
            abs(running_sizes[s] - running_sizes.total() * t / budget) < 50
            for s, t in targets.items()
        )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_mix_is_independent_of_row_order_and_partitioning(spark, mix, rows):
    repartitioned_mix = build_mix(
        create_docs_df(spark, reversed(rows), SCHEMA).repartition(7)
    )
    assert_same_rows(repartitioned_mix.shares(), mix.shares())


@pytest.mark.usefixtures("either_join")
def test_duplicate_rows_count_toward_source_size(spark):
    rows = [(1, "said again", "a")] * 100 + [
        (n, random_text(n, 2), "b") for n in range(2, 252)
    ]
    docs = create_docs_df(spark, rows, SCHEMA)
    mix = build_mix(docs)
    shares = mix.shares().collect()
    assert Counter((row.source, row.source_size) for row in shares) == {
        ("a", 200): 100,
        ("b", 500): 250,
    }
    assert_meets_targets(shares)
    assert Counter(row.source for row in mix.applied_to(docs).collect()) == {
        "a": 250,
        "b": 100,
    }


def test_excludes_unweighted_sources_and_documents_exceeding_budget(spark):
    rows = [
        (1, "a b", "kept"),
        (2, "c d", "zero"),
        (3, "e", "unlisted"),
        (4, "w " * 10**6, "long"),
    ]
    weights = [("kept", 1.0), ("zero", 0.0), ("long", 1.0)]
    weights = spark.createDataFrame(weights, "source string, weight double")
    shares_df = mixing.mix_sources(
        create_docs_df(spark, rows, SCHEMA), weights, 0.5
    ).shares()
    expected = [(1, 2, 6), (2, 2, 0), (3, 1, 0), (4, 10**6, 0)]
    assert_same_rows(shares_df.select("doc_id", "size", "taken"), expected)


def test_empty_input_produces_empty_mix(spark):
    docs = create_docs_df(spark, [], SCHEMA)
    mix = build_mix(docs)
    assert mix.shares().count() == mix.applied_to(docs).count() == 0


def test_query_meets_targets(spark, medium_dir):
    assert_meets_targets(queries.source_mix(spark, medium_dir).collect())
