"""Test branch-and-bound vector search against a brute-force reference."""

import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from duckdb import connect

from tests.comparing import assert_same_rows
from tests.llm.corpus import create_docs_df
from tillbook.llm import queries, vector_search

SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(query_rows, candidate_rows, k):
    for query_id, query in query_rows:
        scores = {
            (-sum(map(int.__mul__, query, v)), n)
            for n, v in candidate_rows
            if n != query_id
        }
        for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, vec_id, -score


def random_vectors(seed, count, lengths, max_abs):
    rng = random.Random(seed)
    vectors = (
        [rng.randint(-max_abs, max_abs) for _ in range(max(lengths))]
        for _ in range(count)
    )
    return [(n, vector[: rng.choice(lengths)]) for n, vector in enumerate(vectors)]


@pytest.mark.parametrize(
    "rows",
    [
        pytest.param(random_vectors(1, 900, [37], 100), id="plain"),
        pytest.param(random_vectors(2, 900, [3], 1), id="many ties"),
        pytest.param(random_vectors(3, 200, [0, 5, 20], 9), id="uneven lengths"),
        pytest.param([(n, [2**30, 1, n % 7]) for n in range(60)], id="beyond doubles"),
        pytest.param(
            [(0, [1, 0]), (1, [2**62, 0]), (10, [0, 2**40])], id="huge lengths"
        ),
        pytest.param([(0, [1]), (1, [-1]), (1, [-1])], id="few and repeated"),
        pytest.param([], id="empty"),
    ],
)
def test_matches_brute_force(spark, rows):
    query_rows = [row for row in rows if row[0] % 10 == 0]
    invalid_rows = [(None, [9]), (-1, None), (-2, [9, None])]
    input_dfs = [
        create_docs_df(spark, valid_rows + invalid_rows, SCHEMA)
        for valid_rows in (query_rows, rows)
    ]
    actual = vector_search.top_inner_products(*input_dfs, 5, 40, 400)
    assert_same_rows(actual, brute_force_top_k(query_rows, rows, 5))


def test_prunes_exactly_the_pairs_below_threshold():
    rows = random_vectors(4, 500, [64], 100)
    table = pa.table(list(zip(*rows)), ["vec_id", "vector"])
    matrix = np.array([vector for _, vector in rows])
    scores = matrix[:20] @ matrix.T
    thresholds = np.sort(scores)[:, -5]
    query_indices, candidate_indices, pair_scores = vector_search.prune_pairs(
        *vector_search.to_vertical_layout(table[:20], table), thresholds
    )
    assert np.array_equal(
        [query_indices, candidate_indices], np.nonzero(scores >= thresholds[:, None])
    )
    assert np.array_equal(pair_scores, scores[query_indices, candidate_indices])


def test_quantize_rounds_down_and_returns_null_for_non_finite_values(spark):
    rows = [
        [0.5, -0.001],
        [],
        None,
        [1.0, None],
        [float("nan")],
        [float("-inf")],
        [3e38],
    ]
    df = spark.createDataFrame([(row,) for row in rows], "embedding array<float>")
    actual = [
        row[0] for row in df.select(vector_search.quantize("embedding", 256)).collect()
    ]
    assert actual == [[128, -1], [], None, None, None, None, [2**63 - 1]]


def test_query_matches_reference_sql(spark, small_dir):
    with connect() as conn:
        conn.register("embeddings", pq.read_table(f"{small_dir}/embeddings.parquet"))
        expected = conn.sql(queries.NEAREST_VECTORS_SQL).to_arrow_table()
    actual = queries.nearest_vectors(spark, small_dir).toArrow()
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)
