"""Tests for exact top-k search with a pivot table."""

import math

import numpy as np
import pytest

from creditloom.llm import jobs
from creditloom.llm.pivot_search import (
    PivotTable,
    choose_block_count,
    compute_pivot_distances,
    select_pivots_farthest_first,
    quantize_embeddings,
    search_top_k,
)
from creditloom.llm.statements import NEAREST_EMBEDDINGS_SQL
from tests.llm.corpora import with_colliding_columns
from tests.support import assert_matches_sql, create_df, collect_sorted_rows


def brute_force(vectors, query_id, k):
    scores = vectors @ vectors[query_id]
    ranked = sorted(
        (-score, vec_id) for vec_id, score in enumerate(scores) if vec_id != query_id
    )
    return [
        (query_id, rank, vec_id, -score)
        for rank, (score, vec_id) in enumerate(ranked[:k], 1)
    ]


def test_nearest_embeddings_job_matches_reference_sql(spark, sample_corpus):
    neighbours_df = jobs.nearest_embeddings(spark, sample_corpus)
    assert_matches_sql(neighbours_df, sample_corpus, NEAREST_EMBEDDINGS_SQL)


def test_prunes_most_clustered_vectors_without_changing_results():
    rng = np.random.default_rng(0)
    centres = rng.normal(scale=100, size=(40, 32))
    noise = rng.normal(scale=5, size=(4_000, 32))
    vectors = (centres[np.arange(4_000) % 40] + noise).astype(int)
    distances = compute_pivot_distances(
        select_pivots_farthest_first(vectors[:500], 32), vectors
    )
    table = PivotTable.of(np.arange(4_000), vectors, distances)
    evaluated_fractions = []
    for query_id in range(0, 4_000, 131):
        ids, scores, num_evaluated = table.search(
            query_id, vectors[query_id], distances[query_id], 5
        )
        assert list(zip(ids, scores)) == [
            row[2:] for row in brute_force(vectors, query_id, 5)
        ]
        evaluated_fractions.append(num_evaluated / 4_000)
    assert np.mean(evaluated_fractions) < 0.05


@pytest.mark.parametrize("row_bits", [3, 10, 11, 24, 29])
@pytest.mark.parametrize("query_bits", [3, 10, 11, 24, 29])
def test_scores_are_exact_across_magnitudes(row_bits, query_bits):
    rng = np.random.default_rng(2)
    vectors = 2**row_bits - rng.integers(4, size=(100, 7))
    query = 2**query_bits - rng.integers(4, size=(1, 7))
    pivots = select_pivots_farthest_first(vectors, 4)
    table = PivotTable.of(
        np.arange(100), vectors, compute_pivot_distances(pivots, vectors)
    )
    ids, scores, _ = table.search(
        100, query[0], compute_pivot_distances(pivots, query)[0], 5
    )
    expected = brute_force(np.vstack([vectors, query]), 100, 5)
    assert list(zip(ids, scores)) == [row[2:] for row in expected]


def test_blocked_search_matches_brute_force_with_ties_and_duplicate_vectors(spark):
    vectors = np.random.default_rng(1).integers(-3, 4, size=(300, 3))
    vectors[::3] = [3, 3, 3]
    vectors_df = create_df(
        spark, "vec_id long, vector array<long>", enumerate(vectors.tolist())
    )
    neighbours_df = search_top_k(
        vectors_df,
        vectors_df.filter("vec_id % 10 = 0"),
        k=7,
        rows_per_block=90,
        queries_per_block=8,
    )
    expected = [
        row
        for query_id in range(0, 300, 10)
        for row in brute_force(vectors, query_id, 7)
    ]
    assert collect_sorted_rows(neighbours_df) == expected


def test_block_count_respects_size_limit_and_target_parallelism():
    sizes = [0, 5_000, 100_000, 1_000_000]
    assert [choose_block_count(size, per_block=20_000, wanted=8) for size in sizes] == [
        1,
        2,
        8,
        50,
    ]
    assert [choose_block_count(size, per_block=20_000) for size in sizes] == [
        1,
        1,
        5,
        50,
    ]


def test_drops_invalid_vectors_and_pads_short_vectors(spark):
    valid_rows = [
        (0, [1.0, -0.001]),
        (1, [0.5, 1.0]),
        (1, [0.5, 1.0]),
        (2, []),
        (3, [1.0, 0.0, 9.0]),
    ]
    invalid_rows = [
        (4, None),
        (5, [None, 1.0]),
        (6, [math.nan]),
        (7, [-math.inf]),
        (None, [1.0]),
    ]
    embeddings_df = create_df(
        spark, "vec_id long, embedding array<float>", valid_rows + invalid_rows
    )
    vectors_df = quantize_embeddings(with_colliding_columns(embeddings_df))
    neighbours_df = search_top_k(
        vectors_df, vectors_df.filter("vec_id IN (0, 4, 5, 6)")
    )
    assert collect_sorted_rows(neighbours_df) == [
        (0, 1, 3, 65_536),
        (0, 2, 1, 32_768 - 256),
        (0, 3, 2, 0),
    ]
    assert (
        collect_sorted_rows(search_top_k(vectors_df.limit(0), vectors_df))
        == collect_sorted_rows(search_top_k(vectors_df, vectors_df.limit(0)))
        == []
    )


def test_raises_on_score_overflow():
    with pytest.raises(ValueError, match="64 bits"):
        compute_pivot_distances(np.zeros((1, 1), np.int64), np.array([[2**32]]))
