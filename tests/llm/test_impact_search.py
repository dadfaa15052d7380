import importlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import array_shapes, arrays
from pyspark.sql.functions import lit

from tabulith.llm import impact_search, queries, sql
from tabulith.llm.impact_search import ImpactIndex, top_k_by_inner_product
from tests.comparing import assert_matches_sql, assert_rows

SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(ids, vectors, query, query_id, k):
    return sorted(
        (-int(score), int(vec_id))
        for vec_id, score in zip(ids, vectors @ query)
        if vec_id != query_id
    )[:k]


def assert_matches_brute_force(vectors, num_queries, k):
    ids = np.arange(len(vectors))[::-1] * 7
    results = list(
        ImpactIndex(ids, vectors).search(vectors[:num_queries], k, ids[:num_queries])
    )
    assert sorted(hits.query for hits in results) == list(
        range(len(vectors[:num_queries]))
    )
    for hits in results:
        expected = brute_force_top_k(
            ids, vectors, vectors[hits.query], ids[hits.query], k
        )
        assert list(zip(-hits.scores, hits.ids)) == expected
    return results


@settings(deadline=None, max_examples=300)
@given(st.data(), st.sampled_from([1, 100, 10**8]), st.integers(1, 6))
def test_shard_search_matches_brute_force(data, max_abs, k):
    shapes = array_shapes(min_dims=2, max_dims=2, max_side=30)
    assert_matches_brute_force(
        data.draw(arrays(np.int64, shapes, elements=st.integers(-max_abs, max_abs))),
        5,
        k,
    )


def test_search_terminates_early_and_rescores_few_rows():
    vectors = np.floor(np.random.default_rng(0).normal(size=(4000, 64)) * 32).astype(
        np.int64
    )
    results = assert_matches_brute_force(vectors, 100, 5)
    assert np.mean([hits.postings_read for hits in results]) < 0.8 * np.count_nonzero(
        vectors
    )
    assert max(hits.rows_rescored for hits in results) <= 120


def test_raises_on_int64_score_overflow():
    with pytest.raises(OverflowError):
        assert_matches_brute_force(np.full((2, 2), 2**40), 1, 1)


def test_top_k_handles_ties_and_edge_cases_across_shards_and_blocks(
    frame, like_a_cluster
):
    vectors = np.random.default_rng(0).integers(-9, 9, (90, 4))
    vectors[::3], vectors[1], vectors[2, 1:] = vectors[0], 0, 0
    rows = list(enumerate(vectors.tolist()))
    rows[1:3] = (1, []), (2, [int(vectors[2, 0]), None])
    df = frame(SCHEMA, *rows, rows[4], (None, [9] * 4), (100, None)).withColumn(
        "shard", lit("extra")
    )
    result_df = top_k_by_inner_product(
        df, df.filter("vec_id < 20"), 5, rows_per_shard=20, queries_per_block=7
    )
    ids = [*range(90), 4]
    candidates = np.vstack([vectors, vectors[4]])
    top_k = {
        query: brute_force_top_k(ids, candidates, vectors[query], query, 5)
        for query in range(20)
    }
    expected = [
        (query, rank, vec_id, -score)
        for query in top_k
        for rank, (score, vec_id) in enumerate(top_k[query], 1)
    ]
    assert_rows(result_df, expected)


def test_hot_key_does_not_cause_shard_skew(frame, monkeypatch):
    def build_size_limited_index(ids, vectors):
        if len(ids) > 60:
            raise MemoryError(f"A shard holds {len(ids)} rows.")
        return importlib.import_module("tabulith.llm.impact_search").ImpactIndex(
            ids, vectors
        )

    monkeypatch.setattr(impact_search, "ImpactIndex", build_size_limited_index)
    skewed_df = frame(
        SCHEMA, *[(1, [500])] * 200, *[(2, [value]) for value in range(200)], (3, [501])
    )
    result_df = top_k_by_inner_product(
        skewed_df, frame(SCHEMA, (8, [1]), (9, [-1])), 3, rows_per_shard=20
    )
    assert_rows(
        result_df,
        [
            (8, 1, 3, 501),
            (8, 2, 1, 500),
            (8, 3, 1, 500),
            (9, 1, 2, 0),
            (9, 2, 2, -1),
            (9, 3, 2, -2),
        ],
    )


def test_top_k_with_fewer_than_k_candidates(frame):
    df = frame(SCHEMA, (1, [2]), (2, [-3]))
    empty_df = frame(SCHEMA)
    assert_rows(top_k_by_inner_product(df, df, 5), [(1, 1, 2, -6), (2, 1, 1, -6)])
    assert_rows(
        top_k_by_inner_product(df, df, 1, exclude_own_id=False),
        [(1, 1, 1, 4), (2, 1, 2, 9)],
    )
    assert (
        top_k_by_inner_product(empty_df, df, 5).isEmpty()
        and top_k_by_inner_product(df, empty_df, 5).isEmpty()
    )


def test_nearest_embeddings_matches_reference_sql(spark, corpus_data):
    assert_matches_sql(
        queries.nearest_embeddings(spark, corpus_data),
        sql.NEAREST_EMBEDDINGS,
        corpus_data,
    )
