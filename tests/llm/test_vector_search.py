import math

import numpy as np
import pytest
from pyspark.errors import PySparkException

from leadsieve.llm import jobs, statements
from leadsieve.llm.vector_blocks import quantize_vectors
from leadsieve.llm.vector_search import (
    SearchConfig,
    VerticalLayout,
    find_top_inner_products,
)
from leadsieve.sources.tables import create_local_table
from tests.llm.corpora import with_conflicting_columns
from tests.support import assert_matches_sql, assert_same_rows, collect_sorted_rows


def brute_force_top_k(vectors, query_ids, k):
    rows = []
    for query_id in query_ids:
        scores = {
            vec_id: sum(map(math.prod, zip(vectors[query_id], vectors[vec_id])))
            for vec_id in vectors.keys() - {query_id}
        }
        top_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        rows += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return sorted(rows)


def test_job_matches_brute_force(spark, medium_dir):
    assert_matches_sql(
        jobs.nearest_embeddings(spark, medium_dir),
        statements.NEAREST_EMBEDDINGS_SQL,
        medium_dir,
    )


def test_matches_brute_force_with_many_blocks_and_duplicate_vectors(spark):
    values = np.random.default_rng(1).integers(-2, 3, (240, 10))
    values[::3] = 2
    vectors = dict(enumerate(values.tolist()))
    vectors_df = create_local_table(
        spark, vectors.items(), "vec_id bigint, embedding array<int>"
    )
    result_df = find_top_inner_products(
        vectors_df.filter("vec_id < 70"),
        vectors_df,
        SearchConfig(k=4, dimension_block=3, block_values=1200),
    )
    assert collect_sorted_rows(result_df) == brute_force_top_k(vectors, range(70), 4)


def test_float_vectors_produce_float_scores(spark):
    vectors = dict(enumerate(np.random.default_rng(2).normal(size=(200, 24)).tolist()))
    vectors_df = create_local_table(
        spark, vectors.items(), "vec_id bigint, embedding array<double>"
    )
    result_df = find_top_inner_products(vectors_df.filter("vec_id < 9"), vectors_df)
    assert_same_rows(
        collect_sorted_rows(result_df), brute_force_top_k(vectors, range(9), 5)
    )


def test_skips_invalid_rows_and_pads_short_vectors(spark):
    valid_rows = [
        (0, [1.0, -0.001]),
        (1, [0.5]),
        (1, [0.5]),
        (1, [0.25, 9.0]),
        (2, []),
        (3, [-1.0, 0.0]),
    ]
    invalid_rows = [
        (4, None),
        (5, [1.0, None]),
        (6, [math.nan]),
        (7, [1.0, -math.inf]),
        (None, [1.0]),
    ]
    embeddings_df = create_local_table(
        spark, valid_rows + invalid_rows, "vec_id bigint, embedding array<float>"
    )
    vectors_df = with_conflicting_columns(
        quantize_vectors(embeddings_df), "id", "vector", "x", "score", "rank"
    )
    result_df = find_top_inner_products(
        vectors_df.filter("vec_id IN (0, 5, 6)"), vectors_df
    )
    assert collect_sorted_rows(result_df) == [
        (0, 1, 1, 32768),
        (0, 2, 2, 0),
        (0, 3, 3, -65536),
    ]
    assert (
        collect_sorted_rows(find_top_inner_products(vectors_df, vectors_df.limit(0)))
        == []
    )
    assert (
        collect_sorted_rows(find_top_inner_products(vectors_df.limit(0), vectors_df))
        == []
    )


def test_large_magnitude_vectors_raise_only_when_returned_score_overflows_long(spark):
    rows = [(0, [1.0, 0.0]), (1, [2e7, 0.0]), (2, [1.0, 2e7]), (3, [-2e7, 0.0])]
    vectors_df = quantize_vectors(
        create_local_table(spark, rows, "vec_id bigint, embedding array<double>")
    )
    large_score = 256**2 * 20_000_000
    result_df = find_top_inner_products(
        vectors_df.filter("vec_id < 2"), vectors_df, SearchConfig(k=2)
    )
    assert collect_sorted_rows(result_df) == [
        (0, 1, 1, large_score),
        (0, 2, 2, 256**2),
        (1, 1, 0, large_score),
        (1, 2, 2, large_score),
    ]
    with pytest.raises(PySparkException, match="does not fit a long"):
        find_top_inner_products(
            vectors_df.filter("vec_id = 1"), vectors_df, SearchConfig(k=3)
        ).collect()
    with pytest.raises(PySparkException, match="Too large"):
        quantize_vectors(
            create_local_table(spark, [([1e30],)], "embedding array<float>")
        ).collect()


@pytest.mark.parametrize("k", [1, 5])
def test_bounds_prune_most_candidates_without_dropping_top_k(k):
    rng = np.random.default_rng(3)
    candidates = rng.integers(-90, 90, (4000, 64))
    queries = rng.integers(-90, 90, (20, 64))
    query_indices, candidate_indices = VerticalLayout(candidates, 8).contenders(
        queries, np.zeros((20, 4000), bool), k
    )
    scores = queries @ candidates.T
    assert set(zip(*np.nonzero(scores >= np.sort(scores)[:, [-k]]))) <= set(
        zip(query_indices, candidate_indices)
    )
    assert len(query_indices) < 0.02 * scores.size
