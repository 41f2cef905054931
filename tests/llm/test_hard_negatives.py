import math

import numpy as np
import pytest

from leadsieve.errors import InputError
from leadsieve.functions.expressions import with_columns
from leadsieve.llm import jobs
from leadsieve.llm.hard_negatives import MiningConfig, mine_hard_negatives
from leadsieve.llm.residues import (
    DIMENSIONS_PER_CHUNK,
    PRIMES,
    exact_inner_products,
    select_moduli,
    to_residues,
)
from leadsieve.llm.vector_blocks import INT64_INFO, quantize_vectors
from leadsieve.sources.tables import create_local_table
from tests.llm.corpora import read_table_rows, with_conflicting_columns
from tests.support import collect_sorted_rows


def brute_force_negatives(rows_by_id, anchor_ids, config=MiningConfig()):
    triplets = []
    for anchor_id in anchor_ids:
        vector, label = rows_by_id[anchor_id]
        scores = {
            vec_id: sum(map(math.prod, zip(vector, rows_by_id[vec_id][0])))
            for vec_id in rows_by_id
            if vec_id != anchor_id
        }
        ranked_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))
        for positive_id in [
            vec_id for vec_id in ranked_ids if rows_by_id[vec_id][1] == label
        ][: config.positives]:
            lower_bound, upper_bound = (
                config.percent * scores[positive_id],
                100 * scores[positive_id],
            )
            negative_ids = [
                vec_id
                for vec_id in ranked_ids
                if rows_by_id[vec_id][1] != label
                and lower_bound <= 100 * scores[vec_id] <= upper_bound
            ]
            for rank, vec_id in enumerate(negative_ids[: config.negatives], 1):
                triplets.append(
                    (
                        anchor_id,
                        positive_id,
                        rank,
                        vec_id,
                        scores[positive_id],
                        scores[vec_id],
                    )
                )
    return sorted(triplets)


def multiply_via_residues(left, right):
    moduli = select_moduli(left, right)
    return exact_inner_products(
        to_residues(left, moduli), to_residues(right, moduli), moduli
    )


@pytest.mark.parametrize("bits", [1, 8, 20, 29, 32, 63])
def test_inner_products_are_exact_beyond_float_precision_and_saturate_at_int64_bounds(
    bits,
):
    rng = np.random.default_rng(bits)
    left, right = (
        rng.integers(-(2**bits), 2**bits - 1, (n_rows, 7), endpoint=True)
        for n_rows in (20, 30)
    )
    left[0], left[1], right[0] = 0, np.eye(7)[0], left[2]
    assert (
        multiply_via_residues(left, right)
        == np.clip(
            left.astype(object) @ right.T.astype(object), INT64_INFO.min, INT64_INFO.max
        )
    ).all()


def test_max_residues_sum_exactly_in_high_dimensional_vectors():
    vectors = np.full((2, 3 * DIMENSIONS_PER_CHUNK + 2), PRIMES[0] // 2) * [[1], [-1]]
    assert (multiply_via_residues(vectors, vectors) == vectors @ vectors.T).all()


def test_job_matches_brute_force(spark, medium_dir):
    embedding_rows = read_table_rows(medium_dir, "embeddings")
    rows_by_id = {
        row["vec_id"]: ([math.floor(256 * x) for x in row["embedding"]], row["label"])
        for row in embedding_rows
    }
    expected = brute_force_negatives(
        rows_by_id, [vec_id for vec_id in rows_by_id if vec_id % 100 == 0]
    )
    assert (
        expected
        and collect_sorted_rows(jobs.training_triplets(spark, medium_dir)) == expected
    )


def test_matches_brute_force_with_many_blocks_and_duplicate_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = rng.integers(-2, 3, (240, 6))
    vectors[::3] = 1
    rows_by_id = dict(
        enumerate(zip(vectors.tolist(), rng.choice(list("aaabc"), 240).tolist()))
    )
    schema = "vec_id int, embedding array<int>, label string"
    vectors_df = create_local_table(
        spark, [(vec_id, *row) for vec_id, row in rows_by_id.items()], schema
    )
    config = MiningConfig(positives=3, negatives=4, percent=50, block_values=900)
    triplets_df = mine_hard_negatives(
        vectors_df.filter("vec_id < 40"), vectors_df, config
    )
    assert collect_sorted_rows(triplets_df) == brute_force_negatives(
        rows_by_id, range(40), config
    )


def test_integer_labels_match_across_widths_and_other_type_mismatches_raise(spark):
    vectors_df = create_local_table(
        spark,
        [(0, [1], 7), (1, [10], 7), (2, [9], 8)],
        "vec_id int, embedding array<int>, label int",
    )
    anchors_df = vectors_df.filter("vec_id = 0")
    assert collect_sorted_rows(
        mine_hard_negatives(with_columns(anchors_df, label="bigint(label)"), vectors_df)
    ) == [(0, 1, 1, 2, 10, 9)]
    with pytest.raises(InputError, match="string and int"):
        mine_hard_negatives(with_columns(anchors_df, label="string(label)"), vectors_df)


def test_score_bounds_are_inclusive_and_invalid_rows_are_ignored(spark):
    same_label_rows = [
        (0, [1.0, 0.0], 0),
        (1, [10.0], 0),
        (1, [10.0], 0),
        (2, [], 0),
        (3, [-5.0], 0),
    ]
    other_label_rows = [
        (vec_id, [value], 1)
        for vec_id, value in enumerate([11.0, 10.0, 8.0, 8.5, 7.9, 0.0, -4.0, -5.0], 10)
    ]
    invalid_rows = [
        (4, [9.0], None),
        (5, None, 1),
        (6, [9.0, None], 1),
        (7, [9.0, math.nan], 1),
        (None, [9.0], 1),
    ]
    embeddings_df = create_local_table(
        spark,
        same_label_rows + other_label_rows + invalid_rows,
        "vec_id bigint, embedding array<float>, label int",
    )
    quantized_df = with_conflicting_columns(
        quantize_vectors(embeddings_df, steps=1),
        "id",
        "vector",
        "score",
        "windows",
        "rank",
    )
    triplets_df = mine_hard_negatives(
        quantized_df.filter("vec_id IN (0, 4, 5, 6, 7)"), quantized_df
    )
    assert collect_sorted_rows(triplets_df) == [
        (0, 1, 1, 11, 10, 10),
        (0, 1, 2, 12, 10, 8),
        (0, 1, 3, 13, 10, 8),
        (0, 2, 1, 15, 0, 0),
    ]
    assert (
        collect_sorted_rows(mine_hard_negatives(quantized_df, quantized_df.limit(0)))
        == []
    )
    assert (
        collect_sorted_rows(mine_hard_negatives(quantized_df.limit(0), quantized_df))
        == []
    )
    with pytest.raises(InputError, match="integer vectors"):
        mine_hard_negatives(embeddings_df, embeddings_df)
