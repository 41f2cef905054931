import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from leadsieve.functions.expressions import project
from leadsieve.operators import profiling, sketches
from leadsieve.operators.correlation import correlation_matrix
from leadsieve.operators.distributions import (
    median,
    build_percentile_table,
    with_percentiles,
)
from leadsieve.operators.frozen_distributions import FrozenDistribution
from leadsieve.sources.tables import create_local_table
from tests.support import assert_same_rows, collect_sorted_rows


@pytest.fixture(scope="module")
def numbers() -> pd.DataFrame:
    rng, size = np.random.default_rng(2), 6_000
    normal_values = rng.normal(size=size)
    return pd.DataFrame(
        {
            "smooth": normal_values,
            "far_from_zero": 1e9 + normal_values + rng.normal(size=size),
            "mostly_zero": np.where(
                rng.random(size) < 0.6, 0, rng.poisson(4, size)
            ).astype(float),
            "gappy": np.where(normal_values > 0, np.nan, rng.integers(0, 50, size)),
            "constant_beside_gappy": np.where(normal_values > 0, normal_values, 0.1),
            "constant": 0.1,
            "empty": np.nan,
        }
    )


@pytest.fixture(scope="module")
def rows(spark, numbers):
    return spark.createDataFrame(
        pa.Table.from_pandas(numbers.reset_index(names="id"))
    ).repartition(4)


def test_percentiles_average_ties_and_map_null_to_zero(spark, either_size):
    values = [(10.0,) * 2, (20.0,) * 2, (20.0,) * 2, (40.0,) * 2, (None,) * 2]
    df = create_local_table(
        spark,
        [(index, *pair) for index, pair in enumerate(values)],
        "id int, a double, b double",
    )
    percentiles_df = with_percentiles(
        df, {"a": "up", "b": "down"}, ["id"], reverse=["b"]
    )
    assert [
        row[1:] for row in collect_sorted_rows(percentiles_df, "id", "up", "down")
    ] == [
        (0.25, 0.75),
        (0.625, 0.375),
        (0.625, 0.375),
        (1, 0),
        (0, 1),
    ]


def test_percentile_table_matches_pandas(either_size, numbers, rows):
    actual = (
        build_percentile_table(rows, list(numbers), ["id"])
        .toPandas()
        .pivot(index="id", columns="feature")
    )
    imputed = numbers.fillna(numbers.dropna(axis=1, how="all").median()).fillna(0)
    np.testing.assert_allclose(
        actual["percentile"][list(numbers)], numbers.rank(pct=True).fillna(0)
    )
    np.testing.assert_allclose(
        actual["filled_percentile"][list(numbers)], imputed.rank(pct=True)
    )


def test_frozen_distribution_matches_searchsorted_on_unseen_values(
    either_size, numbers, rows
):
    distribution = FrozenDistribution.of(rows.where("id < 1000"), list(numbers))
    output_columns = [f"{column}_share" for column in numbers]
    actual = distribution.attach(
        rows.where("id >= 900"), output_columns, ["id"]
    ).toPandas()
    for column, output_column in zip(numbers, output_columns, strict=True):
        reference_values = sorted(numbers[column][:1000].dropna()) or [0]
        expected = np.searchsorted(
            reference_values, actual[column].fillna(reference_values[0]), side="right"
        ) / len(reference_values)
        np.testing.assert_array_equal(actual[output_column], expected)


def test_summary_matches_pandas(either_size, numbers, rows):
    expected = numbers.describe().T.replace(np.nan, None).itertuples()
    assert_same_rows(
        collect_sorted_rows(profiling.numeric_summary(rows, list(numbers))), expected
    )


def test_median_handles_even_count_and_empty_input(spark):
    df = create_local_table(spark, [[1], [2], [3], [10], [None]], "x int")
    assert (median(df, "x"), median(df.where("x > 99"), "x")) == (2.5, None)


def test_correlation_is_pairwise_and_null_for_constants(numbers, rows):
    actual = correlation_matrix(rows, list(numbers)).collect()
    assert len(actual) == len(numbers.columns) ** 2
    for a, b, count, correlation in actual:
        complete_pairs = numbers[[a, b]].dropna().to_numpy()
        has_variance = len(complete_pairs) and np.ptp(complete_pairs, axis=0).all()
        assert count == len(complete_pairs)
        assert correlation == (
            pytest.approx(np.corrcoef(complete_pairs.T)[0, 1], abs=1e-8)
            if has_variance
            else None
        )


def test_histogram_includes_lower_edges_maximum_and_empty_bins(spark):
    df = create_local_table(
        spark, [(0.0, 7), (0.3, 7), (0.3, None), (0.5, 7)], "x double, constant int"
    )
    histograms_df = profiling.histograms(df, ["x", "constant"], bins=5)
    actual = collect_sorted_rows(
        histograms_df, "column_name", "bin", "range_start", "lead_count"
    )
    assert [row[2:] for row in actual] == [(6.5, n) for n in (0, 0, 3, 0, 0)] + [
        (0, n) for n in (1, 0, 0, 2, 1)
    ]


def test_estimated_percentiles_are_monotonic_and_within_error_bound(numbers, rows):
    output_columns = {column: f"{column}_estimate" for column in numbers}
    actual = (
        sketches.with_estimated_percentiles(rows, output_columns)
        .toPandas()
        .set_index("id")
        .sort_index()
    )
    for column, output_column in output_columns.items():
        assert (
            actual[output_column] - numbers[column].rank(pct=True).fillna(0)
        ).abs().max() <= sketches.PERCENTILE_ERROR
        assert actual.sort_values(column, na_position="first")[
            output_column
        ].is_monotonic_increasing


def test_estimated_quartiles_are_input_values_within_rank_tolerance(numbers, rows):
    for row in sketches.estimated_summary(rows, list(numbers)).collect():
        values = np.sort(numbers[row.column_name].dropna())
        assert row.value_count == len(values)
        if not len(values):
            assert set(row[2:]) == {None}
            continue
        assert (row.min_value, row.max_value) == (values[0], values[-1])
        for quantile, estimate in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
            within_tolerance = (
                np.abs(np.arange(1, len(values) + 1) - quantile * len(values))
                <= len(values) / 1000 + 1
            )
            assert estimate in values[within_tolerance]


def test_cardinality_is_within_tolerance_and_counts_empty_strings(spark):
    df = project(
        spark.range(200_000),
        key="string(id)",
        owner="id % 300",
        blank="''",
        none="string(NULL)",
    )
    actual = {
        row.column_name: row[1:] for row in profiling.column_cardinality(df).collect()
    }
    assert actual == {
        "key": (200_000, pytest.approx(200_000, rel=0.03)),
        "owner": (200_000, 300),
        "blank": (200_000, 1),
        "none": (0, 0),
    }
