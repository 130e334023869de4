"""Tests comparing vantage-point tree search with brute-force nearest-neighbour search."""

import math

import numpy as np
import pytest

from lotwise.llm.neighbours import (
    build_index,
    find_nearest_neighbours,
    recall,
    tune_relaxation,
)
from lotwise.llm.vantage_tree import KnnSearch, VantageTree, build_tree_layout
from lotwise.sources.tables import literal_table
from tests.llm.brute_force import exact_neighbours
from tests.llm.samples import with_conflicting_columns
from tests.support.compare import assert_same_rows


def make_embeddings(spark, rows):
    return literal_table(spark, rows, "vec_id long, embedding array<double>")


def search(points, query_ids, relaxation):
    order, inner, outer = build_tree_layout(points)
    return KnnSearch(
        VantageTree(order, points[order], inner, outer),
        query_ids,
        points[query_ids],
        10,
        relaxation,
    )


def test_unrelaxed_search_is_exact_with_ties_and_many_duplicate_vectors(spark):
    points = np.random.default_rng(0).integers(1, 9, (1_500, 3)).astype(float)
    points[::3] = points[0]
    df = make_embeddings(spark, enumerate(points.tolist()))
    actual = find_nearest_neighbours(
        build_index(df, shard_rows=400), df.where("vec_id % 100 = 0"), block_rows=6
    )
    assert_same_rows(actual, list(exact_neighbours(points, range(0, 1_500, 100))))


def test_relaxed_search_maintains_recall_in_high_dimensions(spark):
    points = np.random.default_rng(1).normal(size=(8_000, 64))
    df = make_embeddings(spark, enumerate(points.tolist()))
    exact = list(exact_neighbours(points, range(0, 8_000, 100)))
    index = build_index(df)
    relaxation = tune_relaxation(index, df.where("vec_id % 100 = 1"))
    actual = find_nearest_neighbours(
        index, df.where("vec_id % 100 = 0"), relaxation=relaxation
    )
    assert (
        relaxation > 1
        and recall(actual, literal_table(spark, exact, actual.schema)) >= 0.9
    )


def test_relaxation_reduces_comparisons_within_approximation_bound():
    points = np.random.default_rng(2).normal(size=(8_000, 4))
    query_ids = np.arange(50)
    exact = search(points, query_ids, 1)
    relaxed = search(points, query_ids, 3)
    assert exact.ids.ravel().tolist() == [
        row[2] for row in exact_neighbours(points, query_ids)
    ]
    assert (
        relaxed.comparisons
        < 0.7 * exact.comparisons
        < 0.2 * len(points) * len(query_ids)
    )
    assert (relaxed.distances <= 3 * exact.distances).all()


@pytest.mark.parametrize("size", [11, 64, 65, 130, 1_000])
def test_no_point_is_missed_or_compared_twice(size):
    points = np.random.default_rng(size).integers(0, 3, (size, 32)).astype(float)
    query_ids = np.arange(11)
    actual = search(points, query_ids, 1)
    assert actual.ids.ravel().tolist() == [
        row[2] for row in exact_neighbours(points, query_ids)
    ]
    assert actual.comparisons <= size * len(query_ids)


def test_results_for_duplicate_query_ids_are_merged_across_blocks(spark):
    index = build_index(
        make_embeddings(spark, [(i, [10.0 * i]) for i in range(1, 7)]), shard_rows=2
    )
    queries_df = make_embeddings(spark, [(0, [10.25 * i]) for i in range(1, 7)])
    actual = find_nearest_neighbours(index, queries_df, k=3, block_rows=2)
    assert_same_rows(actual, [(0, 1, 1, 0.25), (0, 2, 2, 0.5), (0, 3, 3, 0.75)])


def test_tuning_cleans_up_scratch_tables(spark, own_scratch):
    df = make_embeddings(spark, [(1, [1.0]), (2, [2.0])])
    index = build_index(df)
    paths_before = set(own_scratch.iterdir())
    tune_relaxation(index, df)
    assert set(own_scratch.iterdir()) == paths_before


def test_ignores_invalid_and_duplicate_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [4.0, 4.0]),
        (2, [4.0, 4.0]),
        (3, [1.0, 1.0, 1.0]),
        (4, [1.0, 1.0, 3.0]),
    ]
    rows = [
        *valid_rows,
        (5, [2.0]),
        (None, [1.0, 1.0]),
        *enumerate(invalid_vectors, 10),
    ]
    df = with_conflicting_columns(make_embeddings(spark, rows))
    actual = find_nearest_neighbours(build_index(df), df)
    assert_same_rows(
        actual, [(1, 1, 2, 5.0), (2, 1, 1, 5.0), (3, 1, 4, 2.0), (4, 1, 3, 2.0)]
    )


def test_handles_empty_inputs_and_rejects_invalid_relaxation(spark):
    empty_df = make_embeddings(spark, [])
    single_row_df = make_embeddings(spark, [(1, [1.0])])
    assert find_nearest_neighbours(build_index(empty_df), single_row_df).collect() == []
    assert (
        find_nearest_neighbours(index := build_index(single_row_df), empty_df).collect()
        == []
    )
    assert tune_relaxation(index, empty_df) == 1
    with pytest.raises(ValueError):
        find_nearest_neighbours(index, single_row_df, relaxation=0.5)
