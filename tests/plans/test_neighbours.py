import numpy as np
import pytest

from tablewright.plans import neighbours
from tablewright.plans.neighbours import nearest_neighbours
from tests.brute_force import find_nearest_neighbours
from tests.helpers import explain_plan, rows

RNG = np.random.default_rng(2)
POINT_CLOUDS = {
    "smooth": RNG.normal(size=(1500, 5)),
    "a grid full of ties": RNG.integers(0, 7, (1500, 3)).astype(float),
    "a third are copies": np.where(
        RNG.random((1500, 1)) < 1 / 3, 0.5, RNG.random((1500, 4))
    ),
    "far from zero, with outliers": 1e9 + RNG.standard_cauchy((1500, 3)),
}


@pytest.fixture
def search(frame):
    def run_search(queries, points, k, reach=1.0):
        input_dfs = (
            frame("id bigint, vector array<double>", enumerate(map(list, vectors)))
            for vectors in (queries, points)
        )
        result = nearest_neighbours(*input_dfs, k, reach)
        assert "Cartesian" not in explain_plan(
            result
        ) and "NestedLoop" not in explain_plan(result)
        matches_per_query = [
            matches for _, matches in sorted(rows(result), key=lambda row: row[0])
        ]
        return tuple(
            np.array(
                [[match[field] for match in matches] for matches in matches_per_query]
            )
            for field in ("id", "distance")
        )

    return run_search


@pytest.fixture
def small_cells(monkeypatch):
    """Simulate a large table by forcing many cells, most of which are searched in multiple blocks."""
    monkeypatch.setattr(neighbours, "POINTS_PER_CELL", 40)
    monkeypatch.setattr(neighbours, "POINTS_PER_SEARCH", 25)
    monkeypatch.setattr(neighbours, "QUERIES_PER_SEARCH", 100)
    monkeypatch.setattr(neighbours, "POINTS_PER_LEAF", 8)


@pytest.mark.parametrize("cloud", POINT_CLOUDS)
def test_exact_search_matches_brute_force(search, small_cells, cloud):
    queries = POINT_CLOUDS[cloud][:500]
    points = POINT_CLOUDS[cloud][500:]
    for actual, expected in zip(
        search(queries, points, 4), find_nearest_neighbours(queries, points, 4)
    ):
        np.testing.assert_array_equal(actual, expected)


def test_search_handles_k_larger_than_cell_size(search, small_cells):
    queries = POINT_CLOUDS["smooth"][:20]
    points = POINT_CLOUDS["smooth"][20:400]
    np.testing.assert_array_equal(
        search(queries, points, 90, reach=0)[0],
        find_nearest_neighbours(queries, points, 90)[0],
    )


def test_approximate_search_has_high_recall(search, small_cells):
    cloud = RNG.normal(size=(4000, 11))
    _, distances = search(
        cloud[:500], cloud[500:], 3, reach=neighbours.APPROXIMATE_REACH
    )
    assert (
        0.9
        <= (
            distances <= find_nearest_neighbours(cloud[:500], cloud[500:], 3)[1][:, -1:]
        ).mean()
        < 1
    )


def test_search_handles_fewer_than_k_points_and_zero_dimensions(search):
    assert search([[0.0]], [[3.0], [1.0]], 3)[0].tolist() == [[1, 0]]
    assert search([[]], [[], [], []], 2)[0].tolist() == [[0, 1]]
    assert search([[0.0]], [], 3)[0].size == search([], [[0.0]], 3)[0].size == 0
