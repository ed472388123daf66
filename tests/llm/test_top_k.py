import tracemalloc

import numpy as np
import pytest

from tablewright.llm import jobs
from tablewright.llm.cover_tree import EXPANSION_BASE, CoverTree, DualTreeSearch
from tablewright.llm.top_k import top_k_search
from tests.helpers import INF, NAN, load, explain_plan, rows


def brute_force(ids, vectors, query_indices, k):
    results = []
    for query_index in query_indices:
        scores = vectors @ vectors[query_index]
        top_indices = [i for i in np.lexsort((ids, -scores)) if i != query_index][:k]
        results += [
            (ids[query_index], rank, ids[i], scores[i])
            for rank, i in enumerate(top_indices, 1)
        ]
    return results


def test_job_matches_brute_force(spark, large_data_dir):
    embeddings_pdf = load(large_data_dir, "embeddings")
    ids = embeddings_pdf.index.to_numpy()
    vectors = np.floor(1024 * np.stack(embeddings_pdf.embedding).astype(float)).astype(
        int
    )
    expected = brute_force(ids, vectors, np.flatnonzero(ids % 100 == 0), 10)
    assert sorted(rows(jobs.nearest_embeddings(spark, large_data_dir))) == expected


@pytest.mark.parametrize("scale", [3, 1 << 29])
def test_multi_block_search_handles_ties_and_heavily_duplicated_vector(frame, scale):
    vectors = np.random.default_rng(1).integers(-scale, scale, (900, 4))
    vectors[::3] = scale
    df = frame(
        "vec_id long, embedding array<long>, id int",
        [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())],
    )
    neighbors_df = top_k_search(df.filter("vec_id % 2 = 0"), df, k=7, block_cells=1000)
    assert sorted(rows(neighbors_df)) == brute_force(
        np.arange(900), vectors, range(0, 900, 2), 7
    )


def test_pruning_clustered_data_preserves_exact_results():
    rng = np.random.default_rng(2)
    centroids = rng.normal(0, 1000, (40, 8))[rng.integers(40, size=8000)]
    vectors = (centroids + rng.normal(0, 20, (8000, 8))).astype(int)
    ids = np.arange(8000)
    query_ids = np.arange(0, 8000, 4)
    tree = CoverTree(ids, vectors)
    search = DualTreeSearch(
        CoverTree(query_ids, vectors[query_ids]), tree, 5, exclude_own=True
    )
    actual = {match for batch in search.results() for match in zip(*batch)}
    assert actual == {
        (query_id, neighbor_id, score)
        for query_id, _, neighbor_id, score in brute_force(ids, vectors, query_ids, 5)
    }
    assert search.comparisons < 0.5 * len(query_ids) * len(ids)
    for node in np.flatnonzero(tree.child_count):
        assert (
            tree.radius[tree.children([node])].max()
            <= tree.radius[node] / EXPANSION_BASE + 1e-6
        )


@pytest.mark.parametrize("width", [64, 512])
def test_uniform_data_does_not_create_one_node_per_vector(width):
    vectors = np.random.default_rng(3).normal(size=(3000, width))
    vectors = (1000 * vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(
        int
    )
    ids = np.arange(3000)
    query_ids = np.arange(0, 3000, 15)
    tree = CoverTree(ids, vectors)
    search = DualTreeSearch(
        CoverTree(query_ids, vectors[query_ids]), tree, 5, exclude_own=True
    )
    actual = sorted(match for batch in search.results() for match in zip(*batch))
    assert actual == sorted(
        (query_id, neighbor_id, score)
        for query_id, _, neighbor_id, score in brute_force(ids, vectors, query_ids, 5)
    )
    assert len(tree.size) < len(ids) / 10


def test_peak_memory_is_bounded_when_queries_tie_on_duplicate_vectors():
    queries = np.random.default_rng(4).integers(-9, 9, (200, 256))
    duplicate_vectors = np.tile(queries[0], (2000, 1))
    search = DualTreeSearch(
        CoverTree(np.arange(200), queries),
        CoverTree(np.arange(2000), duplicate_vectors),
        2,
        False,
    )
    tracemalloc.start()
    try:
        result_batches = list(search.results())
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    expected = [
        (query_id, neighbor_id, score)
        for query_id, score in enumerate(queries @ queries[0])
        for neighbor_id in (0, 1)
    ]
    assert (
        sorted(match for batch in result_batches for match in zip(*batch)) == expected
    )
    assert peak_bytes < 4 * duplicate_vectors.nbytes


def test_derived_embedding_is_computed_once_per_input(spark):
    df = spark.range(20).selectExpr(
        "id AS vec_id", "transform(array(id, -id), x -> x * 3) AS embedding"
    )
    assert (
        explain_plan(top_k_search(df.filter("vec_id < 3"), df)).count("transform(") == 2
    )


@pytest.mark.parametrize(
    "number, gaps", [("long", [None]), ("double", [None, NAN, INF, -INF])]
)
def test_invalid_rows_are_excluded_as_queries_and_candidates_in_all_blocks(
    frame, number, gaps
):
    invalid_rows = [
        (1, None),
        (4, None),
        (None, [9, 9]),
        *((vec_id, [9, invalid_value]) for vec_id in (1, 5) for invalid_value in gaps),
    ]
    schema = f"vec_id long, embedding array<{number}>"
    df = frame(schema, [(1, [1, 2]), (2, [3]), (2, [3]), (3, []), *invalid_rows])
    invalid_df = frame(schema, invalid_rows)
    assert sorted(rows(top_k_search(df, df, k=2, block_cells=2))) == [
        (1, 1, 2, 3),
        (1, 2, 2, 3),
        (2, 1, 1, 3),
        (2, 2, 3, 0),
        (3, 1, 1, 0),
        (3, 2, 2, 0),
    ]
    assert (
        rows(top_k_search(invalid_df, df)) == rows(top_k_search(df, invalid_df)) == []
    )


def test_handles_edge_case_rows_and_empty_inputs(frame):
    edge_case_rows = [
        (1, [1.0, 2.0]),
        (2, None),
        (3, [NAN, 1.0]),
        (4, [None, 1.0]),
        (5, [-INF]),
        (None, [9.0]),
        (6, [3.0]),
        (7, []),
    ]
    df = frame(
        "vec_id long, embedding array<float>",
        [*edge_case_rows, (6, [3.0]), (1, [1.0, 2.0])],
    )
    assert sorted(rows(top_k_search(df.filter("vec_id < 6"), df))) == [
        (1, 1, 6, 3.0),
        (1, 2, 6, 3.0),
        (1, 3, 7, 0.0),
    ]
    assert (
        rows(top_k_search(df.limit(0), df)) == rows(top_k_search(df, df.limit(0))) == []
    )
