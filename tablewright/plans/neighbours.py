"""A k-nearest-neighbour join that uses spatial partitioning to compare each query only with nearby points.

A k-d tree partitions the space into cells of a few thousand points. Each query first searches its own cell,
which bounds the distance to its k-th neighbour. It then probes the other cells in rounds, nearest first,
pruning those whose bounding box lies beyond the current bound. Within a cell, each task prunes further
using the bounding boxes of small leaves, and emits only the ids and distances of its top k candidates.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from tablewright.functions.expressions import collection_literal
from tablewright.functions.randomness import uniform
from tablewright.plans.blocks import to_matrix, vector_expr
from tablewright.plans.bounded import collect_bounded
from tablewright.plans.parallel import map_concurrently
from tablewright.plans.storage import materialize

# The ``reach`` for approximate searches, which may miss a few percent of the true neighbours.
APPROXIMATE_REACH = 0.5

POINTS_PER_CELL = 4096
MIN_DEPTH = 2
MAX_DEPTH = 15
# The rank at which each search round starts, with a query's other cells ranked by distance.
ROUND_STARTS = (0, 7, 63)
SAMPLES_PER_CELL = 16
# Cells with more points or queries than these limits are split across several tasks.
POINTS_PER_SEARCH = 8192
QUERIES_PER_SEARCH = 16384
MIN_QUERIES_PER_SEARCH = 128
POINTS_PER_LEAF = 128
VISITS_PER_ROUTING = 1 << 17
MIN_COMPARISONS_PER_TASK = 1 << 22
MAX_COMPARISONS_PER_TASK = 1 << 32


@dataclass(frozen=True)
class _Cells:
    """An array-backed k-d tree: node i splits ``axis[i]`` at ``cut[i]`` into nodes 2i and 2i + 1.

    ``low`` and ``high`` hold each node's bounds along its split axis.
    """

    depth: int
    axis: np.ndarray
    cut: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def dividing(cls, sample: np.ndarray, depth: int) -> "_Cells":
        cell_count = 1 << depth
        tree = cls(
            depth,
            np.zeros(cell_count, int),
            np.zeros(cell_count),
            np.zeros(cell_count),
            np.zeros(cell_count),
        )
        stack = [(1, sample, {})]
        while stack:
            node, points, bounds = stack.pop()
            if node >= cell_count:
                continue
            axis = int(points.var(axis=0).argmax()) if len(points) else 0
            low, high = bounds.get(axis, (-np.inf, np.inf))
            values, counts = np.unique(points[:, axis], return_counts=True)
            split = high
            if len(values) > 1:
                split_idx = np.abs(counts.cumsum()[:-1] - len(points) / 2).argmin()
                split = values[split_idx] / 2 + values[split_idx + 1] / 2
            tree.axis[node], tree.cut[node], tree.low[node], tree.high[node] = (
                axis,
                split,
                low,
                high,
            )
            is_right = points[:, axis] > split
            stack.append((2 * node, points[~is_right], bounds | {axis: (low, split)}))
            stack.append(
                (2 * node + 1, points[is_right], bounds | {axis: (split, high)})
            )
        return tree

    def home(self, vectors: np.ndarray) -> np.ndarray:
        """Return the id of the cell containing each vector."""
        rows = np.arange(len(vectors))
        node = np.ones(len(vectors), np.int32)
        for _ in range(self.depth):
            node = 2 * node + (vectors[rows, self.axis[node]] > self.cut[node])
        return node - (1 << self.depth)

    def within(
        self, vectors: np.ndarray, radius: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return paired vector indices and cell ids for cells within each vector's radius, excluding its own."""
        rows = np.arange(len(vectors))
        node = np.ones(len(vectors), np.int32)
        sq_dist = np.zeros(len(vectors))
        max_sq_dist = radius**2 * (1 + 1e-9)
        for _ in range(self.depth):
            x = vectors[rows, self.axis[node]]
            split = self.cut[node]
            offset = x - np.clip(x, self.low[node], self.high[node])
            far_sq_dist = sq_dist - offset**2 + (x - split) ** 2
            crosses_split = np.isfinite(split) & (far_sq_dist <= max_sq_dist[rows])
            near_child = 2 * node + (x > split)
            rows = np.concatenate([rows, rows[crosses_split]])
            node = np.concatenate([near_child, near_child[crosses_split] ^ 1])
            sq_dist = np.concatenate([sq_dist, far_sq_dist[crosses_split]])
        return rows[len(vectors) :], node[len(vectors) :] - (1 << self.depth)


@dataclass(frozen=True)
class _Boxes:
    """The point count and axis-aligned bounding box of each cell."""

    sizes: dict[int, int]
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def around(
        cls, indexed_points: DataFrame, cell_count: int, n_dims: int
    ) -> "_Boxes":
        bound_exprs = [
            F.expr(vector_expr([f"{agg}(vector[{i}])" for i in range(n_dims)]))
            for agg in ("min", "max")
        ]
        boxes = cls(
            {},
            np.full((cell_count, n_dims), np.inf),
            np.full((cell_count, n_dims), np.inf),
        )
        cell_stats_df = indexed_points.groupBy("cell").agg(F.count("*"), *bound_exprs)
        for cell, size, low, high in collect_bounded(
            cell_stats_df, cell_count, "cells"
        ):
            boxes.sizes[cell], boxes.low[cell], boxes.high[cell] = size, low, high
        return boxes


def _distances_to_box(
    vectors: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """Return a lower bound on each vector's distance to any point in the box, allowing for rounding error."""
    offsets = vectors - np.clip(vectors, low, high)
    return np.sqrt(np.einsum("ij,ij->i", offsets, offsets)) * (1 - 1e-9)


def nearest_neighbours(
    queries: DataFrame,
    points: DataFrame,
    k: int,
    reach: float = 1.0,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Find the k nearest points to each query by Euclidean distance, breaking ties by lowest id.

    Both inputs need a unique ``id`` and a ``vector`` of finite doubles. The result has the query's
    ``id`` and ``neighbours``: structs of ``distance``, the point's ``id`` and its ``carry`` columns,
    nearest first. The result is empty if there are no points.

    The search is exact when ``reach`` is 1. Smaller values skip cells beyond that fraction of the initial
    distance bound, which saves most of the work in high dimensions at a small cost in recall.
    """
    if k < 1 or not 0 <= reach <= 1:
        raise ValueError("k must be positive and reach between 0 and 1")
    # Among duplicate vectors, only the k lowest ids can be selected. Spark applies this limit before the shuffle.
    duplicate_rank = F.row_number().over(
        Window.partitionBy("digest", "vector").orderBy("id")
    )
    ranked_df = points.withColumn("digest", F.xxhash64("vector")).withColumn(
        "copy", duplicate_rank
    )
    points = materialize(ranked_df.filter(F.col("copy") <= k).drop("digest", "copy"))
    queries = queries.selectExpr("id", "vector", "DOUBLE('inf') AS radius")

    tree, n_dims = _plan_cells(points)
    cell_udf = F.arrow_udf(
        lambda vectors: pa.array(tree.home(to_matrix(vectors)), pa.int32()), "int"
    )
    indexed_points, queries = map_concurrently(
        points.sparkSession,
        lambda df: materialize(df.withColumn("cell", cell_udf("vector"))),
        (points, queries),
    )
    cell_count = 1 << tree.depth
    boxes = _Boxes.around(indexed_points, cell_count, n_dims)

    top_k_df = _merge_top_k(
        _search_cells(queries, indexed_points, boxes.sizes, k, carry), k
    )
    for start, stop in pairwise(
        [*(start for start in ROUND_STARTS if start < cell_count - 1), cell_count]
    ):
        top_k_df = materialize(top_k_df)
        bounds_df = top_k_df.selectExpr(
            "id", f"get(neighbours, {k - 1}).distance AS bound"
        )
        joined_df = queries.join(bounds_df, "id", "left").withColumn(
            "radius", F.coalesce("bound", "radius")
        )
        queries = materialize(
            joined_df.selectExpr(
                "id", "vector", "radius", "first" if start else "radius AS first"
            )
        )
        routed_queries = _route_to_candidate_cells(
            queries, tree, boxes, reach, range(start, stop)
        )
        candidates_df = _search_cells(
            routed_queries, indexed_points, boxes.sizes, k, carry
        )
        top_k_df = _merge_top_k(
            top_k_df.selectExpr("id AS query", "inline(neighbours)").unionByName(
                candidates_df
            ),
            k,
        )
    return top_k_df


def _plan_cells(points: DataFrame) -> tuple[_Cells, int]:
    """Build a k-d tree from a sample of the points and return it with the number of dimensions."""
    n_points = max(points.count(), 1)
    depth = min(
        max(math.ceil(math.log2(n_points / POINTS_PER_CELL)), MIN_DEPTH), MAX_DEPTH
    )
    target_size = SAMPLES_PER_CELL << max(depth, 4)
    sample_df = points.filter(
        f"{uniform(['id'], 0, 'cells')} < {target_size / n_points}D"
    ).select("vector")
    sample = np.array(
        sorted(
            row.vector
            for row in collect_bounded(sample_df, 2 * target_size, "sampled points")
        )
    )
    return _Cells.dividing(sample, depth if sample.size else 0), sample.shape[-1]


def _collect_cell_sizes(df: DataFrame) -> dict[int, int]:
    return dict(collect_bounded(df.groupBy("cell").count(), 1 << MAX_DEPTH, "cells"))


def _route_to_candidate_cells(
    queries: DataFrame, tree: _Cells, boxes: _Boxes, reach: float, ranks: range
) -> DataFrame:
    """Emit one row per query and cell, for cells whose rank is in ``ranks`` and that may hold a nearer point.

    Cells within ``reach`` times the ``first`` bound are ranked by distance, so ranks are stable across rounds.
    """
    step = max(VISITS_PER_ROUTING >> tree.depth, 1)

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch.slice(start, step)
            for batch in batches
            for start in range(0, batch.num_rows, step)
        ):
            vectors = to_matrix(chunk["vector"])
            initial_radius = chunk["first"].to_numpy().copy()
            initial_radius[np.isfinite(initial_radius)] *= reach
            rows, cell_ids = tree.within(vectors, initial_radius)
            box_distances = _distances_to_box(
                vectors[rows], boxes.low[cell_ids], boxes.high[cell_ids]
            )
            order = np.lexsort((cell_ids, box_distances, rows))
            cell_rank = np.arange(len(order)) - np.searchsorted(
                rows[order], rows[order]
            )
            selected = order[(cell_rank >= ranks.start) & (cell_rank < ranks.stop)]
            selected = selected[
                box_distances[selected] <= chunk["radius"].to_numpy()[rows[selected]]
            ]
            yield chunk.take(rows[selected]).append_column(
                "cell", pa.array(cell_ids[selected], pa.int32())
            )

    return queries.mapInArrow(
        route_batches, StructType([*queries.schema, StructField("cell", IntegerType())])
    )


def _search_cells(
    queries: DataFrame,
    points: DataFrame,
    sizes: dict[int, int],
    k: int,
    carry: Sequence[str],
) -> DataFrame:
    """Find the k nearest points within each query's radius, for each point block of its assigned cell."""
    query_counts = _collect_cell_sizes(queries)
    cell_count = max([0, *sizes, *query_counts]) + 1

    def count_blocks(counts: dict[int, int], block_size: int) -> Column:
        block_counts = [
            max(math.ceil(counts.get(cell, 0) / block_size), 1)
            for cell in range(cell_count)
        ]
        return F.coalesce(
            F.get(collection_literal(block_counts, "array<int>"), F.col("cell")),
            F.lit(1),
        )

    def group_by_block(
        df: DataFrame,
        block_col: str,
        n_blocks: Column,
        other_block_col: str,
        n_other_blocks: Column,
    ):
        salted_df = df.withColumn(block_col, F.pmod(F.hash("id"), n_blocks))
        replicated_df = salted_df.withColumn(
            other_block_col, F.explode(F.sequence(F.lit(0), n_other_blocks - 1))
        )
        return replicated_df.repartition(n_tasks, *block_keys).groupBy(*block_keys)

    def search_block(query_table: pa.Table, point_table: pa.Table) -> pa.Table:
        point_table = point_table.sort_by("id")
        query_idx, point_idx, distances = _find_local_neighbours(
            to_matrix(query_table["vector"]),
            query_table["radius"].to_numpy(),
            to_matrix(point_table["vector"]),
            k,
        )
        neighbour_cols = {
            name: point_table[name].take(point_idx) for name in ("id", *carry)
        }
        return pa.table(
            {"query": query_table["id"].take(query_idx), "distance": distances}
            | neighbour_cols
        )

    n_cores = queries.sparkSession.sparkContext.defaultParallelism
    n_tasks = _task_count(query_counts, sizes, n_cores)
    block_keys = ("cell", "query_block", "point_block")
    queries_per_block = min(
        max(sum(query_counts.values()) // n_tasks, MIN_QUERIES_PER_SEARCH),
        QUERIES_PER_SEARCH,
    )
    query_blocks = count_blocks(query_counts, queries_per_block)
    point_blocks = count_blocks(sizes, POINTS_PER_SEARCH)
    fields = [
        StructField("query", queries.schema["id"].dataType),
        StructField("distance", DoubleType()),
    ]
    return (
        group_by_block(
            queries, "query_block", query_blocks, "point_block", point_blocks
        )
        .cogroup(
            group_by_block(
                points, "point_block", point_blocks, "query_block", query_blocks
            )
        )
        .applyInArrow(
            search_block,
            StructType(fields + [points.schema[name] for name in ("id", *carry)]),
        )
    )


def _task_count(
    query_counts: dict[int, int], sizes: dict[int, int], n_cores: int
) -> int:
    """Derive the task count from the number of comparisons, which Spark cannot infer from the shuffle size."""
    comparisons = sum(
        count * sizes.get(cell, 0) for cell, count in query_counts.items()
    )
    return max(
        comparisons // MAX_COMPARISONS_PER_TASK,
        min(comparisons // MIN_COMPARISONS_PER_TASK, 2 * n_cores),
        1,
    )


def _find_local_neighbours(
    queries: np.ndarray, radius: np.ndarray, points: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return query indices, point indices and distances for the k nearest points to each query.

    Each query searches its nearest leaf first to tighten its radius, then only the leaves within that radius.
    """
    candidates = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
    if len(points) and len(queries):
        leaves = list(_split_into_leaves(points, np.arange(len(points))))
        radius = radius.copy()
        boxes = (
            (points[leaf].min(axis=0), points[leaf].max(axis=0)) for leaf in leaves
        )
        box_distances = np.array([_distances_to_box(queries, *box) for box in boxes])
        is_nearest = box_distances.argmin(axis=0) == np.arange(len(leaves))[:, None]
        for pass_mask in (is_nearest, ~is_nearest):
            for leaf, box_distance, query_mask in zip(leaves, box_distances, pass_mask):
                active_idx = np.flatnonzero(query_mask & (box_distance <= radius))
                query_idx, point_idx, distances = _search_leaf(
                    queries[active_idx], radius[active_idx], points[leaf], k
                )
                candidates.append((active_idx[query_idx], leaf[point_idx], distances))
                is_kth = (
                    np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx)
                    == k - 1
                )
                radius[active_idx[query_idx[is_kth]]] = distances[is_kth]
    return _keep_nearest(*map(np.concatenate, zip(*candidates)), k)


def _split_into_leaves(points: np.ndarray, members: np.ndarray) -> Iterator[np.ndarray]:
    """Recursively bisect ``members`` along the highest-variance axis and yield each leaf's sorted indices."""
    if len(members) <= POINTS_PER_LEAF or not points.shape[1]:
        yield np.sort(members)
        return
    sorted_members = members[
        points[members, points[members].var(axis=0).argmax()].argsort()
    ]
    for half in np.array_split(sorted_members, 2):
        yield from _split_into_leaves(points, half)


def _search_leaf(
    queries: np.ndarray, radius: np.ndarray, points: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Prefilter points with a fast but inexact matrix product plus an error margin, then rank by exact distance."""
    centroid = points.mean(axis=0)
    centred_queries = queries - centroid
    centred_points = points - centroid
    point_sq_norms = (centred_points**2).sum(axis=1)
    query_sq_norms = (centred_queries**2).sum(axis=1)
    scores = (-2 * centred_queries) @ centred_points.T
    scores += point_sq_norms
    threshold = radius**2 - query_sq_norms
    kth = min(k, len(points)) - 1
    is_unbounded = np.isinf(threshold)
    threshold[is_unbounded] = np.partition(scores[is_unbounded], kth, axis=1)[:, kth]
    query_idx, point_idx = np.nonzero(
        scores <= (threshold + 1e-12 * (query_sq_norms + np.abs(threshold)))[:, None]
    )
    return _keep_nearest(
        query_idx,
        point_idx,
        np.sqrt(((queries[query_idx] - points[point_idx]) ** 2).sum(axis=1)),
        k,
    )


def _keep_nearest(
    query_idx: np.ndarray, point_idx: np.ndarray, distances: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    order = np.lexsort((point_idx, distances, query_idx))
    order = order[
        np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order]) < k
    ]
    return query_idx[order], point_idx[order], distances[order]


def _merge_top_k(candidates_df: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("query").orderBy("distance", "id"))
    neighbour = F.struct(*(name for name in candidates_df.columns if name != "query"))
    top_k_df = candidates_df.withColumn("place", rank).filter(F.col("place") <= k)
    return (
        top_k_df.groupBy("query")
        .agg(F.sort_array(F.collect_list(neighbour)))
        .toDF("id", "neighbours")
    )
