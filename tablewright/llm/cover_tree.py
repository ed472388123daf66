"""Cover trees over a single block of vectors, with dual-tree maximum inner product search.

The node-pair upper bound is from Curtin and Ram, "Dual-tree fast exact max-kernel search" (2014).
"""

from collections.abc import Iterator

import numpy as np

from tablewright.llm.arrays import slice_by_size, lengths_to_offsets, ranges

LEAF_SIZE = 64
# A child's covering radius is at most its parent's divided by this factor.
EXPANSION_BASE = 1.3
# Below this average number of points per child, computing child bounds costs more than scoring the points.
MIN_CHILD_SIZE = 16
POINTS_PER_BATCH = 1024
SEEDS_PER_RESULT = 4
# Relative tolerance that prevents floating-point error from pruning a true result.
ROUNDING_TOLERANCE = 1e-10


def _batch_slices(count: int, size: int) -> Iterator[slice]:
    return (slice(start, start + size) for start in range(0, count, size))


def _build_net(
    offsets: np.ndarray, sq_dists: np.ndarray
) -> tuple[list[int], np.ndarray] | None:
    """Return well-separated centres that cover a node at the next scale, and each point's nearest centre.

    Returns None if too many centres are needed. In high dimensions, nearly every point would be its own centre.
    """
    if not sq_dists.any():
        return (
            list(range(0, len(sq_dists), LEAF_SIZE)),
            np.arange(len(sq_dists)) // LEAF_SIZE,
        )
    centres = [int(sq_dists.argmin())]
    labels = np.zeros(len(sq_dists), np.int64)
    min_sq_dists = sq_dists.copy()
    child_sq_radius = sq_dists.max() / EXPANSION_BASE**2
    while min_sq_dists[farthest := int(min_sq_dists.argmax())] >= child_sq_radius:
        if len(centres) * MIN_CHILD_SIZE >= len(sq_dists):
            return None
        new_sq_dists = sq_dists + sq_dists[farthest] - 2 * (offsets @ offsets[farthest])
        new_sq_dists[farthest] = 0
        is_closer = new_sq_dists < min_sq_dists
        labels[is_closer], min_sq_dists[is_closer] = (
            len(centres),
            new_sq_dists[is_closer],
        )
        centres.append(farthest)
    return centres, labels


class CoverTree:
    """A tree of nested balls centred on data points. Node 0 is the root, and siblings are stored contiguously.

    A leaf has at most ``LEAF_SIZE`` points, unless its points are too evenly spaced to be worth splitting.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids = ids
        self.vectors = vectors
        self.points = vectors.astype(np.float64, copy=False)
        self.norms = np.linalg.norm(self.points, axis=1)
        self.order = np.arange(len(ids))
        nodes = [(0, len(ids), 0)]
        radii = []
        first_children = []
        for start, size, centre in nodes:
            members = self.order[start : start + size]
            offsets = self.points[members] - self.points[centre]
            sq_dists = np.einsum("ij,ij->i", offsets, offsets)
            radii.append(np.sqrt(sq_dists.max()))
            first_children.append(len(nodes))
            if size > LEAF_SIZE and (net := _build_net(offsets, sq_dists)):
                centres, labels = net
                child_sizes = np.bincount(labels)
                nodes.extend(
                    zip(
                        start + lengths_to_offsets(child_sizes),
                        child_sizes,
                        members[centres],
                    )
                )
                members[:] = members[np.argsort(labels, kind="stable")]
        self.start, self.size, self.centre = np.array(nodes).T
        self.radius = np.array(radii)
        self.first_child = np.array(first_children)
        self.child_count = np.diff(self.first_child, append=len(nodes))

    def members(self, nodes) -> np.ndarray:
        """Return the indices of all points under the given nodes."""
        return self.order[ranges(self.start[nodes], self.size[nodes])]

    def children(self, nodes) -> np.ndarray:
        """Return the direct children of the given nodes."""
        return ranges(self.first_child[nodes], self.child_count[nodes])


class DualTreeSearch:
    """Top-k inner product search that traverses a query tree and a data tree together.

    ``floor`` holds a lower bound on each query's k-th best score. A data node is pruned for an entire
    query node when the pair's upper bound is below the smallest lower bound among those queries.
    ``comparisons`` counts the point-to-point inner products that pruning did not avoid.
    """

    def __init__(self, queries: CoverTree, data: CoverTree, k: int, exclude_own: bool):
        self.queries = queries
        self.data = data
        self.k = k
        self.exclude_own = exclude_own
        self.floor = np.full(len(queries.ids), -np.finfo(np.float64).max)
        self.slack = ROUNDING_TOLERANCE * queries.norms * data.norms.max()
        self.comparisons = 0

    def results(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield query ids, data ids and scores for each query's top k, in batches of up to ``LEAF_SIZE`` queries."""
        stack = [(0, np.array([0]))]
        while stack:
            node, frontier = stack.pop()
            query_idx = self.queries.members([node])
            frontier, bounds = self._descend(node, query_idx, frontier)
            if self.queries.child_count[node]:
                stack.extend(
                    (child, frontier) for child in self.queries.children([node])
                )
            else:
                yield from (
                    self._scan(query_idx[s], frontier, bounds)
                    for s in _batch_slices(len(query_idx), LEAF_SIZE)
                )

    def _descend(
        self, node: int, query_idx: np.ndarray, frontier: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Prune data nodes and expand those at least as wide as the query node. For a query leaf, expand all."""
        queries, data = self.queries, self.data
        centre = queries.centre[node]
        radius = queries.radius[node]
        min_radius = radius if queries.child_count[node] else 0
        while True:
            centres = data.centre[frontier]
            radii = data.radius[frontier]
            centre_scores = data.points[centres] @ queries.points[centre]
            self._score(
                query_idx,
                centres[np.argsort(-centre_scores)[: SEEDS_PER_RESULT * self.k]],
            )
            bounds = (
                centre_scores
                + radius * data.norms[centres]
                + radii * (queries.norms[centre] + radius)
            )
            is_candidate = bounds >= self.floor[query_idx].min()
            should_expand = (
                is_candidate & (data.child_count[frontier] > 0) & (radii >= min_radius)
            )
            if not should_expand.any():
                return frontier[is_candidate], bounds[is_candidate]
            frontier = np.concatenate(
                [
                    frontier[is_candidate & ~should_expand],
                    data.children(frontier[should_expand]),
                ]
            )

    def _score(self, query_idx: np.ndarray, data_idx: np.ndarray) -> np.ndarray:
        """Return the score matrix of queries against distinct points, tightening lower bounds where possible."""
        scores = self.queries.points[query_idx] @ self.data.points[data_idx].T
        self.comparisons += scores.size
        if self.exclude_own:
            scores[self.queries.ids[query_idx, None] == self.data.ids[data_idx]] = (
                -np.inf
            )
        if len(data_idx) >= self.k:
            self._raise_floor(
                query_idx, np.partition(scores, -self.k, axis=1)[:, -self.k]
            )
        return scores

    def _raise_floor(self, query_idx: np.ndarray, kth_scores: np.ndarray) -> None:
        self.floor[query_idx] = np.maximum(
            self.floor[query_idx], kth_scores - self.slack[query_idx]
        )

    def _scan(
        self, query_idx: np.ndarray, leaves: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Score a leaf's queries against data leaves by descending upper bound, until the rest can be pruned."""
        queries = self.queries
        data = self.data
        order = np.argsort(-bounds)
        top_k = (
            query_idx[:0],
            data.ids[:0],
            np.zeros(0, np.result_type(queries.vectors, data.vectors)),
        )
        for data_idx in self._candidates(query_idx, leaves[order], bounds[order]):
            approx_scores = self._score(query_idx, data_idx)
            rows, columns = np.nonzero(approx_scores >= self.floor[query_idx, None])
            exact_scores = self._exact(query_idx[rows], data_idx[columns])
            if exact_scores.dtype.kind == "i" and np.any(
                np.abs(approx_scores[rows, columns]) >= 2.0**63
            ):
                raise OverflowError("an inner product does not fit in 64 bits")
            matches = query_idx[rows], data.ids[data_idx[columns]], exact_scores
            top_k = self._keep_best(*map(np.concatenate, zip(top_k, matches)))
        return queries.ids[top_k[0]], top_k[1], top_k[2]

    def _candidates(
        self, query_idx: np.ndarray, leaves: np.ndarray, bounds: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield leaf points in bounded batches while the descending upper bounds meet any query's lower bound."""
        for leaf_batch in slice_by_size(self.data.size[leaves], POINTS_PER_BATCH):
            data_idx = self.data.members(
                leaves[leaf_batch][bounds[leaf_batch] >= self.floor[query_idx].min()]
            )
            if not len(data_idx):
                break
            yield from (
                data_idx[batch]
                for batch in _batch_slices(len(data_idx), POINTS_PER_BATCH)
            )

    def _exact(self, query_idx: np.ndarray, data_idx: np.ndarray) -> np.ndarray:
        """Score each pair in the vectors' original dtype. Runs in batches because ties can produce many pairs."""
        scores = np.zeros(
            len(data_idx), np.result_type(self.queries.vectors, self.data.vectors)
        )
        for batch in _batch_slices(len(data_idx), POINTS_PER_BATCH):
            scores[batch] = (
                self.queries.vectors[query_idx[batch]]
                * self.data.vectors[data_idx[batch]]
            ).sum(axis=1)
        return scores

    def _keep_best(
        self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        order = np.lexsort((ids, -scores, query_idx))
        rank = np.arange(len(order)) - np.searchsorted(
            query_idx[order], query_idx[order]
        )
        kth_idx = order[rank == self.k - 1]
        top_k_idx = order[rank < self.k]
        self._raise_floor(query_idx[kth_idx], scores[kth_idx])
        return query_idx[top_k_idx], ids[top_k_idx], scores[top_k_idx]
