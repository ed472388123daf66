"""Aggregation of small matrices over all rows of a table: covariances, gradients, Hessians.

With d features these have d * d entries, far too many for one SQL aggregate each. Instead, each task
reads its rows as Arrow batches, multiplies them with NumPy and returns one partial sum.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.plans.parallel import partition_count
from tablewright.plans.storage import cached

# Partial sums with up to this many values in total are collected directly, avoiding an extra shuffle.
MAX_DIRECT_CELLS = 1 << 21


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column of equal-length arrays to a matrix, with NaN for null elements."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert the rows of a matrix to an Arrow column of arrays."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def vector_expr(expressions: Sequence[str]) -> str:
    """Return SQL that combines the expressions into an array of doubles."""
    return f"CAST(array({', '.join(f'DOUBLE({sql})' for sql in expressions)}) AS ARRAY<DOUBLE>)"


@dataclass(frozen=True)
class MatrixBlocks:
    """A DataFrame with a single array column, processed as row blocks of a matrix."""

    vectors: DataFrame
    partitions: int | None = None

    def total(
        self, block_fn: Callable[[np.ndarray], np.ndarray], size: int
    ) -> np.ndarray:
        """Reduce each block of rows to ``size`` values with ``block_fn`` and sum the results."""
        return self.total_by_task(
            lambda blocks: sum(map(block_fn, blocks), np.zeros(size)), size
        )

    def total_by_task(
        self, partition_fn: Callable[[Iterator[np.ndarray]], np.ndarray], size: int
    ) -> np.ndarray:
        """Like ``total``, but ``partition_fn`` receives an iterator over all blocks in a partition."""

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = partition_fn(
                to_matrix(batch.column(0)) for batch in batches if batch.num_rows
            )
            yield pa.record_batch([from_matrix(sums.reshape(1, size))], ["sums"])

        partial_sums_df = self.vectors.mapInArrow(
            aggregate_partition, "sums array<double>"
        )
        result = np.zeros(size)
        if self.partitions is not None and self.partitions * size <= MAX_DIRECT_CELLS:
            for (sums,) in partial_sums_df.collect():
                result += sums
        else:
            for position, value in (
                partial_sums_df.select(F.posexplode("sums"))
                .groupBy("pos")
                .sum("col")
                .collect()
            ):
                result[position] = value
        return result


def to_matrix_blocks(df: DataFrame, expressions: Sequence[str]) -> MatrixBlocks:
    """Project the expressions into uncached matrix blocks for a single pass."""
    return MatrixBlocks(df.selectExpr(f"{vector_expr(expressions)} AS vector"))


@contextmanager
def cached_blocks(df: DataFrame, expressions: Sequence[str]) -> Iterator[MatrixBlocks]:
    """Project the expressions into matrix blocks and cache them for repeated passes."""
    with cached(to_matrix_blocks(df, expressions).vectors) as vectors:
        yield MatrixBlocks(vectors, partition_count(vectors))
