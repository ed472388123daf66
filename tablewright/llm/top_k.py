"""Exact top-k search by inner product."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tablewright.functions.expressions import column
from tablewright.llm.cover_tree import CoverTree, DualTreeSearch

BLOCK_CELLS = 1 << 20


def top_k_search(
    queries: DataFrame,
    data: DataFrame,
    k: int = 10,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    exclude_own: bool = True,
    block_cells: int = BLOCK_CELLS,
) -> DataFrame:
    """Return the top ``k`` inner products per query as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both tables are hash-partitioned by id into blocks of about ``block_cells`` vector elements, so duplicate
    vectors do not cause skew. Each pair of query and data blocks is indexed in cover trees for a dual-tree
    search. Only ``k`` rows per query and data block are shuffled again, and nothing is broadcast.

    - Scores are exact longs if both tables hold integers, and doubles otherwise.
    - Ties are broken by the smaller id. With fewer than ``k`` candidates, all are returned.
    - With ``exclude_own``, data rows with the same id as the query are excluded.
    - A row is ignored if its id or vector is null, or an element is null or not finite.
    - Shorter vectors are zero-padded.
    - Data rows are not deduplicated. Queries with the same id share one ranking.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    element_types = [
        df.select(column(vector_col)).schema[0].dataType.elementType
        for df in (queries, data)
    ]
    numeric_type = (
        "long"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    queries, data = (
        _prepare_vectors(df, id_col, vector_col, numeric_type) for df in (queries, data)
    )
    queries = queries.distinct()

    num_query_blocks = _block_count(queries, block_cells)
    parallelism = data.sparkSession.sparkContext.defaultParallelism
    num_data_blocks = max(
        _block_count(data, block_cells), parallelism // num_query_blocks
    )

    def search_block_pair(query_block: pa.Table, data_block: pa.Table) -> pa.Table:
        matches = []
        if query_block.num_rows and data_block.num_rows:
            matches = list(
                DualTreeSearch(
                    *_build_cover_trees(query_block, data_block), k, exclude_own
                ).results()
            )
        empty_result = (
            np.zeros(0, np.int64),
            np.zeros(0, np.int64),
            np.zeros(0, "i8" if numeric_type == "long" else "f8"),
        )
        return pa.table(
            [np.concatenate(chunks) for chunks in zip(empty_result, *matches)],
            ["query_id", "vec_id", "score"],
        )

    block_keys = "query_block", "data_block"
    grouped_queries = _assign_and_replicate_blocks(
        queries, "query_block", num_query_blocks, "data_block", num_data_blocks
    ).groupBy(*block_keys)
    grouped_data = _assign_and_replicate_blocks(
        data, "data_block", num_data_blocks, "query_block", num_query_blocks
    ).groupBy(*block_keys)
    candidates_df = grouped_queries.cogroup(grouped_data).applyInArrow(
        search_block_pair, f"query_id long, vec_id long, score {numeric_type}"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(F.col("rank") <= k)


def _prepare_vectors(
    df: DataFrame, id_col: str, vector_col: str, numeric_type: str
) -> DataFrame:
    """Drop rows with a null ``id``, and set ``vector`` to null unless all its elements are finite.

    Filtering on the vector instead would evaluate it twice when the caller derives it from other columns.
    """
    vectors_df = df.select(
        column(id_col).cast("long").alias("id"),
        column(vector_col).cast(f"array<{numeric_type}>").alias("vector"),
    )
    # A null element makes this condition null, which F.when treats as false.
    all_finite = ~F.arrays_overlap(
        F.col("vector").cast("array<double>"), F.lit([math.nan, math.inf, -math.inf])
    )
    return vectors_df.filter(F.col("id").isNotNull()).withColumn(
        "vector", F.when(all_finite, F.col("vector"))
    )


def _block_count(df: DataFrame, block_cells: int) -> int:
    num_vectors, max_dim = df.agg(
        F.count("vector"), F.max(F.array_size("vector"))
    ).first()
    return max(1, math.ceil(num_vectors * (max_dim or 1) / block_cells))


def _assign_and_replicate_blocks(
    df: DataFrame,
    block_col: str,
    num_blocks: int,
    other_block_col: str,
    num_other_blocks: int,
) -> DataFrame:
    """Hash each row with a non-null vector to a block, and replicate it once per block of the other table."""
    block_id = F.pmod(F.xxhash64("id"), F.lit(num_blocks)).cast("int")
    other_block_ids = F.when(
        F.col("vector").isNotNull(), F.sequence(F.lit(0), F.lit(num_other_blocks - 1))
    )
    return df.select(
        "*",
        block_id.alias(block_col),
        F.explode(other_block_ids).alias(other_block_col),
    )


def _build_cover_trees(*blocks: pa.Table) -> list[CoverTree]:
    """Build a cover tree for each block, zero-padding all vectors to the same dimension."""
    vectors_by_block = [block["vector"].combine_chunks() for block in blocks]
    lengths_by_block = [
        vectors.value_lengths().to_numpy() for vectors in vectors_by_block
    ]
    max_dim = max(lengths.max() for lengths in lengths_by_block)
    trees = []
    for block, vectors, lengths in zip(blocks, vectors_by_block, lengths_by_block):
        flat_values = vectors.flatten().to_numpy()
        matrix = np.zeros((len(vectors), max_dim), flat_values.dtype)
        matrix[np.arange(max_dim) < lengths[:, None]] = flat_values
        trees.append(CoverTree(block["id"].to_numpy(), matrix))
    return trees
