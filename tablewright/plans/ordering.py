"""Global row numbers and cumulative counts, computed without moving a whole group into one task."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions.expressions import column, collection_literal
from tablewright.plans.storage import materialize

CHUNK = "_chunk"
ROWS_PER_CHUNK = 500_000
CHUNKS_PER_CORE = 4
MAX_CHUNKS = 65_536
SAMPLES_PER_CHUNK = 8

# ``monotonically_increasing_id`` stores the position within a partition in its lower 33 bits.
_POSITION_BITS = 33


def number_rows(
    df: DataFrame, order: Sequence[str | Column], name: str
) -> tuple[DataFrame, int]:
    """Add consecutive zero-based row numbers in the given order. Return the DataFrame and its row count.

    The data is range-sorted and materialized so that row positions are stable; only partition
    sizes are collected to the driver. Ties are numbered in arbitrary order, and a large group
    of ties is split across tasks by source partition.
    """
    sort_keys = [column(key) if isinstance(key, str) else key for key in order]
    sorted_df = (
        df.withColumn("_origin", F.spark_partition_id())
        .orderBy(*sort_keys, "_origin")
        .drop("_origin")
    )
    indexed_df = materialize(
        sorted_df.withColumn(name, F.monotonically_increasing_id())
    )

    partition_id = F.shiftright(column(name), _POSITION_BITS).cast("int")
    sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate(
            (sizes.get(i, 0) for i in range(max(sizes, default=0) + 1)), initial=0
        )
    )
    row_number = collection_literal(offsets, "array<bigint>")[partition_id] + column(
        name
    ) % (1 << _POSITION_BITS)
    return indexed_df.withColumn(name, row_number), offsets[-1]


def binary_search(
    df: DataFrame, name: str, count: int, exceeds_bound: Callable[[Column], Column]
) -> DataFrame:
    """Add a column counting how many of the ``count`` sorted boundaries each row exceeds.

    ``exceeds_bound`` compares the row with the boundary at an index, and returns null if out of range.
    Each search step is one projection, which Spark compiles; a loop in SQL would be interpreted.
    """
    position = F.col(name)
    df = df.withColumn(name, F.lit(0))
    for level in reversed(range(count.bit_length())):
        stride = 1 << level
        df = df.withColumn(
            name,
            F.when(exceeds_bound(position + stride - 1), position + stride).otherwise(
                position
            ),
        )
    # This term is always zero, but Spark treats it as non-deterministic. That blocks predicate
    # pushdown through the projections, each of which would double the size of the predicate.
    return df.withColumn(name, position + F.least(F.spark_partition_id(), F.lit(0)))


@dataclass(frozen=True)
class ChunkBoundaries:
    """Range boundaries that split a sort order into chunks of roughly equal size.

    Chunk ``i`` covers the range ``(cuts[i - 1], cuts[i]]``. A row's chunk depends only on its
    values, so it is deterministic across passes and task retries. The sample used to choose
    the boundaries affects only how balanced the chunks are, never the results.

    ``cuts`` is a single-row DataFrame holding the sorted boundary array. It is read as a scalar
    subquery because inlining thousands of keys as a literal would slow down query planning.
    """

    order: tuple[str, ...]
    cuts: DataFrame
    cut_count: int

    @property
    def key(self) -> Column:
        """The row's sort key, as a struct that can be compared with a boundary."""
        return F.struct(*map(column, self.order))

    def cut(self, position: Column) -> Column:
        """Return the inclusive upper bound of the chunk at ``position``, or null for the last chunk."""
        return F.get(self.cuts.scalar(), position)

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the ``CHUNK`` column."""
        keyed_df = df.withColumn("_key", self.key)
        return binary_search(
            keyed_df, CHUNK, self.cut_count, lambda i: F.col("_key") > self.cut(i)
        ).drop("_key")


def plan_chunks(df: DataFrame, order: Sequence[str]) -> ChunkBoundaries:
    """Choose distinct chunk boundaries from a sample of bounded size. Nulls sort first."""
    spark, num_rows = df.sparkSession, df.count()
    num_chunks = min(
        max(
            num_rows // ROWS_PER_CHUNK,
            CHUNKS_PER_CORE * spark.sparkContext.defaultParallelism,
        ),
        MAX_CHUNKS,
    )
    sample_size = num_chunks * SAMPLES_PER_CHUNK
    keys_df = df.select(F.struct(*map(column, order)).alias("key"))
    sample_df = keys_df.sample(
        fraction=min(1.0, sample_size / max(num_rows, 1)), seed=0
    ).limit(2 * sample_size)

    cuts_sql = f"filter(sort_array(collect_list(key)), (cut, i) -> (i + 1) % {SAMPLES_PER_CHUNK} = 0) AS cuts"
    cuts_df = sample_df.selectExpr(cuts_sql).selectExpr(
        "filter(cuts, (cut, i) -> NOT cut <=> get(cuts, i - 1)) AS cuts"
    )
    cuts = cuts_df.toArrow()
    return ChunkBoundaries(
        tuple(order), spark.createDataFrame(cuts, cuts_df.schema), len(cuts["cuts"][0])
    )


def cumulative_counts(df: DataFrame, aggs: dict[str, Column]) -> DataFrame:
    """Compute the empirical distribution of the non-null ``value`` column for each ``series``.

    Returns one row per distinct value and three columns per named aggregate: ``name`` for this value,
    ``name_upto`` for the inclusive running total, and ``name_total`` for the series total. Each series
    represents a table column, so there are few of them, but each may have any number of rows.
    """
    boundaries = plan_chunks(df, ["series", "value"])
    value_counts_df = df.groupBy("series", "value").agg(
        *(agg.alias(name) for name, agg in aggs.items())
    )
    chunked_df = materialize(boundaries.assign(value_counts_df))

    series_window = Window.partitionBy("series")
    chunk_totals_df = chunked_df.groupBy("series", CHUNK).agg(
        *(F.sum(name).alias(name) for name in aggs)
    )
    offsets_df = chunk_totals_df.select(
        "series",
        CHUNK,
        *(
            (F.sum(name).over(series_window.orderBy(CHUNK)) - F.col(name)).alias(
                f"{name}_upto"
            )
            for name in aggs
        ),
        *(F.sum(name).over(series_window).alias(f"{name}_total") for name in aggs),
    )
    chunk_window = (
        Window.partitionBy("series", CHUNK)
        .orderBy("value")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        f"{name}_upto": F.col(f"{name}_upto") + F.sum(name).over(chunk_window)
        for name in aggs
    }
    # The offsets are small enough to broadcast: at most one row per chunk plus one per series.
    return (
        chunked_df.join(F.broadcast(offsets_df), ["series", CHUNK])
        .withColumns(running_totals)
        .drop(CHUNK)
    )
