"""Forward fill for time series (last observation carried forward)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.expressions import column, quoted, select, with_expressions
from tablewright.functions.missing import nullify_missing
from tablewright.plans.ordering import CHUNK, plan_chunks


def forward_fill(
    df: DataFrame, columns: Sequence[str], by: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Fill each missing value with the last observed value in its series, with no lookback limit.

    ``by`` is the series key. ``order`` is the timestamp followed by a tie-breaker; rows that match on
    all of these are assumed to be duplicates. Rows with a null timestamp are neither filled nor used to fill.

    A window partitioned only by ``by`` would put an entire series in one task. Instead, rows are
    range-partitioned into chunks that are filled in parallel. Only a series that spans a chunk boundary
    needs earlier values, so chunks exchange just one state row per boundary.
    """
    cleaned_df = nullify_missing(df, columns)
    has_timestamp = column(order[0]).isNotNull()
    chunks = plan_chunks(cleaned_df.filter(has_timestamp), [*by, *order])
    chunked_df = chunks.assign(cleaned_df).withColumns(
        {"_series": _series(by), "_cut": chunks.cut(F.col(CHUNK))}
    )
    boundary_states = _get_boundary_states(
        chunked_df.filter(has_timestamp), columns, by, order
    )

    # A heavily duplicated row always becomes a chunk boundary. Such rows use that boundary's state and
    # need no preceding rows, so like rows with a null timestamp they can be spread across tasks to avoid skew.
    flagged_df = chunked_df.withColumn("_on_cut", chunks.key.eqNullSafe(F.col("_cut")))
    flagged_df = flagged_df.withColumn(
        "_apart", F.when(F.col("_on_cut") | ~has_timestamp, F.spark_partition_id())
    )
    window = f"PARTITION BY _series, {CHUNK}, _apart ORDER BY {', '.join(map(quoted, order))} ROWS UNBOUNDED PRECEDING"
    chunk_fill_exprs = {
        name: f"IF(_apart IS NULL, last({quoted(name)}, true) OVER ({window}), {quoted(name)})"
        for name in columns
    }

    # Safe to broadcast: there are at most ``MAX_CHUNKS`` state rows regardless of table size.
    join_condition = has_timestamp & F.expr(
        f"_of_series = _series AND _at_cut = {CHUNK} - IF(_on_cut, 0, 1)"
    )
    joined_df = with_expressions(flagged_df, chunk_fill_exprs).join(
        F.broadcast(boundary_states), join_condition, "left"
    )
    boundary_fill_exprs = {
        name: f"coalesce({quoted(name)}, _latest_{i})" for i, name in enumerate(columns)
    }
    return select(with_expressions(joined_df, boundary_fill_exprs), df.columns)


def _series(by: Sequence[str], prefix: str = "") -> Column:
    """Build the series key as a struct that is never null, even if ``by`` is empty."""
    return F.struct(F.lit(0), *(F.col(prefix + quoted(name)) for name in by))


def _get_boundary_states(
    df: DataFrame, columns: Sequence[str], by: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return one row per chunk boundary with its series' last non-null values, up to and including the boundary."""
    sort_key = f"struct({', '.join(map(quoted, order))})"
    latest_exprs = [
        F.expr(f"max_by({name}, IF({name} IS NULL, NULL, {sort_key})) AS _latest_{i}")
        for i, name in enumerate(map(quoted, columns))
    ]
    latest_per_chunk = (
        df.filter(F.col("_series") == _series(by, "_cut."))
        .groupBy("_series", CHUNK)
        .agg(*latest_exprs)
    )
    running_window = f"OVER (PARTITION BY _series ORDER BY {CHUNK})"
    return latest_per_chunk.selectExpr(
        "_series AS _of_series",
        f"{CHUNK} AS _at_cut",
        *(
            f"last(_latest_{i}, true) {running_window} AS _latest_{i}"
            for i in range(len(columns))
        ),
    )
