"""Row operators: filtering, recoding, unions, nesting and comparison."""

import datetime
from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions.expressions import (
    column,
    collection_literal,
    double,
    number,
    quoted,
    require_columns,
    select,
    series_name,
)
from tablewright.functions.missing import is_finite, numeric_columns
from tablewright.plans.lookup import lookup
from tablewright.plans.ordering import CHUNK, number_rows, plan_chunks
from tablewright.plans.storage import materialize


def select_features(
    df: DataFrame,
    target: str,
    keep: Sequence[str] | None = None,
    remove: Sequence[str] = (),
) -> DataFrame:
    """Keep or remove columns, preserving their order and moving the target to the end."""
    require_columns(df, [*(keep or ()), target])
    features = [
        name
        for name in df.columns
        if (keep is None or name in keep) and name not in (*remove, target)
    ]
    return select(df, [*features, target])


def drop_incomplete(
    df: DataFrame, columns: Sequence[str], sentinel: float | None = None
) -> DataFrame:
    """Drop rows where any of the given columns is missing or equal to the sentinel."""
    conditions = [f"{quoted(name)} IS NOT NULL" for name in columns]
    for value in map(double, numeric_columns(df, columns)):
        conditions += (
            [is_finite(value)]
            if sentinel is None
            else [is_finite(value), f"{value} != {number(sentinel)}"]
        )
    return df.filter(" AND ".join(conditions) or "true")


def recode(
    df: DataFrame, col_name: str, rules: Sequence[tuple[Column, object]]
) -> DataFrame:
    """Set the column to the value of the first matching rule and flag changed rows in ``recoded``."""
    recoded = column(col_name)
    for condition, value in reversed(rules):
        recoded = F.when(condition, value).otherwise(recoded)
    return df.withColumns(
        {col_name: recoded, "recoded": ~recoded.eqNullSafe(column(col_name))}
    )


def union_with_source(dfs: Mapping[str, DataFrame], source_col: str) -> DataFrame:
    """Union DataFrames by column name, recording each row's source in ``source_col``."""
    tagged_dfs = [df.withColumn(source_col, F.lit(name)) for name, df in dfs.items()]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )


def outer_join_by_key(dfs: Sequence[DataFrame], key_cols: Sequence[str]) -> DataFrame:
    """Full outer join DataFrames on a unique key. Unmatched rows get nulls for the missing side."""
    return reduce(lambda acc, df: acc.join(df, list(key_cols), "full"), dfs)


def add_duplicate_index(df: DataFrame, key: str, index_col: str) -> DataFrame:
    """Add a deterministic index that distinguishes rows with the same key.

    Duplicates are detected on the key column alone, and only duplicate rows are sorted.
    """
    dup_counts = materialize(
        df.groupBy(column(key)).agg(F.count("*").alias("_copies")).filter("_copies > 1")
    )
    joined_df = lookup(df, dup_counts, [key])
    dup_df, _ = number_rows(joined_df.filter("_copies IS NOT NULL"), [key], index_col)
    return (
        joined_df.filter("_copies IS NULL")
        .withColumn(index_col, F.lit(0))
        .unionByName(dup_df)
        .drop("_copies")
    )


def timestamp_from_position(
    position_col: str, start: datetime.datetime, step: datetime.timedelta
) -> Column:
    """Return ``start + position_col * step`` as a ``timestamp_ntz``, for rows numbered by ``number_rows``."""
    return F.lit(start.isoformat()).cast("timestamp_ntz") + F.lit(step) * column(
        position_col
    )


def slice_rows(
    df: DataFrame, order_by: Sequence[str], get_pages: Callable[[int], Sequence[range]]
) -> DataFrame:
    """Return the rows in the position ranges given by ``get_pages(row_count)``, with their ``row_no``.

    Nulls sort last. Rows are range-partitioned into chunks and counted per chunk, so only the chunks
    that contain a requested position are sorted.
    """
    null_flags = {
        f"_null_{i}": column(name).isNull() for i, name in enumerate(order_by)
    }
    sort_key = [name for pair in zip(null_flags, order_by) for name in pair]
    flagged_df = df.withColumns(null_flags)
    chunks = plan_chunks(flagged_df, sort_key)
    chunked_df = chunks.assign(flagged_df)
    sizes = dict(chunked_df.groupBy(CHUNK).count().collect())
    offsets = list(
        accumulate((sizes.get(i, 0) for i in range(chunks.cut_count + 1)), initial=0)
    )

    pages = []
    for page in sorted(get_pages(offsets[-1]), key=lambda page: page.start):
        start = max(page.start, pages[-1]["stop"] if pages else 0)
        if start < page.stop:
            pages.append({"start": start, "stop": page.stop})
    chunk_ids = [
        i
        for i in sizes
        if any(
            page["start"] < offsets[i + 1] and offsets[i] < page["stop"]
            for page in pages
        )
    ]

    # Count duplicate rows instead of sorting them, and explode them only within the requested pages.
    grouped = chunked_df.filter(F.col(CHUNK).isin(chunk_ids)).groupBy(
        *map(quoted, chunked_df.columns)
    )
    window = (
        Window.partitionBy(CHUNK)
        .orderBy(*map(quoted, sort_key))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        grouped.agg(F.count("*").alias("_copies"))
        .withColumn(
            "_stop",
            collection_literal(offsets, "array<bigint>")[F.col(CHUNK)]
            + F.sum("_copies").over(window),
        )
        .withColumn(
            "_page",
            F.explode(
                collection_literal(pages, "array<struct<start:bigint,stop:bigint>>")
            ),
        )
        .selectExpr(
            "*",
            "greatest(_stop - _copies, _page.start) AS _first",
            "least(_stop, _page.stop) - 1 AS _last",
        )
        .filter("_first <= _last")
        .selectExpr(
            "explode(sequence(_first, _last)) AS row_no", *map(quoted, df.columns)
        )
    )


def nest_records(
    df: DataFrame, by: str, order_by: str, page_size: int | None = None
) -> DataFrame:
    """Return one row per non-null key, nesting the other columns in ``records`` sorted by a unique ``order_by``.

    Each key's array is a single value, so it must fit in one task. For large groups, set ``page_size``
    to split each array across rows with a zero-based ``page`` number. Only the last page can be partial.
    """
    record = F.struct(*(column(name) for name in df.columns if name != by))
    valid_df = df.filter(column(by).isNotNull())
    group_cols = [column(by)]
    if page_size:
        numbered, _ = number_rows(valid_df, [by, order_by], "_row")
        valid_df = lookup(
            numbered,
            materialize(
                numbered.groupBy(column(by)).agg(F.min("_row").alias("_first"))
            ),
            [by],
        )
        group_cols.append(F.expr(f"(_row - _first) div {page_size} AS page"))
    ordered = F.sort_array(
        F.collect_list(F.struct(column(order_by), record.alias("record")))
    )
    return valid_df.groupBy(*group_cols).agg(
        F.count("*").alias("n_records"), ordered["record"].alias("records")
    )


def compare_by_key(
    left: DataFrame, right: DataFrame, key_cols: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Count equal and differing values per ``feature`` across rows matched on the join key.

    Values are compared null-safely. The left-only and right-only row counts repeat on every output row.
    """
    left, right = (
        side.select(
            *map(quoted, key_cols), F.struct(*map(quoted, columns)).alias(alias)
        )
        for side, alias in ((left, "_left"), (right, "_right"))
    )
    in_both = "_left IS NOT NULL AND _right IS NOT NULL"
    equal_sql = ", ".join(
        f"count_if({in_both} AND _left.{name} <=> _right.{name})"
        for name in map(quoted, columns)
    )
    counts_df = left.join(right, list(key_cols), "full").selectExpr(
        f"array({equal_sql}) AS equal",
        f"count_if({in_both}) AS n_both",
        "count_if(_right IS NULL) AS n_only_left",
        "count_if(_left IS NULL) AS n_only_right",
    )
    return counts_df.selectExpr("*", "posexplode(equal) AS (series, n_equal)").select(
        series_name(columns).alias("feature"),
        "n_equal",
        F.expr("n_both - n_equal AS n_different"),
        "n_only_left",
        "n_only_right",
    )
