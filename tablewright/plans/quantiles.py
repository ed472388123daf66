"""Exact order statistics and quantiles without sorting or shuffling the rows.

Spark's exact ``percentile`` collects every distinct value of a column in one task. Here the first
pass builds a histogram with logarithmic cells, and each later pass subdivides only the cells that
contain a requested rank. A rank is resolved once it is the first or last in its cell, or the cell has
a single distinct value. Each pass is one map-side aggregation over all columns, so frequent ties
reduce the cost instead of causing skew. Measured data takes two or three passes, and each additional
pass narrows the search by a factor of hundreds to thousands.
"""

import math
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Sequence
from dataclasses import dataclass, field
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tablewright.functions.expressions import (
    unpivot_expressions,
    collection_literal,
    double,
)
from tablewright.functions.missing import is_finite
from tablewright.plans.bounded import collect_bounded, create_local_df

MEDIAN = Fraction(1, 2)
QUARTILES = (Fraction(1, 4), Fraction(3, 4))

# Each log bucket (``band``) holds values of the same sign within a few percent of each other.
_LOG_BUCKET_SQL = (
    "coalesce(INT(ln(abs(DOUBLE(value))) * 32) * 4 + IF(value > 0, 1, 2), 0)"
)
CELLS_PER_PASS = 1 << 17
MIN_SUBDIVISIONS = 16
MAX_SUBDIVISIONS = 1 << 14
MAX_CELLS = 1 << 22


class SeriesKey(NamedTuple):
    """Identifies a series of values by expression index and group key."""

    position: int
    group: Hashable = 0


@dataclass
class OrderStatistics:
    """The value count of a series and its values at the requested zero-based ranks."""

    count: int
    values: dict[int, float | int] = field(default_factory=dict)


@dataclass(frozen=True)
class Quantiles:
    """The count, minimum, maximum and quantiles of a column's finite values."""

    count: int
    minimum: float
    maximum: float
    values: tuple[float, ...]


def compute_order_statistics(
    df: DataFrame,
    expressions: Sequence[str],
    choose_ranks: Callable[[dict[SeriesKey, int]], dict[SeriesKey, Iterable[int]]],
    group: str = "0",
) -> dict[SeriesKey, OrderStatistics]:
    """Compute per-group order statistics over the finite values of double or bigint expressions.

    ``choose_ranks`` receives the value count of each series and returns the ranks to look up.
    Empty series are omitted from the result. Intended for a small number of groups.
    """

    def bucketize(positions: Iterable[int]) -> DataFrame:
        """Unpivot and bucket only the given expressions, so resolved columns are not read again."""
        positions = sorted(positions)
        values_df = unpivot_expressions(
            df, [expressions[i] for i in positions], f"{group} AS part"
        )
        position = collection_literal(positions, "array<int>")[F.col("series")].alias(
            "position"
        )
        return values_df.filter(is_finite("DOUBLE(value)")).select(
            "part", position, "value", F.expr(f"{_LOG_BUCKET_SQL} AS band")
        )

    histograms = _collect_histograms(
        bucketize(range(len(expressions))),
        [],
        lambda cell: SeriesKey(cell.position, cell.part),
    )
    result = {
        series: OrderStatistics(sum(cell.n for cell in cells))
        for series, cells in histograms.items()
    }
    requested_ranks = choose_ranks(
        {series: stats.count for series, stats in result.items()}
    )

    searches = [
        (histograms[series], 0, set(ranks)) for series, ranks in requested_ranks.items()
    ]
    while searches:
        unresolved = defaultdict(set)
        for cells, first_rank, ranks in searches:
            offsets = list(accumulate((cell.n for cell in cells), initial=first_rank))
            for rank in ranks:
                index = bisect_right(offsets, rank) - 1
                cell = cells[index]
                values_by_rank = result[SeriesKey(cell.position, cell.part)].values
                if rank == offsets[index] or cell.low == cell.high:
                    values_by_rank[rank] = cell.low
                elif rank == offsets[index + 1] - 1:
                    values_by_rank[rank] = cell.high
                else:
                    unresolved[cell, offsets[index]].add(rank)
        parents = [cell for cell, _ in unresolved]
        children = (
            _subdivide_cells(bucketize({cell.position for cell in parents}), parents)
            if parents
            else {}
        )
        searches = [
            (children[i], offset, ranks)
            for i, ((_, offset), ranks) in enumerate(unresolved.items())
        ]
    return result


def _collect_histograms(
    df: DataFrame, extra_keys: list[str], key_func: Callable[[Row], Hashable]
) -> dict[Hashable, list[Row]]:
    """Collect non-empty cells in ascending order, keyed by ``key_func``. ``extra_keys`` subdivide the log buckets."""
    cells_df = df.groupBy("part", "position", "band", *extra_keys).agg(
        F.expr("count(*) AS n"),
        F.expr("min(value) AS low"),
        F.expr("max(value) AS high"),
    )
    histograms = defaultdict(list)
    for cell in sorted(
        collect_bounded(cells_df, MAX_CELLS, "histogram cells"), key=lambda row: row.low
    ):
        histograms[key_func(cell)].append(cell)
    return histograms


def _subdivide_cells(df: DataFrame, cells: Sequence[Row]) -> dict[int, list[Row]]:
    """Build a finer histogram within each given cell. There is at most one such cell per requested rank."""
    num_slots = min(
        max(CELLS_PER_PASS // len(cells), MIN_SUBDIVISIONS), MAX_SUBDIVISIONS
    )
    part_type, value_type = (
        df.schema[name].dataType.simpleString() for name in ("part", "value")
    )
    parents_df = create_local_df(
        df.sparkSession,
        [
            (i, cell.part, cell.position, cell.band, cell.low, cell.high)
            for i, cell in enumerate(cells)
        ],
        f"parent int, of_part {part_type}, position int, band int, low {value_type}, high {value_type}",
    )
    # Spark packs the two integers into a single join key, which lets it use its fastest hash table.
    matched_df = df.join(F.broadcast(parents_df), ["position", "band"]).filter(
        "(of_part, low) <= (part, value) AND (part, value) <= (of_part, high)"
    )
    bucketed_df = matched_df.withColumn(
        "slot", F.expr(f"INT(DOUBLE(value - low) / DOUBLE(high - low) * {num_slots})")
    )
    return _collect_histograms(
        bucketed_df, ["parent", "slot"], lambda cell: cell.parent
    )


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[Fraction | float]
) -> dict[str, Quantiles]:
    """Compute linearly interpolated quantiles of each column's finite values, sharing passes across columns.

    Columns with no finite values are omitted from the result.
    """
    if not columns:
        return {}
    if not all(0 <= p <= 1 for p in probabilities):
        raise ValueError("probabilities must lie between 0 and 1")

    def get_fractional_ranks(count: int) -> list[Fraction]:
        return [(count - 1) * Fraction(str(p)) for p in (0, 1, *probabilities)]

    def get_adjacent_ranks(counts: dict[SeriesKey, int]) -> dict[SeriesKey, list[int]]:
        return {
            series: [
                round_func(rank)
                for rank in get_fractional_ranks(count)
                for round_func in (math.floor, math.ceil)
            ]
            for series, count in counts.items()
        }

    result = {}
    for series, stats in sorted(
        compute_order_statistics(
            df, [double(name) for name in columns], get_adjacent_ranks
        ).items()
    ):
        minimum, maximum, *values = (
            _interpolate(stats, rank) for rank in get_fractional_ranks(stats.count)
        )
        result[columns[series.position]] = Quantiles(
            stats.count, minimum, maximum, tuple(values)
        )
    return result


def _interpolate(stats: OrderStatistics, position: Fraction) -> float:
    lower, upper = (
        Fraction(stats.values[round_func(position)])
        for round_func in (math.floor, math.ceil)
    )
    return float(lower + (upper - lower) * (position % 1))
