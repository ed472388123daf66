"""Labelling of timestamped rows by a range join against a table of intervals."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions.expressions import column, quoted
from tablewright.functions.temporal import parse_month_first
from tablewright.plans.lookup import can_broadcast, lookup
from tablewright.plans.parallel import run_concurrently
from tablewright.plans.storage import materialize
from tablewright.steps import Step

DAYS_PER_BUCKET = 1024


def parse_intervals(df: DataFrame, start_col: str, end_col: str) -> DataFrame:
    """Parse month-first strings into ``start`` and ``end``, and record why a row is invalid in ``problem``."""
    parsed_df = df.withColumns(
        {
            "start": parse_month_first(column(start_col)),
            "end": parse_month_first(column(end_col)),
            "problem": F.when(
                column(start_col).isNull() | column(end_col).isNull(), "incomplete"
            ),
        }
    )
    reason = F.when(F.expr("start IS NULL OR `end` IS NULL"), "unreadable").when(
        F.expr("`end` < start"), "reversed"
    )
    return parsed_df.withColumn("problem", F.coalesce("problem", reason))


@dataclass(eq=False)
class IntervalLabel(Step):
    """Adds ``output``: 1 where ``time`` falls within an interval with the row's ``key``, otherwise 0.

    ``pieces`` holds disjoint segments that never cross midnight. This turns the range join into an
    equi-join on key and day in which a row matches at most one segment, so there is no fan-out.
    Buckets of ``DAYS_PER_BUCKET`` days that an interval fully covers are stored once in ``eras``
    instead, which is None if there are no such buckets.
    """

    key: list[str]
    time: str
    output: str
    pieces: DataFrame
    small: bool
    eras: DataFrame | None = None
    eras_small: bool = True

    def inputs(self):
        return [*self.key, self.time]

    def apply(self, df):
        dated_df = df.withColumn("_day", column(self.time).cast("date"))
        in_segment = column(self.time).between(F.col("_from"), F.col("_to"))
        joined_df = lookup(
            dated_df, self.pieces, [*self.key, "_day"], in_segment, self.small
        )
        is_match = F.col("_from").isNotNull()
        if self.eras is not None:
            bucketed_df = joined_df.withColumn(
                "_era", F.floor(F.unix_date("_day") / DAYS_PER_BUCKET)
            )
            joined_df = lookup(
                bucketed_df, self.eras, [*self.key, "_era"], small=self.eras_small
            )
            is_match |= F.col("_whole").isNotNull()
        return joined_df.withColumn(self.output, is_match.cast("int")).drop(
            "_day", "_from", "_to", "_era", "_whole"
        )


def fit_interval_label(
    intervals_df: DataFrame, key: Sequence[str], time_col: str, output_col: str
) -> IntervalLabel:
    """Index the closed intervals from ``start`` to ``end``. Incomplete and reversed intervals never match."""
    keys = [quoted(name) for name in key]
    start_day, end_day = (
        F.unix_date(F.col(name).cast("date")) for name in ("start", "end")
    )
    bucket_start, bucket_end = (
        (F.col("_era") * DAYS_PER_BUCKET + day).cast("int")
        for day in (0, DAYS_PER_BUCKET - 1)
    )
    bucketed_df = (
        intervals_df.filter("start <= `end`")
        .withColumn(
            "_era",
            F.explode(
                F.sequence(
                    F.floor(start_day / DAYS_PER_BUCKET),
                    F.floor(end_day / DAYS_PER_BUCKET),
                )
            ),
        )
        .withColumn("_whole", (start_day < bucket_start) & (bucket_end < end_day))
    )
    days = F.sequence(F.greatest(start_day, bucket_start), F.least(end_day, bucket_end))
    daily_df = bucketed_df.filter("NOT _whole").select(
        *keys, "start", "end", F.explode(days).alias("_day")
    )
    midnight = F.date_from_unix_date("_day").cast(intervals_df.schema["start"].dataType)
    clipped_df = daily_df.groupBy(
        *keys,
        F.date_from_unix_date("_day").alias("_day"),
        F.greatest("start", midnight).alias("_from"),
    ).agg(F.max("end").alias("_to"))

    # Merge overlapping intervals: a new segment begins when an interval starts after all earlier ones have ended.
    day_window = Window.partitionBy(*keys, "_day").orderBy("_from")
    max_previous_end = F.max("_to").over(
        day_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = clipped_df.withColumn("_opens", F.col("_from") > max_previous_end)
    segments_df = (
        flagged_df.withColumn("_piece", F.count_if("_opens").over(day_window))
        .groupBy(*keys, "_day", "_piece")
        .agg(F.min("_from").alias("_from"), F.max("_to").alias("_to"))
    )

    def materialize_lookup(df: DataFrame) -> tuple[DataFrame, bool]:
        return (df := materialize(df)), can_broadcast(df)

    full_buckets_df = bucketed_df.filter("_whole").select(*keys, "_era", "_whole")
    segment_lookup, bucket_lookup = run_concurrently(
        intervals_df.sparkSession,
        lambda: materialize_lookup(segments_df.drop("_piece")),
        lambda: (
            ()
            if full_buckets_df.isEmpty()
            else materialize_lookup(full_buckets_df.distinct())
        ),
    )
    return IntervalLabel(
        list(key), time_col, output_col, *segment_lookup, *bucket_lookup
    )
