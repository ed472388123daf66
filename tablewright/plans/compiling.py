"""Whole-stage codegen controls that keep per-row processing of wide tables fast in any session.

Spark fuses adjacent operators into one Java method. The JVM interprets methods over 8,000 bytes instead of
JIT-compiling them, which is many times slower. A few steps over a few dozen columns can exceed that limit.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

METHOD_LIMIT_KEY = "spark.sql.codegen.hugeMethodLimit"
MAX_COMPILED_BYTES = 8000

_PARTITION_COUNT_UPPER_BOUND = 1 << 24


@contextmanager
def short_methods(spark: SparkSession) -> Iterator[None]:
    """Cap the codegen method size at the JIT limit for actions in this block, unless a limit is already set."""
    if spark.conf.get(METHOD_LIMIT_KEY, None) is not None:
        yield
        return
    spark.conf.set(METHOD_LIMIT_KEY, MAX_COMPILED_BYTES)
    try:
        yield
    finally:
        spark.conf.unset(METHOD_LIMIT_KEY)


def add_codegen_barrier(df: DataFrame) -> DataFrame:
    """End the codegen stage without changing rows or partitions. Use for DataFrames that are evaluated later."""
    return df.coalesce(_PARTITION_COUNT_UPPER_BOUND)
