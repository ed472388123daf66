"""Skew-tolerant join between a large table and a lookup table of unknown size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.expressions import quoted
from tablewright.plans.storage import materialize

BROADCAST_BYTES = 32 << 20
ROW_OVERHEAD_BYTES = 64
ROWS_PER_SALT = 2_000_000
MAX_HOT_KEYS = 100_000
STREAM_SALTS = 16


def can_broadcast(table: DataFrame) -> bool:
    """Scan the table to estimate its size and return whether it is small enough to broadcast."""
    size_bytes = table.selectExpr(
        f"sum(octet_length(STRING(struct(*))) + {ROW_OVERHEAD_BYTES}L)"
    ).first()[0]
    return (size_bytes or 0) <= BROADCAST_BYTES


def lookup(
    df: DataFrame,
    table: DataFrame,
    join_keys: Sequence[str],
    condition: Column | None = None,
    small: bool | None = None,
) -> DataFrame:
    """Left-join ``table`` to ``df`` on ``join_keys`` and an optional extra condition.

    The table is broadcast if ``can_broadcast`` allows it; pass ``small`` to skip the size check.
    Otherwise both sides are shuffled, and each hot key is salted in proportion to its row count.
    Streaming keys cannot be counted up front, so every key in a stream gets ``STREAM_SALTS`` salts.
    """
    key_aliases = [f"_lookup_{i}" for i in range(len(join_keys))]
    table = table.withColumnsRenamed(dict(zip(join_keys, key_aliases)))
    join_condition = F.expr(
        " AND ".join(
            f"{quoted(key)} = {alias}" for key, alias in zip(join_keys, key_aliases)
        )
    )
    if condition is not None:
        join_condition &= condition

    if can_broadcast(table) if small is None else small:
        return df.join(F.broadcast(table), join_condition, "left").drop(*key_aliases)
    if df.isStreaming:
        df = df.withColumn("_salt", F.spark_partition_id() % STREAM_SALTS)
        table = table.withColumn(
            "_lookup_salt", F.explode(F.lit(list(range(STREAM_SALTS))))
        )
    else:
        df, table = _salt_hot_keys(df, table, join_keys, key_aliases)
    joined_df = df.join(table, join_condition & F.expr("_salt = _lookup_salt"), "left")
    return joined_df.drop(*key_aliases, "_salt", "_lookup_salt")


def _salt_hot_keys(
    df: DataFrame,
    table: DataFrame,
    join_keys: Sequence[str],
    key_aliases: Sequence[str],
) -> tuple[DataFrame, DataFrame]:
    # Identify hot keys by hash so that the broadcast size is bounded regardless of key width.
    dtypes = dict(df.dtypes)
    cast_keys = [
        f"try_cast({alias} AS {dtypes[key]})"
        for key, alias in zip(join_keys, key_aliases)
    ]
    df = df.withColumn(
        "_key_hash", F.expr(f"xxhash64({', '.join(map(quoted, join_keys))})")
    )
    table = table.withColumn("_key_hash", F.expr(f"xxhash64({', '.join(cast_keys)})"))
    salt_counts_df = df.groupBy("_key_hash").agg(
        F.ceil(F.count("*") / ROWS_PER_SALT).cast("int").alias("_salts")
    )
    hot_keys_df = materialize(
        salt_counts_df.filter("_salts > 1")
        .orderBy(F.desc("_salts"))
        .limit(MAX_HOT_KEYS)
    )

    def add_salt(side: DataFrame, salt: str) -> DataFrame:
        return (
            side.join(F.broadcast(hot_keys_df), "_key_hash", "left")
            .selectExpr("*", salt)
            .drop("_key_hash", "_salts")
        )

    df = add_salt(df, "spark_partition_id() % coalesce(_salts, 1) AS _salt")
    return df, add_salt(
        table, "explode(sequence(0, coalesce(_salts, 1) - 1)) AS _lookup_salt"
    )
