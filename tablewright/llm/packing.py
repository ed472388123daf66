"""Sequence packing for tokenized documents. Only documents longer than one training sequence are split."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions.expressions import column, collection_literal
from tablewright.llm.frames import shuffle_partitions, unused_name
from tablewright.llm.packing_plan import SlotAssignment, plan_packing
from tablewright.llm.tokens import TOKEN_DTYPE
from tablewright.plans.bounded import collect_bounded, create_local_df
from tablewright.plans.storage import materialize
from tablewright.reporting import report

SEQUENCE_LENGTH = 2048
MAX_SHARD_PIECES = 100_000


def split_documents(
    docs: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    eos_id: int = 0,
    key: str = "doc_id",
    ids: str = "token_ids",
) -> DataFrame:
    """Append ``eos_id`` and split each document into rows of ``doc_id``, ``piece``, ``start``, ``length``, ``token_ids``.

    A document that fits in ``capacity`` tokens is one piece. For longer ones, every piece but the first is full.
    Null or empty token ids yield only the EOS token. Every row is processed, regardless of its document id.
    """
    token_bytes = TOKEN_DTYPE.itemsize
    ids_with_eos = F.concat(
        F.coalesce(column(ids), F.lit(b"")),
        F.lit(eos_id.to_bytes(token_bytes, "little")),
    )
    docs_with_eos = docs.select(column(key).alias("doc_id"), ids_with_eos.alias("ids"))
    last_index = F.expr(f"length(ids) div {token_bytes} - 1")

    def build_piece(index: Column) -> Column:
        end = last_index % capacity + 1 + index * capacity
        start = F.greatest(end - capacity, F.lit(0))
        tokens = F.col("ids").substr(
            (start * token_bytes + 1).cast("int"),
            ((end - start) * token_bytes).cast("int"),
        )
        fields = {
            "piece": index.cast("int"),
            "start": start,
            "length": end - start,
            "token_ids": tokens,
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    return docs_with_eos.select(
        "doc_id",
        F.inline(
            F.transform(
                F.sequence(F.lit(0), F.floor(last_index / capacity)), build_piece
            )
        ),
    )


def pack(
    pieces: DataFrame, capacity: int = SEQUENCE_LENGTH, length: str = "length"
) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and an ``offset`` within it, aiming for the fewest sequences.

    Only the length histogram is collected to the driver. ``plan_packing`` turns it into slots, and each piece
    is joined to its slot by its rank among pieces of the same length. Pieces of equal length, including
    duplicate rows, are interchangeable, and frequent lengths are salted across shards for ranking.
    A length that is null or outside 1 to ``capacity`` raises an error.
    """
    temp_cols = [
        unused_name(pieces, name)
        for name in ("_size", "_draw", "_shard", "_before", "_rank", "_slot")
    ]
    size_col, salt_col, shard_col, shard_offset_col, rank_col, slot_col = temp_cols
    # Materialize the salt with the pieces so their ranks are stable across retries.
    size_and_salt = {
        size_col: column(length).cast("long"),
        salt_col: F.xxhash64(F.monotonically_increasing_id()),
    }
    salted = materialize(pieces.withColumns(size_and_salt))
    counts = dict(
        collect_bounded(salted.groupBy(size_col).count(), capacity, "piece lengths")
    )
    if not all(size is not None and 1 <= size <= capacity for size in counts):
        raise ValueError(f"every length must be between 1 and {capacity}")
    plan = plan_packing(counts, capacity)
    total_tokens = sum(size * count for size, count in counts.items())
    report(
        "packing",
        sequences=plan.sequences,
        lower_bound=-(-total_tokens // capacity),
        tokens=total_tokens,
    )

    shard_size = min(
        MAX_SHARD_PIECES, sum(counts.values()) // shuffle_partitions(salted) + 1
    )
    n_shards = collection_literal(
        [math.ceil(counts.get(size, 0) / shard_size) for size in range(capacity + 1)],
        "array<int>",
    )
    sharded = salted.withColumn(
        shard_col, F.pmod(salt_col, n_shards[F.col(size_col).cast("int")])
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy(size_col).orderBy(shard_col)
    ) - F.col("count")
    shard_offsets = (
        sharded.groupBy(size_col, shard_col)
        .count()
        .select(size_col, shard_col, preceding_count.alias(shard_offset_col))
    )
    rank_in_shard = (
        F.row_number().over(Window.partitionBy(size_col, shard_col).orderBy(salt_col))
        - 1
    )
    ranked = sharded.join(shard_offsets, [size_col, shard_col]).withColumn(
        rank_col, F.col(shard_offset_col) + rank_in_shard
    )

    # Safe to broadcast: the number of slots is bounded by the capacity, regardless of the number of pieces.
    slots = create_local_df(
        salted.sparkSession,
        plan.slots,
        ", ".join(f"{name} long" for name in SlotAssignment._fields),
    )
    slot = F.col(slot_col)
    rank_in_slot = F.col(rank_col) - F.col(slot_col)["first_rank"]
    join_condition = (
        (F.col(size_col) == slot["length"])
        & (rank_in_slot >= 0)
        & (F.col(rank_col) < slot["end_rank"])
    )
    assigned = ranked.join(
        F.broadcast(slots.select(F.struct("*").alias(slot_col))), join_condition
    )
    output_columns = {
        "sequence_id": slot["first_sequence"]
        + F.call_function("div", rank_in_slot, slot["copies"]),
        "offset": slot["first_offset"] + rank_in_slot % slot["copies"] * slot["length"],
    }
    return assigned.withColumns(output_columns).drop(*temp_cols)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Combine packed ``split_documents`` pieces into one row per sequence, with ``token_ids``, ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    )
    grouped = packed.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return grouped.select(
        "sequence_id",
        F.aggregate(
            "pieces.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("token_ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )
