"""Minority class oversampling, by sampling with replacement or SMOTE (Chawla et al., 2002)."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.expressions import column, quoted, select
from tablewright.functions.randomness import to_exact_fraction, lot, uniform
from tablewright.operators.encode import class_counts
from tablewright.plans.blocks import vector_expr
from tablewright.plans.compiling import add_codegen_barrier
from tablewright.plans.lookup import can_broadcast, lookup
from tablewright.plans.neighbours import nearest_neighbours
from tablewright.plans.ordering import number_rows
from tablewright.plans.storage import materialize

DRAWS_PER_TASK = 1_000_000
DRAWS_PER_LIST = 256
SMOTE_NEIGHBOURS = 5


@dataclass(frozen=True)
class OversamplingResult:
    """The input rows of ``smote`` and the ``count`` synthetic rows it generated.

    Each synthetic row has a 1-based ``synthetic_no``, the key of its source row, the ``neighbour_id``
    it was interpolated towards and the interpolation factor ``gap``. Reading them requires no shuffle.
    """

    originals: DataFrame
    synthetic: DataFrame
    count: int

    @property
    def stacked(self) -> DataFrame:
        """Union of original and synthetic rows. Originals have null ``synthetic_no``, ``neighbour_id`` and ``gap``."""
        return self.originals.unionByName(self.synthetic, allowMissingColumns=True)


def _sample_indices(spark: SparkSession, size: int, draws: int, seed: int) -> DataFrame:
    """Generate ``draws`` rows, numbered by ``_draw``, each with a uniform random ``_member`` index below ``size``."""
    draws = draws if size else 0
    num_partitions = max(
        math.ceil(draws / DRAWS_PER_TASK), spark.sparkContext.defaultParallelism
    )
    return spark.range(0, draws, numPartitions=num_partitions).selectExpr(
        "id AS _draw",
        f"pmod({lot(['id'], seed, 'member')}, {max(size, 1)}L) AS _member",
    )


def sample_with_replacement(
    df: DataFrame, key: Sequence[str], draws: int, seed: int = 0
) -> DataFrame:
    """Sample exactly ``draws`` rows uniformly with replacement. Rows sharing a key must be exact duplicates."""
    indexed_df, row_count = number_rows(df, key, "_member")
    return select(
        lookup(
            _sample_indices(df.sparkSession, row_count, draws, seed),
            indexed_df,
            ["_member"],
        ),
        df.columns,
    )


def upsample(
    df: DataFrame,
    key: Sequence[str],
    label: str,
    minority,
    draws: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Resample the minority class with replacement, leaving the other classes unchanged.

    ``draws`` defaults to the total row count of the other classes. The ``origin`` column marks
    each row as ``kept`` or ``drawn``. Unlabelled rows are dropped.
    """
    majority_df = df.filter(column(label) != minority)
    minority_df = df.filter(column(label) == minority)
    sampled_df = sample_with_replacement(
        minority_df, key, majority_df.count() if draws is None else draws, seed
    )
    return majority_df.withColumn("origin", F.lit("kept")).unionByName(
        sampled_df.withColumn("origin", F.lit("drawn"))
    )


def smote(
    df: DataFrame,
    key: str,
    features: Sequence[str],
    label: str,
    ratio: float = 1.0,
    seed: int = 0,
    minority=None,
    reach: float = 1.0,
) -> OversamplingResult:
    """Oversample a class (the smallest by default) to ``ratio`` times the size of the largest other class.

    Each synthetic row is a random interpolation between a random minority row and one of its five
    nearest neighbours in that class. The key must be unique and the features must have no missing
    values. A class with fewer than two rows is not oversampled. ``reach`` below 1 uses a faster,
    approximate neighbour search; see ``nearest_neighbours``.
    """
    class_sizes = class_counts(df, label)
    if minority is None:
        minority = min(class_sizes, key=class_sizes.get, default=None)
    size = class_sizes.pop(minority, 0)
    count = (
        max(
            math.floor(max(class_sizes.values(), default=0) * to_exact_fraction(ratio))
            - size,
            0,
        )
        if size > 1
        else 0
    )

    minority_df = df.filter((column(label) == minority) & F.lit(count > 0))
    points = minority_df.selectExpr(
        f"{quoted(key)} AS id",
        f"{vector_expr([quoted(name) for name in features])} AS vector",
    )
    members, _ = number_rows(points, ["id"], "_member")
    # Request one extra neighbour because the results normally include the query row itself.
    knn_df = nearest_neighbours(
        members, members.drop("_member"), SMOTE_NEIGHBOURS + 1, reach
    )
    neighbour_ids_expr = f"slice(filter(neighbours.id, other -> other != id), 1, {SMOTE_NEIGHBOURS}) AS others"
    neighbourhoods = _build_neighbourhoods(
        members, knn_df.selectExpr("id", neighbour_ids_expr)
    )

    pairs = _sample_neighbour_pairs(neighbourhoods, size, count, seed)
    interpolation_exprs = [
        f"vector[{i}] + gap * (towards[{i}] - vector[{i}])"
        for i in range(len(features))
    ]
    synthetic = add_codegen_barrier(
        pairs.selectExpr("synthetic_no", "id", "other", "gap", *interpolation_exprs)
    )
    synthetic = synthetic.toDF("synthetic_no", key, "neighbour_id", "gap", *features)
    return OversamplingResult(
        df,
        synthetic.withColumn(label, F.lit(minority).cast(df.schema[label].dataType)),
        count,
    )


def _build_neighbourhoods(members: DataFrame, neighbour_ids: DataFrame) -> DataFrame:
    """Join each member to its neighbour ids (``others``) and those neighbours' ``end_ids`` and ``end_vectors``."""
    adjacency = materialize(members.join(neighbour_ids, "id"))
    edges = adjacency.selectExpr("_member", "explode(array_distinct(others)) AS other")
    neighbour_vectors = lookup(
        edges, members.selectExpr("id AS other", "vector"), ["other"]
    )
    grouped_df = neighbour_vectors.groupBy("_member").agg(
        F.expr("collect_list(struct(other, vector)) AS ends")
    )
    neighbour_arrays = grouped_df.selectExpr(
        "_member", "ends.other AS end_ids", "ends.vector AS end_vectors"
    )
    return materialize(adjacency.join(neighbour_arrays, "_member", "left"))


def _sample_neighbour_pairs(
    neighbourhoods: DataFrame, size: int, count: int, seed: int
) -> DataFrame:
    """Sample ``count`` members, each with a neighbour (id ``other``, vector ``towards``) and a random ``gap``.

    Draw ids are batched into arrays per member, so vectors are shuffled and stored per batch, not per draw.
    """
    sampled_indices = _sample_indices(neighbourhoods.sparkSession, size, count, seed)
    grouped_draws = sampled_indices.groupBy(
        "_member", F.expr(f"_draw div {max(size, 1) * DRAWS_PER_LIST}L")
    )
    batches = grouped_draws.agg(F.expr("collect_list(_draw) AS draws")).select(
        "_member", "draws"
    )
    lookup_df = (
        F.broadcast(neighbourhoods) if can_broadcast(neighbourhoods) else neighbourhoods
    )
    samples = materialize(batches.join(lookup_df, "_member", "left")).selectExpr(
        "*", "explode(draws) AS _draw"
    )
    edges = samples.selectExpr(
        "*",
        f"others[INT(pmod({lot(['_draw'], seed, 'neighbour')}, size(others)))] AS other",
    )
    pairs = edges.selectExpr(
        "*", "posexplode_outer(end_ids) AS (place, end_id)"
    ).filter("end_id <=> other")
    gap_expr = f"{uniform(['_draw'], seed, 'gap')} AS gap"
    return add_codegen_barrier(
        pairs.selectExpr(
            "_draw + 1 AS synthetic_no",
            "id",
            "vector",
            "other",
            "end_vectors[place] AS towards",
            gap_expr,
        )
    )
