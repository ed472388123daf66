"""K-nearest-neighbours classification by majority vote."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tablewright.functions.expressions import column, quoted
from tablewright.plans.blocks import vector_expr
from tablewright.plans.neighbours import nearest_neighbours

_MAJORITY_VOTE_SQL = """array_min(transform(neighbours.label, candidate ->
    struct(-size(filter(neighbours.label, label -> label = candidate)), candidate AS label))).label"""


def knn_classify(
    train_df: DataFrame,
    query_df: DataFrame,
    key: str,
    features: Sequence[str],
    label: str,
    k: int = 3,
    reach: float = 1.0,
) -> DataFrame:
    """Add ``neighbour_ids``, ``distances`` and ``prediction`` to ``query_df``, breaking ties by the lowest class.

    Keys must be unique, and features must have no missing values and be on comparable scales. Without labelled
    training rows, the arrays are empty and the prediction is null. ``reach`` is passed to ``nearest_neighbours``.
    """
    point_exprs = [
        f"{quoted(key)} AS id",
        f"{vector_expr([quoted(name) for name in features])} AS vector",
    ]
    labelled_df = train_df.filter(column(label).isNotNull()).selectExpr(
        *point_exprs, f"{quoted(label)} AS label"
    )
    neighbours_df = nearest_neighbours(
        query_df.selectExpr(*point_exprs), labelled_df, k, reach, carry=["label"]
    )
    return query_df.join(
        neighbours_df.withColumnRenamed("id", key), key, "left"
    ).selectExpr(
        *map(quoted, query_df.columns),
        "coalesce(neighbours.id, array()) AS neighbour_ids",
        "coalesce(neighbours.distance, array()) AS distances",
        f"{_MAJORITY_VOTE_SQL} AS prediction",
    )
