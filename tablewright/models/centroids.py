"""Nearest-centroid classification for high-dimensional vectors, such as images."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.expressions import column
from tablewright.plans.blocks import MatrixBlocks, to_matrix
from tablewright.steps import Step


@dataclass(eq=False)
class NearestCentroidModel(Step):
    """Adds ``prediction``, the class with the nearest centroid (lowest on ties), or null if the model has no classes."""

    vector: str
    classes: list[int]
    means: list[list[float]]

    def inputs(self):
        return [self.vector]

    def apply(self, df):
        classes = np.array(self.classes, np.int32)
        centroids = np.array(self.means, np.float32)

        @F.arrow_udf("int")
        def predict_class(vectors: pa.Array) -> pa.Array:
            matrix = to_matrix(vectors)
            return pa.array(
                classes[
                    np.argmin(
                        [
                            ((matrix - centroid) ** 2).sum(axis=1)
                            for centroid in centroids
                        ],
                        axis=0,
                    )
                ]
            )

        return df.withColumn(
            "prediction",
            (
                predict_class(column(self.vector))
                if self.classes
                else F.lit(None).cast("int")
            ),
        )


def fit_centroids(
    df: DataFrame, vector_col: str, size: int, label: str, num_classes: int
) -> NearestCentroidModel:
    """Compute each class's centroid in one pass. Expects vectors of ``size`` elements and 0-based labels."""

    def sum_by_class(block: np.ndarray) -> np.ndarray:
        vectors_by_class = [
            block[block[:, 0] == class_index, 1:] for class_index in range(num_classes)
        ]
        return np.concatenate(
            [
                [len(vectors), *vectors.sum(axis=0, dtype=np.float64)]
                for vectors in vectors_by_class
            ]
        )

    labelled_df = df.select(
        F.array_prepend(
            column(vector_col).cast("array<float>"), column(label).cast("float")
        )
    )
    totals = (
        MatrixBlocks(labelled_df.toDF("vector"))
        .total(sum_by_class, num_classes * (size + 1))
        .reshape(num_classes, -1)
    )
    observed_classes = np.flatnonzero(totals[:, 0])
    return NearestCentroidModel(
        vector_col,
        observed_classes.tolist(),
        (totals[observed_classes, 1:] / totals[observed_classes, :1]).tolist(),
    )
