"""Fitted steps: MLlib transformers that hold the parameters learned by a ``fit_*`` function.

A step is a dataclass. It needs no further pass over the training data, so it works on both batch and
streaming DataFrames. It can be saved on its own, in a ``Recipe`` or in a ``PipelineModel``.
"""

import importlib
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field, fields

from pyspark.ml import Estimator, Transformer
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame

from tablewright.functions.expressions import require_columns


@dataclass(eq=False)
class Step(Transformer, MLReadable, MLWritable):
    """Base class for fitted steps. Subclasses implement ``inputs`` and ``apply``."""

    def __post_init__(self):
        Transformer.__init__(self)

    def inputs(self) -> Iterable[str]:
        """Return the input columns required by this step."""
        raise NotImplementedError

    def apply(self, df: DataFrame) -> DataFrame:
        raise NotImplementedError

    def _transform(self, dataset: DataFrame) -> DataFrame:
        require_columns(dataset, self.inputs())
        return self.apply(dataset)

    def write(self) -> MLWriter:
        return _StepWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _StepReader()


@dataclass(eq=False)
class Recipe(Step):
    """A sequence of steps, applied in order and saved in a single metadata document."""

    steps: list[Step] = field(default_factory=list)

    def inputs(self):
        return ()

    def apply(self, df):
        for step in self.steps:
            df = step.transform(df)
        return df


class StepEstimator(Estimator):
    """Wraps a ``fit_*`` function as a ``pyspark.ml.Pipeline`` stage.

    ``Pipeline(stages=[StepEstimator(fit_fill, columns), StepEstimator(fit_scaler, columns)]).fit(df)``
    """

    def __init__(self, fit_fn: Callable[..., Step], *args, **kwargs):
        super().__init__()
        self._learn = lambda df: fit_fn(df, *args, **kwargs)

    def _fit(self, dataset: DataFrame) -> Step:
        return self._learn(dataset)


class _StepWriter(MLWriter):
    """Saves plain values in the MLlib metadata, and DataFrames and MLlib models in separate subfolders."""

    def __init__(self, step: Step):
        super().__init__()
        self.step = step

    def saveImpl(self, path: str) -> None:
        state = self._store(self.step, path, "parts/step")
        DefaultParamsWriter.saveMetadata(
            self.step, path, self.sparkSession, {"state": state}
        )

    def _store(self, value, path: str, subpath: str) -> dict:
        if isinstance(value, Step):
            serialized_fields = {
                step_field.name: self._store(
                    getattr(value, step_field.name),
                    path,
                    f"{subpath}-{step_field.name}",
                )
                for step_field in fields(value)
            }
            return {
                "module": type(value).__module__,
                "step": type(value).__name__,
                "fields": serialized_fields,
            }
        if isinstance(value, DataFrame):
            value.write.parquet(f"{path}/{subpath}")
            return {"table": subpath}
        if isinstance(value, MLWritable):
            value.save(f"{path}/{subpath}")
            return {"model": subpath}
        if isinstance(value, list) and any(
            isinstance(item, MLWritable) for item in value
        ):
            return {
                "items": [
                    self._store(item, path, f"{subpath}-{i}")
                    for i, item in enumerate(value)
                ]
            }
        return {"value": value}


class _StepReader(MLReader):
    def load(self, path: str) -> Step:
        return self._restore(
            DefaultParamsReader.loadMetadata(path, self.sparkSession)["state"], path
        )

    def _restore(self, state: dict, path: str):
        match state:
            case {"module": module, "step": class_name, "fields": serialized_fields}:
                step_class = getattr(importlib.import_module(module), class_name)
                if not (isinstance(step_class, type) and issubclass(step_class, Step)):
                    raise ValueError(f"{module}.{class_name} is not a step")
                return step_class(
                    **{
                        key: self._restore(value, path)
                        for key, value in serialized_fields.items()
                    }
                )
            case {"table": subpath}:
                return self.sparkSession.read.parquet(f"{path}/{subpath}")
            case {"model": subpath}:
                return DefaultParamsReader.loadParamsInstance(
                    f"{path}/{subpath}", self.sparkSession
                )
            case {"items": items}:
                return [self._restore(item, path) for item in items]
            case _:
                return state["value"]
