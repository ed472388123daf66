"""Built-in jobs for the sensor, loan, particle, payment, wine, heat and media tables.

A job is a function that takes ``(spark, data_dir)`` and returns a DataFrame, where ``data_dir`` contains
``<table>.parquet``. Jobs that write output also take an ``output_dir``; if it is omitted, they use a new
directory under ``spark.checkpoint.dir`` and report its path.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

JOB_MODULES = (
    "preparation",
    "profiling",
    "cleaning",
    "features",
    "experiments",
    "classifiers",
    "comparisons",
    "transfers",
    "media",
    "backfills",
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in ``JOB_MODULES``, keyed by name."""
    modules = [
        importlib.import_module(f"{__name__}.{module_name}")
        for module_name in JOB_MODULES
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
