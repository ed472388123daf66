"""Folder and path utilities for any file system used by the Spark session."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import urlsplit

from pyarrow import fs
from pyspark.sql import SparkSession


def _open(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = _open(spark, path)
    return filesystem.exists(hadoop_path)


def create_temp_folder(spark: SparkSession, path: str) -> None:
    """Create a folder that is deleted when the application exits. The path must not already exist."""
    filesystem, hadoop_path = _open(spark, path)
    if filesystem.exists(hadoop_path):
        raise FileExistsError(path)
    filesystem.mkdirs(hadoop_path)
    filesystem.deleteOnExit(hadoop_path)


@contextmanager
def temporary_subfolder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a randomly named subfolder and delete it recursively when the block exits."""
    path = f"{parent}/{uuid.uuid4().hex}"
    create_temp_folder(spark, path)
    try:
        yield path
    finally:
        filesystem, hadoop_path = _open(spark, path)
        filesystem.delete(hadoop_path, True)


def claim_output_path(spark: SparkSession, root: str, name: str) -> str:
    """Reserve and return ``<root>/<name>`` for a dataset that is overwritten on reruns.

    A hidden marker file next to the dataset records ownership. An existing folder with no marker
    was not written by tablewright, so it is rejected rather than overwritten.
    """
    if not name.isidentifier():
        raise ValueError(f"{name!r} is not a plain dataset name")
    path = f"{root}/{name}"
    filesystem, marker = _open(spark, f"{root}/.{name}.tablewright")
    if not filesystem.exists(marker):
        if exists(spark, path):
            raise FileExistsError(
                f"{path} was not written by tablewright and will not be replaced"
            )
        filesystem.createNewFile(marker)
    return path


def require_outputs_absent(spark: SparkSession, root: str, *names: str) -> None:
    """Fail fast if any of a job's outputs already exists."""
    if existing := [name for name in names if exists(spark, f"{root}/{name}")]:
        raise FileExistsError(
            f"{root} already holds {existing}; choose another output folder"
        )


def is_complete(spark: SparkSession, path: str) -> bool:
    """Check for the ``_SUCCESS`` marker that Spark creates when a write completes."""
    return exists(spark, f"{path}/_SUCCESS")


def list_complete_versions(spark: SparkSession, path: str, name: str) -> list[int]:
    """List the version numbers of fully written ``<path>/<name>=<number>`` datasets in ascending order."""
    filesystem, marker_glob = _open(spark, f"{path}/{name}=*/_SUCCESS")
    folders = [
        marker.getPath().getParent().getName()
        for marker in filesystem.globStatus(marker_glob) or ()
    ]
    return sorted(int(folder.removeprefix(f"{name}=")) for folder in folders)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    filesystem, hadoop_path = _open(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a folder's immediate, non-hidden subfolders."""
    filesystem, hadoop_path = _open(spark, path)
    names = [
        entry.getPath().getName()
        for entry in filesystem.listStatus(hadoop_path)
        if entry.isDirectory()
    ]
    return sorted(name for name in names if not name.startswith(("_", ".")))


def holds(spark: SparkSession, path: str, pattern: str) -> bool:
    """Check whether any entry directly inside the folder matches the glob pattern."""
    filesystem, hadoop_path = _open(spark, f"{path}/{pattern}")
    return bool(filesystem.globStatus(hadoop_path))


def get_task_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a ``qualify_path`` result to a PyArrow file system and path; Python tasks cannot use Hadoop clients."""
    if urlsplit(path).scheme == "file":
        return fs.LocalFileSystem(), path.removeprefix("file:")
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))
