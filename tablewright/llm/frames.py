"""Helpers for applying NumPy code to a text column and joining the results back to the documents."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.expressions import column
from tablewright.llm.arrays import SLICE_BYTES, slice_by_bytes, release_memory
from tablewright.plans.storage import materialize

NULL_ID_SENTINEL = -(1 << 63)
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def map_values(
    values: Column,
    factory: Callable[[], Callable[[pa.Array], pa.Array]],
    dtype: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply a function to a string or binary column in slices of bounded size.

    Each task calls ``factory`` once and applies the returned function to every slice.
    """

    @F.arrow_udf(dtype)
    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform = None
        for batch in batches:
            release_memory()
            transform = transform or factory()
            for batch_slice in slice_by_bytes(batch, slice_bytes):
                yield transform(batch[batch_slice])
        release_memory()

    return map_batches(values)


def text_or_empty(name: str) -> Column:
    """Return the column as a string, with nulls replaced by empty strings."""
    return F.coalesce(column(name).cast("string"), F.lit(""))


def unused_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {col_name.lower() for col_name in df.columns}
    while name in existing_names:
        name += "_"
    return name


def row_key(id_col: str, text_col: str) -> tuple[Column, Column]:
    """Return a document's composite key: its id, with null mapped to the minimum long, and a digest of its text.

    The digest prevents offsets found in one text from being applied to a different text with the same id.
    """
    return F.coalesce(column(id_col).cast("long"), F.lit(NULL_ID_SENTINEL)), F.xxhash64(
        text_or_empty(text_col)
    )


def keyed_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Project the documents to non-null ``doc``, ``digest`` and ``text`` columns."""
    doc_id, digest = row_key(id_col, text_col)
    return docs.select(
        doc_id.alias("doc"),
        digest.alias("digest"),
        text_or_empty(text_col).alias("text"),
    )


def join_findings(
    docs: DataFrame, id_col: str, text_col: str, findings: DataFrame
) -> tuple[DataFrame, str]:
    """Left join the ``found`` column from ``findings``, which must be unique on ``doc`` and ``digest``.

    Returns the joined DataFrame and the name of the new column, which is null for unmatched documents.
    """
    doc_col, digest_col, found_col = (
        unused_name(docs, name) for name in ("_doc", "_digest", "_found")
    )
    doc_id, digest = row_key(id_col, text_col)
    findings = findings.select("doc", "digest", "found").toDF(
        doc_col, digest_col, found_col
    )
    # Use a sort-merge join: findings grow with the corpus, and Spark's size estimate is too unreliable to broadcast.
    joined = docs.join(
        findings.hint("merge"),
        (doc_id == F.col(doc_col)) & (digest == F.col(digest_col)),
        "left",
    )
    return joined.drop(doc_col, digest_col), found_col


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def store_and_release(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and have Spark delete the job's shuffle files without waiting for garbage collection."""
    conf = df.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_SETTING)
    conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return materialize(df)
    finally:
        conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def use_small_batches(spark: SparkSession) -> None:
    """Limit the Arrow batches sent to Python to a few megabytes, unless the session already sets a limit."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, "3800k")
