"""Build and send search index documents in the bulk API's newline-delimited JSON format."""

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.expressions import column
from tablewright.functions.json_text import to_json_document
from tablewright.sources.folders import claim_output_path

DOCUMENTS_PER_REQUEST = 2000


@dataclass(frozen=True)
class SearchIndexClient:
    """Adapter for a caller-supplied search engine client.

    ``recreate`` clears the named index. ``send`` is called on the executors; it posts one
    bulk request body and returns the parsed response.
    """

    recreate: Callable[[str], object]
    send: Callable[[str], dict]


def index_name(name: str) -> str:
    """Validate an index name and lowercase it, as search engines require."""
    if not re.fullmatch(r"[^\W_][\w.-]*", name):
        raise ValueError(f"{name!r} is not a valid index name")
    return name.lower()


def document_id(key_columns: Sequence[str]) -> Column:
    """Hash the key columns into a deterministic ID, so that resending a document overwrites it."""
    return F.sha2(F.to_json(F.struct(*map(column, key_columns))), 256)


def to_documents(
    df: DataFrame, index: str, key_columns: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Add ``index_name``, ``doc_id`` and a ``document`` column with ``fields`` serialized as JSON."""
    return df.withColumns(
        {
            "index_name": F.lit(index_name(index)),
            "doc_id": document_id(key_columns),
            "document": to_json_document(df, fields),
        }
    )


def _bulk_entry() -> Column:
    action = F.expr(
        "to_json(named_struct('index', named_struct('_index', index_name, '_id', doc_id)))"
    )
    return F.concat_ws("\n", action, "document")


def rebuild_bulk_folder(documents: DataFrame, root: str, index: str) -> None:
    """Overwrite ``<root>/index/<index>`` with an action line and a document line per row."""
    index_root = claim_output_path(documents.sparkSession, root, "index")
    documents.select(_bulk_entry()).write.mode("overwrite").text(
        f"{index_root}/{index_name(index)}"
    )


def send_documents(documents: DataFrame, send: Callable[[str], dict]) -> DataFrame:
    """Bulk-index the documents when the DataFrame is evaluated, recording per-document errors in ``refusal``.

    A rejected document does not block the others. A failed request fails its task, and Spark's
    retry is idempotent because document IDs are deterministic.
    """

    def send_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, batch.num_rows, DOCUMENTS_PER_REQUEST):
                chunk = batch.slice(offset, DOCUMENTS_PER_REQUEST)
                response = send(
                    "".join(f"{entry}\n" for entry in chunk["_entry"].to_pylist())
                )
                errors = [item["index"].get("error") for item in response["items"]]
                error_messages = pa.array(
                    [None if error is None else str(error) for error in errors],
                    pa.string(),
                )
                yield chunk.drop_columns("_entry").append_column(
                    "refusal", error_messages
                )

    schema = documents.withColumn("refusal", F.lit(None).cast("string")).schema
    return documents.withColumn("_entry", _bulk_entry()).mapInArrow(
        send_partition, schema
    )
