import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

# Column names the operators use internally, which may also appear in a caller's DataFrame.
CONFLICTING_COLUMNS = "doc digest found _doc _DIGEST _found _size _rank _slot _spans _verdict _first row count kind".split()


@pytest.fixture
def documents(frame):
    """Return a DataFrame factory for texts or (id, text) pairs, with extra columns to expose name collisions."""

    def build(items):
        pairs = [
            item if isinstance(item, tuple) else (doc_id, item)
            for doc_id, item in enumerate(items)
        ]
        return frame("doc_id long, text string", pairs).withColumns(
            {name: F.lit("own") for name in CONFLICTING_COLUMNS}
        )

    return build


@pytest.fixture(scope="session")
def corpus(data_dir):
    """Load the documents dataset as (id, text) pairs."""
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
