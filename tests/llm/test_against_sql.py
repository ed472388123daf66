import duckdb
import pytest

from tablewright.llm import jobs, sql
from tests.helpers import rows


@pytest.mark.parametrize(
    "job, statement",
    [
        pytest.param(
            jobs.nearest_embeddings, sql.NEAREST_EMBEDDINGS, id="nearest_embeddings"
        ),
        pytest.param(
            jobs.near_duplicate_classes,
            sql.NEAR_DUPLICATE_CLASSES,
            id="near_duplicate_classes",
        ),
        pytest.param(
            jobs.deduplicated_lines, sql.DEDUPLICATED_LINES, id="deduplicated_lines"
        ),
    ],
)
def test_job_matches_reference_sql(spark, data_dir, job, statement):
    result = job(spark, data_dir)
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(statement)
        assert result.columns == expected.columns
        assert sorted(rows(result)) == sorted(expected.fetchall())
