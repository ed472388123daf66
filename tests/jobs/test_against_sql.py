"""Compare every job that can be expressed in SQL with its reference query, run in DuckDB."""

import re

import pytest

from tablewright.jobs import discover_jobs
from tablewright.jobs.sql import load_statements
from tests.helpers import assert_same_rows, explain_plan, run_sql

JOBS = discover_jobs()
STATEMENTS = load_statements()


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_sql_and_avoids_expensive_operators(spark, data_dir, name):
    result = JOBS[name](spark, data_dir)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython|percentile",
        explain_plan(result),
    )
    assert_same_rows(result.toArrow(), run_sql(data_dir, STATEMENTS[name]))


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_sql_on_edge_case_tables(spark, awkward_data_dir, name):
    assert_same_rows(
        JOBS[name](spark, awkward_data_dir).toArrow(),
        run_sql(awkward_data_dir, STATEMENTS[name]),
    )
