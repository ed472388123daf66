import logging
import os
from collections import defaultdict

import pytest

from tablewright.plans.bounded import create_local_df
from tablewright.reporting import LOGGER
from tablewright.session import build_session
from tests.awkward import write_edge_case_tables


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.01",
        help="the folder under TEST_DATA_DIR that the job tests read",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.driver.extraJavaOptions": f"-Dderby.stream.error.file={tmp_dir / 'derby.log'}",
            # Use a zone with daylight saving time to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir(request):
    return os.path.join(
        os.environ["TEST_DATA_DIR"], request.config.getoption("--tables")
    )


@pytest.fixture(scope="session")
def small_data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def large_data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_data_dir(small_data_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(small_data_dir, output_dir)
    return str(output_dir)


@pytest.fixture
def frame(spark):
    """Return a factory that builds a DataFrame from a schema and rows; single-column rows may be bare values."""
    return lambda schema, rows: create_local_df(
        spark, [row if isinstance(row, tuple) else (row,) for row in rows], schema
    )


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing and automatic broadcast joins to mimic query plans for large tables."""
    options = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in options.items():
        spark.conf.set(name, value)
    yield
    for name in options:
        spark.conf.unset(name)


@pytest.fixture
def reports():
    """Capture the report payloads logged during the test, as a list per topic."""
    reports_by_topic = defaultdict(list)
    handler = logging.Handler()
    original_level = LOGGER.level
    handler.emit = lambda record: reports_by_topic[record.topic].append(record.facts)
    LOGGER.addHandler(handler)
    LOGGER.setLevel(logging.INFO)
    yield reports_by_topic
    LOGGER.removeHandler(handler)
    LOGGER.setLevel(original_level)
