"""Fixtures that load the test tables as pandas DataFrames indexed by their key."""

import pytest

from tests.helpers import load


@pytest.fixture(scope="session")
def readings(data_dir):
    return load(data_dir, "compressor_readings")


@pytest.fixture(scope="session")
def marked(readings):
    return readings[~readings.index.duplicated() & readings.y.isin([0, 1])]


@pytest.fixture(scope="session")
def loans(data_dir):
    return load(data_dir, "loan_applications")


@pytest.fixture(scope="session")
def decided(loans):
    labelled = loans[loans.outcome.notna()]
    return labelled.assign(target=labelled.outcome.rank(method="dense").astype(int) - 1)


@pytest.fixture(scope="session")
def particles(data_dir):
    return load(data_dir, "particle_events")


@pytest.fixture(scope="session")
def classified(particles):
    labelled = particles[particles.event_class.isin(["s", "b"])]
    return labelled.assign(y=(labelled.event_class == "s").astype(int))


@pytest.fixture(scope="session")
def payments(data_dir):
    return load(data_dir, "card_payments")


@pytest.fixture(scope="session")
def settled(payments):
    return payments[payments.is_fraud.isin([0, 1])]


@pytest.fixture(scope="session")
def wines(data_dir):
    return load(data_dir, "wine_samples")
