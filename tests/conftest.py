import os

import pytest

from tallyhouse.operators.timeline import MIN_SLICE_ROWS_SETTING
from tallyhouse.session import local_session
from tests import odd_tables
from tests.plain_sql import Comparison, selected_names


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = local_session()
    session.sparkContext.setLogLevel("OFF")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tiny_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return odd_tables.write(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session", autouse=True)
def odd(request, spark, odd_dir):
    """Start the queries on the edge-case tables up front so that they run concurrently with the other tests.

    Their session uses a non-UTC time zone with a daylight saving transition within the tables' date range.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Australia/Adelaide")
    with Comparison(
        session, odd_dir, selected_names(request, "test_on_odd_tables")
    ) as comparison:
        yield comparison


@pytest.fixture
def slicing(spark):
    """Lower the hot-key threshold so that small inputs exercise the sliced code path."""
    spark.conf.set(MIN_SLICE_ROWS_SETTING, "4")
    yield
    spark.conf.unset(MIN_SLICE_ROWS_SETTING)


@pytest.fixture(params=["whole", "sliced"])
def either_path(request):
    """Run a test once with plain window functions and once with hot-key slicing."""
    if request.param == "sliced":
        request.getfixturevalue("slicing")
