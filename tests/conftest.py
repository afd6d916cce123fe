import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests import awkward
from watchtally.session import build_session
from watchtally.sources.registry import parse_record_fields
from watchtally.sources.scratch import SHARED_FOLDER_SETTING


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a non-UTC Spark session to expose any dependence on the session time zone."""
    settings = {
        SHARED_FOLDER_SETTING: str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


def sample_data_dir(scale):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample data", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def data_dir():
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_data_dir():
    return sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("awkward")
    awkward.write_tables(folder, seed=1)
    return str(folder)


@pytest.fixture(params=["data_dir", "awkward_dir"])
def any_dir(request):
    """Parametrize a test over the sample tables and the small tables of ties and edge cases."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def run_ahead(request):
    """Yield a helper that submits a function to a thread pool for each selected test in the module.

    Query planning dominates runtime on small tables, so running queries concurrently saves
    minutes. The function receives each test's parameters; the futures are keyed by test name.
    """
    tests = [test for test in request.session.items if test.module is request.module]
    pool = ThreadPoolExecutor(4)
    yield lambda func: {
        test.name: pool.submit(func, **test.callspec.params) for test in tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="session")
def registry():
    return {
        schema_id: parse_record_fields(schema)
        for schema_id, schema in awkward.WRITER_SCHEMAS.items()
    }
