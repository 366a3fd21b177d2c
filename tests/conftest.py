import os
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

from tests.made_up import generate_edge_case_tables, write_tables
from tickplay.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    config = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        # A time zone with a half-hour offset exposes day or window boundaries not computed in UTC.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("tickplay-tests", "local[*]", config)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> Path:
    """Directory of realistic tables with a few thousand rows."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> Path:
    """Directory of small edge-case tables: ties, nulls, duplicates, hot keys and boundary values."""
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> Path:
    """Directory of empty tables."""
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session", params=["sample", "awkward", "empty"])
def data_dir(request) -> Path:
    """Data directory, parametrized over the sample, edge-case and empty datasets."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="module")
def side_by_side(request) -> Callable[[Callable[[str], object]], dict[str, Future]]:
    """Return a runner that calls `task(name)` for the `name` of each selected test in the module.

    Jobs on small tables leave most cores idle, so several run concurrently.
    """
    module_items = [
        item for item in request.session.items if item.module is request.module
    ]
    items_by_name = {
        item.callspec.params["name"]: item
        for item in module_items
        if "name" in item.fixturenames
    }

    def run_concurrently(task: Callable[[str], object]) -> dict[str, Future]:
        with ThreadPoolExecutor(5) as pool:
            return {name: pool.submit(task, name) for name in items_by_name}

    return run_concurrently
