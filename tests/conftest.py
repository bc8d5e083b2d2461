import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from unittest.mock import patch

import pytest

from editpulse.session import build_session
from editpulse.sources.files import FileSystem
from editpulse.sources.inputs import SCHEMAS
from tests.awkward import write_tables
from tests.failures import publish_and_stop
from tests.helpers import append_input_file

SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "8g",
    "spark.sql.ui.explainMode": "simple",
    # Thousands of tiny jobs gain nothing from the optimizing JIT compiler or disk preallocation.
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC"
    ),
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", SETTINGS)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session", autouse=True)
def stoppable_jobs():
    with patch.object(FileSystem, "publish", publish_and_stop):
        yield


@pytest.fixture(scope="session")
def background():
    pool = ThreadPoolExecutor(max_workers=6)
    yield pool, {}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def side_by_side(spark, request, background):
    """Run ``check(spark, **params)`` concurrently for all cases of a test; await the current one.

    Small Spark jobs spend most of their time waiting. Each case gets its own Spark session.
    """
    pool, futures = background

    def run(check) -> None:
        for item in request.session.items:
            if item.function is request.function and item not in futures:
                futures[item] = pool.submit(
                    check, spark.newSession(), **item.callspec.params
                )
        futures[request.node].result()

    return run


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("awkward")
    write_tables(folder, seed=1)
    return str(folder)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        append_input_file(folder, name, [])
    return str(folder)
