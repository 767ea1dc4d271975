"""Shared fixtures.

``TEST_DATA_DIR`` points to the directory containing the datasets. By default, full-table tests run on ``sf0.01`` and,
if present, on ``odd``, which has nulls and duplicate rows. Set ``TEST_DATA_SETS`` to a comma-separated list to override.
"""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
import pytest

from concilio import settings
from concilio.cli import discover_jobs
from concilio.session import build_session
from concilio.sources.tables import SCHEMAS

DATA_ROOT = Path(os.environ["TEST_DATA_DIR"])
DATA_SETS = os.environ.get(
    "TEST_DATA_SETS", "sf0.01,odd" if (DATA_ROOT / "odd").is_dir() else "sf0.01"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    config = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        # Tests run many tiny jobs, for which the JVM's optimising compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.checkpoint.dir": str(tmp_path_factory.getbasetemp() / "shared"),
    }
    session = build_session("concilio-tests", "local[4]", config)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session", params=DATA_SETS.split(","))
def data_dir(request):
    return str(DATA_ROOT / request.param)


@pytest.fixture(scope="session")
def duck(data_dir):
    """Yield a DuckDB connection with the dataset's tables registered as views."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        yield connection


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Run the jobs named by the ``job`` parameter of the module's selected tests concurrently; yield futures by name."""
    selected_tests = [
        item
        for item in request.session.items
        if item.module is request.module and "job" in item.fixturenames
    ]
    job_names = dict.fromkeys(item.callspec.params["job"] for item in selected_tests)
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(
            lambda job=discover_jobs()[name]: job(spark, data_dir).toArrow()
        )
        for name in job_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def as_if_huge(spark):
    """Disable broadcast joins and lower size thresholds so that small inputs exercise the large-table code paths."""
    overrides = {
        settings.BROADCAST_BYTES.key: "-1",
        settings.HOT_KEY_ROWS.key: "5",
        settings.HOT_SIGNATURE_ROWS.key: "20",
        settings.CLUSTER_BLOCK_PAIRS.key: "40",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for key, value in overrides.items():
        spark.conf.set(key, value)
    yield
    for key in overrides:
        spark.conf.unset(key)


@pytest.fixture(params=["small", "huge"])
def either_size(request):
    """Run a test on both the broadcast and the shuffle code paths."""
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")
