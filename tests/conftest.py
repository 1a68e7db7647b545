"""Fixtures shared by all tests."""

import os
import uuid
from contextlib import contextmanager
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from flightloom.operators.joins import BROADCAST_SETTING
from flightloom.operators.skew import HOT_KEY_SETTING
from flightloom.session import build_session, session_settings
from flightloom.sinks.day_table import DayTable
from flightloom.sources.pieces import PIECE_SETTING
from tests.helpers import write_feed
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    # Tests are too short to benefit from the optimising JIT compiler.
    java_options = [
        "-XX:TieredStopAtLevel=1",
        "-XX:ReservedCodeCacheSize=512m",
        f"-Dderby.stream.error.file={temp_dir / 'derby.log'}",
    ]
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(temp_dir / "shared"),
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.driver.extraJavaOptions": " ".join(java_options),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("flightloom tests", "local[4]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables at several scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Create a directory of small edge-case tables with ties, nulls and boundary values."""
    data_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(data_root, tmp_path_factory) -> str:
    """Create a directory of empty tables with the same schemas as the sample tables."""
    data_dir = tmp_path_factory.mktemp("empty")
    for path in (data_root / "sf0.001").glob("*.parquet"):
        pq.write_table(pq.read_schema(path).empty_table(), data_dir / path.name)
    return str(data_dir)


@pytest.fixture
def new_york(spark):
    """Use a non-UTC session time zone that observes daylight saving time."""
    with session_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        yield


@pytest.fixture
def everything_is_large(spark):
    """Force small inputs onto the code paths for hot keys, large files and large lookup tables."""
    settings = {
        HOT_KEY_SETTING: "3",
        PIECE_SETTING: "400",
        BROADCAST_SETTING: "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture(params=["ordinary", "large"])
def any_size(request):
    """Run a test both with and without `everything_is_large`."""
    if request.param == "large":
        request.getfixturevalue("everything_is_large")


@pytest.fixture(params=["mounted", "remote"])
def any_store(request, spark, tmp_path):
    """Yield a function that maps a directory to a local path or a URI only Spark can read."""
    if request.param == "mounted":
        yield str
        return
    mount_table = f"store{uuid.uuid4().hex}"
    with session_settings(
        spark, {f"fs.viewfs.mounttable.{mount_table}.link./data": tmp_path.as_uri()}
    ):
        yield lambda path: f"viewfs://{mount_table}/data/{Path(path).relative_to(tmp_path)}"


@pytest.fixture
def gathered_per_file(spark, tmp_path):
    """Yield a function that measures a feed job's task result bytes per extra file in a day."""
    sc = spark.sparkContext

    def measure_result_bytes(job, num_files: int) -> int:
        work_dir = tmp_path / str(num_files)
        scheduler = sc._jsc.sc().dagScheduler()
        keys = (
            f"2024-01-15/{uuid.UUID(int=n * 3**70 % 2**128)}.csv"
            for n in range(num_files)
        )
        feed_root = write_feed(work_dir / "feed", dict.fromkeys(keys, "gate\n1"))
        first_stage_id = scheduler.nextStageId()
        job(feed_root, work_dir)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        status_store = sc._jsc.sc().statusStore()
        stage_ids = range(first_stage_id, scheduler.nextStageId())
        tracked_ids = filter(sc.statusTracker().getStageInfo, stage_ids)
        return sum(
            status_store.lastStageAttempt(stage_id).resultSize()
            for stage_id in tracked_ids
        )

    # Force distributed file listing so that Spark's listings count towards task result size.
    with session_settings(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.threshold": "0"}
    ):
        yield lambda job: (
            measure_result_bytes(job, 4500) - measure_result_bytes(job, 1500)
        ) / 3000


@pytest.fixture
def crash(monkeypatch):
    """Return a context manager in which partition overwrites fail just after deleting old rows."""
    original_replace = DayTable.replace

    def delete_partitions_and_fail(table, df, days=()):
        original_replace(table, df.limit(0), days)
        raise InterruptedError

    @contextmanager
    def simulate_crash():
        with monkeypatch.context() as patch:
            patch.setattr(DayTable, "replace", delete_partitions_and_fail)
            yield

    return simulate_crash
