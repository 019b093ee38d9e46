import os
import tempfile

import pytest

from fleetlens.session import build_session

TABLE_NAMES = [
    "trace_events", "xevent_records", "perf_counter_samples", "activity_snapshots",
    "file_io_samples", "index_usage_samples", "server_databases", "backup_history",
    "principals", "permission_grants", "people", "change_log",
    "package_objects", "mail_items", "agent_jobs", "volume_samples",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="fleetlens-test-ckpt-")
    session = build_session("fleetlens-tests", master="local[4]", shuffle_partitions=8,
                            extra_conf={"spark.checkpoint.dir": ckpt,
                                        "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf_dir():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(data_root(), "odd")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="fleetlens-test-")
