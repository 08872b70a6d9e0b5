import os
from pathlib import Path

import pytest

from rentframe import build_session
from rentframe.sources import database
from tests.support.awkward import EdgeCaseExport
from tests.support.exports import write_export

pytest.register_assert_rewrite("tests.support.compare")


class SimulatedCrash(Exception):
    """Raised to simulate a failure of the machine running a job."""


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # Disable isolation so the many test sessions can share generated code.
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.log.level": "FATAL",
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    return build_session("local[*]", settings)


@pytest.fixture
def cluster(spark):
    """Return a session that mimics cluster-scale plans: no auto-broadcast, partition coalescing or skew splitting."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.adaptive.skewJoin.enabled", "false")
    return session


def _sample_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the sample export {name}.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def sample_export() -> str:
    return _sample_data_path("sf0.01")


@pytest.fixture(scope="session")
def large_export() -> str:
    return _sample_data_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_export(tmp_path_factory) -> str:
    return write_export(
        tmp_path_factory.mktemp("awkward"), files=3, **EdgeCaseExport(1).tables()
    )


@pytest.fixture(scope="session")
def empty_export(tmp_path_factory) -> str:
    return write_export(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def export(tmp_path):
    """Return a factory that writes the given rows as an export and returns its directory."""
    return lambda **tables: write_export(tmp_path / "export", **tables)


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "database")


@pytest.fixture
def stop_before_commit(monkeypatch):
    """Return a helper that runs a job and crashes it after all files are written but before they are committed."""

    def raise_crash(*_):
        raise SimulatedCrash("stopped by the test")

    def run_until_commit(job):
        with monkeypatch.context() as patch:
            patch.setattr(database, "publish_manifest", raise_crash)
            with pytest.raises(Exception, match="stopped by the test"):
                job()

    return run_until_commit
