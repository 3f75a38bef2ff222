"""Shared fixtures for the Spark session and test data directories."""

import contextlib
import os

import pytest

from affinity.session import build_session
from tests import awkward_data


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "2",
        # Reduce planning and compilation overhead, which dominates the runtime of thousands of tiny jobs.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.ui.explainMode": "simple",
        "spark.buffer.pageSize": "1m",
        "spark.ui.showConsoleProgress": "false",
        # Fail the test if the optimizer turns a join into a cross join.
        "spark.sql.crossJoin.enabled": "false",
        # A time zone with DST and a half-hour offset exposes unintended timestamp conversions.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    # Start in a temporary directory so that, as on a cluster, Python workers cannot import the package.
    with contextlib.chdir(tmp_path_factory.mktemp("workers")):
        session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return awkward_data.write_data_dir(
        tmp_path_factory.mktemp("awkward"), awkward_data.generate_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return awkward_data.write_data_dir(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def configure(spark):
    """Override the Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(settings):
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def cluster_like(configure):
    """Disable automatic broadcast joins and partition coalescing so small tables are planned like large ones."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "8",
        }
    )


@pytest.fixture
def packed_products(monkeypatch):
    """Force the packed multiplication strategy, which is normally used only for large tables."""
    monkeypatch.setattr("affinity.operators.product.plan.PACK_ABOVE", 0)
