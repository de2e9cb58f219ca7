"""Shared fixtures for the Spark session, data directories and configuration overrides."""

import os
from contextlib import contextmanager

import pytest

from centwise.operators.skew import HOT_GROUP_ROWS_SETTING
from centwise.session import build_session
from centwise.sources.scratch import CHECKPOINT_DIR_SETTING
from tests.awkward_tables import awkward_tables, write_tables

LARGE_SCALE_PLANS = {
    HOT_GROUP_ROWS_SETTING: "20",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
NO_PARTITION_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
NON_UTC_TIME_ZONE = {"spark.sql.session.timeZone": "America/St_Johns"}


@pytest.fixture(scope="session")
def shared_dir(tmp_path_factory):
    return tmp_path_factory.mktemp("shared")


@pytest.fixture(scope="session")
def spark(shared_dir):
    settings = {
        CHECKPOINT_DIR_SETTING: str(shared_dir),
        # Retry failed tasks, as on a cluster.
        "spark.master": "local[*,2]",
        "spark.driver.memory": "6g",
        # Every test runs new code on few rows, so full JIT optimisation never pays off.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": f"{shared_dir}/warehouse",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("centwise-tests", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def data_dir(samples_dir):
    return os.path.join(samples_dir, "sf0.001")


@pytest.fixture(scope="session")
def larger_data_dir(samples_dir):
    return os.path.join(samples_dir, "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(awkward_tables(), tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(
        dict.fromkeys(awkward_tables(), []), tmp_path_factory.mktemp("empty")
    )


@contextmanager
def changed_settings(spark, settings):
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@pytest.fixture
def large_scale_plans(spark):
    """Force large-scale plans by disabling auto-broadcast joins and lowering the skew threshold."""
    with changed_settings(spark, LARGE_SCALE_PLANS):
        yield


@pytest.fixture
def many_slices(spark):
    """Disable AQE coalescing of small shuffle partitions."""
    with changed_settings(spark, NO_PARTITION_COALESCING):
        yield


@pytest.fixture
def foreign_time_zone(spark):
    """Use a session time zone with daylight saving time and a fractional-hour UTC offset."""
    with changed_settings(spark, NON_UTC_TIME_ZONE):
        yield
