"""Shared fixtures for Spark sessions and feed directories."""

import os

import pytest

from tallywind.plans.build import build_warehouse
from tallywind.session import build_session
from tests import feeds


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_warehouse_dir = str(tmp_path_factory.mktemp("spark-warehouse"))
    session = build_session(
        local_cores=min(os.cpu_count(), 8),
        settings={
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.warehouse.dir": spark_warehouse_dir,
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def strict_spark(spark):
    """Return a session with a daylight saving time zone and automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return feeds.write_feeds(
        tmp_path_factory.mktemp("odd"), feeds.make_edge_case_feeds()
    )


@pytest.fixture(scope="session")
def clean_dir(tmp_path_factory):
    return feeds.write_feeds(tmp_path_factory.mktemp("clean"), feeds.make_valid_feeds())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return feeds.write_feeds(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def warehouse_dir(spark, clean_dir, tmp_path_factory):
    """Build a shared warehouse from the valid feeds. Tests must treat it as read-only."""
    output_dir = str(tmp_path_factory.mktemp("warehouse"))
    build_warehouse(spark, clean_dir, output_dir)
    return output_dir
