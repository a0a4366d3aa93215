"""Shared pytest fixtures for the Spark session and its configuration."""

import pytest
from tardiline.operators.ordered import MIN_BLOCK_ROWS_SETTING
from tardiline.session import build_session


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # The test suite generates far more code than a single job, so it needs a larger JVM code cache.
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m",
        # Use a zone with daylight saving time to check that results do not depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("tardiline-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def tiny_blocks(spark):
    """Lower the minimum block size so that even small groups are split into blocks."""
    spark.conf.set(MIN_BLOCK_ROWS_SETTING, "2")
    yield
    spark.conf.unset(MIN_BLOCK_ROWS_SETTING)
