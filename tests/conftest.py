"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import SparkSession

from voltlake.session import WAREHOUSE_CONF, ensure_checkpoint_dir


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("voltlake-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(session, tempfile.mkdtemp(prefix="voltlake-test-ckpt-"))
    session.conf.set(WAREHOUSE_CONF, tempfile.mkdtemp(prefix="voltlake-test-wh-"))
    yield session
    session.stop()


@pytest.fixture
def fresh_warehouse(spark):
    """A new, empty warehouse folder for one test."""
    old = spark.conf.get(WAREHOUSE_CONF)
    spark.conf.set(WAREHOUSE_CONF, tempfile.mkdtemp(prefix="voltlake-test-wh-"))
    yield spark.conf.get(WAREHOUSE_CONF)
    spark.conf.set(WAREHOUSE_CONF, old)
