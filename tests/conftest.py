from __future__ import annotations

import os
from functools import partial

import pytest

from tests.support import make_inputs, session_setting
from tickertide.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    # The tests run many tiny jobs, for which the JVM's C2 JIT compiler costs more than it saves.
    jvm_options = (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    )
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": f"{jvm_options} -Dderby.system.home={temp_dir}",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tables() -> str:
    """Return the directory containing the sample tables."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def inputs_with(spark, tmp_path):
    """Return a factory that builds a directory of input tables from rows."""
    return partial(make_inputs, spark, tmp_path / "inputs")


@pytest.fixture
def no_broadcasts(spark):
    """Disable automatic broadcast joins for the duration of the test."""
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield
