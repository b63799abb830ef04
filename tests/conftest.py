import os
from pathlib import Path

import pytest

from routebasket.operators import partitioning
from routebasket.session import build_session, session_options
from tests.awkward import generate_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            # Far from both UTC and the business time zone, to expose code that assumes either.
            "spark.sql.session.timeZone": "Asia/Tokyo",
            # Thousands of tiny queries run faster without the optimizing JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.driver.memory": "4g",
            "spark.sql.ui.explainMode": "simple",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample() -> str:
    """Path to a realistic set of input tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Path to small input tables with many nulls, ties, duplicates and boundary values."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """Path to a full set of empty input tables."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def given(tmp_path_factory):
    """Factory that writes the given rows as input tables and returns their folder."""
    return lambda **tables: write_tables(tmp_path_factory.mktemp("given"), **tables)


@pytest.fixture
def no_broadcasts(spark, monkeypatch):
    """Disable auto-broadcast joins so that small lookup tables use the same query plans as large ones."""
    monkeypatch.setattr(partitioning, "HOT_KEYS", 3)
    with session_options(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
