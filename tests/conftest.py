"""Fixtures shared by all tests."""

import pytest

from daybook.session import build_session
from daybook.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark():
    """Create a shared local session. Its time zone enters DST within the test data, which must not affect results."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Europe/Warsaw",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.buffer.pageSize": "1m",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def warehouse(spark, tmp_path):
    """Create an empty warehouse."""
    return Warehouse(spark, str(tmp_path / "warehouse"))
