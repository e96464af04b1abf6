import os
from pathlib import Path

import pytest

from chatweir.session import build_session
from chatweir.sources.landed import SCHEMAS
from tests.support import append_landed_file


@pytest.fixture(scope="session")
def spark():
    """Create a session whose time zone has a DST transition within the test data. Results must not depend on it."""
    session = build_session(
        "chatweir tests",
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "Europe/Berlin",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of sample tables with realistic traffic data."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Create a directory of empty source tables."""
    data_dir = tmp_path_factory.mktemp("empty")
    for table in SCHEMAS:
        append_landed_file(data_dir, table, [])
    return str(data_dir)
