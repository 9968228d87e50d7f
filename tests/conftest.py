import os
from pathlib import Path

import pytest

from adtally import build_session
from tests import archives


@pytest.fixture(scope="session")
def spark():
    # Use a time zone with daylight saving to expose timestamps that are not handled in UTC.
    session = build_session(
        "adtally-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_archive() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_archive(tmp_path_factory) -> str:
    return archives.write_archive(
        tmp_path_factory.mktemp("awkward"), **archives.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_archive(tmp_path_factory) -> str:
    return archives.write_archive(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", params=["sample", "awkward"])
def archive(request) -> str:
    return request.getfixturevalue(f"{request.param}_archive")
