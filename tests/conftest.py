import os
import uuid
from pathlib import Path

import pytest

from tests.odd_archive import write_edge_case_archive
from tests.support import FeedFileWriter
from tripwell import CatalogDestination, FolderDestination, create_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Spark session in a time zone with daylight saving time, which must not affect results."""
    temp_dir = tmp_path_factory.mktemp("spark")
    session = create_session(
        {
            "spark.master": "local[*,2]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_archive() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"


@pytest.fixture(scope="session")
def odd_archive(tmp_path_factory) -> Path:
    return write_edge_case_archive(tmp_path_factory.mktemp("odd_archive"))


@pytest.fixture(params=["sample_archive", "odd_archive"])
def archive(request) -> Path:
    return request.getfixturevalue(request.param)


@pytest.fixture
def dataset() -> str:
    return f"test_{uuid.uuid4().hex[:12]}"


@pytest.fixture
def folders(spark, tmp_path) -> FolderDestination:
    return FolderDestination(spark, str(tmp_path / "lake"))


@pytest.fixture
def catalog(spark, tmp_path) -> CatalogDestination:
    return CatalogDestination(spark, str(tmp_path / "lake"))


@pytest.fixture(params=["folders", "catalog", "warehouse"])
def destination(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def publisher(spark, tmp_path) -> FeedFileWriter:
    return FeedFileWriter(spark, tmp_path / "feed")
