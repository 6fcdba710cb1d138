import os
from pathlib import Path

import pytest

from playstrata.session import start_session
from playstrata.sources.lake import Lake
from tests.archives import generate_edge_case_tables, write_archive


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        # Tests are short and dominated by query planning, so they run fastest with only the C1 JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    return start_session("playstrata tests", settings)


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to an archive of about 600 realistic playlists."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01.",
            returncode=4,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Return the path to a small archive with many nulls, duplicates, conflicts and boundary values."""
    return write_archive(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Return the path to an archive of empty tables."""
    return write_archive(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))
