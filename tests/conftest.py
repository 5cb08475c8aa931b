import os
from pathlib import Path

import pytest

from tests.awkward_data import generate_edge_case_tables
from tests.building import write_data_dir
from tickflow.session import build_session
from tickflow.sources.warehouse import Warehouse

pytest.register_assert_rewrite("tests.comparing")

# Test jobs are too short to benefit from the optimizing JIT compiler.
FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "tickflow tests",
        {
            # Retry failed tasks once to mimic cluster behavior.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": f"{FAST_STARTUP_JVM_OPTIONS} -Dderby.stream.error.file={tmp_dir}/derby.log",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.checkpoint.dir": str(tmp_dir / "shared"),
            # Results must not depend on the session time zone, so test with one far from UTC.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dirs() -> dict[str, str]:
    """Return the sample data directories, keyed by scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder with the sample extracts")
    root = Path(os.environ["TEST_DATA_DIR"])
    return {scale: str(root / scale) for scale in ("sf0.001", "sf0.01", "sf0.1")}


@pytest.fixture(scope="session")
def data_dirs(sample_dirs, tmp_path_factory) -> dict[str, str]:
    """Return the sample, edge-case and empty data directories, keyed by name."""
    return {
        "sample": sample_dirs["sf0.01"],
        "awkward": write_data_dir(
            tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
        ),
        "empty": write_data_dir(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
