from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from gymfold import build_session
from gymfold.session import CHECKPOINT_DIR
from tests.support.club import Club
from tests.support.compare import get_physical_plan
from tests.support.scenarios import make_edge_case_club

SPARK_CONF = {
    "spark.sql.shuffle.partitions": "8",
    # Use a time zone with daylight saving time; results must not depend on it.
    "spark.sql.session.timeZone": "America/Santiago",
    # The remaining settings reduce the overhead of running thousands of small queries.
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn600m -XX:ReservedCodeCacheSize=1g",
    "spark.buffer.pageSize": "2m",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "20",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    warehouse_conf = {
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse"))
    }
    session = build_session("local[*]", **SPARK_CONF, **warehouse_conf)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get(CHECKPOINT_DIR, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1.", False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_dir) -> Path:
    """A small, realistic dataset."""
    return data_dir / "sf0.001"


@pytest.fixture(scope="session")
def unruly(tmp_path_factory) -> Path:
    """A dataset with nulls, duplicates, skewed keys and other edge cases."""
    return make_edge_case_club(seed=1).write(tmp_path_factory.mktemp("unruly"))


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> Path:
    return Club().write(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def staged_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every Parquet write during the test."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan(writer, *args, **options):
        plans.append(get_physical_plan(writer._df))
        original_parquet(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan)
    return plans
