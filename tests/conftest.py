import os
from pathlib import Path

import pytest

from studydock.session import get_session
from studydock.sources.scratch import Scratch


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    # Use all cores and retry a failed task once.
    session = get_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds the datasets sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_data(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_data(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture
def setting(spark):
    """Override session configs for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def many_partitions(setting):
    """Spread even small inputs across several shuffle partitions to mimic large data."""
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    setting("spark.sql.shuffle.partitions", "7")


@pytest.fixture
def scratch_rows(monkeypatch) -> list[int]:
    """Record the row count of each intermediate table materialized during a test."""
    row_counts = []
    original_materialize = Scratch.materialize

    def materialize_and_count(scratch: Scratch, df):
        materialized = original_materialize(scratch, df)
        row_counts.append(materialized.count())
        return materialized

    monkeypatch.setattr(Scratch, "materialize", materialize_and_count)
    return row_counts
