import os

import pytest

from millpond.operators.skew import MAX_GROUP_ROWS_SETTING
from millpond.session import build_session, scoped_conf


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a non-UTC zone, since results must not depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kolkata",
    }
    session = build_session("millpond tests", "local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """Return the directory of the sf0.001, sf0.01 and sf0.1 sample logs. Skip the test if TEST_DATA_DIR is unset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the samples")
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def work_dir(tmp_path):
    return str(tmp_path / "work")


@pytest.fixture
def small_tasks(spark):
    """Lower the skew threshold so that groups of more than 8 rows are too large for one task."""
    with scoped_conf(spark, {MAX_GROUP_ROWS_SETTING: "8"}):
        yield
