import pytest

from kerbline.session import build_session, settings
from kerbline.storage.scratch import CHECKPOINT_DIR
from tests.support import LARGE_INPUT_SETTINGS, get_sample_data_dir


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": 8,
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # Reduce planning and compilation overhead, which dominates the suite's thousands of tiny jobs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.codegen.cache.maxEntries": 2000,
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.ui.retainedExecutions": 10,
        "spark.buffer.pageSize": "2m",
        # Results must not depend on the session time zone, so test in one with a half-hour offset and DST.
        "spark.sql.session.timeZone": "America/St_Johns",
        CHECKPOINT_DIR: str(tmp_path_factory.mktemp("checkpoints")),
    }
    session = build_session("tests", "local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir():
    return get_sample_data_dir("sf0.01")


@pytest.fixture(params=["small", "as_if_large"])
def either_size(request, spark):
    """Run a test twice: once with the query plans for small inputs and once with those for large, skewed inputs."""
    with settings(
        spark, LARGE_INPUT_SETTINGS if request.param == "as_if_large" else {}
    ):
        yield


@pytest.fixture
def as_if_large(spark):
    with settings(spark, LARGE_INPUT_SETTINGS):
        yield
