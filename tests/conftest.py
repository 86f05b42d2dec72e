import pytest

from snowline.runtime import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a daylight saving time zone. Results must not depend on the session time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture
def set_conf(spark):
    """Override Spark config values for one test and restore them afterwards."""
    original_conf = {}

    def override_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
