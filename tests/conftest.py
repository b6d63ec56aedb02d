import pytest

from reeltally.session import build_session
from tests.odd_tables import make_edge_case_tables
from tests.support import sample_dir, write_tables

TEST_SPARK_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.showConsoleProgress": "false",
    # The suite runs thousands of tiny queries, so code generation and memory page allocation dominate its runtime.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.buffer.pageSize": "1m",
}


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    session = build_session("local[*]", TEST_SPARK_CONF)
    session.sparkContext.setLogLevel("ERROR")
    derby_log = tmp_path_factory.mktemp("derby") / "derby.log"
    session._jvm.System.setProperty("derby.stream.error.file", str(derby_log))
    yield session
    session.stop()


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark configuration for the duration of one test."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def many_partitions(settings):
    """Disable partition coalescing and automatic broadcast joins so that tiny inputs execute like large ones."""
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture(scope="session", params=["sample", "odd", "empty"])
def data_dir(request, spark, tmp_path_factory):
    """Return a directory of input tables: sample data, handwritten edge cases or empty tables."""
    if request.param == "sample":
        return sample_dir("sf0.01")
    return write_tables(
        tmp_path_factory.mktemp(request.param),
        **(make_edge_case_tables() if request.param == "odd" else {})
    )
