import uuid

import pytest

from adweir.operators.lookup import BROADCAST_LIMIT_SETTING
from adweir.session import build_session, default_settings
from tests import awkward_tables
from tests.support import Tables, get_data_folder

# Test inputs are too small to justify the overhead of the optimizing JIT compiler.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)
DATASET_WRITERS = {"awkward": awkward_tables.write, "empty": awkward_tables.write_empty}


def pytest_addoption(parser):
    parser.addoption(
        "--datasets",
        default="awkward,sf0.01",
        help="what the ready-made runs are checked on: awkward, empty, or folders in TEST_DATA_DIR",
    )


def pytest_generate_tests(metafunc):
    if "tables" in metafunc.fixturenames:
        dataset_names = metafunc.config.getoption("--datasets", "awkward,sf0.01").split(
            ","
        )
        metafunc.parametrize("tables", dataset_names, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a time zone with DST, since results must not depend on the time zone."""
    session = build_session(
        "adweir-tests",
        "local[4]",
        **{
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def tables(request, tmp_path_factory):
    if request.param in DATASET_WRITERS:
        folder = tmp_path_factory.mktemp(request.param)
        DATASET_WRITERS[request.param](folder)
        return Tables(folder)
    return Tables(get_data_folder(request.param))


@pytest.fixture(scope="session")
def sample():
    """Return sample tables with realistic patterns for accuracy tests."""
    return Tables(get_data_folder("sf0.01"))


@pytest.fixture(scope="session")
def new_database(spark):
    """Return a factory that writes the `partner` table to a new in-memory database and returns its JDBC URL."""
    null_stream_method = "java.io.OutputStream.nullOutputStream"
    spark._jvm.System.setProperty("derby.stream.error.method", null_stream_method)

    def create_database(df):
        url = f"jdbc:derby:memory:test{uuid.uuid4().hex}"
        df.write.jdbc(f"{url};create=true", "partner")
        return url

    return create_database


@pytest.fixture
def no_broadcasts(spark):
    """Disable broadcast joins by treating every lookup table as too large."""
    broadcast_conf = {
        BROADCAST_LIMIT_SETTING: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with default_settings(spark, broadcast_conf):
        yield
