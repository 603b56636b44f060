import pytest

from tastemill.session import CHECKPOINT_DIR, session_builder
from tastemill.sources.store import Store
from tests import odd_tables
from tests.support import SCALE_OUT_CONF, configured, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        session_builder("tastemill tests")
        .master("local[8]")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.default.parallelism", "4")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.maxMetadataStringLength", "1000")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.local.dir", str(tmp_path_factory.mktemp("local")))
        .config(CHECKPOINT_DIR, str(tmp_path_factory.mktemp("checkpoints")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def scaled_out(spark):
    """Force small tables to use the query plans intended for very large ones."""
    with configured(spark, SCALE_OUT_CONF):
        yield


@pytest.fixture(params=["small", "scaled_out"])
def both_plans(request, spark):
    """Run the test with both the small-table and the scale-out query plans."""
    with configured(spark, SCALE_OUT_CONF if request.param == "scaled_out" else {}):
        yield request.param


@pytest.fixture(scope="session")
def odd():
    """Return small tables of dirty, edge-case data as lists of dictionaries."""
    return odd_tables.build()


@pytest.fixture(scope="session")
def odd_dir(odd, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **odd)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))
