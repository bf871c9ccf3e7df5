import os
import shutil

import pytest
from shelfmart.session import build_session
from shelfmart.sources.warehouse import Warehouse
from tests.shop_data import make_dirty_shop, make_clean_shop, write_source


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # On tiny inputs, whole-stage codegen takes longer than running the stage.
        "spark.sql.codegen.wholeStage": "false",
        # Use a zone with daylight saving time to expose any dependence on the time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("shelfmart-tests", settings=settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test."""
    previous = {}

    def set_conf(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            previous.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in previous.items():
        spark.conf.set(name, value)


@pytest.fixture
def many_partitions(configure):
    """Disable AQE partition coalescing, so that small inputs still spread over many tasks."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture(scope="session")
def sample():
    """Return a function that maps a scale factor to its sample data directory."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return lambda scale: os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def tidy_source(tmp_path_factory):
    return write_source(tmp_path_factory.mktemp("tidy"), **make_clean_shop())


@pytest.fixture(scope="session")
def hostile_source(tmp_path_factory):
    return write_source(tmp_path_factory.mktemp("hostile"), **make_dirty_shop(seed=1))


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "target")


@pytest.fixture
def store(spark, target):
    return Warehouse(spark, target)
