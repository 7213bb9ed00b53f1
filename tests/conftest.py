import os

import pytest

from shoptrail.operators.skew import HOT_KEY_SETTING
from shoptrail.session import build_session, scoped_settings
from shoptrail.storage.warehouse import Warehouse
from tests.support import add_feeds, make_messy_feeds


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # Tests are too short to benefit from the JVM's optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        # The test data crosses this zone's daylight-saving gap, which must not shift any timestamp.
        "spark.sql.session.timeZone": "Europe/Berlin",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.sql.ui.explainMode": "simple",
        "spark.log.level": "ERROR",
    }
    return build_session("local[8]", settings)


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_data_dir():
    """Dataset large enough to show approximation error and to train models on."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def messy_data_dir(spark, tmp_path_factory):
    """Small raw tables containing edge-case rows."""
    folder = str(tmp_path_factory.mktemp("messy"))
    add_feeds(folder, make_messy_feeds(seed=1))
    return folder


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def tiny_hot_keys(spark):
    """Treat every key with more than 12 rows as a hot key."""
    with scoped_settings(spark, {HOT_KEY_SETTING: "12"}):
        yield


@pytest.fixture(params=["whole", "sliced"])
def either_path(request):
    """Run a test once without hot keys and once with them."""
    if request.param == "sliced":
        request.getfixturevalue("tiny_hot_keys")
