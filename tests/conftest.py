import pytest
from pyspark import SparkConf
from pyspark.sql import SparkSession

from anchorline.operators.skew import HEAVY_ROWS_SETTING
from anchorline.operators.tasks import TASK_IDS_SETTING
from anchorline.sources.tables import read_table
from anchorline.sources.workspace import CHECKPOINT_SETTING, settings
from tests import odd_tables
from tests.support import get_sample_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = SparkConf().setAll(
        [
            ("spark.sql.shuffle.partitions", "8"),
            ("spark.sql.codegen.cache.maxEntries", "2000"),
            ("spark.driver.memory", "4g"),
            ("spark.ui.enabled", "false"),
            ("spark.ui.showConsoleProgress", "false"),
        ]
    )
    session = SparkSession.builder.master("local[*]").config(conf=conf).getOrCreate()
    if not session.conf.get(CHECKPOINT_SETTING, None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def skewed(spark):
    """Lower the skew threshold so the two largest customers in `odd_tables` are hot keys."""
    with settings(spark, {HEAVY_ROWS_SETTING: "30"}):
        yield


@pytest.fixture
def large(spark):
    """Simulate large inputs by making `odd_tables` need more tasks than shuffle partitions."""
    with settings(
        spark, {TASK_IDS_SETTING: "300", "spark.sql.shuffle.partitions": "2"}
    ):
        yield


@pytest.fixture
def no_broadcasts(spark):
    """Disable automatic broadcast joins."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return odd_tables.write(odd_tables.TABLES, tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return odd_tables.write(
        dict.fromkeys(odd_tables.TABLES, []), tmp_path_factory.mktemp("empty")
    )


@pytest.fixture(params=["odd", "sample"])
def data_dir(request, odd_dir):
    return odd_dir if request.param == "odd" else get_sample_dir("sf0.01")


@pytest.fixture
def anchors(spark, odd_dir):
    return read_table(spark, odd_dir, "anchor_events")


@pytest.fixture
def sessions(spark, odd_dir):
    return read_table(spark, odd_dir, "customer_sessions")


@pytest.fixture
def deliveries(spark, odd_dir):
    return read_table(spark, odd_dir, "late_sessions")


@pytest.fixture
def out(tmp_path):
    """Return an output path that does not exist yet."""
    return str(tmp_path / "out")
