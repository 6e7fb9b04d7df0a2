import os
import shutil
from contextlib import chdir, contextmanager

import pytest

from tests.builders import make_fleet_readings, make_df
from tests.odd_tables import write_edge_case_tables
from wearline.config import BoostingSettings, TrainingSettings
from wearline.jobs import training
from wearline.operators.series import SEGMENT_ROWS_SETTING
from wearline.session import build_session
from wearline.sources.warehouse import Warehouse

# Splits even small series into segments shorter than most functions' lookback windows.
SHORT_SEGMENT_ROWS = "7"

# The tests run many small queries once each, so the optimising JIT compiler never pays off.
JVM_OPTIONS = (
    "-XX:+IgnoreUnrecognizedVMOptions -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m "
    "-XX:+UseParallelGC -XX:+UseTransparentHugePages"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": JVM_OPTIONS,
        "spark.ui.showConsoleProgress": "false",
    }
    # Start Spark in a temp directory so that, as on a cluster, workers cannot import the package.
    with chdir(tmp_path_factory.mktemp("spark")):
        session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


def get_test_data_dir(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def small_data():
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_data(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def worn_fleet(spark):
    """Training data for synthetic engines with clear degradation, configured for small models."""
    cycle_counts = {engine_id: 130 + 9 * engine_id for engine_id in range(1, 11)}
    boosting = BoostingSettings(
        round_limit=40, max_depth=5, feature_share_per_split=0.8
    )
    settings = TrainingSettings(boosting=boosting, use_cycle_norm=False)
    return training.prepare_readings(
        make_df(spark, "readings", make_fleet_readings(cycle_counts)), settings
    )


@pytest.fixture(scope="session")
def trained(spark, worn_fleet, tmp_path_factory):
    """The path of a warehouse with both models trained and active, and the training result."""
    warehouse_dir = tmp_path_factory.mktemp("trained")
    return warehouse_dir, training.train_models(
        worn_fleet, Warehouse(spark, str(warehouse_dir))
    )


@pytest.fixture
def serving(trained, warehouse):
    """A per-test copy of the trained warehouse, with both models active."""
    shutil.copytree(trained[0], warehouse.root)
    return warehouse


@contextmanager
def setting(spark, name, value):
    previous = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name) if previous is None else spark.conf.set(name, previous)


@pytest.fixture
def short_segments(spark):
    with setting(spark, SEGMENT_ROWS_SETTING, SHORT_SEGMENT_ROWS):
        yield
