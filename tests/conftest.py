"""Shared fixtures for the Spark session and test datasets."""

import os

import pytest
from pyspark.sql import SparkSession

from quayhouse.operators.skew import HOT_KEY_ROWS_SETTING
from quayhouse.tables import Target
from tests import awkward_data


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.checkpoint.dir", tmp_path_factory.mktemp("shared").as_uri())
        # Use a half-hour offset with DST to check that results do not depend on the time zone.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        # Lower the threshold so that the small inputs have both hot and non-hot keys.
        .config(HOT_KEY_ROWS_SETTING, "100")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def larger_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return awkward_data.write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def target(spark):
    return Target.scratch(spark, "test")


@pytest.fixture(scope="session")
def database_url(spark, awkward_dir, tmp_path_factory):
    """Load the edge-case ticks into in-memory Derby with uppercase names; return the JDBC URL."""
    log_file = str(tmp_path_factory.mktemp("derby") / "derby.log")
    spark._jvm.System.setProperty("derby.stream.error.file", log_file)
    ticks_df = spark.read.parquet(f"{awkward_dir}/crypto_ticks.parquet")
    url = "jdbc:derby:memory:operations"
    ticks_df.toDF(*map(str.upper, ticks_df.columns)).write.jdbc(
        f"{url};create=true", "CRYPTO_TICKS"
    )
    return url
