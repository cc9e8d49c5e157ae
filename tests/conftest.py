import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from waitlens.plans.session import apply_scale_conf


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="waitlens-test-")
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("waitlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.maxMetadataStringLength", "4000")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
    )
    session = apply_scale_conf(builder).getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf01():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd():
    return os.path.join(data_root(), "odd")
