import os
import shutil
import tempfile

import pytest
from pyspark.sql import SparkSession

from orderflow.session import RECOMMENDED_CONF


def data_dir(sf: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, sf)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="orderflow-tests-")
    builder = SparkSession.builder.master("local[8]").appName("orderflow-tests")
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    builder = (builder.config("spark.sql.shuffle.partitions", "8")
               .config("spark.driver.memory", "8g")
               .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse")))
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get(
            "spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()
    shutil.rmtree(scratch, ignore_errors=True)


@pytest.fixture()
def scratch_dir():
    path = tempfile.mkdtemp(prefix="orderflow-case-")
    yield path
    shutil.rmtree(path, ignore_errors=True)
