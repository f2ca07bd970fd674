import os
import tempfile
import uuid
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from spokewise.settings import shared_dir

DATA_DIR = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("spokewise-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.warehouse.dir", tempfile.mkdtemp(prefix="spokewise-catalog-"))
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.sparkContext.getConf().get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="spokewise-tests-"))
    yield session


@pytest.fixture(scope="session")
def sf001():
    return f"{DATA_DIR}/sf0.01"


@pytest.fixture(scope="session")
def odd():
    """Small copy of the feeds with NULLs, repeated rows and repeated keys."""
    path = Path(DATA_DIR) / "odd"
    if not path.exists():
        pytest.skip("no odd-rows copy of the feeds")
    return str(path)


@pytest.fixture()
def scratch(spark):
    """A fresh folder inside the session's shared folder."""
    return f"{shared_dir(spark)}/tests/{uuid.uuid4().hex[:12]}"
