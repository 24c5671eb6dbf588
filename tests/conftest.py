import os
import tempfile
import zipfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding the sf0.001, sf0.01, sf0.1 and odd table sets."""
    return os.environ["TEST_DATA_DIR"].rstrip("/")


def _package_zip() -> str:
    """The library as a zip, for Python workers that do not have it installed."""
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    path = os.path.join(tempfile.mkdtemp(prefix="ratingsforge-code-"), "ratingsforge.zip")
    with zipfile.ZipFile(path, "w") as zf:
        for root, _, files in os.walk(os.path.join(repo, "ratingsforge")):
            for f in files:
                if f.endswith(".py"):
                    zf.write(os.path.join(root, f), os.path.relpath(os.path.join(root, f), repo))
    return path


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ratingsforge-tests-"))
    session.sparkContext.addPyFile(_package_zip())
    yield session
    session.stop()


@pytest.fixture()
def scratch(tmp_path) -> str:
    """A fresh output folder for one test."""
    return str(tmp_path)
