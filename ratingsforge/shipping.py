"""Give a session's Python workers this package when they do not have it."""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send the package's code to the executors, once per application.

    Nothing is sent when ``PYTHONPATH`` already names the folder that holds the
    package, as workers started with this process's environment then import it.
    """
    package = os.path.dirname(os.path.abspath(__file__))
    above = os.path.dirname(package)
    sc = spark.sparkContext
    known = [os.path.abspath(p) for p in os.environ.get("PYTHONPATH", "").split(os.pathsep) if p]
    if sc.applicationId in _shipped or above in known:
        return
    path = os.path.join(tempfile.mkdtemp(prefix="ratingsforge-code-"), "ratingsforge.zip")
    with zipfile.ZipFile(path, "w") as zf:
        for root, _, files in os.walk(package):
            for f in files:
                if f.endswith(".py"):
                    zf.write(os.path.join(root, f), os.path.relpath(os.path.join(root, f), above))
    sc.addPyFile(path)
    _shipped.add(sc.applicationId)
