"""Where jobs write, and how tables are written and read back.

Jobs write under a folder every executor can reach: the session's
``spark.checkpoint.dir``, which a cluster sets to shared storage. Outputs go
to a stable folder per job and input below it, so a rerun in a later session
finds (and replaces, or resumes from) what an earlier run wrote. Only a local
session without that setting gets a fresh temporary folder, made for it here.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def shared_root(spark: SparkSession) -> str:
    """The session's shared work folder (its configured checkpoint folder).

    ``DataFrame.checkpoint`` also needs the folder set on the context; that
    is done here when it is not (Spark then uses a subfolder of its own).
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach; jobs write there"
            )
        root = tempfile.mkdtemp(prefix="ratingsforge-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """A stable output folder for ``job`` run over the input folder ``source``."""
    key = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_root(spark)}/ratingsforge/{job}/{key}"


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Replace the Parquet table at ``path`` with ``df``: all of it, also in a
    session that overwrites partition by partition."""
    w = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        w = w.partitionBy(partition_by)
    w.parquet(path)


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a written table back with its declared columns, in their order. An
    empty partitioned table has no file to take them from."""
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def store_table(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return it as stored."""
    write_table(df, path, partition_by)
    return read_table(df.sparkSession, path, df.schema)
