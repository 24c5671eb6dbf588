"""The detail sheets of all report years as one table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingsforge.operators.history import school_history
from ratingsforge.plans.model import REPORT_YEAR
from ratingsforge.sources.sheets import DETAIL_SCHEMA, SCHOOL_WIDE_SCHEMA


@dataclass(frozen=True)
class YearlySheets:
    """``rows``: detail rows of every year with ``academic_year`` and ``sheet``
    (the later sheet has the higher number); ``history``: the school ratings."""

    rows: DataFrame
    history: DataFrame

    @classmethod
    def from_dir(cls, spark: SparkSession, folder: str, year: int = REPORT_YEAR) -> "YearlySheets":
        """Read the earlier years' sheets and the sheet of ``year`` below ``folder``."""
        path = folder.rstrip("/")
        earlier = spark.read.parquet(f"{path}/indicator_detail_prior.parquet")
        current = spark.read.schema(DETAIL_SCHEMA).parquet(f"{path}/indicator_detail.parquet")
        rows = earlier.select(
            F.col("REPORT_YEAR").cast("int").alias("academic_year"), F.lit(0).alias("sheet"),
            *(c for c in earlier.columns if c != "REPORT_YEAR"),
        ).unionByName(
            current.select(F.lit(year).alias("academic_year"), F.lit(1).alias("sheet"), "*"), allowMissingColumns=True
        )
        wide = spark.read.schema(SCHOOL_WIDE_SCHEMA).parquet(f"{path}/school_ratings_wide.parquet")
        return cls(rows, school_history(wide))
