"""CSV datasets for the dashboard: written with a header, read back with a
declared schema.

NULL and empty text are both written as empty fields, quotes inside values
are doubled, and leading or trailing blanks in values are kept (Spark trims
them on write by default). Each dataset is a folder of part files, written
in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "nullValue": "",
    "emptyValue": "",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv_dataset(df: DataFrame, path: str) -> int:
    """Overwrite the CSV dataset at ``path`` and return its data-row count.

    The count is observed while the rows are written, so the data is not
    computed a second time to count it.
    """
    obs = Observation()
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    return int(obs.get["rows"])


def read_csv_dataset(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a written dataset with its declared schema (never inferred)."""
    return (
        spark.read.schema(schema)
        .options(header="true", quote='"', escape='"', nullValue="", multiLine="true", mode="FAILFAST")
        .csv(path)
    )


SCHOOLS_2024_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in
     ("school_code", "school_name", "district_code", "district_name", "emh_type", "charter_yn")]
    + [T.StructField(c, T.DoubleType()) for c in ("ach_pct_pts_earned", "ach_mean_ss", "ach_percentile")]
    + [T.StructField("ach_n_valid", T.LongType())]
    + [T.StructField(c, T.DoubleType()) for c in ("gro_median_sgp", "grad_rate_4yr", "pwr_rate", "composite_score")]
    + [T.StructField(c, T.StringType()) for c in ("final_rating", "performance_tier")]
    + [T.StructField("tier_rank", T.IntegerType()), T.StructField("n_size_flag", T.IntegerType())]
)
