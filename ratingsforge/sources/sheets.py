"""Raw accountability sheets, read with declared schemas.

Four sheets feed the model, each stored as one table per sheet with the
source columns ``SRC_FILE`` (workbook name), ``SRC_ROW`` (sheet row number)
and ``SRC_MODIFIED_AT``. Source order is ``SRC_FILE`` as text, then
``SRC_ROW``; an amended workbook (``..._rev2.xlsx``) sorts after its original.

Rows that share ``SRC_FILE`` and ``SRC_ROW`` are exact copies (a sheet
delivered twice). Choosing the earliest or latest row of a key by source
order is therefore unaffected by copies, so most operators read the raw rows
directly; only counts and sums go through :func:`distinct_rows`.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratingsforge.sources.workbooks import sheet_headers, workbook_rows

CELL = T.StructType([T.StructField("num", T.DoubleType()), T.StructField("txt", T.StringType())])

_SOURCE_FIELDS = [
    T.StructField("SRC_FILE", T.StringType()),
    T.StructField("SRC_ROW", T.LongType()),
    T.StructField("SRC_MODIFIED_AT", T.TimestampNTZType()),
]


def _fields(strings: list[str], cells: list[str]) -> list[T.StructField]:
    return [T.StructField(c, T.StringType()) for c in strings] + [T.StructField(c, CELL) for c in cells]


DETAIL_CELLS = [
    "PCT_PTS_EARN", "ACH_N_VALID", "ACH_MEAN_SS", "ACH_PERCENTILE", "GRO_N_VALID",
    "GRO_MEDIAN_SGP", "PWR_GRAD_RATE_4YR", "PWR_GRAD_RATE_5YR", "PWR_RATE",
    "PWR_DROPOUT_RATE", "K12_ENROLLMENT_2024",
]
DETAIL_SCHEMA = T.StructType(
    _SOURCE_FIELDS
    + _fields(
        ["DIST_NUMBER", "DIST_NAME", "SCH_NUMBER", "SCH_NAME", "EMH_TYPE", "CHARTER_YN",
         "ONLINE_YN", "AEC_YN", "INDICATOR", "CONTENT", "SUBCATEGORY"],
        [],
    )
    + _fields([], DETAIL_CELLS)
    + _fields(["RATING_FINAL"], [])
)

TOTALS_CELLS = [
    "PCT_PTS_EARN", "PCT_PTS_EARN_WEIGHTED", "PTS_EARN_WEIGHTED", "PTS_ELIG_WEIGHTED",
    "K12_ENROLLMENT_2024", "PCT_FRL_2024", "PCT_MINORITY_2024", "PCT_EL_2024", "PCT_IEP_2024",
]
TOTALS_SCHEMA = T.StructType(
    _SOURCE_FIELDS + _fields(["DIST_NUMBER", "SCH_NUMBER", "EMH_TYPE", "SUBINDICATOR"], TOTALS_CELLS)
)

SCHOOL_RATING_YEARS = tuple(range(2019, 2025))
SCHOOL_SCORE_YEARS = (2022, 2023, 2024)
SCHOOL_WIDE_SCHEMA = T.StructType(
    _SOURCE_FIELDS
    + _fields(
        ["DISTRICT_NUMBER", "DISTRICT_NAME", "SCHOOL_NUMBER", "SCHOOL_NAME"]
        + [f"FINAL_RATING_{y}" for y in SCHOOL_RATING_YEARS],
        [f"PERCENT_POINTS_EARNED_{y}" for y in SCHOOL_SCORE_YEARS],
    )
)

# District rating sheets carry any number of year columns, found by name.
DISTRICT_YEAR_COLUMN = re.compile(r"^FINAL_RATING_(20\d\d)$")
DISTRICT_WIDE_FIXED = _fields(["DISTRICT_NUMBER", "DISTRICT_NAME"], []) + _fields(["NOTES"], [])

SHEET_TABLES = ("indicator_detail", "indicator_totals", "school_ratings_wide", "district_ratings_wide")


def source_order() -> Column:
    """Sort key of a sheet row: workbook name as text, then row number."""
    return F.struct(F.col("SRC_FILE"), F.col("SRC_ROW"))


def distinct_rows(df: DataFrame) -> DataFrame:
    """One row per source row; copies of a sheet row are identical."""
    return df.dropDuplicates(["SRC_FILE", "SRC_ROW"])


def district_wide_schema(columns: list[str]) -> T.StructType:
    """Declared schema for a district rating sheet whose year columns are
    discovered from ``columns``; every year column is text."""
    years = [c for c in columns if DISTRICT_YEAR_COLUMN.match(c)]
    fixed = [f for f in DISTRICT_WIDE_FIXED if f.name != "NOTES" or "NOTES" in columns]
    return T.StructType(_SOURCE_FIELDS + fixed[:2] + [T.StructField(c, T.StringType()) for c in years] + fixed[2:])


def district_year_columns(df: DataFrame) -> list[tuple[str, int]]:
    """(column, year) for every ``FINAL_RATING_20NN`` column of ``df``."""
    out = []
    for c in df.columns:
        m = DISTRICT_YEAR_COLUMN.match(c)
        if m:
            out.append((c, int(m.group(1))))
    return out


# Sheet name and header row of each table in the published workbooks.
WORKBOOK_SHEETS = {
    "indicator_detail": ("INDICATOR_DETAIL", 1),
    "indicator_totals": ("INDICATOR_TTLS_ALL_LEVELS", 1),
    "school_ratings_wide": ("SPF Ratings 2019-2024", 1),
    "district_ratings_wide": ("DPF Ratings 2019-2024", 2),
}


def published_header(column: str) -> str:
    """The header of a column in the published workbooks: rating and score years
    come first (``2024_FINAL_RATING``), other years follow a dot (``PCT_FRL.2024``)."""
    column = re.sub(r"^(FINAL_RATING|PERCENT_POINTS_EARNED)_(20\d\d)$", r"\2_\1", column)
    return re.sub(r"_(20\d\d)$", r".\1", column)


def _without_source(schema: T.StructType) -> T.StructType:
    return T.StructType([f for f in schema.fields if not f.name.startswith("SRC_")])


@dataclass(frozen=True)
class RawSheets:
    """The four raw sheets as DataFrames with declared schemas."""

    detail: DataFrame
    totals: DataFrame
    school_wide: DataFrame
    district_wide: DataFrame

    @classmethod
    def from_dir(cls, spark: SparkSession, folder: str) -> "RawSheets":
        """Read ``<folder>/<sheet>.parquet`` for the four sheets."""
        path = folder.rstrip("/")
        reader = spark.read
        district_path = f"{path}/district_ratings_wide.parquet"
        # Only the file footer is read here, to discover the year columns.
        district_cols = reader.parquet(district_path).columns
        return cls(
            detail=reader.schema(DETAIL_SCHEMA).parquet(f"{path}/indicator_detail.parquet"),
            totals=reader.schema(TOTALS_SCHEMA).parquet(f"{path}/indicator_totals.parquet"),
            school_wide=reader.schema(SCHOOL_WIDE_SCHEMA).parquet(f"{path}/school_ratings_wide.parquet"),
            district_wide=reader.schema(district_wide_schema(district_cols)).parquet(district_path),
        )

    @classmethod
    def from_workbooks(cls, files: DataFrame) -> "RawSheets":
        """The four sheets of the published workbooks in ``files`` (path, mtime,
        content); a sheet's columns are found by their headers, in any order."""
        sheet, header_row = WORKBOOK_SHEETS["district_ratings_wide"]
        published = set(sheet_headers(files, sheet, header_row))
        years = [f"FINAL_RATING_{y}" for y in range(2000, 2100) if published_header(f"FINAL_RATING_{y}") in published]
        schemas = {
            "indicator_detail": DETAIL_SCHEMA, "indicator_totals": TOTALS_SCHEMA,
            "school_ratings_wide": SCHOOL_WIDE_SCHEMA, "district_ratings_wide": district_wide_schema([*years, "NOTES"]),
        }
        return cls(*(
            workbook_rows(files, WORKBOOK_SHEETS[t][0], _without_source(schemas[t]), WORKBOOK_SHEETS[t][1], published_header)
            for t in SHEET_TABLES
        ))
