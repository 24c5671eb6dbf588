"""Rating histories: wide year columns -> one row per entity and year.

The school sheet lists each school once per district listing, with a rating
column per year (2019-2024) and a composite score column for 2022-2024. The
district sheet has any number of ``FINAL_RATING_20NN`` columns, found by
name. Unpivoting is a projection (``inline`` of an array of structs), so it
needs no shuffle; the only shuffle is the key dedupe, done by a partial
aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratingsforge.functions.cells import pad_code, parse_score
from ratingsforge.functions.tiers import tier_rank
from ratingsforge.operators.loading import earliest
from ratingsforge.sources.sheets import SCHOOL_RATING_YEARS, SCHOOL_SCORE_YEARS, district_year_columns

DISTRICT_CODE_WIDTH = 7
SCHOOL_CODE_WIDTH = 8
HISTORY_COLUMNS = [
    "entity_type", "district_code", "school_code", "entity_name", "academic_year",
    "final_rating", "pct_pts_earned",
]


def school_history(
    wide: DataFrame,
    years: Sequence[int] = SCHOOL_RATING_YEARS,
    scored_years: Sequence[int] = SCHOOL_SCORE_YEARS,
) -> DataFrame:
    """One row per (school_code, district_code, academic_year) with a rating.

    Codes are zero-padded; the score column of a year (if any) is parsed
    with :func:`parse_score`. Repeated listings keep the earliest in source
    order.
    """
    cols = set(wide.columns)
    entries = []
    for y in years:
        rating_col = f"FINAL_RATING_{y}"
        if rating_col not in cols:
            continue
        score_col = f"PERCENT_POINTS_EARNED_{y}"
        score = parse_score(score_col) if (y in scored_years and score_col in cols) else F.lit(None).cast("double")
        entries.append(
            F.struct(
                F.lit(y).cast("int").alias("academic_year"),
                F.col(rating_col).alias("final_rating"),
                score.alias("pct_pts_earned"),
            )
        )
    long = wide.select(
        "SRC_FILE", "SRC_ROW",
        pad_code("DISTRICT_NUMBER", DISTRICT_CODE_WIDTH).alias("district_code"),
        pad_code("SCHOOL_NUMBER", SCHOOL_CODE_WIDTH).alias("school_code"),
        F.col("SCHOOL_NAME").alias("entity_name"),
        F.inline(F.array(*entries)),
    ).filter(F.col("final_rating").isNotNull())
    return (
        long.groupBy("school_code", "district_code", "academic_year")
        .agg(earliest(F.struct("entity_name", "final_rating", "pct_pts_earned")).alias("r"))
        .select(
            F.lit("SCHOOL").alias("entity_type"), "district_code", "school_code",
            "r.entity_name", "academic_year", "r.final_rating", "r.pct_pts_earned",
        )
    )


def district_rating_listings(wide: DataFrame) -> DataFrame:
    """Every non-NULL (listing, year) rating of the district sheet, unpivoted."""
    year_cols = district_year_columns(wide)
    entries = [
        F.struct(F.lit(y).cast("int").alias("academic_year"), F.col(c).alias("final_rating"))
        for c, y in year_cols
    ]
    if not entries:
        entries = [F.struct(F.lit(None).cast("int").alias("academic_year"), F.lit(None).cast("string").alias("final_rating"))]
    return wide.select(
        "SRC_FILE", "SRC_ROW",
        pad_code("DISTRICT_NUMBER", DISTRICT_CODE_WIDTH).alias("district_code"),
        F.col("DISTRICT_NAME").alias("entity_name"),
        F.inline(F.array(*entries)),
    ).filter(F.col("final_rating").isNotNull())


def district_history(wide: DataFrame) -> DataFrame:
    """One row per (district_code, academic_year): the earliest listing's rating."""
    return (
        district_rating_listings(wide)
        .groupBy("district_code", "academic_year")
        .agg(earliest(F.struct("entity_name", "final_rating")).alias("r"))
        .select(
            F.lit("DISTRICT").alias("entity_type"), "district_code",
            F.lit(None).cast("string").alias("school_code"), "r.entity_name", "academic_year",
            "r.final_rating", F.lit(None).cast("double").alias("pct_pts_earned"),
        )
    )


def ratings_over_time(schools: DataFrame, districts: DataFrame) -> DataFrame:
    """School rows followed by district rows, one table tagged by entity type."""
    return schools.select(*HISTORY_COLUMNS).unionByName(districts.select(*HISTORY_COLUMNS))


def school_trend_detail(history: DataFrame) -> DataFrame:
    """School rows with the previous rated row of the same school.

    Rows of a school (any district) are ordered by year, then district code;
    the previous row may lie more than one year back. Besides the change and
    prior rating this keeps the previous row's year and score.
    """
    w = Window.partitionBy("school_code").orderBy("academic_year", "district_code")
    score = F.col("pct_pts_earned")
    return history.filter(F.col("entity_type") == "SCHOOL").select(
        "school_code",
        F.col("entity_name").alias("school_name"),
        "district_code",
        "academic_year",
        "final_rating",
        "pct_pts_earned",
        tier_rank("final_rating").alias("tier_numeric"),
        (score - F.lag(score).over(w)).alias("yoy_pct_change"),
        F.lag("final_rating").over(w).alias("prior_rating"),
        F.lag("academic_year").over(w).alias("prior_year"),
        F.lag(score).over(w).alias("prior_score"),
    )


SCHOOL_TREND_COLUMNS = [
    "school_code", "school_name", "district_code", "academic_year", "final_rating",
    "pct_pts_earned", "tier_numeric", "yoy_pct_change", "prior_rating",
]


def school_trend(trend_detail: DataFrame) -> DataFrame:
    return trend_detail.select(*SCHOOL_TREND_COLUMNS)
