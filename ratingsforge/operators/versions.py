"""The school performance fact as it stood on any day.

Sheet rows carry the day on which their workbook was last changed. A school's fact on
a day follows from the rows up to that day, and since rows are only ever added, every
pick and sum of the fact is a running one. So one window per school, over one row per
school and day, gives all its versions; no day is computed on its own.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratingsforge.functions.cells import pad_code, parse_number, parse_percent
from ratingsforge.operators.history import DISTRICT_CODE_WIDTH, SCHOOL_CODE_WIDTH
from ratingsforge.operators.loading import (
    DISTRICT_ROW,
    FACT_PERFORMANCE_COLUMNS,
    indicators_from_picks,
    is_ach,
    is_gro,
    is_pwr,
    rejection_reason,
)
from ratingsforge.sources.sheets import RawSheets, source_order

VERSION_COLUMNS = [*FACT_PERFORMANCE_COLUMNS, "valid_from", "valid_to"]
ACH_CELLS = ("DIST_NUMBER", "PCT_PTS_EARN", "ACH_MEAN_SS", "ACH_PERCENTILE", "ACH_N_VALID")
GRO_CELLS = ("GRO_MEDIAN_SGP", "GRO_N_VALID")
PWR_CELLS = ("PWR_GRAD_RATE_4YR", "PWR_GRAD_RATE_5YR", "PWR_RATE", "PWR_DROPOUT_RATE")


def _day() -> Column:
    return F.col("SRC_MODIFIED_AT").cast("date").alias("day")


def _keyed(value: Column | Iterable[str], when: Column) -> Column:
    """A row's value behind its source order, so that min and max pick by that order."""
    value = value if isinstance(value, Column) else F.struct(*value)
    return F.when(when, F.struct(source_order().alias("at"), value.alias("is")))


def _detail_days(detail: DataFrame) -> DataFrame:
    """Per school and day of the detail sheet: the latest accepted rows of that day."""
    fine = rejection_reason().isNull()
    return detail.where(F.col("SCH_NUMBER") != DISTRICT_ROW).groupBy(F.col("SCH_NUMBER").alias("school_code"), _day()).agg(
        F.max(_keyed(ACH_CELLS, fine & is_ach())).alias("ach"),
        F.max(_keyed(GRO_CELLS, fine & is_gro())).alias("gro"),
        F.max(_keyed(PWR_CELLS, fine & is_pwr())).alias("pwr"),
    )


def _totals_days(totals: DataFrame) -> DataFrame:
    """Per school and day of the totals sheet: first percents and summed points."""
    counts = (F.col("SUBINDICATOR") == "TOTAL") & F.col("DIST_NUMBER").isNotNull()
    rows = totals.where(F.col("SCH_NUMBER") != DISTRICT_ROW).select(
        F.col("SCH_NUMBER").alias("school_code"), _day(), "SRC_FILE", "SRC_ROW", F.coalesce(counts, F.lit(False)).alias("counts"),
        parse_percent("PCT_PTS_EARN").alias("p"), parse_percent("PCT_PTS_EARN_WEIGHTED").alias("pw"),
        parse_number("PTS_EARN_WEIGHTED").alias("e"), parse_number("PTS_ELIG_WEIGHTED").alias("g"),
    ).dropDuplicates(["SRC_FILE", "SRC_ROW"])
    first = lambda c: F.min(_keyed(F.col(c), F.col("counts") & F.col(c).isNotNull()))
    total = lambda c: F.sum(F.when(F.col("counts"), F.coalesce(c, F.lit(0.0))))
    return rows.groupBy("school_code", "day").agg(
        first("p").alias("p"), first("pw").alias("pw"), total("e").alias("e"), total("g").alias("g")
    )


def _rating_days(wide: DataFrame, year: int) -> DataFrame:
    """Per school, district and day of the rating sheet: the first rating of ``year``."""
    rating = F.col(f"FINAL_RATING_{year}")
    return wide.groupBy(
        pad_code("SCHOOL_NUMBER", SCHOOL_CODE_WIDTH).alias("school_code"),
        pad_code("DISTRICT_NUMBER", DISTRICT_CODE_WIDTH).alias("district_code"), _day(),
    ).agg(F.min(_keyed(rating, rating.isNotNull())).alias("rated"))


def fact_versions(sheets: RawSheets, year: int) -> DataFrame:
    """Every version of each school's performance fact for ``year``, with the days
    from and to which it was valid; the current one has no last day.

    A school gets a version on each day on which a row with its code changed, even if its
    values stayed the same, from the day on which it has an achievement row.
    """
    ratings = _rating_days(sheets.school_wide, year)
    days = _detail_days(sheets.detail).unionByName(_totals_days(sheets.totals), allowMissingColumns=True)
    days = days.unionByName(ratings.select("school_code", "day"), allowMissingColumns=True)
    so_far = Window.partitionBy("school_code").orderBy("day")  # a day's rows count together
    running = days.select(
        "school_code", "day",
        *(F.max(c).over(so_far)["is"].alias(c) for c in ("ach", "gro", "pwr")),
        F.min("p").over(so_far)["is"].alias("pct_pts_earned"), F.min("pw").over(so_far)["is"].alias("pct_pts_earned_wtd"),
        F.sum("e").over(so_far).alias("pts_earned_wtd"), F.sum("g").over(so_far).alias("pts_eligible_wtd"),
    ).dropDuplicates(["school_code", "day"])
    dated = running.withColumn("valid_to", F.date_sub(F.lead("day").over(so_far), 1))
    totals = [F.col(c) for c in ("pct_pts_earned", "pct_pts_earned_wtd", "pts_earned_wtd", "pts_eligible_wtd")]
    facts = indicators_from_picks(dated, keep=["day", "valid_to", *totals])

    # the rating as of each version: the first listing so far of this school and district
    listed = facts.withColumn("is_fact", F.lit(True)).unionByName(ratings, allowMissingColumns=True)
    by_listing = Window.partitionBy("school_code", "district_code").orderBy("day")
    rated = listed.withColumn("rating_final", F.min("rated").over(by_listing)["is"]).where("is_fact")
    return rated.withColumn("academic_year", F.lit(year).cast("int")).withColumn("valid_from", F.col("day")).select(*VERSION_COLUMNS)


def as_of(versions: DataFrame, day: str) -> DataFrame:
    """The school performance fact as it stood on ``day`` (``YYYY-MM-DD``)."""
    on = F.lit(day).cast("date")
    valid = (F.col("valid_from") <= on) & (F.col("valid_to").isNull() | (F.col("valid_to") >= on))
    return versions.where(valid).select(*FACT_PERFORMANCE_COLUMNS)
