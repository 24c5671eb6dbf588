"""Rating distributions over time: tier counts, cross-tab, shares, transitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratingsforge.functions.tiers import (
    COARSE_OTHER,
    contains_ci,
    tier_label,
    tier_label_coarse,
    tier_rank,
    tier_rank_nullable,
)

MIN_TREND_YEAR = 2019
# Cross-tab columns and the coarse tier each one counts.
PIVOT_COLUMNS = (
    ("performance", "Performance"),
    ("improvement", "Improvement"),
    ("priority_improvement", "Priority Improvement"),
    ("turnaround", "Turnaround"),
    ("other_insufficient", COARSE_OTHER),
)


def rating_tiers(*rating_columns: DataFrame) -> DataFrame:
    """Every distinct non-NULL rating text with its tier label, coarse tier and ranks.

    Each input is a one-column DataFrame of rating texts.
    """
    texts = None
    for df in rating_columns:
        one = df.select(F.col(df.columns[0]).alias("rating"))
        texts = one if texts is None else texts.unionByName(one)
    r = F.col("rating")
    return (
        texts.filter(r.isNotNull())
        .distinct()
        .select(
            "rating",
            tier_label(r).alias("tier_label"),
            tier_label_coarse(r).alias("tier_label_coarse"),
            tier_rank(r).alias("tier_rank"),
            tier_rank_nullable(r).alias("tier_rank_nullable"),
        )
    )


def tier_counts(history: DataFrame, entity_type: str = "SCHOOL", min_year: int = MIN_TREND_YEAR) -> DataFrame:
    """Ratings per (academic_year, coarse tier), ordered by year then tier."""
    return (
        history.filter((F.col("entity_type") == entity_type) & (F.col("academic_year") >= min_year))
        .groupBy("academic_year", tier_label_coarse("final_rating").alias("tier"))
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy("academic_year", "tier")
    )


def tier_pivot(counts: DataFrame) -> DataFrame:
    """Year x tier cross-tab of counts, absent cells 0, ordered by year."""
    return (
        counts.groupBy("academic_year")
        .agg(
            *[
                F.coalesce(F.sum(F.when(F.col("tier") == tier, F.col("n"))), F.lit(0)).cast("bigint").alias(name)
                for name, tier in PIVOT_COLUMNS
            ]
        )
        .orderBy("academic_year")
    )


def concern_trend(pivot: DataFrame) -> DataFrame:
    """Turnaround and Priority Improvement counts per year."""
    return pivot.select("academic_year", "turnaround", "priority_improvement").orderBy("academic_year")


def tier_share(counts: DataFrame) -> DataFrame:
    """Each tier's percent of its year's ratings (unrounded).

    ``counts`` has at most one row per year and tier, so the per-year window
    spans a handful of rows.
    """
    total = F.sum("n").over(Window.partitionBy("academic_year"))
    return counts.select("academic_year", "tier", (F.col("n") * 100.0 / total).alias("pct"))


def tier_transitions(trend_detail: DataFrame) -> DataFrame:
    """Moves between coarse tiers from each school's previous rated row."""
    return (
        trend_detail.filter(F.col("prior_rating").isNotNull())
        .groupBy(
            "academic_year",
            tier_label_coarse("prior_rating").alias("prior_tier"),
            tier_label_coarse("final_rating").alias("tier"),
        )
        .agg(F.count(F.lit(1)).alias("n"))
    )


def report_ratings(history: DataFrame, min_year: int = MIN_TREND_YEAR) -> DataFrame:
    """Dashboard dataset ``ratings_over_time``: both entity types with coarse tier."""
    return history.filter(F.col("academic_year") >= min_year).select(
        "entity_type", "district_code", "school_code", "entity_name", "academic_year",
        "final_rating", "pct_pts_earned", tier_label_coarse("final_rating").alias("tier"),
    )


# Consecutive rated years on a plan at which the state must act.
CLOCK_LIMIT = 5
# A published text that stands for no rating.
UNRATED = "insufficient state data"


def accountability_clock(history: DataFrame, limit: int = CLOCK_LIMIT) -> DataFrame:
    """Per school and rated year: how many consecutive rated years the school
    has been on a Priority Improvement or Turnaround plan, ending that year.

    A year without a rating pauses the count and has no row; so does one for
    which the state had too little data to rate the school. A rated year off
    those plans resets it to 0. A school listed under several districts in
    one year counts once, with the rating of its lowest district code.
    ``at_limit`` marks counts of ``limit`` years or more.
    """
    yearly = (
        history.filter((F.col("entity_type") == "SCHOOL") & ~contains_ci("final_rating", UNRATED))
        .groupBy("school_code", "academic_year")
        .agg(F.min_by("final_rating", "district_code").alias("final_rating"))
        .withColumn("on_plan", tier_rank("final_rating").isin(1, 2).cast("int"))
    )
    w = Window.partitionBy("school_code").orderBy("academic_year").rowsBetween(Window.unboundedPreceding, 0)
    counted = yearly.withColumn("_on_so_far", F.sum("on_plan").over(w))
    reset = F.coalesce(F.max(F.when(F.col("on_plan") == 0, F.col("_on_so_far"))).over(w), F.lit(0))
    clock = F.when(F.col("on_plan") == 1, F.col("_on_so_far") - reset).otherwise(F.lit(0)).cast("int")
    return counted.select(
        "school_code", "academic_year", "final_rating",
        tier_label_coarse("final_rating").alias("performance_tier"),
        "on_plan",
        clock.alias("clock_years"),
        (clock >= limit).cast("int").alias("at_limit"),
    )
