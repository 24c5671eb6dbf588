"""Analytical views over the star schema: names, tiers, flags, district rollups.

Facts are joined to the dimensions with inner equi-joins on the fact's own
codes. The planner broadcasts a dimension only when its measured size is
under the broadcast threshold (adaptive execution re-checks at run time);
otherwise it sort-merge joins, and adaptive skew handling splits the
partition of a district that holds a large share of the schools.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingsforge.functions.cells import mean_rounded, round_half_away, share_to_percent
from ratingsforge.functions.tiers import (
    achievement_without_growth,
    contains_ci,
    flag,
    growth_bright_spot,
    tier_label,
    tier_rank,
)
from ratingsforge.operators.loading import FACT_PERFORMANCE_COLUMNS


# School dimension columns the views carry.
SCHOOL_NAME_COLUMNS = ["school_name", "emh_type", "charter_yn"]


def _enriched_columns(fact_columns: list[str]) -> list[str]:
    rest = [c for c in fact_columns if c not in ("school_code", "district_code")]
    return ["district_code", "school_code", *rest, *SCHOOL_NAME_COLUMNS, "district_name"]


def enrich_with_district(fact_with_school: DataFrame, dim_district: DataFrame) -> DataFrame:
    """Fact rows whose own district exists, with school and district names. The
    rows already carry their school's dimension columns (built by the same per-school
    aggregation, so every fact school is in the school dimension)."""
    fact = fact_with_school.select(*FACT_PERFORMANCE_COLUMNS, *SCHOOL_NAME_COLUMNS)
    return fact.join(dim_district.select("district_code", "district_name"), "district_code").select(
        *_enriched_columns(FACT_PERFORMANCE_COLUMNS)
    )


SCHOOL_PERFORMANCE_MEASURES = [
    "ach_pct_pts_earned", "ach_mean_ss", "ach_percentile", "ach_n_valid", "gro_median_sgp",
    "gro_n_valid", "grad_rate_4yr", "pwr_rate", "pct_pts_earned", "pct_pts_earned_wtd",
    "pts_earned_wtd", "pts_eligible_wtd",
]
_NAMES = ["school_code", "district_code", "school_name", "district_name", "emh_type", "charter_yn", "academic_year"]


def school_performance(enriched: DataFrame, history: DataFrame) -> DataFrame:
    """Each fact row matched to the school's history rows of the same year,
    ignoring district (k matches give k rows, none gives NULL rating)."""
    rot = history.filter(F.col("entity_type") == "SCHOOL").select(
        "school_code", "academic_year", "final_rating", F.col("pct_pts_earned").alias("rot_pct_pts_earned")
    )
    return enriched.join(rot, ["school_code", "academic_year"], "left").select(
        *_NAMES, *SCHOOL_PERFORMANCE_MEASURES, "final_rating", "rot_pct_pts_earned",
        tier_label("final_rating").alias("performance_tier"),
        tier_rank("final_rating").alias("tier_rank"),
        "n_size_flag",
    )


def school_performance_own_rating(enriched: DataFrame) -> DataFrame:
    """Variant whose tier comes from the fact's own ``rating_final``."""
    return enriched.select(
        *_NAMES, *SCHOOL_PERFORMANCE_MEASURES, "rating_final",
        tier_label("rating_final").alias("performance_tier"),
        tier_rank("rating_final").alias("tier_rank"),
        "n_size_flag",
    )


def indicator_breakdown(enriched: DataFrame) -> DataFrame:
    """Indicators side by side under report names, with the two growth flags."""
    return enriched.select(
        "school_code", "district_code", "school_name", "district_name", "emh_type", "academic_year",
        F.col("ach_pct_pts_earned").alias("ach_score"),
        F.col("ach_mean_ss").alias("ach_mean_scale_score"),
        "ach_percentile",
        F.col("ach_n_valid").alias("ach_students_tested"),
        F.col("gro_median_sgp").alias("growth_mgp"),
        F.col("gro_n_valid").alias("growth_n_valid"),
        F.col("grad_rate_4yr").alias("graduation_rate_4yr"),
        F.col("grad_rate_5yr").alias("graduation_rate_5yr"),
        F.col("pwr_rate").alias("postsecondary_rate"),
        F.col("pct_pts_earned_wtd").alias("composite_pct_wtd"),
        "rating_final",
        growth_bright_spot("gro_median_sgp", "ach_percentile").alias("growth_bright_spot"),
        achievement_without_growth("gro_median_sgp", "ach_percentile").alias("achievement_without_growth"),
    )


def _data_status() -> F.Column:
    return (
        F.when(F.col("pct_pts_earned_wtd").isNull(), "Incomplete - No Composite")
        .when(F.col("n_size_flag") == 1, "Flag - Small N")
        .otherwise("Complete")
    )


def data_quality(enriched: DataFrame) -> DataFrame:
    """Completeness flags and an overall status per school and year."""
    return enriched.select(
        "school_code", "school_name", "district_name", "academic_year",
        F.col("ach_pct_pts_earned").isNull().cast("int").alias("ach_missing"),
        F.col("gro_median_sgp").isNull().cast("int").alias("growth_missing"),
        F.col("grad_rate_4yr").isNull().cast("int").alias("grad_missing"),
        "n_size_flag",
        _data_status().alias("data_status"),
        F.col("pct_pts_earned_wtd").isNull().cast("int").alias("composite_missing"),
    )


DATA_QUALITY_COLUMNS = [
    "school_code", "school_name", "district_name", "academic_year", "ach_missing",
    "growth_missing", "grad_missing", "n_size_flag", "data_status",
]


def data_quality_basic(dq: DataFrame) -> DataFrame:
    return dq.select(*DATA_QUALITY_COLUMNS)


def data_quality_extended(dq: DataFrame) -> DataFrame:
    """Adds the composite flag and the count of missing indicators."""
    return dq.select(
        *DATA_QUALITY_COLUMNS, "composite_missing",
        (F.col("ach_missing") + F.col("growth_missing") + F.col("grad_missing")).alias("total_missing_indicators"),
    )


def district_summary(fact_district: DataFrame, dim_district: DataFrame, fact_school: DataFrame) -> DataFrame:
    """Per district and year: demographics, rating, tier counts and means over
    full-size schools. Schools are aggregated by district first and then
    left-joined, so districts without such schools keep zero counts."""
    r = F.col("rating_final")
    per_district = (
        fact_school.filter(F.col("n_size_flag") == 0)
        .groupBy("district_code", "academic_year")
        .agg(
            F.count(F.lit(1)).alias("total_schools"),
            F.count_if(contains_ci(r, "Turnaround")).alias("n_turnaround"),
            F.count_if(contains_ci(r, "Priority Improvement")).alias("n_priority_improvement"),
            F.count_if(contains_ci(r, "Improvement") & ~contains_ci(r, "Priority")).alias("n_improvement"),
            F.count_if(contains_ci(r, "Performance")).alias("n_performance"),
            mean_rounded("ach_pct_pts_earned").alias("avg_ach_pct"),
            mean_rounded("gro_median_sgp").alias("avg_mgp"),
            mean_rounded("grad_rate_4yr").alias("avg_grad_rate"),
            mean_rounded("pct_pts_earned_wtd").alias("avg_school_composite"),
        )
    )
    base = fact_district.join(dim_district.select("district_code", "district_name"), "district_code")
    joined = base.join(per_district, ["district_code", "academic_year"], "left")
    counts = ["total_schools", "n_turnaround", "n_priority_improvement", "n_improvement", "n_performance"]
    total = F.coalesce(F.col("total_schools"), F.lit(0))
    return joined.select(
        "district_code", "district_name", "academic_year",
        F.col("rating_final").alias("district_rating"),
        F.col("pct_pts_earned_wtd").alias("composite_pct_wtd"),
        "enrollment",
        share_to_percent("pct_frl").alias("pct_frl"),
        share_to_percent("pct_minority").alias("pct_minority"),
        share_to_percent("pct_el").alias("pct_el"),
        share_to_percent("pct_iep").alias("pct_iep"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts],
        "avg_ach_pct", "avg_mgp", "avg_grad_rate", "avg_school_composite",
        round_half_away(
            F.when(total > 0, F.col("n_performance") * 100.0 / total)
        ).alias("pct_schools_at_performance"),
    )


def completeness_flags(fact: DataFrame) -> DataFrame:
    """Declared completeness flags: three missing flags and overall completeness."""
    a = F.col("ach_pct_pts_earned").isNull().cast("int")
    g = F.col("gro_median_sgp").isNull().cast("int")
    d = F.col("grad_rate_4yr").isNull().cast("int")
    return fact.select(
        "school_code", "academic_year",
        a.alias("achievement_missing"), g.alias("growth_missing"), d.alias("graduation_missing"),
        flag((a + g + d) == 0).alias("data_complete"),
    )
