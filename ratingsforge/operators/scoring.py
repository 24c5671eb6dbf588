"""The declared weighted composite and the district rollup built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingsforge.functions.tiers import tier_label

# Weights of the declared composite, in percent points of each indicator.
WEIGHTS = {
    "achievement": 0.30,
    "growth": 0.30,
    "graduation": 0.20,
    "dropout": 0.10,
    "postsecondary": 0.10,
}


def weighted_inputs(wide: DataFrame) -> DataFrame:
    """The five declared indicators of each school-year, by name."""
    return wide.select(
        "school_code", "district_code", "academic_year", "rating_final",
        F.col("ach_pct_pts_earned").alias("achievement"),
        F.col("gro_median_sgp").alias("growth"),
        F.col("grad_rate_4yr").alias("graduation"),
        F.col("dropout_rate").alias("dropout"),
        F.col("pwr_rate").alias("postsecondary"),
    )


PART_COLUMNS = [
    "achievement_weighted", "growth_weighted", "graduation_weighted", "dropout_weighted",
    "postsecondary_weighted",
]


def weighted_parts(inputs: DataFrame, weights: dict[str, float] = WEIGHTS) -> DataFrame:
    """The inputs plus weighted parts and their sum; dropout counts as
    (100 - dropout). Any missing part leaves the composite NULL."""
    parts = {
        "achievement_weighted": weights["achievement"] * F.col("achievement"),
        "growth_weighted": weights["growth"] * F.col("growth"),
        "graduation_weighted": weights["graduation"] * F.col("graduation"),
        "dropout_weighted": weights["dropout"] * (100 - F.col("dropout")),
        "postsecondary_weighted": weights["postsecondary"] * F.col("postsecondary"),
    }
    total = None
    for name in parts:
        total = F.col(name) if total is None else total + F.col(name)
    return inputs.select("*", *[v.alias(k) for k, v in parts.items()]).withColumn("composite_score", total)


def weighted_composite(parts: DataFrame) -> DataFrame:
    """Declared composite per school-year: five weighted parts and their sum."""
    return parts.select("school_code", "academic_year", *PART_COLUMNS, "composite_score")


def district_rollup(parts: DataFrame) -> DataFrame:
    """Per district and year: indicator means, mean composite and tier counts."""
    label = tier_label("rating_final")
    return parts.groupBy("district_code", "academic_year").agg(
        F.avg("achievement").alias("avg_achievement_pts"),
        F.avg("growth").alias("avg_growth_mgp"),
        F.avg("graduation").alias("avg_graduation_rate"),
        F.avg("dropout").alias("avg_dropout_rate"),
        F.avg("postsecondary").alias("avg_postsecondary_rate"),
        F.avg("composite_score").alias("composite_score"),
        F.count(F.lit(1)).alias("n_schools"),
        F.count_if(label.isin("Priority Improvement", "Turnaround")).alias("n_schools_priority"),
        (F.count_if(label == "Performance") * 100.0 / F.count(F.lit(1))).alias("pct_schools_meeting"),
    )
