"""Achievement gaps between all students and student groups.

Gaps are computed with one conditional aggregation per school and year over
the subgroup fact instead of one self-join per group: the fact has one row
per (school, year, indicator, subgroup), so each ``max(when(...))`` picks
exactly that row's value and the result equals the self-joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratingsforge.functions.cells import parse_number, parse_percent, small_n_flag, truncate_count
from ratingsforge.functions.tiers import flag
from ratingsforge.operators.loading import ALL_STUDENTS, earliest

# (suffix, published subgroup, large-gap threshold in points)
GAP_GROUPS = (
    ("frl", "Free/Reduced-Price Lunch Eligible", 20.0),
    ("ell", "Multilingual Learners", 20.0),
    ("iep", "Students with Disabilities", 25.0),
)
# Chart labels of the four mean achievement bars, in order.
SUBGROUP_MEAN_LABELS = (
    ("All students", "ach_all"),
    ("FRL eligible", "ach_frl"),
    ("Multilingual", "ach_ell"),
    ("Students w/ IEP", "ach_iep"),
)


def equity_gaps_detail(
    fact_subgroup: DataFrame,
    dim_school: DataFrame,
    dim_district: DataFrame,
    groups: Sequence[tuple[str, str, float]] = GAP_GROUPS,
) -> DataFrame:
    """Gap rows keyed by school and year, keeping the baseline row's district."""
    ach = fact_subgroup.filter(F.col("indicator") == "ACH")
    is_all = F.col("subgroup") == ALL_STUDENTS
    aggs = [
        F.max(F.when(is_all, F.lit(1))).alias("_has_all"),
        F.max(F.when(is_all, F.col("district_code"))).alias("district_code"),
        F.max(F.when(is_all, F.col("ach_pct_pts"))).alias("ach_all"),
        F.max(F.when(is_all, F.col("gro_median_sgp"))).alias("mgp_all"),
    ]
    for suffix, name, _ in groups:
        aggs.append(F.max(F.when(F.col("subgroup") == name, F.col("ach_pct_pts"))).alias(f"ach_{suffix}"))
    wide = ach.groupBy("school_code", "academic_year").agg(*aggs).filter(F.col("_has_all") == 1)
    for suffix, _, threshold in groups:
        gap = F.col("ach_all") - F.col(f"ach_{suffix}")
        wide = wide.withColumn(f"ach_gap_{suffix}", gap).withColumn(f"large_gap_{suffix}", flag(gap > threshold))
    return (
        wide.drop("_has_all")
        .join(dim_school.select("school_code", "school_name"), "school_code")
        .join(dim_district.select("district_code", "district_name"), "district_code")
    )


EQUITY_GAP_COLUMNS = [
    "school_code", "school_name", "district_name", "academic_year", "ach_all", "mgp_all",
    "ach_frl", "ach_gap_frl", "ach_ell", "ach_gap_ell", "ach_iep", "ach_gap_iep",
    "large_gap_frl", "large_gap_ell", "large_gap_iep",
]


def equity_gaps(detail: DataFrame) -> DataFrame:
    return detail.select(*EQUITY_GAP_COLUMNS)


def report_equity(gaps: DataFrame) -> DataFrame:
    """Dashboard dataset ``equity_gaps_export``: every gap row, mgp left out."""
    return gaps.select(
        "school_code", "school_name", "district_name", "academic_year", "ach_all", "ach_frl",
        "ach_ell", "ach_iep", "ach_gap_frl", "ach_gap_ell", "ach_gap_iep",
        "large_gap_frl", "large_gap_ell", "large_gap_iep",
    )


def report_equity_scored(gaps: DataFrame) -> DataFrame:
    """Dashboard dataset ``equity_gaps``: rows with a baseline score, no code or year."""
    return gaps.filter(F.col("ach_all").isNotNull()).select(
        "school_name", "district_name", "ach_all", "ach_frl", "ach_ell", "ach_iep",
        "ach_gap_frl", "ach_gap_ell", "ach_gap_iep", "large_gap_frl", "large_gap_ell", "large_gap_iep",
    )


def large_gap_counts(gaps: DataFrame) -> DataFrame:
    """One row: schools with a baseline score and sums of the large-gap flags."""
    scored = gaps.filter(F.col("ach_all").isNotNull())
    return scored.agg(
        F.count(F.lit(1)).alias("schools"),
        F.coalesce(F.sum("large_gap_frl"), F.lit(0)).cast("bigint").alias("large_frl"),
        F.coalesce(F.sum("large_gap_ell"), F.lit(0)).cast("bigint").alias("large_ell"),
        F.coalesce(F.sum("large_gap_iep"), F.lit(0)).cast("bigint").alias("large_iep"),
    )


def subgroup_means(gaps: DataFrame) -> DataFrame:
    """Mean achievement of all students and of each group over scored schools."""
    scored = gaps.filter(F.col("ach_all").isNotNull())
    means = scored.agg(*[F.avg(col).alias(f"m{i}") for i, (_, col) in enumerate(SUBGROUP_MEAN_LABELS)])
    rows = F.array(
        *[
            F.struct(F.lit(label).alias("subgroup"), F.col(f"m{i}").alias("mean_ach"))
            for i, (label, _) in enumerate(SUBGROUP_MEAN_LABELS)
        ]
    )
    return means.select(F.inline(rows))


def frl_gap_points(gaps: DataFrame) -> DataFrame:
    """Scatter data: overall achievement against the FRL gap."""
    return gaps.filter(F.col("ach_all").isNotNull() & F.col("ach_gap_frl").isNotNull()).select(
        "ach_all", "ach_gap_frl", "large_gap_frl"
    )


def district_equity_gaps(gaps_detail: DataFrame) -> DataFrame:
    """Per district and year: mean gaps and counts of large gaps."""
    scored = gaps_detail.filter(F.col("ach_all").isNotNull())
    aggs = [F.count(F.lit(1)).alias("n_schools")]
    aggs += [F.avg(f"ach_gap_{s}").alias(f"mean_gap_{s}") for s, _, _ in GAP_GROUPS]
    aggs += [F.coalesce(F.sum(f"large_gap_{s}"), F.lit(0)).cast("bigint").alias(f"n_large_{s}") for s, _, _ in GAP_GROUPS]
    return scored.groupBy("district_code", "academic_year").agg(*aggs)


def all_subgroup_gaps(school_rows: DataFrame, year: int) -> DataFrame:
    """Gap to all students for every reported student group of each school.

    The earliest ACH row per (school, group) counts. The baseline is found
    with a window per school over those picked rows (about a dozen per
    school), which avoids a self-join.
    """
    picked = (
        school_rows.filter(F.col("INDICATOR") == "ACH")
        .groupBy(F.col("SCH_NUMBER").alias("school_code"), F.col("SUBCATEGORY").alias("subgroup"))
        .agg(earliest(F.struct("PCT_PTS_EARN", "ACH_N_VALID")).alias("r"))
        .select(
            "school_code", "subgroup",
            parse_percent("r.PCT_PTS_EARN").alias("ach"),
            parse_number("r.ACH_N_VALID").alias("n"),
        )
    )
    w = Window.partitionBy("school_code")
    is_all = F.col("subgroup") == ALL_STUDENTS
    with_base = picked.select(
        "*",
        F.max(F.when(is_all, F.lit(1))).over(w).alias("_has_all"),
        F.max(F.when(is_all, F.col("ach"))).over(w).alias("ach_all"),
    )
    return with_base.filter((F.col("_has_all") == 1) & ~is_all).select(
        "school_code",
        F.lit(year).cast("int").alias("academic_year"),
        "subgroup",
        "ach_all",
        F.col("ach").alias("ach_subgroup"),
        (F.col("ach_all") - F.col("ach")).alias("gap"),
        truncate_count("n").alias("n_valid"),
        small_n_flag(truncate_count("n")).alias("small_n"),
    )
