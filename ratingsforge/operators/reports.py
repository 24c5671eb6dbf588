"""Dashboard datasets, page data and the headline summary."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratingsforge.functions.cells import mean_rounded, share_to_percent

REPORT_YEAR = 2024
HIGH_RISK_K = 10
PLAN_TIERS = (
    ("n_performance", "Performance"),
    ("n_improvement", "Improvement"),
    ("n_priority_improvement", "Priority Improvement"),
    ("n_turnaround", "Turnaround"),
)

REPORT_SCHOOL_COLUMNS = [
    "school_code", "school_name", "district_code", "district_name", "emh_type", "charter_yn",
    "ach_pct_pts_earned", "ach_mean_ss", "ach_percentile", "ach_n_valid", "gro_median_sgp",
    "grad_rate_4yr", "pwr_rate", "composite_score", "final_rating", "performance_tier",
    "tier_rank", "n_size_flag",
]


def report_schools(school_perf: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """Dashboard dataset ``schools_2024``: the school performance view of one year."""
    return (
        school_perf.filter(F.col("academic_year") == year)
        .withColumn("composite_score", F.col("pct_pts_earned_wtd"))
        .select(*REPORT_SCHOOL_COLUMNS)
    )


def report_districts(
    fact_district: DataFrame, dim_district: DataFrame, history: DataFrame, year: int = REPORT_YEAR
) -> DataFrame:
    """Dashboard dataset ``districts_2024``: rating, composite, enrollment, percents.

    District history rows carry no score, so the composite falls back to the
    district fact's weighted percent.
    """
    rot = history.filter(F.col("entity_type") == "DISTRICT").select(
        "district_code", "academic_year", "final_rating", F.col("pct_pts_earned").alias("rot_pct")
    )
    return (
        fact_district.filter(F.col("academic_year") == year)
        .join(dim_district.select("district_code", "district_name"), "district_code")
        .join(rot, ["district_code", "academic_year"], "left")
        .select(
            "district_code", "district_name",
            F.col("final_rating").alias("district_rating"),
            F.coalesce(F.col("rot_pct"), F.col("pct_pts_earned_wtd")).alias("composite_score"),
            "enrollment",
            share_to_percent("pct_frl").alias("pct_frl"),
            share_to_percent("pct_minority").alias("pct_minority"),
            share_to_percent("pct_el").alias("pct_el"),
            share_to_percent("pct_iep").alias("pct_iep"),
        )
    )


def _tier_counts(tier: Column) -> list[Column]:
    return [F.count_if(tier == label).alias(name) for name, label in PLAN_TIERS]


def district_overview(districts: DataFrame, schools: DataFrame) -> DataFrame:
    """Overview page: each district's rating, school count, mean composite and tier mix."""
    per = schools.groupBy("district_code").agg(
        F.count(F.lit(1)).alias("n_schools"),
        F.avg("composite_score").alias("mean_composite"),
        *_tier_counts(F.col("performance_tier")),
    )
    counts = ["n_schools"] + [n for n, _ in PLAN_TIERS]
    joined = districts.select("district_code", "district_name", "district_rating").join(per, "district_code", "left")
    filled = [F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts]
    out = joined.select("district_code", "district_name", "district_rating", "mean_composite", *filled)
    other = F.col("n_schools") - sum((F.col(n) for n, _ in PLAN_TIERS), F.lit(0))
    return out.select(
        "district_code", "district_name", "district_rating", "n_schools", "mean_composite",
        *[n for n, _ in PLAN_TIERS], other.cast("bigint").alias("n_other"),
    )


def high_risk_schools(schools: DataFrame, k: int = HIGH_RISK_K) -> DataFrame:
    """Drilldown page: per district, its k most serious Turnaround and
    Priority Improvement schools.

    A school listed twice keeps its first row in the ranking order, chosen by
    a partial aggregation. The per-district top-k is a ``row_number`` filter,
    which Spark plans with a partial group limit before the shuffle, so a
    district with very many schools sends only k rows per map task.
    """
    risky = schools.filter(F.col("tier_rank").isin(1, 2))
    key = F.struct(
        F.col("tier_rank"),
        F.col("composite_score").isNull(),
        F.col("composite_score"),
        F.col("school_name"),
        F.col("performance_tier"),
    )
    firsts = (
        risky.groupBy("district_code", "school_code")
        .agg(F.min(key).alias("r"))
        .select(
            "district_code", "school_code", "r.school_name", "r.performance_tier", "r.tier_rank",
            F.col("r.composite_score").alias("composite_score"),
        )
    )
    w = Window.partitionBy("district_code").orderBy(
        F.col("tier_rank").asc(), F.col("composite_score").asc_nulls_last(), F.col("school_code").asc()
    )
    ranked = firsts.withColumn("rank_in_district", F.row_number().over(w)).filter(F.col("rank_in_district") <= k)
    return ranked.select(
        "district_code", F.col("rank_in_district").cast("int"), "school_code", "school_name",
        "performance_tier", "tier_rank", "composite_score",
    )


def anomaly_equity_overview(anomalies: DataFrame, gaps_detail: DataFrame) -> DataFrame:
    """Anomaly and equity page: per district, anomaly counts and FRL gap summary."""
    a = anomalies.groupBy("district_code").agg(
        F.count(F.lit(1)).alias("n_anomalies"),
        F.count_if(F.col("anomaly_direction") == "spike").alias("n_spikes"),
        F.count_if(F.col("anomaly_direction") == "drop").alias("n_drops"),
    )
    e = gaps_detail.filter(F.col("ach_all").isNotNull()).groupBy("district_code").agg(
        F.count(F.lit(1)).alias("n_gap_schools"),
        F.avg("ach_gap_frl").alias("mean_frl_gap"),
        F.coalesce(F.sum("large_gap_frl"), F.lit(0)).cast("bigint").alias("n_large_frl_gap"),
    )
    j = a.join(e, "district_code", "full_outer")
    zero = F.lit(0)
    return j.select(
        "district_code",
        *[F.coalesce(F.col(c), zero).cast("bigint").alias(c) for c in ("n_anomalies", "n_spikes", "n_drops", "n_gap_schools")],
        "mean_frl_gap",
        F.coalesce(F.col("n_large_frl_gap"), zero).cast("bigint").alias("n_large_frl_gap"),
    )


def school_type_summary(schools: DataFrame) -> DataFrame:
    """Charter vs non-charter by level: counts, mean composite and tier mix."""
    return schools.groupBy("charter_yn", "emh_type").agg(
        F.count(F.lit(1)).alias("n_schools"),
        F.avg("composite_score").alias("mean_composite"),
        *_tier_counts(F.col("performance_tier")),
    )


def tier_cube(schools: DataFrame) -> DataFrame:
    """Schools, mean composite and tier mix for every combination of district, level and
    charter status, with all subtotals: ``ALL`` stands where a row spans all values, and null
    where the value itself is missing. ``n_spanned`` counts the spanned columns."""
    by = ["district_code", "emh_type", "charter_yn"]
    counts = ["n_schools", "n_scored", *(name for name, _ in PLAN_TIERS)]
    score = F.col("composite_score")
    # one row per combination goes into the subtotals, not every school eight times
    base = schools.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_schools"), F.count(score).alias("n_scored"), F.sum(score).alias("scores"), *_tier_counts(F.col("performance_tier"))
    )
    cube = base.cube(*by).agg(*(F.sum(c).alias(c) for c in (*counts, "scores")), *(F.grouping(c).alias(f"all_{c}") for c in by))
    return cube.select(
        *(F.when(F.col(f"all_{c}") == 1, "ALL").otherwise(F.col(c)).alias(c) for c in by),
        sum(F.col(f"all_{c}").cast("int") for c in by).alias("n_spanned"),
        "n_schools", F.try_divide("scores", "n_scored").alias("mean_composite"), *(name for name, _ in PLAN_TIERS),
    )


def growth_flag_counts(breakdown: DataFrame) -> DataFrame:
    """Per district and year: growth bright spots and achievement without growth."""
    return breakdown.groupBy("district_code", "academic_year").agg(
        F.count(F.lit(1)).alias("n_schools"),
        F.coalesce(F.sum("growth_bright_spot"), F.lit(0)).cast("bigint").alias("n_bright_spots"),
        F.coalesce(F.sum("achievement_without_growth"), F.lit(0)).cast("bigint").alias("n_achievement_without_growth"),
        F.count_if(F.col("growth_mgp").isNull()).alias("n_growth_missing"),
    )


def _as_text(c: Column) -> Column:
    return c.cast("bigint").cast("string")


def _one_decimal(values: str, suffix: str = "") -> Column:
    mean = mean_rounded(values)
    return F.when(mean.isNull(), F.lit("nan")).otherwise(
        F.format_string("%.1f" + suffix.replace("%", "%%"), mean)
    )


def summary_stats(schools: DataFrame, anomalies: DataFrame, equity: DataFrame) -> DataFrame:
    """Twelve headline metrics as (Metric, Value) text rows.

    Each input is reduced by one global aggregation to a single row, which
    is then turned into metric rows; the three results are appended.
    """
    tier = F.col("performance_tier")
    s = schools.agg(
        _as_text(F.count(F.lit(1))).alias("Total schools (2024)"),
        _as_text(F.count_distinct("district_code")).alias("Total districts (2024)"),
        _as_text(F.count_if(tier == "Performance")).alias("Schools - Performance Plan"),
        _as_text(F.count_if(tier == "Improvement")).alias("Schools - Improvement Plan"),
        _as_text(F.count_if(tier == "Priority Improvement")).alias("Schools - Priority Improvement"),
        _as_text(F.count_if(tier == "Turnaround")).alias("Schools - Turnaround"),
        _one_decimal("composite_score", "%").alias("Avg composite score"),
        _one_decimal("gro_median_sgp").alias("Avg MGP (growth)"),
    )
    a = anomalies.agg(_as_text(F.count(F.lit(1))).alias("Anomalies flagged (2022-2024)"))
    e = equity.agg(
        _as_text(F.coalesce(F.sum("large_gap_frl"), F.lit(0))).alias("Schools w/ large FRL gap"),
        _as_text(F.coalesce(F.sum("large_gap_ell"), F.lit(0))).alias("Schools w/ large ELL gap"),
        _as_text(F.coalesce(F.sum("large_gap_iep"), F.lit(0))).alias("Schools w/ large IEP gap"),
    )

    def rows(df: DataFrame) -> DataFrame:
        pairs = F.array(*[F.struct(F.lit(c).alias("Metric"), F.col(f"`{c}`").alias("Value")) for c in df.columns])
        return df.select(F.inline(pairs))

    return rows(s).unionByName(rows(a)).unionByName(rows(e))
