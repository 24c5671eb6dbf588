"""Year-over-year composite changes, z-scores and anomaly flags.

Per-year statistics are computed with one aggregation by year and joined
back. The statistics table holds one row per academic year, so it is
broadcast; a window partitioned by year would instead put a whole year's
rows into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratingsforge.functions.tiers import anomaly_direction, anomaly_flag

MIN_CHANGE_YEAR = 2022
ANOMALY_THRESHOLD = 2.0
CHART_YEAR = 2024
HISTOGRAM_BINS = 40
CHANGE_QUANTILES = (0.01, 0.05, 0.10, 0.25, 0.50, 0.75, 0.90, 0.95, 0.99)

SCORED_CHANGE_COLUMNS = [
    "school_code", "school_name", "district_code", "academic_year", "pct_pts_earned",
    "yoy_pct_change", "final_rating", "tier_numeric",
]


def scored_changes_detail(trend_detail: DataFrame, min_year: int = MIN_CHANGE_YEAR) -> DataFrame:
    """Trend rows with a score and a change, from ``min_year`` on.

    The filter sits above the ``lag`` window, so it never changes which row
    counts as previous.
    """
    return trend_detail.filter(
        F.col("pct_pts_earned").isNotNull()
        & F.col("yoy_pct_change").isNotNull()
        & (F.col("academic_year") >= min_year)
    )


def scored_changes(changes_detail: DataFrame) -> DataFrame:
    return changes_detail.select(*SCORED_CHANGE_COLUMNS)


def yearly_zscore(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Add ``zscore``: (value - mean) / population sd within each ``by`` group;
    NULL when the sd is 0 (one row, or equal values)."""
    stats = df.groupBy(*by).agg(
        F.avg(value).alias("_mean"),
        # equal values can leave a rounding error instead of 0
        F.when(F.min(value) < F.max(value), F.stddev_pop(value)).alias("_sd"),
    )
    # One row per group (an academic year, or indicator and year): small by construction.
    joined = df.join(F.broadcast(stats), list(by), "left")
    z = F.when(F.col("_sd") != 0, (F.col(value) - F.col("_mean")) / F.col("_sd"))
    return joined.withColumn("zscore", z).drop("_mean", "_sd")


def flag_anomalies(df: DataFrame, change: str, threshold: float = ANOMALY_THRESHOLD) -> DataFrame:
    """Add ``is_anomaly`` (|z| >= threshold) and ``anomaly_direction``."""
    return df.withColumn("is_anomaly", anomaly_flag("zscore", threshold)).withColumn(
        "anomaly_direction", anomaly_direction("is_anomaly", change)
    )


def change_zscores_detail(changes_detail: DataFrame, threshold: float = ANOMALY_THRESHOLD) -> DataFrame:
    scored = yearly_zscore(changes_detail, "yoy_pct_change", ["academic_year"])
    return flag_anomalies(scored, "yoy_pct_change", threshold)


CHANGE_ZSCORE_COLUMNS = SCORED_CHANGE_COLUMNS + ["zscore", "is_anomaly", "anomaly_direction"]


def change_zscores(zscores_detail: DataFrame) -> DataFrame:
    return zscores_detail.select(*CHANGE_ZSCORE_COLUMNS)


FACT_ANOMALY_COLUMNS = [
    "school_code", "district_code", "entity_name", "entity_type", "indicator", "year_from",
    "year_to", "value_from", "value_to", "yoy_change", "zscore", "is_anomaly", "anomaly_direction",
]


def fact_anomaly(zscores_detail: DataFrame) -> DataFrame:
    """Every scored composite change with its previous and current year and value."""
    return zscores_detail.select(
        "school_code",
        "district_code",
        F.col("school_name").alias("entity_name"),
        F.lit("SCHOOL").alias("entity_type"),
        F.lit("composite").alias("indicator"),
        F.col("prior_year").cast("int").alias("year_from"),
        F.col("academic_year").alias("year_to"),
        F.col("prior_score").alias("value_from"),
        F.col("pct_pts_earned").alias("value_to"),
        F.col("yoy_pct_change").alias("yoy_change"),
        "zscore",
        "is_anomaly",
        "anomaly_direction",
    )


def anomaly_counts(zscores: DataFrame) -> DataFrame:
    """One row: flagged changes in total, as spikes and as drops."""
    flagged = F.col("is_anomaly") == 1
    return zscores.agg(
        F.count_if(flagged).alias("total"),
        F.count_if(flagged & (F.col("anomaly_direction") == "spike")).alias("spikes"),
        F.count_if(flagged & (F.col("anomaly_direction") == "drop")).alias("drops"),
    )


def anomaly_band(changes: DataFrame, year: int = CHART_YEAR, k: float = ANOMALY_THRESHOLD) -> DataFrame:
    """Mean +/- k sample standard deviations of one year's changes."""
    v = F.col("yoy_pct_change")
    stats = changes.filter(F.col("academic_year") == year).agg(
        F.count(v).alias("n"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("sd")
    )
    return stats.select(
        "n", "mean", "sd",
        (F.col("mean") - k * F.col("sd")).alias("lo"),
        (F.col("mean") + k * F.col("sd")).alias("hi"),
    )


def change_histogram(changes: DataFrame, year: int = CHART_YEAR, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Equal-width bins of one year's changes from min to max, empty bins kept.

    Bin i covers [a + i*w, a + (i+1)*w); the last bin also takes the max.
    Constant input widens the range to [a - 0.5, a + 0.5]. A value's bin is
    first estimated by division and then corrected against the bin edges,
    so membership follows the edges exactly as reported.
    """
    values = changes.filter(
        (F.col("academic_year") == year) & F.col("yoy_pct_change").isNotNull()
    ).select("academic_year", F.col("yoy_pct_change").alias("v"))
    raw = values.groupBy("academic_year").agg(F.min("v").alias("a0"), F.max("v").alias("b0"))
    rng = raw.select(
        "academic_year",
        F.when(F.col("a0") == F.col("b0"), F.col("a0") - 0.5).otherwise(F.col("a0")).alias("a"),
        F.when(F.col("a0") == F.col("b0"), F.col("b0") + 0.5).otherwise(F.col("b0")).alias("b"),
    ).withColumn("w", (F.col("b") - F.col("a")) / bins)

    def edge(i):
        return F.col("a") + i * F.col("w")

    # The range table has one row (the chosen year), so broadcasting it is bounded.
    est = values.join(F.broadcast(rng), "academic_year").withColumn(
        "i0", F.least(F.greatest(F.floor((F.col("v") - F.col("a")) / F.col("w")), F.lit(0)), F.lit(bins - 1))
    )
    fixed = est.withColumn(
        "bin",
        F.when((F.col("v") < edge(F.col("i0"))) & (F.col("i0") > 0), F.col("i0") - 1)
        .when((F.col("v") >= edge(F.col("i0") + 1)) & (F.col("i0") < bins - 1), F.col("i0") + 1)
        .otherwise(F.col("i0"))
        .cast("int"),
    )
    counts = fixed.groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    all_bins = rng.select("a", "w", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return (
        all_bins.join(counts, "bin", "left")
        .select(
            F.col("bin").cast("int").alias("bin"),
            edge(F.col("bin")).alias("lo"),
            edge(F.col("bin") + 1).alias("hi"),
            F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        )
    )


def change_quantiles(
    changes: DataFrame, quantiles: Sequence[float] = CHANGE_QUANTILES, accuracy: int = 10000
) -> DataFrame:
    """Approximate quantiles of the changes per year (rank error <= n / accuracy)."""
    v = F.col("yoy_pct_change")
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    per_year = changes.filter(v.isNotNull()).groupBy("academic_year").agg(
        F.percentile_approx(v, qs, accuracy).alias("vals"), F.count(v).alias("n")
    )
    return per_year.select(
        "academic_year",
        F.inline(F.arrays_zip(qs.alias("q"), F.col("vals").alias("value"))),
        "n",
    ).select("academic_year", "q", "value", "n")


def anomaly_points(zscores: DataFrame, year: int = CHART_YEAR) -> DataFrame:
    """One year's changes classed normal, drop or spike (scatter chart data)."""
    return zscores.filter(F.col("academic_year") == year).select(
        "school_code", "district_code", "pct_pts_earned", "yoy_pct_change",
        F.when(F.col("is_anomaly") == 0, "normal").otherwise(F.col("anomaly_direction")).alias("point_class"),
    )


def report_anomalies(anomaly_fact: DataFrame) -> DataFrame:
    """Dashboard dataset ``anomaly_flags``: flagged changes only."""
    return anomaly_fact.filter(F.col("is_anomaly") == 1).select(
        "school_code",
        F.col("entity_name").alias("school_name"),
        "district_code",
        F.col("year_to").alias("academic_year"),
        F.col("value_to").alias("composite_score"),
        "yoy_change", "zscore", "is_anomaly", "anomaly_direction",
    )


def skipped_year_changes(anomaly_fact: DataFrame) -> DataFrame:
    """Per year, changes measured against a row more than one year back."""
    spans = F.col("year_from") < F.col("year_to") - 1
    return anomaly_fact.groupBy("year_to").agg(
        F.count(F.lit(1)).alias("n_changes"),
        F.count_if(spans).alias("n_spanning_gap"),
        F.count_if(spans & (F.col("is_anomaly") == 1)).alias("n_flagged_spanning_gap"),
    )


def repeat_anomalies(zscores: DataFrame) -> DataFrame:
    """School listings flagged in at least two years, with direction counts."""
    flagged = zscores.filter(F.col("is_anomaly") == 1)
    return (
        flagged.groupBy("school_code", "district_code")
        .agg(
            F.count(F.lit(1)).alias("n_flagged"),
            F.min("academic_year").alias("first_year"),
            F.max("academic_year").alias("last_year"),
            F.count_if(F.col("anomaly_direction") == "spike").alias("n_spikes"),
            F.count_if(F.col("anomaly_direction") == "drop").alias("n_drops"),
        )
        .filter(F.col("n_flagged") >= 2)
    )


# Indicators of the yearly school table followed year over year.
INDICATORS = ("achievement", "growth", "graduation", "dropout", "readiness")


def indicator_anomalies(
    school_years: DataFrame, indicators: Sequence[str] = INDICATORS, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Year-over-year anomalies for every indicator of a school-year table.

    ``school_years`` has one row per (school_code, academic_year). A row is
    compared with the school's row of its latest earlier year, where both have the
    indicator; changes are standardized within indicator and year.
    """
    before = Window.partitionBy("school_code").orderBy("academic_year")
    values = F.struct("academic_year", *indicators)
    paired = school_years.withColumn("prior", F.lag(values).over(before)).where(F.col("prior").isNotNull())
    entries = [
        F.struct(F.lit(i).alias("indicator"), F.col(f"prior.{i}").alias("prior_value"), F.col(i).alias("current_value"))
        for i in indicators
    ]
    changes = paired.select(
        "school_code", "academic_year", F.col("prior.academic_year").alias("year_from"), F.inline(F.array(*entries))
    ).where("prior_value IS NOT NULL AND current_value IS NOT NULL")
    changes = changes.withColumn("yoy_change", F.col("current_value") - F.col("prior_value"))
    scored = yearly_zscore(changes, "yoy_change", ["indicator", "academic_year"])
    return flag_anomalies(scored, "yoy_change", threshold).select(
        "school_code", "academic_year", "indicator", "year_from", "prior_value", "current_value",
        "yoy_change", "zscore", "is_anomaly", "anomaly_direction",
    )
