"""Operators over the detail sheets of several report years.

Their rows carry ``academic_year`` and ``sheet``; source order is the sheet, then
the workbook's name and the row in it. All picks are made in one aggregation per
school and year, which is partial on every map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratingsforge.functions.cells import (
    finite,
    pad_code,
    parse_number,
    parse_percent,
    percent_from_text,
)
from ratingsforge.functions.tiers import tier_label_coarse
from ratingsforge.operators.history import DISTRICT_CODE_WIDTH
from ratingsforge.operators.loading import ALL_STUDENTS, Pick, is_ach, is_gro, is_pwr, picked_rows, rejection_reason
from ratingsforge.sources.sheets import source_order

LARGE_GAP = 20
GAP_GROUPS = {
    "frl": "Free/Reduced-Price Lunch Eligible",
    "ell": "Multilingual Learners",
    "iep": "Students with Disabilities",
}
INDICATOR_SCHEMA = T.StructType(
    [T.StructField("school_code", T.StringType()), T.StructField("academic_year", T.IntegerType()),
     T.StructField("district_code", T.StringType())]
    + [T.StructField(c, T.DoubleType()) for c in ("achievement", "growth", "graduation", "dropout", "readiness")]
    + [T.StructField("rating_final", T.StringType()), T.StructField("composite_score", T.DoubleType())]
)


SCHOOL_YEAR = {"school_code": "SCH_NUMBER", "academic_year": "academic_year"}
SOURCE = ("sheet", "SRC_FILE")


def source_order_of_years(when: Column | None = None) -> Column:
    """Sort key of a row among all years' sheets, null where ``when`` doesn't hold."""
    order = F.struct("sheet", "SRC_FILE", "SRC_ROW")
    return order if when is None else F.when(when, order)


def rejected_rows(rows: DataFrame) -> DataFrame:
    """Rows that cannot be loaded, each once, with the first reason that applies."""
    found = rows.select(
        "academic_year", F.col("SRC_FILE").alias("src_file"), F.col("SRC_ROW").alias("src_row"), rejection_reason().alias("reason")
    )
    return found.where("reason IS NOT NULL").distinct()


def yearly_indicators(school_rows: DataFrame) -> DataFrame:
    """Per school and year with an achievement row for all students: the
    measures of its latest achievement, growth and readiness rows."""
    rows = school_rows.where(is_ach() | is_gro() | is_pwr())
    percent = lambda **cells: {name: parse_percent(cell) for name, cell in cells.items()}
    picked = picked_rows(rows, SCHOOL_YEAR, {
        "ach": Pick(["DIST_NUMBER"], percent(achievement="PCT_PTS_EARN"), is_ach(), last=True),
        "gro": Pick([], {"growth": parse_number("GRO_MEDIAN_SGP")}, is_gro(), last=True),
        "pwr": Pick([], percent(graduation="PWR_GRAD_RATE_4YR", dropout="PWR_DROPOUT_RATE", readiness="PWR_RATE"), is_pwr(), last=True),
    }, SOURCE)
    return picked.where("ach IS NOT NULL").select(
        "school_code", "academic_year", F.col("ach.DIST_NUMBER").alias("district_code"),
        "ach.achievement", "gro.growth", "pwr.graduation", "pwr.dropout", "pwr.readiness",
    )


def with_ratings(indicators: DataFrame, history: DataFrame) -> DataFrame:
    """The indicators with the school's rating and composite score of that year and district."""
    ratings = history.select(
        "school_code", "academic_year", "district_code",
        F.col("final_rating").alias("rating_final"), F.col("pct_pts_earned").alias("composite_score"),
    )
    joined = indicators.join(ratings, ["school_code", "academic_year", "district_code"], "left")
    return joined.select(*INDICATOR_SCHEMA.names)


def yearly_gaps(school_rows: DataFrame) -> DataFrame:
    """Per school and year with any row: whether it has an achievement row for
    all students (``reported``), and how far each group's achievement lies below that."""
    ach = F.col("INDICATOR") == "ACH"
    groups = {"all": ALL_STUDENTS} | GAP_GROUPS
    picked = picked_rows(school_rows, SCHOOL_YEAR, {
        name: Pick([], {"is": parse_percent("PCT_PTS_EARN")}, ach & (F.col("SUBCATEGORY") == group)) for name, group in groups.items()
    }, SOURCE)
    return picked.select(
        "school_code", "academic_year", F.col("all").isNotNull().alias("reported"),
        *((F.col("all.is") - F.col(f"{g}.is")).alias(f"ach_gap_{g}") for g in GAP_GROUPS),
    )


def subgroup_gap_trend(gaps: DataFrame) -> DataFrame:
    """The change of each gap since the school's previous reported year."""
    before = Window.partitionBy("school_code").orderBy("academic_year")
    columns = [f"ach_gap_{g}" for g in GAP_GROUPS]
    paired = gaps.where("reported").withColumn("prior", F.lag(F.struct("academic_year", *columns)).over(before))
    return paired.where("prior IS NOT NULL").select(
        "school_code", "academic_year", F.col("prior.academic_year").alias("year_from"), *columns,
        *((F.col(f"ach_gap_{g}") - F.col(f"prior.ach_gap_{g}")).alias(f"change_{g}") for g in GAP_GROUPS),
    )


def school_versions(school_rows: DataFrame) -> DataFrame:
    """The school dimension with history: one row per run of years in which a
    school kept its name, district and charter status."""
    first = picked_rows(school_rows, SCHOOL_YEAR, {"first": Pick(["SCH_NAME", "DIST_NUMBER", "CHARTER_YN"])}, SOURCE)
    attributes = F.struct(
        F.col("first.SCH_NAME").alias("school_name"), F.col("first.DIST_NUMBER").alias("district_code"), F.col("first.CHARTER_YN").alias("charter_yn")
    )
    yearly = first.select("school_code", "academic_year", attributes.alias("is"))
    ordered = Window.partitionBy("school_code").orderBy("academic_year")
    changed = (~F.col("is").eqNullSafe(F.lag("is").over(ordered))).cast("int")
    runs = yearly.withColumn("changed", changed).withColumn("version", F.sum("changed").over(ordered).cast("int"))
    latest = yearly.agg(F.max("academic_year")).scalar()
    versions = runs.groupBy("school_code", "version").agg(
        F.any_value("is").alias("is"), F.min("academic_year").alias("first_year"), F.max("academic_year").alias("last_year")
    )
    return versions.select(
        "school_code", "version", "is.school_name", "is.district_code", "is.charter_yn", "first_year", "last_year",
        (F.col("last_year") == latest).cast("int").alias("is_active"),
    )


def district_score_changes(scores_wide: DataFrame, years: tuple[int, ...] = (2022, 2023, 2024)) -> DataFrame:
    """Changes of district composite scores since the latest earlier year with a
    score. Per district and year the earliest listing with a score counts."""

    def score(year: int) -> Column:
        cell = F.col(f"PERCENT_POINTS_EARNED_{year}")
        typed = finite(cell["num"])
        return F.when(cell["num"].isNotNull(), F.when(typed <= 1, typed * 100).otherwise(typed)).otherwise(percent_from_text(cell["txt"]))

    code = pad_code("DISTRICT_NUMBER", DISTRICT_CODE_WIDTH).alias("district_code")
    scored = scores_wide.select(code, "DISTRICT_NAME", "SRC_FILE", "SRC_ROW", *(score(y).alias(f"s{y}") for y in years))
    picked = scored.groupBy("district_code").agg(*(
        F.min_by(
            F.struct(F.lit(y).alias("year"), F.col("DISTRICT_NAME").alias("name"), F.col(f"s{y}").alias("score")),
            F.when(F.col(f"s{y}").isNotNull(), source_order()),
        ).alias(f"y{y}")
        for y in years
    ))
    changes = [
        F.struct(
            F.col(f"y{y}.name").alias("district_name"), F.col(f"y{y}.year").alias("academic_year"),
            F.coalesce(*(F.col(f"y{e}.year") for e in reversed(years[:i]))).alias("year_from"),
            F.coalesce(*(F.col(f"y{e}.score") for e in reversed(years[:i]))).alias("value_from"),
            F.col(f"y{y}.score").alias("value_to"),
        )
        for i, y in enumerate(years) if i
    ]
    found = picked.select("district_code", F.inline(F.array(*changes))).where("value_to IS NOT NULL AND value_from IS NOT NULL")
    return found.withColumn("yoy_change", F.col("value_to") - F.col("value_from"))


def composite_reconciliation(totals: DataFrame, history: DataFrame, year: int) -> DataFrame:
    """A year's composite score of each school by source: the rating history, the
    totals sheet, and the points earned of those eligible."""
    rated = history.where(F.col("academic_year") == year).select("school_code", "district_code", F.col("pct_pts_earned").alias("score_history"))
    scored = totals.select(
        "school_code", F.col("pct_pts_earned_wtd").alias("score_totals"),
        F.when(F.col("pts_eligible_wtd") != 0, 100 * F.col("pts_earned_wtd") / F.col("pts_eligible_wtd")).alias("score_points"),
    )
    return rated.join(scored, "school_code", "full").select(
        "school_code", "district_code", "score_history", "score_totals", "score_points",
        (F.col("score_totals") - F.col("score_history")).alias("diff_history"),
        (F.col("score_totals") - F.col("score_points")).alias("diff_points"),
    )


TIER_COUNTS = {
    "n_performance": "Performance", "n_improvement": "Improvement",
    "n_priority_improvement": "Priority Improvement", "n_turnaround": "Turnaround",
}


def key_findings(history: DataFrame, anomalies: DataFrame, gaps: DataFrame) -> DataFrame:
    """Headline findings per rated year from the school history, the anomaly
    fact and the yearly gaps."""
    tier = tier_label_coarse("final_rating")
    schools = history.groupBy("academic_year", "school_code").agg(
        F.sum("pct_pts_earned").alias("points"), F.count("pct_pts_earned").alias("scored"),
        *(F.max((tier == name).cast("int")).alias(column) for column, name in TIER_COUNTS.items()),
    )
    yearly = schools.groupBy("academic_year").agg(
        F.count("school_code").alias("n_schools"),
        *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in TIER_COUNTS),
        (F.sum("points") / F.nullif(F.sum("scored"), F.lit(0))).alias("avg_composite"),
    )
    flagged = anomalies.where("is_anomaly = 1").groupBy(F.col("year_to").alias("academic_year")).agg(F.count("*").alias("n"))
    wide = gaps.groupBy("academic_year").agg(F.count_if(F.col("ach_gap_frl") > LARGE_GAP).alias("n_large_frl_gap"))
    return yearly.join(flagged, "academic_year", "left").join(wide, "academic_year", "left").select(
        *yearly.columns, F.coalesce("n", F.lit(0)).alias("n_anomalies"), "n_large_frl_gap"
    )
