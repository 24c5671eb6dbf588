"""Raw sheets -> dimensions and facts of the star schema.

Keys are chosen by source order with ``min_by`` / ``max_by`` inside a
``groupBy``: the aggregation is partial (map-side) so a key that holds a large
share of the rows (the metropolitan district, a heavily copied row) is reduced
on every map task before it is shuffled, and never lands whole in one task.
Where many detail rows are reduced, :func:`picked_rows` does that by hashing: Spark sorts
the rows of an aggregation that holds texts, which would spill the whole sheet.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingsforge.functions.cells import parse_number, parse_percent, small_n_flag, truncate_count
from ratingsforge.sources.sheets import distinct_rows, source_order

DISTRICT_ROW = "ALL"
ALL_STUDENTS = "All Students"
# Student groups kept in the subgroup fact, as published.
SUBGROUPS = (
    "Free/Reduced-Price Lunch Eligible",
    "Multilingual Learners",
    "Students with Disabilities",
    "Minority Students",
    "All Students",
)


def earliest(value: Column, when: Column | None = None) -> Column:
    """Aggregate: ``value`` of the earliest row in source order (optionally
    among rows where ``when`` holds)."""
    order = source_order()
    return F.min_by(value, order if when is None else F.when(when, order))


def latest(value: Column, when: Column | None = None) -> Column:
    """Aggregate: ``value`` of the latest row in source order."""
    order = source_order()
    return F.max_by(value, order if when is None else F.when(when, order))


class Pick(NamedTuple):
    """A row to choose per key: the first or last in source order (where ``when`` holds),
    with some of its texts and with numbers computed from it."""

    texts: Sequence[str]
    numbers: Mapping[str, Column] = {}
    when: Column | None = None
    last: bool = False


def picked_rows(rows: DataFrame, keys: Mapping[str, str], picks: Mapping[str, Pick], source: Sequence[str] = ("SRC_FILE",)) -> DataFrame:
    """Per key, the chosen rows as structs, null where no row fits.

    Rows with the same key, source and texts are first reduced to row numbers and numbers,
    which Spark aggregates by hashing; what is left is few rows per key.
    """
    texts = list(dict.fromkeys(t for p in picks.values() for t in p.texts))
    reduced, chosen = [], []
    for name, p in picks.items():
        fits = F.lit(True) if p.when is None else p.when
        at = F.when(fits, F.col("SRC_ROW"))
        best, best_by = (F.max, F.max_by) if p.last else (F.min, F.min_by)
        reduced += [best(at).alias(f"{name}_at"), *(best_by(F.when(fits, c), at).alias(f"{name}_{n}") for n, c in p.numbers.items())]
        fields = [*(F.col(f"text_{t}").alias(t) for t in p.texts), *(F.col(f"{name}_{n}").alias(n) for n in p.numbers)]
        order = F.when(F.col(f"{name}_at").isNotNull(), F.struct(*source, f"{name}_at"))
        chosen.append(best_by(F.struct(*fields), order).alias(name))
    by = [*(F.col(c).alias(n) for n, c in keys.items()), *source, *(F.col(t).alias(f"text_{t}") for t in texts)]
    return rows.groupBy(*by).agg(*reduced).groupBy(*keys).agg(*chosen)


# --------------------------------------------------------------------------
# Quarantine


def rejection_reason() -> Column:
    """Why a detail row cannot be loaded, first rule that applies; NULL if fine."""
    sch = F.col("SCH_NUMBER")
    return (
        F.when(sch.isNull(), "missing school code")
        .when(F.col("DIST_NUMBER").isNull(), "missing district code")
        .when((sch != DISTRICT_ROW) & F.col("SCH_NAME").isNull(), "missing school name")
    )


def accepted_detail(detail: DataFrame) -> DataFrame:
    """Detail rows that pass the load rules (copies kept; see module doc)."""
    return detail.filter(rejection_reason().isNull())


def school_detail(detail: DataFrame) -> DataFrame:
    """Accepted school rows (not district ``'ALL'`` rows)."""
    return accepted_detail(detail).filter(F.col("SCH_NUMBER") != DISTRICT_ROW)


def quarantine_rows(detail: DataFrame) -> DataFrame:
    """One row per rejected source row with its reason."""
    rejected = detail.select("SRC_FILE", "SRC_ROW", rejection_reason().alias("reason")).filter(
        F.col("reason").isNotNull()
    )
    return distinct_rows(rejected).select(
        F.col("SRC_FILE").alias("src_file"), F.col("SRC_ROW").alias("src_row"), "reason"
    )


# --------------------------------------------------------------------------
# Dimensions


def dim_district(school_rows: DataFrame) -> DataFrame:
    """One row per district code; the name of its earliest named school row."""
    named = school_rows.filter(F.col("DIST_NAME").isNotNull())
    first = picked_rows(named, {"district_code": "DIST_NUMBER"}, {"first": Pick(["DIST_NAME"])})
    return first.select("district_code", F.col("first.DIST_NAME").alias("district_name"))


SCHOOL_ATTRIBUTES = {
    "school_name": "SCH_NAME", "district_code": "DIST_NUMBER", "emh_type": "EMH_TYPE",
    "charter_yn": "CHARTER_YN", "online_yn": "ONLINE_YN", "aec_yn": "AEC_YN",
}


def dim_school(school_rows: DataFrame) -> DataFrame:
    """One row per school code; attributes of its earliest row."""
    return dim_school_from_rollup(school_rollup(school_rows))


def dim_school_from_rollup(rollup: DataFrame) -> DataFrame:
    return rollup.select("school_code", *[F.col(f"first.{c}").alias(name) for name, c in SCHOOL_ATTRIBUTES.items()])


# --------------------------------------------------------------------------
# Totals sheet


def _first_non_null(value: Column) -> Column:
    return earliest(value, value.isNotNull())


def _sum_or_zero(value: Column) -> Column:
    return F.coalesce(F.sum(value), F.lit(0.0))


def _total_rows(totals: DataFrame, district_rows: bool, key: str, values: Sequence[Column]) -> DataFrame:
    """TOTAL rows of schools or districts reduced to ``key``, source order
    and the parsed ``values``, one row per source row.

    Cells are parsed first, so only numbers move when copies are removed.
    Copies are removed by source row (a well spread key); the aggregation by
    ``key`` that follows is partial on every map task, so a key holding a
    large share of the rows is reduced before it is shuffled.
    """
    sch = F.col("SCH_NUMBER")
    level = (sch == DISTRICT_ROW) if district_rows else (sch.isNotNull() & (sch != DISTRICT_ROW))
    rows = totals.filter((F.col("SUBINDICATOR") == "TOTAL") & F.col("DIST_NUMBER").isNotNull() & level)
    narrow = rows.select(F.col(key), "SRC_FILE", "SRC_ROW", *values)
    return narrow.dropDuplicates(["SRC_FILE", "SRC_ROW"])


def school_totals(totals: DataFrame) -> DataFrame:
    """Per school: first non-null plain and weighted percents, summed weighted points."""
    rows = _total_rows(totals, False, "SCH_NUMBER", [
        parse_percent("PCT_PTS_EARN").alias("p"),
        parse_percent("PCT_PTS_EARN_WEIGHTED").alias("pw"),
        parse_number("PTS_EARN_WEIGHTED").alias("e"),
        parse_number("PTS_ELIG_WEIGHTED").alias("g"),
    ])
    return rows.groupBy(F.col("SCH_NUMBER").alias("school_code")).agg(
        _first_non_null(F.col("p")).alias("pct_pts_earned"),
        _first_non_null(F.col("pw")).alias("pct_pts_earned_wtd"),
        _sum_or_zero(F.col("e")).alias("pts_earned_wtd"),
        _sum_or_zero(F.col("g")).alias("pts_eligible_wtd"),
    )


def district_totals(totals: DataFrame) -> DataFrame:
    """Per district: first non-null percents, enrollment and shares; summed points."""
    rows = _total_rows(totals, True, "DIST_NUMBER", [
        parse_percent("PCT_PTS_EARN").alias("p"),
        parse_percent("PCT_PTS_EARN_WEIGHTED").alias("pw"),
        parse_number("PTS_EARN_WEIGHTED").alias("e"),
        parse_number("PTS_ELIG_WEIGHTED").alias("g"),
        parse_number("K12_ENROLLMENT_2024").alias("n"),
        parse_number("PCT_FRL_2024").alias("frl"),
        parse_number("PCT_MINORITY_2024").alias("mino"),
        parse_number("PCT_EL_2024").alias("el"),
        parse_number("PCT_IEP_2024").alias("iep"),
    ])
    return rows.groupBy(F.col("DIST_NUMBER").alias("district_code")).agg(
        _first_non_null(F.col("p")).alias("pct_pts_earned"),
        _first_non_null(F.col("pw")).alias("pct_pts_earned_wtd"),
        _sum_or_zero(F.col("e")).alias("pts_earned_wtd"),
        _sum_or_zero(F.col("g")).alias("pts_eligible_wtd"),
        truncate_count(_first_non_null(F.col("n"))).alias("enrollment"),
        _first_non_null(F.col("frl")).alias("pct_frl"),
        _first_non_null(F.col("mino")).alias("pct_minority"),
        _first_non_null(F.col("el")).alias("pct_el"),
        _first_non_null(F.col("iep")).alias("pct_iep"),
    )


# --------------------------------------------------------------------------
# School performance


def is_ach() -> Column:
    return (F.col("INDICATOR") == "ACH") & (F.col("SUBCATEGORY") == ALL_STUDENTS)


def is_gro() -> Column:
    return (F.col("INDICATOR") == "GRO") & (F.col("SUBCATEGORY") == ALL_STUDENTS)


def is_pwr() -> Column:
    return (F.col("INDICATOR") == "PWR") & (F.col("SUBCATEGORY") == "4 YEAR")


def indicator_picks(school_rows: DataFrame) -> DataFrame:
    """Per school, its latest ACH and GRO All Students rows and latest PWR
    4 YEAR row (raw cells).

    A single aggregation by school picks all three rows (instead of three
    slices joined back together), so the detail sheet is shuffled once. The
    aggregate is order-insensitive and unaffected by copies of a row, so it
    can also run incrementally as a streaming aggregation.
    """
    return (
        school_rows.filter(is_ach() | is_gro() | is_pwr())
        .groupBy(F.col("SCH_NUMBER").alias("school_code"))
        .agg(
            latest(F.struct("DIST_NUMBER", "PCT_PTS_EARN", "ACH_MEAN_SS", "ACH_PERCENTILE", "ACH_N_VALID"), is_ach()).alias("ach"),
            latest(F.struct("GRO_MEDIAN_SGP", "GRO_N_VALID"), is_gro()).alias("gro"),
            latest(F.struct("PWR_GRAD_RATE_4YR", "PWR_GRAD_RATE_5YR", "PWR_RATE", "PWR_DROPOUT_RATE"), is_pwr()).alias("pwr"),
        )
    )


def _measures(kind: str, row: str = "") -> dict[str, Column]:
    """The numbers in the cells of an achievement, growth or readiness row."""
    percents, numbers = {
        "ach": ({"ach_pct_pts_earned": "PCT_PTS_EARN", "ach_percentile": "ACH_PERCENTILE"}, {"ach_mean_ss": "ACH_MEAN_SS", "ach_n": "ACH_N_VALID"}),
        "gro": ({}, {"gro_median_sgp": "GRO_MEDIAN_SGP", "gro_n": "GRO_N_VALID"}),
        "pwr": ({"grad_rate_4yr": "PWR_GRAD_RATE_4YR", "grad_rate_5yr": "PWR_GRAD_RATE_5YR", "pwr_rate": "PWR_RATE",
                 "dropout_rate": "PWR_DROPOUT_RATE"}, {}),
    }[kind]
    return {n: parse_percent(row + c) for n, c in percents.items()} | {n: parse_number(row + c) for n, c in numbers.items()}


def school_rollup(school_rows: DataFrame) -> DataFrame:
    """Per school, in one aggregation: the attributes of its earliest row
    (``first``, the school dimension) and the measures of its latest ACH and GRO All
    Students rows and latest PWR 4 YEAR row (the fact).

    Views that need both read the detail rows once; a plan that
    needs only one side keeps only its aggregates (unused ones are pruned).
    """
    return picked_rows(school_rows, {"school_code": "SCH_NUMBER"}, {
        "first": Pick(list(SCHOOL_ATTRIBUTES.values())),
        "ach": Pick(["DIST_NUMBER"], _measures("ach"), is_ach(), last=True),
        "gro": Pick([], _measures("gro"), is_gro(), last=True),
        "pwr": Pick([], _measures("pwr"), is_pwr(), last=True),
    })


def _indicators(picked: DataFrame, keep: Sequence[Column], measures: Mapping[str, Column]) -> DataFrame:
    m = measures
    return picked.filter(F.col("ach").isNotNull()).select(
        "school_code",
        *keep,
        F.col("ach.DIST_NUMBER").alias("district_code"),
        *(m[c].alias(c) for c in ("ach_pct_pts_earned", "ach_mean_ss", "ach_percentile")),
        truncate_count(m["ach_n"]).alias("ach_n_valid"),
        m["gro_median_sgp"].alias("gro_median_sgp"),
        truncate_count(m["gro_n"]).alias("gro_n_valid"),
        *(m[c].alias(c) for c in ("grad_rate_4yr", "grad_rate_5yr", "pwr_rate", "dropout_rate")),
        small_n_flag(m["ach_n"]).alias("n_size_flag"),
    )


def indicators_from_picks(picked: DataFrame, keep: Sequence[Column] = ()) -> DataFrame:
    """Parsed measures of the picked rows (plus the ``keep`` columns); schools
    without an ACH All Students row are left out. Cells are parsed after the
    pick, on the kept rows only."""
    return _indicators(picked, keep, {n: c for kind in ("ach", "gro", "pwr") for n, c in _measures(kind, f"{kind}.").items()})


def indicators_from_rollup(rollup: DataFrame, keep: Sequence[Column] = ()) -> DataFrame:
    """The same from :func:`school_rollup`, whose measures are parsed."""
    return _indicators(rollup, keep, {n: F.col(f"{kind}.{n}") for kind in ("ach", "gro", "pwr") for n in _measures(kind)})


def school_indicators(school_rows: DataFrame) -> DataFrame:
    """One row per school that has an ACH All Students row, with the measures
    of its latest ACH and GRO All Students rows and latest PWR 4 YEAR row."""
    return indicators_from_picks(indicator_picks(school_rows))


FACT_PERFORMANCE_COLUMNS = [
    "school_code", "academic_year", "district_code", "ach_pct_pts_earned", "ach_mean_ss",
    "ach_percentile", "ach_n_valid", "gro_median_sgp", "gro_n_valid", "grad_rate_4yr",
    "grad_rate_5yr", "pwr_rate", "pct_pts_earned", "pct_pts_earned_wtd", "pts_earned_wtd",
    "pts_eligible_wtd", "rating_final", "n_size_flag",
]


def school_performance_wide(indicators: DataFrame, totals: DataFrame, history: DataFrame, year: int) -> DataFrame:
    """Indicators joined to school totals and to the school's own rating
    history row (same school, district and year); keeps the dropout rate."""
    ratings = history.filter(F.col("entity_type") == "SCHOOL").select(
        "school_code", "district_code", "academic_year", F.col("final_rating").alias("rating_final")
    )
    return (
        indicators.withColumn("academic_year", F.lit(year).cast("int"))
        .join(totals, "school_code", "left")
        .join(ratings, ["school_code", "district_code", "academic_year"], "left")
    )


def fact_performance(wide: DataFrame) -> DataFrame:
    """The school performance fact: one row per school and year."""
    return wide.select(*FACT_PERFORMANCE_COLUMNS)


FACT_DISTRICT_COLUMNS = [
    "district_code", "academic_year", "pct_pts_earned", "pct_pts_earned_wtd", "pts_earned_wtd",
    "pts_eligible_wtd", "enrollment", "pct_frl", "pct_minority", "pct_el", "pct_iep", "rating_final",
]


def fact_district_performance(district_totals_df: DataFrame, history: DataFrame, year: int) -> DataFrame:
    """District totals for ``year`` with the district's rating of that year."""
    ratings = history.filter(F.col("entity_type") == "DISTRICT").select(
        "district_code", "academic_year", F.col("final_rating").alias("rating_final")
    )
    return (
        district_totals_df.withColumn("academic_year", F.lit(year).cast("int"))
        .join(ratings, ["district_code", "academic_year"], "left")
        .select(*FACT_DISTRICT_COLUMNS)
    )


def fact_subgroup(school_rows: DataFrame, year: int, subgroups: Sequence[str] = SUBGROUPS) -> DataFrame:
    """Per school, indicator (ACH/GRO) and student group: the earliest row's measures."""
    rows = school_rows.filter(
        F.col("INDICATOR").isin("ACH", "GRO") & F.col("SUBCATEGORY").isin(*subgroups)
    )
    keys = {"school_code": "SCH_NUMBER", "indicator": "INDICATOR", "subgroup": "SUBCATEGORY"}
    numbers = {
        "ach_pct_pts": parse_percent("PCT_PTS_EARN"), "ach_mean_ss": parse_number("ACH_MEAN_SS"), "ach_percentile": parse_percent("ACH_PERCENTILE"),
        "gro_median_sgp": parse_number("GRO_MEDIAN_SGP"), "ach_n": parse_number("ACH_N_VALID"), "gro_n": parse_number("GRO_N_VALID"),
    }
    picked = picked_rows(rows, keys, {"r": Pick(["DIST_NUMBER", "RATING_FINAL"], numbers)})
    n_valid = F.when(F.col("indicator") == "ACH", F.col("r.ach_n")).otherwise(F.col("r.gro_n"))
    return picked.select(
        "school_code",
        F.lit(year).cast("int").alias("academic_year"),
        "indicator",
        "subgroup",
        F.col("r.DIST_NUMBER").alias("district_code"),
        "r.ach_pct_pts", "r.ach_mean_ss", "r.ach_percentile", "r.gro_median_sgp",
        truncate_count(n_valid).alias("n_valid"),
        F.col("r.RATING_FINAL").alias("rating_final"),
        small_n_flag(F.col("r.ach_n")).alias("n_size_flag"),
    )


def detail_cells_clean(detail: DataFrame) -> DataFrame:
    """Every detail source row with each raw cell parsed to a number.

    Cells are parsed before copies of a row are removed, so the shuffle that
    removes them carries numbers instead of the raw cell text.
    """
    parsed = detail.select(
        F.col("SRC_FILE").alias("src_file"),
        F.col("SRC_ROW").alias("src_row"),
        parse_percent("PCT_PTS_EARN").alias("pct_pts_earn"),
        parse_percent("ACH_PERCENTILE").alias("ach_percentile"),
        parse_percent("PWR_GRAD_RATE_4YR").alias("grad_rate_4yr"),
        parse_percent("PWR_GRAD_RATE_5YR").alias("grad_rate_5yr"),
        parse_percent("PWR_RATE").alias("pwr_rate"),
        parse_percent("PWR_DROPOUT_RATE").alias("dropout_rate"),
        parse_number("ACH_N_VALID").alias("ach_n_valid"),
        parse_number("ACH_MEAN_SS").alias("ach_mean_ss"),
        parse_number("GRO_N_VALID").alias("gro_n_valid"),
        parse_number("GRO_MEDIAN_SGP").alias("gro_median_sgp"),
        parse_number("K12_ENROLLMENT_2024").alias("enrollment"),
    )
    return parsed.dropDuplicates(["src_file", "src_row"])
