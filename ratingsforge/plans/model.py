"""The accountability model of one input folder: every table and view as a
lazily built DataFrame.

Nothing here runs a Spark job. Each property composes operators into a
plan; shared parts (accepted rows, the history, the school indicators) are
built once per model object and reused by the tables that need them, so
Spark sees the same sub-plan (and can reuse its exchanges) wherever it is
referenced.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingsforge.operators import anomalies as an
from ratingsforge.operators import equity as eq
from ratingsforge.operators import history as hi
from ratingsforge.operators import loading as ld
from ratingsforge.operators import reports as rp
from ratingsforge.operators import scoring as sc
from ratingsforge.operators import trends as tr
from ratingsforge.operators import views as vw
from ratingsforge.sources.sheets import RawSheets, district_year_columns

REPORT_YEAR = 2024


class AccountabilityModel:
    """Star schema, views and reports derived from the four raw sheets."""

    def __init__(self, sheets: RawSheets, year: int = REPORT_YEAR):
        self.sheets = sheets
        self.year = year

    @classmethod
    def from_dir(cls, spark: SparkSession, folder: str, year: int = REPORT_YEAR) -> "AccountabilityModel":
        return cls(RawSheets.from_dir(spark, folder), year)

    # ---------------------------------------------------------------- load
    @cached_property
    def quarantine(self) -> DataFrame:
        return ld.quarantine_rows(self.sheets.detail)

    @cached_property
    def school_rows(self) -> DataFrame:
        return ld.school_detail(self.sheets.detail)

    @cached_property
    def detail_cells_clean(self) -> DataFrame:
        return ld.detail_cells_clean(self.sheets.detail)

    @cached_property
    def dim_district(self) -> DataFrame:
        return ld.dim_district(self.school_rows)

    @cached_property
    def school_rollup(self) -> DataFrame:
        return ld.school_rollup(self.school_rows)

    @cached_property
    def dim_school(self) -> DataFrame:
        return ld.dim_school_from_rollup(self.school_rollup)

    @cached_property
    def school_totals(self) -> DataFrame:
        return ld.school_totals(self.sheets.totals)

    @cached_property
    def school_history(self) -> DataFrame:
        return hi.school_history(self.sheets.school_wide)

    @cached_property
    def district_history(self) -> DataFrame:
        return hi.district_history(self.sheets.district_wide)

    @cached_property
    def fact_ratings_over_time(self) -> DataFrame:
        return hi.ratings_over_time(self.school_history, self.district_history)

    @cached_property
    def school_performance_wide(self) -> DataFrame:
        """School indicators with totals and rating, carrying the school's
        dimension attributes from the same per-school aggregation."""
        attrs = [F.col(f"first.{ld.SCHOOL_ATTRIBUTES[c]}").alias(c) for c in vw.SCHOOL_NAME_COLUMNS]
        indicators = ld.indicators_from_rollup(self.school_rollup, keep=attrs)
        return ld.school_performance_wide(indicators, self.school_totals, self.school_history, self.year)

    @cached_property
    def fact_performance(self) -> DataFrame:
        return ld.fact_performance(self.school_performance_wide)

    @cached_property
    def fact_district_performance(self) -> DataFrame:
        return ld.fact_district_performance(ld.district_totals(self.sheets.totals), self.district_history, self.year)

    @cached_property
    def fact_subgroup(self) -> DataFrame:
        return ld.fact_subgroup(self.school_rows, self.year)

    # ------------------------------------------------------------- history
    @cached_property
    def trend_detail(self) -> DataFrame:
        return hi.school_trend_detail(self.fact_ratings_over_time)

    @cached_property
    def school_trend(self) -> DataFrame:
        return hi.school_trend(self.trend_detail)

    @cached_property
    def changes_detail(self) -> DataFrame:
        return an.scored_changes_detail(self.trend_detail)

    @cached_property
    def scored_changes(self) -> DataFrame:
        return an.scored_changes(self.changes_detail)

    @cached_property
    def zscores_detail(self) -> DataFrame:
        return an.change_zscores_detail(self.changes_detail)

    @cached_property
    def change_zscores(self) -> DataFrame:
        return an.change_zscores(self.zscores_detail)

    @cached_property
    def fact_anomaly(self) -> DataFrame:
        return an.fact_anomaly(self.zscores_detail)

    @cached_property
    def report_anomalies(self) -> DataFrame:
        return an.report_anomalies(self.fact_anomaly)

    @cached_property
    def tier_counts(self) -> DataFrame:
        return tr.tier_counts(self.fact_ratings_over_time)

    @cached_property
    def tier_pivot(self) -> DataFrame:
        return tr.tier_pivot(self.tier_counts)

    @cached_property
    def rating_tiers(self) -> DataFrame:
        s = self.sheets
        school_years = [c for c in s.school_wide.columns if c.startswith("FINAL_RATING_")]
        district_years = [c for c, _ in district_year_columns(s.district_wide)]
        sources = [s.detail.select("RATING_FINAL")]
        for wide, years in ((s.school_wide, school_years), (s.district_wide, district_years)):
            if years:
                sources.append(wide.select(F.explode(F.array(*years))))
        return tr.rating_tiers(*sources)

    # --------------------------------------------------------------- views
    @cached_property
    def enriched(self) -> DataFrame:
        return vw.enrich_with_district(self.school_performance_wide, self.dim_district)

    @cached_property
    def school_performance(self) -> DataFrame:
        return vw.school_performance(self.enriched, self.fact_ratings_over_time)

    @cached_property
    def school_performance_own_rating(self) -> DataFrame:
        return vw.school_performance_own_rating(self.enriched)

    @cached_property
    def indicator_breakdown(self) -> DataFrame:
        return vw.indicator_breakdown(self.enriched)

    @cached_property
    def data_quality_full(self) -> DataFrame:
        return vw.data_quality(self.enriched)

    @cached_property
    def data_quality(self) -> DataFrame:
        return vw.data_quality_basic(self.data_quality_full)

    @cached_property
    def data_quality_extended(self) -> DataFrame:
        return vw.data_quality_extended(self.data_quality_full)

    @cached_property
    def district_summary(self) -> DataFrame:
        return vw.district_summary(self.fact_district_performance, self.dim_district, self.fact_performance)

    @cached_property
    def equity_detail(self) -> DataFrame:
        return eq.equity_gaps_detail(self.fact_subgroup, self.dim_school, self.dim_district)

    @cached_property
    def equity_gaps(self) -> DataFrame:
        return eq.equity_gaps(self.equity_detail)

    # ------------------------------------------------------------- reports
    @cached_property
    def report_schools(self) -> DataFrame:
        return rp.report_schools(self.school_performance, self.year)

    @cached_property
    def report_districts(self) -> DataFrame:
        return rp.report_districts(self.fact_district_performance, self.dim_district, self.fact_ratings_over_time, self.year)

    @cached_property
    def report_equity(self) -> DataFrame:
        return eq.report_equity(self.equity_gaps)

    @cached_property
    def summary_stats(self) -> DataFrame:
        return rp.summary_stats(self.report_schools, self.report_anomalies, self.report_equity)

    @cached_property
    def weighted_parts(self) -> DataFrame:
        return sc.weighted_parts(sc.weighted_inputs(self.school_performance_wide))

    # ------------------------------------------------------------- quality
    def star_tables(self) -> list[tuple[str, DataFrame]]:
        return [
            ("dim_district", self.dim_district),
            ("dim_school", self.dim_school),
            ("fact_performance", self.fact_performance),
            ("fact_subgroup", self.fact_subgroup),
            ("fact_ratings_over_time", self.fact_ratings_over_time),
        ]

    def orphan_checks(self):
        dd, ds = self.dim_district, self.dim_school
        school_rot = self.fact_ratings_over_time.filter(F.col("entity_type") == "SCHOOL")
        return [
            (ds, "dim_school", "district_code", dd, "dim_district", "district_code"),
            (self.fact_performance, "fact_performance", "school_code", ds, "dim_school", "school_code"),
            (self.fact_performance, "fact_performance", "district_code", dd, "dim_district", "district_code"),
            (self.fact_district_performance, "fact_district_performance", "district_code", dd, "dim_district", "district_code"),
            (self.fact_subgroup, "fact_subgroup", "district_code", dd, "dim_district", "district_code"),
            (self.fact_subgroup, "fact_subgroup", "school_code", ds, "dim_school", "school_code"),
            (school_rot, "fact_ratings_over_time", "school_code", ds, "dim_school", "school_code"),
        ]

    def code_columns(self):
        s = self.sheets
        return [
            ("school_ratings_wide.DISTRICT_NUMBER", s.school_wide, "DISTRICT_NUMBER", hi.DISTRICT_CODE_WIDTH),
            ("school_ratings_wide.SCHOOL_NUMBER", s.school_wide, "SCHOOL_NUMBER", hi.SCHOOL_CODE_WIDTH),
            ("district_ratings_wide.DISTRICT_NUMBER", s.district_wide, "DISTRICT_NUMBER", hi.DISTRICT_CODE_WIDTH),
        ]

    def cell_sheets(self):
        s = self.sheets
        return [("indicator_detail", s.detail), ("indicator_totals", s.totals), ("school_ratings_wide", s.school_wide)]
