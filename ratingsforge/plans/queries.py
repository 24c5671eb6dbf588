"""Named queries: each takes a SparkSession and the folder holding the four
raw sheets (``<folder>/<sheet>.parquet``) and returns a lazy DataFrame.

They are thin: the work lives in the operators, wired by
:class:`~ratingsforge.plans.model.AccountabilityModel`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratingsforge.operators import adjusted as ad
from ratingsforge.operators import anomalies as an
from ratingsforge.operators import equity as eq
from ratingsforge.operators import intervals as iv
from ratingsforge.operators import loading as ld
from ratingsforge.operators import medians as me
from ratingsforge.operators import peers as pe
from ratingsforge.operators import quality as qa
from ratingsforge.operators import reports as rp
from ratingsforge.operators import scoring as sc
from ratingsforge.operators import trends as tr
from ratingsforge.operators import views as vw
from ratingsforge.operators import years as yr
from ratingsforge.plans import jobs
from ratingsforge.plans.model import AccountabilityModel
from ratingsforge.plans.storage import shared_root
from ratingsforge.plans.yearly import YearlySheets
from ratingsforge.shipping import ship_package


def _m(spark: SparkSession, folder: str) -> AccountabilityModel:
    return AccountabilityModel.from_dir(spark, folder)


# ----------------------------------------------------------------- loading
def quarantine_rows(spark: SparkSession, folder: str) -> DataFrame:
    return _m(spark, folder).quarantine


def detail_cells_clean(spark: SparkSession, folder: str) -> DataFrame:
    return _m(spark, folder).detail_cells_clean


def dim_district(spark: SparkSession, folder: str) -> DataFrame:
    return _m(spark, folder).dim_district


def dim_school(spark: SparkSession, folder: str) -> DataFrame:
    return _m(spark, folder).dim_school


def school_totals(spark: SparkSession, folder: str) -> DataFrame:
    return _m(spark, folder).school_totals


def fact_performance(spark: SparkSession, folder: str) -> DataFrame:
    return _m(spark, folder).fact_performance


def fact_district_performance(spark: SparkSession, folder: str) -> DataFrame:
    return _m(spark, folder).fact_district_performance


def fact_subgroup(spark: SparkSession, folder: str) -> DataFrame:
    return _m(spark, folder).fact_subgroup


def school_history(spark: SparkSession, folder: str) -> DataFrame:
    return _m(spark, folder).school_history


def district_history(spark: SparkSession, folder: str) -> DataFrame:
    return _m(spark, folder).district_history


def fact_ratings_over_time(spark: SparkSession, folder: str) -> DataFrame:
    return _m(spark, folder).fact_ratings_over_time


def rating_tiers(spark: SparkSession, folder: str) -> DataFrame:
    return _m(spark, folder).rating_tiers


# --------------------------------------------------------- trend, anomalies
def school_trend(spark: SparkSession, folder: str) -> DataFrame:
    return _m(spark, folder).school_trend


def scored_changes(spark: SparkSession, folder: str) -> DataFrame:
    return _m(spark, folder).scored_changes


def change_zscores(spark: SparkSession, folder: str) -> DataFrame:
    return _m(spark, folder).change_zscores


def fact_anomaly(spark: SparkSession, folder: str) -> DataFrame:
    return _m(spark, folder).fact_anomaly


def anomaly_counts(spark: SparkSession, folder: str) -> DataFrame:
    return an.anomaly_counts(_m(spark, folder).change_zscores)


def anomaly_band(spark: SparkSession, folder: str) -> DataFrame:
    return an.anomaly_band(_m(spark, folder).scored_changes)


def change_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return an.change_histogram(_m(spark, folder).scored_changes)


def change_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return an.change_quantiles(_m(spark, folder).scored_changes)


def anomaly_points(spark: SparkSession, folder: str) -> DataFrame:
    return an.anomaly_points(_m(spark, folder).change_zscores)


def report_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return _m(spark, folder).report_anomalies


def skipped_year_changes(spark: SparkSession, folder: str) -> DataFrame:
    return an.skipped_year_changes(_m(spark, folder).fact_anomaly)


def repeat_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return an.repeat_anomalies(_m(spark, folder).change_zscores)


def indicator_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Every indicator's changes between a school's report years, standardized and flagged."""
    return an.indicator_anomalies(yr.yearly_indicators(_school_years(spark, folder)))


def robust_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Composite changes measured against each year's median change."""
    shared_root(spark)
    return me.robust_anomalies(_m(spark, folder).scored_changes)


# ------------------------------------------------------------- several years
def _school_years(spark: SparkSession, folder: str) -> DataFrame:
    return ld.school_detail(YearlySheets.from_dir(spark, folder).rows)


def subgroup_gap_trend(spark: SparkSession, folder: str) -> DataFrame:
    """How each school's achievement gaps changed since its previous reported year."""
    return yr.subgroup_gap_trend(yr.yearly_gaps(_school_years(spark, folder)))


def school_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Which name, district and charter status each school had in which years."""
    return yr.school_versions(_school_years(spark, folder))


def adjusted_growth(spark: SparkSession, folder: str) -> DataFrame:
    """School growth beyond what the demographics of its district explain."""
    shared_root(spark)
    m = _m(spark, folder)
    return ad.adjusted_growth(m.fact_performance, m.fact_district_performance)


def similar_schools(spark: SparkSession, folder: str) -> DataFrame:
    """Each school's achievement next to that of the schools most like it."""
    shared_root(spark)
    m = _m(spark, folder)
    return pe.similar_schools(pe.school_profiles(m.fact_subgroup, m.dim_school))


def mean_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """District means of indicators and achievement gaps with 95% intervals."""
    shared_root(spark)
    ship_package(spark)
    sheets = YearlySheets.from_dir(spark, folder)
    rows = ld.school_detail(sheets.rows)
    return iv.mean_intervals(yr.with_ratings(yr.yearly_indicators(rows), sheets.history), yr.yearly_gaps(rows))


def district_score_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Year-over-year changes of district composite scores."""
    return yr.district_score_changes(spark.read.parquet(f"{folder.rstrip('/')}/district_scores_wide.parquet"))


def composite_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Each school's composite score of the report year, compared across its sources."""
    m = _m(spark, folder)
    return yr.composite_reconciliation(m.school_totals, m.school_history, m.year)


# ------------------------------------------------------------------ tiers
def tier_counts(spark: SparkSession, folder: str) -> DataFrame:
    return _m(spark, folder).tier_counts


def tier_pivot(spark: SparkSession, folder: str) -> DataFrame:
    return _m(spark, folder).tier_pivot


def concern_trend(spark: SparkSession, folder: str) -> DataFrame:
    return tr.concern_trend(_m(spark, folder).tier_pivot)


def tier_share(spark: SparkSession, folder: str) -> DataFrame:
    return tr.tier_share(_m(spark, folder).tier_counts)


def tier_transitions(spark: SparkSession, folder: str) -> DataFrame:
    return tr.tier_transitions(_m(spark, folder).trend_detail)


def report_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return tr.report_ratings(_m(spark, folder).fact_ratings_over_time)


def accountability_clock(spark: SparkSession, folder: str) -> DataFrame:
    return tr.accountability_clock(_m(spark, folder).fact_ratings_over_time)


def district_tier_counts(spark: SparkSession, folder: str) -> DataFrame:
    return tr.tier_counts(_m(spark, folder).fact_ratings_over_time, entity_type="DISTRICT")


# ------------------------------------------------------------------ views
def school_performance(spark: SparkSession, folder: str) -> DataFrame:
    return _m(spark, folder).school_performance


def school_performance_own_rating(spark: SparkSession, folder: str) -> DataFrame:
    return _m(spark, folder).school_performance_own_rating


def indicator_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    return _m(spark, folder).indicator_breakdown


def data_quality(spark: SparkSession, folder: str) -> DataFrame:
    return _m(spark, folder).data_quality


def data_quality_extended(spark: SparkSession, folder: str) -> DataFrame:
    return _m(spark, folder).data_quality_extended


def district_summary(spark: SparkSession, folder: str) -> DataFrame:
    return _m(spark, folder).district_summary


def growth_flag_counts(spark: SparkSession, folder: str) -> DataFrame:
    return rp.growth_flag_counts(_m(spark, folder).indicator_breakdown)


# ----------------------------------------------------------------- equity
def equity_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return _m(spark, folder).equity_gaps


def all_subgroup_gaps(spark: SparkSession, folder: str) -> DataFrame:
    m = _m(spark, folder)
    return eq.all_subgroup_gaps(m.school_rows, m.year)


def large_gap_counts(spark: SparkSession, folder: str) -> DataFrame:
    return eq.large_gap_counts(_m(spark, folder).equity_gaps)


def subgroup_means(spark: SparkSession, folder: str) -> DataFrame:
    return eq.subgroup_means(_m(spark, folder).equity_gaps)


def report_equity(spark: SparkSession, folder: str) -> DataFrame:
    return _m(spark, folder).report_equity


def report_equity_scored(spark: SparkSession, folder: str) -> DataFrame:
    return eq.report_equity_scored(_m(spark, folder).equity_gaps)


def frl_gap_points(spark: SparkSession, folder: str) -> DataFrame:
    return eq.frl_gap_points(_m(spark, folder).equity_gaps)


def district_equity_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return eq.district_equity_gaps(_m(spark, folder).equity_detail)


# ---------------------------------------------------------------- reports
def report_schools(spark: SparkSession, folder: str) -> DataFrame:
    return _m(spark, folder).report_schools


def report_districts(spark: SparkSession, folder: str) -> DataFrame:
    return _m(spark, folder).report_districts


def report_data_quality(spark: SparkSession, folder: str) -> DataFrame:
    return _m(spark, folder).data_quality


def summary_stats(spark: SparkSession, folder: str) -> DataFrame:
    return _m(spark, folder).summary_stats


def district_overview(spark: SparkSession, folder: str) -> DataFrame:
    m = _m(spark, folder)
    return rp.district_overview(m.report_districts, m.report_schools)


def high_risk_schools(spark: SparkSession, folder: str) -> DataFrame:
    return rp.high_risk_schools(_m(spark, folder).report_schools)


def anomaly_equity_overview(spark: SparkSession, folder: str) -> DataFrame:
    m = _m(spark, folder)
    return rp.anomaly_equity_overview(m.report_anomalies, m.equity_detail)


def school_type_summary(spark: SparkSession, folder: str) -> DataFrame:
    return rp.school_type_summary(_m(spark, folder).report_schools)


def tier_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Tier counts by district, level and charter status with all subtotals."""
    return rp.tier_cube(_m(spark, folder).report_schools)


# ---------------------------------------------------------------- scoring
def weighted_composite(spark: SparkSession, folder: str) -> DataFrame:
    return sc.weighted_composite(_m(spark, folder).weighted_parts)


def completeness_flags(spark: SparkSession, folder: str) -> DataFrame:
    return vw.completeness_flags(_m(spark, folder).fact_performance)


def district_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return sc.district_rollup(_m(spark, folder).weighted_parts)


# ---------------------------------------------------------------- quality
def cell_parse_report(spark: SparkSession, folder: str) -> DataFrame:
    return qa.cell_parse_report(_m(spark, folder).cell_sheets())


def restated_measures(spark: SparkSession, folder: str) -> DataFrame:
    return qa.restated_measures(_m(spark, folder).school_rows)


def multi_listed_schools(spark: SparkSession, folder: str) -> DataFrame:
    return qa.multi_listed_schools(_m(spark, folder).sheets.school_wide)


def district_rating_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return qa.district_rating_conflicts(_m(spark, folder).sheets.district_wide)


def unpadded_codes(spark: SparkSession, folder: str) -> DataFrame:
    return qa.unpadded_codes(_m(spark, folder).code_columns())


def orphan_check(spark: SparkSession, folder: str) -> DataFrame:
    return qa.orphan_check(_m(spark, folder).orphan_checks())


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    return qa.table_row_counts(_m(spark, folder).star_tables())


def sql_views(spark: SparkSession, folder: str) -> DataFrame:
    """The default question answered over the published tables and views."""
    return jobs.sql_views(spark, folder)
