"""Operators on small tables built here, covering the edge cases of each rule."""

import pytest
from pyspark.sql import functions as F

from ratingsforge.operators import anomalies as an
from ratingsforge.operators import equity as eq
from ratingsforge.operators import history as hi
from ratingsforge.plans.model import AccountabilityModel
from ratingsforge.sources.sheets import (
    DETAIL_SCHEMA,
    SCHOOL_WIDE_SCHEMA,
    TOTALS_SCHEMA,
    RawSheets,
    district_wide_schema,
)
from tests.rows import STAMP, detail_row, num, row, txt



def _model(spark, detail_rows, wide_rows=(), totals_rows=()):
    district_cols = ["SRC_FILE", "SRC_ROW", "SRC_MODIFIED_AT", "DISTRICT_NUMBER", "DISTRICT_NAME", "FINAL_RATING_2024"]
    sheets = RawSheets(
        detail=spark.createDataFrame(list(detail_rows), DETAIL_SCHEMA),
        totals=spark.createDataFrame(list(totals_rows), TOTALS_SCHEMA),
        school_wide=spark.createDataFrame(list(wide_rows), SCHOOL_WIDE_SCHEMA),
        district_wide=spark.createDataFrame([], district_wide_schema(district_cols)),
    )
    return AccountabilityModel(sheets)


def test_school_fact_keeps_last_and_subgroup_fact_keeps_first(spark):
    rows = [
        detail_row(5, INDICATOR="ACH", CONTENT="ELA", PCT_PTS_EARN=num(40), ACH_N_VALID=num(30)),
        detail_row(9, INDICATOR="ACH", CONTENT="Math", PCT_PTS_EARN=num(60), ACH_N_VALID=num(31)),
        # A copy of row 9, delivered twice.
        detail_row(9, INDICATOR="ACH", CONTENT="Math", PCT_PTS_EARN=num(60), ACH_N_VALID=num(31)),
        detail_row(12, INDICATOR="PWR", SUBCATEGORY="4 YEAR", PWR_GRAD_RATE_4YR=txt(" 88 %")),
        detail_row(14, INDICATOR="GRO", CONTENT="ELA", GRO_N_VALID=num(50), GRO_MEDIAN_SGP=num(61)),
    ]
    m = _model(spark, rows)
    fact = m.fact_performance.collect()
    assert len(fact) == 1
    f = fact[0]
    assert (f.ach_pct_pts_earned, f.ach_n_valid, f.grad_rate_4yr, f.gro_median_sgp, f.n_size_flag) == (60.0, 31, 88.0, 61.0, 0)
    sub = {(r.indicator, r.subgroup): r for r in m.fact_subgroup.collect()}
    assert sub[("ACH", "All Students")].ach_pct_pts == 40.0
    # Growth rows count growth students; the small-N flag still follows the achievement count.
    gro = sub[("GRO", "All Students")]
    assert (gro.n_valid, gro.n_size_flag) == (50, 1)


def test_amended_file_replaces_earlier_rows(spark):
    rows = [
        detail_row(3, file="results_rev2.xlsx", INDICATOR="ACH", PCT_PTS_EARN=num(70)),
        detail_row(3, INDICATOR="ACH", PCT_PTS_EARN=num(55)),
    ]
    assert _model(spark, rows).fact_performance.first().ach_pct_pts_earned == 70.0


def test_rejected_rows_are_quarantined_with_a_reason(spark):
    rows = [
        detail_row(1, INDICATOR="ACH", SCH_NUMBER=None),
        detail_row(2, INDICATOR="ACH", DIST_NUMBER=None),
        detail_row(3, INDICATOR="ACH", SCH_NAME=None),
        detail_row(4, INDICATOR="ACH", SCH_NUMBER="ALL", SCH_NAME=None),
        detail_row(5, INDICATOR="ACH"),
    ]
    q = sorted((r.src_row, r.reason) for r in _model(spark, rows).quarantine.collect())
    assert q == [(1, "missing school code"), (2, "missing district code"), (3, "missing school name")]


def _history(spark, rows):
    return spark.createDataFrame(
        [("SCHOOL", "0000001", code, "S", year, rating, score) for code, year, rating, score in rows],
        "entity_type string, district_code string, school_code string, entity_name string, "
        "academic_year int, final_rating string, pct_pts_earned double",
    )


def test_change_skips_a_missing_year_but_not_a_missing_score(spark):
    h = _history(spark, [
        ("A", 2022, "Performance Plan", 50.0), ("A", 2024, "Performance Plan", 60.0),
        ("B", 2022, "Performance Plan", 50.0), ("B", 2023, "Improvement Plan", None),
        ("B", 2024, "Performance Plan", 60.0),
    ])
    got = {(r.school_code, r.academic_year): r.yoy_pct_change for r in hi.school_trend(hi.school_trend_detail(h)).collect()}
    assert got[("A", 2024)] == 10.0
    assert got[("B", 2023)] is None and got[("B", 2024)] is None


def _changes(spark, values, year=2024):
    return spark.createDataFrame([(year, float(v)) for v in values], "academic_year int, yoy_pct_change double")


@pytest.mark.parametrize(
    "values, z_last, direction",
    [([0, 0, 0, 0, 5], 2.0, "spike"), ([5, 5, 5, 5, 0], -2.0, "drop")],
)
def test_zscore_on_the_threshold_is_flagged(spark, values, z_last, direction):
    rows = an.change_zscores_detail(_changes(spark, values)).collect()
    last = [r for r in rows if r.yoy_pct_change == float(values[-1])][0]
    assert last.zscore == pytest.approx(z_last, abs=1e-12)
    assert (last.is_anomaly, last.anomaly_direction) == (1, direction)


@pytest.mark.parametrize("values", [[3], [4, 4, 4]])
def test_zero_deviation_gives_no_zscore(spark, values):
    for r in an.change_zscores_detail(_changes(spark, values)).collect():
        assert (r.zscore, r.is_anomaly, r.anomaly_direction) == (None, 0, "")


def test_histogram_keeps_empty_bins_and_puts_the_max_in_the_last(spark):
    bins = an.change_histogram(_changes(spark, [0, 10])).orderBy("bin").collect()
    assert len(bins) == 40
    assert bins[0].n == 1 and bins[-1].n == 1 and sum(b.n for b in bins) == 2
    assert bins[0].lo == 0.0 and bins[-1].hi == pytest.approx(10.0)


def test_histogram_of_constant_input_widens_the_range(spark):
    bins = an.change_histogram(_changes(spark, [7, 7, 7])).orderBy("bin").collect()
    assert bins[0].lo == pytest.approx(6.5) and bins[-1].hi == pytest.approx(7.5)
    assert sum(b.n for b in bins) == 3


def test_histogram_counts_sum_to_input(spark):
    import random

    rnd = random.Random(7)
    values = [rnd.uniform(-30, 30) for _ in range(500)] + [-30.0, 30.0]
    bins = an.change_histogram(_changes(spark, values)).collect()
    assert sum(b.n for b in bins) == len(values)


def _subgroup_rows(spark, rows):
    return spark.createDataFrame(
        [("00000011", 2024, "ACH", g, "0000001", v, None) for g, v in rows],
        "school_code string, academic_year int, indicator string, subgroup string, district_code string, "
        "ach_pct_pts double, gro_median_sgp double",
    )


def _dims(spark):
    ds = spark.createDataFrame([("00000011", "Hill School")], "school_code string, school_name string")
    dd = spark.createDataFrame([("0000001", "North")], "district_code string, district_name string")
    return ds, dd


def test_equity_gaps_thresholds(spark):
    sub = _subgroup_rows(spark, [
        ("All Students", 70.0), ("Free/Reduced-Price Lunch Eligible", 50.0),
        ("Multilingual Learners", 49.0), ("Students with Disabilities", 45.0),
    ])
    r = eq.equity_gaps_detail(sub, *_dims(spark)).first()
    assert (r.ach_gap_frl, r.ach_gap_ell, r.ach_gap_iep) == (20.0, 21.0, 25.0)
    assert (r.large_gap_frl, r.large_gap_ell, r.large_gap_iep) == (0, 1, 0)


def test_equity_gaps_missing_groups(spark):
    only_all = _subgroup_rows(spark, [("All Students", 70.0)])
    r = eq.equity_gaps_detail(only_all, *_dims(spark)).first()
    assert (r.ach_gap_frl, r.large_gap_frl) == (None, 0)
    no_all = _subgroup_rows(spark, [("Multilingual Learners", 49.0)])
    assert eq.equity_gaps_detail(no_all, *_dims(spark)).count() == 0


def test_school_history_pads_codes_and_scales_typed_fractions(spark):
    wide = spark.createDataFrame([
        row(SCHOOL_WIDE_SCHEMA, SRC_FILE="spf.xlsx", SRC_ROW=2, SRC_MODIFIED_AT=STAMP, DISTRICT_NUMBER="1",
             DISTRICT_NAME="North", SCHOOL_NUMBER="11", SCHOOL_NAME="Hill", FINAL_RATING_2023="Performance Plan",
             FINAL_RATING_2024="Improvement Plan", PERCENT_POINTS_EARNED_2023=num(0.582),
             PERCENT_POINTS_EARNED_2024=txt("61.5"), PERCENT_POINTS_EARNED_2022=num(40)),
    ], SCHOOL_WIDE_SCHEMA)
    rows = sorted(hi.school_history(wide).collect(), key=lambda r: r.academic_year)
    assert [(r.district_code, r.school_code, r.academic_year) for r in rows] == [
        ("0000001", "00000011", 2023), ("0000001", "00000011", 2024)]
    assert rows[0].pct_pts_earned == pytest.approx(58.2) and rows[1].pct_pts_earned == 61.5


def test_indicator_anomalies_follow_each_indicator(spark):
    years = spark.createDataFrame(
        [("A", "0000001", y, float(v), None, None, None, None) for y, v in [(2022, 50), (2023, 55), (2024, 40)]]
        + [("B", "0000001", y, float(v), None, None, None, None) for y, v in [(2022, 50), (2024, 52)]],
        "school_code string, district_code string, academic_year int, achievement double, "
        "growth double, graduation double, dropout double, readiness double",
    )
    got = {(r.school_code, r.academic_year): (r.year_from, r.yoy_change) for r in an.indicator_anomalies(years).collect()}
    assert got == {("A", 2023): (2022, 5.0), ("A", 2024): (2023, -15.0), ("B", 2024): (2022, 2.0)}


def test_results_do_not_depend_on_partitioning(spark, data_root):
    m = AccountabilityModel.from_dir(spark, f"{data_root}/odd")
    base = sorted(map(tuple, m.fact_performance.collect()), key=str)
    sheets = m.sheets
    shuffled = RawSheets(
        sheets.detail.repartition(7, F.rand(3)), sheets.totals.repartition(5), sheets.school_wide.repartition(3),
        sheets.district_wide,
    )
    again = sorted(map(tuple, AccountabilityModel(shuffled).fact_performance.collect()), key=str)
    assert base == again


def test_accountability_clock_pauses_and_resets(spark):
    from ratingsforge.operators import trends as tr

    plan, ok = "Priority Improvement Plan", "Performance Plan"
    h = _history(spark, [
        ("A", 2017, "Turnaround Plan", None), ("A", 2018, plan, None), ("A", 2019, plan, None),
        # 2020 and 2021 unrated: the count pauses.
        ("A", 2022, plan, None), ("A", 2023, plan, None), ("A", 2024, ok, None),
        ("B", 2022, plan, None), ("B", 2023, ok, None), ("B", 2024, "Turnaround Plan", None),
    ])
    # The same school listed under a second district in 2024 counts once.
    h = h.unionByName(spark.createDataFrame(
        [("SCHOOL", "0000009", "B", "S", 2024, "Performance Plan", None)], h.schema))
    got = {(r.school_code, r.academic_year): (r.clock_years, r.at_limit) for r in tr.accountability_clock(h).collect()}
    assert [got[("A", y)] for y in (2017, 2018, 2019, 2022, 2023, 2024)] == [(1, 0), (2, 0), (3, 0), (4, 0), (5, 1), (0, 0)]
    assert [got[("B", y)] for y in (2022, 2023, 2024)] == [(1, 0), (0, 0), (1, 0)]
