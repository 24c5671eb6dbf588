"""Reports over a few made-up rows whose results are worked out by hand."""

import re

import pytest

from ratingsforge.operators import equity as eq
from ratingsforge.operators import loading as ld
from ratingsforge.operators import years as yr
from ratingsforge.operators.anomalies import indicator_anomalies
from ratingsforge.plans import jobs
from ratingsforge.plans.model import AccountabilityModel
from ratingsforge.plans.storage import store_table
from ratingsforge.sources.sheets import DETAIL_SCHEMA, SCHOOL_WIDE_SCHEMA, TOTALS_SCHEMA, RawSheets, district_wide_schema
from tests.rows import STAMP, detail_row, num, row, txt

DISTRICT_SCHEMA = district_wide_schema(["DISTRICT_NUMBER", "DISTRICT_NAME", "FINAL_RATING_2024"])
HILL, LAKE = "00000011", "00000012"


@pytest.fixture(scope="module")
def model(spark):
    """Hill School (67.0, Performance) and small Lake School (41.0, Turnaround) in district North."""
    at = dict(SRC_FILE="a.xlsx", SRC_MODIFIED_AT=STAMP)
    detail = [
        detail_row(2, INDICATOR="ACH", PCT_PTS_EARN=num(70), ACH_N_VALID=num(50), ACH_PERCENTILE=num(30)),
        detail_row(3, INDICATOR="ACH", SUBCATEGORY="Free/Reduced-Price Lunch Eligible", PCT_PTS_EARN=txt("45 %")),
        detail_row(4, INDICATOR="ACH", SUBCATEGORY="Multilingual Learners", PCT_PTS_EARN=num(55)),
        detail_row(5, INDICATOR="GRO", GRO_MEDIAN_SGP=num(60)),
        detail_row(6, INDICATOR="ACH", SCH_NUMBER=LAKE, SCH_NAME="Lake School", PCT_PTS_EARN=num(40), ACH_N_VALID=num(10)),
    ]
    total = dict(at, DIST_NUMBER="0000001", EMH_TYPE="E", SUBINDICATOR="TOTAL")
    totals = [
        row(TOTALS_SCHEMA, **total, SRC_ROW=2, SCH_NUMBER=HILL, PCT_PTS_EARN_WEIGHTED=num(67), PTS_EARN_WEIGHTED=num(33.5), PTS_ELIG_WEIGHTED=num(50)),
        row(TOTALS_SCHEMA, **total, SRC_ROW=3, SCH_NUMBER=LAKE, PCT_PTS_EARN_WEIGHTED=num(41), PTS_EARN_WEIGHTED=num(0), PTS_ELIG_WEIGHTED=num(0)),
        row(TOTALS_SCHEMA, **total, SRC_ROW=4, SCH_NUMBER="ALL", PCT_PTS_EARN_WEIGHTED=num(58.3), K12_ENROLLMENT_2024=num(1000), PCT_FRL_2024=num(0.4321)),
    ]
    listed = dict(at, DISTRICT_NUMBER="1", DISTRICT_NAME="North")
    schools = [
        row(SCHOOL_WIDE_SCHEMA, **listed, SRC_ROW=2, SCHOOL_NUMBER="11", SCHOOL_NAME="Hill School", FINAL_RATING_2024="Performance Plan", PERCENT_POINTS_EARNED_2024=num(0.66)),
        row(SCHOOL_WIDE_SCHEMA, **listed, SRC_ROW=3, SCHOOL_NUMBER="12", SCHOOL_NAME="Lake School", FINAL_RATING_2024="Turnaround Plan", PERCENT_POINTS_EARNED_2024=num(41)),
    ]
    districts = [row(DISTRICT_SCHEMA, **listed, SRC_ROW=3, FINAL_RATING_2024="Accredited")]
    frames = [spark.createDataFrame(r, s) for r, s in (
        (detail, DETAIL_SCHEMA), (totals, TOTALS_SCHEMA), (schools, SCHOOL_WIDE_SCHEMA), (districts, DISTRICT_SCHEMA))]
    return AccountabilityModel(RawSheets(*frames))


def one(df, **key):
    found = [r.asDict() for r in df.collect() if all(r[k] == v for k, v in key.items())]
    assert len(found) == 1, found
    return found[0]


def test_district_summary_counts_full_size_schools_only(model):
    got = one(model.district_summary)
    assert (got["district_code"], got["district_name"], got["district_rating"]) == ("0000001", "North", "Accredited")
    assert (got["composite_pct_wtd"], got["enrollment"], got["pct_frl"]) == (58.3, 1000, 43.2)
    assert (got["total_schools"], got["n_performance"], got["n_turnaround"]) == (1, 1, 0)
    assert (got["avg_ach_pct"], got["avg_mgp"], got["avg_school_composite"]) == (70.0, 60.0, 67.0)
    assert got["pct_schools_at_performance"] == 100.0


def test_equity_gaps(model):
    got = one(model.equity_gaps, school_code=HILL)
    assert (got["ach_all"], got["ach_gap_frl"], got["ach_gap_ell"], got["ach_gap_iep"]) == (70.0, 25.0, 15.0, None)
    assert (got["large_gap_frl"], got["large_gap_ell"], got["large_gap_iep"]) == (1, 0, 0)
    counts = one(eq.large_gap_counts(model.equity_gaps))
    assert list(counts.values()) == [2, 1, 0, 0]


def test_report_districts(model):
    got = one(model.report_districts)
    assert (got["district_rating"], got["composite_score"], got["enrollment"], got["pct_frl"]) == ("Accredited", 58.3, 1000, 43.2)


def test_data_quality(model):
    hill, lake = (one(model.data_quality, school_code=c) for c in (HILL, LAKE))
    assert (hill["ach_missing"], hill["growth_missing"], hill["grad_missing"], hill["data_status"]) == (0, 0, 1, "Complete")
    assert (lake["growth_missing"], lake["n_size_flag"], lake["data_status"]) == (1, 1, "Flag - Small N")


def test_composite_reconciliation(model):
    found = yr.composite_reconciliation(model.school_totals, model.school_history, 2024)
    hill, lake = (one(found, school_code=c) for c in (HILL, LAKE))
    assert [hill[c] for c in ("score_history", "score_totals", "score_points", "diff_history", "diff_points")] == [66.0, 67.0, 67.0, 1.0, 0.0]
    assert (lake["score_points"], lake["diff_points"], lake["diff_history"]) == (None, None, 0.0)


def yearly(spark, *rows):
    """Detail rows of several years: (year, source row, values)."""
    from pyspark.sql import functions as F

    frames = [
        spark.createDataFrame([detail_row(n, **values)], DETAIL_SCHEMA).withColumns({"academic_year": F.lit(y), "sheet": F.lit(int(y == 2024))})
        for y, n, values in rows
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return ld.school_detail(out)


def test_indicators_change_against_the_latest_earlier_year(spark):
    ach = lambda x, **kw: dict(INDICATOR="ACH", PCT_PTS_EARN=num(x), **kw)
    rows = yearly(
        spark, (2022, 2, ach(50)), (2024, 2, ach(51)), (2024, 3, ach(60)),
        (2023, 4, ach(40, SCH_NUMBER=LAKE)), (2024, 4, ach(50, SCH_NUMBER=LAKE)),
    )
    got = {r.school_code: r for r in indicator_anomalies(yr.yearly_indicators(rows)).collect()}
    assert (got[HILL].year_from, got[HILL].prior_value, got[HILL].current_value, got[HILL].yoy_change) == (2022, 50.0, 60.0, 10.0)
    assert got[LAKE].year_from == 2023
    assert all(r.zscore is None and r.is_anomaly == 0 for r in got.values())  # both changed by 10


def test_gap_trend_and_versions(spark):
    frl = "Free/Reduced-Price Lunch Eligible"
    rows = yearly(
        spark,
        (2022, 2, dict(INDICATOR="ACH", PCT_PTS_EARN=num(50))), (2022, 3, dict(INDICATOR="ACH", SUBCATEGORY=frl, PCT_PTS_EARN=num(40))),
        (2023, 2, dict(INDICATOR="GRO", SCH_NAME="Hill Academy")),
        (2024, 2, dict(INDICATOR="ACH", PCT_PTS_EARN=num(60))), (2024, 3, dict(INDICATOR="ACH", SUBCATEGORY=frl, PCT_PTS_EARN=num(35))),
    )
    got = one(yr.subgroup_gap_trend(yr.yearly_gaps(rows)))
    assert (got["academic_year"], got["year_from"], got["ach_gap_frl"], got["change_frl"], got["change_ell"]) == (2024, 2022, 25.0, 15.0, None)
    versions = sorted((r.version, r.school_name, r.first_year, r.last_year, r.is_active) for r in yr.school_versions(rows).collect())
    assert versions == [(1, "Hill School", 2022, 2022, 0), (2, "Hill Academy", 2023, 2023, 0), (3, "Hill School", 2024, 2024, 1)]


def test_district_score_changes(spark):
    cell = "struct<num:double,txt:string>"
    years = ", ".join(f"PERCENT_POINTS_EARNED_{y} {cell}" for y in (2022, 2023, 2024))
    wide = spark.createDataFrame(
        [("a", 3, "1", "Late", num(0.7), None, num(90)), ("a", 2, "0000001", "Early", None, txt(" "), txt("0.8"))],
        f"SRC_FILE string, SRC_ROW long, DISTRICT_NUMBER string, DISTRICT_NAME string, {years}",
    )
    got = one(yr.district_score_changes(wide))
    assert got == dict(district_code="0000001", district_name="Early", academic_year=2024, year_from=2022,
                       value_from=70.0, value_to=80.0, yoy_change=10.0)


def test_odd_white_space_and_huge_numbers_load(spark):
    from pyspark.sql import functions as F

    from ratingsforge.functions.cells import mean_rounded, parse_number, parse_percent

    texts = ["45\u0085", " 45 ", "45\n", " 45", "45d", ""]
    df = spark.createDataFrame([(txt(t),) for t in texts], "c struct<num:double,txt:string>")
    assert [r[0] for r in df.select(parse_number("c")).collect()] == [45.0, 45.0, 45.0, 45.0, None, None]
    assert df.select(parse_percent("c")).count() == 6
    assert spark.range(1).select(F.lit(1e30).alias("x")).agg(mean_rounded("x")).first()[0] == 1e30


def test_stored_table_drops_partitions_that_are_gone(spark, scratch):
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        rows = lambda *years: spark.createDataFrame([(y, "x") for y in years], "year int, v string")
        assert store_table(rows(2023, 2024), f"{scratch}/t", "year").count() == 2
        assert [tuple(r) for r in store_table(rows(2024), f"{scratch}/t", "year").collect()] == [(2024, "x")]
        assert store_table(rows(), f"{scratch}/t", "year").collect() == []
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")


def test_a_year_loaded_again_replaces_only_itself(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    first = {tuple(r) for r in jobs.yearly_indicator_load(spark, folder, scratch).collect()}
    sheets = jobs.YearlySheets.from_dir(spark, folder)
    jobs.load_yearly_indicators(sheets, f"{scratch}", [2023])
    again = jobs.read_table(spark, f"{scratch}/indicators", yr.INDICATOR_SCHEMA)
    assert {tuple(r) for r in again.collect()} == first and {r[1] for r in first} == {2022, 2023, 2024}
    # a year that is delivered again without rows is empty, as is its quarantine
    without = jobs.YearlySheets(sheets.rows.where("academic_year != 2022"), sheets.history)
    jobs.load_yearly_indicators(without, scratch, [2022])
    assert {r[1] for r in jobs.read_table(spark, f"{scratch}/indicators", yr.INDICATOR_SCHEMA).collect()} == {2023, 2024}
    assert spark.read.parquet(f"{scratch}/quarantine").where("academic_year = 2022").count() == 0


def test_a_year_the_state_could_not_rate_pauses_the_clock(spark):
    from ratingsforge.operators.trends import accountability_clock

    ratings = {2019: "Turnaround Plan", 2020: "Insufficient State Data: Low Participation", 2021: "Priority Improvement Plan", 2022: "Performance Plan"}
    rows = [("SCHOOL", "0000001", HILL, y, r) for y, r in ratings.items()]
    history = spark.createDataFrame(rows, "entity_type string, district_code string, school_code string, academic_year int, final_rating string")
    assert {r.academic_year: r.clock_years for r in accountability_clock(history).collect()} == {2019: 1, 2021: 2, 2022: 0}


def test_each_rating_sheet_is_scanned_once(spark, data_root, capsys):
    from ratingsforge.plans import queries

    queries.rating_tiers(spark, f"{data_root}/sf0.001").explain(mode="formatted")
    plan = capsys.readouterr().out
    assert len(re.findall(r"\(\d+\) Scan parquet", plan)) == 3
