"""The upsert stream against the batch build of the same fact, on small
files written here: files arriving out of order, a file delivered twice, and
a second run after more files arrive."""

from collections import Counter

from pyspark.sql import functions as F

from ratingsforge.operators import history as hi
from ratingsforge.operators import loading as ld
from ratingsforge.sources.sheets import DETAIL_SCHEMA, SCHOOL_WIDE_SCHEMA, TOTALS_SCHEMA
from ratingsforge.streaming.upserts import merge_detail_files, read_performance_table, snapshot_performance_table
from tests.rows import STAMP, detail_row, num, row


def _batch_fact(spark, rows, totals, wide):
    detail = spark.createDataFrame(rows, DETAIL_SCHEMA)
    ind = ld.school_indicators(ld.school_detail(detail))
    wide_fact = ld.school_performance_wide(ind, ld.school_totals(totals), hi.school_history(wide), 2024)
    return Counter(map(tuple, ld.fact_performance(wide_fact).collect()))


def _write(spark, folder, rows):
    spark.createDataFrame(rows, DETAIL_SCHEMA).coalesce(1).write.parquet(folder)


def test_stream_equals_batch_and_survives_repeats(spark, scratch):
    # Schools, files and measures below are made up for the test.
    totals = spark.createDataFrame([
        row(TOTALS_SCHEMA, SRC_FILE="t.xlsx", SRC_ROW=2, SRC_MODIFIED_AT=STAMP, DIST_NUMBER="0000001",
            SCH_NUMBER="00000011", EMH_TYPE="E", SUBINDICATOR="TOTAL", PCT_PTS_EARN=num(55),
            PCT_PTS_EARN_WEIGHTED=num(57), PTS_EARN_WEIGHTED=num(40), PTS_ELIG_WEIGHTED=num(70)),
    ], TOTALS_SCHEMA)
    wide = spark.createDataFrame([
        row(SCHOOL_WIDE_SCHEMA, SRC_FILE="spf.xlsx", SRC_ROW=2, SRC_MODIFIED_AT=STAMP, DISTRICT_NUMBER="0000001",
            DISTRICT_NAME="North", SCHOOL_NUMBER="00000011", SCHOOL_NAME="Hill School",
            FINAL_RATING_2024="Performance Plan"),
    ], SCHOOL_WIDE_SCHEMA)
    original = [
        detail_row(2, file="r.xlsx", INDICATOR="ACH", PCT_PTS_EARN=num(40), ACH_N_VALID=num(25)),
        detail_row(3, file="r.xlsx", INDICATOR="GRO", GRO_MEDIAN_SGP=num(48), GRO_N_VALID=num(22)),
        detail_row(4, file="r.xlsx", INDICATOR="PWR", SUBCATEGORY="4 YEAR", PWR_GRAD_RATE_4YR=num(81)),
        detail_row(5, file="r.xlsx", SCH_NUMBER="00000012", SCH_NAME="Vale School", INDICATOR="ACH",
                   PCT_PTS_EARN=num(66), ACH_N_VALID=num(12)),
        detail_row(6, file="r.xlsx", SCH_NUMBER="00000013", SCH_NAME="Dune School", INDICATOR="GRO",
                   GRO_MEDIAN_SGP=num(50)),
    ]
    amended = [
        detail_row(2, file="r_rev2.xlsx", INDICATOR="ACH", PCT_PTS_EARN=num(44), ACH_N_VALID=num(26)),
        detail_row(3, file="r_rev2.xlsx", SCH_NUMBER="00000013", SCH_NAME="Dune School", INDICATOR="ACH",
                   PCT_PTS_EARN=num(30), ACH_N_VALID=num(90)),
    ]
    incoming, out = f"{scratch}/incoming", f"{scratch}/table"
    # The amended file arrives first; the original follows, then arrives again.
    _write(spark, f"{incoming}/0", amended)
    _write(spark, f"{incoming}/1", original)
    _write(spark, f"{incoming}/2", original)
    got = merge_detail_files(spark, incoming, totals, wide, out)
    want = _batch_fact(spark, original + amended, totals, wide)
    assert Counter(map(tuple, got.collect())) == want
    by_school = {r.school_code: r for r in got.collect()}
    assert by_school["00000011"].ach_pct_pts_earned == 44.0 and by_school["00000011"].gro_median_sgp == 48.0
    assert by_school["00000013"].ach_pct_pts_earned == 30.0

    # Nothing new: a rerun resumes from its checkpoint and changes nothing.
    assert Counter(map(tuple, merge_detail_files(spark, incoming, totals, wide, out).collect())) == want

    # A later file replaces one school's row.
    later = [detail_row(7, file="r_rev3.xlsx", SCH_NUMBER="00000012", SCH_NAME="Vale School", INDICATOR="ACH",
                        PCT_PTS_EARN=num(70), ACH_N_VALID=num(40))]
    _write(spark, f"{incoming}/3", later)
    got = merge_detail_files(spark, incoming, totals, wide, out)
    final = _batch_fact(spark, original + amended + later, totals, wide)
    assert Counter(map(tuple, got.collect())) == final

    # A snapshot leaves the table as it is, and later files apply on top of it.
    covered = snapshot_performance_table(spark, out)
    assert covered is not None
    assert Counter(map(tuple, read_performance_table(spark, out, totals, wide).collect())) == final
    newest = [detail_row(8, file="r_rev4.xlsx", INDICATOR="ACH", PCT_PTS_EARN=num(47), ACH_N_VALID=num(27))]
    _write(spark, f"{incoming}/4", newest)
    got = merge_detail_files(spark, incoming, totals, wide, out)
    assert Counter(map(tuple, got.collect())) == _batch_fact(spark, original + amended + later + newest, totals, wide)
    assert snapshot_performance_table(spark, out) > covered

    # New totals reach rows whose detail files did not change.
    revised = totals.withColumn("PTS_EARN_WEIGHTED", F.struct(F.lit(45.0).alias("num"), F.lit(None).cast("string").alias("txt")))
    got = merge_detail_files(spark, incoming, revised, wide, out)
    assert {r.school_code: r.pts_earned_wtd for r in got.collect()}["00000011"] == 45.0


def test_stream_without_files_gives_an_empty_table(spark, scratch):
    import os

    os.makedirs(f"{scratch}/incoming")
    totals = spark.createDataFrame([], TOTALS_SCHEMA)
    wide = spark.createDataFrame([], SCHOOL_WIDE_SCHEMA)
    got = merge_detail_files(spark, f"{scratch}/incoming", totals, wide, f"{scratch}/table")
    assert got.count() == 0
    assert got.columns == ld.FACT_PERFORMANCE_COLUMNS
