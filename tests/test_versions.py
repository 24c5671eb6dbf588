"""Versions of the school performance fact, against loading each day's rows on their own."""

import datetime as dt

from pyspark.sql import functions as F

from ratingsforge.operators.versions import as_of
from ratingsforge.plans.jobs import fact_on, store_fact_versions
from ratingsforge.plans.model import AccountabilityModel
from ratingsforge.sources.sheets import RawSheets
from tests.compare import diff


def test_every_day_equals_a_load_of_its_rows(spark, data_root, scratch):
    sheets = ("indicator_detail", "indicator_totals", "school_ratings_wide", "district_ratings_wide")
    # spread the workbooks' days, so that schools change on many of them
    moved = F.date_add(F.date_trunc("day", "SRC_MODIFIED_AT"), (F.col("SRC_ROW") % 5).cast("int")).cast("timestamp_ntz") + F.expr("INTERVAL 23 HOURS")
    for name in sheets:
        rows = spark.read.parquet(f"{data_root}/odd/{name}.parquet")
        rows.withColumn("SRC_MODIFIED_AT", moved).write.parquet(f"{scratch}/in/{name}.parquet")
    versions = store_fact_versions(spark, f"{scratch}/in", f"{scratch}/out")
    raw = RawSheets.from_dir(spark, f"{scratch}/in")
    days = sorted({r[0] for r in versions.select("valid_from").distinct().collect()})
    assert len(days) > 5
    for day in (days[0] - dt.timedelta(1), days[0], days[len(days) // 2], days[-1]):
        until = lambda df: df.where(F.col("SRC_MODIFIED_AT").cast("date") <= F.lit(day))
        fact = AccountabilityModel(RawSheets(*map(until, (raw.detail, raw.totals, raw.school_wide, raw.district_wide)))).fact_performance
        assert diff(fact_on(spark, f"{scratch}/in", str(day), f"{scratch}/out").collect(), fact.collect()) == "", day
    assert diff(as_of(versions, "9999-12-31").collect(), AccountabilityModel(raw).fact_performance.collect()) == ""

    # a version begins on exactly the days on which a row with the school's code changed
    codes = [raw.detail.select("SCH_NUMBER", "SRC_MODIFIED_AT"), raw.totals.select("SCH_NUMBER", "SRC_MODIFIED_AT"),
             raw.school_wide.select(F.lpad("SCHOOL_NUMBER", 8, "0"), "SRC_MODIFIED_AT")]
    changed = {}
    for code, at in codes[0].union(codes[1]).union(codes[2]).collect():
        changed.setdefault(code, set()).add(at.date())
    found = {}
    for r in versions.collect():
        found.setdefault(r.school_code, {})[r.valid_from] = r.valid_to
    for code, ranges in found.items():
        starts = sorted(d for d in changed[code] if d >= min(ranges))
        ends = [d - dt.timedelta(1) for d in starts[1:]] + [None]
        assert ranges == dict(zip(starts, ends))
