"""Incremental loads of the star tables, against loading each delivery from scratch."""

import dataclasses

import pytest
from pyspark.sql import functions as F

from ratingsforge.plans import incremental
from ratingsforge.plans.incremental import deliver, performance_after, star_table
from ratingsforge.plans.jobs import STAR_TABLES
from ratingsforge.plans.model import AccountabilityModel
from ratingsforge.sources.sheets import RawSheets
from tests.compare import diff


def differences(spark, sheets, out):
    model = AccountabilityModel(sheets)
    return {
        name: found for name, _ in STAR_TABLES
        if (found := diff(star_table(spark, out, name).collect(), getattr(model, name).select(*star_table(spark, out, name).columns).collect()))
    }


def test_deliveries(spark, data_root, scratch, monkeypatch):
    out = f"{scratch}/star"
    whole = RawSheets.from_dir(spark, f"{data_root}/odd")
    first = dataclasses.replace(whole, detail=whole.detail.where("NOT endswith(SRC_FILE, '_rev2.xlsx')"))
    deliver(spark, first, out)
    assert differences(spark, first, out) == {}

    # amended rows arrive, but the load stops before it is complete
    def stop(*_args, **_how):
        raise InterruptedError

    with monkeypatch.context() as broken:
        broken.setattr(incremental, "write_table", stop)
        with pytest.raises(InterruptedError):
            deliver(spark, whole, out)
    assert differences(spark, first, out) == {}
    fact = performance_after(spark, whole, out)
    assert differences(spark, whole, out) == {}
    amended = {r[0] for r in whole.detail.where("endswith(SRC_FILE, '_rev2.xlsx')").select("SCH_NUMBER").distinct().collect()}
    found = {r.school_code: r.recomputed for r in fact.collect()}
    assert {s for s, again in found.items() if again} == amended & set(found) and 0 < sum(found.values()) < len(found) / 2

    # the same rows in another order and with more copies
    copied = dataclasses.replace(whole, detail=whole.detail.union(whole.detail.limit(50)).repartition(5, "SRC_ROW"))
    assert deliver(spark, copied, out).collect() == []

    # schools vanish, one of them alone in its district; a rating and a measure change
    alone = whole.detail.where("SCH_NUMBER != 'ALL'").groupBy("DIST_NUMBER").agg(F.min("SCH_NUMBER").alias("s"), F.count_distinct("SCH_NUMBER").alias("n"))
    gone = [alone.orderBy("n", "s").first()["s"], min(amended & set(found))]
    rating = F.when(F.col("SRC_ROW") % 50 == 0, F.lit("Turnaround Plan")).otherwise(F.col("FINAL_RATING_2024"))
    later = dataclasses.replace(
        whole, detail=whole.detail.where(~F.coalesce(F.col("SCH_NUMBER").isin(gone), F.lit(False))),
        school_wide=whole.school_wide.withColumn("FINAL_RATING_2024", rating), totals=whole.totals.where("SRC_ROW % 40 != 0"),
    )
    changed = deliver(spark, later, out)
    assert differences(spark, later, out) == {}
    assert {r.owner for r in changed.where("accepted").collect()} == {f"school {s}" for s in gone}


def test_sheets_are_neither_sorted_nor_moved(spark, data_root, capsys):
    """Digests are reduced by hashing, and the rows of changed owners are found where they lie."""
    sheets = RawSheets.from_dir(spark, f"{data_root}/sf0.001")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as if the tables were large
    try:
        digests = incremental._digests(sheets)
        digests.explain()
        changed = digests.select("owner", "districts").limit(5)
        incremental._tables(sheets, incremental._owners(changed))["quarantine"].explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    plans = capsys.readouterr().out
    assert "BroadcastHashJoin" in plans
    assert "SortAggregate" not in plans and "SortMergeJoin" not in plans
