"""Whole jobs: outputs equal the queries they are defined by, reruns replace
instead of appending, and CSV exports round-trip."""

import os
from collections import Counter

import pytest

from ratingsforge.plans import jobs, queries
from ratingsforge.sources.csv import SCHOOLS_2024_SCHEMA, read_csv_dataset, write_csv_dataset


def _bag(df):
    return Counter(tuple("nan" if isinstance(v, float) and v != v else v for v in r) for r in df.collect())


@pytest.fixture(scope="module")
def odd(data_root):
    return f"{data_root}/odd"


def test_star_schema_load_is_rerunnable(spark, odd, scratch):
    first = {r.table_name: r.row_count for r in jobs.load_star_schema(spark, odd, scratch).collect()}
    second = {r.table_name: r.row_count for r in jobs.load_star_schema(spark, odd, scratch).collect()}
    assert list(first) == [name for name, _ in jobs.STAR_TABLES]
    assert first == second
    assert os.path.isdir(f"{scratch}/fact_performance/academic_year=2024")
    for name, query in [("fact_performance", queries.fact_performance), ("dim_school", queries.dim_school),
                        ("fact_ratings_over_time", queries.fact_ratings_over_time),
                        ("quarantine", queries.quarantine_rows)]:
        want = query(spark, odd)
        got = spark.read.parquet(f"{scratch}/{name}").select(*want.columns)
        assert _bag(got) == _bag(want), name
        assert first[name] == want.count()


def test_anomaly_run_stores_table_and_both_exports(spark, odd, scratch):
    for _ in range(2):
        stored = jobs.composite_anomaly_run(spark, odd, scratch)
        assert _bag(stored) == _bag(queries.fact_anomaly(spark, odd))
    scores = read_csv_dataset(spark, f"{scratch}/exports/anomaly_scores",
                              queries.change_zscores(spark, odd).schema)
    flags = read_csv_dataset(spark, f"{scratch}/exports/anomaly_flags",
                             queries.report_anomalies(spark, odd).schema)
    assert scores.count() == queries.change_zscores(spark, odd).count()
    assert flags.count() == queries.report_anomalies(spark, odd).count()


def test_dashboard_exports_counts_match_datasets(spark, odd, scratch):
    counts = {r.dataset: r.row_count for r in jobs.dashboard_exports(spark, odd, scratch).collect()}
    assert len(counts) == 10
    assert counts["schools_2024"] == queries.report_schools(spark, odd).count()
    assert counts["summary_stats"] == 12
    assert counts["equity_gaps"] == queries.report_equity_scored(spark, odd).count()
    again = {r.dataset: r.row_count for r in jobs.dashboard_exports(spark, odd, scratch).collect()}
    assert again == counts
    for name in counts:
        assert os.path.isdir(f"{scratch}/{name}")


def test_csv_writes_null_and_empty_as_empty_fields_and_doubles_quotes(spark, scratch):
    df = spark.createDataFrame(
        [(1, None, 'say "hi"', 1.5), (2, "", "  padded ", None)], "i int, a string, b string, x double"
    )
    path = f"{scratch}/sample"
    assert write_csv_dataset(df.coalesce(1), path) == 2
    text = "".join(open(os.path.join(path, f)).read() for f in sorted(os.listdir(path)) if f.endswith(".csv"))
    assert text.splitlines() == ["i,a,b,x", '1,,"say ""hi""",1.5', "2,,  padded ,"]


def test_schools_export_reads_back_with_declared_types(spark, odd, scratch):
    back = jobs.export_readback(spark, odd, scratch)
    assert back.schema == SCHOOLS_2024_SCHEMA
    want = queries.report_schools(spark, odd)
    blank_to_null = [tuple(None if v == "" else v for v in r) for r in want.collect()]
    assert _bag(back) == Counter(blank_to_null)


def test_sql_over_published_views(spark, odd):
    answer = jobs.sql_views(spark, odd)
    assert answer.count() == queries.report_schools(spark, odd).select("district_code").distinct().count()
    n = spark.sql("SELECT COUNT(*) AS n FROM fact_performance").first().n
    assert n == queries.fact_performance(spark, odd).count()
    same = spark.sql("SELECT * FROM v_equity_gaps")
    assert _bag(same) == _bag(queries.equity_gaps(spark, odd))


def test_star_load_replaces_leftovers_of_an_interrupted_run(spark, odd, scratch):
    jobs.load_star_schema(spark, odd, scratch)
    # A part file left behind by an earlier run that stopped part-way (made up for the test).
    stray = spark.createDataFrame([("99999999", "0000001")], "school_code string, district_code string")
    stray.write.mode("append").parquet(f"{scratch}/dim_school")
    counts = {r.table_name: r.row_count for r in jobs.load_star_schema(spark, odd, scratch).collect()}
    want = queries.dim_school(spark, odd)
    got = spark.read.parquet(f"{scratch}/dim_school").select(*want.columns)
    assert _bag(got) == _bag(want)
    assert counts["dim_school"] == want.count()
