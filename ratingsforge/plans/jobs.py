"""Whole jobs: load the star schema, run the anomaly analysis, export the
dashboard datasets, and publish everything for SQL.

Each job writes under an output folder (by default a stable folder per job
and input under the session's shared checkpoint folder, see
:mod:`ratingsforge.plans.storage`) and replaces what an earlier run wrote
there, so a rerun, or a run after a stop part-way, leaves the same result.
Each returns a small DataFrame that reports what it wrote.

Parts that several outputs share are computed once and stored with
``DataFrame.checkpoint()`` (reliable storage in the checkpoint folder), so
the outputs do not recompute them and a lost executor does not send Spark
back to the raw sheets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratingsforge.operators import anomalies as an
from ratingsforge.operators import equity as eq
from ratingsforge.operators import forecast as fc
from ratingsforge.operators import history as hi
from ratingsforge.operators import loading as ld
from ratingsforge.operators import suppression as su
from ratingsforge.operators import trends as tr
from ratingsforge.operators import versions as ve
from ratingsforge.operators import years as yr
from ratingsforge.plans.model import AccountabilityModel
from ratingsforge.plans.storage import job_dir, read_table, shared_root, store_table, write_table
from ratingsforge.plans.yearly import YearlySheets
from ratingsforge.shipping import ship_package
from ratingsforge.sources.csv import SCHOOLS_2024_SCHEMA, read_csv_dataset, write_csv_dataset
from ratingsforge.sources.sheets import SHEET_TABLES, RawSheets

# Star tables written by the load, with the column each is partitioned by.
STAR_TABLES = (
    ("dim_district", None),
    ("dim_school", None),
    ("fact_performance", "academic_year"),
    ("fact_district_performance", "academic_year"),
    ("fact_subgroup", "academic_year"),
    ("fact_ratings_over_time", "academic_year"),
    ("quarantine", None),
)

_COUNT_SCHEMA = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("row_count", T.LongType())])
_DATASET_SCHEMA = T.StructType([T.StructField("dataset", T.StringType()), T.StructField("row_count", T.LongType())])


def _out(spark: SparkSession, job: str, folder: str, out_dir: str | None) -> str:
    shared_root(spark)  # also sets the checkpoint folder the jobs' checkpoints use
    return (out_dir or job_dir(spark, job, folder)).rstrip("/")


def write_star_schema(model: AccountabilityModel, out_dir: str) -> list[tuple[str, int]]:
    """Write the six star tables and the quarantine under ``out_dir``,
    replacing earlier output; return (table, rows held after the run)."""
    # Counted from the written files (Parquet footers), not by recomputing.
    return [(name, store_table(getattr(model, name), f"{out_dir}/{name}", part).count()) for name, part in STAR_TABLES]


def load_star_schema(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Ingest job: raw sheets -> dimension tables, fact tables (partitioned by
    academic year) and the quarantine. Returns (table_name, row_count)."""
    out = _out(spark, "star", folder, out_dir)
    return spark.createDataFrame(_load_star(AccountabilityModel.from_dir(spark, folder), out), _COUNT_SCHEMA)


def _load_star(model: AccountabilityModel, out: str) -> list[tuple[str, int]]:
    # Read by two or more of the tables: the school dimension and fact share
    # the per-school aggregation; facts and the rating table share the histories.
    for name in ("school_rollup", "school_history", "district_history"):
        model.__dict__[name] = getattr(model, name).checkpoint()
    return write_star_schema(model, out)


def load_workbooks(spark: SparkSession, files: DataFrame, out_dir: str) -> DataFrame:
    """Ingest job from published workbooks (path, mtime, content): parse each sheet
    once into a stored table, load the star tables and the quarantine from those,
    and return the stored school performance table."""
    shared_root(spark)
    ship_package(spark)
    out = out_dir.rstrip("/")
    parsed = RawSheets.from_workbooks(files)
    stored = [
        store_table(df, f"{out}/sheets/{name}")
        for name, df in zip(SHEET_TABLES, (parsed.detail, parsed.totals, parsed.school_wide, parsed.district_wide))
    ]
    model = AccountabilityModel(RawSheets(*stored))
    _load_star(model, out)
    return read_table(spark, f"{out}/fact_performance", model.fact_performance.schema)


def _scored_changes_stored(model: AccountabilityModel) -> DataFrame:
    """The z-scored changes with every column the anomaly outputs need,
    computed once and checkpointed."""
    cols = sorted(set(an.CHANGE_ZSCORE_COLUMNS) | {"prior_year", "prior_score"})
    return model.zscores_detail.select(*cols).checkpoint()


def composite_anomaly_run(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Anomaly job: rating history -> year-over-year composite changes with
    z-scores and flags, stored as the anomaly table (partitioned by the year
    of the change) and exported as ``anomaly_scores`` (every scored change)
    and ``anomaly_flags`` (flagged changes only). Returns the stored table."""
    out = _out(spark, "anomalies", folder, out_dir)
    model = AccountabilityModel.from_dir(spark, folder)
    model.__dict__["zscores_detail"] = _scored_changes_stored(model)

    stored = store_table(model.fact_anomaly, f"{out}/fact_anomaly", "year_to")
    write_csv_dataset(model.change_zscores, f"{out}/exports/anomaly_scores")
    write_csv_dataset(an.report_anomalies(stored), f"{out}/exports/anomaly_flags")
    return stored


def _stored_fact(spark: SparkSession, folder: str, name: str, partition_by: str, out_dir: str | None) -> DataFrame:
    out = _out(spark, name, folder, out_dir)
    return store_table(getattr(AccountabilityModel.from_dir(spark, folder), name), f"{out}/{name}", partition_by)


def store_fact_performance(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the school performance fact, partitioned by academic year, and return it as stored."""
    return _stored_fact(spark, folder, "fact_performance", "academic_year", out_dir)


def store_fact_ratings_over_time(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the rating history, partitioned by academic year, and return it as stored."""
    return _stored_fact(spark, folder, "fact_ratings_over_time", "academic_year", out_dir)


def store_fact_anomaly(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the anomaly fact, partitioned by the year of the change, and return it as stored."""
    return _stored_fact(spark, folder, "fact_anomaly", "year_to", out_dir)


def store_fact_versions(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write every version of the school performance fact and return them as stored."""
    out = _out(spark, "fact_versions", folder, out_dir)
    model = AccountabilityModel.from_dir(spark, folder)
    return store_table(ve.fact_versions(model.sheets, model.year), f"{out}/fact_versions").select(*ve.VERSION_COLUMNS)


def fact_on(spark: SparkSession, folder: str, day: str, out_dir: str | None = None) -> DataFrame:
    """The school performance fact as it stood on ``day``, from the stored versions."""
    return ve.as_of(spark.read.parquet(f"{_out(spark, 'fact_versions', folder, out_dir)}/fact_versions"), day)


def _replace_years(table: DataFrame, path: str, years: list[int]) -> None:
    """Replace the given years of a table stored by year with ``table``, in one pass;
    other years stay as they are."""
    seen = Observation()
    rows = table.observe(seen, F.collect_set("academic_year").alias("years"))
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("academic_year").parquet(path)
    for year in set(years) - set(seen.get["years"]):  # a year without rows now may have had some
        write_table(table.limit(0).drop("academic_year"), f"{path}/academic_year={year}")


def load_yearly_indicators(sheets: YearlySheets, out: str, years: list[int]) -> None:
    """Load the given report years into the stored indicator table under
    ``out`` and their rejected rows into its quarantine. Each year is a
    partition that its load replaces; other years stay as they are."""
    rows = sheets.rows.where(F.col("academic_year").isin(years))
    _replace_years(yr.with_ratings(yr.yearly_indicators(ld.school_detail(rows)), sheets.history), f"{out}/indicators", years)
    _replace_years(yr.rejected_rows(rows), f"{out}/quarantine", years)


def yearly_indicator_load(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Load every report year's detail sheets into one stored table of school
    indicators, kept by year. Returns the stored table."""
    out = _out(spark, "yearly_indicators", folder, out_dir)
    sheets = YearlySheets.from_dir(spark, folder)
    years = [r.academic_year for r in sheets.rows.select("academic_year").distinct().collect()]
    load_yearly_indicators(sheets, out, sorted(y for y in years if y is not None))
    return read_table(spark, f"{out}/indicators", yr.INDICATOR_SCHEMA)


def concern_forecast(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Early-warning job: load every report year, and estimate from the stored table each
    school's risk of a rating of concern in the year after, for past years as well."""
    return fc.concern_forecast(yearly_indicator_load(spark, folder, out_dir and f"{out_dir}/yearly_indicators"))


def key_findings_by_year(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Store the school rating history, the anomalies and the yearly achievement
    gaps, and answer the headline findings of every year from them alone."""
    out = _out(spark, "key_findings", folder, out_dir)
    sheets = YearlySheets.from_dir(spark, folder)
    history = store_table(sheets.history, f"{out}/ratings", "academic_year")
    changes = an.scored_changes_detail(hi.school_trend_detail(history))
    anomalies = store_table(an.fact_anomaly(an.change_zscores_detail(changes)), f"{out}/anomalies", "year_to")
    gaps = store_table(yr.yearly_gaps(ld.school_detail(sheets.rows)), f"{out}/gaps", "academic_year")
    return yr.key_findings(history, anomalies, gaps)


def publish_student_counts(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Publication job: tested students per group for schools, districts and the state,
    with small counts protected, stored by year. Returns the stored table."""
    out = _out(spark, "student_counts", folder, out_dir)
    counts = su.student_counts(ld.school_detail(YearlySheets.from_dir(spark, folder).rows)).checkpoint()
    published = store_table(su.published_counts(counts), f"{out}/student_counts", "academic_year")
    return published.select(*su.PUBLISHED_COLUMNS)


def dashboard_datasets(model: AccountabilityModel) -> dict[str, DataFrame]:
    """The ten dashboard datasets by their export names."""
    return {
        "trend_rating_distribution": model.tier_counts,
        "anomaly_scores": model.change_zscores,
        "anomaly_flags": model.report_anomalies,
        "equity_gaps": eq.report_equity_scored(model.equity_gaps),
        "schools_2024": model.report_schools,
        "districts_2024": model.report_districts,
        "ratings_over_time": tr.report_ratings(model.fact_ratings_over_time),
        "equity_gaps_export": model.report_equity,
        "data_quality": model.data_quality,
        "summary_stats": model.summary_stats,
    }


# Parts several dashboard datasets read, in dependency order: each is
# checkpointed before the parts built on it are first used.
SHARED_PARTS = (
    "dim_district", "school_rollup", "fact_ratings_over_time", "zscores_detail", "enriched", "equity_gaps",
)


def _share_parts(model: AccountabilityModel) -> AccountabilityModel:
    """Checkpoint the parts that several datasets read: the district
    dimension, the per-school aggregation of the detail rows, the rating
    history, the scored changes, the enriched school fact and the equity
    gaps. Each raw sheet is then read by at most a few of them."""
    for name in SHARED_PARTS:
        model.__dict__[name] = getattr(model, name).checkpoint()
    return model


def dashboard_exports(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Reporting job: build every dashboard dataset and write each as a CSV
    folder with a header. Returns (dataset, row_count)."""
    out = _out(spark, "dashboard", folder, out_dir)
    model = _share_parts(AccountabilityModel.from_dir(spark, folder))
    counts = [(name, write_csv_dataset(df, f"{out}/{name}")) for name, df in dashboard_datasets(model).items()]
    return spark.createDataFrame(counts, _DATASET_SCHEMA)


def export_readback(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the ``schools_2024`` dataset and read it back with its declared
    schema, as the summary step consumes it."""
    out = _out(spark, "dashboard", folder, out_dir)
    path = f"{out}/schools_2024"
    write_csv_dataset(AccountabilityModel.from_dir(spark, folder).report_schools, path)
    return read_csv_dataset(spark, path, SCHOOLS_2024_SCHEMA)


# Names under which :func:`publish_views` registers tables and views.
PUBLISHED = (
    "dim_district", "dim_school", "fact_performance", "fact_district_performance", "fact_subgroup",
    "fact_ratings_over_time", "fact_anomaly", "v_school_performance", "v_school_trend",
    "v_equity_gaps", "v_data_quality", "v_indicator_breakdown", "v_district_summary",
)


def publish_views(model: AccountabilityModel) -> list[str]:
    """Register the star tables and the views as temporary views of the
    session; return their names."""
    frames = {
        "dim_district": model.dim_district,
        "dim_school": model.dim_school,
        "fact_performance": model.fact_performance,
        "fact_district_performance": model.fact_district_performance,
        "fact_subgroup": model.fact_subgroup,
        "fact_ratings_over_time": model.fact_ratings_over_time,
        "fact_anomaly": model.fact_anomaly,
        "v_school_performance": model.school_performance,
        "v_school_trend": model.school_trend,
        "v_equity_gaps": model.equity_gaps,
        "v_data_quality": model.data_quality,
        "v_indicator_breakdown": model.indicator_breakdown,
        "v_district_summary": model.district_summary,
    }
    for name in PUBLISHED:
        frames[name].createOrReplaceTempView(name)
    return list(PUBLISHED)


# A question answered over the published names by default: the 2024 tier mix
# of each district's schools next to the district's own rating.
DISTRICT_TIER_MIX_SQL = """
SELECT s.district_code, d.district_name, r.final_rating AS district_rating,
       COUNT(*) AS n_schools,
       COUNT_IF(s.performance_tier = 'Performance') AS n_performance,
       COUNT_IF(s.performance_tier IN ('Turnaround', 'Priority Improvement')) AS n_on_plan,
       AVG(s.pct_pts_earned_wtd) AS mean_composite
FROM v_school_performance s
JOIN dim_district d ON d.district_code = s.district_code
LEFT JOIN (
  SELECT district_code, academic_year, MIN(final_rating) AS final_rating
  FROM fact_ratings_over_time WHERE entity_type = 'DISTRICT'
  GROUP BY district_code, academic_year
) r ON r.district_code = s.district_code AND r.academic_year = s.academic_year
WHERE s.academic_year = 2024
GROUP BY s.district_code, d.district_name, r.final_rating
"""


def sql_views(spark: SparkSession, folder: str, sql: str = DISTRICT_TIER_MIX_SQL) -> DataFrame:
    """Publish the tables and views of ``folder`` and answer ``sql`` over them."""
    publish_views(AccountabilityModel.from_dir(spark, folder))
    return spark.sql(sql)
