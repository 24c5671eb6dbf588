"""Bring stored star tables up to date by recomputing only what changed.

Sheets are delivered whole, again and again, and most of their rows stay the same.
Every sheet row belongs to an owner: its school, or its district for district rows.
Per owner a delivery keeps a digest of its rows, so the next one tells which schools and
districts changed, and only these are loaded again.

The tables are stored in buckets by owner. A delivery writes the buckets of changed
owners into a folder of its own, and then one small file that says which delivery each
bucket is read from. Until that file exists readers see the tables as before, and a delivery
that stopped part-way is written anew by the next run. Buckets that a later delivery
replaced stay on storage until their owner clears them.
"""

from __future__ import annotations

import functools
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratingsforge.functions.cells import pad_code
from ratingsforge.operators.history import DISTRICT_CODE_WIDTH, SCHOOL_CODE_WIDTH, ratings_over_time
from ratingsforge.operators.loading import DISTRICT_ROW, FACT_PERFORMANCE_COLUMNS, rejection_reason
from ratingsforge.plans.jobs import STAR_TABLES
from ratingsforge.plans.model import AccountabilityModel
from ratingsforge.plans.storage import shared_root, write_table
from ratingsforge.sources.sheets import RawSheets

BUCKETS = 8  # a changed school rewrites its bucket; use more for larger tables
PART_ROWS = 1000  # sheet rows whose digests move together
OWNERS_SENT = 1_000_000  # changed owners up to which they are sent to the sheets' rows, which then stay where they are
PLACE = [T.StructField("owner", T.StringType()), T.StructField("delivery", T.LongType()), T.StructField("bucket", T.LongType())]


def _school(code: Column | str) -> Column:
    return F.concat(F.lit("school "), code)


def _district(code: Column | str) -> Column:
    return F.concat(F.lit("district "), code)


def _sheet_owner() -> Column:
    """The owner of a detail or totals row; rows without any code share one."""
    of_school = F.when(F.col("SCH_NUMBER") != DISTRICT_ROW, _school("SCH_NUMBER"))
    return F.coalesce(of_school, _district("DIST_NUMBER"), F.lit("none"))


def _school_listing() -> Column:
    return _school(pad_code("SCHOOL_NUMBER", SCHOOL_CODE_WIDTH))


def _district_listing() -> Column:
    return _district(pad_code("DISTRICT_NUMBER", DISTRICT_CODE_WIDTH))


def _bucket(owner: str = "owner") -> Column:
    return F.pmod(F.xxhash64(owner), F.lit(BUCKETS)).alias("bucket")


# ---------------------------------------------------------------------------
# What changed


def _digests(sheets: RawSheets) -> DataFrame:
    """Per owner: digests of its accepted detail rows and of all its other rows,
    and the districts of its accepted rows. Copies of a row and the order of rows make no
    difference.

    Only hashes of the rows move, and they are reduced by hashing: nothing is sorted. An owner's
    rows lie near each other in a sheet, so they move by owner and part of the sheet, which
    keeps them together but no owner in one task.
    """

    def rows(sheet: DataFrame, number: int, owner: Column, accepted: Column, district: Column) -> DataFrame:
        # hashes skip nulls, so the places of the nulls are hashed, too
        values = [*map(F.col, sheet.columns), F.concat(*(F.col(c).isNull().cast("int").cast("string") for c in sheet.columns))]
        return sheet.select(
            F.lit(number).alias("sheet"), F.floor(F.col("SRC_ROW") / PART_ROWS).alias("part"), owner.alias("owner"), accepted.alias("accepted"),
            F.when(accepted, district).alias("district"), F.xxhash64(*values).alias("a"), F.xxhash64(F.lit(1), *values).alias("b"),
        )

    no = F.lit(False)
    school_row = rejection_reason().isNull() & (F.col("SCH_NUMBER") != DISTRICT_ROW)
    every = [
        rows(sheets.detail, 0, _sheet_owner(), F.coalesce(school_row, no), _district("DIST_NUMBER")),
        rows(sheets.totals, 1, _sheet_owner(), no, F.lit(None)),
        rows(sheets.school_wide, 2, _school_listing(), no, F.lit(None)),
        rows(sheets.district_wide, 3, _district_listing(), no, F.lit(None)),
    ]
    distinct = functools.reduce(DataFrame.union, every).repartition("owner", "part").distinct()
    places = distinct.groupBy("owner", "accepted", "district").agg(F.count("*").alias("n"), F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"))
    accepted = F.col("accepted")

    def digest(when: Column) -> Column:
        n = F.coalesce(F.sum(F.when(when, F.col("n"))), F.lit(0))
        return F.struct(n.alias("n"), F.bit_xor(F.when(when, F.col("a"))).alias("a"), F.bit_xor(F.when(when, F.col("b"))).alias("b"))

    return places.groupBy("owner").agg(
        digest(accepted).alias("accepted"), digest(~accepted).alias("other"), F.collect_set("district").alias("districts")
    )


def _changes(now: DataFrame, before: DataFrame) -> DataFrame:
    """Owners whose rows were added, removed or altered, with their districts then and
    now, and whether it was their accepted detail rows (``accepted``)."""
    old = before.select("owner", *(F.col(c).alias(f"old_{c}") for c in ("accepted", "other", "districts")))
    both = now.join(old, "owner", "full")
    nothing = F.array().cast("array<string>")
    # an owner without accepted rows is like one that is not there
    rows = lambda c: F.when(F.col(c)["n"] > 0, F.col(c))
    accepted = ~rows("accepted").eqNullSafe(rows("old_accepted"))
    changed = accepted | ~rows("other").eqNullSafe(rows("old_other"))
    return both.where(changed).select(
        "owner", accepted.alias("accepted"),
        F.array_union(F.coalesce("districts", nothing), F.coalesce("old_districts", nothing)).alias("districts"),
    )


def _owners(changed: DataFrame) -> DataFrame:
    """The changed owners and their districts. Unless they are very many, joins send them to
    the rows of the other side instead of moving whole sheets."""
    owners = changed.select("owner").union(changed.select(F.explode("districts"))).distinct().checkpoint()
    return F.broadcast(owners) if owners.count() <= OWNERS_SENT else owners


# ---------------------------------------------------------------------------
# What is stored


def _tables(sheets: RawSheets, owners: DataFrame | None) -> dict[str, DataFrame]:
    """The star tables and the quarantine with the ``owner`` of each row: all of them,
    or what belongs to the given owners, made from their rows alone."""

    def only(sheet: DataFrame, key: Column) -> DataFrame:
        if owners is None:
            return sheet
        return sheet.withColumn("owner", key).join(owners.select("owner"), "owner", "left_semi").select(*sheet.columns)

    detail, totals = only(sheets.detail, _sheet_owner()), only(sheets.totals, _sheet_owner())
    schools = AccountabilityModel(RawSheets(detail, totals, only(sheets.school_wide, _school_listing()), sheets.district_wide))
    # a district's name comes from the rows of all its schools
    in_districts = only(sheets.detail, _district("DIST_NUMBER"))
    districts = AccountabilityModel(RawSheets(in_districts, totals, sheets.school_wide, only(sheets.district_wide, _district_listing())))
    for part in ("school_rollup", "school_history"):  # read by several tables
        schools.__dict__[part] = getattr(schools, part).checkpoint()
    ratings = ratings_over_time(schools.school_history, districts.district_history)
    rejected = detail.select(F.col("SRC_FILE").alias("src_file"), F.col("SRC_ROW").alias("src_row"), rejection_reason().alias("reason"), _sheet_owner().alias("owner"))
    by_school, by_district = _school("school_code"), _district("district_code")
    return {
        "dim_district": districts.dim_district.withColumn("owner", by_district),
        "dim_school": schools.dim_school.withColumn("owner", by_school),
        "fact_performance": schools.fact_performance.withColumn("owner", by_school),
        "fact_district_performance": districts.fact_district_performance.withColumn("owner", by_district),
        "fact_subgroup": schools.fact_subgroup.withColumn("owner", by_school),
        "fact_ratings_over_time": ratings.withColumn("owner", F.coalesce(by_school, by_district)),
        "quarantine": rejected.where("reason IS NOT NULL").distinct(),
    }


def _read(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:  # nothing was written yet
        return None


def _current(spark: SparkSession, out: str) -> dict[int, int]:
    """The delivery that each bucket is read from, by the last complete delivery."""
    done = _read(spark, f"{out}/complete", "upto long, bucket long, delivery long")
    if done is None:
        return {}
    last = done.agg(F.max("upto")).first()[0]
    return {r["bucket"]: r["delivery"] for r in done.where(F.col("upto") == last).collect()}


def _stored(spark: SparkSession, out: str, name: str, schema: T.StructType, current: dict[int, int]) -> DataFrame:
    """The current rows of a table, with their owner and bucket."""
    found = _read(spark, f"{out}/{name}", T.StructType([*(f for f in schema if f.name != "owner"), *PLACE]))
    live = F.concat_ws("/", "delivery", "bucket").isin([f"{d}/{b}" for b, d in current.items()])
    return found.where(live).select(*schema.names, "bucket")


def star_table(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """A table as the last complete delivery left it."""
    out = out_dir.rstrip("/")
    schema = spark.read.parquet(f"{out}/schemas/{name}").schema
    return _stored(spark, out, name, schema, _current(spark, out)).select(*(c for c in schema.names if c != "owner"))


def deliver(spark: SparkSession, sheets: RawSheets, out_dir: str) -> DataFrame:
    """Bring the star tables and the quarantine under ``out_dir`` up to date with a
    delivery of all sheets. Returns the changed owners (``owner``, ``accepted``, ``districts``);
    if there are none, nothing is written."""
    shared_root(spark)
    out = out_dir.rstrip("/")
    current = _current(spark, out)
    last = max(current.values(), default=0)
    now = _digests(sheets).checkpoint()
    before = spark.read.schema(now.schema).parquet(f"{out}/digests/delivery={last}") if current else spark.createDataFrame([], now.schema)
    changed = _changes(now, before).checkpoint()
    if changed.isEmpty() and current:
        return changed
    owners = _owners(changed) if current else None
    buckets = [r["bucket"] for r in owners.select(_bucket()).distinct().collect()] if current else list(range(BUCKETS))
    delivery = last + 1
    years = dict(STAR_TABLES)
    for name, rows in _tables(sheets, owners).items():
        if current:
            kept = _stored(spark, out, name, rows.schema, current).where(F.col("bucket").isin(buckets)).drop("bucket")
            rows = rows.unionByName(kept.join(owners, "owner", "left_anti"))
        else:
            write_table(rows.limit(0), f"{out}/schemas/{name}")
        by = [c for c in ("bucket", years[name]) if c]
        rows = rows.withColumn("bucket", _bucket()).hint("rebalance", *by)
        rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*by).parquet(f"{out}/{name}/delivery={delivery}")
    write_table(now, f"{out}/digests/delivery={delivery}")
    places = [(delivery, b, delivery if b in buckets else current[b]) for b in range(BUCKETS)]
    # one file, which appears whole or not at all
    spark.createDataFrame(places, "upto long, bucket long, delivery long").coalesce(1).write.mode("append").parquet(f"{out}/complete")
    return changed


def performance_after(spark: SparkSession, sheets: RawSheets, out_dir: str) -> DataFrame:
    """Deliver the sheets, and return the stored school performance table with
    ``recomputed``: 1 where the school's accepted detail rows differ from the delivery before."""
    again = deliver(spark, sheets, out_dir).where("accepted").select("owner", F.lit(1).alias("recomputed"))
    fact = star_table(spark, out_dir, "fact_performance").withColumn("owner", _school("school_code"))
    return fact.join(again, "owner", "left").select(*FACT_PERFORMANCE_COLUMNS, F.coalesce("recomputed", F.lit(0)).alias("recomputed"))
