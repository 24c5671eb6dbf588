"""Keep the school performance table current as detail workbook files arrive.

Detail rows are read as a stream of files. A streaming aggregation keeps,
per school, the latest ACH and GRO All Students rows and the latest PWR
4 YEAR row in source order (file name, then row number) in Spark's state
store. Because "latest in source order" does not depend on arrival order and
is unchanged by a repeated row, a file read twice, files arriving out of
order, or a batch replayed after a restart all leave the same state.

Each micro-batch carries the schools whose picks changed. ``foreachBatch``
parses their measures and writes them as the batch's change set, replacing any
earlier attempt of the same batch. The table is read as the latest change per
(school_code, academic_year), an upsert in which a row built from a later file
replaces the whole earlier row, joined to the school totals and the rating history
as they are at that moment. The result equals the batch build of the fact over all
rows read.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from ratingsforge.operators import history as hi
from ratingsforge.operators import loading as ld
from ratingsforge.plans.storage import write_table
from ratingsforge.sources.sheets import DETAIL_SCHEMA

UPSERT_KEY = ("school_code", "academic_year")
REPORT_YEAR = 2024


def detail_file_stream(spark: SparkSession, incoming: str, bytes_per_batch: int = 1 << 30) -> DataFrame:
    """Detail rows of the Parquet files under ``incoming`` as a stream of
    micro-batches of about ``bytes_per_batch``, however many files that takes."""
    return (
        spark.readStream.schema(DETAIL_SCHEMA)
        .option("maxBytesPerTrigger", bytes_per_batch)
        .option("recursiveFileLookup", "true")
        .parquet(incoming)
    )


def _indicators(picks: DataFrame, year: int) -> DataFrame:
    return ld.indicators_from_picks(picks).withColumn("academic_year", F.lit(year))


def _change_schema(spark: SparkSession, year: int) -> StructType:
    """Columns of a change set."""
    none = spark.createDataFrame([], DETAIL_SCHEMA)
    return _indicators(ld.indicator_picks(ld.school_detail(none)), year).schema


def start_performance_upserts(
    spark: SparkSession, incoming: str, out_dir: str, year: int = REPORT_YEAR, bytes_per_batch: int = 1 << 30
) -> StreamingQuery:
    """Start the stream that upserts the school performance table under
    ``out_dir`` from the detail files arriving in ``incoming``.

    It processes the files present when it starts and then stops; run it
    again to take in later files. Its progress and state live in
    ``out_dir/_checkpoint``, so a stopped run resumes where it left off.
    """
    out = out_dir.rstrip("/")
    picks = ld.indicator_picks(ld.school_detail(detail_file_stream(spark, incoming, bytes_per_batch)))

    def upsert(changed: DataFrame, batch_id: int) -> None:
        # A replay of the same batch after a stop replaces its own attempt.
        write_table(_indicators(changed, year), f"{out}/changes/batch_id={batch_id}")

    return (
        picks.writeStream.outputMode("update")
        .foreachBatch(upsert)
        .option("checkpointLocation", f"{out}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )


def _latest_snapshot(spark: SparkSession, out: str) -> int | None:
    """Batch id covered by the newest complete snapshot, if any. A snapshot
    counts only once its marker exists; the marker is written after it."""
    try:
        marks = spark.read.schema("upto long").json(f"{out}/snapshots_done")
    except AnalysisException:
        return None
    return marks.agg(F.max("upto")).first()[0]


def _latest_changes(spark: SparkSession, out: str, year: int) -> DataFrame:
    """The latest change of each key, starting from the newest complete
    snapshot and reading only the change sets after it."""
    schema = _change_schema(spark, year)
    try:
        changes = spark.read.schema(StructType([*schema.fields, StructField("batch_id", LongType())])).parquet(f"{out}/changes")
    except AnalysisException:  # no file has arrived yet
        return spark.createDataFrame([], schema)
    upto = _latest_snapshot(spark, out)
    if upto is not None:
        base = spark.read.schema(schema).parquet(f"{out}/snapshots/upto={upto}").withColumn("batch_id", F.lit(upto))
        changes = changes.filter(F.col("batch_id") > upto).unionByName(base)
    latest = F.max_by(F.struct(*schema.names), F.col("batch_id")).alias("r")
    return changes.groupBy(*UPSERT_KEY).agg(latest).select("r.*")


def read_performance_table(
    spark: SparkSession, out_dir: str, totals: DataFrame, school_wide: DataFrame, year: int = REPORT_YEAR
) -> DataFrame:
    """The upserted table with the current totals and ratings."""
    changes = _latest_changes(spark, out_dir.rstrip("/"), year)
    return ld.fact_performance(ld.school_performance_wide(changes, ld.school_totals(totals), hi.school_history(school_wide), year))


def snapshot_performance_table(spark: SparkSession, out_dir: str, year: int = REPORT_YEAR) -> int | None:
    """Write the measures as they stand as a snapshot covering every change set
    written so far, then its marker; return the batch id it covers.

    Reads after it skip the change sets it covers (they are pruned by their
    ``batch_id`` folder), so read cost stays bounded as batches accumulate.
    Rerunning it, or running it again after a stop, rewrites the same
    snapshot; an unfinished snapshot has no marker and is never read.
    """
    out = out_dir.rstrip("/")
    upto = spark.read.parquet(f"{out}/changes").agg(F.max("batch_id")).first()[0]
    if upto is None:
        return None
    write_table(_latest_changes(spark, out, year), f"{out}/snapshots/upto={upto}")
    spark.createDataFrame([(upto,)], "upto long").write.mode("overwrite").json(f"{out}/snapshots_done/upto={upto}")
    return upto


def merge_detail_files(
    spark: SparkSession, incoming: str, totals: DataFrame, school_wide: DataFrame, out_dir: str,
    year: int = REPORT_YEAR, bytes_per_batch: int = 1 << 30,
) -> DataFrame:
    """Run the upsert stream over the files now in ``incoming`` and return
    the resulting table."""
    query = start_performance_upserts(spark, incoming, out_dir, year, bytes_per_batch)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return read_performance_table(spark, out_dir, totals, school_wide, year)
