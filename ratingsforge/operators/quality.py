"""Validation of raw sheets and of the loaded star schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratingsforge.functions.cells import number_from_text, pad_code, parse_percent, unscaled_percent_from_text
from ratingsforge.operators.history import DISTRICT_CODE_WIDTH, SCHOOL_CODE_WIDTH, district_rating_listings
from ratingsforge.operators.loading import earliest, latest
from ratingsforge.sources.sheets import distinct_rows

# Cell columns parsed as percents; history score columns parse as plain numbers.
PERCENT_CELLS = {
    "PCT_PTS_EARN", "PCT_PTS_EARN_WEIGHTED", "ACH_PERCENTILE", "PWR_GRAD_RATE_4YR",
    "PWR_GRAD_RATE_5YR", "PWR_RATE", "PWR_DROPOUT_RATE",
}


def _cell_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StructType)
            and {x.name for x in f.dataType.fields} == {"num", "txt"}]


def _text_parser(column: str):
    # Only whether text parses matters here, so percents are left unscaled.
    return unscaled_percent_from_text if column in PERCENT_CELLS else number_from_text


# Kinds of raw cell counted by the parse report.
_BLANK, _NUMBER, _NAN, _TEXT, _UNPARSED = range(5)


def _cell_kind(column: str):
    cell = F.col(column)
    num, txt = cell.getField("num"), cell.getField("txt")
    return (
        F.when(cell.isNull() | (num.isNull() & txt.isNull()), _BLANK)
        .when(num.isNotNull() & F.isnan(num), _NAN)
        .when(num.isNotNull(), _NUMBER)
        .when(_text_parser(column)(txt).isNull(), _UNPARSED)
        .otherwise(_TEXT)
        .cast("tinyint")
    )


def cell_parse_report(sheets: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """Per raw cell column: blank, typed, NaN, text and unparseable counts.

    Each sheet is scanned once. Every cell is first reduced to a one-byte
    kind, copies of a source row are removed on those narrow rows, and one
    global aggregation counts all columns' kinds; the counts are then turned
    into rows.
    """
    out = None
    for table, df in sheets:
        cols = _cell_columns(df)
        if not cols:
            continue
        kinds = distinct_rows(df.select("SRC_FILE", "SRC_ROW", *[_cell_kind(c).alias(c) for c in cols]))
        aggs = [F.count(F.lit(1)).alias("n_rows")]
        for c in cols:
            k = F.col(c)
            aggs += [
                F.count_if(k == _BLANK).alias(f"{c}__blank"),
                F.count_if((k == _NUMBER) | (k == _NAN)).alias(f"{c}__number"),
                F.count_if(k == _NAN).alias(f"{c}__nan"),
                F.count_if((k == _TEXT) | (k == _UNPARSED)).alias(f"{c}__text"),
                F.count_if(k == _UNPARSED).alias(f"{c}__unparsed"),
            ]
        one = kinds.agg(*aggs)
        rows = F.array(
            *[
                F.struct(
                    F.lit(f"{table}.{c}").alias("column"),
                    F.col("n_rows").alias("n_rows"),
                    F.col(f"{c}__blank").alias("n_blank"),
                    F.col(f"{c}__number").alias("n_number"),
                    F.col(f"{c}__nan").alias("n_nan"),
                    F.col(f"{c}__text").alias("n_text"),
                    F.col(f"{c}__unparsed").alias("n_unparsed"),
                )
                for c in cols
            ]
        )
        part = one.select(F.inline(rows))
        out = part if out is None else out.unionByName(part)
    return out


def restated_measures(school_rows: DataFrame) -> DataFrame:
    """Measures whose earliest and latest source rows disagree, per school,
    level, indicator, content area and student group."""
    rows = distinct_rows(school_rows)
    keys = [
        F.col("SCH_NUMBER").alias("school_code"), F.col("EMH_TYPE").alias("emh_type"),
        F.col("INDICATOR").alias("indicator"), F.col("CONTENT").alias("content"),
        F.col("SUBCATEGORY").alias("subgroup"),
    ]
    picked = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"),
        earliest(F.struct("PCT_PTS_EARN", "SRC_FILE")).alias("f"),
        latest(F.struct("PCT_PTS_EARN", "SRC_FILE")).alias("l"),
    ).filter(F.col("n_rows") > 1)
    out = picked.select(
        "school_code", "emh_type", "indicator", "content", "subgroup", "n_rows",
        parse_percent("f.PCT_PTS_EARN").alias("first_value"),
        parse_percent("l.PCT_PTS_EARN").alias("last_value"),
        F.col("f.SRC_FILE").alias("first_file"),
        F.col("l.SRC_FILE").alias("last_file"),
    )
    return out.filter(~F.col("first_value").eqNullSafe(F.col("last_value")))


def multi_listed_schools(school_wide: DataFrame) -> DataFrame:
    """Schools listed more than once in the rating sheet, with their districts."""
    rows = school_wide.select(
        pad_code("SCHOOL_NUMBER", SCHOOL_CODE_WIDTH).alias("school_code"),
        pad_code("DISTRICT_NUMBER", DISTRICT_CODE_WIDTH).alias("district_code"),
    )
    return (
        rows.groupBy("school_code")
        .agg(
            F.count(F.lit(1)).alias("n_listings"),
            F.array_sort(F.collect_set("district_code")).alias("district_codes"),
        )
        .filter(F.col("n_listings") > 1)
        .select("school_code", "n_listings", F.size("district_codes").cast("bigint").alias("n_districts"), "district_codes")
    )


def district_rating_conflicts(district_wide: DataFrame) -> DataFrame:
    """District-years whose listings carry different rating texts."""
    return (
        district_rating_listings(district_wide)
        .groupBy("district_code", "academic_year")
        .agg(
            earliest(F.col("final_rating")).alias("kept_rating"),
            F.count_distinct("final_rating").alias("n_distinct"),
        )
        .filter(F.col("n_distinct") >= 2)
    )


def unpadded_codes(columns: Sequence[tuple[str, DataFrame, str, int]]) -> DataFrame:
    """Per code column: rows, values shorter than the width, non-digit values.

    ``columns`` holds (label, table, column, width) entries.
    """
    out = None
    for label, df, col, width in columns:
        c = F.col(col)
        part = df.agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(F.length(c) < width).alias("n_short"),
            F.count_if(c.rlike("[^0-9]")).alias("n_non_digit"),
        ).select(F.lit(label).alias("column"), "n_rows", "n_short", "n_non_digit")
        out = part if out is None else out.unionByName(part)
    return out


def orphan_rows(child: DataFrame, child_table: str, child_column: str, parent: DataFrame,
                parent_table: str, parent_key: str) -> DataFrame:
    """Child values with no equal key in the parent, with their row counts.

    Child values are counted first (a partial aggregation), so the anti-join
    sees one row per distinct value rather than every child row.
    """
    values = (
        child.select(F.col(child_column).alias("value"))
        .filter(F.col("value").isNotNull())
        .groupBy("value")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    keys = parent.select(F.col(parent_key).alias("value"))
    return (
        values.join(keys, "value", "left_anti")
        .select(
            F.lit(child_table).alias("child_table"), F.lit(child_column).alias("child_column"),
            "value", F.lit(parent_table).alias("parent_table"), "n_rows",
        )
    )


def orphan_check(checks: Sequence[tuple[DataFrame, str, str, DataFrame, str, str]]) -> DataFrame:
    out = None
    for check in checks:
        part = orphan_rows(*check)
        out = part if out is None else out.unionByName(part)
    return out


def table_row_counts(tables: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """(table_name, n) for each named table."""
    out = None
    for name, df in tables:
        part = df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("table_name"), "n")
        out = part if out is None else out.unionByName(part)
    return out
