"""Student counts that can be published: small ones are hidden, and so are as many
others as it takes that no subtraction gives a small one away.

Counts form a tree: the state's total is the sum of its districts, and a
district's the sum of its schools. In each such sum, a shown total with one hidden part
gives that part away, and hidden parts that add up to little are small themselves. One more
hidden part, itself no small count, always mends both, so each sum asks for at most one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingsforge.functions.cells import parse_number, truncate_count
from ratingsforge.operators.years import source_order_of_years

SMALLEST_SHOWN = 20
WHOLE = "ALL"  # stands for the code of a level that a total spans
PUBLISHED_COLUMNS = ["academic_year", "subgroup", "entity_type", "district_code", "school_code", "n_students"]
_GROUP = ["academic_year", "subgroup"]


def student_counts(school_rows: DataFrame) -> DataFrame:
    """Tested students per year, school and group, as its earliest achievement row
    states them, with the district of that row. Missing and negative counts are left out."""
    picked = school_rows.where(F.col("INDICATOR") == "ACH").groupBy(
        "academic_year", F.col("SUBCATEGORY").alias("subgroup"), F.col("SCH_NUMBER").alias("school_code")
    ).agg(F.min_by(F.struct("DIST_NUMBER", "ACH_N_VALID"), source_order_of_years()).alias("r"))
    counts = picked.select(
        *_GROUP, F.col("r.DIST_NUMBER").alias("district_code"), "school_code",
        truncate_count(parse_number("r.ACH_N_VALID")).alias("n"),
    )
    return counts.where("n >= 0")


def _totals(parts: DataFrame, keys: list[str], part: str, least: int) -> DataFrame:
    """Per total: its value ``n``, whether its small parts stand ``exposed`` when it is shown,
    whether it has any (``n_small``), and its smallest part that is no small count (``next``)."""
    small = F.col("n") < least
    summed = parts.groupBy(*keys).agg(
        F.sum("n").alias("n"), F.count_if(small).alias("n_small"), F.coalesce(F.sum(F.when(small, F.col("n"))), F.lit(0)).alias("in_small"),
        F.min(F.when(~small, F.struct("n", part)))[part].alias("next"),
    )
    exposed = (F.col("n_small") == 1) | ((F.col("n_small") > 1) & (F.col("in_small") < least))
    return summed.select(*keys, "n", "n_small", exposed.alias("exposed"), "next")


def _with_hidden(counts: DataFrame, also: DataFrame, key: str) -> DataFrame:
    """The counts with ``also_hidden``: whether they are hidden for the sake of others."""
    marks = also.select(*_GROUP, F.col("next").alias(key), F.lit(True).alias("marked"))
    return counts.join(marks, [*_GROUP, key], "left").withColumn("also_hidden", F.coalesce("marked", F.lit(False))).drop("marked")


def published_counts(counts: DataFrame, least: int = SMALLEST_SHOWN) -> DataFrame:
    """Counts of schools, districts and the state, null where hidden.

    A count below ``least`` is always hidden. The smallest other part of a sum is hidden
    with its small ones when they would be exposed. A district hidden in this way no longer
    exposes its schools, but it needs one hidden school, or they would add up to it.
    """
    districts = _totals(counts, [*_GROUP, "district_code"], "school_code", least)
    state = _totals(districts, _GROUP, "district_code", least)
    large = F.col("n") >= least
    districts = _with_hidden(districts, state.where(large & F.col("exposed")), "district_code")
    asks = F.when(F.col("also_hidden"), F.col("n_small") == 0).otherwise(F.col("exposed"))
    schools = _with_hidden(counts, districts.where(large & asks), "school_code")

    def rows(level: DataFrame, name: str, district: Column, school: Column, hidden: Column) -> DataFrame:
        shown = F.when(large & ~hidden, F.col("n"))
        return level.select(
            *_GROUP, F.lit(name).alias("entity_type"), district.alias("district_code"), school.alias("school_code"), shown.alias("n_students")
        )

    whole, also = F.lit(WHOLE), F.col("also_hidden")
    return (
        rows(schools, "SCHOOL", F.col("district_code"), F.col("school_code"), also)
        .union(rows(districts, "DISTRICT", F.col("district_code"), whole, also))
        .union(rows(state, "STATE", whole, whole, F.lit(False)))
    )
