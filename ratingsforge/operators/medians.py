"""Exact medians over any number of rows, and change flags that outliers cannot mask.

A few wild values widen a standard deviation until nothing stands out against it.
The median change and the median distance from it stay where most schools are. They are found by
counting rows in ranges and looking closer at the range that holds the middle; no task or
driver ever holds more than the counts.
"""

from __future__ import annotations

import itertools
from bisect import bisect_right

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingsforge.functions.tiers import anomaly_direction, anomaly_flag

RANGES = 1000
NORMAL = 0.6745  # median distance from the median of a normal distribution with deviation 1
THRESHOLD = 3.5


def exact_medians(rows: DataFrame, value: str, by: str) -> dict[object, float]:
    """The median of ``value`` per group (null groups have none); nulls are skipped. There is one pass per factor of
    1000 between the range of values and the distance of the middle ones."""
    rows = rows.where(F.col(value).isNotNull()).select(F.col(by).alias("g"), F.col(value).alias("v"))
    found: dict[object, float] = {}
    # per group: the range that holds the middle, and the ranks of the one or two middle rows in it
    searched = {
        r["g"]: (r["lo"], r["hi"], (r["n"] - 1) // 2, r["n"] // 2)
        for r in rows.groupBy("g").agg(F.min("v").alias("lo"), F.max("v").alias("hi"), F.count("*").alias("n")).collect()
    }
    kind = rows.schema["g"].dataType.simpleString()
    while True:
        found |= {g: lo for g, (lo, hi, *_) in searched.items() if lo == hi}
        searched = {g: x for g, x in searched.items() if g not in found}
        if not searched:
            return found
        ranges = rows.sparkSession.createDataFrame([(g, lo, hi) for g, (lo, hi, *_) in searched.items()], f"g {kind}, lo double, hi double")
        place = F.least(F.floor((F.col("v") - F.col("lo")) / (F.col("hi") - F.col("lo")) * RANGES), F.lit(RANGES - 1))
        counts = rows.join(F.broadcast(ranges), "g").where("v BETWEEN lo AND hi").groupBy("g", place.alias("at")).agg(
            F.min("v").alias("lo"), F.max("v").alias("hi"), F.count("*").alias("n")
        )
        parts: dict[object, list] = {}
        for r in counts.orderBy("at").collect():  # RANGES rows per group at most
            parts.setdefault(r["g"], []).append(r)
        for g, (*_, first, second) in searched.items():
            ends = list(itertools.accumulate(r["n"] for r in parts[g]))
            i, j = bisect_right(ends, first), bisect_right(ends, second)
            if i == j:
                before = ends[i] - parts[g][i]["n"]
                searched[g] = (parts[g][i]["lo"], parts[g][i]["hi"], first - before, second - before)
            else:  # the last row of one range and the first of the next
                found[g] = (parts[g][i]["hi"] + parts[g][j]["lo"]) / 2


def robust_anomalies(changes: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Every scored change with its distance from the year's median change, in units that
    equal standard deviations for normal data, and a flag from ``threshold`` on. Where more
    than half of the changes are equal there is no such unit, and nothing is flagged."""
    changes = changes.select("school_code", "district_code", "academic_year", F.col("yoy_pct_change").alias("yoy_change")).checkpoint()

    def of_year(medians: dict[object, float], name: str) -> DataFrame:
        return F.broadcast(changes.sparkSession.createDataFrame(list(medians.items()), f"academic_year int, {name} double"))

    centred = changes.join(of_year(exact_medians(changes, "yoy_change", "academic_year"), "median_change"), "academic_year")
    apart = centred.withColumn("apart", F.abs(F.col("yoy_change") - F.col("median_change")))
    spread = of_year(exact_medians(apart, "apart", "academic_year"), "median_distance")
    score = F.when(F.col("median_distance") > 0, NORMAL * (F.col("yoy_change") - F.col("median_change")) / F.col("median_distance"))
    scored = centred.join(spread, "academic_year").withColumn("robust_score", score).withColumn("is_anomaly", anomaly_flag("robust_score", threshold))
    return scored.select(
        "school_code", "district_code", "academic_year", "yoy_change", "median_change", "median_distance", "robust_score",
        "is_anomaly", anomaly_direction("is_anomaly", "yoy_change").alias("anomaly_direction"),
    )
