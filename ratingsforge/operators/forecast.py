"""Estimate each school's risk of a Turnaround or Priority Improvement rating next year.

Every year gets a model of its own, learned from what was known then: all pairs of
a school's indicators and its rating one year later, up to that year. So estimates for
past years are those one would have made at the time, and can be held against what came.
"""

from __future__ import annotations

import functools

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingsforge.functions.tiers import tier_label_coarse

CONCERN, FINE = ("Turnaround", "Priority Improvement"), ("Improvement", "Performance")
MEASURES = ("composite_score", "achievement", "growth", "graduation")
FORECAST_COLUMNS = ["school_code", "academic_year", "target_year", "risk", "actual"]


def concern(rating: Column | str) -> Column:
    """1 for a rating of concern, 0 for another, null for none or an unknown one."""
    tier = tier_label_coarse(rating)
    return F.when(tier.isin(*CONCERN), 1).when(tier.isin(*FINE), 0)


def _features() -> Column:
    """The present rating, measures within 0 to 100, and which of them are missing."""
    known = [F.col("outcome").isNotNull().cast("double"), F.coalesce("outcome", F.lit(0)).cast("double")]
    for m in MEASURES:
        within = F.greatest(F.lit(0.0), F.least(F.lit(100.0), F.col(m)))
        known += [F.col(m).isNotNull().cast("double"), F.when(F.col(m).isNotNull(), within).otherwise(50.0)]
    return F.array(*known)


def _risk(weights: list[float], offset: float) -> Column:
    """The logistic function of the weighted features."""
    products = F.zip_with("features", F.array(*map(F.lit, weights)), lambda x, w: x * w)
    return 1 / (1 + F.exp(-F.aggregate(products, F.lit(offset), lambda total, x: total + x)))


def concern_forecast(indicators: DataFrame) -> DataFrame:
    """Per school and year: the ``risk`` of a rating of concern in ``target_year``, the year
    after, and what came (``actual``, null if unknown). Years before any school's rating
    can be set against an earlier year have no rows."""
    rated = indicators.withColumn("outcome", concern("rating_final"))
    next_year = rated.select("school_code", (F.col("academic_year") - 1).alias("academic_year"), F.col("outcome").alias("actual"))
    rows = rated.join(next_year, ["school_code", "academic_year"], "left").select(
        "school_code", "academic_year", (F.col("academic_year") + 1).alias("target_year"), _features().alias("features"), "actual"
    ).checkpoint()
    years = sorted(r[0] for r in rows.select("academic_year").distinct().collect())
    found = []
    for year in years:
        past = rows.where((F.col("target_year") <= year) & F.col("actual").isNotNull())
        least, most = past.agg(F.min("actual"), F.max("actual")).first()
        present = rows.where(F.col("academic_year") == year)
        if least is None:
            continue
        if least == most:  # nothing to tell apart yet
            found.append(present.withColumn("risk", F.lit(float(least))))
            continue
        model = LogisticRegression(labelCol="actual", regParam=1e-4, maxIter=50).fit(past.select(array_to_vector("features").alias("features"), "actual"))
        found.append(present.withColumn("risk", _risk(model.coefficients.toArray().tolist(), float(model.intercept))))
    every = [df.select(*FORECAST_COLUMNS) for df in found]
    none = rows.withColumn("risk", F.lit(0.0)).select(*FORECAST_COLUMNS).limit(0)
    return functools.reduce(DataFrame.union, every, none)
