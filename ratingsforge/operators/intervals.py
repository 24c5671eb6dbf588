"""District means with 95% intervals, by resampling their schools.

The interval of a mean is where the means of resampled schools mostly fall. A
district's values are few as a rule, so each is resampled at once from its list of values.
A very large district is resampled where its schools are: each school draws how often
it occurs in every sample (a Poisson number, fixed by a hash of the school), and only sums per
sample travel.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLES = 4000
LIST_LENGTH = 1000  # schools up to which a district is resampled from one list
BLOCK = 256  # schools whose draws are held at once
TAIL = 0.025
MEASURES = ("achievement", "growth", "composite_score", "ach_gap_frl", "ach_gap_ell", "ach_gap_iep")
GROUP = ["district_code", "academic_year", "measure"]
_MIXERS = (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def interval(means: np.ndarray) -> tuple[float, float]:
    """The means that cut off ``TAIL`` of the samples at either end."""
    at = int(TAIL * len(means))
    ordered = np.partition(means, (at, len(means) - 1 - at))
    return float(ordered[at]), float(ordered[-1 - at])


def list_draws(n: int, seed: int) -> np.ndarray:
    """How often each of ``n`` values occurs in every sample: one row per sample."""
    places = np.random.default_rng(seed).integers(0, n, (SAMPLES, n)) + n * np.arange(SAMPLES)[:, None]
    return np.bincount(places.ravel(), minlength=SAMPLES * n).reshape(SAMPLES, n).astype(float)


def interval_of(values: list[float], draws: np.ndarray) -> tuple[float, float]:
    """The interval of the mean of ``values``, which may come in any order."""
    x = np.sort(np.asarray(values, float))
    if x[0] == x[-1]:
        return float(x[0]), float(x[0])
    # counting how often each value occurs gives samples of the same values the same mean
    return interval(draws @ x / len(x))


def resampled_interval(values: list[float], seed: int) -> tuple[float, float]:
    return interval_of(values, list_draws(len(values), seed))


def occurrences(hashes: np.ndarray) -> np.ndarray:
    """How often each hashed school occurs in each sample: one row per school."""
    x = hashes.view(np.uint64)[:, None] + np.arange(1, SAMPLES + 1, dtype=np.uint64) * np.uint64(_MIXERS[0])
    for shift, factor in ((30, _MIXERS[1]), (27, _MIXERS[2])):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    u = (x >> np.uint64(11)) * 2.0**-53
    times = np.zeros(u.shape, np.int8)
    for chance in np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)]):
        times += u >= chance
    return times


def list_intervals(lists: pd.Series) -> pd.DataFrame:
    """The interval of each list's mean. Lists of the same length share their draws, which
    take longer than the means."""
    found = np.empty((len(lists), 2))
    for n, places in lists.groupby(lists.map(len)).indices.items():
        draws = list_draws(n, seed=n)
        for i in places:
            found[i] = interval_of(lists.iloc[i], draws)
    return pd.DataFrame(found, columns=["lower", "upper"])


def _small(lists: DataFrame) -> DataFrame:
    @F.pandas_udf("lower double, upper double")
    def resample(values: pd.Series) -> pd.DataFrame:
        return list_intervals(values)

    return lists.select(*GROUP, resample("values").alias("i")).select(*GROUP, "i.*")


def _large(schools: DataFrame) -> DataFrame:
    """Intervals of districts whose schools lie anywhere: rows with a hash ``h`` and all
    measures, which share the school's draws."""

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for (district, year), part in batch.groupby(["district_code", "academic_year"]):
                hashes, values = part["h"].to_numpy(np.int64), part[list(MEASURES)].to_numpy(float).T
                known = np.isfinite(values)
                rows = np.vstack([np.where(known, values, 0.0), known])
                total = np.zeros((len(rows), SAMPLES))
                for at in range(0, len(part), BLOCK):
                    total += rows[:, at : at + BLOCK] @ occurrences(hashes[at : at + BLOCK])
                k = len(MEASURES)
                yield pd.DataFrame({
                    "district_code": district, "academic_year": year, "measure": MEASURES, "total": list(total[:k]), "n": list(total[k:])
                })

    parts = schools.mapInPandas(sums, "district_code string, academic_year int, measure string, total array<double>, n array<double>")
    by_sample = parts.select(*GROUP, F.posexplode(F.arrays_zip("total", "n")).alias("sample", "s"))
    means = by_sample.groupBy(*GROUP, "sample").agg(F.try_divide(F.sum("s.total"), F.sum("s.n")).alias("mean"))
    # rounded, as the order in which sums arrive changes their last digits
    ordered = means.groupBy(*GROUP).agg(F.sort_array(F.collect_list(F.round("mean", 9))).alias("m"))
    at = int(TAIL * SAMPLES)
    return ordered.select(*GROUP, F.get("m", F.lit(at)).alias("lower"), F.get("m", F.size("m") - 1 - at).alias("upper"))


def mean_intervals(indicators: DataFrame, gaps: DataFrame) -> DataFrame:
    """Per district, year and measure: the schools with a value, their mean, and the
    interval that holds 95% of the means of as many schools drawn from them at random."""
    place = ["district_code", "academic_year"]
    schools = indicators.join(gaps, ["school_code", "academic_year"], "left").select("school_code", *place, *MEASURES).checkpoint()
    values = schools.select(*place, F.inline(F.array(*(F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in MEASURES))))
    values = values.where("value IS NOT NULL")
    summary = values.groupBy(*GROUP).agg(
        F.count("*").alias("n_schools"), F.avg("value").alias("mean"), F.min("value").alias("least"), F.max("value").alias("most")
    ).checkpoint()
    few, many = summary.where(F.col("n_schools") <= LIST_LENGTH), summary.where(F.col("n_schools") > LIST_LENGTH)
    lists = values.join(few.select(*GROUP), GROUP, "left_semi").groupBy(*GROUP).agg(F.collect_list("value").alias("values"))
    large = schools.join(many.select(*place).distinct(), place, "left_semi").withColumn("h", F.xxhash64("school_code"))
    found = _small(lists).union(_large(large).join(many.select(*GROUP), GROUP, "left_semi"))
    # a district without spread has its one value in every sample
    flat = F.col("least") == F.col("most")
    return summary.join(found, GROUP).select(
        *GROUP, "n_schools", *(F.when(flat, F.col("least")).otherwise(F.col(c)).alias(c) for c in ("mean", "lower", "upper"))
    )
