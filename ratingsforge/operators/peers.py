"""Compare schools with those whose student body is most like their own.

A school's profile is four whole percentages, so schools fall on a grid, and all with
one profile have the same neighbours. The search therefore runs over profiles, not schools: each
looks at the grid squares around it, in rounds of doubling width, until it has found
enough schools. A profile that very many schools share is one row throughout.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratingsforge.operators.loading import ALL_STUDENTS

PROFILE_GROUPS = ("Free/Reduced-Price Lunch Eligible", "Multilingual Learners", "Students with Disabilities", "Minority Students")
SHARES = tuple(f"p{i}" for i in range(len(PROFILE_GROUPS)))
PLACE = ["emh_type", *SHARES]
WIDEST = 128  # more than any two percentages differ by


def school_profiles(subgroups: DataFrame, schools: DataFrame) -> DataFrame:
    """Schools with an achievement score of all students, their level and their profile:
    each group's share of the tested students in whole percent."""
    of = lambda value, group: F.max(F.when(F.col("subgroup") == group, F.col(value)))
    wide = subgroups.where(F.col("indicator") == "ACH").groupBy("school_code", "academic_year").agg(
        of("ach_pct_pts", ALL_STUDENTS).alias("ach_all"), of("n_valid", ALL_STUDENTS).alias("n"),
        *(of("n_valid", group).alias(p) for p, group in zip(SHARES, PROFILE_GROUPS)),
    ).where("ach_all IS NOT NULL AND n > 0")
    percent = lambda p: F.greatest(F.lit(0), F.least(F.lit(100), F.coalesce(F.floor(100 * F.col(p) / F.col("n") + 0.5), F.lit(0)))).cast("int")
    return wide.join(schools.select("school_code", "emh_type"), "school_code").select(
        "school_code", "academic_year", "emh_type", "ach_all", *(percent(p).alias(p) for p in SHARES)
    )


def _near(asking: DataFrame, cells: DataFrame, width: int) -> DataFrame:
    """Pairs of an asking profile (``PLACE``) and a profile (``q``) at most ``width``
    away, with their squared distance ``d2``."""
    square = lambda p: F.floor(F.col(p) / width)
    around = asking
    for p in SHARES:
        around = around.withColumn(f"s_{p}", F.explode(F.array(*(square(p) + step for step in (-1, 0, 1)))))
    found = cells.select(
        F.struct(*PLACE).alias("q"), "n", F.col("emh_type").alias("level"), *(square(p).alias(f"t_{p}") for p in SHARES)
    )
    same = functools.reduce(Column.__and__, (F.col(f"s_{p}") == F.col(f"t_{p}") for p in SHARES), F.col("emh_type") == F.col("level"))
    d2 = functools.reduce(Column.__add__, ((F.col(p) - F.col(f"q.{p}")) * (F.col(p) - F.col(f"q.{p}")) for p in SHARES))
    return around.join(found, same).withColumn("d2", d2).where(F.col("d2") <= width * width).select(*asking.columns, "q", "n", "d2")


def _neighbours(cells: DataFrame, peers: int) -> DataFrame:
    """Every profile with all profiles (``q``, ``d2``) that hold its nearest schools: as
    many as it takes for ``peers`` others, and all as near as the last of them."""
    so_far = Window.partitionBy(*PLACE).orderBy("d2")
    asking, found, width = cells.select(*PLACE), [], 2
    while width <= 2 * WIDEST:
        at = _near(asking, cells, width).groupBy(*PLACE, "d2").agg(F.sum("n").alias("n")).withColumn("n", F.sum("n").over(so_far))
        enough = F.min(F.when(F.col("n") > peers, F.col("d2")))
        if width == 2 * WIDEST:  # everything is in reach
            enough = F.coalesce(enough, F.max("d2"))
        reach = at.groupBy(*PLACE).agg(enough.alias("reach")).checkpoint()
        done = reach.where("reach IS NOT NULL")
        found.append(_near(done, cells, width).where("d2 <= reach").select(*PLACE, "q", "d2").checkpoint())
        asking = reach.where("reach IS NULL").select(*PLACE)
        if asking.isEmpty():
            break
        width *= 2
    return functools.reduce(DataFrame.union, found)


def similar_schools(profiles: DataFrame, peers: int = 10) -> DataFrame:
    """Per school: how its achievement compares with that of its ``peers`` nearest schools
    of the same level, and of all others as near as the last of them."""
    profiles = profiles.checkpoint()
    cells = profiles.groupBy(*PLACE).agg(F.count("*").alias("n")).checkpoint()
    scores = profiles.groupBy(F.struct(*PLACE).alias("q"), "ach_all").agg(F.count("*").alias("n"))
    # the scores among each profile's neighbours, and how many of them are lower
    near = _neighbours(cells, peers)
    among = near.join(scores, "q").groupBy(*PLACE, "ach_all").agg(F.sum("n").alias("n"), F.max("d2").alias("d2")).checkpoint()
    below = Window.partitionBy(*PLACE).orderBy("ach_all").rowsBetween(Window.unboundedPreceding, -1)
    lower = among.withColumn("n_lower", F.coalesce(F.sum("n").over(below), F.lit(0))).select(*PLACE, "ach_all", "n_lower")
    whole = among.groupBy(*PLACE).agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("ach_all")).alias("total"), F.max("d2").alias("d2"))
    others = F.col("n") - 1
    mean = F.when(others > 0, (F.col("total") - F.col("ach_all")) / others)
    return profiles.join(whole, PLACE).join(lower, [*PLACE, "ach_all"]).select(
        "school_code", "academic_year", "emh_type", "ach_all", others.alias("n_peers"),
        F.when(others > 0, F.sqrt("d2")).alias("max_distance"), mean.alias("peer_mean"), "n_lower", (F.col("ach_all") - mean).alias("difference"),
    )
