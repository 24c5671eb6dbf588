"""School growth beyond what the student demographics of its district explain.

Growth is fitted to the district's demographic shares by least squares. The fit needs
only means and covariances over all schools, which one aggregation gives; solving for
the few weights is a matter of a small matrix per year.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

SHARES = ("pct_frl", "pct_minority", "pct_el", "pct_iep")
GROWTH = "gro_median_sgp"


def least_squares(moments: Row, shares: tuple[str, ...] = SHARES, outcome: str = GROWTH) -> list[float]:
    """The weight of each share, from means and population covariances.

    Shares are scaled to unit variance first, so their unit makes no difference. Constant
    shares get no weight, and where shares depend on each other the smallest weights that fit.
    """
    size = len(shares)
    inner = np.array([[moments[f"{min(a, b)} {max(a, b)}"] for b in range(size)] for a in range(size)], float)
    outer = np.array([moments[f"{a} {outcome}"] for a in range(size)], float)
    # what rounding leaves of a constant share's variance is not a variance
    means = np.array([moments[f"mean {a}"] for a in range(size)], float)
    varies = np.diag(inner) > 1e-24 * means**2
    scale = np.where(varies, np.sqrt(np.where(varies, np.diag(inner), 1.0)), np.inf)
    return (np.linalg.pinv(inner / np.outer(scale, scale), rcond=1e-10, hermitian=True) @ (outer / scale) / scale).tolist()


def adjusted_growth(schools: DataFrame, districts: DataFrame) -> DataFrame:
    """Per school with a growth score, in a district with all shares: its ``growth``, the
    ``expected_growth`` of its district's demographics, and the difference."""
    known = districts.dropna(subset=list(SHARES)).select("district_code", "academic_year", *SHARES)
    rows = schools.where(F.col(GROWTH).isNotNull()).select("school_code", "academic_year", "district_code", GROWTH)
    rows = rows.join(known, ["district_code", "academic_year"]).checkpoint()
    pairs = [(a, b) for a in range(len(SHARES)) for b in range(a, len(SHARES))]
    fitted = rows.groupBy("academic_year").agg(
        F.avg(GROWTH).alias("mean"),
        *(F.avg(c).alias(f"mean {a}") for a, c in enumerate(SHARES)),
        *(F.covar_pop(SHARES[a], SHARES[b]).alias(f"{a} {b}") for a, b in pairs),
        *(F.covar_pop(c, GROWTH).alias(f"{a} {GROWTH}") for a, c in enumerate(SHARES)),
    )
    weights = [(r["academic_year"], r["mean"], [r[f"mean {a}"] for a in range(len(SHARES))], least_squares(r)) for r in fitted.collect()]
    of_year = rows.sparkSession.createDataFrame(weights, "academic_year int, mean double, means array<double>, weights array<double>")
    expected = F.col("mean")
    for a, c in enumerate(SHARES):
        expected = expected + F.get("weights", F.lit(a)) * (F.col(c) - F.get("means", F.lit(a)))
    return (
        rows.join(F.broadcast(of_year), "academic_year").withColumn("expected_growth", expected)  # one row per year
        .select("school_code", "academic_year", "district_code", F.col(GROWTH).alias("growth"), "expected_growth",
                (F.col(GROWTH) - F.col("expected_growth")).alias("adjusted_growth"))
    )
