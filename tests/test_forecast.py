"""The early-warning estimates, held against what came and against the present score alone."""

import numpy as np
import pytest

from ratingsforge.operators.forecast import concern_forecast
from ratingsforge.plans import jobs

INDICATORS = (
    "school_code string, academic_year int, district_code string, achievement double, growth double, graduation double, "
    "dropout double, readiness double, rating_final string, composite_score double"
)


def pairs_right(score, actual):
    """Of all pairs of a school of concern and another: the share in which the first scores higher."""
    order = np.argsort(score, kind="stable")
    values, start, n = np.unique(score[order], return_index=True, return_counts=True)
    rank = np.empty(len(score))
    rank[order] = np.repeat(start + (n - 1) / 2, n)
    bad = actual == 1
    return (rank[bad].sum() - bad.sum() * (bad.sum() - 1) / 2) / (bad.sum() * (~bad).sum())


def test_estimates_rank_schools_and_add_up(spark, data_root, scratch):
    folder = f"{data_root}/sf0.1"
    got = jobs.concern_forecast(spark, folder, scratch)
    stored = jobs.read_table(spark, f"{scratch}/yearly_indicators/indicators", jobs.yr.INDICATOR_SCHEMA)
    scores = stored.select("school_code", "academic_year", "composite_score")
    table = got.join(scores, ["school_code", "academic_year"]).toPandas()
    assert set(table["academic_year"]) == {2023, 2024} and len(table) == stored.where("academic_year > 2022").count()
    assert table["risk"].between(0, 1).all() and (table["target_year"] == table["academic_year"] + 1).all()
    assert table[table["academic_year"] == 2024]["actual"].isna().all()
    known = table.dropna(subset=["composite_score", "actual"])
    assert len(known) > 1000
    actual = known["actual"].to_numpy()
    assert pairs_right(known["risk"].to_numpy(), actual) >= pairs_right(-known["composite_score"].to_numpy(), actual) - 0.01
    assert abs(known["risk"].mean() - actual.mean()) <= 0.05


@pytest.mark.parametrize("later", ["Turnaround Plan", "Performance Plan", None])
def test_no_year_learns_from_later_ones(spark, later):
    row = lambda code, year, rating, score: (code, year, "d", score, None, None, None, None, rating, score)
    rows = [row(f"s{i}", y, "Performance Plan" if i % 3 else "Turnaround Plan", 50.0 + i % 3 * 10) for i in range(30) for y in (2021, 2022)]
    rows += [row(f"s{i}", 2023, later, None) for i in range(30)]
    found = concern_forecast(spark.createDataFrame(rows, INDICATORS)).orderBy("school_code").collect()
    at = {(r.school_code, r.academic_year): r for r in found}
    assert {r.academic_year for r in found} == {2022, 2023}
    assert at["s0", 2022].risk > 0.9 and at["s1", 2022].risk < 0.1
    assert at["s0", 2022].actual == {"Turnaround Plan": 1, "Performance Plan": 0}.get(later) and at["s0", 2023].actual is None
    assert concern_forecast(spark.createDataFrame([], INDICATORS)).collect() == []
