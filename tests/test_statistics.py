"""Growth adjusted for demographics, and intervals of district means."""

from collections import defaultdict
from itertools import product

import numpy as np
import pandas as pd
import pytest

from ratingsforge.operators import intervals
from ratingsforge.operators.adjusted import SHARES, adjusted_growth
from ratingsforge.plans import queries

DISTRICTS = f"district_code string, academic_year int, {', '.join(f'{c} double' for c in SHARES)}"
SCHOOLS = "school_code string, academic_year int, district_code string, gro_median_sgp double"


def fitted(rows):
    """Expected growth by numpy's own least squares over (shares, growth) rows."""
    x, y = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    apart = np.column_stack([np.ones(len(x)), x - x.mean(0)])
    return apart @ np.linalg.lstsq(apart, y, rcond=1e-12)[0]


@pytest.mark.parametrize("kind", ["plain", "in percent", "constant", "dependent", "few"])
def test_expected_growth_is_the_least_squares_fit(spark, kind):
    rng = np.random.default_rng(3)
    shares = rng.random((30 if kind != "few" else 3, 4))
    shares[0, 1] = 45.2  # mistyped
    if kind == "in percent":
        shares[:, 0] *= 100
    if kind == "constant":
        shares[:, 2] = 0.3
    if kind == "dependent":
        shares[:, 3] = 0.5 - shares[:, 0]
    districts = [(f"d{i}", 2024, *map(float, s)) for i, s in enumerate(shares)] + [("none", 2024, None, 0.1, 0.1, 0.1)]
    schools = [(f"s{i}", 2024, f"d{i % len(shares)}", float(rng.normal(50, 10))) for i in range(200)]
    odd = [("x", 2024, "none", 50.0), ("y", 2024, "missing", 50.0), ("z", 2024, "d0", None)]
    got = adjusted_growth(spark.createDataFrame(schools + odd, SCHOOLS), spark.createDataFrame(districts, DISTRICTS)).collect()
    want = fitted([(shares[i % len(shares)], s[3]) for i, s in enumerate(schools)])
    found = {r.school_code: r for r in got}
    assert set(found) == {s[0] for s in schools}
    assert np.allclose([found[s[0]].expected_growth for s in schools], want, atol=1e-7)
    assert abs(sum(r.adjusted_growth for r in got)) < 1e-6


def shares_outside(values, lower, upper, draws=None):
    """Of all resampled means: the shares below and at or below ``lower``, above and at or above ``upper``."""
    x, n = np.array(values), len(values)
    if draws is None:
        means = np.array([x[list(pick)].mean() for pick in product(range(n), repeat=n)])
    else:
        means = np.random.default_rng(99).choice(x, (draws, n)).mean(1)
    e = 1e-9
    return [np.mean(means < lower - e), np.mean(means <= lower + e), np.mean(means > upper + e), np.mean(means >= upper - e)]


def within_limits(values, lower, upper, draws=None):
    below, at_most, above, at_least = shares_outside(values, lower, upper, draws)
    return below <= 0.06 and at_most >= 0.005 and above <= 0.06 and at_least >= 0.005


def test_intervals_of_small_lists():
    rng = np.random.default_rng(1)
    for n in (2, 3, 4, 5, 6):
        for seed in range(12):
            values = np.round(rng.normal(50, 10, n), rng.integers(0, 3)).tolist()
            assert within_limits(values, *intervals.resampled_interval(values, seed)), values
    assert intervals.resampled_interval([0.1] * 7, 1) == (0.1, 0.1)


def test_lists_of_one_length_share_their_draws(monkeypatch):
    drawn = []
    monkeypatch.setattr(intervals, "list_draws", lambda n, seed, make=intervals.list_draws: drawn.append(n) or make(n, seed))
    lists = pd.Series([[1.0, 2.0, 4.0], [5.0, 9.0], [8.0, 3.0, 3.0], [7.0, 7.0]])
    found = intervals.list_intervals(lists)
    assert sorted(drawn) == [2, 3]
    assert all(within_limits(values, *limits) for values, limits in zip(lists, found.to_numpy()))


def test_intervals_of_all_districts(spark, data_root, monkeypatch):
    folder = f"{data_root}/sf0.01"
    first = {tuple(r)[:3]: tuple(r)[3:] for r in queries.mean_intervals(spark, folder).collect()}
    again = {tuple(r)[:3]: tuple(r)[3:] for r in queries.mean_intervals(spark, folder).collect()}
    assert {k: v[2:] for k, v in first.items()} == {k: v[2:] for k, v in again.items()}
    monkeypatch.setattr(intervals, "LIST_LENGTH", 60)  # the largest district is resampled where its schools are
    spread = {tuple(r)[:3]: tuple(r)[3:] for r in queries.mean_intervals(spark, folder).collect()}
    assert set(spread) == set(first)

    sheets = queries.YearlySheets.from_dir(spark, folder)
    rows = queries.ld.school_detail(sheets.rows)
    values = defaultdict(list)
    indicators = queries.yr.with_ratings(queries.yr.yearly_indicators(rows), sheets.history)
    for r in indicators.join(queries.yr.yearly_gaps(rows), ["school_code", "academic_year"], "left").collect():
        for m in intervals.MEASURES:
            if r[m] is not None:
                values[r.district_code, r.academic_year, m].append(r[m])
    assert set(values) == set(first)
    assert all(first[k][0] == len(v) and np.isclose(first[k][1], np.mean(v)) for k, v in values.items())
    large = [k for k, v in values.items() if len(v) > 60]
    assert large
    for k in large:
        for found in (first, spread):
            assert within_limits(values[k], *found[k][2:], draws=4000), k
