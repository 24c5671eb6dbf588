"""Approximate change quantiles against the exact ranks of the changes."""

import bisect
from collections import defaultdict

from ratingsforge.plans import queries


def test_quantile_values_sit_at_their_ranks(spark, data_root):
    folder = f"{data_root}/sf0.01"
    by_year = defaultdict(list)
    for r in queries.scored_changes(spark, folder).select("academic_year", "yoy_pct_change").collect():
        by_year[r.academic_year].append(r.yoy_pct_change)
    rows = queries.change_quantiles(spark, folder).collect()
    assert {r.academic_year for r in rows} == set(by_year)
    for year, values in by_year.items():
        values.sort()
        n = len(values)
        got = sorted((r.q, r.value, r.n) for r in rows if r.academic_year == year)
        assert len(got) == 9
        previous = float("-inf")
        for q, value, count in got:
            assert count == n
            assert value >= previous
            previous = value
            # Ranks (1-based) that this value holds among the year's changes.
            lo, hi = bisect.bisect_left(values, value) + 1, bisect.bisect_right(values, value)
            assert lo <= hi, "not an input value"
            target = q * n
            nearest = min(max(target, lo), hi)
            assert abs(nearest - target) <= 0.01 * n + 1
