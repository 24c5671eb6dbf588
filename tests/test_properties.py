"""Properties that hold for any input: z-scores standardize, shares add up,
histogram counts cover every value."""

import math
from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from ratingsforge.operators import anomalies as an
from ratingsforge.operators import trends as tr

changes = st.lists(
    st.tuples(st.sampled_from([2022, 2023, 2024]), st.floats(-60, 60, allow_nan=False).map(lambda x: round(x, 1))),
    min_size=1, max_size=40,
)
ratings = st.lists(
    st.tuples(st.sampled_from([2019, 2022, 2024]),
              st.sampled_from(["Performance Plan", "Improvement Plan", "Priority Improvement Plan",
                               "Turnaround Plan", "Insufficient State Data", "turnaround plan ", None])),
    min_size=1, max_size=30,
)


@settings(max_examples=12, deadline=None)
@given(changes)
def test_zscores_standardize_within_each_year(spark, rows):
    df = spark.createDataFrame(rows, "academic_year int, yoy_pct_change double")
    by_year = defaultdict(list)
    for r in an.change_zscores_detail(df).collect():
        by_year[r.academic_year].append(r)
    for year, rs in by_year.items():
        zs = [r.zscore for r in rs]
        values = [r.yoy_pct_change for r in rs]
        mean = sum(values) / len(values)
        sd = math.sqrt(sum((v - mean) ** 2 for v in values) / len(values))
        if sd < 1e-9:
            continue
        assert abs(sum(zs) / len(zs)) < 1e-6
        assert abs(math.sqrt(sum(z * z for z in zs) / len(zs)) - 1) < 1e-6
        for r in rs:
            assert r.is_anomaly == int(abs(r.zscore) >= 2.0)
            assert r.anomaly_direction == ("" if not r.is_anomaly else "spike" if r.yoy_pct_change > 0 else "drop")


@settings(max_examples=10, deadline=None)
@given(ratings)
def test_tier_shares_add_up_to_100(spark, rows):
    hist = spark.createDataFrame(
        [("SCHOOL", "0000001", f"{i:08d}", "S", y, r, None) for i, (y, r) in enumerate(rows)],
        "entity_type string, district_code string, school_code string, entity_name string, "
        "academic_year int, final_rating string, pct_pts_earned double",
    )
    totals = defaultdict(float)
    for r in tr.tier_share(tr.tier_counts(hist)).collect():
        totals[r.academic_year] += r.pct
    assert totals and all(abs(v - 100) < 1e-9 for v in totals.values())


@settings(max_examples=10, deadline=None)
@given(st.lists(st.floats(-80, 80, allow_nan=False), min_size=1, max_size=60))
def test_histogram_counts_every_value_once(spark, values):
    df = spark.createDataFrame([(2024, v) for v in values], "academic_year int, yoy_pct_change double")
    bins = an.change_histogram(df).collect()
    assert len(bins) == 40
    assert sum(b.n for b in bins) == len(values)
    lo, hi = min(values), max(values)
    for b in bins:
        # The last bin takes everything from its lower edge up to the maximum,
        # also when its computed upper edge rounds below the maximum.
        inside = [v for v in values if b.lo <= v < b.hi or (b.bin == 39 and v >= b.lo)]
        if lo != hi:
            assert b.n == len(inside)


school_years = st.lists(
    st.tuples(st.sampled_from(["A", "B", "C"]), st.sampled_from([2021, 2022, 2023, 2024]),
              st.one_of(st.none(), st.integers(0, 100).map(float)),
              st.one_of(st.none(), st.integers(1, 99).map(float))),
    min_size=1, max_size=25, unique_by=lambda r: (r[0], r[1]),
)


def _brute_indicator_anomalies(rows):
    """Per school and indicator, each year against the school's previous year where
    both have a value; z within indicator and year (population deviation)."""
    out = []
    for ind, pos in (("achievement", 2), ("growth", 3)):
        by_school = defaultdict(list)
        for r in rows:
            by_school[r[0]].append((r[1], r[pos]))
        changes = []
        for school, vals in by_school.items():
            vals.sort(key=lambda v: v[0])
            for (y0, v0), (y1, v1) in zip(vals, vals[1:]):
                if v0 is not None and v1 is not None:
                    changes.append((school, ind, y0, y1, v0, v1, v1 - v0))
        by_year = defaultdict(list)
        for c in changes:
            by_year[c[3]].append(c[6])
        for c in changes:
            vals = by_year[c[3]]
            mean = sum(vals) / len(vals)
            sd = math.sqrt(sum((v - mean) ** 2 for v in vals) / len(vals))
            z = (c[6] - mean) / sd if min(vals) < max(vals) else None
            flagged = int(z is not None and abs(z) >= 2.0)
            out.append((*c, z, flagged))
    return out


@settings(max_examples=10, deadline=None)
@given(school_years)
def test_indicator_anomalies_match_brute_force(spark, rows):
    df = spark.createDataFrame(
        [(s, "0000001", y, a, g, None, None, None) for s, y, a, g in rows],
        "school_code string, district_code string, academic_year int, achievement double, "
        "growth double, graduation double, dropout double, readiness double",
    )
    got = sorted(
        (r.school_code, r.indicator, r.year_from, r.academic_year, r.prior_value, r.current_value, r.yoy_change,
         r.zscore, r.is_anomaly)
        for r in an.indicator_anomalies(df).collect()
    )
    want = sorted(_brute_indicator_anomalies(rows))
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g[:7] == w[:7]
        assert (g[7] is None and w[7] is None) or abs(g[7] - w[7]) < 1e-9
        # The flag is compared away from the threshold, where rounding cannot decide it.
        if w[7] is None or abs(abs(w[7]) - 2.0) > 1e-9:
            assert g[8] == w[8]
