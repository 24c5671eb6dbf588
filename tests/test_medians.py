"""Exact medians, flags built on them, and subtotals, against plain Python."""

import random
from collections import Counter, defaultdict
from itertools import product
from statistics import median

import pytest

from ratingsforge.operators.medians import exact_medians, robust_anomalies
from ratingsforge.plans import queries


def test_medians(spark):
    rng = random.Random(1)
    groups = {1: [5.0], 2: [1.0, 2.0], 3: [0.1] * 9, 4: [1e9, -1e9, 3.0], 5: [rng.gauss(0, 1) for _ in range(3001)],
              6: [round(rng.gauss(0, 1), 1) for _ in range(3000)], 7: [1.0, 1.0 + 2**-52, 1e6, 1e6 + 1], 8: [1.0, 1.0, 2.0, 1e300]}
    rows = [(g, v) for g, values in groups.items() for v in values] + [(1, None), (9, None)]
    found = exact_medians(spark.createDataFrame(rows, "year int, v double"), "v", "year")
    assert found == {g: median(values) for g, values in groups.items()}


def test_outliers_do_not_mask_each_other(spark):
    changes = [float(i % 7 - 3) for i in range(100)] + [900.0, 40.0, -40.0]
    rows = [(f"s{i}", "d", 2023, c) for i, c in enumerate(changes)] + [("flat1", "d", 2024, 1.0), ("flat2", "d", 2024, 1.0)]
    df = spark.createDataFrame(rows, "school_code string, district_code string, academic_year int, yoy_pct_change double")
    got = {r.school_code: (r.is_anomaly, r.anomaly_direction) for r in robust_anomalies(df).collect()}
    assert {s for s, (flag, _) in got.items() if flag} == {"s100", "s101", "s102"}
    assert got["s102"] == (1, "drop") and got["flat1"] == (0, "")
    assert robust_anomalies(df.limit(0)).collect() == []


def test_subtotals(spark, data_root):
    folder, want = f"{data_root}/odd", defaultdict(Counter)
    scores = defaultdict(list)
    for r in queries.report_schools(spark, folder).collect():
        for spans in product((True, False), repeat=3):
            key = tuple("ALL" if s else v for s, v in zip(spans, (r.district_code, r.emh_type, r.charter_yn)))
            want[key].update(["n", r.performance_tier])
            scores[key] += [] if r.composite_score is None else [r.composite_score]
    got = {tuple(r)[:3]: r for r in queries.tier_cube(spark, folder).collect()}
    assert set(got) == set(want)
    for key, counts in want.items():
        r = got[key]
        assert (r.n_spanned, r.n_schools, r.n_turnaround) == (key.count("ALL"), counts["n"], counts["Turnaround"])
        assert r.mean_composite == pytest.approx(sum(scores[key]) / len(scores[key])) if scores[key] else r.mean_composite is None
