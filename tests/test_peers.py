"""Peer schools against comparing all pairs."""

import math
from collections import defaultdict

import pytest

from ratingsforge.operators.peers import PROFILE_GROUPS, SHARES, similar_schools
from ratingsforge.plans import queries


def expected(schools, peers=10):
    """Per school code, from (level, score, profile): the measures by brute force."""
    levels, found = defaultdict(list), {}
    for code, (level, score, profile) in schools.items():
        levels[level].append((code, score, profile))
    for code, (level, score, profile) in schools.items():
        others = sorted((math.dist(profile, p), a) for c, a, p in levels[level] if c != code)
        near = [(d, a) for d, a in others if len(others) <= peers or d <= others[peers - 1][0]]
        mean = sum(a for _, a in near) / len(near) if near else None
        found[code] = (level, score, len(near), near[-1][0] if near else None, mean, sum(a < score for _, a in near), score - mean if near else None)
    return found


def check(rows, want):
    got = {r.school_code: (r.emh_type, r.ach_all, r.n_peers, r.max_distance, r.peer_mean, r.n_lower, r.difference) for r in rows}
    assert len(rows) == len(want) and set(got) == set(want)
    for code, values in want.items():
        assert got[code] == pytest.approx(values, abs=1e-9), code


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_all_schools(spark, data_root, table_set):
    folder, schools = f"{data_root}/{table_set}", {}
    groups = defaultdict(dict)
    for r in queries.fact_subgroup(spark, folder).where("indicator = 'ACH'").collect():
        groups[r.school_code][r.subgroup] = r
    levels = {r.school_code: r.emh_type for r in queries.dim_school(spark, folder).collect()}
    for code, rows in groups.items():
        whole = rows.get("All Students")
        if whole and whole.ach_pct_pts is not None and (whole.n_valid or 0) > 0:
            counts = [rows[g].n_valid if g in rows and rows[g].n_valid else 0 for g in PROFILE_GROUPS]
            profile = [min(100, max(0, (200 * n + whole.n_valid) // (2 * whole.n_valid))) for n in counts]
            schools[code] = (levels[code], whole.ach_pct_pts, profile)
    check(queries.similar_schools(spark, folder).collect(), expected(schools))


def test_shared_profiles_outliers_and_lonely_schools(spark):
    schools = {f"a{i}": ("E", float(i % 7), (5, 5, 5, 5)) for i in range(40)}
    schools |= {f"b{i}": ("E", float(i), (100, 100, 100, 100 - i)) for i in range(3)} | {"c": ("E", 50.0, (0, 100, 0, 0))}
    schools |= {"d": ("H", 1.0, (0, 0, 0, 0)), "e": ("M", 1.0, (0, 0, 0, 0)), "f": ("M", 2.0, (100, 100, 100, 100))}
    rows = [(code, 2024, level, score, *profile) for code, (level, score, profile) in schools.items()]
    names = f"school_code string, academic_year int, emh_type string, ach_all double, {', '.join(f'{p} int' for p in SHARES)}"
    check(similar_schools(spark.createDataFrame(rows, names)).collect(), expected(schools))
