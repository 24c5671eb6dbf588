"""Published student counts: nothing small can be worked out, and nothing is hidden needlessly."""

import random
from collections import defaultdict

import pytest

from ratingsforge.operators.suppression import published_counts
from ratingsforge.plans.jobs import publish_student_counts

LEAST = 20


def safe(total, parts):
    """Whether a total (value, hidden) and its parts keep their small counts to themselves."""
    hidden = [n for n, h in parts if h]
    return len(hidden) + total[1] != 1 and (total[1] or not hidden or sum(hidden) >= LEAST)


def broken_rules(rows, true):
    """Every rule that published rows break; ``true`` has the count of each school."""
    shown = {tuple(r)[:5]: r.n_students for r in rows}
    assert len(shown) == len(rows)
    counts, parts = {}, defaultdict(list)
    for (year, group, district, school), n in true.items():
        leaf = (year, group, "SCHOOL", district, school)
        middle, top = (year, group, "DISTRICT", district, "ALL"), (year, group, "STATE", "ALL", "ALL")
        counts[leaf] = n
        counts[middle], counts[top] = counts.get(middle, 0) + n, counts.get(top, 0) + n
        parts[middle].append(leaf)
        if middle not in parts[top]:
            parts[top].append(middle)
    if set(shown) != set(counts):
        return ["other rows"]
    hidden = {k for k, n in shown.items() if n is None}
    found = [("wrong count", k) for k, n in shown.items() if n not in (None, counts[k])]
    found += [("small count shown", k) for k in counts if counts[k] < LEAST and k not in hidden]
    found += [("state hidden", k) for k in hidden if k[2] == "STATE" and counts[k] >= LEAST]
    state = lambda k, hidden: (counts[k], k in hidden)
    is_safe = lambda total, hidden: safe(state(total, hidden), [state(p, hidden) for p in parts[total]])
    found += [("exposed", t) for t in parts if not is_safe(t, hidden)]
    sums_of = defaultdict(list)
    for total, members in parts.items():
        for k in (total, *members):
            sums_of[k].append(total)
    for k in hidden:
        if counts[k] >= LEAST and all(is_safe(t, hidden - {k}) for t in sums_of[k]):
            found.append(("hidden needlessly", k))
    return found


@pytest.mark.parametrize("most", [8, 25, 60, 400])
def test_rules_hold_on_made_up_counts(spark, most):
    rng = random.Random(most)
    true = {}
    for year in range(2000, 2060):  # each year is a state of its own
        for district in range(rng.choice([1, 1, 2, 3, 5])):
            for school in range(rng.choice([1, 1, 2, 3, 6])):
                true[year, "g", f"d{district}", f"s{district}-{school}"] = rng.choice([0, rng.randrange(most), rng.randrange(most)])
    rows = [(*k, n) for k, n in true.items()]
    counts = spark.createDataFrame(rows, "academic_year int, subgroup string, district_code string, school_code string, n long")
    assert broken_rules(published_counts(counts).collect(), true) == []


def test_published_sheets(spark, data_root, scratch):
    """The stored table of the odd sheets, against their rows read one by one."""
    folder, first = f"{data_root}/odd", {}
    for sheet, name in enumerate(("indicator_detail_prior", "indicator_detail")):
        for r in spark.read.parquet(f"{folder}/{name}.parquet").where("INDICATOR = 'ACH'").collect():
            if None in (r.SCH_NUMBER, r.DIST_NUMBER, r.SCH_NAME) or r.SCH_NUMBER == "ALL":
                continue
            key = (r.REPORT_YEAR if sheet == 0 else 2024, r.SUBCATEGORY, r.SCH_NUMBER)
            first[key] = min(first.get(key, ((9,),)), ((sheet, r.SRC_FILE, r.SRC_ROW), r.DIST_NUMBER, r.ACH_N_VALID), key=lambda x: x[0])
    true = {}
    for (year, group, school), (_, district, cell) in first.items():
        try:
            value = float("nan") if cell is None else cell.num if cell.num is not None else float(cell.txt)
        except (TypeError, ValueError):
            continue
        if value == value and int(value) >= 0:
            true[year, group, district, school] = int(value)
    assert broken_rules(publish_student_counts(spark, folder, scratch).collect(), true) == []
