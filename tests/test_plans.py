"""Physical plans of every query: no Python evaluation on the data path (but for resampling) and
no window without a partition key (which would run in a single task)."""

import re

import pytest

from ratingsforge.plans import queries

NAMES = sorted(n for n in dir(queries) if not n.startswith("_") and callable(getattr(queries, n))
               and getattr(getattr(queries, n), "__module__", "") == queries.__name__)
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")

RESAMPLED = {"mean_intervals"}  # Spark has no function that draws samples from a list


@pytest.mark.parametrize("name", NAMES)
def test_plan_stays_in_the_jvm_and_windows_are_partitioned(spark, data_root, name, capsys):
    getattr(queries, name)(spark, f"{data_root}/sf0.001").explain(mode="formatted")
    plan = capsys.readouterr().out
    for node in PYTHON_NODES if name not in RESAMPLED else ():
        assert node not in plan, f"{name}: {node}"
    for args in re.findall(r"\(\d+\) Window\n(?:.*\n)*?Arguments: (.*)", plan):
        assert "], [], [" not in args, f"{name}: unpartitioned window"


REDUCING_NODES = ("HashAggregate", "SortAggregate", "ObjectHashAggregate", "WindowGroupLimit")


def _exchanges(plan: str):
    """(node id, partitioning arguments, child node name) of each shuffle."""
    tree, _, details = plan.partition("\n\n")
    lines = tree.splitlines()
    out = []
    for i, line in enumerate(lines):
        m = re.search(r"\+- Exchange \((\d+)\)", line)
        if m and i + 1 < len(lines):
            child = re.search(r"\+- (\w+)", lines[i + 1])
            args = re.search(rf"\({m.group(1)}\) Exchange\n(?:.*\n)*?Arguments: (.*)", details)
            out.append((m.group(1), args.group(1) if args else "", child.group(1) if child else ""))
    return out


@pytest.mark.parametrize("name", NAMES)
def test_district_shuffles_are_reduced_first(spark, data_root, name, capsys):
    """A district may hold a large share of the rows: every shuffle keyed on
    a district code (and nothing finer than a year) moves rows already
    reduced on the map side."""
    getattr(queries, name)(spark, f"{data_root}/sf0.001").explain(mode="formatted")
    plan = capsys.readouterr().out
    for node, args, child in _exchanges(plan):
        keys = re.match(r"hashpartitioning\(([^)]*)\)", args)
        if not keys:
            continue
        cols = [k.split("#")[0].strip() for k in keys.group(1).split(",")[:-1]]
        district = any(c in ("district_code", "DIST_NUMBER") for c in cols)
        finer = any(c in ("school_code", "SCH_NUMBER", "SRC_FILE", "SRC_ROW") for c in cols)
        if district and not finer:
            assert child in REDUCING_NODES, f"{name}: exchange {node} on {cols} above {child}"


REDUCED_BY_HASHING = ("dim_school", "school_performance", "fact_subgroup", "equity_gaps", "subgroup_gap_trend", "school_versions")


@pytest.mark.parametrize("name", REDUCED_BY_HASHING)
def test_detail_rows_are_not_sorted(spark, data_root, name, capsys):
    """The many rows of the detail sheet are reduced without sorting them first."""
    getattr(queries, name)(spark, f"{data_root}/sf0.001").explain()
    lines = capsys.readouterr().out.splitlines()
    scans = [i for i, line in enumerate(lines) if "FileScan" in line and "CHARTER_YN" in line or "FileScan" in line and "SUBCATEGORY" in line]
    assert scans
    for i in scans:
        above = next(line for line in reversed(lines[:i]) if "Aggregate" in line or " Sort " in line)
        assert "HashAggregate" in above, above
