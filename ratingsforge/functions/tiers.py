"""Rating text -> tier labels, ranks and the other row-level flags.

Published ratings come in many spellings ("Priority Improvement Plan ",
"priority improvement plan", "Accredited with Priority Improvement Plan").
Tiers are found by a substring test that ignores ASCII case, first match
wins in the order below.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Substrings tested in this order, with the tier label each one yields.
TIER_PATTERNS = (
    ("turnaround", "Turnaround"),
    ("priority improvement", "Priority Improvement"),
    ("improvement", "Improvement"),
    ("performance", "Performance"),
    ("insufficient", "Insufficient Data"),
)
# Rank of the four plan tiers: 1 is the most serious.
TIER_RANKS = {"Turnaround": 1, "Priority Improvement": 2, "Improvement": 3, "Performance": 4}
OTHER_LABEL = "Other"
COARSE_OTHER = "Other/Insufficient"
COARSE_TIERS = ("Turnaround", "Priority Improvement", "Improvement", "Performance")

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ascii_lower(c: Column | str) -> Column:
    """Lower-case ASCII letters only, leaving every other character alone."""
    return F.translate(_col(c), _UPPER, _LOWER)


def _contains(rating: Column, needle: str) -> Column:
    return ascii_lower(rating).contains(needle)


def tier_label(rating: Column | str) -> Column:
    """Turnaround / Priority Improvement / Improvement / Performance /
    Insufficient Data, else (or NULL) Other."""
    r = _col(rating)
    out = None
    for needle, label in TIER_PATTERNS:
        cond = _contains(r, needle)
        out = F.when(cond, label) if out is None else out.when(cond, label)
    return out.otherwise(OTHER_LABEL)


def tier_label_coarse(rating: Column | str) -> Column:
    """The four plan tiers; everything else (or NULL) is Other/Insufficient."""
    r = _col(rating)
    out = None
    for needle, label in TIER_PATTERNS[:4]:
        cond = _contains(r, needle)
        out = F.when(cond, label) if out is None else out.when(cond, label)
    return out.otherwise(COARSE_OTHER)


def tier_rank(rating: Column | str) -> Column:
    """1-4 for Turnaround .. Performance, else (or NULL) 0."""
    r = _col(rating)
    out = None
    for needle, label in TIER_PATTERNS[:4]:
        cond = _contains(r, needle)
        rank = F.lit(TIER_RANKS[label])
        out = F.when(cond, rank) if out is None else out.when(cond, rank)
    return out.otherwise(F.lit(0)).cast("int")


def tier_rank_nullable(rating: Column | str) -> Column:
    """1-4 for the plan tiers, 0 for Insufficient, NULL for anything else."""
    r = _col(rating)
    out = None
    for needle, label in TIER_PATTERNS[:4]:
        cond = _contains(r, needle)
        rank = F.lit(TIER_RANKS[label])
        out = F.when(cond, rank) if out is None else out.when(cond, rank)
    return out.when(_contains(r, "insufficient"), F.lit(0)).cast("int")


def contains_ci(rating: Column | str, needle: str) -> Column:
    """Substring test ignoring ASCII case; NULL rating gives false."""
    return F.coalesce(_contains(_col(rating), needle.lower()), F.lit(False))


def flag(cond: Column) -> Column:
    """A condition as a 0/1 int, NULL counting as 0."""
    return F.coalesce(cond, F.lit(False)).cast("int")


def growth_bright_spot(mgp: Column | str, percentile: Column | str) -> Column:
    """Growth above 55 while achievement percentile is below 40."""
    return flag((_col(mgp) > 55) & (_col(percentile) < 40))


def achievement_without_growth(mgp: Column | str, percentile: Column | str) -> Column:
    """Achievement percentile above 60 while growth is below 40."""
    return flag((_col(percentile) > 60) & (_col(mgp) < 40))


def anomaly_flag(zscore: Column | str, threshold: float = 2.0) -> Column:
    """1 when |z| >= threshold; a NULL z-score is never flagged."""
    z = F.nanvl(_col(zscore).cast("double"), F.lit(None).cast("double"))  # NaN would count as large
    return flag(F.abs(z) >= threshold)


def anomaly_direction(is_anomaly: Column | str, change: Column | str) -> Column:
    """'spike' for flagged rises, 'drop' for flagged non-rises, '' otherwise."""
    return (
        F.when(_col(is_anomaly) == 1, F.when(_col(change) > 0, "spike").otherwise("drop"))
        .otherwise("")
    )
