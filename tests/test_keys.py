"""Every loaded table has one row per key, also on tables with nulls,
copied rows and repeated keys."""

import pytest
from pyspark.sql import functions as F

from ratingsforge.plans import queries

KEYS = {
    "dim_district": ["district_code"],
    "dim_school": ["school_code"],
    "school_totals": ["school_code"],
    "fact_performance": ["school_code", "academic_year"],
    "fact_district_performance": ["district_code", "academic_year"],
    "fact_subgroup": ["school_code", "academic_year", "indicator", "subgroup"],
    "school_history": ["school_code", "district_code", "academic_year"],
    "district_history": ["district_code", "academic_year"],
    "fact_ratings_over_time": ["entity_type", "district_code", "school_code", "academic_year"],
    "fact_anomaly": ["school_code", "district_code", "indicator", "year_to"],
    "equity_gaps": ["school_code", "academic_year"],
    "accountability_clock": ["school_code", "academic_year"],
}


@pytest.mark.parametrize("name", sorted(KEYS))
def test_one_row_per_key(spark, data_root, name):
    df = getattr(queries, name)(spark, f"{data_root}/odd")
    repeated = df.groupBy(*KEYS[name]).count().filter(F.col("count") > 1)
    assert repeated.count() == 0, repeated.limit(3).collect()
