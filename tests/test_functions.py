"""Row-level expressions on small hand-made cells, including odd ones."""


import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratingsforge.functions import (
    achievement_without_growth,
    anomaly_direction,
    anomaly_flag,
    growth_bright_spot,
    pad_code,
    parse_number,
    parse_percent,
    parse_score,
    round_half_away,
    share_to_percent,
    small_n_flag,
    tier_label,
    tier_label_coarse,
    tier_rank,
    tier_rank_nullable,
)
from ratingsforge.sources.sheets import CELL

CELL_SCHEMA = T.StructType([T.StructField("i", T.IntegerType()), T.StructField("c", CELL)])


def _cells(spark, cells):
    rows = [(i, None if c is None else ({"num": c, "txt": None} if isinstance(c, float) else {"num": None, "txt": c}))
            for i, c in enumerate(cells)]
    return spark.createDataFrame(rows, CELL_SCHEMA)


def _eval(spark, cells, fn):
    df = _cells(spark, cells).select("i", fn(F.col("c")).alias("v")).orderBy("i")
    return [r.v for r in df.collect()]


def test_parse_percent_text_and_numbers(spark):
    got = _eval(spark, [" 45% ", "0.45", "1%", "1.5", "-2", "\t45.2 % ", 0.45, 45.0], parse_percent)
    assert got == pytest.approx([45.0, 45.0, 100.0, 1.5, -200.0, 45.2, 0.45, 45.0])


def test_parse_percent_junk_is_null(spark):
    got = _eval(spark, [None, "-", "", "  ", "abc", "1d", "nan", "1e3", "n<16", "*", float("nan")], parse_percent)
    assert got == [None] * 11


def test_parse_number(spark):
    got = _eval(spark, ["12.5", " 7 ", "45%", "1,200", "-", "", "1f", 3.0, float("nan"), None], parse_number)
    assert got == [12.5, 7.0, None, None, None, None, None, 3.0, None, None]


def test_parse_score_scales_typed_fractions_only(spark):
    got = _eval(spark, [0.5, 1.0, 58.2, "0.5", "58.2", "-"], parse_score)
    assert got[:5] == pytest.approx([50.0, 100.0, 58.2, 0.5, 58.2])
    assert got[5] is None


def test_small_n_flag(spark):
    df = spark.createDataFrame([(19,), (20,), (None,)], "n bigint")
    assert [r.f for r in df.select(small_n_flag("n").alias("f")).collect()] == [1, 0, 1]


RATINGS = [
    "priority improvement plan", "Insufficient State Data", None, "Accredited",
    "Turnaround Plan ", "Accredited with Priority Improvement Plan", "Improvement Plan",
    "Performance Plan - Low Participation", "PERFORMANCE PLAN",
]


def test_tiers(spark):
    df = spark.createDataFrame([(i, r) for i, r in enumerate(RATINGS)], "i int, r string")
    rows = df.select(
        tier_label("r").alias("a"), tier_label_coarse("r").alias("b"),
        tier_rank("r").alias("c"), tier_rank_nullable("r").alias("d"),
    ).collect()
    got = [tuple(r) for r in rows]
    assert got == [
        ("Priority Improvement", "Priority Improvement", 2, 2),
        ("Insufficient Data", "Other/Insufficient", 0, 0),
        ("Other", "Other/Insufficient", 0, None),
        ("Other", "Other/Insufficient", 0, None),
        ("Turnaround", "Turnaround", 1, 1),
        ("Priority Improvement", "Priority Improvement", 2, 2),
        ("Improvement", "Improvement", 3, 3),
        ("Performance", "Performance", 4, 4),
        ("Performance", "Performance", 4, 4),
    ]


def test_growth_flags(spark):
    df = spark.createDataFrame([(56.0, 39.0), (55.0, 39.0), (39.0, 61.0), (None, 61.0)], "m double, p double")
    got = [tuple(r) for r in df.select(growth_bright_spot("m", "p"), achievement_without_growth("m", "p")).collect()]
    assert got == [(1, 0), (0, 0), (0, 1), (0, 0)]


def test_anomaly_flag_and_direction(spark):
    df = spark.createDataFrame([(2.0, 5.0), (-2.0, -1.0), (2.5, 0.0), (1.99, 9.0), (None, 3.0)], "z double, c double")
    out = df.select(anomaly_flag("z").alias("f"), "c").select("f", anomaly_direction("f", "c").alias("d"))
    assert [tuple(r) for r in out.collect()] == [(1, "spike"), (1, "drop"), (1, "drop"), (0, ""), (0, "")]


def test_round_half_away_and_shares(spark):
    df = spark.createDataFrame([(12.25,), (-12.25,), (0.1234,), (0.5555,), (None,)], "x double")
    got = [tuple(r) for r in df.select(round_half_away("x"), share_to_percent("x")).collect()]
    assert got[0][0] == 12.3 and got[1][0] == -12.3
    assert got[2][1] == 12.3 and got[3][1] == 55.6
    assert got[4] == (None, None)


def test_pad_code_keeps_long_codes(spark):
    df = spark.createDataFrame([("417",), ("0000417",), ("123456789",), (None,)], "c string")
    assert [r.p for r in df.select(pad_code("c", 7).alias("p")).collect()] == ["0000417", "0000417", "123456789", None]


def test_nan_never_flags(spark):
    df = spark.createDataFrame([(float("nan"),)], "z double")
    assert df.select(anomaly_flag("z").alias("f")).first().f == 0
