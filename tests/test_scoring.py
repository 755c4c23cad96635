"""Scaling, blending, gaps, labels and rounding."""

from pyspark.sql import functions as F

from waiverwire.functions.scoring import blended_value, gap_colour, gap_label, gap_pct, minmax_score, round_tenth


def test_minmax_follows_stored_float_order(spark):
    df = spark.createDataFrame([(55, 55, 9999), (9999, 55, 9999), (25, 25, 9999), (9999, 25, 9999), (7, 7, 7)],
                               "v int, lo int, hi int")
    got = [r.s for r in df.select(minmax_score(F.col("v"), F.col("lo"), F.col("hi")).alias("s")).collect()]
    assert got == [0, 99, 0, 100, 0]


def test_blend_and_gap(spark):
    df = spark.createDataFrame([(90, 60), (10, 0), (0, 0), (55, 56)], "e int, m int")
    out = df.select(blended_value(F.col("e"), F.col("m")).alias("v"), gap_pct(F.col("e"), F.col("m")).alias("p"))
    rows = out.collect()
    assert [r.v for r in rows] == [80, 7, 0, 55]
    assert rows[1].p is None and rows[2].p is None


def test_gap_label(spark):
    df = spark.createDataFrame([(12.7,), (-0.4,), (None,), (-33.9,), (0.0,)], "g double")
    rows = df.select(gap_label(F.col("g")).alias("l"), F.coalesce(gap_colour(F.col("g")), F.lit("red")).alias("c")).collect()
    assert [(r.l, r.c) for r in rows] == [("+12", "green"), ("-0", "red"), ("+0", "red"), ("-33", "red"), ("+0", "green")]


def test_tenths_round_half_to_even(spark):
    df = spark.createDataFrame([(0.25,), (-0.25,), (0.75,), (1.8,)], "x double")
    assert [r.y for r in df.select(round_tenth(F.col("x")).alias("y")).collect()] == [0.2, -0.2, 0.8, 1.8]
