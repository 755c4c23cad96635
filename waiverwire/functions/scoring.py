"""Scoring expressions: 0-100 scaling, blending, gaps and labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Weights of the replacement level: the four best free agents at a position.
BASELINE_WEIGHTS = (0.5, 0.25, 0.125, 0.125)
# Expert and market weights of the blended value.
EXPERT_WEIGHT = 2
MARKET_WEIGHT = 1
# Season rank given to players missing from the season ranking.
UNRANKED = 300


def minmax_score(value: Column, lo: Column, hi: Column) -> Column:
    """Integer 0-100 score of ``value`` between ``lo`` and ``hi``.

    Computed in doubles as ``trunc((v*s + (0 - lo*s)) * 100)`` with
    ``s = 1/(hi-lo)``; this operation order is what stored scores follow, so the
    maximum can land on 99. A constant board scores 0 throughout.
    """
    v = value.cast("double")
    lo_d = lo.cast("double")
    scale = F.lit(1.0) / (hi.cast("double") - lo_d)
    offset = F.lit(0.0) - lo_d * scale
    return F.when(hi == lo, F.lit(0)).otherwise(((v * scale + offset) * F.lit(100.0)).cast("int"))


def with_minmax_score(df: DataFrame, group: list[str], value: str, out: str) -> DataFrame:
    """Add ``out``, the 0-100 score of ``value`` over each group of rows."""
    w = Window.partitionBy(*group)
    return df.withColumn(out, minmax_score(F.col(value), F.min(value).over(w), F.max(value).over(w)))


def blended_value(expert: Column, market: Column,
                  expert_weight: int = EXPERT_WEIGHT, market_weight: int = MARKET_WEIGHT) -> Column:
    """Weighted mean of the two scores, rounded half to even, as an integer."""
    total = float(expert_weight + market_weight)
    mean = (expert.cast("double") * expert_weight + market.cast("double") * market_weight) / total
    return F.bround(mean, 0).cast("int")


def gap_pct(expert: Column, market: Column) -> Column:
    """Percentage gap of expert over market score; null when market is 0."""
    return F.when(market != 0, (expert - market).cast("double") / market.cast("double") * 100.0)


def gap_label(g: Column) -> Column:
    """'+' or '-' and the truncated magnitude of a gap; a null gap reads '+0'."""
    v = F.coalesce(g.cast("double"), F.lit(0.0))
    sign = F.when(v >= 0, F.lit("+")).otherwise(F.lit("-"))
    return F.concat(sign, F.abs(v).cast("long").cast("string"))


def gap_colour(g: Column) -> Column:
    return F.when(g >= 0, F.lit("green")).otherwise(F.lit("red"))


def round_tenth(x: Column) -> Column:
    """Round to one decimal, exact halves to even."""
    return F.bround(x, 1)
