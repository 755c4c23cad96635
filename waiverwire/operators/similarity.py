"""Name similarity scoring and the thresholded similarity join.

score(a, b) = max(ratio(key(a), key(b)), ratio(key(strip(a)), key(strip(b))))
where ratio is 100 * 2 * LCS / (total length), rounded half to even.

The join works on distinct keys, of which names have far fewer than spellings, and
never forms the product of the two sets. Equal keys score 100 by an equi-join. For a
threshold t, two other
keys of lengths la and lb can score at least t only if their insert/delete
distance is at most k = floor((201 - 2t)(la + lb) / 200). Cutting the left key
into k + 1 segments, one segment must then appear unchanged in the right key,
shifted by at most k places (the pigeonhole filter of Pass-Join, Li et al.,
PVLDB 2011). Both sides emit (la, lb, segment number, text) rows and are
equi-joined on them; survivors are checked with Spark's bounded ``levenshtein``
(a lower bound of the insert/delete distance) and only then scored exactly in an
Arrow-batched pandas function. Scored keys are joined back to the names that have them.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from waiverwire.functions.names import name_key, ratio, strip_suffix
from waiverwire.session import materialize, ship_package

MATCH_THRESHOLD = 90


@pandas_udf(T.IntegerType())
def _pair_score(ka: pd.Series, kb: pd.Series, sa: pd.Series, sb: pd.Series) -> pd.Series:
    out = [max(ratio(a, b), ratio(c, d)) for a, b, c, d in zip(ka, kb, sa, sb)]
    return pd.Series(out, dtype="int32")


@pandas_udf(T.IntegerType())
def _key_ratio(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([*map(ratio, a, b)], dtype="int32")


def pair_score(ka: Column, kb: Column, sa: Column, sb: Column) -> Column:
    """Similarity of two names given their raw and stripped keys."""
    return _pair_score(ka, kb, sa, sb)


def with_keys(df: DataFrame, name: str, prefix: str) -> DataFrame:
    """Add ``<prefix>_key`` and ``<prefix>_skey``: the keys of the name and its stripped form."""
    return df.withColumn(f"{prefix}_key", name_key(F.col(name))).withColumn(
        f"{prefix}_skey", name_key(strip_suffix(F.col(name))))


def score_columns(df: DataFrame, left: str, right: str, out: str = "score") -> DataFrame:
    """Score the name pairs of ``df`` (columns ``left`` and ``right``)."""
    ship_package(df.sparkSession)
    keyed = with_keys(with_keys(df, left, "_l"), right, "_r")
    return keyed.withColumn(out, pair_score(F.col("_l_key"), F.col("_r_key"), F.col("_l_skey"), F.col("_r_skey"))
                            ).drop("_l_key", "_r_key", "_l_skey", "_r_skey")


def all_pair_scores(left: DataFrame, right: DataFrame) -> DataFrame:
    """Scores of every (left name, right name) pair of two small name sets.

    Both sides must be bounded (for example one crawl's board each); the result
    has |left| x |right| rows by definition.
    """
    l = left.select(F.col("name").alias("left_name")).distinct()
    r = right.select(F.col("name").alias("right_name")).distinct()
    return score_columns(l.crossJoin(r), "left_name", "right_name")


# ---------------------------------------------------------------- blocked join

def _slack(threshold: int) -> float:
    return (201 - 2 * threshold) / 200.0


def _max_edits(la: Column, lb: Column, threshold: int) -> Column:
    return F.floor((la + lb) * F.lit(201 - 2 * threshold) / F.lit(200)).cast("int")


def keys_of(names: DataFrame) -> DataFrame:
    """(name, variant, key) of distinct names: variant 0 is the name's key, 1 that of its stripped form. Empty keys are left out."""
    keyed = with_keys(names.select("name").filter(F.col("name").isNotNull()).distinct(), "name", "_n")
    both = F.posexplode(F.array("_n_key", "_n_skey")).alias("variant", "key")
    return keyed.select("name", both).filter(F.col("key") != "")


def _other_lengths(length: Column, threshold: int) -> Column:
    c = _slack(threshold)
    lo = F.greatest(F.lit(1), F.floor(length * F.lit((1 - c) / (1 + c))).cast("int") - 1)
    hi = F.ceil(length * F.lit((1 + c) / (1 - c))).cast("int") + 1
    return F.sequence(lo, hi)


def _cut(keys: DataFrame, own: str, other: str, threshold: int) -> DataFrame:
    """The segments that the left keys of length ``la`` are cut into, for each length ``lb`` a similar right key may have.

    ``own`` and ``other`` say which of the two the keys given are. Adds the edits allowed (k), and number, start and
    size of each segment. Too short a left key has one empty segment, number -1.
    """
    rows = keys.withColumn(own, F.length("key")).withColumn(other, F.explode(_other_lengths(F.col(own), threshold)))
    rows = rows.withColumn("k", _max_edits(F.col("la"), F.col("lb"), threshold)).filter(F.abs(F.col("la") - F.col("lb")) <= F.col("k"))
    base = F.floor(F.col("la") / (F.col("k") + 1)).cast("int")
    shorter = (F.col("k") + 1) * (base + 1) - F.col("la")  # so many segments come first; the rest are one character longer
    i = F.col("i")
    return rows.withColumn("i", F.explode(F.when(F.col("k") < F.col("la"), F.sequence(F.lit(0), F.col("k"))).otherwise(F.array(F.lit(-1))))).withColumn(
        "start", F.when(i < 0, 0).otherwise(i * base + F.greatest(F.lit(0), i - shorter))).withColumn(
        "size", F.when(i < 0, 0).otherwise(base + (i >= shorter).cast("int")))


def _left_segments(keys: DataFrame, threshold: int) -> DataFrame:
    return _cut(keys, "la", "lb", threshold).select(
        F.col("key").alias("left_key"), "la", "lb", "i", F.substring(F.col("key"), F.col("start") + 1, F.col("size")).alias("seg"))


def _right_substrings(keys: DataFrame, threshold: int) -> DataFrame:
    rows = _cut(keys, "lb", "la", threshold)
    lo = F.greatest(F.lit(0), F.col("start") - F.col("k"))
    hi = F.least(F.col("lb") - F.col("size"), F.col("start") + F.col("k"))
    places = F.when(F.col("i") < 0, F.array(F.lit(0))).when(hi >= lo, F.sequence(lo, hi))
    rows = rows.withColumn("p", F.explode(places))
    shift = F.col("p") - F.col("start")
    # Edits before the segment move it by |shift|; edits after it make up the
    # rest of the length difference. Together they cannot exceed k.
    rows = rows.filter((F.col("i") < 0) | (F.abs(shift) + F.abs((F.col("lb") - F.col("la")) - shift) <= F.col("k")))
    return rows.select(F.col("key").alias("right_key"), "la", "lb", "i", F.substring(F.col("key"), F.col("p") + 1, F.col("size")).alias("seg"))


def similar_keys(left: DataFrame, right: DataFrame, threshold: int = MATCH_THRESHOLD) -> DataFrame:
    """All (left_key, right_key, score) with score >= threshold of two sets of distinct, non-empty keys (column ``key``)."""
    if not 50 < threshold <= 100:
        raise ValueError("the blocked join supports thresholds above 50")
    ship_package(left.sparkSession)
    equal = left.select("key").join(right.select("key"), "key").select(
        F.col("key").alias("left_key"), F.col("key").alias("right_key"), F.lit(100).alias("score"))
    met = _left_segments(left, threshold).join(_right_substrings(right, threshold), ["la", "lb", "i", "seg"]).filter("left_key != right_key")
    edits = _max_edits(F.length("left_key"), F.length("right_key"), threshold)
    near = met.select("left_key", "right_key").distinct().filter(F.call_function("levenshtein", F.col("left_key"), F.col("right_key"), edits) >= 0)
    scored = near.withColumn("score", _key_ratio("left_key", "right_key")).filter(F.col("score") >= threshold)
    return equal.unionByName(scored)


def similar_pairs(left: DataFrame, right: DataFrame, threshold: int = MATCH_THRESHOLD) -> DataFrame:
    """All (left_name, right_name, score) with score >= threshold, without a cross product.

    ``left`` and ``right`` hold a ``name`` column; duplicates are fine. Exact:
    the blocking keeps every pair that can reach the threshold.
    """
    # Both are read several times below, and may come from a large table.
    l, r = materialize(keys_of(left), "left-keys"), materialize(keys_of(right), "right-keys")
    scored = similar_keys(l.select("key").distinct(), r.select("key").distinct(), threshold)
    found = (l.withColumnsRenamed({"name": "left_name", "key": "left_key"}).join(scored, "left_key")
             .join(r.withColumnsRenamed({"name": "right_name", "key": "right_key"}), ["right_key", "variant"]))
    return found.groupBy("left_name", "right_name").agg(F.max("score").alias("score"))
