"""Ranking the rows of a table by whole-number keys with a distributed radix sort.

The sort goes from the least significant digit of the keys to the most significant. Each
pass is a stable counting sort: blocks of rows count their digits, running totals over
all blocks say where each block's rows with a digit begin, and each row gets its new
place. Places are dense, so all blocks of the next pass have the same size, however
often a key repeats. No task or driver ever holds more than a block or a digit's totals.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waiverwire.steps import Steps

DIGIT_BITS = 11
#: A block has at most so many rows, and small tables are dealt to so many blocks.
BLOCK_ROWS, LEAST_BLOCKS = 1 << 16, 64
SIGN = -(1 << 63)


def _digits(low: int, high: int) -> list[int]:
    """The shifts of the digits in which keys from ``low`` to ``high`` can differ, least significant first."""
    return list(range(0, ((low + SIGN) ^ (high + SIGN)).bit_length(), DIGIT_BITS))


def _counting_sort(_, rows: pa.Table, begins: pa.Table) -> pa.Table:
    """New places for the rows of a block: those with an equal digit stay in the order of their old places."""
    rows = rows.take(np.argsort(rows["place"].to_numpy(), kind="stable"))
    digit = rows["digit"].to_numpy().astype(np.uint16)
    order = np.argsort(digit, kind="stable")  # a counting sort, for numbers this short
    first = np.flatnonzero(np.r_[True, np.diff(digit[order]) != 0]) if len(order) else order
    begin = np.zeros(1 << DIGIT_BITS, np.int64)
    begin[begins["digit"].to_numpy()] = begins["begin"].to_numpy()
    place = np.arange(len(order)) - np.repeat(first, np.diff(np.r_[first, len(order)])) + begin[digit[order]]
    return rows.take(order).drop_columns(["block", "digit", "place"]).append_column("place", pa.array(place, pa.int64()))


def radix_sort(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` with ``place``: each row's number from 0 in ascending order of the long columns ``keys``.

    Rows that are equal in all keys follow each other in any order. Keys must not be null, and the
    names ``block``, ``digit`` and ``place`` must be free.
    """
    steps = Steps(rows.sparkSession)
    state = steps.store(rows.withColumn("place", F.monotonically_increasing_id()), "radix-0")
    found = state.agg(F.count("*").alias("n"), *[f(k).alias(f"{f.__name__}_{k}") for k in keys for f in (F.min, F.max)]).first()
    if not found["n"]:
        return state
    size = max(1, min(BLOCK_ROWS, -(-found["n"] // LEAST_BLOCKS)))
    block = F.pmod(F.xxhash64("place"), F.lit(-(-found["n"] // size)))
    passes = [(k, shift) for k in reversed(keys) for shift in _digits(found[f"min_{k}"], found[f"max_{k}"])]
    for number, (key, shift) in enumerate(passes or [(keys[0], 0)], start=1):
        # With the sign bit turned over, negative numbers come before the others.
        digit = F.shiftrightunsigned(F.col(key).bitwiseXOR(F.lit(SIGN)), shift).bitwiseAND((1 << DIGIT_BITS) - 1).cast("int")
        dealt = state.withColumn("block", block).withColumn("digit", digit)
        counts = steps.store(dealt.groupBy("digit", "block").agg(F.count("*").alias("n")), f"radix-counts-{number}")
        totals = sorted(counts.groupBy("digit").agg(F.sum("n")).collect())  # one row for each value of a digit at most
        smaller = rows.sparkSession.createDataFrame(
            list(zip([d for d, _ in totals], np.cumsum([0, *[n for _, n in totals]]).tolist())), "digit int, smaller long")
        earlier = F.coalesce(F.sum("n").over(Window.partitionBy("digit").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        begins = counts.withColumn("earlier", earlier).join(F.broadcast(smaller), "digit").select(
            "block", "digit", (F.col("smaller") + F.col("earlier")).alias("begin"))
        placed = dealt.groupBy("block").cogroup(begins.groupBy("block")).applyInArrow(_counting_sort, state.schema)
        state = steps.store(placed, f"radix-{number}")
        steps.drop(f"radix-{number - 1}", f"radix-counts-{number}")
        block = F.floor(F.col("place") / size)
    return state
