"""Packing documents into as few fixed-length training sequences as possible.

Linear grouping: the large pieces are sorted and cut into groups of equal
cardinality, every length rounded up to its group's largest. Few sizes remain, so
full configurations of a sequence are found by a knapsack over them and used as
often as the groups allow. Then the actual pieces take the places of the rounded
ones, and the small pieces go to the sequence with the least room that fits.

All of this needs only how many pieces there are of each length, at most one
number per token of a sequence, so the plan is made on the driver in time and
memory that do not depend on the number of documents. Spark then hands every piece
its place by its rank among the pieces of equal length.
"""

from __future__ import annotations

import bisect
import os
from collections import deque

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waiverwire.llm.word_tokens import load_model
from waiverwire.session import materialize, ship_package

MODEL_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_ID = 1
#: Each length's pieces are ranked in so many parts, so that a very common length is not ranked in one task.
RANK_PARTS = 32

PIECES = "doc_id long, piece int, start long, length long, ids binary"
#: Documents are encoded so many at a time, which bounds the ids held at once.
TEXTS_AT_ONCE = 500


def token_pieces(docs: DataFrame, model_path: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Every document's ids and a closing id, cut into pieces of ``capacity`` ids; the last may be shorter.

    A null or empty text has the closing id alone. Repeated rows each get pieces of their own.
    ``ids`` has four bytes for each id, the lowest first.
    """
    ship_package(docs.sparkSession)

    def cut(batches):
        model, end = load_model(model_path), np.array([END_ID], "<u4").tobytes()
        for batch in batches:
            docs, texts = batch["doc_id"].to_pylist(), batch["text"].to_pylist()
            for at in range(0, len(texts), TEXTS_AT_ONCE):
                rows = []
                for doc, data in zip(docs[at:at + TEXTS_AT_ONCE], model.encode_all([t or "" for t in texts[at:at + TEXTS_AT_ONCE]])):
                    data += end
                    for k in range(0, len(data), capacity * 4):
                        part = data[k:k + capacity * 4]
                        rows.append((doc, k // (capacity * 4), k // 4, len(part) // 4, part))
                types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                      names=["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, PIECES)


class Bins:
    """Runs of equal sequences: how many, what each holds, and the room left; ordered by room."""

    def __init__(self):
        self.runs: list[tuple[int, int, int, tuple]] = []  # room, serial, times, ((length, count), ...)
        self.serial = 0

    def add(self, room: int, times: int, held: tuple) -> None:
        if times:
            self.serial += 1
            bisect.insort(self.runs, (room, self.serial, times, held))

    def tightest(self, length: int):
        at = bisect.bisect_left(self.runs, (length,))
        return self.runs.pop(at) if at < len(self.runs) else None


def fullest(sizes: list[int], counts: list[int], room: int) -> dict[int, int]:
    """How many of each size fill ``room`` best, using no more than there are."""
    reach, steps = 1, []
    mask = (1 << (room + 1)) - 1
    for k, size in enumerate(sizes):
        left, many = min(counts[k], room // size), 1
        while left > 0:
            take = min(many, left)
            steps.append((k, take, reach))
            reach |= (reach << (size * take)) & mask
            left, many = left - take, many * 2
        if reach >> room:
            break
    total, chosen = reach.bit_length() - 1, {}
    for k, take, before in reversed(steps):
        if not before >> total & 1:
            total -= sizes[k] * take
            chosen[k] = chosen.get(k, 0) + take
    return chosen


def plan_sequences(histogram: dict[int, int], capacity: int = SEQUENCE_TOKENS, groups: int = 256,
                   small_share: int = 16) -> list[tuple[int, tuple]]:
    """``(times, ((length, count), ...))``: what to put into how many equal sequences.

    ``histogram`` has the number of pieces of each length from 1 to ``capacity``.
    Pieces of at most ``capacity / small_share`` tokens are small.
    """
    large = sorted(((n, c) for n, c in histogram.items() if c and n > capacity // small_share), reverse=True)
    small = sorted(((n, c) for n, c in histogram.items() if c and n <= capacity // small_share), reverse=True)
    share = max(1, -(-sum(c for _, c in large) // groups))
    sizes, counts, members = [], [], []
    for length, count in large:
        while count:
            if not sizes or counts[-1] == share:
                sizes.append(length), counts.append(0), members.append(deque())
            take = min(count, share - counts[-1])
            counts[-1] += take
            members[-1].append([length, take])
            count -= take
    bins = Bins()
    while sizes:
        counts[0] -= 1
        chosen = fullest(sizes, counts, capacity - sizes[0])
        counts[0] += 1
        chosen[0] = chosen.get(0, 0) + 1
        times = min(counts[k] // c for k, c in chosen.items())
        slots = [k for k, c in sorted(chosen.items()) for _ in range(c)]
        for k, c in chosen.items():
            counts[k] -= times * c
        while times:  # the actual pieces take the slots, as long a run of equal ones as there is
            held: dict[int, int] = {}
            fronts: dict[int, list[list[int]]] = {}
            for k in chosen:
                need, front = slots.count(k), []
                for entry in members[k]:
                    take = min(need, entry[1])
                    front.append([entry, take])
                    need -= take
                    if not need:
                        break
                fronts[k] = front
            run = min([times, *(entry[1] // take for front in fronts.values() for entry, take in front)])
            for k, front in fronts.items():
                for entry, take in front:
                    entry[1] -= take * run
                    held[entry[0]] = held.get(entry[0], 0) + take
                members[k] = deque(e for e in members[k] if e[1])
            bins.add(capacity - sum(n * c for n, c in held.items()), run, tuple(held.items()))
            times -= run
        kept = [k for k in range(len(sizes)) if counts[k]]
        sizes, counts, members = ([x[k] for k in kept] for x in (sizes, counts, members))
    for length, count in small:
        while count:
            room, _, times, held = bins.tightest(length) or (capacity, 0, count, ())
            each = min(room // length, count)
            used = min(times, count // each)
            bins.add(room, times - used if held else 0, held)
            bins.add(room - each * length, used, (*held, (length, each)))
            count -= used * each
    return [(times, held) for _, _, times, held in bins.runs]


def place_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces (a stored table) of 1 to ``capacity`` tokens."""
    pieces = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(RANK_PARTS)).cast("int"))
    counts = np.zeros((capacity + 1, RANK_PARTS), np.int64)
    for length, part, count in pieces.groupBy("length", "part").count().collect():  # capacity x parts at most
        counts[length, part] = count
    totals = counts.sum(axis=1)
    before = np.cumsum(counts, axis=1) - counts
    cursor, sequence, rows = np.zeros(capacity + 1, np.int64), 0, []
    for times, held in plan_sequences({n: int(c) for n, c in enumerate(totals) if c}, capacity):
        offset = 0
        for length, count in held:
            rows.append((length, cursor[length], sequence, count, offset))
            cursor[length] += times * count
            offset += length * count
        sequence += times
    first_of = np.cumsum(totals) - totals  # all pieces in one order: by length, then by rank
    table = np.array(sorted(rows), np.int64).reshape(-1, 5)
    begins = first_of[table[:, 0]] + table[:, 1]

    @F.arrow_udf("sequence_id long, offset long")
    def place(length: pa.Array, part: pa.Array, rank: pa.Array) -> pa.Array:
        length, part, rank = (c.to_numpy(zero_copy_only=False).astype(np.int64) for c in (length, part, rank))
        position = first_of[length] + before[length, part] + rank - 1
        at = np.searchsorted(begins, position, side="right") - 1
        within, (_, _, first, count, offset) = position - begins[at], table[at].T
        return pa.StructArray.from_arrays([pa.array(first + within // count), pa.array(offset + within % count * length)], ["sequence_id", "offset"])

    rank = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids"))
    # Only the three numbers go through Python; the ids stay where they are.
    placed = pieces.withColumn("rank", rank).withColumn("place", place("length", "part", "rank"))
    return placed.select("doc_id", "piece", "start", "length", "ids", "place.sequence_id", "place.offset")


def pack(docs: DataFrame, model_path: str | None = None, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece of a document: its token ids, the sequence that holds it and its place there.

    A sequence is the ``ids`` of its pieces joined in the order of ``offset``.
    ``docs`` needs ``doc_id`` and ``text``; other columns are left out. An empty table gives no rows.
    ``model_path`` defaults to the 49k word model in the folder named by TOKENIZER_DIR.
    """
    model_path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    return place_pieces(materialize(token_pieces(docs, model_path, capacity), "token-pieces"), capacity)


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 4,096 tokens, with a checksum of each piece's ids."""
    packed = pack(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
