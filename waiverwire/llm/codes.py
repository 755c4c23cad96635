"""Compressing vectors to short codes: each part of a vector becomes the number of its nearest codebook entry.

Codebooks are learned in rounds of assigning all parts and moving each entry to the mean
of its parts. Between rounds a part keeps its few closest entries with ordered lower
bounds on their distances, one outer bound for all others, and an upper bound on the
distance to its own entry. When entries move, the bounds move with them. Most parts then
need no distance at all; the others are settled with whole numbers, so that results are
exact. How many entries are kept shrinks to what the rounds need.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import sha256
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waiverwire.steps import Steps
from waiverwire.session import materialize, ship_package

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096
#: At most one part in so many may have needed more entries than are kept for the next round.
SPARED = 100


def _down(x: np.ndarray) -> np.ndarray:
    return np.nextafter(x.astype(np.float32), np.float32(-np.inf))


def _up(x: np.ndarray) -> np.ndarray:
    return np.nextafter(x.astype(np.float32), np.float32(np.inf))


def distances(numbers: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances of each row to each entry; ``entries`` may also hold other ones for each row."""
    return np.square(numbers[:, None] - entries).sum(axis=2)


@dataclass
class Bounds:
    """For parts in the same position: the closest entries, lower bounds on their distances in ascending order with the
    outer bound last, and an upper bound for the first entry, which is the part's own."""

    near: np.ndarray
    lower: np.ndarray
    upper: np.ndarray

    def keep(self, kept: int) -> None:
        """Forget all but the ``kept`` closest entries. The first forgotten one's bound becomes the outer bound."""
        self.near, self.lower = self.near[:, :kept], self.lower[:, :kept + 1]

    def move(self, moved: np.ndarray) -> None:
        """Widen the bounds by the distances that the entries have moved."""
        self.upper = _up(self.upper + moved[self.near[:, 0]])
        lower = self.lower - np.c_[moved[self.near], np.full(len(self.near), moved.max())]
        self.lower = _down(np.minimum.accumulate(lower[:, ::-1], axis=1)[:, ::-1])

    def settle(self, numbers: np.ndarray, entries: np.ndarray) -> np.ndarray:
        """Find each part's nearest entry, ties to the lower number. Returns among how many of the closest it had to be."""
        kept = self.near.shape[1]
        apart = self.upper[:, None] < self.lower[:, 1:]
        needed = np.where(apart.any(axis=1), apart.argmax(axis=1) + 1, len(entries))
        for n in range(2, kept + 1):
            self._compare(np.flatnonzero(needed == n), n, numbers, entries)
        rows = np.flatnonzero(needed > kept)
        if len(rows):
            found = distances(numbers[rows], entries)
            order = np.argsort(found, axis=1, kind="stable")
            root = np.sqrt(np.take_along_axis(found, order, axis=1).astype(float))
            self.near[rows] = order[:, :kept]
            self.lower[rows] = _down(np.c_[root, np.full(len(rows), np.inf)][:, :kept + 1])
            self.upper[rows] = _up(root[:, 0])
        return needed

    def _compare(self, rows, n, numbers, entries):
        """Put the ``n`` closest entries of some parts into order by their exact distances."""
        near = np.sort(self.near[rows, :n], axis=1)
        found = distances(numbers[rows], entries[near])
        order = np.argsort(found, axis=1, kind="stable")
        root = np.sqrt(np.take_along_axis(found, order, axis=1).astype(float))
        self.near[rows, :n] = np.take_along_axis(near, order, axis=1)
        # An entry further out may be closer than one of these, so their bounds end at its bound.
        self.lower[rows, :n] = np.minimum(_down(root), self.lower[rows, n][:, None])
        self.upper[rows] = _up(root[:, 0])


def _usable(vectors: DataFrame, carried: list[str]) -> tuple[DataFrame, int]:
    """Rows whose vector has only finite components and the most common length, and that length."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>"), *carried).where(finite & (F.size("embedding") > 0))
    common = rows.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size = common["size"] if common else 0
    return rows.where(F.size("embedding") == size), size


def whole_numbers(values: np.ndarray, size: int, parts: int = PARTS) -> np.ndarray:
    """Vectors in a row as an array (vector, part, place) of scaled whole numbers.

    Zeros fill a vector up to a length that can be cut into parts. Numbers so large that sums of squares would not
    fit are cut to the largest that do; for 64 components that concerns those beyond 20,000.
    """
    width = -(-size // parts)
    most = isqrt((1 << 56) // max(width, 1))
    numbers = np.clip(np.floor(SCALE * values.reshape(-1, size)), -most, most).astype(np.int64)
    return np.pad(numbers, ((0, 0), (0, width * parts - size))).reshape(-1, parts, width)


def _fixed(column, kind, *shape) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(-1, *shape).copy()


def _packed(values: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in values], pa.binary())


def compress(vectors: DataFrame, carried: list[str] | None = None, parts: int = PARTS, entries: int = ENTRIES,
             rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """(vec_id, code, error, and the columns ``carried``) for each usable row of ``vectors``, and the codebooks.

    ``code`` has one byte for each part, ``error`` is the squared distance between the scaled vector and the
    entries it is coded as. Codebooks are an array (part, entry, place) of whole numbers; they start as the vectors with
    the smallest ids. Left out are vectors that are null, empty, of an uncommon length, or with components that are null
    or not finite. Repeated rows count as often as they occur.
    """
    carried, spark = carried or [], vectors.sparkSession
    ship_package(spark)
    rows, size = _usable(vectors, carried)
    width = -(-size // parts)
    first = rows.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(entries).select("embedding").collect()
    books = whole_numbers(np.array([r.embedding for r in first]), size, parts).transpose(1, 0, 2) if first else np.zeros((parts, 0, 0), np.int64)
    types = dict(rows.dtypes)
    own = ", ".join(f"`{c}` {types[c]}" for c in ["vec_id", *carried])
    if not first:
        return spark.createDataFrame([], f"{own}, code binary, error long"), books

    steps, kept, moved = Steps(spark), max(1, len(first) // 4), None
    state = rows.select("vec_id", *carried, "embedding")
    for number in range(rounds + 1):
        last = number == rounds
        state = steps.store(_assign(state, own, books, moved, kept, last), f"vector-codes-{number}")
        if number:
            steps.drop(f"vector-codes-{number - 1}")
        if last:
            break
        sums, needs = _totals(state, parts, len(first), width)
        counts = sums[:, :, -1:]
        means = np.where(counts > 0, sums[:, :, :-1] // np.maximum(counts, 1), books)
        moved = np.nextafter(np.sqrt(np.square(means - books).sum(axis=2).astype(float)), np.inf)
        books = means
        if number:  # the first round compares with all entries
            enough = np.flatnonzero(np.cumsum(needs) * SPARED >= needs.sum() * (SPARED - 1))[0] + 1
            kept = max(1, len(first) // 8, min(kept, int(enough)))
    return state.where("code is not null").select("vec_id", "code", "error", *carried), books


def _assign(state: DataFrame, own: str, books: np.ndarray, moved: np.ndarray | None, kept: int, last: bool) -> DataFrame:
    """One round: ``state`` with new bounds, and for each task a row with its ``tally``; in the last round codes and errors.

    A tally has, for each part and entry, the sum of the numbers assigned to it and their count, and then how many
    parts needed how many of the closest entries.
    """
    parts, entries, width = books.shape
    names = [c for c in state.columns if c not in ("embedding", "numbers", "near", "lower", "upper", "tally")]

    def read(batch):
        if moved is None:
            values = batch["embedding"].flatten().to_numpy(zero_copy_only=False)
            numbers = whole_numbers(values, len(values) // max(1, batch.num_rows) or 1, parts)
            n = len(numbers)
            return numbers, [Bounds(np.zeros((n, kept), np.uint8), np.full((n, kept + 1), -np.inf, np.float32), np.full(n, np.inf, np.float32))
                             for _ in range(parts)]
        numbers = _fixed(batch["numbers"], np.int32, parts, width).astype(np.int64)
        n = len(numbers)
        near = np.frombuffer(b"".join(batch["near"].to_pylist()), np.uint8).reshape(n, parts, -1)
        lower, upper = _fixed(batch["lower"], np.float32, parts, near.shape[2] + 1), _fixed(batch["upper"], np.float32, parts)
        bounds = [Bounds(near[:, p].copy(), lower[:, p], upper[:, p]) for p in range(parts)]
        for p, b in enumerate(bounds):
            b.keep(kept)
            b.move(moved[p])
        return numbers, bounds

    def run(batches):
        sums, needs, kinds = np.zeros((parts, entries, width + 1), np.int64), np.zeros(entries, np.int64), None
        for batch in batches:
            if not batch.num_rows:
                continue
            kinds, (numbers, bounds) = [batch.schema.field(c).type for c in names], read(batch)
            error = np.zeros(len(numbers), np.int64)
            for p, b in enumerate(bounds):
                needs += np.bincount(b.settle(numbers[:, p], books[p]) - 1, minlength=entries)
                if last:
                    error += np.square(numbers[:, p] - books[p][b.near[:, 0]]).sum(axis=1)
                else:
                    chosen = (b.near[:, 0] == np.arange(entries)[:, None]).astype(np.int64)
                    sums[p] += np.c_[chosen @ numbers[:, p], chosen.sum(axis=1)]
            if last:
                columns = [_packed(np.stack([b.near[:, 0] for b in bounds], axis=1)), pa.array(error)]
            else:
                columns = [_packed(numbers.astype(np.int32)), *[_packed(np.stack([getattr(b, x) for b in bounds], axis=1)) for x in ("near", "lower", "upper")],
                           pa.nulls(len(numbers), pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([*[batch[c] for c in names], *columns], names=[*names, *made])
        if kinds and not last:
            tally = pa.array([np.concatenate([sums.ravel(), needs])], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([*[pa.nulls(1, k) for k in kinds], *[pa.nulls(1, pa.binary())] * 4, tally], names=[*names, *made])

    made = ["code", "error"] if last else ["numbers", "near", "lower", "upper", "tally"]
    new = "code binary, error long" if last else "numbers binary, near binary, lower binary, upper binary, tally array<long>"
    rows = state if moved is None else state.where("tally is null").drop("tally")
    return rows.mapInArrow(run, f"{own}, {new}")


def _totals(state: DataFrame, parts: int, entries: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The sum of all tasks' tallies. Its size depends on the codebooks alone."""
    places = state.where("tally is not null").select(F.posexplode("tally").alias("place", "n")).groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(parts * entries * (width + 1) + entries, np.int64)
    total[places["place"].to_numpy()] = places["n"].to_numpy()
    return total[:-entries].reshape(parts, entries, width + 1), total[-entries:]


def compress_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding's code and error, the error of all embeddings with its label, and a digest of the codebooks."""
    coded, books = compress(spark.read.parquet(f"{data_dir}/embeddings.parquet"), carried=["label"])
    by_label = materialize(coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error")), "label-errors")
    digest = sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
