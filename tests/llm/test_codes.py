"""Vector codes against plain k-means on whole numbers."""

import math
import random
from hashlib import sha256

import numpy as np
import pytest

from waiverwire.llm import codes


def plain_codes(rows, parts=8, entries=16, rounds=6):
    """Every distance of every round, in Python's own integers."""
    kept = [(i, [math.floor(4096 * x) for x in v], label) for i, v, label in rows
            if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    width = len(kept[0][1]) // parts
    cut = [[v[p * width:(p + 1) * width] for p in range(parts)] for _, v, _ in kept]
    start = sorted(range(len(kept)), key=lambda k: kept[k][0])[:entries]
    books = [[cut[k][p] for k in start] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), e) for e, entry in enumerate(book))

    for _ in range(rounds):
        for p in range(parts):
            groups = {}
            for row in cut:
                groups.setdefault(nearest(row[p], books[p])[1], []).append(row[p])
            for e, own in groups.items():
                books[p][e] = [sum(x) // len(own) for x in zip(*own)]
    found = [[nearest(row[p], books[p]) for p in range(parts)] for row in cut]
    errors = [sum(d for d, _ in own) for own in found]
    labels = {}
    for (_, _, label), error in zip(kept, errors):
        labels[label] = labels.get(label, 0) + error
    digest = sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    return sorted((i, "".join(f"{e:02x}" for _, e in own), error, labels[label], digest) for (i, _, label), own, error in zip(kept, found, errors))


def vectors(seed, n, size=32):
    """Clustered vectors with ties, repeated ones and some that can't be used."""
    rng = random.Random(seed)
    centres = [[rng.uniform(-1, 1) for _ in range(size)] for _ in range(12)]
    rows = [(k * 3 + 1, [round(x + rng.gauss(0, 0.2), rng.choice([0, 1, 6])) for x in rng.choice(centres)], rng.choice([None, 1, 2, 2, 2])) for k in range(n)]
    rows += [(10_000 + k, [0.5] * size, 2) for k in range(n // 3)]
    return rows + [(0, None, 1), (-1, [0.1] * (size - 1) + [None], 1), (-2, [math.inf] * size, 1), (-3, [math.nan] + [0.0] * (size - 1), None)]


@pytest.mark.parametrize("seed, n", [(1, 600), (2, 9)])
def test_codes_equal_plain_rounds(spark, tmp_path, seed, n):
    rows = vectors(seed, n)
    frame = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, label int, code string")
    frame.repartition(5).write.parquet(f"{tmp_path}/embeddings.parquet")
    got = sorted(tuple(r) for r in codes.compress_embeddings(spark, str(tmp_path)).collect())
    assert got == plain_codes(rows)


def test_bounds_never_miss_a_nearer_entry():
    rng = np.random.default_rng(3)
    numbers, entries = rng.integers(-50, 50, (400, 4)), rng.integers(-50, 50, (16, 4))
    bounds = codes.Bounds(np.zeros((400, 4), np.uint8), np.full((400, 5), -np.inf, np.float32), np.full(400, np.inf, np.float32))
    spared = 0
    for step in range(12):
        needed = bounds.settle(numbers, entries)
        assert (bounds.near[:, 0] == codes.distances(numbers, entries).argmin(axis=1)).all()
        spared += np.count_nonzero(needed < 16) if step else 0
        after = entries + rng.integers(-2, 3, entries.shape)
        moved = np.nextafter(np.sqrt(np.square(after - entries).sum(axis=1).astype(float)), np.inf)
        entries = after
        bounds.keep(4 if step < 6 else 2)
        bounds.move(moved)
    assert spared > 2000


def test_odd_lengths_and_empty_tables(spark):
    schema = "vec_id long, embedding array<float>"
    none, books = codes.compress(spark.createDataFrame([], schema))
    assert none.collect() == [] and books.size == 0
    rows = [(1, [0.5] * 10), (1, [0.5] * 10), (None, [-1e30] * 10), (2, [0.5] * 3), (3, [])]
    coded, books = codes.compress(spark.createDataFrame(rows, schema))
    assert {r.vec_id: r.error for r in coded.collect()} == {1: 0, None: 0}
    assert books.shape == (8, 3, 2)
