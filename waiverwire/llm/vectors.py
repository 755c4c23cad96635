"""Approximate nearest neighbours by learned partitions.

A neighbour graph over a sample of the vectors is cut into balanced parts that keep
neighbours together. A small classifier then learns which part a vector belongs to.
It places every vector in one part and routes a query to its most probable parts,
where the cosines are computed exactly. How many parts a query visits is set on the
sample, so that the wanted share of true neighbours is found.

Equal vectors are searched once, whatever the number of rows that share them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waiverwire.session import materialize, ship_package

#: The partitions are learned on about this many distinct vectors, chosen by a hash.
FIT_VECTORS = 8000
PART_VECTORS = 2000
MOST_PARTS = 128
#: Vectors and queries that meet in one task; larger parts are searched in several.
TASK_VECTORS, TASK_QUERIES = 20_000, 4_000


def neighbour_graph(unit: np.ndarray, degree: int = 10) -> np.ndarray:
    """The ``degree`` nearest others of each unit vector."""
    near = np.empty((len(unit), degree), np.int64)
    for at in range(0, len(unit), 500):
        cosine = unit[at:at + 500] @ unit.T
        cosine[np.arange(len(cosine)), at + np.arange(len(cosine))] = -2
        near[at:at + 500] = np.argpartition(-cosine, degree - 1, axis=1)[:, :degree]
    return near


def balanced_parts(unit: np.ndarray, near: np.ndarray, parts: int, slack: float = 1.1, rounds: int = 15) -> np.ndarray:
    """Cut the graph into parts of nearly equal size with few neighbours apart.

    Starts from median splits along the widest directions; then vertices move to the part that
    most of their neighbours are in, those that gain most first, as long as it has room.
    """
    label, pieces = np.zeros(len(unit), np.int64), [np.arange(len(unit))]
    while len(pieces) < parts:
        pieces.sort(key=len)
        widest = pieces.pop()
        _, _, axes = np.linalg.svd(unit[widest] - unit[widest].mean(axis=0), full_matrices=False)
        order = widest[np.argsort(unit[widest] @ axes[0], kind="stable")]
        pieces += [order[:len(order) // 2], order[len(order) // 2:]]
    for k, piece in enumerate(pieces):
        label[piece] = k
    room = int(np.ceil(len(unit) / parts * slack))
    sizes = np.bincount(label, minlength=parts)
    rows = np.repeat(np.arange(len(unit)), near.shape[1])
    for _ in range(rounds):
        votes = np.bincount(rows * parts + label[near].ravel(), minlength=len(unit) * parts).reshape(-1, parts)
        target = votes.argmax(axis=1)
        gain = votes.max(axis=1) - votes[np.arange(len(unit)), label]
        moved = 0
        for v in np.argsort(-gain, kind="stable")[:np.count_nonzero(gain > 0)]:
            if sizes[target[v]] < room:
                sizes[label[v]] -= 1
                sizes[target[v]] += 1
                label[v] = target[v]
                moved += 1
        if not moved:
            break
    return label


@dataclass
class Router:
    """A classifier with one hidden layer that gives each vector the probabilities of the parts."""

    hidden: np.ndarray
    output: np.ndarray
    probes: int = 1

    def ranked_parts(self, unit: np.ndarray) -> np.ndarray:
        return np.argsort(-(_layer(unit, self.hidden) @ self.output), axis=1, kind="stable")


def _layer(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return np.maximum(np.c_[x, np.ones(len(x))] @ weights, 0)


def fit_router(sample: np.ndarray, parts: int, recall: float = 0.97, width: int = 96, passes: int = 40, seed: int = 5) -> Router:
    """Learn the partition from sample vectors; a vector's target is where its neighbours are."""
    unit = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    parts = max(1, min(parts, len(unit) // 32))
    rng = np.random.default_rng(seed)
    hidden = rng.normal(0, np.sqrt(2 / unit.shape[1]), (unit.shape[1] + 1, width))
    output = np.zeros((width, parts))
    if parts == 1:
        return Router(hidden, output)
    near = neighbour_graph(unit)
    label = balanced_parts(unit, near, parts)
    target = np.zeros((len(unit), parts))
    np.add.at(target, (np.repeat(np.arange(len(unit)), near.shape[1]), label[near].ravel()), 0.5 / near.shape[1])
    target[np.arange(len(unit)), label] += 0.5
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in (hidden, output)]
    step = 0
    for _ in range(passes):
        for rows in np.array_split(rng.permutation(len(unit)), max(1, len(unit) // 250)):
            step += 1
            inner = _layer(unit[rows], hidden)
            logits = inner @ output
            likely = np.exp(logits - logits.max(axis=1, keepdims=True))
            error = (likely / likely.sum(axis=1, keepdims=True) - target[rows]) / len(rows)
            slopes = (np.c_[unit[rows], np.ones(len(rows))].T @ ((error @ output.T) * (inner > 0)), inner.T @ error)
            for weights, slope, (mean, square) in zip((hidden, output), slopes, moments):
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope**2 - square)
                weights -= 0.01 * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    router = Router(hidden, output)
    ranked = router.ranked_parts(unit)
    home = ranked[:, 0]
    visit = np.argsort(ranked, axis=1)  # the place of each part in a vector's order
    needed = visit[np.repeat(np.arange(len(unit)), near.shape[1]), home[near].ravel()]
    router.probes = int(np.quantile(needed, recall, method="higher")) + 1
    return router


def _usable(vectors: DataFrame) -> DataFrame:
    """Rows with an id whose vector can be compared: of the most common length, finite and not zero."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).where(
        F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    sizes = usable.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return usable.where(F.size("embedding") == (sizes["n"] if sizes else 0))


def _matrix(column: pa.Array) -> np.ndarray:
    rows = column.flatten().to_numpy(zero_copy_only=False)
    return rows.reshape(len(column), -1) if len(column) else rows.reshape(0, 1)


def _routed(rows: DataFrame, router: Router, probes: int) -> DataFrame:
    """``rows`` once for each of the ``probes`` most probable parts of its vector."""
    at = rows.columns.index("embedding")

    def route(batches):
        for batch in batches:
            vectors = _matrix(batch.column(at))
            ranked = router.ranked_parts(vectors / np.linalg.norm(vectors, axis=1, keepdims=True))[:, :probes] if len(vectors) else np.zeros((0, 1), int)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ranked.astype(np.int32).tolist(), pa.list_(pa.int32()))],
                                             names=[*batch.schema.names, "parts"])

    routed = rows.mapInArrow(route, f"{', '.join(f'{n} {t}' for n, t in rows.dtypes)}, parts array<int>")
    return routed.withColumn("part", F.explode("parts")).drop("parts")


def _shares(rows: DataFrame, most: int) -> dict[int, int]:
    """In how many shares each part is searched; one number per part."""
    return {r["part"]: -(-r["count"] // most) for r in rows.groupBy("part").count().collect()}


def _lookup(shares: dict[int, int]):
    return F.coalesce(F.create_map(*[F.lit(x) for kv in (shares or {0: 1}).items() for x in kv])[F.col("part")], F.lit(1))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, fit_vectors: int = FIT_VECTORS) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's ``k`` nearest rows found by cosine, ties to the smaller id.

    Both tables have ``vec_id`` and ``embedding``. A row never finds its own id. Vectors that are null, zero, of
    an unusual length or with components that are null or not finite take no part, nor do rows without an id.
    Repeated rows count once.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    same = Window.partitionBy("embedding").orderBy("vec_id")
    # k + 1 ids of equal vectors are enough: they tie, and one may be the query's own.
    distinct = materialize(_usable(vectors).distinct().withColumn("n", F.row_number().over(same)).where(F.col("n") <= k + 1)
                           .groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")), "distinct-vectors")
    asked = _usable(queries).distinct()
    total = distinct.count()
    if not total:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    place = F.pmod(F.xxhash64("embedding"), F.lit(1 << 30)) / float(1 << 30)
    sample = _matrix(distinct.where(place < fit_vectors / total).select("embedding").toArrow()["embedding"].combine_chunks())
    router = fit_router(sample, min(MOST_PARTS, total // PART_VECTORS))
    stored = materialize(_routed(distinct, router, 1), "vector-parts")
    wanted = materialize(_routed(asked.select("embedding").distinct(), router, router.probes), "query-parts")
    of_rows, of_queries = _shares(stored, TASK_VECTORS), _shares(wanted, TASK_QUERIES)

    def spread(rows: DataFrame, own: str, other: str) -> DataFrame:
        shares = {"rows": _lookup(of_rows), "queries": _lookup(of_queries)}
        return (rows.withColumn(own, F.pmod(F.xxhash64("embedding"), shares[own]).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), shares[other] - 1))))

    def search(found: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(found) and len(asked):
            rows, ids = np.stack(found["embedding"]), found["ids"].tolist()
            norms = np.linalg.norm(rows, axis=1)
            for at in range(0, len(asked), 200):
                wanted = np.stack(asked["embedding"].iloc[at:at + 200])
                cosine = (wanted @ rows.T) / (np.linalg.norm(wanted, axis=1)[:, None] * norms)
                last = np.partition(cosine, max(0, len(rows) - k - 1), axis=1)[:, max(0, len(rows) - k - 1)]
                for vector, scores, least in zip(asked["embedding"].iloc[at:at + 200], cosine, last):
                    best = sorted((-scores[r], i) for r in np.flatnonzero(scores >= least) for i in ids[r])[:k + 1]
                    out += [(vector, i, -s) for s, i in best]
        return pd.DataFrame(out, columns=["embedding", "vec_id", "score"])

    keys = ["part", "rows", "queries"]
    found = (spread(stored, "rows", "queries").groupBy(*keys).cogroup(spread(wanted, "queries", "rows").groupBy(*keys))
             .applyInPandas(search, "embedding array<double>, vec_id long, score double"))
    order = [F.desc("score"), F.asc("vec_id")]
    best = (found.withColumn("n", F.row_number().over(Window.partitionBy("embedding").orderBy(*order)))
            .where(F.col("n") <= k + 1).drop("n"))
    own = asked.select(F.col("vec_id").alias("query_id"), "embedding")
    answers = own.join(best, "embedding").where("query_id != vec_id")
    return (answers.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(*order)))
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 nearest other vectors of every vector whose id is divisible by 50."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest(vectors, vectors.where("vec_id % 50 = 0"))
