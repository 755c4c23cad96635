"""Toxicity scores from a factorization machine over hashed terms.

Besides a weight for each term, the machine learns a short vector for each, whose
inner products weigh pairs of terms. So it can tell an insult aimed at a group from
either word alone, which a sum of term weights cannot.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from waiverwire.llm.languages import id_fold
from waiverwire.session import ship_package

BUCKETS = 1 << 18
#: The machine is fitted on about this many labelled documents of each class, chosen by a hash of their ids.
FIT_ROWS = 8000
THRESHOLD = 0.7
_TERM = re.compile(r"\w+")


def terms(text: str) -> np.ndarray:
    """The distinct terms of a text as hash buckets.

    A term is the first four or first five letters of a word, so that a word's endings count together.
    """
    words = set(_TERM.findall(text.lower()))
    found = {w[:5] for w in words} | {w[:4] for w in words}
    return np.unique(np.fromiter(map(crc32, map(str.encode, found)), np.int64, len(found)) & (BUCKETS - 1))


@dataclass
class FactorizationMachine:
    bias: float
    weights: np.ndarray  # BUCKETS
    factors: np.ndarray  # BUCKETS x rank

    def score(self, term_lists: list[np.ndarray]) -> np.ndarray:
        """The probability of the positive class for each list of terms."""
        sizes = np.array([len(t) for t in term_lists])
        flat = np.concatenate(term_lists) if len(sizes) else np.zeros(0, np.int64)
        return _sigmoid(self.bias + _interactions(self.weights, self.factors, flat, sizes)[0])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums over consecutive runs of the given sizes, some of which may be empty."""
    total = np.zeros((len(sizes), *values.shape[1:]))
    full = sizes > 0
    if full.any():
        total[full] = np.add.reduceat(values, (np.cumsum(sizes) - sizes)[full], axis=0)
    return total


def _interactions(weights, factors, flat, sizes):
    own = factors[flat]
    sums = _sums(own, sizes)
    return _sums(weights[flat], sizes) + 0.5 * ((sums**2).sum(axis=1) - _sums((own**2).sum(axis=1), sizes)), own, sums


def fit_machine(term_lists: list[np.ndarray], labels: np.ndarray, rank: int = 4, passes: int = 40, least_documents: int = 4,
                least_association: float = 30.0, rate: float = 0.05, decay: float = 1e-4, seed: int = 7) -> FactorizationMachine:
    """Fit by Adam on the mean logistic loss, both classes weighted alike.

    Terms in fewer than ``least_documents`` documents, or whose chi-squared association with the
    label is below ``least_association``, keep zero weights: among very many terms they are noise.
    """
    labels = np.asarray(labels, float)
    flat = np.concatenate([*term_lists, np.zeros(0, np.int64)])
    documents = np.bincount(flat, minlength=BUCKETS)
    positive = np.bincount(flat, np.repeat(labels, [len(t) for t in term_lists]), BUCKETS)
    expected = documents * (labels.mean() if len(labels) else 0.0)
    spread = expected * (1 - labels.mean() if len(labels) else 0.0) * (1 - documents / max(1, len(labels)))
    known = np.flatnonzero((documents >= least_documents) & ((positive - expected) ** 2 >= least_association * np.maximum(spread, 1e-9)))
    place = np.full(BUCKETS, -1)
    place[known] = np.arange(len(known))
    lists = [p[p >= 0] for p in (place[t] for t in term_lists)]
    rng = np.random.default_rng(seed)
    share = labels.mean() if len(labels) else 0.5
    if not 0 < share < 1 or not len(known):
        return FactorizationMachine(40.0 * (share > 0.5) - 20.0 if len(labels) else 0.0, np.zeros(BUCKETS), np.zeros((BUCKETS, rank)))
    parameters = np.concatenate([np.zeros((len(known), 1)), rng.normal(0, 0.01, (len(known), rank))], axis=1)
    bias = 0.0
    mean, square = np.zeros_like(parameters), np.zeros_like(parameters)
    bias_mean = bias_square = 0.0
    step, batches = 0, max(1, len(lists) // 1000)
    for _ in range(passes):
        for chosen in np.array_split(rng.permutation(len(lists)), batches):
            step += 1
            flat, sizes = np.concatenate([lists[k] for k in chosen]), np.array([len(lists[k]) for k in chosen])
            value, own, sums = _interactions(parameters[:, 0], parameters[:, 1:], flat, sizes)
            truth = labels[chosen]
            error = (_sigmoid(bias + value) - truth) * np.where(truth > 0, 0.5 / share, 0.5 / (1 - share)) / len(chosen)
            each = np.repeat(error, sizes)
            slope = np.repeat(sums, sizes, axis=0) - own
            gradient = np.stack([np.bincount(flat, each, len(known)),
                                 *(np.bincount(flat, each * slope[:, f], len(known)) for f in range(rank))], axis=1) + decay * parameters
            mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
            bias_mean, bias_square = 0.9 * bias_mean + 0.1 * error.sum(), 0.99 * bias_square + 0.01 * error.sum() ** 2
            tilt = rate * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
            parameters -= tilt * mean / (np.sqrt(square) + 1e-8)
            bias -= tilt * bias_mean / (np.sqrt(bias_square) + 1e-8)
    weights, factors = np.zeros(BUCKETS), np.zeros((BUCKETS, rank))
    weights[known], factors[known] = parameters[:, 0], parameters[:, 1:]
    return FactorizationMachine(float(bias), weights, factors)


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows_per_class: int = FIT_ROWS) -> FactorizationMachine:
    """Fit on the documents that ``labels`` (doc_id, toxic) covers; of contradicting labels the higher counts."""
    ship_package(docs.sparkSession)
    labels = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sizes = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    if not sizes:
        return fit_machine([], np.zeros(0))
    place = F.pmod(F.xxhash64("doc_id", F.lit("fit")), F.lit(1 << 30)) / float(1 << 30)
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, rows_per_class / n)])
    # At most about two classes of ``rows_per_class`` ids, so they go to every task and the texts stay in place.
    chosen = F.broadcast(labels.where(place < share[F.col("toxic")]))

    def features(batches):
        for batch in batches:
            yield pa.record_batch([batch["toxic"], pa.array([terms(t or "").astype(np.int32) for t in batch["text"].to_pylist()],
                                                            pa.list_(pa.int32()))], names=["toxic", "terms"])

    rows = (docs.select("doc_id", "text").join(chosen, "doc_id").select(F.col("toxic").cast("int"), "text")
            .mapInArrow(features, "toxic int, terms array<int>").toArrow())
    lists = rows["terms"].combine_chunks()
    flat, ends = lists.flatten().to_numpy().astype(np.int64), np.cumsum(lists.value_lengths().to_numpy())
    return fit_machine(np.split(flat, ends[:-1]), rows["toxic"].to_numpy())


def score_texts(docs: DataFrame, machine: FactorizationMachine) -> DataFrame:
    """``docs`` with ``score``, the probability that its text is toxic; a null text counts as empty.

    All rows and columns stay; a column named ``score`` is replaced.
    """
    ship_package(docs.sparkSession)
    docs = docs.drop("score")
    at = docs.columns.index("text")

    def score(batches):
        for batch in batches:
            texts, scores = batch.column(at).to_pylist(), []
            for k in range(0, len(texts), 500):
                scores += machine.score([terms(t or "") for t in texts[k:k + 500]]).tolist()
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], names=[*batch.schema.names, "score"])

    return docs.mapInArrow(score, StructType([*docs.schema, StructField("score", DoubleType())]))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learned from two of three folds and held out on one."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "labels"))
    held_out = id_fold(3) == 1
    machine = fit_toxicity(docs, labels.select("doc_id", "toxic").where(~held_out))
    return score_texts(docs.select("doc_id", held_out.alias("held_out"), "text"), machine).select(
        "doc_id", "held_out", "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
