"""Drawing documents so that their words are distributed as in a target collection.

Words are hashed into buckets. How much more often a bucket occurs in the target than in
the documents is its gain, and a document's weight is the mean gain of its words. With
Gumbel noise added, taking the highest scores is sampling without replacement in
proportion to the weights. A distributed radix sort ranks the scores.
"""

from __future__ import annotations

import math
from hashlib import sha256
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waiverwire.llm.batches import runs
from waiverwire.llm.radix_sort import radix_sort
from waiverwire.session import materialize, ship_package

BUCKETS = 10_000
#: Features are all runs of up to so many words.
LONGEST_RUN = 1
LEAST_WORDS = 20
DRAWN_PERCENT = 10
SEED = 2024
#: A Python worker forgets the buckets it knows when they take about this many bytes.
MEMORY_BYTES = 64 << 20

#: ASCII letters in lower case, digits and all that isn't ASCII are kept; anything else ends a word.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


class _Buckets(dict):
    """The bucket of each feature met so far."""

    held = 0

    def __missing__(self, feature: bytes) -> int:
        self.held += len(feature) + 150
        bucket = self[feature] = crc32(feature) % BUCKETS
        return bucket


def featurize(texts: list[str], known: _Buckets, longest: int = LONGEST_RUN) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The buckets of all features in a row, how many each text has, and how many words."""
    if known.held > MEMORY_BYTES:
        known.clear()
        known.held = 0
    split = [t.encode().translate(WORD_BYTES).split() for t in texts]
    words = np.fromiter(map(len, split), np.int64, len(split))
    if longest > 1:
        split = [[b" ".join(own[i:i + n]) for n in range(1, longest + 1) for i in range(len(own) - n + 1)] for own in split]
    sizes = np.fromiter(map(len, split), np.int64, len(split))
    return np.fromiter(map(known.__getitem__, chain.from_iterable(split)), np.int64, int(sizes.sum())), sizes, words


def bucket_counts(texts: DataFrame, longest: int = LONGEST_RUN) -> np.ndarray:
    """How many features of the column ``text`` fall into each bucket, over all rows."""
    def count(batches):
        known, total = _Buckets(), np.zeros(BUCKETS, np.int64)
        for batch in batches:
            own = batch["text"].to_pylist()
            for rows in runs(np.array([*map(len, own)], np.int64)):
                total += np.bincount(featurize(own[rows], known, longest)[0], minlength=BUCKETS)
        yield pa.record_batch([pa.array(np.flatnonzero(total)), pa.array(total[total > 0])], names=["bucket", "n"])

    ship_package(texts.sparkSession)
    found = texts.select(F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).mapInArrow(count, "bucket long, n long")
    table = found.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(BUCKETS, np.int64)
    counts[table["bucket"].to_numpy()] = table["n"].to_numpy()
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the logarithm of how much likelier each bucket is in the target, with one more of each bucket in both."""
    s_all, t_all = int(source.sum()) + len(source), int(target.sum()) + len(target)
    return np.array([math.floor(1000 * math.log((t + 1) * s_all / ((s + 1) * t_all))) for s, t in zip(source.tolist(), target.tolist())], np.int64)


def noise(doc_id: int, seed: int = SEED) -> int:
    """1000 times a Gumbel-distributed number that depends on the seed and the id alone."""
    h = int(sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def importance_scores(docs: DataFrame, target: DataFrame, longest: int = LONGEST_RUN, seed: int = SEED) -> DataFrame:
    """(doc_id, n_words, n_features, weight, score) for each row of ``docs``.

    Weights compare the features of all ``docs`` with those of all ``target`` texts. A text without
    words, or null, has weight 0; a row without an id has no score.
    """
    gains = bucket_gains(bucket_counts(docs, longest), bucket_counts(target, longest))

    def score(batches):
        known = _Buckets()
        for batch in batches:
            texts, ids, parts = batch["text"].to_pylist(), batch["doc_id"].to_pylist(), []
            for rows in runs(np.array([*map(len, texts)], np.int64)):
                found, sizes, words = featurize(texts[rows], known, longest)
                sums = np.diff(np.r_[0, np.cumsum(gains[found])][np.r_[0, np.cumsum(sizes)]])
                parts.append((words, sizes, sums // np.maximum(sizes, 1)))
            words, sizes, weights = (np.concatenate(x) for x in zip(*parts)) if parts else [np.zeros(0, np.int64)] * 3
            scores = [None if i is None else w + noise(i, seed) for i, w in zip(ids, weights.tolist())]
            yield pa.record_batch([batch["doc_id"], pa.array(words), pa.array(sizes), pa.array(weights), pa.array(scores, pa.int64())],
                                  names=["doc_id", "n_words", "n_features", "weight", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).mapInArrow(
        score, "doc_id long, n_words long, n_features long, weight long, score long")


def resample(docs: DataFrame, target: DataFrame, percent: int = DRAWN_PERCENT, least_words: int = LEAST_WORDS,
             longest: int = LONGEST_RUN, seed: int = SEED) -> DataFrame:
    """(doc_id, n_features, weight, score, rank) for each row of ``docs``; ``rank`` numbers those drawn from 1.

    Of the rows with an id and at least ``least_words`` words, ``percent`` in a hundred are drawn: the highest
    scores, ties to the smaller id. Repeated rows count as often as they occur. Others have no rank.
    """
    scored = materialize(importance_scores(docs, target, longest, seed), "importance-scores")
    open_to_draw = (F.col("n_words") >= least_words) & F.col("score").isNotNull()
    placed = radix_sort(scored.where(open_to_draw).withColumn("descending", -F.col("score")), ["descending", "doc_id"])
    drawn = scored.where(open_to_draw).count() * percent // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    ranked = placed.select(*columns, F.when(F.col("place") < drawn, F.col("place") + 1).alias("rank"))
    return ranked.unionByName(scored.where(~open_to_draw).select(*columns, F.lit(None).cast("long").alias("rank")))


def resample_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a tenth of the documents towards the words of the benchmark texts."""
    return resample(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
