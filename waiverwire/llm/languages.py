"""Language identification by a mixture of languages per document.

Every language has a distribution over hashed letter trigrams, learned from labelled
documents. A word's likelihood under a language is that of its trigrams. Expectation
maximisation then estimates in what proportions a document's words come from the
languages, and the set of languages with the best penalised likelihood is kept.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField, StructType

from waiverwire.session import ship_package

BUCKETS = 1 << 16
#: The model is fitted on about this many labelled documents of each language, chosen by a hash of their ids.
FIT_ROWS = 4000
UNDETERMINED = "und"
TEXTS_AT_ONCE = 100


def _letters() -> np.ndarray:
    global _LETTERS
    if _LETTERS is None:
        _LETTERS = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)
    return _LETTERS


_LETTERS: np.ndarray | None = None


def word_trigrams(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed trigrams of all words in a row, with the word each belongs to; what is no letter counts as a space.

    Trigrams that have no letter in the middle are left out, so a word has one per letter.
    """
    codes = np.frombuffer(("  ".join(["", *words, ""])).encode("utf-32-le"), np.uint32)
    letter = _letters()[codes]
    centre = np.flatnonzero(letter)
    starts = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 2)
    word = np.searchsorted(starts, centre, side="right")
    kept = np.where(letter, codes, 32).astype(np.uint64)
    mixed = (kept[centre - 1] * np.uint64(0x9E3779B97F4A7C15) ^ kept[centre] * np.uint64(0xC2B2AE3D27D4EB4F)
             ^ kept[centre + 1] * np.uint64(0x165667B19E3779F9)) * np.uint64(0xD6E8FEB86659FD93)
    return (mixed >> np.uint64(48)).astype(np.int64), word


@dataclass
class LanguageModel:
    languages: list[str]
    log_p: np.ndarray  # languages x BUCKETS
    steps: int = 12
    #: What a further language must add to the log-likelihood, times the log of the number of words.
    penalty: float = 2.0

    def mixtures(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per text: the proportions of the languages, which of them are kept, and whether it has letters."""
        split = [t.lower().split() for t in texts]
        words = list(set().union(*split)) if split else []
        number = dict(zip(words, range(len(words))))
        sizes = np.fromiter(map(len, split), np.int64, len(split))
        flat = np.fromiter((number[w] for ws in split for w in ws), np.int64, int(sizes.sum()))
        grams, word = word_trigrams(words)
        lettered = np.bincount(word, minlength=len(words)) > 0
        like = np.stack([np.bincount(word, p[grams], len(words)) for p in self.log_p]).astype(float)
        like = np.exp(np.maximum(like - like.max(axis=0, initial=-np.inf), -30.0)) if len(words) else like
        text = np.repeat(np.arange(len(texts)), sizes)
        real = lettered[flat]
        flat, text = flat[real], text[real]
        counts = np.bincount(text, minlength=len(texts))
        has = counts > 0
        share = np.full((len(self.languages), len(texts)), 1.0 / len(self.languages))
        if not len(flat):
            return share, np.zeros(share.shape, bool), has
        evidence, starts = like[:, flat], (np.cumsum(counts) - counts)[has]
        for _ in range(self.steps):
            part = evidence * share[:, text]
            part /= part.sum(axis=0)
            share[:, has] = np.add.reduceat(part, starts, axis=1) / counts[has]
        order = np.argsort(-share, axis=0, kind="stable")
        best, kept = np.full(len(texts), -np.inf), np.zeros(share.shape, bool)
        chosen = np.zeros(share.shape, bool)
        for size in range(1, min(5, len(self.languages)) + 1):
            chosen[order[size - 1], np.arange(len(texts))] = True
            weights = np.where(chosen, share, 0.0) / np.maximum(np.where(chosen, share, 0.0).sum(axis=0), 1e-300)
            fit = np.zeros(len(texts))
            fit[has] = np.add.reduceat(np.log(np.maximum((evidence * weights[:, text]).sum(axis=0), 1e-300)), starts)
            fit -= self.penalty * size * np.log(np.maximum(counts, 2))
            better = fit > best
            best = np.where(better, fit, best)
            kept[:, better] = chosen[:, better]
        return share, kept, has


def fit_languages(labelled: DataFrame, rows_per_language: int = FIT_ROWS) -> LanguageModel:
    """Learn the trigram distributions from ``labelled`` (doc_id, text, lang)."""
    ship_package(labelled.sparkSession)
    labelled = labelled.where("lang is not null and text is not null")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([UNDETERMINED], np.zeros((1, BUCKETS)))
    place = F.pmod(F.xxhash64("doc_id", F.lit("fit")), F.lit(1 << 30)) / float(1 << 30)
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, rows_per_language / n)])

    def count(batches):
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for language, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                grams, _ = word_trigrams(text.lower().split())
                totals[language] = totals.get(language, 0) + np.bincount(grams, minlength=BUCKETS)
        for language, total in totals.items():
            at = np.flatnonzero(total)
            yield pa.record_batch([pa.array([language] * len(at)), pa.array(at), pa.array(total[at])], names=["lang", "bucket", "n"])

    counts = (labelled.where(place < share[F.col("lang")]).select("lang", "text")
              .mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    table = np.full((len(languages), BUCKETS), 0.5)
    table[[languages.index(x) for x in counts["lang"]], counts["bucket"].to_numpy(np.int64)] += counts["n"].to_numpy(np.float64)
    return LanguageModel(languages, np.log(table / table.sum(axis=1, keepdims=True)))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred``, its proportion ``score``, and ``lang_set``, the languages kept.

    A text that is null or has no letter is ``und`` with score 0 and no languages. All rows and columns stay;
    columns of ``docs`` that have one of the new names are replaced.
    """
    ship_package(docs.sparkSession)
    new = ("lang_pred", "score", "lang_set")
    docs = docs.drop(*new)
    names = np.array(model.languages, object)
    at = docs.columns.index("text")

    def predict(batches):
        for batch in batches:
            texts = [t or "" for t in batch.column(at).to_pylist()]
            found, scores, sets = [], [], []
            for k in range(0, len(texts), TEXTS_AT_ONCE):
                share, kept, has = model.mixtures(texts[k:k + TEXTS_AT_ONCE])
                top = share.argmax(axis=0)
                found += np.where(has, names[top], UNDETERMINED).tolist()
                scores += np.where(has, np.minimum(share.max(axis=0), 1.0), 0.0).tolist()
                sets += [names[x].tolist() for x in kept.T]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.string()), pa.array(scores, pa.float64()),
                                              pa.array(sets, pa.list_(pa.string()))], names=[*batch.schema.names, *new])

    schema = StructType([*docs.schema, StructField("lang_pred", StringType()), StructField("score", DoubleType()),
                         StructField("lang_set", ArrayType(StringType()))])
    return docs.mapInArrow(predict, schema)


def id_fold(folds: int):
    """The fold of a document: a checksum of its id as text, modulo ``folds``; a missing id counts as empty."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % folds


def identify_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three of the four folds and held out on one."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = id_fold(4) == 2
    model = fit_languages(docs.where(~held_out))
    return identify(docs.select("doc_id", held_out.alias("held_out"), "text"), model).select(
        "doc_id", "held_out", "lang_pred", "score", "lang_set")
