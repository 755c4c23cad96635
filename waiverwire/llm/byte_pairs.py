"""Encoding whole texts with a lower-casing byte-pair model, and decoding the ids.

Texts are cut into words, and each distinct word of a batch is merged once. All words'
symbols lie in one flat array. In every round each word merges its best-ranked pair,
found by binary search over the sorted keys of all pairs that may merge. Ids and decoded
texts equal those of the tokenizers library without added special tokens.
"""

from __future__ import annotations

import json
import os
import sys
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waiverwire.llm.batches import runs
from waiverwire.llm.word_tokens import byte_characters
from waiverwire.session import ship_package

MODEL_FILE = "word_bpe_49k.json"
WORD_END = "</w>"
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+"
#: A Python worker forgets the words it knows when they take about this many bytes.
MEMORY_BYTES = 32 << 20
UNRANKED = np.iinfo(np.int64).max


class MergeRules:
    """The pairs of symbols that may merge, in the order of their rank, and what they become."""

    def __init__(self, left, right, merged):
        left, right, self.merged = (np.asarray(x, np.int64) for x in (left, right, merged))
        keys = left << 32 | right
        self.order = np.argsort(keys, kind="stable")
        self.keys = keys[self.order]
        # Where no rule makes a symbol that an earlier rule reads, no merge can open up a better one,
        # so all places of a word's best pair merge in the same round.
        made = np.full(int(max(left.max(initial=0), right.max(initial=0), self.merged.max(initial=0))) + 1, -1)
        np.maximum.at(made, self.merged, np.arange(len(keys)))
        self.ordered = bool((np.maximum(made[left], made[right]) < np.arange(len(keys))).all())

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair; UNRANKED where it doesn't merge."""
        if not len(self.keys):
            return np.full(len(left), UNRANKED)
        wanted = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.order[at], UNRANKED)

    def merge(self, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The words' symbols after all merges, and how many each word has.

        ``symbols`` holds the words in a row; ``lengths`` has each word's number of symbols, at least 1.
        """
        word = np.repeat(np.arange(len(lengths)), lengths)
        symbols, finished = symbols.astype(np.int64), []
        rank = self._ranks_within(symbols, word, np.arange(len(symbols)))
        while len(symbols):
            first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            size = np.diff(np.r_[first, len(word)])
            best = np.repeat(np.minimum.reduceat(rank, first), size)
            open_words = best < UNRANKED
            if not open_words.all():
                finished.append((word[~open_words], symbols[~open_words]))
                word, symbols, rank, best = word[open_words], symbols[open_words], rank[open_words], best[open_words]
            hits = np.flatnonzero(rank == best)
            hits = self._apart(hits) if self.ordered else hits[np.r_[True, word[hits][1:] != word[hits][:-1]]] if len(hits) else hits
            symbols[hits] = self.merged[rank[hits]]
            kept = np.ones(len(symbols), bool)
            kept[hits + 1] = False
            word, symbols, rank = word[kept], symbols[kept], rank[kept]
            at = hits - np.arange(len(hits))  # the merged symbols' places now
            changed = np.union1d(at, np.maximum(at - 1, 0))
            rank[changed] = self._ranks_within(symbols, word, changed)
        if not finished:
            return np.zeros(0, np.int64), np.zeros(len(lengths), np.int64)
        word, symbols = (np.concatenate(x) for x in zip(*finished))
        return symbols[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(lengths))

    def _ranks_within(self, symbols, word, at):
        """The ranks of the pairs that start at the places ``at``; a word's last symbol starts none."""
        after = np.minimum(at + 1, len(symbols) - 1)
        return np.where((word[at] == word[after]) & (after > at), self.ranks(symbols[at], symbols[after]), UNRANKED)

    @staticmethod
    def _apart(hits):
        """Of places in direct succession, such as those of `aa` in `aaaa`, every second one."""
        place = np.arange(len(hits))
        begins = np.maximum.accumulate(np.where(np.diff(hits, prepend=-2) > 1, place, 0))
        return hits[(place - begins) % 2 == 0]


def recent_letters() -> regex.Pattern:
    """Letters and numbers that only newer versions of Unicode have. Libraries disagree on what they are."""
    unassigned = "".join(c for c in map(chr, range(sys.maxunicode + 1)) if unicodedata.category(c) == "Cn")
    newer = regex.findall(r"[\p{L}\p{N}]+", unassigned)
    return regex.compile("[" + "".join(f"{r[0]}-{r[-1]}" for run in newer for r in _ranges(run)) + "]" if newer else "(?!)")


def _ranges(characters: str) -> list[str]:
    """Cut a sorted string where its code points don't follow each other."""
    codes = np.array([*map(ord, characters)])
    cuts = [0, *(np.flatnonzero(np.diff(codes) > 1) + 1).tolist(), len(codes)]
    return [characters[a:b] for a, b in zip(cuts, cuts[1:])]


class BytePairModel:
    def __init__(self, path: str):
        from tokenizers import Tokenizer

        library = Tokenizer.from_file(path)
        self.normal, self.pre_tokenize = library.normalizer.normalize_str, library.pre_tokenizer.pre_tokenize_str
        with open(path, encoding="utf-8") as file:
            saved = json.load(file)
        vocab, merges = saved["model"]["vocab"], saved["model"]["merges"]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in merges]
        self.rules = MergeRules([vocab[a] for a, _ in pairs], [vocab[b] for _, b in pairs], [vocab[a + b] for a, b in pairs])
        shown = byte_characters()
        self.inner = np.array([vocab[c] for c in shown])
        self.final = np.array([vocab[c + WORD_END] for c in shown])
        self.special = {t["content"]: t["id"] for t in saved["added_tokens"]}
        self.parts = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.words, self.recent = regex.compile(WORDS), recent_letters()
        self.path = path
        self.known: dict[str, bytes] = {}
        self.held = 0

    def split(self, text: str) -> list[str]:
        """The text's words in order, in lower case. Special tokens stand for themselves."""
        parts = self.parts.split(text) if self.parts and "<" in text else [text]
        out = []
        for part in parts:
            if part in self.special:
                out.append(part)
            elif part.isascii():  # normalising only means lower case here, as white space is no part of a word
                out += self.words.findall(part.lower())
            elif self.recent.search(part := self.normal(part)):
                out += [part[a:b] for _, (a, b) in self.pre_tokenize(part)]
            else:
                out += self.words.findall(part)
        return out

    def learn(self, words: list[str]) -> None:
        """Merge words that are not known yet."""
        if not words:
            return
        data = [w.encode() for w in words]
        lengths = np.array([len(d) for d in data])
        places = np.frombuffer(b"".join(data), np.uint8)
        symbols, last = self.inner[places], np.cumsum(lengths) - 1
        symbols[last] = self.final[places[last]]
        ids, counts = self.rules.merge(symbols, lengths)
        ends = np.cumsum(counts) * 4
        packed = ids.astype("<i4").tobytes()
        self.known.update(zip(words, [packed[a:b] for a, b in zip((ends - counts * 4).tolist(), ends.tolist())]))
        self.held += len(packed) + int(lengths.sum()) + 200 * len(words)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian 32-bit numbers."""
        if self.held > MEMORY_BYTES or not self.known:
            self.known = {t: np.array([i], "<i4").tobytes() for t, i in self.special.items()}
            self.held = 0
        split = [self.split(t) for t in texts]
        self.learn(list(set().union(*split).difference(self.known)))
        return [b"".join(map(self.known.__getitem__, words)) for words in split]

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        return join_names(ids, load_names(self.path))


@lru_cache(maxsize=2)
def load_model(path: str) -> BytePairModel:
    return BytePairModel(path)


@lru_cache(maxsize=2)
def load_names(path: str) -> pa.StringArray:
    """The name of each id. Decoding needs no more of the model."""
    with open(path, encoding="utf-8") as file:
        saved = json.load(file)
    names = {i: t for t, i in saved["model"]["vocab"].items()} | {t["id"]: t["content"] for t in saved["added_tokens"]}
    return pa.array([names.get(i, "") for i in range(max(names) + 1)])


def join_names(ids: pa.ListArray, names: pa.StringArray) -> pa.StringArray:
    """The ids' names in the vocabulary, joined by spaces: this model has no other way back to text."""
    return pc.binary_join(pa.ListArray.from_arrays(ids.offsets, names.take(ids.values)), " ")


def model_path(path: str | None = None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def encode(docs: DataFrame, path: str | None = None) -> DataFrame:
    """(doc_id, ids) for each row of ``docs``, repeated rows and rows without an id included.

    A null text counts as empty and has no ids. ``path`` names the model's file on every executor.
    """
    path = model_path(path)
    ship_package(docs.sparkSession)

    def run(batches):
        for batch in batches:
            for rows in runs(pc.utf8_length(batch["text"]).to_numpy()):
                packed = load_model(path).encode(batch["text"][rows].to_pylist())
                ends = np.cumsum([0, *map(len, packed)]) // 4
                ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(packed), "<i4")))
                yield pa.record_batch([batch["doc_id"][rows], ids], names=["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).mapInArrow(
        run, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, path: str | None = None) -> DataFrame:
    """(doc_id, ids, text) for rows with ``doc_id`` and ``ids`` of the vocabulary; null ids stay null."""
    path = model_path(path)
    ship_package(encoded.sparkSession)

    def run(batches):
        for batch in batches:
            for rows in runs(pc.list_value_length(batch["ids"]).fill_null(0).to_numpy()):
                ids = pa.concat_arrays([batch["ids"][rows]])  # offsets from 0
                yield pa.record_batch([batch["doc_id"][rows], ids, join_names(ids, load_names(path))], names=["doc_id", "ids", "text"])

    return encoded.select("doc_id", F.col("ids").cast("array<int>")).mapInArrow(run, "doc_id long, ids array<int>, text string")


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document the number of its ids, and digests of the ids and of the text they decode to."""
    decoded = decode(encode(spark.read.parquet(f"{data_dir}/documents.parquet")))
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))
