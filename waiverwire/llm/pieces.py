"""Encoding texts with a SentencePiece BPE model, and decoding the ids.

The model's merges run over all distinct words of a batch at once
(:mod:`waiverwire.llm.merges`); a text's ids are its words' ids in a row, as no
piece reaches across the start of a word. Ids equal those of the sentencepiece
library, byte fallback included.
"""

from __future__ import annotations

import hashlib
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waiverwire.llm.merges import PairTable, merge_words
from waiverwire.session import ship_package

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
#: Distinct words whose ids a Python worker remembers; beyond it, it starts afresh.
REMEMBERED_WORDS = 400_000
_WORD = re.compile(f"{SPACE}({SPACE}*[^{SPACE}]*)")


class PieceModel:
    """A SentencePiece BPE model with the identity normaliser and byte fallback."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        size = model.vocab_size()
        self.pieces = [model.id_to_piece(i) for i in range(size)]
        self.byte_ids = np.zeros(256, np.int32)
        plain = {}
        for i, piece in enumerate(self.pieces):
            if model.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
            elif not (model.is_control(i) or model.is_unknown(i)):
                plain[piece] = i
        if any(SPACE in p.lstrip(SPACE) for p in plain):
            raise ValueError("a piece of this model reaches across words")
        scores = {i: model.get_score(i) for i in plain.values()}
        ranks = {s: r for r, s in enumerate(sorted(set(scores.values()), reverse=True))}
        pairs = [(plain[p[:k]], plain[p[k:]], ranks[scores[i]], i)
                 for p, i in plain.items() for k in range(1, len(p)) if p[:k] in plain and p[k:] in plain]
        self.table = PairTable(*zip(*pairs))
        # Characters without a piece get symbols above the vocabulary, which never merge.
        self.size = size
        self.char_ids = np.arange(0x110000, dtype=np.int32) + size
        for piece, i in plain.items():
            if len(piece) == 1:
                self.char_ids[ord(piece)] = i
        texts = [b"" if model.is_control(i) else bytes([int(p[3:5], 16)]) if model.is_byte(i)
                 else p.replace(SPACE, " ").encode() for i, p in enumerate(self.pieces)]
        self.text_lengths = np.array([len(t) for t in texts])
        self.text_starts = np.cumsum(self.text_lengths) - self.text_lengths
        self.text_bytes = np.frombuffer(b"".join(texts), np.uint8)
        self.known: dict[str, tuple[str, int, str]] = {}

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row, and how many each has; every word starts with one space mark."""
        codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        symbols, lengths = merge_words(self.char_ids[codes], [len(w) for w in words], self.table)
        odd = np.flatnonzero(symbols >= self.size)
        if not len(odd):
            return symbols, lengths
        as_bytes = [chr(c).encode() for c in (symbols[odd] - self.size).tolist()]
        counts = np.ones(len(symbols), np.int64)
        counts[odd] = [len(b) for b in as_bytes]
        word = np.repeat(np.arange(len(lengths)), lengths)
        out = np.repeat(symbols, counts)
        out[np.repeat(symbols >= self.size, counts)] = self.byte_ids[np.frombuffer(b"".join(as_bytes), np.uint8)]
        return out, np.bincount(word, counts, len(lengths)).astype(np.int64)

    def piece_text(self, ids: np.ndarray) -> bytes:
        """UTF-8 text of pieces in a row, with the space that opens it."""
        lengths = self.text_lengths[ids]
        shift = np.repeat(self.text_starts[ids] - (np.cumsum(lengths) - lengths), lengths)
        return self.text_bytes[np.arange(lengths.sum()) + shift].tobytes()

    def decode(self, ids) -> str:
        text = self.piece_text(np.asarray(ids, np.int64)).decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text

    def split(self, text: str) -> list[str]:
        """The words of a text, each without its first space mark."""
        if not text:
            return []
        if SPACE in text or "  " in text or text[0] == " " or text[-1] == " ":
            return _WORD.findall(SPACE + text.replace(" ", SPACE))
        return text.split(" ")

    def learn(self, texts_words: list[list[str]]) -> dict[str, tuple[str, int, str]]:
        """Ids (as text), their count and the decoded text of every word given."""
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        known = self.known
        new = list(set().union(*texts_words).difference(known))
        if new:
            ids, lengths = self.encode_words([SPACE + w for w in new])
            ends = np.cumsum(lengths).tolist()
            starts = [0, *ends[:-1]]
            shown = list(map(str, ids.tolist()))
            text, decoded = self.piece_text(ids), new
            if text != (" " + " ".join(new)).encode():
                cuts = np.r_[0, np.cumsum(self.text_lengths[ids])]
                decoded = [text[a:b].decode("utf-8", "replace")[1:] for a, b in zip(cuts[starts].tolist(), cuts[ends].tolist())]
            known.update(zip(new, zip([",".join(shown[a:b]) for a, b in zip(starts, ends)], lengths.tolist(), decoded)))
        return known


@lru_cache(maxsize=2)
def load_model(path: str) -> PieceModel:
    return PieceModel(path)


def encode(model: PieceModel, text: str) -> list[int]:
    """The ids of one text."""
    words = model.split(text)
    known = model.learn([words])
    return [int(i) for w in words for i in known[w][0].split(",")]


def piece_digests(docs: DataFrame, model_path: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, one row per input row.

    A null text counts as empty and has no tokens. Any other columns of ``docs``
    are left out, repeated rows stay repeated and a null doc_id stays null.
    """
    ship_package(docs.sparkSession)

    def digest(batches):
        model = load_model(model_path)
        for batch in batches:
            rows = []
            texts = batch["text"].to_pylist()
            for at in range(0, len(texts), 1000):
                split = [model.split(t or "") for t in texts[at:at + 1000]]
                known = model.learn(split)
                for words in split:
                    parts = [known[w] for w in words]
                    ids = ",".join([p[0] for p in parts])
                    decoded = " ".join([p[2] for p in parts])
                    rows.append((sum([p[1] for p in parts]), hashlib.sha256(ids.encode()).hexdigest(),
                                 hashlib.sha256(decoded.encode()).hexdigest()))
            counts, ids, decoded = zip(*rows) if rows else ((), (), ())
            yield pa.record_batch([batch["doc_id"], pa.array(counts, pa.int64()), pa.array(ids, pa.string()),
                                   pa.array(decoded, pa.string())],
                                  names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def encode_documents(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Token counts and digests of every document under the 32k piece model.

    ``model_path`` defaults to that model in the folder named by TOKENIZER_DIR.
    """
    model_path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    return piece_digests(spark.read.parquet(f"{data_dir}/documents.parquet"), model_path)
