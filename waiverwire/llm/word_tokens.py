"""Token ids of whole texts under a lower-casing word BPE model.

Text between spaces is tokenised on its own, so each distinct chunk of a batch is
merged once (:mod:`waiverwire.llm.merges`) and a text's ids are its chunks' ids in
a row. Ids equal those of the tokenizers library without special tokens.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import regex

from waiverwire.llm.batches import runs
from waiverwire.llm.merges import PairTable, merge_words

#: A Python worker forgets the chunks it knows when they take about this many bytes.
MEMORY_BYTES = 64 << 20
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"
WORD_END = "</w>"
SPACE, SIGN, LETTER, NUMBER = range(4)
#: What SPLIT takes as a word after an apostrophe.
SHORT_FORMS = [ord(c) for c in "stmd"]
LONG_FORMS = [ord(a) * 256 + ord(b) for a, b in ("re", "ve", "ll")]


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(spare)) for b in range(256)]


def is_latin(text: str) -> bool:
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return True


def latin_kinds() -> np.ndarray:
    """Whether each Latin-1 character is white space, a letter, a number or another sign."""
    classes = {SPACE: r"\s", LETTER: r"\p{L}", NUMBER: r"\p{N}"}
    return np.array([next((k for k, c in classes.items() if regex.match(c, chr(code))), SIGN) for code in range(256)], np.uint8)


class WordModel:
    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        vocab = model["vocab"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.table = PairTable([vocab[a] for a, _ in merges], [vocab[b] for _, b in merges],
                               range(len(merges)), [vocab[a + b] for a, b in merges])
        shown = byte_characters()
        self.inner = np.array([vocab[c] for c in shown], np.int32)
        self.final = np.array([vocab[c + WORD_END] for c in shown], np.int32)
        self.pattern = regex.compile(SPLIT + r"|\n")
        self.kinds = latin_kinds()
        self.known: dict[str, bytes] = {}
        self.held = 0

    def _normal(self, chunk: str) -> str:
        return self.library.normalizer.normalize_str(chunk)

    def learn(self, texts_chunks: list[list[str]]) -> dict[str, bytes]:
        """Ids of every chunk given, as little-endian 32-bit numbers. Chunks hold no space or line feed."""
        if self.held > MEMORY_BYTES:
            self.known.clear()
            self.held = 0
        new = list(set().union(*texts_chunks).difference(self.known))
        self.held += sum(map(len, new)) * 3 + 150 * len(new)
        special = [c for c in new if "<|" in c]
        if special:  # may hold the model's special tokens, which the library finds before splitting
            for chunk in special:
                ids = self.library.encode(chunk, add_special_tokens=False).ids
                self.known[chunk] = np.array(ids, "<u4").tobytes()
            new = [c for c in new if "<|" not in c]
        foreign = [] if is_latin("".join(new)) else [c for c in new if not is_latin(c)]
        if foreign:
            self._learn(foreign, *self._split("\n".join([self._normal(c).replace("\n", " ") for c in foreign]) + "\n"))
            new = [c for c in new if is_latin(c)]
        if new:  # lower-casing is all that normalising does to Latin-1 text
            self._learn(new, *self._split_latin("\n".join(new).lower() + "\n"))
        return self.known

    def _split(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The bytes of all words in a row, how many each word has, and how many words come before each line feed."""
        words = self.pattern.findall(text)
        breaks = np.flatnonzero(np.array([w == "\n" for w in words]))
        data = [w.encode() for w in words if w != "\n"]
        return np.frombuffer(b"".join(data), np.uint8), np.fromiter(map(len, data), np.int64, len(data)), breaks - np.arange(len(breaks))

    def _split_latin(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The same for lower-case Latin-1 text that ends with a line feed, found on all characters at once."""
        codes = np.frombuffer(text.encode("latin-1"), np.uint8)
        kind = self.kinds[codes]
        starts = np.r_[True, kind[1:] != kind[:-1]] | (kind == NUMBER)
        # An apostrophe at the start of a run of signs takes the letters of a short form with it.
        marks = np.flatnonzero(starts & (codes == ord("'")))
        one, two = codes[marks + 1], codes[np.minimum(marks + 2, len(codes) - 1)]
        taken = np.select([np.isin(one, SHORT_FORMS), np.isin(one * np.int64(256) + two, LONG_FORMS)], [1, 2], 0)
        marks, taken = marks[taken > 0], taken[taken > 0]
        starts[marks + 1] = False
        starts[marks + taken + 1] = True
        inside, width = kind != SPACE, np.where(codes < 128, 1, 2)  # of each character in UTF-8
        starts &= inside
        firsts = np.flatnonzero(starts[inside])
        sizes = np.add.reduceat(width[inside], firsts) if len(firsts) else np.zeros(0, np.int64)
        data = np.frombuffer(text.encode(), np.uint8)[np.repeat(inside, width)]
        return data, sizes, np.cumsum(starts)[codes == ord("\n")]

    def _learn(self, chunks: list[str], data: np.ndarray, sizes: np.ndarray, words_before: np.ndarray) -> None:
        """Merge the words of ``chunks``, each of which ends at a line feed."""
        symbols, last = self.inner[data], np.cumsum(sizes) - 1
        symbols[last] = self.final[data[last]]
        ids, sizes = merge_words(symbols, sizes, self.table)
        ends, packed = (np.r_[0, np.cumsum(sizes)][words_before] * 4).tolist(), ids.astype("<u4").tobytes()
        self.known.update(zip(chunks, [packed[a:b] for a, b in zip([0, *ends], ends)]))

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit numbers."""
        out = []
        for rows in runs(np.array([*map(len, texts)], np.int64)):
            split = [t.replace("\n", " ").split(" ") for t in texts[rows]]
            known = self.learn(split)
            out += [b"".join(map(known.__getitem__, chunks)) for chunks in split]
        return out


@lru_cache(maxsize=2)
def load_model(path: str) -> WordModel:
    return WordModel(path)
