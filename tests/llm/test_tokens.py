"""Token ids against the tokenizer libraries, and packed sequences against their bounds."""

import hashlib
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from waiverwire.llm import packing, pieces, word_tokens

PARTS = ["a", "b", "E", "t", "h", "in", "er", " ", "  ", "▁", "'s", "é", "ß", "漢", "😀", "\n", ".", "0", "the", "Σ", "\x07", "-"]
ODD = ["", " a", "  a  b ", "a▁b", "\t\n x", "<s>hi</s>", "\x00a", " ", "한국어 漢字😀", "a" * 3001, " " * 300 + "x", "<|endoftext|> a", "ab" * 900]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    return ODD + ["".join(rng.choices(PARTS, k=rng.randint(1, 60))) for _ in range(800)]


def test_piece_ids_equal_the_library(texts):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE)
    model, library = pieces.load_model(path), SentencePieceProcessor(model_file=path)
    for text in texts:
        ids = library.encode(text)
        assert pieces.encode(model, text) == ids
        assert model.decode(ids) == library.decode(ids)


def test_word_ids_equal_the_library(texts):
    model = word_tokens.load_model(os.path.join(os.environ["TOKENIZER_DIR"], packing.MODEL_FILE))
    for text, data in zip(texts, model.encode_all(texts)):
        assert np.frombuffer(data, "<u4").tolist() == model.library.encode(text, add_special_tokens=False).ids


def test_latin_text_is_split_like_any_other():
    model, rng = word_tokens.load_model(os.path.join(os.environ["TOKENIZER_DIR"], packing.MODEL_FILE)), random.Random(3)
    signs = ["'s", "'ll", "'re", "'ve", "'", "''", "s", "l", "é", "²", "7", "-", ".", "\n", "\n", "\t", *map(chr, range(256))]
    for text in ["\n", "a\n", "'\n", "'l\n", *("".join(rng.choices(signs, k=rng.randint(1, 200))).lower() + "\n" for _ in range(500))]:
        for found, expected in zip(model._split_latin(text), model._split(text), strict=True):
            assert found.tolist() == expected.tolist()


def test_piece_digests_keep_every_row(spark):
    rows = [(1, "Hello  there"), (1, "Hello  there"), (None, None), (2, "")]
    got = spark.createDataFrame(rows, "doc_id long, text string").transform(
        lambda d: pieces.piece_digests(d, os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE))).collect()
    assert sorted(str(r.doc_id) for r in got) == ["1", "1", "2", "None"]
    assert {r.decoded_sha256 for r in got} == {hashlib.sha256(t).hexdigest() for t in (b"Hello  there", b"")}


def test_plan_places_every_piece_and_wastes_little():
    rng = random.Random(2)
    lengths = Counter(min(4096, int(rng.lognormvariate(6.4, 1)) + 1) for _ in range(20_000))
    plan = packing.plan_sequences(lengths)
    placed = Counter()
    for times, held in plan:
        assert sum(n * c for n, c in held) <= 4096
        for n, c in held:
            placed[n] += c * times
    assert placed == lengths
    assert sum(t for t, _ in plan) <= 1.01 * -(-sum(n * c for n, c in lengths.items()) // 4096) + 1


def test_packed_sequences_have_no_gaps(spark):
    rows = [(k, "word " * (k * 37 % 900)) for k in range(60)] + [(7, "word " * 9000), (None, None), (3, "x"), (3, "x")]
    got = packing.pack(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len([r for r in got if r.piece == 0]) == len(rows)
    assert [r.length for r in sorted(got, key=lambda r: r.piece) if r.doc_id == 7 and r.start >= 0 and r.piece > 0] == [4096, 809]
    ends = Counter()
    for row in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == ends[row.sequence_id]
        ends[row.sequence_id] += row.length
    assert max(ends.values()) <= 4096
    assert next(r for r in got if r.doc_id is None).ids == np.array([1], "<u4").tobytes()


def test_packed_ids_are_those_of_the_texts(spark, tmp_path):
    rows = [(1, "A short text."), (2, "word " * 9000), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(packing.pack(docs).collect(), key=lambda r: (r.doc_id, r.piece))
    model = word_tokens.load_model(os.path.join(os.environ["TOKENIZER_DIR"], packing.MODEL_FILE))
    for doc, text in rows:
        ids = np.frombuffer(b"".join(r.ids for r in got if r.doc_id == doc), "<u4").tolist()
        assert ids == [*model.library.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    sums = {(r.doc_id, r.piece): r.ids_crc32 for r in packing.pack_documents(spark, str(tmp_path)).collect()}
    assert sums == {(r.doc_id, r.piece): zlib.crc32(r.ids) for r in got}


def test_empty_table_packs_to_nothing(spark):
    assert packing.pack(spark.createDataFrame([], "doc_id long, text string")).count() == 0
