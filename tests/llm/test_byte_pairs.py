"""Byte-pair ids and decoded texts against the tokenizers library."""

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest

from waiverwire.llm import byte_pairs

PARTS = ["a", "b", "E", "t", "h", "in", "er", " ", "  ", "'s", "'LL", "é", "ß", "漢", "😀", "\n", ".", "0", "the", "Σ", "\x07", "\x1c",
         "\x85", "-", "<|endoftext|>", "<|", "İ", "՘", "Ᲊ"]
ODD = ["", " ", "a" * 5001, "ab" * 900, "<|endoftext|>", "x" + " " * 4000]


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.MODEL_FILE))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    return ODD + ["".join(rng.choices(PARTS, k=rng.randint(1, 80))) for _ in range(1500)]


def test_ids_and_decoded_texts_equal_the_library(library, texts):
    model = byte_pairs.load_model(byte_pairs.model_path())
    assert model.rules.ordered
    for text, data in zip(texts, model.encode(texts)):
        ids = np.frombuffer(data, "<i4").tolist()
        assert ids == library.encode(text, add_special_tokens=False).ids
        assert model.decode(pa.array([ids], pa.list_(pa.int32()))).to_pylist() == [library.decode(ids, skip_special_tokens=False)]


def test_rules_out_of_order_merge_one_pair_at_a_time():
    # 0 1 2 are symbols; (0 1) makes 3 late, but (3 2) merges before it.
    rules = byte_pairs.MergeRules([3, 0], [2, 1], [4, 3])
    assert not rules.ordered
    ids, lengths = rules.merge(np.array([0, 1, 0, 1, 2, 1]), np.array([5, 1]))
    assert (ids.tolist(), lengths.tolist()) == ([3, 4, 1], [2, 1])


def test_every_row_comes_back_with_its_digests(spark, library, tmp_path):
    rows = [(1, "Hello  there", 5), (1, "Hello  there", 5), (None, None, 5), (2, "", 5), (3, "漢字 " * 3000, 5)]
    spark.createDataFrame(rows, "doc_id long, text string, ids int").write.parquet(f"{tmp_path}/documents.parquet")
    got = byte_pairs.encode_documents(spark, str(tmp_path)).collect()

    def expected(doc_id, text):
        ids = library.encode(text or "", add_special_tokens=False).ids
        digests = [hashlib.sha256(t.encode()).hexdigest() for t in (" ".join(map(str, ids)), library.decode(ids, skip_special_tokens=False))]
        return (doc_id, len(ids), *digests)

    assert sorted((tuple(r) for r in got), key=str) == sorted((expected(i, t) for i, t, _ in rows), key=str)


def test_an_empty_table_gives_no_rows(spark):
    assert byte_pairs.decode(byte_pairs.encode(spark.createDataFrame([], "doc_id long, text string"))).collect() == []
