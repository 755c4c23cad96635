"""Importance resampling and its radix sort against plain versions."""

import math
import random
import re
import zlib
from collections import Counter
from hashlib import sha256

import pytest

from waiverwire.llm import resampling
from waiverwire.llm.radix_sort import radix_sort


def plain_words(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def plain_draw(docs, target, percent, least, longest):
    """Every step with counters and a plain sort."""
    def features(text):
        words = plain_words(text)
        return [zlib.crc32(" ".join(words[i:i + n]).encode()) % 10_000 for n in range(1, longest + 1) for i in range(len(words) - n + 1)]

    s, t = (Counter(b for text in texts for b in features(text)) for texts in ([d[1] for d in docs], target))
    s_all, t_all = sum(s.values()), sum(t.values())
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (s_all + 10_000) / ((s[b] + 1) * (t_all + 10_000)))) for b in s}
    rows = []
    for doc_id, text in docs:
        own = features(text)
        weight = sum(gain[b] for b in own) // len(own) if own else 0
        h = int(sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        score = None if doc_id is None else weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        rows.append([doc_id, len(own), weight, score, None, len(plain_words(text))])
    able = sorted((r for r in rows if r[5] >= least and r[0] is not None), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(able[:len(able) * percent // 100], start=1):
        row[4] = rank
    return sorted((tuple(r[:5]) for r in rows), key=str)


@pytest.mark.parametrize("longest", [1, 2])
def test_draw_equals_a_plain_version(spark, longest):
    rng = random.Random(4)
    words = ["apple", "Pear", "3", "naïve", "漢字", "x_y", "a-b", "ÉTÉ", "the", "of it"]
    docs = [(k * 7919 - 40_000, " ".join(rng.choices(words, k=rng.randint(0, 40)))) for k in range(300)]
    docs += [(5, None), (6, ""), (None, "some text " * 30), (docs[0][0], docs[0][1]), (-(2**63), "apple " * 25), (2**63 - 1, "pear " * 5000)]
    target = ["apple pear apple", None, "", "the 3 漢字"]
    frame = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, score int")  # score: a name of the result
    got = resampling.resample(frame, spark.createDataFrame([(t,) for t in target], "text string"), percent=30, longest=longest)
    assert sorted((tuple(r) for r in got.collect()), key=str) == plain_draw(docs, target, 30, 20, longest)


def test_no_documents_give_no_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert resampling.resample(none, none).collect() == []


def test_radix_sort_orders_hot_and_negative_keys(spark):
    rng = random.Random(5)
    rows = [(rng.choice([0, 0, 0, -7, 2**40, rng.randint(-9, 9)]), rng.randint(-(2**63), 2**63 - 1)) for _ in range(5000)]
    got = radix_sort(spark.createDataFrame(rows, "a long, b long"), ["a", "b"]).collect()
    assert [(r.a, r.b) for r in sorted(got, key=lambda r: r.place)] == sorted(rows)
    assert sorted(r.place for r in got) == list(range(len(rows)))
    one_key = radix_sort(spark.createDataFrame([(3,)] * 50, "a long"), ["a"]).collect()
    assert sorted(r.place for r in one_key) == list(range(50))
