"""Language, toxicity, vector search and archives on small made-up tables."""

import hashlib
import random

import numpy as np

from waiverwire.llm import archives, languages, toxicity, vectors

WORDS = {"en": "the house and this water with that thing which would there".split(),
         "de": "das haus und dieses wasser mit jenem ding welches würde dort".split()}


def test_languages_and_mixtures(spark):
    rng = random.Random(1)
    rows = [(k, " ".join(rng.choices(WORDS[lang], k=20)), lang) for k in range(60) for lang in WORDS]
    model = languages.fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = [(1, "this water would"), (2, "dieses wasser würde"), (3, " 12 !"), (4, None), (5, "the house there " * 20 + "das wasser dort " * 20)]
    docs = spark.createDataFrame([(*r, "x") for r in asked], "doc_id long, text string, score string")
    got = {r.doc_id: r for r in languages.identify(docs, model).collect()}
    assert [got[k].lang_pred for k in (1, 2, 3, 4)] == ["en", "de", "und", "und"]
    assert sorted(got[5].lang_set) == ["de", "en"] and 0.4 < got[5].score < 0.6


def test_machine_learns_a_pair_of_terms():
    # The label is set by two terms together, which no sum of term weights can tell.
    rng = random.Random(4)
    texts, labels = [], []
    for _ in range(1500):
        words = [w for w in ("insult", "people") if rng.random() < 0.5]
        labels.append(int(len(words) == 2))
        texts.append(" ".join([*words, *(f"word{rng.randrange(50)}" for _ in range(3))]))
    lists = [toxicity.terms(t) for t in texts]
    machine = toxicity.fit_machine(lists[:1000], np.array(labels[:1000]))
    assert ((machine.score(lists[1000:]) > 0.5) == np.array(labels[1000:])).mean() > 0.95


def test_vector_search_reaches_the_wanted_recall(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(40, 16))
    data = centres[rng.integers(0, 40, 6000)] + 0.4 * rng.normal(size=(6000, 16))
    rows = [(k, v.tolist()) for k, v in enumerate(data)] + [(6000 + k, data[0].tolist()) for k in range(20)]
    rows += [(7000, None), (7050, [0.0] * 16), (7100, [float("nan")] * 16), (None, data[1].tolist()), (50, data[50].tolist())]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {}
    for r in sorted(vectors.nearest(table, table.where("vec_id % 50 = 0")).collect(), key=lambda r: r["rank"]):
        got.setdefault(r.query_id, []).append(r.vec_id)
    ids, full = np.arange(6020), np.array([v for _, v in rows[:6020]])
    unit = full / np.linalg.norm(full, axis=1, keepdims=True)
    hits = [len({i for _, i in sorted(zip(-(unit @ unit[q]).round(12), ids)) if i != q} and
                set([i for _, i in sorted(zip(-(unit @ unit[q]).round(12), ids)) if i != q][:5]) & set(got[q])) for q in range(0, 6020, 50)]
    assert set(got) == set(range(0, 6020, 50)) and sum(hits) >= 0.9 * 5 * len(hits)
    assert got[0] == list(range(6000, 6005))


def test_archives_round_trip(spark, tmp_path):
    page = "<p>" + "é" * 80
    rows = [(5, "http://b.example/x", page), (3, "http://a.example/y?z", page), (9, "http://a.example/y?z", page), (4, None, None),
            (6, "http://c.example", "short"), (7, "http://c.example", "short"), (None, "not a url\n", page), (8, "http://[bad", "odd"), (10, "http://[bad\tx\ny", "odd")]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    got = {r.page_id: tuple(r)[1:] for r in archives.archive_pages(spark, str(tmp_path)).collect()}
    assert len(got) == len(rows)
    for page_id, _, html in rows:
        data = (html or "").encode()
        refers = 3 if html == page and page_id != 3 else None
        assert got[page_id] == (len(data), hashlib.sha256(data).hexdigest(), "revisit" if refers else "response", refers)


def test_url_keys_sort_by_site():
    assert archives.url_key("http://www.example.com:80/a?b#c") == "com,example,www:80)/a?b"
    assert archives.url_key("http://[bad\tx y") == "http://[bad%09x%20y"
