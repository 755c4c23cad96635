"""The stages from raw documents to packed sequences."""

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


def table(spark, rows, lang="en"):
    return spark.createDataFrame([(k, t, lang, "web", len(t or "")) for k, t in rows], SCHEMA)


def test_copies_with_several_edits_are_near_copies(spark):
    words = [f"w{k}" for k in range(100)]
    edited = [*words[:30], "x", *words[31:60], "y", *words[61:]]  # 86 of 106 runs of five words, 92 of 104 of three
    other = [f"v{k}" for k in range(100)]
    docs = table(spark, [(k, " ".join(t)) for k, t in enumerate((words, edited, other))])
    assert sorted(r.doc_id for r in corpus_pipeline.keep_one_of_near_copies(spark, docs, "").collect()) == [0, 2]


def test_unlabelled_documents_are_kept(spark):
    docs = table(spark, [(1, "A text of some words."), (2, "12 34 !"), (3, None), (4, "Noch ein Text.")], lang=None)
    got = corpus_pipeline.keep_known_languages(spark, docs, "").collect()
    assert sorted((r.doc_id, r.lang) for r in got) == [(1, "und"), (4, "und")]


def test_columns_named_like_a_prediction_are_kept(spark):
    docs = spark.createDataFrame([(1, "A text of some words.", None, 7, "x")], "doc_id long, text string, lang string, score int, lang_pred string")
    assert corpus_pipeline.keep_known_languages(spark, docs, "").collect() == [(1, "A text of some words.", "und", 7, "x")]
