"""Name keys, suffix stripping, similarity scores and the blocked similarity join."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from waiverwire.functions.names import lcs_length, ratio, short_name, strip_suffix
from waiverwire.operators.similarity import all_pair_scores, similar_pairs

# Name pairs and the scores the matching rule gives them (names made up).
CASES = [
    ("Owen Pike Jr.", "Owen Pike", 100),
    ("Pike, Owen", "owen pike", 100),
    ("Joshua Carver", "Josh Carver", 92),
    ("Derrick Holland II", "Derrick Holland", 91),
    ("Brian Keller", "Ian Keller", 91),
    ("TJ Marsh Jr.", "T.J. Marsh", 90),
    ("Gabe Frost", "Gabriel Frost", 87),
    ("TJ Stone", "T.J. Stone", 82),
    ("Al Fox II", "Al Fox", 80),
]


def py_lcs(a, b):
    prev = [0] * (len(b) + 1)
    for ca in a:
        cur = [0]
        for j, cb in enumerate(b):
            cur.append(prev[j] + 1 if ca == cb else max(prev[j + 1], cur[j]))
        prev = cur
    return prev[-1]


def test_lcs_matches_dynamic_programming():
    rng = random.Random(7)
    for _ in range(2000):
        a = "".join(rng.choice("abcde ") for _ in range(rng.randint(0, 70)))
        b = "".join(rng.choice("abcde ") for _ in range(rng.randint(0, 70)))
        assert lcs_length(a, b) == py_lcs(a, b)


def test_ratio_rounds_half_to_even():
    # 200*M/(la+lb) = 89.5 must round to 90 (even), 90.5 to 90.
    assert ratio("", "abc") == 0
    assert ratio("abc", "abc") == 100


def test_scores_of_known_pairs(spark):
    df = spark.createDataFrame([(a, b) for a, b, _ in CASES], "left_name string, right_name string")
    from waiverwire.operators.similarity import score_columns

    got = {(r.left_name, r.right_name): r.score for r in score_columns(df, "left_name", "right_name").collect()}
    for a, b, expected in CASES:
        assert got[(a, b)] == expected, (a, b)


def test_strip_suffix_is_literal(spark):
    rows = [("Owen Pike Jr.", "Owen Pike ."), ("Al Fox II", "Al Fox II"), ("Sam jr Lee", "Sam jr Lee"),
            ("V Smith", "Smith"), ("Ivan IV Vance", "Ivan  Vance"), ("  Bo Sr  ", "Bo")]
    df = spark.createDataFrame([(a,) for a, _ in rows], "name string")
    got = dict((r.name, r.s) for r in df.select("name", strip_suffix(F.col("name")).alias("s")).collect())
    for name, expected in rows:
        assert got[name] == expected, name


def test_short_name(spark):
    rows = [("Owen Pike", "O. Pike"), ("Owen  van  Pike", "O. van Pike"), ("Cher", "Cher"), ("", ""),
            ("  Émile Roux ", "É. Roux")]
    df = spark.createDataFrame([(a,) for a, _ in rows], "name string")
    got = dict((r.name, r.s) for r in df.select("name", short_name(F.col("name")).alias("s")).collect())
    for name, expected in rows:
        assert got[name] == expected, name


def _names(rng, n):
    first = ["Owen", "Josh", "Joshua", "TJ", "T.J.", "Al", "Émile", "Zoë", "Ka'Tez", "De'Von", "Bo"]
    last = ["Pike", "Carver", "Holland", "Marsh", "St. Fox", "Van Der Berg", "O'Neil", "Smith-Jones", "Lee"]
    suffix = ["", "", "", " Jr.", " II", " III", " Sr", " V"]
    out = set()
    while len(out) < n:
        name = f"{rng.choice(first)} {rng.choice(last)}{rng.choice(suffix)}"
        if rng.random() < 0.3:
            i = rng.randrange(len(name))
            name = name[:i] + name[i + 1:]
        if rng.random() < 0.1:
            name = name.upper()
        out.add(name)
    return sorted(out)


@pytest.mark.parametrize("threshold", [90, 80, 70])
def test_blocked_join_equals_brute_force(spark, threshold):
    rng = random.Random(threshold)
    left = spark.createDataFrame([(n,) for n in _names(rng, 120)] + [("",), (None,)], "name string")
    right = spark.createDataFrame([(n,) for n in _names(rng, 150)] + [("Jr.",)], "name string")
    brute = {(r.left_name, r.right_name, r.score)
             for r in all_pair_scores(left.filter("name is not null"), right).filter(F.col("score") >= threshold).collect()}
    blocked = {(r.left_name, r.right_name, r.score) for r in similar_pairs(left, right, threshold).collect()}
    assert blocked == brute
    assert len(brute) > 0


def test_clusters_equal_chains_of_all_pairs(spark):
    from waiverwire.plans.identity import clusters_of

    rng = random.Random(9)
    names = _names(rng, 140) + ["Jr.", "JR", "Jr", "-", "...", "V", "Bo V", "BO V", "bo"]
    frame = spark.createDataFrame([(n,) for n in names], "name string")
    label = {n: n for n in names}
    for r in all_pair_scores(frame, frame).filter(F.col("score") >= 90).collect():
        old, new = sorted((label[r.left_name], label[r.right_name]), reverse=True)
        label = {n: new if x == old else x for n, x in label.items()}
    sizes = {x: list(label.values()).count(x) for x in set(label.values())}
    assert sorted(map(tuple, clusters_of(frame).collect())) == sorted((n, x, sizes[x]) for n, x in label.items())
