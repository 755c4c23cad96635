"""Replacement level, value over replacement and both kinds of swaps."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from waiverwire.plans import pairing, recommendations
from waiverwire.plans.leagues import replacement_levels
from waiverwire.plans.recommendations import Recommender, definite

SCHEMA = ("league_id bigint, pool string, owner_id string, player string, matched_player string, section string, "
          "section_rank int, position string, value int, vorp double, season_rank int, team string")

# A made-up league: five free agents and one owner's three roster players.
FREE = [("f1", "WR", 14, 1.8, 300), ("f2", "WR", 13, 0.8, 120), ("f3", "WR", 12, -0.2, 300),
        ("f4", "TE", 11, 0.0, 90), ("f5", "WR", 4, -8.2, 300)]
ROSTER = [("r1", "WR", 9, -3.2, 200), ("r2", "WR", 10, -2.2, 300), ("r3", "TE", 13, 0.0, 150)]


def pools(spark, league=1, owner="o1"):
    rows = [(league, "free", None, p, p, pos, i, pos, v, vorp, rank, "T")
            for i, (p, pos, v, vorp, rank) in enumerate(FREE, 1)]
    rows += [(league, "roster", owner, p, p, pos, 100 + i, pos, v, vorp, rank, "T")
             for i, (p, pos, v, vorp, rank) in enumerate(ROSTER, 1)]
    return spark.createDataFrame(rows, SCHEMA)


def settings(spark, tolerance, maybe):
    return spark.createDataFrame([(1, tolerance, maybe)], "league_id bigint, tolerance int, recommend_maybe boolean")


def test_replacement_level(spark):
    free = pools(spark).filter("pool = 'free'")
    got = {r.b_position: r.baseline for r in replacement_levels(free).collect()}
    assert got == {"WR": 12.25}


def overall(spark, tolerance, maybe):
    out = Recommender(pools(spark), settings(spark, tolerance, maybe)).overall()
    return [(r.swap_no, r.add_player, r.drop_player, r.verdict) for r in out.orderBy("swap_no").collect()]


def test_overall_swaps(spark):
    assert overall(spark, 0, True) == [(1, "f1", "r1", "Maybe Add"), (2, "f2", "r2", "Add")]
    assert overall(spark, 3, True) == [(1, "f1", "r1", "Maybe Add"), (2, "f2", "r2", "Add"),
                                       (3, "f4", "r3", "Maybe Add")]
    assert overall(spark, 0, False) == [(2, "f2", "r2", "Add")]
    assert overall(spark, 0, None) == [(2, "f2", "r2", "Add")]


def position(spark, tolerance):
    out = Recommender(pools(spark), settings(spark, tolerance, True)).position()
    return sorted((r.drop_player, r.candidate_no, r.add_player, r.verdict) for r in out.collect())


def test_position_swaps(spark):
    base = [("r1", 1, "f1", "Maybe Add"), ("r1", 2, "f2", "Add"), ("r1", 3, "f3", "Maybe Add"),
            ("r2", 1, "f1", "Add"), ("r2", 2, "f2", "Add"), ("r2", 3, "f3", "Add")]
    assert position(spark, 0) == base
    assert position(spark, 3) == sorted(base + [("r3", 1, "f4", "Maybe Add")])


def greedy(free, roster, tolerance):
    """Plain sequential pairing: the rule the fold must reproduce."""
    free = sorted(free, key=lambda f: (-f[2], f[0]))
    roster = sorted(roster, key=lambda r: (r[2], r[0]))[:10]
    used, out = set(), []
    for f in free:
        for r in roster:
            if r[0] in used:
                continue
            ok = f[2] > r[2] or (r[2] <= f[2] + tolerance and (f[3] > r[3] or f[4] < r[4]))
            if ok:
                used.add(r[0])
                out.append((f[0], r[0]))
                break
    return out


def test_fold_matches_sequential_loop(spark):
    rng = random.Random(3)
    rows, expected = [], {}
    for owner in range(40):
        free = [(f"f{owner}_{i}", "WR", rng.randint(0, 30), round(rng.uniform(-5, 5), 1), rng.randint(1, 300))
                for i in range(rng.randint(0, 25))]
        roster = [(f"r{owner}_{i}", "WR", rng.randint(0, 30), round(rng.uniform(-5, 5), 1), rng.randint(1, 300))
                  for i in range(rng.randint(0, 14))]
        league = owner
        rows += [(league, "free", None, p, p, "QB", i, pos, v, vorp, rank, None)
                 for i, (p, pos, v, vorp, rank) in enumerate(free)]
        rows += [(league, "roster", "o", p, p, "QB", 100 + i, pos, v, vorp, rank, None)
                 for i, (p, pos, v, vorp, rank) in enumerate(roster)]
        expected[league] = greedy(free, roster, league % 4)
    scored = spark.createDataFrame(rows, SCHEMA)
    cfg = spark.createDataFrame([(lg, lg % 4, True) for lg in range(40)],
                                "league_id bigint, tolerance int, recommend_maybe boolean")
    got = {}
    for r in Recommender(scored, cfg).overall().orderBy("league_id", "swap_no").collect():
        got.setdefault(r.league_id, []).append((r.add_player, r.drop_player))
    for league, pairs in expected.items():
        assert got.get(league, []) == pairs, league


def test_owners_of_a_very_large_league_are_dealt_to_buckets(spark, monkeypatch):
    monkeypatch.setattr(recommendations, "BUCKET_ROWS", 1000)
    rng = random.Random(6)
    player = lambda name: (name, "WR", rng.randint(0, 30), round(rng.uniform(-5, 5), 1), rng.randint(1, 300))
    free = [player(f"f{i}") for i in range(30)]
    rosters = {f"o{k}": [player(f"r{k}_{i}") for i in range(5)] for k in range(3000)}
    row = lambda pool, owner, i, p: (7, pool, owner, p[0], p[0], "QB", i, *p[1:], None)
    rows = [row("free", None, i, p) for i, p in enumerate(free)]
    rows += [row("roster", owner, i, p) for owner, own in rosters.items() for i, p in enumerate(own)]
    scored = spark.createDataFrame(rows, SCHEMA)
    cfg = spark.createDataFrame([(7, 2, True), (8, 0, True)], "league_id bigint, tolerance int, recommend_maybe boolean")
    dealt, _ = recommendations.in_buckets(scored, cfg)
    sizes = [r["count"] for r in dealt.groupBy("bucket").count().collect()]
    assert len(sizes) == 15 and max(sizes) < 2 * 1000
    got = {}
    for r in Recommender(scored, cfg).overall().orderBy("swap_no").collect():
        got.setdefault(r.owner_id, []).append((r.add_player, r.drop_player))
    assert all(got.get(owner, []) == greedy(free, own, 2) for owner, own in rosters.items())


def test_swaps_within_rows_match_sequential_loop():
    rng = np.random.default_rng(8)
    size, rows = 90, 60
    value, position = np.sort(rng.integers(0, 30, size))[::-1], rng.integers(0, 3, size)
    names = [f"p{k:02}" for k in range(size)]
    players = pairing.Players(value, rng.integers(1, 300, size), position, rng.random(size) < 0.9, np.lexsort((np.arange(size), value)))
    free, held = rng.random((rows, size)) < 0.3, rng.random((rows, size)) < 0.15
    levels = [[12.125, None, 9.75]] * rows

    def words(flags):
        padded = np.pad(flags, ((0, 0), (0, 128 - size)))
        return pa.array(np.packbits(padded, axis=1, bitorder="little").view("<i8").tolist(), pa.list_(pa.int64()))

    # A first row that is cut off again shows that slices are read where they begin.
    batch = pa.RecordBatch.from_arrays(
        [words(free), words(held), pa.array(levels, pa.list_(pa.float64())), pa.array([k % 4 for k in range(rows)]), pa.array([[True, False, None][k % 3] for k in range(rows)])],
        names=["free", "held", "baselines", "tolerance", "recommend_maybe"]).slice(1)
    owners = pairing.Owners(batch, players)
    got, same_position = owners.overall(), owners.position()
    for k in range(1, rows):
        row = lambda no: (names[no], position[no], int(value[no]), 0.0 if position[no] == 1 else round(value[no] - levels[0][position[no]], 1), int(players.season_rank[no]))
        adds, drops = [row(no) for no in np.flatnonzero(free[k] & players.allowed)], [row(no) for no in np.flatnonzero(held[k])]
        certain = lambda a, d: a[2] > d[2] and a[3] >= d[3] and a[4] <= d[4]
        by_name = {r[0]: r for r in adds + drops}
        expected = [(no, a, d) for no, (a, d) in enumerate(greedy(adds, drops, k % 4), 1) if k % 3 == 0 or certain(by_name[a], by_name[d])]
        mine = got.row == k - 1
        assert [(no, names[a], names[d]) for no, a, d in zip(got.number[mine], got.add[mine], got.drop[mine])] == expected
        expected = set()
        for d in sorted(drops, key=lambda r: (r[2], r[0]))[:10]:
            fits = [a for a in adds if a[1] == d[1] and (a[2] > d[2] or (d[2] <= a[2] + k % 4 and (a[3] > d[3] or a[4] < d[4])))]
            expected |= {(no, a[0], d[0]) for no, a in enumerate(fits, 1) if k % 3 == 0 or certain(a, d)}
        mine = same_position.row == k - 1
        assert {(no, names[a], names[d]) for no, a, d in zip(same_position.number[mine], same_position.add[mine], same_position.drop[mine])} == expected


def test_values_of_the_next_free_agents():
    free = np.array([[1, 1, 1, 1, 1], [1, 0, 1, 1, 1], [0, 0, 0, 0, 0]], bool)
    row, player, below = pairing.values_below(free, np.array([9, 8, 6, 4, 2]), np.array([0, 1, 0, 0, 1]), (0.5, 0.25))
    got = {(r, p): b for r, p, b in zip(row.tolist(), player.tolist(), below.tolist()) if b == b}
    assert len(row) == 9 and got == {(0, 0): 4.0, (1, 0): 4.0}
