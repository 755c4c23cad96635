"""Roster changes, weekly moves and swap gains on rows with known results."""

import datetime as dt

from waiverwire.plans import moves

ROSTERS = "league_id long, roster_id int, owner_id string, players array<string>, fetched_at timestamp"
MONDAY = dt.datetime(2024, 9, 2, tzinfo=dt.UTC)


def at(hours):
    return MONDAY + dt.timedelta(hours=hours)


def changes(spark, rows):
    got = moves.roster_changes(spark.createDataFrame(rows, ROSTERS).repartition(3))
    return sorted((r.league_id, r.roster_id, r.change_no, r.fetched_at.replace(tzinfo=dt.UTC), r.owner_id, r.added, r.dropped) for r in got.collect())


def test_changes_follow_fetch_times_not_arrival(spark):
    rows = [
        (1, 1, "a", ["9", "10"], at(5)),            # arrives first, is the third state
        (1, 1, "a", ["10", "2", None, "2"], at(0)),
        (1, 1, "a", ["2", "10"], at(1)),            # the same players: no change
        (1, 1, "a", ["9", "10"], at(5)),            # an exact repeat
        (1, 1, "a", ["9"], at(5)),                  # shorter than the other list of that time
        (1, 1, None, ["10", "9"], at(6)),           # only the owner leaves
        (1, 1, None, None, at(7)),
        (1, 2, None, None, at(3)),                  # a first fetch without players
        (1, 2, None, [], at(4)),
    ]
    assert changes(spark, rows) == [
        (1, 1, 1, at(0), "a", ["10", "2"], []),
        (1, 1, 2, at(5), "a", ["9"], ["2"]),
        (1, 1, 3, at(6), None, [], []),
        (1, 1, 4, at(7), None, [], ["10", "9"]),
        (1, 2, 1, at(3), None, [], []),
    ]


def test_weeks_start_on_monday_and_first_rosters_are_no_moves(spark):
    rows = [(league, 1, "a", ["1", "2"], at(-200)) for league in (1, 2)]
    rows += [(1, 1, "a", ["2", "3"], at(-1)), (2, 1, "a", ["2", "3"], at(0)), (2, 1, "a", ["1", "3"], at(1))]
    directory = spark.createDataFrame([("1", "Al", "Bo"), ("3", "Al", "Bo")], "player_id string, first_name string, last_name string").selectExpr(
        "*", "null as position", "null as team", "null as status")
    got = moves.weekly_moves(moves.roster_changes(spark.createDataFrame(rows, ROSTERS)), directory)
    before, week = dt.date(2024, 8, 26), dt.date(2024, 9, 2)
    assert sorted(tuple(r) for r in got.collect()) == [
        (before, "1", "Al Bo", 0, 1, -1), (before, "3", "Al Bo", 1, 0, 1),
        (week, "1", "Al Bo", 1, 1, 0), (week, "2", None, 0, 1, -1), (week, "3", "Al Bo", 1, 0, 1)]


def test_grades_use_the_latest_crawl_of_each_time(spark):
    crawls = spark.createDataFrame([(1, at(2)), (3, at(6)), (2, at(6)), (4, at(80))], "crawl_id long, snapshot_time timestamp")
    values = spark.createDataFrame([(1, "a", 10), (2, "a", 99), (3, "a", 20), (3, "b", 5), (4, "b", 7)], "crawl_id long, player_id string, value int")
    rows = [(1, 1, 2, at(1), "o", ["a"], []), (1, 1, 3, at(2), "o", ["a", "z"], ["b"]), (1, 1, 4, at(6), None, ["a"], ["b"]),
            (1, 1, 5, at(50), "o", [], ["a", "b"]), (1, 1, 6, at(90), "o", ["b"], []), (1, 1, 1, at(90), "o", ["b"], []), (1, 1, 7, at(91), "p", [], [])]
    changes = spark.createDataFrame(rows, "league_id long, roster_id int, change_no int, fetched_at timestamp, owner_id string, added array<string>, dropped array<string>")
    got = {r.change_no: tuple(r)[5:] for r in moves.graded(changes, crawls, values).collect()}
    assert got == {2: (None, None, None, 0, 0, 0), 3: (10, 0, 10, 0, 7, -7), 4: (20, 5, 15, 0, 7, -7), 5: (0, 25, -25, 0, 7, -7), 6: (7, 0, 7, 7, 0, 7)}
    none = moves.graded(changes, crawls.limit(0), values).collect()
    assert len(none) == 5 and all(tuple(r)[5:] == (None,) * 6 for r in none)


def test_every_real_move_is_graded(spark, sf001):
    real = moves.roster_history(spark, sf001).where("change_no > 1 and (size(added) > 0 or size(dropped) > 0)").count()
    rows = moves.move_grades(spark, sf001).collect()
    assert real and len(rows) == real and any(r.gain_now for r in rows)


def test_gain_needs_both_values(spark):
    swaps = spark.createDataFrame([(1, "o", k, "Add", a, d, 50, 40) for k, (a, d) in enumerate([("A", "B"), ("A", "gone")], start=1)],
                                  "league_id long, owner_id string, swap_no int, verdict string, add_player string, drop_player string, add_value int, drop_value int")
    now = spark.createDataFrame([("A", 60), ("A", 55), ("B", 43)], "player string, value int")
    got = sorted((r.swap_no, r.add_value_now, r.drop_value_now, r.gain) for r in moves.gains_since(swaps, now).collect())
    assert got == [(1, 60, 43, 7), (2, 60, None, None)]


def test_backtest_and_freshness_agree_with_the_jobs_they_look_at(spark, sf001):
    from waiverwire.plans.linking import blended

    now = {}
    for r in blended(spark, sf001).collect():
        now[r.player] = max(r.value, now.get(r.player, -1))
    swaps = moves.swap_backtest(spark, sf001).collect()
    assert swaps and all((r.add_value_now, r.drop_value_now) == (now.get(r.add_player), now.get(r.drop_player)) for r in swaps)
    ages = moves.crawl_freshness(spark, sf001).collect()
    assert len(ages) == 3 * spark.read.parquet(f"{sf001}/leagues.parquet").count()
    for r in ages:
        assert r.age_hours is None if r.roster_time is None or r.crawl_time is None else (
            abs((r.roster_time - r.crawl_time).total_seconds() / 3600 - r.age_hours) < 1e-6)
