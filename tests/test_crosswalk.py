"""Linking the market's player ids to the platform's, on rows with known results."""

import datetime as dt

from pyspark.sql import functions as F

from waiverwire.plans import crosswalk

DAY = dt.date(2024, 9, 2)


def test_position_and_age_tell_namesakes_apart(spark):
    players = spark.createDataFrame(
        [("a", "Al Bowden Jr.", "WR", 24, DAY), ("b", "Al Bowden", "RB", 30, DAY), ("c", "Al Bowden", None, None, DAY),
         ("d", "Al Bowden", "WR", 28, DAY), ("e", "Nobody Else", "QB", 25, DAY), ("f", "Al Bowdin", "RB", 24, DAY)],
        "market_id string, player string, position string, age int, day date")
    directory = spark.createDataFrame(
        [("1", "Al", "Bowden", "WR", dt.date(2000, 9, 3)),   # 23, a day before the birthday
         ("2", "Al", "Bowden", "WR", dt.date(1990, 1, 1)), ("3", "Al", "Bowden", "RB", None), ("4", "Alan", "Crowder", "", dt.date(2000, 1, 1))],
        "player_id string, first_name string, last_name string, position string, birth_date date").selectExpr("*", "null as team", "null as status")
    got = {r.market_id: (r.status, r.player_id, r.match_score, r.candidates) for r in crosswalk.link_players(players, directory).collect()}
    assert got == {"a": ("linked", "1", 100, 1), "b": ("linked", "3", 100, 1), "c": ("ambiguous", None, 100, 3),
                   "d": ("missing", None, None, 0), "e": ("missing", None, None, 0), "f": ("missing", None, None, 0)}


def test_latest_card_describes_a_player(spark):
    at = lambda hour: dt.datetime(2024, 9, 2, hour, tzinfo=dt.UTC)
    cards = spark.createDataFrame(
        [("x", "Old", "WR", 20, at(1), 9, 9), ("x", "New", None, 21, at(2), 1, 2), ("x", "Same page", "WR", 21, at(2), 1, 1),
         ("p", "2025 Early 1st", "PICK", None, at(1), 1, 3), ("", "No id", "WR", 20, at(1), 1, 4), (None, "No id", "WR", 20, at(1), 1, 5)],
        "player_id string, player string, position string, age int, fetched_at timestamp, page_id long, card_order int")
    assert [tuple(r) for r in crosswalk.latest_players(cards).collect()] == [("x", "New", None, 21, DAY)]


def test_full_years(spark):
    rows = spark.createDataFrame([(dt.date(2000, 9, 2), 24), (dt.date(2000, 9, 3), 23), (dt.date(2000, 12, 1), 23), (dt.date(2001, 2, 28), 23)], "born date, years int")
    assert all(r.years == r.got for r in rows.select("years", crosswalk.full_years(F.col("born"), F.lit(DAY)).alias("got")).collect())


def test_every_market_id_once(spark, sf001):
    rows = crosswalk.player_crosswalk(spark, sf001).collect()
    assert len({r.market_id for r in rows}) == len(rows)
    assert sum(r.status == "linked" for r in rows) > len(rows) / 2
