"""The comparison history, draft picks on the market, and the lasting store."""

import datetime as dt

from pyspark.sql import functions as F

from waiverwire.plans import comparisons
from waiverwire.plans.linking import Boards, compared
from waiverwire.sources.pages import Landed
from waiverwire.store import Store

DAY = dt.datetime(2024, 7, 1, tzinfo=dt.UTC)


def at(hours):
    return DAY + dt.timedelta(hours=hours)


def test_newest_board_known_on_each_date(spark):
    crawls = spark.createDataFrame(
        [(1, at(1), at(2)), (2, at(9), at(20)),   # published later, fetched later the same day
         (3, None, at(30)), (4, at(3), at(31)), (5, at(9), at(80))], "crawl_id long, snapshot_time timestamp, crawl_time timestamp")
    dates = spark.createDataFrame([(at(24 * d).date(), at(24 * d + h)) for d, h in ((-1, 5), (0, 10), (1, 8), (3, 8), (5, 0))],
                                  "run_date date, as_of timestamp")
    got = {(r.run_date - DAY.date()).days: r.crawl_id for r in comparisons.newest_known(dates, crawls).collect()}
    assert got == {0: 1, 1: 2, 3: 5, 5: 5}


def test_picks_link_to_their_tier_of_the_earliest_year(spark):
    market = spark.createDataFrame([("2025 Early 1st", "PICK", 90), ("2025 Late 1st", "PICK", 70), ("2025 Mid 2nd", "PICK", 40), ("2026 Mid 1st", "PICK", 99),
                                    ("2024 Early 1st", "WR", 1)], "player string, position string, market_value int")
    labels = ["1.04", "1.1", "1.10.", "1.12", "2.05", "1.05", "1.13", "1.00", "Early 1st", None]
    picks = spark.createDataFrame([(k, x) for k, x in enumerate(labels)], "item_no int, item string")
    got = {r["item"]: r.matched_item for r in comparisons.matched_picks(picks, market).collect()}
    assert got == {"1.04": "2025 Early 1st", "1.1": "2025 Late 1st", "1.10.": "2025 Late 1st", "1.12": "2025 Late 1st", "2.05": "2025 Mid 2nd"}


def test_history_equals_a_comparison_made_on_the_day_and_a_rerun_changes_nothing(spark, sf001, tmp_path):
    store = Store(spark, str(tmp_path))
    history = comparisons.comparison_history(spark, sf001, store)
    first = sorted(map(tuple, history.collect()))
    assert sorted(map(tuple, comparisons.comparison_history(spark, sf001, store).collect())) == first
    pages = spark.read.parquet(f"{sf001}/landed_pages.parquet")
    start = pages.groupBy("crawl_id").agg(F.min("fetched_at").alias("t"))
    date = max(r[0] for r in first)
    rows = [r for r in first if r[0] == date]
    as_of = start.where(F.col("crawl_id") == rows[0][1]).first().t
    known = pages.join(start.where(F.col("t") <= F.lit(as_of)), "crawl_id", "left_semi")
    that_day = compared(Boards(Landed(known))).select(*comparisons.HISTORY_COLUMNS[3:])
    assert sorted(map(tuple, that_day.collect())) == [r[3:] for r in rows]


def test_buys_and_sells_follow_the_gap(spark, sf001):
    rows = comparisons.buy_sell_check(spark, sf001).collect()
    assert {r.section for r in rows} > {"QB", "Draft Picks"}
    assert min(r.market_score for r in rows) == 0
    assert all(r.signal == ("buy" if r.gap > 0 else "sell" if r.gap < 0 else "hold") and r.gap == r.expert_score - r.market_score for r in rows)


def test_outcomes_after_the_first_date_thirty_days_on(spark):
    day = lambda n: DAY.date() + dt.timedelta(days=n)
    dates = spark.createDataFrame([(day(n),) for n in (0, 29, 31, 40, 61)], "run_date date")
    boards = spark.createDataFrame([(day(31), "A", 12), (day(31), "B", 5), (day(40), "C", 99), (day(61), "A", 12), (day(61), "a", 1), (day(29), "A", 50)],
                                   "run_date date, player string, market_value int")
    history = spark.createDataFrame(
        [(day(0), "QB", "A", 10, 3), (day(0), "QB", "B", 8, 1), (day(0), "QB", "C", 7, 2), (day(31), "QB", "A", 12, -1),
         (day(0), "RB", "C", 7, 0), (day(40), "RB", "A", 1, 5)], "run_date date, section string, matched_player string, market_value int, gap int")
    got = sorted(map(tuple, comparisons.outcomes_of(history, dates, boards).collect()))
    assert got == [("QB", "buy", 3, 1, 1, 0, 1, -0.5), ("QB", "sell", 1, 0, 0, 1, 0, 0.0), ("RB", "hold", 1, 0, 0, 0, 1, None)]


def test_outcomes_count_every_comparison_old_enough(spark, sf001, tmp_path):
    history = comparisons.comparison_history(spark, sf001, Store(spark, str(tmp_path))).collect()
    last = max(r[0] for r in history)
    old = sum(r.run_date <= last - dt.timedelta(days=10) for r in history)
    rows = comparisons.gap_outcomes(spark, sf001, days=10).collect()
    assert old and sum(r.players for r in rows) == old
    assert all(r.players == r.risen + r.fallen + r.unchanged + r.gone for r in rows)


def test_store_replaces_or_adds_whole_pieces(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    frame = lambda rows: spark.createDataFrame(rows, "day string, n int")
    assert store.read("t", frame([(None, 1)])).collect() == []
    store.replace(frame([("a", 1), ("a", 2), ("b", 3)]), "t", ["day"])
    assert sorted(store.replace(frame([("a", 9)]), "t", ["day"]).collect()) == [("a", 9), ("b", 3)]
    assert store.add_missing(frame([("a", 5), ("c", 6)]), "t", ["day"]).collect() == [("c", 6)]
    assert store.add_missing(frame([("a", 5), ("c", 6)]), "t", ["day"]).collect() == []
    assert sorted(store.read("t", frame([(None, 1)])).collect()) == [("a", 9), ("b", 3), ("c", 6)]
