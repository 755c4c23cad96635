"""Comparing the expert with the market over time, and both for players and draft picks.

The history has one comparison for each day with a market board. It uses only what was
known then, so later crawls never change it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waiverwire.functions.scoring import blended_value, with_minmax_score
from waiverwire.functions.text import utc_date
from waiverwire.operators.similarity import MATCH_THRESHOLD, similar_pairs
from waiverwire.plans import boards as B
from waiverwire.plans.linking import Boards, best_matches
from waiverwire.session import materialize
from waiverwire.sources.pages import Landed
from waiverwire.store import Store

HISTORY_COLUMNS = ["run_date", "market_crawl_id", "expert_crawl_id", "section", "section_rank", "player", "matched_player",
                   "match_score", "expert_value", "market_value", "expert_score", "market_score", "gap", "value"]
#: Days after which the market is asked whether it has moved.
FOLLOW_DAYS = 30


def newest_known(dates: DataFrame, crawls: DataFrame) -> DataFrame:
    """(run_date, crawl_id): for each row (run_date, as_of), the best of the ``crawls`` fetched by then.

    ``crawls`` has crawl_id, snapshot_time and crawl_time, the time of its first fetch; best is the latest
    snapshot_time, then the greatest id. Dates without any give no row. Crawls are reduced to the best one of each
    day before days are put in order, so no task ever holds more than one row a day.
    """
    rank = F.struct(F.col("snapshot_time").isNotNull().alias("dated"), "snapshot_time", "crawl_id")
    ranked = crawls.select(utc_date(F.col("crawl_time")).alias("day"), "crawl_time", rank.alias("rank"))
    days = ranked.groupBy("day").agg(F.max("rank").alias("rank")).unionByName(
        dates.select(F.col("run_date").alias("day")), allowMissingColumns=True).groupBy("day").agg(F.max("rank").alias("rank"))
    earlier = F.max("rank").over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1))
    before = days.select("day", earlier.alias("rank")).join(dates, F.col("day") == F.col("run_date"))
    same_day = ranked.join(dates, (F.col("day") == F.col("run_date")) & (F.col("crawl_time") <= F.col("as_of")))
    known = before.select("run_date", "rank").unionByName(same_day.select("run_date", "rank"))
    return known.groupBy("run_date").agg(F.max("rank").alias("rank")).where("rank is not null").select("run_date", "rank.crawl_id")


def run_dates(landed: Landed) -> DataFrame:
    """(run_date, as_of, market_crawl_id): the days with a usable market crawl, and the time and id of the day's latest."""
    latest = F.max(F.struct("snapshot_time", "crawl_id"))
    return B.market_crawls(landed).where("usable").groupBy(utc_date(F.col("snapshot_time")).alias("run_date")).agg(latest.alias("c")).select(
        "run_date", F.col("c.snapshot_time").alias("as_of"), F.col("c.crawl_id").alias("market_crawl_id"))


def comparisons_of(landed: Landed, threshold: int = MATCH_THRESHOLD) -> DataFrame:
    """One row per run date and expert row that a market player of the same date matches."""
    dates = materialize(run_dates(landed), "run-dates")
    expert_crawls = B.expert_crawls(landed).join(B.crawl_start(landed), "crawl_id")
    known = newest_known(dates, expert_crawls).withColumnRenamed("crawl_id", "expert_crawl_id")
    runs = materialize(dates.join(known, "run_date").drop("as_of"), "runs")
    expert = B.expert_board_of(landed).withColumnRenamed("crawl_id", "expert_crawl_id").join(runs, "expert_crawl_id").select(
        "run_date", "market_crawl_id", "expert_crawl_id", F.col("position").alias("section"), "section_rank", "player", "expert_value", "expert_score")
    market = B.market_board_of(landed).withColumnRenamed("crawl_id", "market_crawl_id").join(
        runs.select("run_date", "market_crawl_id"), "market_crawl_id").select(
        "run_date", F.col("player").alias("matched_player"), "market_value", "page_no", "card_order")
    expert, market = materialize(expert, "expert-by-date"), materialize(market, "market-by-date")
    # Most names occur on most dates, so each pair of names is scored once.
    pairs = similar_pairs(expert.select(F.col("player").alias("name")), market.select(F.col("matched_player").alias("name")), threshold)
    pairs = pairs.select(F.col("left_name").alias("player"), F.col("right_name").alias("matched_player"), F.col("score").alias("match_score"))
    found = expert.join(pairs, "player").join(market, ["run_date", "matched_player"])
    own = [c for c in expert.columns if c != "run_date"]
    best = found.groupBy("run_date", "section", "section_rank").agg(F.min_by(
        F.struct(*[c for c in own if not c.startswith("section")], "matched_player", "match_score", "market_value"),
        F.struct(-F.col("match_score"), F.col("page_no"), F.col("card_order"))).alias("b"))
    linked = with_minmax_score(best.select("run_date", "section", "section_rank", "b.*"), ["run_date"], "market_value", "market_score")
    return linked.withColumn("gap", F.col("expert_score") - F.col("market_score")).withColumn(
        "value", blended_value(F.col("expert_score"), F.col("market_score"))).select(*HISTORY_COLUMNS)


def comparison_history(spark: SparkSession, data_dir: str, store: Store | None = None) -> DataFrame:
    """The stored comparisons of all run dates, after writing those of the landed pages; each replaces its own date only."""
    return (store or Store(spark)).replace(comparisons_of(Landed.load(spark, data_dir)), "comparison_history", ["run_date"])


# ---------------------------------------------------------------- what became of gaps

def signal_of(gap: Column) -> Column:
    """A player whom the expert rates above the market is a buy."""
    return F.when(gap > 0, "buy").when(gap < 0, "sell").otherwise("hold")


def outcomes_of(history: DataFrame, dates: DataFrame, boards: DataFrame, days: int = FOLLOW_DAYS) -> DataFrame:
    """How the market value of compared players moved until the first run date at least ``days`` later.

    ``history`` has run_date, section, matched_player, market_value and gap, ``dates`` every run_date once, and
    ``boards`` the run_date, player and market_value of every market board. Comparisons too young to follow don't count.
    """
    later = F.min("run_date").over(Window.orderBy(F.unix_date("run_date")).rangeBetween(days, Window.unboundedFollowing))  # one row a day
    follow = dates.select("run_date", later.alias("later_date")).where("later_date is not null")
    then = boards.select(F.col("run_date").alias("later_date"), F.col("player").alias("matched_player"), F.col("market_value").alias("later_value"))
    change = F.col("later_value") - F.col("market_value")
    moved = history.join(follow, "run_date").join(then, ["later_date", "matched_player"], "left").select(
        "section", signal_of(F.col("gap")).alias("signal"), change.alias("change"))
    return moved.groupBy("section", "signal").agg(
        F.count("*").alias("players"), F.count_if(F.col("change") > 0).alias("risen"), F.count_if(F.col("change") < 0).alias("fallen"),
        F.count_if(F.col("change") == 0).alias("unchanged"), F.count_if(F.col("change").isNull()).alias("gone"), F.avg("change").alias("mean_change"))


def gap_outcomes(spark: SparkSession, data_dir: str, days: int = FOLLOW_DAYS) -> DataFrame:
    """Whether the market later moved towards the expert, per section and kind of gap."""
    landed = Landed.load(spark, data_dir)
    dates = materialize(run_dates(landed), "run-dates")
    boards = B.market_board_of(landed).withColumnRenamed("crawl_id", "market_crawl_id").join(dates, "market_crawl_id")
    return outcomes_of(comparisons_of(landed), dates, boards.select("run_date", "player", "market_value"), days)


# ---------------------------------------------------------------- buying and selling

#: The third of a round that a pick of twelve teams falls into, as the market names it.
PICK_TIERS = ("Early", "Mid", "Late")
TIER_SLOTS = 4
MARKET_PICK = rf"^(\d{{4}}) ({'|'.join(PICK_TIERS)}) (\d+)(?:st|nd|rd|th)$"
EXPERT_PICK = r"^(\d+)\.(\d\d|1)\.?$"


def pick_round_and_tier(label: Column) -> list[Column]:
    """Round and tier of a pick label such as 1.03. Slot ten may have lost its zero, and a dot may follow."""
    slot = F.rpad(F.regexp_extract(label, EXPERT_PICK, 2), 2, "0").try_cast("int")
    tier = F.when(slot.between(1, TIER_SLOTS * len(PICK_TIERS)),
                  F.element_at(F.array(*map(F.lit, PICK_TIERS)), F.ceil(slot / TIER_SLOTS).cast("int")))
    return [F.regexp_extract(label, EXPERT_PICK, 1).try_cast("int").alias("round"), tier.alias("tier")]


def matched_picks(picks: DataFrame, market: DataFrame) -> DataFrame:
    """``picks`` with the market's value for their round and tier in the earliest year it lists."""
    listed = market.where("position = 'PICK'").select(
        F.regexp_extract("player", MARKET_PICK, 1).try_cast("int").alias("year"), F.regexp_extract("player", MARKET_PICK, 2).alias("tier"),
        F.regexp_extract("player", MARKET_PICK, 3).try_cast("int").alias("round"), F.col("player").alias("matched_item"), "market_value")
    earliest = listed.agg(F.min("year").alias("year"))
    return picks.select("*", *pick_round_and_tier(F.col("item"))).join(listed.join(F.broadcast(earliest), "year"), ["round", "tier"])


def buy_sell_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players and draft picks that the market trades, on one scale, marked as a buy where the expert rates them higher."""
    boards = Boards.load(spark, data_dir)
    crawl = boards.expert.select("crawl_id").first()
    chosen = boards.landed.only(F.col("crawl_id") == F.lit(crawl.crawl_id if crawl else None))
    players = boards.expert.select("section", F.col("section_rank").alias("item_no"), F.col("player").alias("item"), "expert_value")
    picks = B.draft_pick_board_of(chosen).select(F.lit(B.PICKS_SECTION).alias("section"), F.col("pick_order").alias("item_no"),
                                                 F.col("pick").alias("item"), "expert_value")
    items = materialize(with_minmax_score(players.unionByName(picks).withColumn("all", F.lit(1)), ["all"], "expert_value", "expert_score"), "items")
    best = best_matches(boards).where("best_match is not null").select(
        "section", F.col("section_rank").alias("item_no"), F.col("best_match").alias("matched_item"))
    values = boards.market.select(F.col("player").alias("matched_item"), "market_value")
    columns = ["section", "item_no", "item", "matched_item", "expert_value", "market_value", "expert_score"]
    linked = items.join(best, ["section", "item_no"]).join(values, "matched_item").select(*columns).unionByName(
        matched_picks(items.where(F.col("section") == B.PICKS_SECTION), boards.market).select(*columns))
    scored = with_minmax_score(linked.withColumn("all", F.lit(1)), ["all"], "market_value", "market_score")
    gap = F.col("expert_score") - F.col("market_score")
    return scored.select(*columns, "market_score", gap.alias("gap"), signal_of(gap).alias("signal"))
