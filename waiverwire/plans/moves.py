"""What teams did over time: changes of rosters, weekly trends, and whether advice paid off."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waiverwire.functions.text import utc_date
from waiverwire.plans import boards as B
from waiverwire.plans.crosswalk import crosswalk_of
from waiverwire.plans.leagues import League
from waiverwire.plans.linking import Boards, compared
from waiverwire.plans.recommendations import LeagueSwaps
from waiverwire.session import materialize
from waiverwire.sources import pages as P
from waiverwire.sources import rosters as R
from waiverwire.sources.pages import Landed
from waiverwire.sources.tables import read_table

BACKTEST_DAYS = 30
TEAM = ["league_id", "roster_id"]


def roster_changes(rosters: DataFrame) -> DataFrame:
    """Each team's first fetch and every later one with other players or another owner, numbered from 1.

    Repeated and late rows don't matter. All of a team's fetches are brought together once, for both the choice
    between rows of the same time and the comparison with the fetch before.
    """
    together = rosters.repartition(*TEAM)
    fetches = together.groupBy(*TEAM, "fetched_at").agg(F.max(R.fetch_rank()).alias("r"))
    held = F.array_distinct(F.filter("r.players", lambda p: p.isNotNull()))
    none = F.array().cast("array<string>")
    in_time = Window.partitionBy(*TEAM).orderBy("fetched_at")
    states = fetches.select(*TEAM, "fetched_at", "r.owner_id", F.coalesce(held, none).alias("now"))
    compared_fetches = states.withColumn("first", F.row_number().over(in_time) == 1).withColumn(
        "old_owner", F.lag("owner_id").over(in_time)).withColumn("old", F.coalesce(F.lag("now").over(in_time), none))
    moved = compared_fetches.select(*TEAM, "fetched_at", "owner_id", "first", "old_owner", F.array_sort(F.array_except("now", "old")).alias("added"),
                                    F.array_sort(F.array_except("old", "now")).alias("dropped"))
    changed = moved.where(F.col("first") | (F.size("added") > 0) | (F.size("dropped") > 0) | ~F.col("owner_id").eqNullSafe(F.col("old_owner")))
    return changed.select(*TEAM, F.row_number().over(in_time).alias("change_no"), "fetched_at", "owner_id", "added", "dropped")


def roster_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sequence of roster changes of every team, from all fetches."""
    return roster_changes(read_table(spark, data_dir, "league_rosters"))


def weekly_moves(changes: DataFrame, directory: DataFrame) -> DataFrame:
    """How many teams added and dropped each player in each week, which starts on Monday. First rosters are no moves."""
    def moves(column: str, adds: int) -> Column:
        return F.transform(column, lambda p: F.struct(p.alias("player_id"), F.lit(adds).alias("adds")))

    each = changes.where("change_no > 1").select(F.trunc(utc_date(F.col("fetched_at")), "week").alias("week_start"),
                                                 F.explode(F.concat(moves("added", 1), moves("dropped", 0))).alias("m"))
    adds, drops = F.sum(F.col("m.adds").cast("long")), F.sum(1 - F.col("m.adds").cast("long"))
    totals = each.groupBy("week_start", F.col("m.player_id").alias("player_id")).agg(adds.alias("adds"), drops.alias("drops"))
    names = R.directory_names(directory).select("player_id", "name")
    return totals.join(names, "player_id", "left").select("week_start", "player_id", "name", "adds", "drops", (F.col("adds") - F.col("drops")).alias("net"))


def waiver_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which players are being picked up and dropped across all leagues, week by week."""
    return weekly_moves(roster_history(spark, data_dir), read_table(spark, data_dir, "player_directory"))


# ---------------------------------------------------------------- grading moves

def latest_at(crawls: DataFrame, days: DataFrame) -> DataFrame:
    """(day, since, until, crawl_id): which of the ``crawls`` (crawl_id, snapshot_time) was the latest at any time of the ``days``.

    Only the last crawl of each day is put in order with those of other days, so no task holds more than a row a day.
    Of crawls of the same time the greatest id counts.
    """
    dated = crawls.select(utc_date(F.col("snapshot_time")).alias("day"), F.col("snapshot_time").alias("since"), "crawl_id")
    in_day = Window.partitionBy("day").orderBy("since", "crawl_id")
    within = dated.withColumn("until", F.lead("since").over(in_day))
    ends = dated.groupBy("day").agg(F.max(F.struct("since", "crawl_id")).alias("last"), F.min("since").alias("until"))
    calendar = ends.unionByName(days.select("day").distinct().join(ends, "day", "left_anti"), allowMissingColumns=True)
    before = F.last("last", ignorenulls=True).over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1))
    carried = calendar.select("day", before.alias("b"), "until").where("b is not null").select("day", "b.since", "until", "b.crawl_id")
    return within.unionByName(carried)


def graded(changes: DataFrame, crawls: DataFrame, values: DataFrame) -> DataFrame:
    """``changes`` of rosters with the market value of the players added and dropped, at that time and at the latest crawl.

    ``crawls`` has the crawl_id and snapshot_time of market crawls, ``values`` the value of a player_id in a crawl_id.
    Players whom a crawl doesn't list are worth nothing; without a crawl there are no values.
    """
    moved = changes.where("change_no > 1 and (size(added) > 0 or size(dropped) > 0)").withColumn("day", utc_date(F.col("fetched_at")))
    spans = latest_at(crawls, moved).withColumnRenamed("crawl_id", "then")
    known = (F.col("m.day") == F.col("s.day")) & (F.col("fetched_at") >= F.col("since")) & (F.col("until").isNull() | (F.col("fetched_at") < F.col("until")))
    now = crawls.agg(F.max(F.struct("snapshot_time", "crawl_id")).alias("c")).select(F.col("c.crawl_id").alias("now"))
    dated = moved.alias("m").join(spans.alias("s"), known, "left").crossJoin(F.broadcast(now))  # one row
    key = [*TEAM, "change_no", "fetched_at", "owner_id", "then", "now"]

    def each(column: str, sign: int) -> Column:
        return F.transform(column, lambda p: F.struct(p.alias("player_id"), F.lit(sign).alias("sign")))

    players = dated.select(*key, F.explode(F.concat(each("added", 1), each("dropped", -1))).alias("p")).select(*key, "p.*")
    at_both = players.withColumn("crawl_id", F.explode(F.array_distinct(F.array("then", "now"))))
    worth = at_both.join(values, ["crawl_id", "player_id"], "left")

    def total(sign: int, crawl: str) -> Column:
        counted = F.when((F.col("sign") == sign) & (F.col("crawl_id") == F.col(crawl)), F.col("value").cast("long"))
        return F.when(F.col(crawl).isNotNull(), F.coalesce(F.sum(counted), F.lit(0)))

    sums = worth.groupBy(*key).agg(*(total(sign, crawl).alias(f"{name}_{crawl}") for crawl in ("then", "now") for sign, name in ((1, "added"), (-1, "dropped"))))
    gains = {f"gain_{crawl}": F.col(f"added_{crawl}") - F.col(f"dropped_{crawl}") for crawl in ("then", "now")}
    return sums.withColumns(gains).select(*key[:-2], *(f"{name}_{crawl}" for crawl in ("then", "now") for name in ("added", "dropped", "gain")))


def move_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every roster change was worth on the market, at that time and now."""
    landed = Landed.load(spark, data_dir).only(P.is_market_url(), {"cards"})
    crawls = materialize(B.market_crawls(landed).filter("usable").select("crawl_id", "snapshot_time"), "market-crawls")
    links = crosswalk_of(landed, read_table(spark, data_dir, "player_directory")).filter("status = 'linked'").select("market_id", "player_id")
    cards = B.market_cards(landed).filter(P.card_is_good()).join(crawls, "crawl_id", "left_semi").withColumnRenamed("player_id", "market_id")
    values = cards.join(links, "market_id").groupBy("crawl_id", "player_id").agg(F.max_by("value", F.struct("page_no", "card_order")).alias("value"))
    return graded(roster_history(spark, data_dir), crawls, materialize(values, "values-by-crawl"))


# ---------------------------------------------------------------- looking back at swaps

def gains_since(swaps: DataFrame, now: DataFrame) -> DataFrame:
    """``swaps`` with both players' values ``now`` (player, value) and how much the swap has gained since.

    A player who is no longer valued has no value now, and the swap no gain.
    """
    def today(side: str) -> DataFrame:
        return now.groupBy(F.col("player").alias(f"{side}_player")).agg(F.max("value").alias(f"{side}_value_now"))

    gain = (F.col("add_value_now") - F.col("add_value")) - (F.col("drop_value_now") - F.col("drop_value"))
    return swaps.join(F.broadcast(today("add")), "add_player", "left").join(F.broadcast(today("drop")), "drop_player", "left").select(  # one board's players
        "league_id", "owner_id", "swap_no", "verdict", "add_player", "drop_player", "add_value", "drop_value",
        "add_value_now", "drop_value_now", gain.alias("gain"))


def swap_backtest(spark: SparkSession, data_dir: str, days: int = BACKTEST_DAYS) -> DataFrame:
    """The swaps that owners would have been advised ``days`` before the latest market board, and what became of them."""
    boards = Boards.load(spark, data_dir)
    latest = boards.market.agg(F.unix_micros(F.max("snapshot_time")).alias("t")).first()["t"]
    cut_off = datetime.fromtimestamp(0, UTC) + timedelta(microseconds=latest or 0, days=-days if latest else 0)
    swaps = LeagueSwaps(League(spark, data_dir, until=cut_off)).overall()
    return gains_since(swaps, compared(boards).select("player", "value"))


# ---------------------------------------------------------------- age of the boards

def crawl_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per league and board, how many hours older than the league's latest roster the board's crawl is."""
    boards = Boards.load(spark, data_dir)
    start = B.crawl_start(boards.landed)
    chosen = None
    for kind, board in (("expert", boards.expert), ("market", boards.market), ("season", boards.season)):
        crawl = board.agg(F.max("crawl_id").alias("crawl_id")).join(start, "crawl_id", "left").select(F.lit(kind).alias("board"), "crawl_id", "crawl_time")
        chosen = crawl if chosen is None else chosen.unionByName(crawl)
    fetched = read_table(spark, data_dir, "league_rosters").groupBy("league_id").agg(F.max("fetched_at").alias("rosters"))
    listed = R.chosen_roster_lists(read_table(spark, data_dir, "league_lists")).select("league_id", F.col("fetched_at").alias("listed"))
    leagues = read_table(spark, data_dir, "leagues").select("league_id", "membership_mode")
    times = leagues.join(fetched, "league_id", "left").join(listed, "league_id", "left").select(
        "league_id", F.when(F.col("membership_mode") == "rosters", F.col("rosters")).when(F.col("membership_mode") == "listed", F.col("listed")).alias("roster_time"))
    hours = (F.unix_micros("roster_time") - F.unix_micros("crawl_time")) / F.lit(3_600_000_000.0)
    return times.crossJoin(F.broadcast(chosen)).select("league_id", "board", "crawl_id", "crawl_time", "roster_time", hours.alias("age_hours"))
