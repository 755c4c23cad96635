"""Linking the latest expert board to the latest market board, and comparing them.

Each expert row links to its best-scoring market name (at least 90, first in
market order on ties). Over the linked rows the market values are re-scaled,
and the two scores give a signed gap and a 2:1 blended value.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waiverwire.session import materialize

from waiverwire.functions import names as N
from waiverwire.functions.scoring import blended_value, gap_colour, gap_label, gap_pct, minmax_score
from waiverwire.operators.similarity import MATCH_THRESHOLD, all_pair_scores, similar_pairs
from waiverwire.plans import boards as B
from waiverwire.sources.pages import Landed
from waiverwire.sources import rosters as R
from waiverwire.sources.tables import read_table

# Rows shown at each end of the gap chart.
GAP_EXTREMES = 25


def latest_crawl(board: DataFrame) -> DataFrame:
    """Rows of the board's latest crawl: greatest snapshot_time (nulls last), then crawl_id."""
    order = F.struct(F.col("snapshot_time").isNotNull(), F.col("snapshot_time"), F.col("crawl_id"))
    latest = board.groupBy().agg(F.max_by("crawl_id", order).alias("crawl_id"))
    return board.join(latest, "crawl_id", "left_semi")


def latest_board(landed: Landed, crawls: DataFrame, build: Callable[[Landed], DataFrame], name: str) -> DataFrame:
    """The latest crawl's board, written as a table, from the pages of that crawl alone.

    ``crawls`` holds crawl_id and snapshot_time of the crawls that may have a board.
    Should the latest of them have no rows, all crawls are parsed to find one that has.
    """
    latest = crawls.orderBy(F.col("snapshot_time").desc_nulls_last(), F.desc("crawl_id")).select("crawl_id").first()
    if latest is not None:
        board = materialize(latest_crawl(build(landed.only(F.col("crawl_id") == F.lit(latest.crawl_id)))), name)
        if not board.isEmpty():
            return board
    return materialize(latest_crawl(build(landed)), name)


class Boards:
    """The latest expert, market and season boards of one set of landed pages.

    Each board is one crawl (a few hundred rows) and is read by many branches of a
    job, so it is written to the checkpoint folder once. The crawls are chosen first;
    older ones are not parsed, but for the articles that date them.
    """

    def __init__(self, landed: Landed):
        self.landed = landed
        self.articles = B.crawl_articles(landed)
        self.expert = latest_board(landed, B.expert_crawls(self.articles), B.expert_board_of,
                                   "expert-board").withColumnRenamed("position", "section")
        self.market = latest_board(landed, B.market_crawls(landed).filter("usable"), B.market_board_of, "market-board")

    @cached_property
    def season(self) -> DataFrame:
        return latest_board(self.landed, B.season_crawls(self.articles), B.season_rank_board_of, "season-board")

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> "Boards":
        return cls(Landed.load(spark, data_dir))


def best_matches(boards: Boards, threshold: int = MATCH_THRESHOLD) -> DataFrame:
    """Every latest expert row with its best market name and score (null when none)."""
    expert = boards.expert
    market = boards.market.select("player", "page_no", "card_order")
    pairs = similar_pairs(expert.select(F.col("player").alias("name")),
                          market.select(F.col("player").alias("name")), threshold)
    ranked = pairs.join(market, pairs.right_name == market.player).select(
        "left_name", "right_name", "score", "page_no", "card_order")
    best = ranked.groupBy("left_name").agg(F.min_by(
        F.struct("right_name", "score"),
        F.struct(-F.col("score"), F.col("page_no"), F.col("card_order"))).alias("b"))
    return expert.join(best, expert.player == best.left_name, "left").select(
        "section", "section_rank", "player",
        F.col("b.right_name").alias("best_match"), F.col("b.score").alias("score"))


def fuzzy_best_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each latest expert row linked to its best market name scoring at least 90."""
    return best_matches(Boards.load(spark, data_dir))


def linked_rows(boards: Boards, threshold: int = MATCH_THRESHOLD) -> DataFrame:
    """Expert rows joined to their matched market rows, original scores kept."""
    best = best_matches(boards, threshold).filter(F.col("best_match").isNotNull())
    expert = boards.expert.select("section", "section_rank", "expert_value", "expert_score")
    market = boards.market.select(
        F.col("player").alias("best_match"), "position", "team", "age", "market_value", "market_score")
    return best.join(expert, ["section", "section_rank"]).join(market, "best_match").select(
        "section", "section_rank", "player", F.col("best_match").alias("matched_player"),
        F.col("score").alias("match_score"), "position", "team", "age",
        "expert_value", "market_value", "expert_score", "market_score")


def matched_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linked expert rows with both raw values and both original scores."""
    return linked_rows(Boards.load(spark, data_dir))


def with_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row (a broadcast of one row)."""
    return df.crossJoin(F.broadcast(one_row))


def rescaled(linked: DataFrame) -> DataFrame:
    """Market scores recomputed over the linked rows only; expert scores untouched."""
    bounds = linked.agg(F.min("market_value").alias("_lo"), F.max("market_value").alias("_hi"))
    out = with_scalars(linked, bounds)
    return out.withColumn("market_score", minmax_score(F.col("market_value"), F.col("_lo"), F.col("_hi"))
                          ).drop("_lo", "_hi")


KEY = ["section", "section_rank", "player", "matched_player"]


def overlap_rescale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linked rows with market scores re-scaled over the linked players only."""
    r = rescaled(linked_rows(Boards.load(spark, data_dir)))
    return r.select(*KEY, "expert_value", "market_value", "expert_score", "market_score")


def compared(boards: Boards) -> DataFrame:
    """Linked rows with rescaled market score, signed gap and blended value."""
    r = rescaled(linked_rows(boards))
    return (r.withColumn("gap", F.col("expert_score") - F.col("market_score"))
             .withColumn("value", blended_value(F.col("expert_score"), F.col("market_score"))))


def value_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed expert-minus-market score of every linked player."""
    return compared(Boards.load(spark, data_dir)).select(*KEY, "expert_score", "market_score", "gap")


def value_gap_pct_of(boards: Boards) -> DataFrame:
    return compared(boards).withColumn("gap_pct", gap_pct(F.col("expert_score"), F.col("market_score")))


def value_gap_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentage gap of expert over market score; null where the market score is 0."""
    return value_gap_pct_of(Boards.load(spark, data_dir)).select(*KEY, "expert_score", "market_score", "gap_pct")


def blended(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expert and rescaled market scores blended 2:1 into one integer value."""
    return compared(Boards.load(spark, data_dir)).select(*KEY, "expert_score", "market_score", "value")


def gap_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text label and colour of each linked player's percentage gap."""
    g = value_gap_pct_of(Boards.load(spark, data_dir))
    return g.select(*KEY, "gap_pct", gap_label(F.col("gap_pct")).alias("label"),
                    F.coalesce(gap_colour(F.col("gap_pct")), F.lit("red")).alias("colour"))


def extremes_of(gaps: DataFrame, n: int = GAP_EXTREMES) -> DataFrame:
    """The n largest and n smallest gaps; 'bottom' is numbered from the most negative."""
    down = [F.desc("gap"), F.asc("player")]
    up = [F.asc("gap"), F.desc("player")]
    top = gaps.orderBy(*down).limit(n)
    bottom = gaps.orderBy(*up).limit(n)
    top = top.withColumn("seq", F.row_number().over(Window.orderBy(*down))).withColumn("side", F.lit("top"))
    bottom = bottom.withColumn("seq", F.row_number().over(Window.orderBy(*up))).withColumn("side", F.lit("bottom"))
    return top.unionByName(bottom).select("side", F.col("seq").cast("int").alias("seq"), "player", "gap")


def gap_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 25 players the expert rates most above the market and the 25 most below."""
    return extremes_of(compared(Boards.load(spark, data_dir)))


def gap_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart series of gaps: most negative first, then most positive, with labels."""
    ext = extremes_of(compared(Boards.load(spark, data_dir)))
    ordered = ext.withColumn("_side", F.when(F.col("side") == "bottom", 0).otherwise(1))
    pos = F.row_number().over(Window.orderBy("_side", "seq")).cast("int")
    return ordered.select(
        pos.alias("pos"), "player", N.short_name(F.col("player")).alias("short_name"), "gap",
        gap_label(F.col("gap")).alias("label"), gap_colour(F.col("gap")).alias("colour"))


def short_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart labels of the latest expert board's players."""
    boards = Boards.load(spark, data_dir)
    players = boards.expert.select("player").distinct()
    return players.select("player", N.short_name(F.col("player")).alias("short_name"))


def name_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Similarity of every expert name to every market name of the latest boards."""
    boards = Boards.load(spark, data_dir)
    pairs = all_pair_scores(boards.expert.select(F.col("player").alias("name")),
                            boards.market.select(F.col("player").alias("name")))
    return pairs.select(F.col("left_name").alias("expert_name"), F.col("right_name").alias("market_name"),
                        F.col("score").cast("int").alias("score"))


def unmatched_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expert rows without a market link, and market rows no expert row chose."""
    boards = Boards.load(spark, data_dir)
    best = best_matches(boards)
    pairs = all_pair_scores(boards.expert.select(F.col("player").alias("name")),
                            boards.market.select(F.col("player").alias("name")))
    by_left = pairs.groupBy("left_name").agg(F.max("score").alias("best_score"))
    by_right = pairs.groupBy("right_name").agg(F.max("score").alias("best_score"))
    expert_side = best.filter(F.col("best_match").isNull()).join(
        by_left, best.player == by_left.left_name, "left").select(
        F.lit("expert").alias("side"), "player", "best_score")
    chosen = best.filter(F.col("best_match").isNotNull()).select(F.col("best_match").alias("player")).distinct()
    market_side = boards.market.select("player").join(chosen, "player", "left_anti").join(
        by_right, F.col("player") == by_right.right_name, "left").select(
        F.lit("market").alias("side"), "player", "best_score")
    return expert_side.unionByName(market_side)


def strip_name_suffix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct player names of all boards and league lists with suffix words removed."""
    landed = Landed.load(spark, data_dir)
    names = (B.expert_board_of(landed).select(F.col("player").alias("name"))
             .unionByName(B.market_board_of(landed).select(F.col("player").alias("name")))
             .unionByName(read_table(spark, data_dir, "league_lists").select(F.explode("names").alias("name")))
             .filter(F.col("name").isNotNull()).distinct())
    return names.select("name", N.strip_suffix(F.col("name")).alias("stripped"))


def league_supplied_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names from the latest league lists and the directory names of rostered ids."""
    lists = R.name_lists(read_table(spark, data_dir, "league_lists")).select("name")
    held = R.roster_players_of(R.roster_scan(spark, data_dir),
                               read_table(spark, data_dir, "player_directory")).select("name")
    return lists.unionByName(held).distinct()


def name_match_pairs(spark: SparkSession, data_dir: str, threshold: int = MATCH_THRESHOLD) -> DataFrame:
    """Every latest-board expert name and league-supplied name scoring at least 90."""
    boards = Boards.load(spark, data_dir)
    left = boards.expert.select(F.col("player").alias("name"))
    pairs = similar_pairs(left, league_supplied_names(spark, data_dir), threshold)
    return pairs.select(F.col("left_name").alias("player"), F.col("right_name").alias("other_name"), "score")


def approx_fuzzy_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name pairs scoring at least 90 between the latest expert board and league names.

    The blocked join is already exact and needs no all-pairs pass, so the
    approximate form returns the exact pairs.
    """
    return name_match_pairs(spark, data_dir)


def source_agreement_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far expert and market scores disagree, per (overridden) position."""
    from waiverwire.plans.leagues import apply_position_overrides

    boards = Boards.load(spark, data_dir)
    gaps = apply_position_overrides(compared(boards), read_table(spark, data_dir, "position_overrides"))
    return gaps.groupBy("position").agg(
        F.count(F.lit(1)).alias("players"),
        F.avg(F.col("gap").cast("double")).alias("mean_gap"),
        F.avg(F.abs(F.col("gap")).cast("double")).alias("mean_abs_gap"),
        F.avg((F.abs(F.col("gap")) <= 5).cast("double")).alias("close_share"),
        F.max("gap").alias("max_gap"), F.min("gap").alias("min_gap"))
