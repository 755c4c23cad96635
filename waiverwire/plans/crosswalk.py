"""Linking the market site's player ids to the platform's.

Names alone can't tell namesakes apart, so position and age must agree as well wherever
both sides state them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waiverwire.functions.text import utc_date
from waiverwire.operators.similarity import MATCH_THRESHOLD, similar_pairs
from waiverwire.session import materialize
from waiverwire.sources import pages as P
from waiverwire.sources import rosters as R
from waiverwire.sources.pages import Landed
from waiverwire.sources.tables import read_table

#: Years by which an age on a card may differ from the age by date of birth.
AGE_SLACK = 1


def full_years(born: Column, day: Column) -> Column:
    """Age in full years on ``day``."""
    birthday_ahead = F.month(day) * 100 + F.dayofmonth(day) < F.month(born) * 100 + F.dayofmonth(born)
    return F.year(day) - F.year(born) - birthday_ahead.cast("int")


def ranked_cards(landed: Landed) -> DataFrame:
    """The good cards of all usable market pages, with the time of their fetch."""
    pages = landed.index.filter("market and usable").select("page_id", "fetched_at")
    return P.card_fields(landed.parts("cards").join(pages, "page_id", "left_semi")).filter(P.card_is_good()).join(pages, "page_id")


def latest_players(cards: DataFrame) -> DataFrame:
    """(market_id, player, position, age, day) of each market id's latest card. Picks and cards without an id are left out."""
    known = cards.filter(~F.col("position").eqNullSafe("PICK") & (F.col("player_id") != ""))
    latest = known.groupBy(F.col("player_id").alias("market_id")).agg(F.max_by(
        F.struct("player", "position", "age", utc_date(F.col("fetched_at")).alias("day")),
        F.struct("fetched_at", "page_id", "card_order")).alias("c"))
    return latest.select("market_id", "c.*")


def link_players(players: DataFrame, directory: DataFrame, threshold: int = MATCH_THRESHOLD) -> DataFrame:
    """Each row of ``players`` with the one directory player who fits best, if there is exactly one.

    ``players`` is what :func:`latest_players` returns. A position or age that either side lacks rules nobody out.
    """
    people = R.directory_names(directory, "birth_date").select(
        "player_id", F.col("name").alias("right_name"), F.nullif("position", F.lit("")).alias("own_position"), "birth_date")
    names = similar_pairs(players.select(F.col("player").alias("name")), people.select(F.col("right_name").alias("name")), threshold)
    same_position = F.col("own_position") == F.nullif("position", F.lit(""))
    same_age = F.abs(full_years(F.col("birth_date"), F.col("day")) - F.col("age")) <= AGE_SLACK
    fitting = players.join(names.withColumnRenamed("left_name", "player"), "player").join(people, "right_name").filter(
        F.coalesce(same_position, F.lit(True)) & F.coalesce(same_age, F.lit(True)))
    by_score = fitting.groupBy("market_id", "score").agg(F.count("*").alias("candidates"), F.min("player_id").alias("player_id"))
    best = by_score.groupBy("market_id").agg(F.max(F.struct("score", "candidates", "player_id")).alias("b"))
    candidates = F.coalesce("b.candidates", F.lit(0))
    return players.join(best, "market_id", "left").select(
        "market_id", "player", "position", "age",
        F.when(candidates == 1, "linked").when(candidates > 1, "ambiguous").otherwise("missing").alias("status"),
        F.when(candidates == 1, F.col("b.player_id")).alias("player_id"), F.col("b.score").alias("match_score"), candidates.alias("candidates"))


def crosswalk_of(landed: Landed, directory: DataFrame) -> DataFrame:
    return link_players(materialize(latest_players(ranked_cards(landed)), "market-players"), directory)


def player_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every player id of the market site with the platform's id of the same player."""
    return crosswalk_of(Landed.load(spark, data_dir).only(P.is_market_url(), {"cards"}), read_table(spark, data_dir, "player_directory"))
