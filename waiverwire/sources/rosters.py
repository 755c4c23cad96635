"""League payload jobs: current rosters, the player directory and name lists.

Roster payloads arrive repeatedly and out of order; the current roster of a team
is its latest fetch. Reduction is a grouped ``max`` over an ordering struct, so
each team's fetches are combined map-side before the shuffle, and the key
(league, roster) is fine-grained: a very large league spreads over many groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waiverwire.sources.tables import read_table

# At most this many names of a listed league's list are read.
LIST_NAME_CAP = 2500


def _players_count(players: Column) -> Column:
    return F.when(players.isNull(), F.lit(-1)).otherwise(F.size(players))


def fetch_rank() -> Column:
    """Which of a team's rows of the same time counts: the greatest by length of the players list, then owner_id
    (nulls lowest), then players."""
    return F.struct(_players_count(F.col("players")).alias("n"), F.col("owner_id"), F.col("players"))


def current_rosters(rosters: DataFrame) -> DataFrame:
    """The latest fetch of every (league_id, roster_id).

    Ties on fetched_at go to the longer players list, then the greater owner_id
    (nulls lowest); exact repeats collapse.
    """
    order = F.struct(
        F.col("fetched_at"),
        _players_count(F.col("players")).alias("n"),
        F.col("owner_id"),
        F.col("players"),
    )
    latest = rosters.groupBy("league_id", "roster_id").agg(F.max(order).alias("r"))
    return latest.select(
        "league_id", "roster_id",
        F.col("r.owner_id").alias("owner_id"),
        F.col("r.players").alias("players"),
        F.col("r.fetched_at").alias("fetched_at"),
    )


def current_owners(rosters: DataFrame) -> DataFrame:
    """(league_id, roster_id, owner_id) of the current rosters. Players only count here, so none are sent."""
    order = F.struct("fetched_at", _players_count(F.col("players")).alias("n"), "owner_id")
    return rosters.groupBy("league_id", "roster_id").agg(F.max(order).alias("r")).select("league_id", "roster_id", "r.owner_id")


def roster_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current roster of every team in every league."""
    return current_rosters(read_table(spark, data_dir, "league_rosters"))


def directory_names(directory: DataFrame, *more: str) -> DataFrame:
    """Display name 'first last' of every player id, with ``more`` columns of the directory."""
    return directory.select(
        "player_id",
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("name"),
        "position", "team", "status", *more,
    )


def player_directory_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The player directory flattened to display names, one row per player id."""
    return directory_names(read_table(spark, data_dir, "player_directory"))


def latest_lists(lists: DataFrame) -> DataFrame:
    """The latest list (fetched_at, then list_id) of each (league_id, list_kind)."""
    order = F.struct("fetched_at", "list_id")
    latest = lists.groupBy("league_id", "list_kind").agg(F.max(order).alias("_o"))
    return lists.join(
        latest.select("league_id", "list_kind", F.col("_o.list_id").alias("list_id")),
        ["league_id", "list_kind", "list_id"], "left_semi")


def list_elements(lists: DataFrame, cap: int | None = None) -> DataFrame:
    """One row per non-null list element with its 1-based ordinal."""
    names = F.col("names") if cap is None else F.slice(F.col("names"), 1, cap)
    exploded = lists.select("league_id", "list_kind", "owner_id", F.posexplode(names).alias("pos", "name"))
    return exploded.filter(F.col("name").isNotNull()).select(
        "league_id", "list_kind", "owner_id", (F.col("pos") + 1).cast("int").alias("ordinal"), "name")


def name_lists(lists: DataFrame, cap: int = LIST_NAME_CAP) -> DataFrame:
    return list_elements(latest_lists(lists), cap)


def league_name_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listed league's latest free-agent and roster name lists, as ordered rows."""
    return name_lists(read_table(spark, data_dir, "league_lists"))


def chosen_roster_lists(lists: DataFrame) -> DataFrame:
    """(league_id, list_id, fetched_at) of each league's latest live roster list, else its latest hand-kept one."""
    order = F.struct(
        (F.col("list_kind") == "live_roster").alias("live"), F.col("fetched_at"), F.col("list_id"))
    chosen = lists.filter(F.col("list_kind").isin("live_roster", "manual_roster")).groupBy("league_id").agg(F.max(order).alias("_o"))
    return chosen.select("league_id", "_o.list_id", "_o.fetched_at")


def fallback_rosters(lists: DataFrame) -> DataFrame:
    """The names of each listed league's chosen roster list."""
    roster_lists = lists.filter(F.col("list_kind").isin("live_roster", "manual_roster"))
    picked = roster_lists.join(chosen_roster_lists(lists).drop("fetched_at"), ["league_id", "list_id"], "left_semi")
    picked = picked.withColumn(
        "source", F.when(F.col("list_kind") == "live_roster", "live").otherwise("manual"))
    exploded = picked.select("league_id", "source", "owner_id", F.posexplode("names").alias("pos", "name"))
    return exploded.filter(F.col("name").isNotNull()).select(
        "league_id", "source", "owner_id", (F.col("pos") + 1).cast("int").alias("ordinal"), "name")


def roster_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listed league's owner roster: the latest live list, or the hand-kept one."""
    return fallback_rosters(read_table(spark, data_dir, "league_lists"))


def roster_slots(current: DataFrame) -> DataFrame:
    """Every player id of every current roster with its 1-based slot."""
    return current.select(
        "league_id", "roster_id", "owner_id", F.posexplode("players").alias("pos", "player_id")
    ).select("league_id", "roster_id", "owner_id", (F.col("pos") + 1).cast("int").alias("slot"), "player_id")


def roster_players_of(current: DataFrame, directory: DataFrame) -> DataFrame:
    names = directory_names(directory).select("player_id", "name")
    return roster_slots(current).join(names, "player_id").select(
        "league_id", "roster_id", "owner_id", "slot", "player_id", "name")


def roster_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per held player of every current roster, with the display name."""
    current = roster_scan(spark, data_dir)
    return roster_players_of(current, read_table(spark, data_dir, "player_directory"))


def rosters_by_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current roster's player names in roster order, one list per roster."""
    current = roster_scan(spark, data_dir)
    held = roster_players_of(current, read_table(spark, data_dir, "player_directory"))
    lists = held.groupBy("league_id", "roster_id").agg(
        F.sort_array(F.collect_list(F.struct("slot", "name"))).alias("_s"))
    out = current.select("league_id", "roster_id", "owner_id").join(lists, ["league_id", "roster_id"], "left")
    names = F.coalesce(F.transform("_s", lambda s: s["name"]), F.array().cast("array<string>"))
    return out.select("league_id", "roster_id", "owner_id", names.alias("names"),
                      F.size(names).cast("int").alias("players"))


def namesake_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display names held by more than one player id."""
    names = directory_names(read_table(spark, data_dir, "player_directory"))
    grouped = names.groupBy("name").agg(
        F.array_sort(F.collect_list("player_id")).alias("player_ids"), F.count(F.lit(1)).alias("players"))
    return grouped.filter(F.col("players") >= 2)


def league_ownership_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per directory player: leagues and rosters currently holding them, and the league share."""
    current = roster_scan(spark, data_dir)
    directory = read_table(spark, data_dir, "player_directory")
    held = roster_players_of(current, directory)
    per_player = held.groupBy("player_id").agg(
        F.countDistinct("league_id").alias("leagues"),
        F.countDistinct("league_id", "roster_id").alias("rosters"))
    total = current.agg(F.countDistinct("league_id").alias("leagues_total"))
    out = directory.select("player_id").join(per_player, "player_id", "left").crossJoin(F.broadcast(total))
    leagues = F.coalesce(F.col("leagues"), F.lit(0)).cast("long")
    share = F.when(F.col("leagues_total") > 0, leagues.cast("double") / F.col("leagues_total")).otherwise(F.lit(0.0))
    return out.select("player_id", leagues.alias("leagues"),
                      F.coalesce(F.col("rosters"), F.lit(0)).cast("long").alias("rosters"), share.alias("share"))


def approx_player_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct owners holding each player id across all leagues.

    Repeated (player, owner) pairs are dropped first, so the exact count is as cheap as an estimate.
    """
    held = roster_slots(roster_scan(spark, data_dir)).filter(F.col("owner_id").isNotNull() & F.col("player_id").isNotNull())
    return held.select("player_id", "owner_id").distinct().groupBy("player_id").agg(F.count("*").alias("owners"))
