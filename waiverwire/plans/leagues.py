"""League overlay: which linked players are free agents or rostered, and the pools.

Names are matched to board players with the blocked similarity join over *distinct*
names. A player is a member when any name reaches the threshold, not only the best one.

The board is one crawl of a few hundred players. They are numbered, and whom an owner or a
league holds is a row of bits, so that rosters and lists of any length are reduced to some
numbers before they are sent anywhere. Rows per player are made from these at the end.
"""

from __future__ import annotations

from datetime import datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waiverwire.session import materialize, ship_package

from waiverwire.functions.names import trim_space
from waiverwire.functions.scoring import BASELINE_WEIGHTS, UNRANKED, round_tenth
from waiverwire.functions.text import utc_date
from waiverwire.operators.similarity import MATCH_THRESHOLD, similar_pairs
from waiverwire.plans import boards as B
from waiverwire.plans.linking import Boards, compared, latest_crawl
from waiverwire.plans.pairing import CELLS, members, values_below
from waiverwire.sources import rosters as R
from waiverwire.sources.pages import Landed
from waiverwire.sources.tables import read_table
from waiverwire.store import Store

ROW_KEY = ["section", "section_rank", "player", "matched_player"]


class League:
    """Everything the league jobs share for one input folder.

    The linked board rows and the name-match pairs are written to the shared
    checkpoint folder once per job: both are small (one board, distinct names)
    and each is read by several branches of the plan. With ``until``, everything is as it
    was known then: pages, rosters and lists fetched later don't count.
    """

    def __init__(self, spark: SparkSession, data_dir: str, threshold: int = MATCH_THRESHOLD, until: datetime | None = None):
        def fetched(name: str) -> DataFrame:
            rows = read_table(spark, data_dir, name)
            return rows if until is None else rows.filter(F.col("fetched_at") <= F.lit(until))

        self.spark = spark
        self.data_dir = data_dir
        self.threshold = threshold
        self.boards = Boards(Landed(fetched("landed_pages")))
        self.leagues = read_table(spark, data_dir, "leagues").select(
            "league_id", "membership_mode", "tolerance", "recommend_maybe")
        self.lists = fetched("league_lists")
        self.directory = read_table(spark, data_dir, "player_directory")
        self.rosters = fetched("league_rosters")
        self.current = R.current_rosters(self.rosters)
        self._linked = None
        self._pairs = None
        self._size = None
        self._kept: dict = {}

    def _keep(self, name: str, build) -> DataFrame:
        """Build an intermediate once per job and keep it as a written table."""
        if name not in self._kept:
            self._kept[name] = materialize(build(), name)
        return self._kept[name]

    # ------------------------------------------------------------ inputs
    @property
    def linked(self) -> DataFrame:
        """Linked rows with rescaled market score, gap and blended value."""
        if self._linked is None:
            self._linked = materialize(compared(self.boards), "linked-rows")
        return self._linked

    def listed_free_names(self) -> DataFrame:
        fa = R.name_lists(self.lists.filter(F.col("list_kind") == "free_agents"))
        listed = self.leagues.filter(F.col("membership_mode") == "listed").select("league_id")
        return fa.join(listed, "league_id", "left_semi").select("league_id", "name").distinct()

    def roster_names(self) -> DataFrame:
        """(league_id, name) of everyone on a current roster whose name matches a board player, once for each roster."""
        matching = R.directory_names(self.directory).join(self.pairs, "name", "left_semi").select("player_id")
        return R.roster_players_of(self.current, F.broadcast(self.directory.join(matching, "player_id", "left_semi"))).select("league_id", "name")

    @property
    def pairs(self) -> DataFrame:
        """(player, name, score) for board players and every name in the directory or on a league's list."""
        if self._pairs is None:
            names = R.directory_names(self.directory).select("name").unionByName(self.lists.select(F.explode("names").alias("name")))
            players = self.linked.select(F.col("player").alias("name")).distinct()
            p = similar_pairs(players, names.filter("name is not null").distinct(), self.threshold)
            self._pairs = materialize(p.select(F.col("left_name").alias("player"), F.col("right_name").alias("name"),
                                   "score"), "name-pairs")
        return self._pairs

    def matched(self, names: DataFrame, keys: list[str], players: DataFrame) -> DataFrame:
        """(keys..., matched): the set of the ``players`` (player, word, bit) that a name of the group matches."""
        places, words = self.pairs.join(players, "player").select("name", "word", "bit"), max(1, -(-players.count() // 64))
        return names.join(F.broadcast(places), "name").groupBy(*keys).agg(self._set(words).alias("matched"))

    # ------------------------------------------------------------ membership
    def free_agent_hits(self) -> DataFrame:
        """(league_id, player, hits) for listed leagues: free-agent names reached."""
        return self.listed_free_names().join(self.pairs, "name").groupBy("league_id", "player").agg(
            F.countDistinct("name").alias("hits"))

    def semi(self) -> DataFrame:
        hits = self.free_agent_hits()
        return self.linked.join(hits, "player").select("league_id", *ROW_KEY, "hits")

    def anti(self) -> DataFrame:
        """Linked rows that no roster of a league matches. A league's matches are one row, so none is sorted or sent for each player."""
        no = F.row_number().over(Window.orderBy("player")) - 1  # one crawl's players
        players = self.linked.select("player").distinct().select("player", F.floor(no / 64).cast("int").alias("word"), (no % 64).alias("bit"))
        rostered = self.matched(self.roster_names(), ["league_id"], players)
        leagues = self.leagues.filter(F.col("membership_mode") == "rosters").select("league_id").join(rostered, "league_id", "left")
        held = F.coalesce(in_set(F.col("matched"), F.col("word"), F.col("bit")), F.lit(False))
        return leagues.crossJoin(F.broadcast(self.linked.join(players, "player"))).filter(~held).select("league_id", *self.linked.columns)

    # ------------------------------------------------------------ sets of players
    @property
    def board(self) -> DataFrame:
        """Linked rows with position overrides and season rank, the most valuable first (``no`` from 0), and whether a league may pick them up.

        ``word`` and ``bit`` say where a player is in a set; ``position_no`` numbers the positions.
        """
        def build() -> DataFrame:
            order = Window.orderBy(F.desc("value"), "player", "matched_player", "section", "section_rank")  # one crawl's players
            allowed = exclude(self.linked, read_table(self.spark, self.data_dir, "excluded_players")).select("player").distinct()
            rows = self.overridden().withColumn("no", F.row_number().over(order) - 1).join(
                allowed.withColumn("allowed", F.lit(True)), "player", "left").join(self.season_ranks(), "player", "left")
            return rows.withColumns({
                "allowed": F.coalesce("allowed", F.lit(False)), "season_rank": F.coalesce("season_rank", F.lit(UNRANKED)).cast("int"),
                "word": F.floor(F.col("no") / 64).cast("int"), "bit": F.col("no") % 64,
                "position_no": F.dense_rank().over(Window.orderBy("position")) - 1})
        return self._keep("numbered-board", build)

    def _set(self, words: int | None = None) -> Column:
        """Aggregate: the set of the players whose ``word`` and ``bit`` the rows have; ``words`` for other players than the board's."""
        one = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bit"))
        return F.array(*[F.coalesce(F.bit_or(F.when(F.col("word") == k, one)), F.lit(0).cast("long")) for k in range(words or self._words())])

    def _words(self) -> int:
        if self._size is None:
            self._size = max(1, -(-self.board.count() // 64))
        return self._size

    def _by_name(self) -> DataFrame:
        return F.broadcast(self.pairs.select("player", "name").distinct().join(self.board.select("player", "word", "bit"), "player").select("name", "word", "bit"))

    def holders(self) -> DataFrame:
        """(league_id, owner_id, held): the set of board players of each owner; those of rosters without owner together."""
        def build() -> DataFrame:
            ids = F.broadcast(R.directory_names(self.directory).join(self._by_name(), "name").select("player_id", "word", "bit"))
            slots = self.current.select("league_id", "owner_id", F.explode("players").alias("player_id")).join(ids, "player_id")
            listed = R.fallback_rosters(self.lists).join(self._by_name(), "name")
            sets = [rows.groupBy("league_id", "owner_id").agg(self._set().alias("held")).join(
                        self.leagues.filter(F.col("membership_mode") == mode).select("league_id"), "league_id", "left_semi")
                    for rows, mode in ((slots, "rosters"), (listed, "listed"))]
            return sets[0].unionByName(sets[1])
        return self._keep("holders", build)

    def sets(self) -> DataFrame:
        """The leagues with the sets of their ``free`` and ``rostered`` players, and ``baselines``, the replacement level of each position."""
        return self._keep("league-sets", self._sets)

    def _sets(self) -> DataFrame:
        words, none = range(self._words()), F.array(*[F.lit(0).cast("long")] * self._words())
        rostered = self.holders().groupBy("league_id").agg(F.array(*[F.bit_or(F.col("held")[k]) for k in words]).alias("rostered"))
        # Lists are reduced to sets before the latest is chosen, so that no names are sent.
        names = self.lists.filter(F.col("list_kind") == "free_agents").select(
            "league_id", "fetched_at", "list_id", F.explode_outer(F.slice("names", 1, R.LIST_NAME_CAP)).alias("name"))
        lists = names.join(self._by_name(), "name", "left").groupBy("league_id", "fetched_at", "list_id").agg(self._set().alias("listed"))
        listed = lists.groupBy("league_id").agg(F.max(F.struct("fetched_at", "list_id", "listed")).alias("latest")).select("league_id", "latest.listed")
        mode = F.col("membership_mode")
        free = (F.when(mode == "listed", F.coalesce("listed", none))
                .when(mode == "rosters", F.transform(F.coalesce("rostered", none), F.bitwise_not)).otherwise(none))
        leagues = self.leagues.join(rostered, "league_id", "left").join(listed, "league_id", "left").select(
            *self.leagues.columns, free.alias("free"), F.coalesce("rostered", none).alias("rostered"))
        by_position = self.board.filter("allowed").groupBy("position_no").agg(F.sort_array(F.collect_list(F.struct("no", "word", "bit", "value"))).alias("players"))
        positions = self.board.select("position_no").distinct().join(by_position, "position_no", "left").agg(
            F.sort_array(F.collect_list(F.struct("position_no", "players"))).alias("positions"))

        def baseline(position: Column) -> Column:
            best = F.filter(position["players"], lambda p: in_set(F.col("free"), p["word"], p["bit"]))
            return replacement_level(F.transform(best, lambda p: p["value"]))

        return leagues.crossJoin(F.broadcast(positions)).withColumn("baselines", F.transform("positions", baseline)).drop("positions")

    def flags(self) -> DataFrame:
        """One row per league and linked row with is_free_agent and is_rostered."""
        return self.sets().select("league_id", "free", "rostered").crossJoin(F.broadcast(self.board)).withColumns({
            "is_free_agent": in_set(F.col("free"), F.col("word"), F.col("bit")).cast("int"),
            "is_rostered": in_set(F.col("rostered"), F.col("word"), F.col("bit")).cast("int")})

    # ------------------------------------------------------------ pools
    def overridden(self) -> DataFrame:
        return self._keep("overridden-rows", lambda: apply_position_overrides(
            self.linked, read_table(self.spark, self.data_dir, "position_overrides")))

    def free_pool(self) -> DataFrame:
        return self._pool(self.sets().withColumnRenamed("free", "held").withColumn("owner_id", F.lit(None).cast("string")), "free", self.board.filter("allowed"))

    @staticmethod
    def _pool(sets: DataFrame, pool: str, board: DataFrame) -> DataFrame:
        """A row for each player of the ``held`` sets. ``vorp`` is there if the sets come with ``baselines``."""
        rows = sets.join(F.broadcast(board), in_set(F.col("held"), F.col("word"), F.col("bit")))
        vorp = [over_replacement(F.col("value"), F.get("baselines", "position_no")).alias("vorp")] if "baselines" in sets.columns else []
        return rows.select("league_id", F.lit(pool).alias("pool"), "owner_id", *ROW_KEY, "position", "value", "team", "season_rank", *vorp)

    def owners(self) -> DataFrame:
        """(league_id, owner_id) of every owner a recommendation is made for."""
        rosters_mode = self.leagues.filter(F.col("membership_mode") == "rosters").select("league_id")
        a = R.current_owners(self.rosters).filter(F.col("owner_id").isNotNull()).join(rosters_mode, "league_id", "left_semi").select(
            "league_id", "owner_id")
        listed = self.leagues.filter(F.col("membership_mode") == "listed").select("league_id")
        b = R.fallback_rosters(self.lists).filter(F.col("owner_id").isNotNull()).select("league_id", "owner_id").distinct().join(listed, "league_id", "left_semi")
        return a.unionByName(b).distinct()

    def roster_pool(self) -> DataFrame:
        return self._pool(self.holders().filter("owner_id is not null"), "roster", self.board)

    def pools(self) -> DataFrame:
        """Both pools with season rank."""
        return self.free_pool().drop("vorp").unionByName(self.roster_pool())

    def season_ranks(self) -> DataFrame:
        board = self.boards.season
        return board.groupBy("player").agg(F.min("season_rank").alias("season_rank"))

    def first(self, sets: DataFrame, keys: list[str], keep: int, best: bool) -> DataFrame:
        """(keys..., rank, player, position, value, vorp, season_rank): the ``keep`` most or least valuable players of the ``held`` sets.

        They are picked from the whole board, put in order once, so that no rows are sorted for each owner or league.
        """
        order = Window.orderBy(F.desc("value") if best else F.asc("value"), "player", "matched_player", "section", "section_rank")
        places = self.board.filter("allowed" if best else "true").withColumn("place", F.row_number().over(order)).agg(
            F.sort_array(F.collect_list(F.struct("place", "word", "bit", "no"))).alias("places"))
        held = F.filter("places", lambda p: in_set(F.col("held"), p["word"], p["bit"]))
        rows = sets.crossJoin(F.broadcast(places)).select(*keys, "baselines", F.posexplode(F.slice(held, 1, keep)).alias("pos", "p"))
        return rows.withColumn("no", F.col("p.no")).join(F.broadcast(self.board), "no").select(
            *keys, (F.col("pos") + 1).alias("rank"), "player", "position", "value",
            over_replacement(F.col("value"), F.get("baselines", "position_no")).alias("vorp"), "season_rank")

    def owned(self) -> DataFrame:
        """The sets of players of all owners, with their league's replacement levels."""
        return self.holders().filter("owner_id is not null").join(self.sets().select("league_id", "baselines"), "league_id")

    def baselines(self) -> DataFrame:
        """(league_id, position, baseline) where there are enough free agents."""
        positions = self.board.select("position_no", "position").distinct()
        levels = self.sets().select("league_id", F.posexplode("baselines").alias("position_no", "baseline")).filter("baseline is not null")
        return levels.join(F.broadcast(positions), "position_no").select("league_id", "position", "baseline")

    def scored_pools(self) -> DataFrame:
        """Both pools with season rank and value over replacement."""
        return self.free_pool().unionByName(self._pool(self.owned(), "roster", self.board))


def in_set(words: Column, word: Column, bit: Column) -> Column:
    return F.getbit(F.get(words, word), bit) == 1


def over_replacement(value: Column, baseline: Column) -> Column:
    return F.when(baseline.isNull(), F.lit(0.0)).otherwise(round_tenth(value.cast("double") - baseline))


def replacement_level(values: Column, weights=BASELINE_WEIGHTS) -> Column:
    """The weighted sum of the first values of an array, null if there are too few."""
    return sum((F.get(values, F.lit(k)).cast("double") * w for k, w in enumerate(weights)), F.lit(0.0))


def apply_position_overrides(rows: DataFrame, overrides: DataFrame) -> DataFrame:
    """Replace the position of players named in the overrides table; keep the original."""
    o = overrides.select(trim_space(F.col("player")).alias("_p"), "position", "noted_at")
    latest = o.groupBy("_p").agg(F.max(F.struct(
        F.col("noted_at").isNotNull(), F.col("noted_at"), F.col("position"))).alias("_o"))
    latest = latest.select("_p", F.col("_o.position").alias("_override"))
    joined = rows.withColumn("_p", trim_space(F.col("player"))).join(latest, "_p", "left")
    return joined.withColumn("original_position", F.col("position")).withColumn(
        "position", F.coalesce(F.col("_override"), F.col("position"))).drop("_p", "_override")


def exclude(rows: DataFrame, excluded: DataFrame) -> DataFrame:
    """Rows whose trimmed player text matches no trimmed excluded name."""
    names = excluded.select(trim_space(F.col("player")).alias("_p")).distinct()
    return rows.withColumn("_p", trim_space(F.col("player"))).join(names, "_p", "left_anti").drop("_p")


def replacement_levels(free: DataFrame, weights=BASELINE_WEIGHTS) -> DataFrame:
    """Weighted value of the best len(weights) free agents per (league, position)."""
    order = F.struct((-F.col("value")).alias("order"), "player", "matched_player", "section", "section_rank", "value")
    values = F.transform(F.sort_array(F.collect_list(order)), lambda p: p["value"])
    levels = free.groupBy("league_id", "position").agg(replacement_level(values, weights).alias("baseline"))
    return levels.filter("baseline is not null").select(F.col("league_id").alias("b_league_id"), F.col("position").alias("b_position"), "baseline")


# ---------------------------------------------------------------- jobs

def fuzzy_semi_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listed league, linked players matching some name on its free-agent list."""
    return League(spark, data_dir).semi().select("league_id", "section", "section_rank", "player",
                                                 "matched_player", "hits")


def fuzzy_anti_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per roster league, linked players matching no name on any current roster."""
    return League(spark, data_dir).anti().select("league_id", "section", "section_rank", "player", "matched_player")


def membership_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per league and linked player: free agent and rostered flags."""
    return League(spark, data_dir).flags().select("league_id", *ROW_KEY, "is_free_agent", "is_rostered")


def position_override(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linked rows with positions replaced from the overrides table."""
    rows = League(spark, data_dir).overridden()
    return rows.select(*ROW_KEY, "original_position", "position")


def exclude_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every league's free agents minus the hand-excluded players."""
    lg = League(spark, data_dir)
    return lg.free_pool().select("league_id", *ROW_KEY)


def value_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per league and linked player: both values and scores, gap, blend and flags.

    Where the session names a store, it keeps the comparison of all leagues under the date of the market board.
    """
    lg = League(spark, data_dir)
    result = lg.flags().select(
        "league_id", "section", "section_rank", "player", "matched_player", "match_score", "position",
        "team", "age", "expert_value", "market_value", "expert_score", "market_score", "gap", "value",
        "is_free_agent", "is_rostered")
    if store := Store.lasting(spark):
        run_date = lg.boards.market.agg(utc_date(F.max("snapshot_time")).alias("d")).first()["d"]
        store.replace(result.withColumn("run_date", F.lit(run_date).cast("date")), "league_comparisons", ["run_date"])
    return result


def player_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each league's free-agent pool and each owner's roster pool, with value and position."""
    return League(spark, data_dir).pools().select(
        "league_id", "pool", "owner_id", *ROW_KEY, "position", "value")


def season_rank_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled players with this season's rank by exact name (300 when unranked)."""
    return League(spark, data_dir).pools().select(
        "league_id", "pool", "owner_id", *ROW_KEY, "season_rank")


def replacement_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per league and position, the 0.5/0.25/0.125/0.125 weighting of the best four free agents."""
    return League(spark, data_dir).baselines()


def value_over_replacement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pooled player's value over the replacement level at their position."""
    return League(spark, data_dir).scored_pools().select(
        "league_id", "pool", "owner_id", *ROW_KEY, "position", "value", "season_rank", "vorp")


def rolling_vorp(spark: SparkSession, data_dir: str, weights=BASELINE_WEIGHTS) -> DataFrame:
    """Each free agent's value over the weighted next four free agents at the position."""
    league = League(spark, data_dir)
    ship_package(spark)
    players = league.board.select("value", "position_no", "allowed").orderBy("no").toPandas()  # one crawl's players
    value, position, allowed = (players[c].to_numpy() for c in players.columns)
    step = max(1, CELLS // max(1, len(value)))

    def follow(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, step):
                rows = batch.slice(at, step)
                row, player, below = values_below(members(rows["free"], len(value)) & allowed, value, position, weights)
                yield pa.RecordBatch.from_arrays([rows["league_id"].take(pa.array(row)), pa.array(player, pa.int32()), pa.array(below, from_pandas=True)],
                                                 names=["league_id", "no", "below"])

    free = league.sets().select("league_id", "free").mapInArrow(follow, "league_id long, no int, below double").join(F.broadcast(league.board), "no")
    vorp = F.when(F.col("below").isNull(), F.lit(0.0)).otherwise(round_tenth(F.col("value").cast("double") - F.col("below")))
    return free.select("league_id", "section", "section_rank", "player", "matched_player", "position", "value", vorp.alias("vorp"))


def weakest_rostered(spark: SparkSession, data_dir: str, keep: int = 10) -> DataFrame:
    """Each owner's ten lowest-valued roster players: the only ones that may be dropped."""
    league = League(spark, data_dir)
    return league.first(league.owned(), ["league_id", "owner_id"], keep, best=False)


def top_free_agents(spark: SparkSession, data_dir: str, keep: int = 30) -> DataFrame:
    """The thirty most valuable free agents of each league, for display."""
    league = League(spark, data_dir)
    return league.first(league.sets().withColumnRenamed("free", "held"), ["league_id"], keep, best=True)


def best_available_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per league and position: the most valuable free agent and the replacement level."""
    lg = League(spark, data_dir)
    players = lg.board.filter("allowed").groupBy("position_no").agg(F.sort_array(F.collect_list(F.struct("no", "word", "bit"))).alias("players"))
    own = F.filter("players", lambda p: in_set(F.col("free"), p["word"], p["bit"]))
    best = lg.sets().crossJoin(F.broadcast(players)).select("league_id", "baselines", own.alias("own")).filter("size(own) > 0").select(
        "league_id", "baselines", F.get("own", F.lit(0))["no"].alias("no"), F.size("own").cast("long").alias("free_agents"))
    baseline = F.get("baselines", "position_no")
    return best.join(F.broadcast(lg.board), "no").select("league_id", "position", "player", "value", over_replacement(F.col("value"), baseline).alias("vorp"),
                                                         "free_agents", baseline.alias("baseline"))


def roster_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Owners ranked within each league by the blended value of their rostered board players."""
    lg = League(spark, data_dir)
    pool = lg.roster_pool().groupBy("league_id", "owner_id").agg(
        F.count(F.lit(1)).alias("players"), F.sum("value").alias("total_value"))
    out = lg.owners().join(pool, ["league_id", "owner_id"], "left").select(
        "league_id", "owner_id", F.coalesce("players", F.lit(0)).cast("long").alias("players"),
        F.coalesce("total_value", F.lit(0)).cast("long").alias("total_value"))
    # Rank = 1 + owners with a strictly greater total. Counting owners per
    # distinct total first keeps a league with very many owners small.
    per_total = out.groupBy("league_id", "total_value").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy("league_id").orderBy(F.desc("total_value")).rowsBetween(
        Window.unboundedPreceding, -1)
    ranks = per_total.withColumn("strength_rank", (F.coalesce(F.sum("_c").over(w), F.lit(0)) + 1).cast("int"))
    return out.join(ranks.drop("_c"), ["league_id", "total_value"]).select(
        "league_id", "owner_id", "players", "total_value", "strength_rank")
