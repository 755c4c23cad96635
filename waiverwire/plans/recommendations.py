"""Add/drop recommendations for every owner of every league, in one plan.

Only an owner's ten weakest roster players can be dropped. Overall swaps pair
free agents, best first, one-to-one with the weakest eligible roster player
still unused; position swaps list every eligible free agent of the same
position. Owners are independent, so the plan groups by (league, owner).

The greedy pairing is sequential, but its state is bounded: a roster player
is used up no later than its tenth eligible free agent (each earlier eligible
free agent takes a distinct roster player while it is available), so keeping
the first ten eligible free agents per roster player is exact and leaves at
most 100 pairs per owner. Those are folded with a higher-order ``aggregate``
inside the JVM.

Where all leagues use the players of one board, the pairs are found within one row for each
owner (:class:`LeagueSwaps`). Pools given as rows are paired by joins. There a public contest
league may have a good part of all owners. Its owners are dealt to buckets, each of which gets a copy of the league's free agents (at most one board's
players), so that no task has to hold a whole league.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waiverwire.session import materialize, ship_package

from waiverwire.plans.leagues import League
from waiverwire.plans.pairing import DROPPABLE, Pairs, Players, owners_of

#: Roster rows of one league that are worked on together; larger leagues are dealt to several buckets of owners.
BUCKET_ROWS = 20_000
BUCKET = ["league_id", "bucket"]

NO_SWAPS_OVERALL = "No recommendations for dropping or adding players."
NO_SWAPS_POSITION = "No position-based recommendations for dropping or adding players."
NO_DEFINITE_OVERALL = ("No definitive recommendations for dropping or adding players based on trade value "
                       "differences (overall).")
NO_DEFINITE_POSITION = ("No definitive position-based recommendations for dropping or adding players based on "
                        "trade value differences.")

SIDE_COLUMNS = ["player", "position", "value", "vorp", "season_rank", "team", "matched_player", "section",
                "section_rank"]


def eligible(tolerance: Column) -> Column:
    """Whether the free agent (add_*) is worth considering for the roster player (drop_*)."""
    a_v, d_v = F.col("add_value"), F.col("drop_value")
    return (a_v > d_v) | ((d_v <= a_v + tolerance) & (
        (F.col("add_vorp") > F.col("drop_vorp")) | (F.col("add_season_rank") < F.col("drop_season_rank"))))


def definite() -> Column:
    return ((F.col("add_value") > F.col("drop_value")) & (F.col("add_vorp") >= F.col("drop_vorp"))
            & (F.col("add_season_rank") <= F.col("drop_season_rank")))


def shown() -> Column:
    return (F.col("verdict") == "Add") | F.coalesce(F.col("recommend_maybe"), F.lit(False))


def in_buckets(scored: DataFrame, settings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pool rows and league settings with ``bucket``: roster rows by owner, free agents and settings once for each bucket."""
    rostered = F.col("pool") == "roster"
    sizes = scored.filter(rostered).groupBy("league_id").agg(F.ceil(F.count("*") / BUCKET_ROWS).cast("int").alias("buckets"))
    large = materialize(sizes.filter("buckets > 1"), "large-leagues")  # few: each has over BUCKET_ROWS rows
    buckets = F.coalesce("buckets", F.lit(1))
    every = F.sequence(F.lit(0), buckets - 1)
    own = F.array(F.pmod(F.xxhash64("owner_id"), buckets).cast("int"))
    return (scored.join(large, "league_id", "left").withColumn("bucket", F.explode(F.when(rostered, own).otherwise(every))).drop("buckets"),
            settings.join(large, "league_id", "left").withColumn("bucket", F.explode(every)).drop("buckets"))


class Recommender:
    """Swaps of every owner from scored pools and league settings, where players and their values may differ from league to league.

    The leagues of one board have :class:`LeagueSwaps`, which needs no row for each player of a pool.

    ``scored`` holds pool rows (league_id, pool, owner_id, player, matched_player,
    section, section_rank, position, value, vorp, season_rank, team); ``settings``
    holds league_id, tolerance and recommend_maybe.

    Pairs are formed on slim rows (ranks and the three compared numbers);
    names and other details are joined back only to the pairs that survive.
    """

    def __init__(self, scored: DataFrame, settings: DataFrame):
        scored, settings = in_buckets(scored, settings.select("league_id", "tolerance", "recommend_maybe"))
        self.settings = settings.select(*BUCKET, "recommend_maybe")
        free = scored.filter(F.col("pool") == "free")
        w_fa = Window.partitionBy(*BUCKET).orderBy(
            F.desc("value"), "player", "matched_player", "section", "section_rank")
        ranked = free.withColumn("fa_rank", F.row_number().over(w_fa))
        # Value of the league's DROPPABLE-th best free agent (null with fewer).
        tenth = ranked.filter(F.col("fa_rank") == DROPPABLE).select(*BUCKET, F.col("value").alias("tenth_value"))
        self.free_details = ranked.select(*BUCKET, "fa_rank", *[F.col(c).alias(f"add_{c}") for c in SIDE_COLUMNS])
        self.free = ranked.join(tenth, BUCKET, "left").select(
            *BUCKET, "fa_rank", "tenth_value", F.col("value").alias("add_value"), F.col("vorp").alias("add_vorp"),
            F.col("season_rank").alias("add_season_rank"), F.col("position").alias("add_position"))
        roster = scored.filter(F.col("pool") == "roster")
        w_dr = Window.partitionBy(*BUCKET, "owner_id").orderBy(
            "value", "player", "matched_player", "section", "section_rank")
        weakest = roster.withColumn("drop_rank", F.row_number().over(w_dr)).filter(F.col("drop_rank") <= DROPPABLE)
        self.drop_details = weakest.select(*BUCKET, "owner_id", "drop_rank",
                                           *[F.col(c).alias(f"drop_{c}") for c in SIDE_COLUMNS])
        self.drops = weakest.join(settings, BUCKET).select(
            *BUCKET, "owner_id", "drop_rank", F.col("value").alias("drop_value"),
            F.col("vorp").alias("drop_vorp"), F.col("season_rank").alias("drop_season_rank"),
            F.col("position").alias("drop_position"), "tolerance", "recommend_maybe")

    def eligible_pairs(self, same_position: bool, extra: Column | None = None) -> DataFrame:
        d, f = self.drops.alias("d"), self.free.alias("f")
        cond = (F.col("d.league_id") == F.col("f.league_id")) & (F.col("d.bucket") == F.col("f.bucket")) & eligible(F.col("d.tolerance"))
        if same_position:
            cond = cond & F.col("d.drop_position").eqNullSafe(F.col("f.add_position"))
        if extra is not None:
            cond = cond & extra
        pairs = d.join(f, cond).drop(F.col("f.league_id"), F.col("f.bucket"))
        return pairs.withColumn("verdict", F.when(definite(), F.lit("Add")).otherwise(F.lit("Maybe Add")))

    def with_details(self, pairs: DataFrame) -> DataFrame:
        return (pairs.join(self.drop_details, [*BUCKET, "owner_id", "drop_rank"])
                .join(self.free_details, [*BUCKET, "fa_rank"]))

    def overall(self) -> DataFrame:
        # Only a roster player's first DROPPABLE eligible free agents can take
        # them. When the best DROPPABLE free agents are all worth more than the
        # roster player, those are the ones; otherwise (the roster player is
        # worth at least the tenth best) later free agents qualify only within
        # the tolerance band. Applying this inside the join keeps its output
        # to a few rows per roster player instead of the whole free pool.
        near = (F.col("fa_rank") <= DROPPABLE) | (
            F.col("tenth_value").isNotNull() & (F.col("drop_value") >= F.col("tenth_value"))
            & (F.col("add_value") >= F.col("drop_value") - F.col("tolerance")))
        pairs = self.eligible_pairs(same_position=False, extra=near)
        w = Window.partitionBy(*BUCKET, "owner_id", "drop_rank").orderBy("fa_rank")
        pruned = pairs.withColumn("_k", F.row_number().over(w)).filter(F.col("_k") <= DROPPABLE)
        # One packed key per pair: sorting keys sorts by free agent, then roster player.
        key = F.col("fa_rank").cast("long") * KEY_BASE + F.col("drop_rank")
        grouped = pruned.groupBy(*BUCKET, "owner_id").agg(F.array_sort(F.collect_list(key)).alias("keys"))
        init = F.struct(F.array().cast("array<long>").alias("fa"), F.array().cast("array<long>").alias("dr"),
                        F.array().cast("array<long>").alias("taken"))

        def step(state, k):
            fa, dr = F.floor(k / KEY_BASE), k % KEY_BASE
            take = ~F.array_contains(state["fa"], fa) & ~F.array_contains(state["dr"], dr)
            return F.when(take, F.struct(
                F.concat(state["fa"], F.array(fa)).alias("fa"),
                F.concat(state["dr"], F.array(dr)).alias("dr"),
                F.concat(state["taken"], F.array(k)).alias("taken"))).otherwise(state)

        folded = grouped.select(*BUCKET, "owner_id", F.aggregate("keys", init, step)["taken"].alias("taken"))
        accepted = folded.select(*BUCKET, "owner_id", F.posexplode("taken").alias("pos", "k")).select(
            *BUCKET, "owner_id", (F.col("pos") + 1).cast("int").alias("swap_no"),
            F.floor(F.col("k") / KEY_BASE).cast("int").alias("fa_rank"), (F.col("k") % KEY_BASE).cast("int").alias(
                "drop_rank"))
        # The verdict is recomputed from the joined details rather than carried
        # through the fold, so the pair join runs once.
        detailed = self.with_details(accepted).join(self.settings, BUCKET).withColumn(
            "verdict", F.when(definite(), F.lit("Add")).otherwise(F.lit("Maybe Add")))
        return detailed.filter(shown())

    def position(self) -> DataFrame:
        pairs = self.eligible_pairs(same_position=True)
        # Free-agent rank already orders by value descending, then player.
        w = Window.partitionBy(*BUCKET, "owner_id", "drop_rank").orderBy("fa_rank")
        numbered = pairs.withColumn("candidate_no", F.row_number().over(w).cast("int")).filter(shown())
        return self.with_details(numbered.select(*BUCKET, "owner_id", "drop_rank", "fa_rank", "candidate_no",
                                                 "verdict", "recommend_maybe"))


# Packs (free-agent rank, roster rank) into one sortable number; roster ranks are below 16.
KEY_BASE = 16


OWNER = "league_id long, owner_id string"
PAIR = "number int, drop_no int, add_no int, drop_vorp double, add_vorp double, verdict string"


def _verdicts(pairs: Pairs) -> pa.Array:
    return pa.array(["Maybe Add", "Add"]).take(pa.array(pairs.definite.astype(np.int8)))


class LeagueSwaps:
    """Shown swaps of every owner of every league. Each owner's are found in one row, from the sets of players held and free."""

    def __init__(self, league: League):
        ship_package(league.spark)
        self.league = league
        in_turn = Window.orderBy("value", "player", "matched_player", "section", "section_rank")  # one crawl's players
        rows = league.board.withColumn("turn", F.row_number().over(in_turn)).select(
            "no", "value", "season_rank", "position_no", "allowed", "turn", "player").orderBy("no").toPandas()
        self.names = pa.array(rows["player"], pa.string())
        self.players = Players(*(rows[c].to_numpy() for c in ("value", "season_rank", "position_no", "allowed")), np.argsort(rows["turn"].to_numpy()))
        settings = league.sets().select("league_id", "free", "baselines", "tolerance", "recommend_maybe")
        self.owners = league.holders().filter("owner_id is not null").join(settings, "league_id")

    def _found(self, kind: str) -> DataFrame:
        """One row for each pair, with add_ and drop_ columns of both players."""
        players = self.players

        def find(batches):
            for rows, owners in owners_of(batches, players):
                pairs = getattr(owners, kind)()
                at = pa.array(pairs.row)
                numbers = [pa.array(c, pa.int32()) for c in (pairs.number, pairs.drop, pairs.add)]
                yield pa.RecordBatch.from_arrays(
                    [rows["league_id"].take(at), rows["owner_id"].take(at), *numbers, pa.array(pairs.drop_vorp), pa.array(pairs.add_vorp), _verdicts(pairs)],
                    names=["league_id", "owner_id", "number", "drop_no", "add_no", "drop_vorp", "add_vorp", "verdict"])

        found = self.owners.mapInArrow(find, f"{OWNER}, {PAIR}")
        for side in ("drop", "add"):
            details = self.league.board.select(F.col("no").alias(f"{side}_no"), *[F.col(c).alias(f"{side}_{c}") for c in SIDE_COLUMNS if c != "vorp"])
            found = found.join(F.broadcast(details), f"{side}_no")
        return found

    def overall(self) -> DataFrame:
        return self._found("overall").withColumnRenamed("number", "swap_no")

    def position(self) -> DataFrame:
        return self._found("position").withColumnRenamed("number", "candidate_no")

    def candidates(self) -> DataFrame:
        """One row for each roster player with position swaps, which are nested in order."""
        players, names = self.players, self.names

        def nest(batches):
            for rows, owners in owners_of(batches, players):
                pairs = owners.position()
                order = np.lexsort((pairs.number, pairs.drop, pairs.row))
                pairs = pairs.where(order)
                first = np.flatnonzero(np.r_[True, (np.diff(pairs.row) != 0) | (np.diff(pairs.drop) != 0)][:len(order)])
                add, at = pa.array(pairs.add), pa.array(pairs.row[first])
                candidates = pa.StructArray.from_arrays(
                    [pa.array(pairs.number, pa.int32()), _verdicts(pairs), names.take(add), pa.array(players.value[pairs.add], pa.int32()),
                     pa.array(pairs.add_vorp), pa.array(players.season_rank[pairs.add], pa.int32())],
                    names=["candidate_no", "verdict", "add_player", "add_value", "add_vorp", "add_season_rank"])
                yield pa.RecordBatch.from_arrays(
                    [rows["league_id"].take(at), rows["owner_id"].take(at), pa.array(pairs.drop[first], pa.int32()), pa.array(pairs.drop_vorp[first]),
                     pa.ListArray.from_arrays(pa.array(np.r_[first, len(order)], pa.int32()), candidates)],
                    names=["league_id", "owner_id", "no", "drop_vorp", "candidates"])

        nested = self.owners.mapInArrow(nest, f"{OWNER}, no int, drop_vorp double, candidates array<struct<candidate_no: int, verdict: string, "
                                              "add_player: string, add_value: int, add_vorp: double, add_season_rank: int>>")
        return nested.join(F.broadcast(self.league.board), "no").select(
            "league_id", "owner_id", F.col("player").alias("drop_player"), "position", F.col("value").alias("drop_value"), "drop_vorp",
            F.col("season_rank").alias("drop_season_rank"), "candidates")

    def counts(self) -> DataFrame:
        """(league_id, owner_id, overall, position): how many swaps of each kind an owner is shown."""
        players = self.players

        def count(batches):
            for rows, owners in owners_of(batches, players):
                numbers = [pa.array(np.bincount(pairs.row, minlength=rows.num_rows), pa.int64()) for pairs in (owners.overall(), owners.position())]
                yield pa.RecordBatch.from_arrays([rows["league_id"], rows["owner_id"], *numbers], names=["league_id", "owner_id", "overall", "position"])

        return self.owners.mapInArrow(count, f"{OWNER}, overall long, position long")


OVERALL_COLUMNS = ["league_id", "owner_id", "swap_no", "verdict", "add_player", "add_position", "add_value",
                   "add_vorp", "add_season_rank", "drop_player", "drop_position", "drop_value", "drop_vorp",
                   "drop_season_rank"]
POSITION_COLUMNS = ["league_id", "owner_id", "drop_player", "candidate_no", "position", "verdict", "drop_value", "drop_vorp", "drop_season_rank", "add_player", "add_value",
                    "add_vorp", "add_season_rank"]


def overall_swaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per owner, free agents paired one-to-one with the weakest eligible roster players."""
    return LeagueSwaps(League(spark, data_dir)).overall().select(*OVERALL_COLUMNS)


def position_swaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per owner, every eligible same-position free agent for each droppable player."""
    pos = LeagueSwaps(League(spark, data_dir)).position().withColumnRenamed("drop_position", "position")
    return pos.select(*POSITION_COLUMNS)


def candidates_by_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each droppable player's shown same-position candidates, nested in order."""
    return LeagueSwaps(League(spark, data_dir)).candidates()


def recommendation_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every owner and both kinds, the shown swap count and the fixed message when none."""
    league = League(spark, data_dir)
    owners = league.owners().join(league.leagues.select("league_id", "recommend_maybe"), "league_id")
    counts = owners.join(LeagueSwaps(league).counts(), ["league_id", "owner_id"], "left")
    kinds = F.explode(F.array(*[F.struct(F.lit(kind).alias("kind"), F.coalesce(kind, F.lit(0)).cast("long").alias("shown")) for kind in ("overall", "position")]))
    out = counts.select("league_id", "owner_id", "recommend_maybe", kinds.alias("k")).select("league_id", "owner_id", "recommend_maybe", "k.*")
    maybe = F.coalesce(F.col("recommend_maybe"), F.lit(False))
    message = (F.when(F.col("shown") > 0, F.lit(None).cast("string"))
               .when(maybe & (F.col("kind") == "overall"), F.lit(NO_SWAPS_OVERALL))
               .when(maybe, F.lit(NO_SWAPS_POSITION))
               .when(F.col("kind") == "overall", F.lit(NO_DEFINITE_OVERALL))
               .otherwise(F.lit(NO_DEFINITE_POSITION)))
    return out.select("league_id", "owner_id", "kind", "shown", message.alias("message"))


def _side_text(prefix: str) -> Column:
    vorp = F.format_string("%.1f", F.col(f"{prefix}_vorp") + F.lit(0.0))
    return F.format_string(
        "%s, %s, %s (Trade Value %s, VORP %s, Redraft %s)",
        F.col(f"{prefix}_player"), F.col(f"{prefix}_position"), F.coalesce(F.col(f"{prefix}_team"), F.lit("None")),
        F.col(f"{prefix}_value").cast("string"), vorp, F.col(f"{prefix}_season_rank").cast("string"))


def recommendation_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One printable line per shown overall swap."""
    swaps = LeagueSwaps(League(spark, data_dir)).overall()
    drop_label = F.when(F.col("verdict") == "Add", F.lit("Drop")).otherwise(F.lit("Maybe Drop"))
    line = F.concat(F.col("swap_no").cast("string"), F.lit(") "), F.col("verdict"), F.lit(": "), _side_text("add"),
                    F.lit(" / "), drop_label, F.lit(": "), _side_text("drop"))
    return swaps.select("league_id", "owner_id", "swap_no", line.alias("line"))
