"""One-for-one trades within a league that both sides should like.

A good trade gains by the expert's values, while the market says that the other team gives
up no more than it gets. A league's owners are compared within one row that has them all.

A contest league may have a good part of all owners. They are dealt to buckets and compared
with few others: for any player wanted and any player given, one partner is enough, so the
league is reduced to the owners who are the first possible partner for some pair of players.
One board's players bound their number.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waiverwire.plans.leagues import League, exclude
from waiverwire.plans.pairing import CELLS, members
from waiverwire.session import materialize, ship_package
from waiverwire.sources.tables import read_table

#: Owners of one league that are worked on together; larger leagues are dealt to several buckets.
BUCKET_OWNERS = 1_000
BUCKET = ["league_id", "bucket"]
BOARD_COLUMNS = ["section", "section_rank", "player", "expert_score", "market_score"]


def numbered_board(linked: DataFrame, excluded: DataFrame) -> DataFrame:
    """One crawl's linked players, the most wanted first (``no`` from 1), and whether they are ``sought`` at all."""
    order = Window.orderBy(F.desc("expert_score"), F.desc("market_score"), "section", "section_rank")
    sought = exclude(linked, excluded).select("section", "section_rank", F.lit(True).alias("sought"))
    return linked.select(*BOARD_COLUMNS, F.row_number().over(order).alias("no")).join(sought, ["section", "section_rank"], "left").withColumn(
        "sought", F.coalesce("sought", F.lit(False)))


def in_buckets(owners: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``owners`` with their bucket, and all buckets (league_id, bucket)."""
    sizes = owners.groupBy("league_id").agg(F.ceil(F.count("*") / BUCKET_OWNERS).cast("int").alias("buckets"))
    large = materialize(sizes.filter("buckets > 1"), "large-leagues")  # few: each has over BUCKET_OWNERS owners
    dealt = owners.join(large, "league_id", "left").withColumn("bucket", F.pmod(F.xxhash64("owner_id"), F.coalesce("buckets", F.lit(1))).cast("int"))
    return dealt.drop("buckets"), sizes.select("league_id", F.explode(F.sequence(F.lit(0), F.col("buckets") - 1)).alias("bucket"))


def first_partners(owners: DataFrame, buckets: DataFrame) -> DataFrame:
    """The owners who have the smallest owner_id among those with some player and without some other.

    The first owner of a player is the partner for everybody whom they lack. For the players they have too, it is
    the first of the player's other owners who lacks them.
    """
    holders = owners.select(*BUCKET, "owner_id", "held", F.explode("held").alias("no"))
    first = materialize(holders.groupBy("league_id", "no").agg(F.min(F.struct("owner_id", "held")).alias("first")), "first-owners")
    others = holders.join(first.join(buckets, "league_id"), [*BUCKET, "no"]).select(
        "league_id", "no", "owner_id", F.explode(F.array_except("first.held", "held")).alias("lacks"))
    second = others.groupBy("league_id", "no", "lacks").agg(F.min("owner_id").alias("owner_id"))
    return first.select("league_id", "first.owner_id").unionByName(second.select("league_id", "owner_id")).distinct()


def choose(held: np.ndarray, theirs: np.ndarray, fair: np.ndarray) -> tuple[np.ndarray, ...]:
    """(owner, give, get, partner): the first player for each one held whom the owner lacks and some partner may trade for it.

    ``held`` and ``theirs`` flag the players of owners and of partners, ``fair`` those who may be had for each player.
    Of several partners the first counts.
    """
    owner, give = np.nonzero(held)
    get, partner = np.full(len(owner), -1), np.full(len(owner), -1)
    step = max(1, CELLS // max(held.shape[1], len(theirs)))
    for at in range(0, len(owner), step):
        own, given = owner[at:at + step], give[at:at + step]
        options = fair[given] & ~held[own] & theirs.any(axis=0)
        left = np.flatnonzero(options.any(axis=1))
        while len(left):
            wanted = options[left].argmax(axis=1)
            able = (theirs[:, wanted] & ~theirs[:, given[left]]).T
            found = able.any(axis=1)
            get[at + left[found]], partner[at + left[found]] = wanted[found], able[found].argmax(axis=1)
            left, wanted = left[~found], wanted[~found]  # all who have the one have the other too
            options[left, wanted] = False
            left = left[options[left].any(axis=1)]
    made = get >= 0
    return owner[made], give[made], get[made], partner[made]


def best_trades(owners: DataFrame, board: DataFrame) -> DataFrame:
    """(league_id, owner_id, give_no, get_no, partner_owner_id): the best trade for each player held, if there is one.

    ``owners`` has one row for each league_id and owner_id with ``held``, the distinct numbers of their players on
    the ``board`` (see :func:`numbered_board`).
    """
    ship_package(owners.sparkSession)
    players = board.select("no", "expert_score", "market_score", "sought").orderBy("no").toPandas()  # one crawl's players
    numbers, expert, market, sought = (players[c].to_numpy() for c in players.columns)
    fair = (expert[None, :] > expert[:, None]) & (market[None, :] <= market[:, None]) & sought.astype(bool)[None, :]
    owners, buckets = in_buckets(owners)
    owners = materialize(owners, "owners-by-bucket")
    large = materialize(buckets.filter("bucket > 0").select("league_id").distinct(), "leagues-in-buckets")
    of_large = owners.join(large, "league_id", "left_semi")
    partners = first_partners(of_large, buckets.join(large, "league_id", "left_semi")).join(of_large, ["league_id", "owner_id"])
    everyone = F.sort_array(F.collect_list(F.struct("owner_id", "held")))
    leagues = owners.groupBy(*BUCKET).agg(everyone.alias("owners")).join(partners.groupBy("league_id").agg(everyone.alias("partners")), "league_id", "left")

    def teams(rows: pa.ListScalar) -> tuple[pa.Array, np.ndarray]:
        """The owners and a flag for each of their players."""
        names, held = rows.values.flatten()
        flags = np.zeros((len(names), len(numbers)), bool)
        flags[np.repeat(np.arange(len(names)), np.diff(held.offsets.to_numpy())), np.searchsorted(numbers, held.flatten().to_numpy())] = True
        return names, flags

    def trade(batches):
        for batch in batches:
            for league, own, others in zip(batch["league_id"], batch["owners"], batch["partners"]):
                names, held = teams(own)
                partner_names, theirs = teams(others) if others.is_valid else (names, held)
                owner, give, get, partner = choose(held, theirs, fair)
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(league, len(owner)), names.take(pa.array(owner)), pa.array(numbers[give], pa.int32()), pa.array(numbers[get], pa.int32()),
                     partner_names.take(pa.array(partner))], names=["league_id", "owner_id", "give_no", "get_no", "partner_owner_id"])

    def together(batches):
        """Few large batches instead of one for each league."""
        waiting, rows = [], 0
        for batch in trade(batches):
            waiting.append(batch)
            rows += batch.num_rows
            if rows >= 10_000:
                yield from pa.Table.from_batches(waiting).combine_chunks().to_batches()
                waiting, rows = [], 0
        if waiting:
            yield from pa.Table.from_batches(waiting).combine_chunks().to_batches()

    return leagues.select("league_id", "owners", "partners").mapInArrow(
        together, "league_id long, owner_id string, give_no int, get_no int, partner_owner_id string")


def renumbered(places: np.ndarray, numbers: np.ndarray) -> Callable:
    """Turns sets of players into lists of ``numbers``; ``places`` says where in a set each of these players is."""
    def turn(batches):
        for batch in batches:
            row, which = np.nonzero(members(batch["held"], int(places.max(initial=-1)) + 1)[:, places])
            ends = np.searchsorted(row, np.arange(batch.num_rows + 1))
            yield pa.RecordBatch.from_arrays([batch["league_id"], batch["owner_id"], pa.ListArray.from_arrays(
                pa.array(ends, pa.int32()), pa.array(numbers[which], pa.int32()))], names=["league_id", "owner_id", "held"])
    return turn


def trade_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every rostered player the trade that gains most by the expert's values and is fair by the market's."""
    league = League(spark, data_dir)
    ship_package(spark)
    board = materialize(numbered_board(league.linked, read_table(spark, data_dir, "excluded_players")), "numbered-board")
    places = board.select("player", F.col("no").alias("number")).join(league.board.groupBy("player").agg(F.min("no").alias("place")), "player").toPandas()
    rosters = league.leagues.filter("membership_mode = 'rosters'").select("league_id")
    sets = league.holders().filter("owner_id is not null").join(rosters, "league_id", "left_semi").select("league_id", "owner_id", "held")
    held = sets.mapInArrow(renumbered(places["place"].to_numpy(), places["number"].to_numpy()), "league_id long, owner_id string, held array<int>")
    trades = best_trades(held, board)
    side = board.select("no", *BOARD_COLUMNS)
    give = side.withColumnsRenamed({"no": "give_no"} | {c: f"give_{c}" for c in BOARD_COLUMNS[2:]})
    get = side.withColumnsRenamed({c: f"get_{c}" for c in ["no", *BOARD_COLUMNS]})
    return trades.join(F.broadcast(give), "give_no").join(F.broadcast(get), "get_no").select(
        "league_id", "owner_id", "section", "section_rank", "give_player", "give_expert_score", "give_market_score", "partner_owner_id",
        "get_section", "get_section_rank", "get_player", "get_expert_score", "get_market_score",
        (F.col("get_expert_score") - F.col("give_expert_score")).alias("gain"))
