"""Joining documents whose sets of word shingles nearly coincide.

Two texts link when their shingle sets have a Jaccard similarity of at least the
threshold. Shingles are hashed into groups, and the numbers per group make a text a
point. Coordinate by coordinate, the smaller of two numbers bounds how many shingles
two texts can share. An R-tree over the points applies that bound to whole boxes;
only texts with a pair that survives it are read again and compared shingle by shingle.

Trees are built within neighbourhoods. Each set is cut into so many parts by the values of its
hashes that sets which link have at least one part in common, whole and unchanged. Only texts with
a part in common meet: a part of several shingles taken from all over a text is seldom shared by
chance or by a common passage. The texts that share a part meet where its smallest owner is.
Texts with equal sets are searched once. No pair that reaches the threshold is missed.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from waiverwire.llm.batches import slices
from waiverwire.operators.components import connected_components
from waiverwire.steps import Steps
from waiverwire.session import ship_package

SHINGLE_WORDS = 3
#: Linked when 100 x shared >= PERCENT x all shingles of both.
PERCENT = 90
#: Groups of shingles at PERCENT; looser bounds need more, see group_number.
GROUPS = 64
LEAF = 16
#: Texts in a block, and their shingles where these are compared; two blocks meet in one task.
TASK_TEXTS = 3000
TASK_SHINGLES = 1 << 22
#: Sets are cut alike if their sizes are on the same level; each level is so many times the one before.
LEVEL_RATIO = 1.6
#: How often a set is cut anew if too many of its parts are empty.
CUTS = 8
MIX = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: list[str], size: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """The distinct shingles of each text as sorted hashes.

    Words are separated by ASCII white space and A-Z counts as a-z. A text with fewer words
    than a shingle is one shingle; one without words has none.
    """
    split = [t.encode().lower().split() for t in texts]
    words = list(set().union(*split)) if split else []
    number = dict(zip(words, range(len(words))))
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    out = []
    for own in split:
        if len(own) < size:
            out.append(np.array([xxh3_64_intdigest(b" ".join(own), seed=len(own))] if own else [], np.uint64))
            continue
        codes = hashes[np.fromiter(map(number.__getitem__, own), np.int64, len(own))]
        mixed = np.zeros(len(own) - size + 1, np.uint64)
        for k in range(size):
            mixed = (mixed ^ codes[k:k + len(mixed)]) * MIX
            mixed ^= mixed >> np.uint64(29)
        out.append(np.unique(mixed))
    return out


def size_levels(percent: int) -> np.ndarray:
    """The least size of each level. Linked sets are on the same or neighbouring levels."""
    least = [1]
    while least[-1] < 1 << 40:
        least.append(max(least[-1] + 1, math.ceil(least[-1] * max(LEVEL_RATIO, 100 / percent))))
    return np.array(least)


def may_differ(size: int, other: int, percent: int) -> int:
    """In how many shingles sets of these sizes may differ and still link."""
    return (size + other) * (100 - percent) // (100 + percent)


def _parts(shingles: np.ndarray, number: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash and the size of each part that is not empty, of ``number`` equal ranges of hashes."""
    ends = np.r_[0, np.searchsorted(shingles, np.arange(1, number, dtype=np.uint64) * np.uint64((1 << 64) // number)), len(shingles)]
    mixed = shingles * MIX
    total = np.r_[np.uint64(0), np.cumsum((mixed ^ (mixed >> np.uint64(32))) * MIX)]
    sizes = np.diff(ends)
    return (total[ends[1:]] - total[ends[:-1]])[sizes > 0], sizes[sizes > 0]


def shared_parts(shingles: np.ndarray, percent: int, levels: np.ndarray) -> np.ndarray:
    """Hashes of parts of a sorted set, of which any two different sets that link have one in common.

    Each shingle in which two sets differ changes one part of either at most. So where a set has more parts than it may
    have differing shingles, one of them is in the other set too, and in any order of all parts one more than may differ
    are enough: the largest come first. Two sets with too few parts are cut anew by other hashes, until one has enough.
    """
    found, own = [np.zeros(0, np.uint64)], int(np.searchsorted(levels, len(shingles), "right")) - 1
    for level in (own, own + 1) if len(shingles) else ():
        most = int(levels[level + 1]) - 1
        differ = may_differ(len(shingles), min(most, 100 * len(shingles) // percent), percent)
        if 100 * len(shingles) < percent * levels[level] or not differ:
            continue
        number, cut = may_differ(most, most, percent) * 27 // 25 + 2, shingles
        for again in range(CUTS):
            parts, sizes = _parts(cut, number)
            parts = (parts + np.uint64(level * CUTS + again + 1)) * MIX
            if len(parts) > differ:
                found.append(parts[np.lexsort((parts, -sizes))[:differ + 1]])
                break
            found.append(parts)
            cut = (shingles ^ np.uint64(again + 1)) * MIX
            cut = np.sort((cut ^ (cut >> np.uint64(31))) * MIX)
        else:
            found.append(np.array([level], np.uint64))
    return np.concatenate(found)


def group_number(percent: int) -> int:
    """In how many groups to count shingles.

    The numbers of two unrelated texts differ by chance, in all by a share that grows with the root of the number of groups.
    That share has to exceed the one by which linked texts may differ, or the bound excludes no pair.
    """
    looser = (100 - percent) / (100 + percent) * (100 + PERCENT) / (100 - PERCENT)
    return GROUPS << min(4, round(2 * math.log2(max(looser, 1))))


def group_counts(shingles: np.ndarray, groups: int = GROUPS) -> np.ndarray:
    """How many shingles fall into each group."""
    return np.bincount((shingles & np.uint64(groups - 1)).astype(np.int64), minlength=groups)


def _pack_counts(counts: np.ndarray) -> bytes:
    """Short numbers where they suffice."""
    return counts.astype(np.uint16 if counts.max() < 1 << 16 else np.uint32).tobytes()


def needed_overlap(size, other, percent: int = PERCENT):
    """The fewest shared shingles with which sets of these sizes link."""
    return -(-percent * (size + other) // (100 + percent))


class CountTree:
    """An R-tree over count vectors, packed by set size; each level keeps its boxes' upper corners."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray):
        self.order = np.lexsort((points @ np.arange(points.shape[1]), sizes))
        self.levels = [(points[self.order], sizes[self.order], sizes[self.order])]
        while len(self.levels[-1][0]) > LEAF:
            corner, least, most = self.levels[-1]
            starts = np.arange(0, len(corner), LEAF)
            self.levels.append((np.maximum.reduceat(corner, starts), np.minimum.reduceat(least, starts), np.maximum.reduceat(most, starts)))

    def candidates(self, point: np.ndarray, size: int, percent: int = PERCENT, wanted: np.ndarray | None = None) -> np.ndarray:
        """The points that may share enough: the summed coordinate minima reach the needed overlap.

        With ``wanted``, a flag for each point, the others are left out before their coordinates are read.
        """
        nodes = np.arange(len(self.levels[-1][0]))
        for level in range(len(self.levels) - 1, -1, -1):
            corner, least, most = self.levels[level]
            if wanted is not None and not level:
                nodes = nodes[wanted[self.order[nodes]]]
            nodes = nodes[(100 * most[nodes] >= percent * size) & (100 * size >= percent * least[nodes])]
            nodes = nodes[np.minimum(corner[nodes], point).sum(axis=1, dtype=corner.dtype) >= needed_overlap(size, least[nodes], percent)]
            if level:
                nodes = (nodes[:, None] * LEAF + np.arange(LEAF)).ravel()
                nodes = nodes[nodes < len(self.levels[level - 1][0])]
        return self.order[nodes]


def links(one: np.ndarray, other: np.ndarray, percent: int = PERCENT) -> bool:
    """Whether two sorted sets link, by an exact count of what they share."""
    if not len(one) or not len(other):
        return False
    at = np.minimum(np.searchsorted(other, one), len(other) - 1)
    shared = int(np.count_nonzero(other[at] == one))
    return 100 * shared >= percent * (len(one) + len(other) - shared)


def _describe(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Per row: its set's size and identity, the parts of which linked sets share at least one, and its numbers per group."""
    levels, groups = size_levels(percent), group_number(percent)

    def describe(batches):
        for rows in slices(batches):
            sets = shingle_sets([t or "" for t in rows["text"].to_pylist()], size)
            yield pa.record_batch([
                rows["doc_id"], rows["text_hash"], pa.array([len(s) for s in sets], pa.int64()),
                pa.array([np.uint64(xxh3_64_intdigest(s.tobytes())).astype(np.int64) for s in sets], pa.int64()),
                pa.array([shared_parts(s, percent, levels).view(np.int64) for s in sets], pa.list_(pa.int64())),
                pa.array([_pack_counts(group_counts(s, groups)) for s in sets], pa.binary())],
                names=["doc_id", "text_hash", "n_shingles", "set_id", "parts", "counts"])

    return docs.mapInArrow(describe, "doc_id long, text_hash long, n_shingles long, set_id long, parts array<long>, counts binary")


def _neighbours(described: DataFrame) -> DataFrame:
    """(area, set_id): which sets have a part in common. An area is named after its smallest set, and has all sets that
    share a part of which that one is the smallest owner.

    So two sets with a common part meet in the area of its smallest owner. Sets do not meet because others connect them:
    areas would run together as texts become many.
    """
    def owners(batches):
        for batch in batches:
            parts = batch["parts"].flatten().to_numpy()
            names = np.repeat(batch["set_id"].to_numpy(), np.diff(batch["parts"].offsets.to_numpy()))
            order = np.lexsort((names, parts))
            parts, names = parts[order], names[order]
            new = np.r_[True, (parts[1:] != parts[:-1]) | (names[1:] != names[:-1])][:len(parts)]  # copies in a batch count once
            yield pa.record_batch([pa.array(parts[new]), pa.array(names[new])], names=["part", "set_id"])

    in_order = Window.partitionBy("part").orderBy("set_id").rowsBetween(Window.unboundedPreceding, 0)
    met = described.select("set_id", "parts").mapInArrow(owners, "part long, set_id long").select(F.first("set_id").over(in_order).alias("area"), "set_id")
    return met.where("area != set_id").distinct()


def _neighbourhoods(described: DataFrame, steps: Steps) -> DataFrame:
    """(set_id, area, doc_id, text_hash, content): the sets of each area, with one row that has each and its numbers per group."""
    met = steps.store(_neighbours(described), "near-meetings")
    areas = met.union(met.select("area", F.col("area").alias("set_id")).distinct())
    sets = described.join(areas.select("set_id").distinct(), "set_id", "left_semi").groupBy("set_id").agg(
        F.min(F.struct("doc_id", "text_hash", "counts")).alias("row"))
    return areas.join(sets, "set_id").select("set_id", "area", "row.doc_id", "row.text_hash", F.col("row.counts").alias("content"))


def _with_shingles(docs: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """(area, set_id, content) with the shingles of the sets in ``wanted``, read from the texts of their rows."""
    theirs = wanted.withColumnRenamed("doc_id", "their_id")
    rows = docs.join(theirs, (docs["text_hash"] == theirs["text_hash"]) & docs["doc_id"].eqNullSafe(F.col("their_id")))

    def read(batches):
        for batch in slices(batches):
            sets = shingle_sets([t or "" for t in batch["text"].to_pylist()], size)
            yield pa.record_batch([batch["area"], batch["set_id"], pa.array([s.tobytes() for s in sets], pa.binary())],
                                  names=["area", "set_id", "content"])

    return rows.select("area", "set_id", "text").mapInArrow(read, "area long, set_id long, content binary").dropDuplicates(["set_id"])


def _unpack(contents, exact: bool, groups: int):
    """The shingles of each set (None unless ``exact``) and a matrix of their numbers per group."""
    if not exact:
        return None, np.stack([np.frombuffer(c, np.uint16 if len(c) == 2 * groups else np.uint32) for c in contents]).astype(np.int32)
    sets = [np.frombuffer(c, np.uint64) for c in contents]
    return sets, np.stack([group_counts(s, groups) for s in sets]).astype(np.int32)


def _meetings(compared: DataFrame, percent: int, steps: Steps, exact: bool) -> DataFrame:
    """Which sets meet in which task (area, level, block, guest), for ``compared`` (area, set_id, linked, size).

    A task has a block of sets of one level of size, its homes, and a block of guests: sets of about that size that the
    area's first set does not link. Those that are not ``settled`` are searched among the homes.
    """
    def parts(texts, shingles):
        return F.ceil(F.greatest(texts / TASK_TEXTS, shingles / TASK_SHINGLES if exact else F.lit(0.0), F.lit(1.0))).cast("int")

    # An area of two sets needs no search: its first set has been compared with the other.
    areas = compared.groupBy("area").agg(F.bool_and("linked").alias("done"), F.count("*").alias("sets")).where("not done and sets > 2").select("area")
    # Linked sets differ in size by at most the share that may differ, so they are on the same or neighbouring levels.
    left = compared.join(areas, "area", "left_semi").withColumn("level", F.floor(F.log("size") / math.log(100 / percent)))
    asking = F.when(~F.col("linked"), F.col("size"))
    levels = steps.store(left.groupBy("area", "level").agg(
        parts(F.count("*"), F.sum("size")).alias("blocks"), F.min("size").alias("least"), F.max("size").alias("most"),
        F.bool_or("linked").alias("any_linked"), F.count(asking).alias("askers"), F.coalesce(F.sum(asking), F.lit(0)).alias("shingles")), "near-levels")
    around = F.explode(F.array(*[F.col("level") + k for k in (-1, 0, 1)])).alias("level")
    guests = levels.select("area", around, "askers", "shingles").groupBy("area", "level").agg(parts(F.sum("askers"), F.sum("shingles")).alias("guests"))
    blocks = levels.drop("askers", "shingles").join(guests, ["area", "level"])
    own_block = F.pmod(F.xxhash64("set_id"), "blocks").cast("int")
    # Homes are searched among themselves once, beside the first block of guests.
    homes = (left.join(blocks, ["area", "level"]).withColumn("guest", F.explode(F.sequence(F.lit(0), F.col("guests") - 1)))
             .select("area", "level", own_block.alias("block"), "guest", "set_id", (F.col("linked") | (F.col("guest") > 0)).alias("settled"),
                     F.lit(True).alias("home")))
    # Two sets that are both searched need to meet once: the one of the lower level or of the later block is the guest.
    # Sets that the first set links are never guests, so all others visit them.
    visits = (left.where("not linked").select("area", "set_id", "size", F.col("level").alias("own"), around)
              .join(blocks, ["area", "level"])
              .where((F.col("level") >= F.col("own")) | F.col("any_linked"))
              .where((100 * F.col("most") >= percent * F.col("size")) & (100 * F.col("size") >= percent * F.col("least")))
              .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .where((F.col("level") != F.col("own")) | (F.col("block") < own_block) | (F.col("any_linked") & (F.col("block") != own_block)))
              .select("area", "level", "block", F.pmod(F.xxhash64("set_id", F.lit("guest")), "guests").cast("int").alias("guest"), "set_id",
                      F.lit(False).alias("settled"), F.lit(False).alias("home")))
    return homes.union(visits)


def _link_sets(members: DataFrame, percent: int, steps: Steps, name: str, exact: bool) -> DataFrame:
    """(src, dst): links that connect all linked sets of each area, stored as ``name``.

    ``content`` holds shingles. Unless ``exact`` it holds numbers per group, and all sets link that may by these.
    Each area's first set is compared with all others. Those that it does not link are searched among the area's
    sets of about their size. Where either are many, both are cut into blocks, and each task gets one block of each.
    """
    first, groups = members.where("set_id = area").select("area", F.col("content").alias("first")), group_number(percent)

    def compare(batches):
        for batch in slices(batches):
            sets, counts = _unpack(batch["content"].to_pylist(), exact, groups)
            firsts, first_counts = _unpack(batch["first"].to_pylist(), exact, groups)
            sizes = counts.sum(axis=1)
            linked = np.minimum(counts, first_counts).sum(axis=1) >= needed_overlap(sizes, first_counts.sum(axis=1), percent)
            for k in np.flatnonzero(linked) if exact else ():
                linked[k] = links(sets[k], firsts[k], percent)
            yield pa.RecordBatch.from_arrays([batch["area"], batch["set_id"], pa.array(linked), pa.array(sizes)], names=["area", "set_id", "linked", "size"])

    compared = steps.store(members.select("area", "set_id", "content").join(first, "area").mapInArrow(
        compare, "area long, set_id long, linked boolean, size long"), "near-firsts")
    places = steps.store(_meetings(compared, percent, steps, exact), "near-places")
    placed = members.select("area", "set_id", "content").join(places, ["area", "set_id"])

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("home", ascending=False)
        names, found = rows["set_id"].to_numpy(), []
        sets, counts = _unpack(rows["content"], exact, groups)
        sizes, group, home = counts.sum(axis=1), np.arange(len(rows)), int(rows["home"].sum())
        tree = CountTree(counts[:home], sizes[:home]) if home else None
        for k in np.flatnonzero(~rows["settled"].to_numpy()) if home else ():
            near = tree.candidates(counts[k], sizes[k], percent, wanted=group[:home] != group[k])
            while len(near := near[group[near] != group[k]]):  # a chain of links is enough
                other, near = near[0], near[1:]
                if not exact or links(sets[k], sets[other], percent):
                    found.append((names[k], names[other]))
                    group[group == group[other]] = group[k]
        return pd.DataFrame(found, columns=["src", "dst"], dtype="int64")

    searched = placed.groupBy("area", "level", "block", "guest").applyInPandas(search, "src long, dst long")
    linked = steps.store(compared.where("linked and set_id != area").select(F.col("set_id").alias("src"), F.col("area").alias("dst")).union(searched), name)
    steps.drop("near-firsts", "near-levels", "near-places")
    return linked


def _components(linked: DataFrame) -> DataFrame:
    """(node, label) for all sets that have a link."""
    return connected_components(linked.select(F.col("src").alias("node")).union(linked.select("dst")).distinct(), linked)


def near_copies(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id), one row per input row.

    ``component_id`` is the smallest doc_id that a chain of links reaches, the row's own included. A null or
    wordless text has no shingles and links with nothing. A missing doc_id stays null and is never the smallest.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).withColumn(
        "text_hash", F.xxhash64("text"))
    steps = Steps(docs.sparkSession)
    described = steps.store(_describe(docs, size, percent), "near-described")
    areas = steps.store(_neighbourhoods(described, steps), "near-areas")
    sets = steps.store(described.select("doc_id", "n_shingles", "set_id"), "near-sets")
    steps.drop("near-meetings", "near-described")
    # Within areas, only sets whose points are near enough are worth reading again.
    groups = _components(_link_sets(areas, percent, steps, "near-points", exact=False))
    wanted = areas.select("set_id", "doc_id", "text_hash").distinct().join(groups.select(F.col("node").alias("set_id"), F.col("label").alias("area")), "set_id")
    members = steps.store(_with_shingles(docs, wanted, size), "near-members")
    steps.drop("near-areas", "near-points")
    linked = _link_sets(members, percent, steps, "near-links", exact=True)
    steps.drop("near-members")
    labels = _components(linked).withColumnRenamed("node", "set_id")
    rows = sets.join(labels, "set_id", "left").select("doc_id", "n_shingles", F.coalesce("label", "set_id").alias("label"))
    smallest = rows.where("n_shingles > 0").groupBy("label").agg(F.min("doc_id").alias("smallest"))
    return rows.join(smallest, "label", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("smallest")).otherwise(F.col("doc_id")).alias("component_id"))


def link_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near copies among all documents, by shingles of three words and a similarity of 0.9."""
    return near_copies(spark.read.parquet(f"{data_dir}/documents.parquet"))
