"""Player identity clusters: every spelling of a name across all sources.

Names are the distinct trimmed ones of every board row, league list and the
directory. Names scoring at least 90 belong together, and so do chains of them.
Spellings whose stripped names have the same key score 100, so they are one node of the
graph. Links are found between distinct keys by the blocked similarity join, and
clusters are the connected components: the graph grows with the number of players, not
with that of their spellings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waiverwire.functions.names import trim_space
from waiverwire.operators.components import connected_components
from waiverwire.operators.similarity import MATCH_THRESHOLD, similar_keys, with_keys
from waiverwire.plans import boards as B
from waiverwire.session import materialize
from waiverwire.sources import rosters as R
from waiverwire.sources.pages import Landed
from waiverwire.sources.tables import read_table


def name_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    landed = Landed.load(spark, data_dir)
    names = (B.expert_board_of(landed).select(F.col("player").alias("name"))
             .unionByName(B.market_board_of(landed).select(F.col("player").alias("name")))
             .unionByName(read_table(spark, data_dir, "league_lists").select(F.explode("names").alias("name")))
             .unionByName(R.player_directory_scan(spark, data_dir).select("name")))
    trimmed = names.select(trim_space(F.col("name")).alias("name"))
    return trimmed.filter(F.col("name").isNotNull() & (F.col("name") != "")).distinct()


def clusters_of(names: DataFrame, threshold: int = MATCH_THRESHOLD) -> DataFrame:
    """(name, cluster, size) for distinct, non-empty names; a cluster is named for its smallest name."""
    keyed = with_keys(names, "name", "n").select("name", F.col("n_key").alias("key"), F.col("n_skey").alias("stripped"))
    # A name of nothing but suffix words has only its own key; one without letters has none and is alone.
    node = F.when(F.col("stripped") != "", F.col("stripped")).when(F.col("key") != "", F.col("key"))
    keyed = materialize(keyed.withColumn("node", node), "keyed-names")
    keys = keyed.select(F.explode(F.array("key", "stripped")).alias("key")).filter("key != ''").distinct()
    alike = materialize(similar_keys(keys, keys, threshold).filter("left_key < right_key"), "alike-keys")

    def links(column: str) -> DataFrame:
        """Links between the nodes whose names have similar keys in ``column``."""
        own = keyed.filter(F.col(column) != "").select(F.col(column).alias("key"), "node").distinct()
        return alike.join(own.withColumnsRenamed({"key": "left_key", "node": "src"}), "left_key").join(
            own.withColumnsRenamed({"key": "right_key", "node": "dst"}), "right_key").select("src", "dst")

    # A raw key leads to several nodes where only some of its spellings have a suffix to strip.
    shared = keyed.filter("key != ''").groupBy("key").agg(F.min("node").alias("dst"))
    same = keyed.join(shared, "key").select(F.col("node").alias("src"), "dst").filter("src != dst")
    edges = links("key").unionByName(links("stripped")).unionByName(same).distinct()
    labels = connected_components(keyed.filter("node is not null").select("node").distinct(), edges)
    named = keyed.join(labels, "node", "left").select("name", F.coalesce("label", F.concat(F.lit("\n"), "name")).alias("label"))
    clusters = named.groupBy("label").agg(F.min("name").alias("cluster"), F.count("*").alias("size"))
    return named.join(clusters, "label").select("name", "cluster", "size")


def player_identity_clusters(spark: SparkSession, data_dir: str, threshold: int = MATCH_THRESHOLD) -> DataFrame:
    """Each name with its cluster (smallest name of its component) and the cluster size."""
    return clusters_of(name_nodes(spark, data_dir), threshold)
