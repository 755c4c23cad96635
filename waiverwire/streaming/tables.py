"""Structured Streaming jobs that keep tables current as input rows arrive.

Each job reads an input table as a file stream and writes through
``foreachBatch``. Restarts resume from the stream checkpoint; a batch that is
replayed after a failure carries the same batch id and rewrites exactly the
output it wrote before, so nothing is lost or counted twice.

* Latest-row tables (rosters, name lists) are stored in buckets of keys: batch ``n``
  merges its rows into the buckets they belong to, as they were before ``n``, and writes
  version ``n`` of those. Merging keeps the greatest row per key under a total order, so
  late and repeated rows change nothing and replays are idempotent.
* Append tables (cards, quarantine) are written as one partition per batch id.

Tables and stream checkpoints lie in the store (:mod:`waiverwire.store`), so a job that
runs again on a lasting store goes on where the last run stopped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waiverwire.sources import pages as P
from waiverwire.sources import rosters as R
from waiverwire.sources.tables import table_path
from waiverwire.steps import Steps
from waiverwire.store import Store
from waiverwire.plans.boards import rejected_records_of

VERSION_PREFIX = "version="
#: Buckets that the keys of a latest-row table are dealt to.
BUCKETS = 64
#: Folder of a latest-row table that tells where each bucket is; readers of the whole folder skip it.
PLACES, PLACES_SCHEMA = "_places", "bucket int, version long"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def committed_versions(spark: SparkSession, path: str) -> list[int]:
    """Batch ids of the complete versions below ``path`` (those with a _SUCCESS marker)."""
    hpath, fs = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    out = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if name.startswith(VERSION_PREFIX):
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                out.append(int(name[len(VERSION_PREFIX):]))
    return sorted(out)


class LatestTable:
    """A table holding the greatest row per key, merged batch by batch.

    Keys are dealt to ``buckets``, a number that must stay the same for the life of a table. A batch rewrites the
    buckets that its keys fall into and leaves the others where earlier batches put them. Which batch wrote each
    bucket last is itself a small table, written when the buckets are complete.
    """

    def __init__(self, spark: SparkSession, path: str, schema, keys: list[str], reduce: Callable[[DataFrame], DataFrame], buckets: int = BUCKETS):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.reduce = reduce
        self.bucket = F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")

    def places(self, before: int | None = None) -> dict[int, int]:
        """The batch that wrote each bucket last, as of the start of batch ``before``. Buckets without rows are missing."""
        folder = f"{self.path}/{PLACES}"
        done = [v for v in committed_versions(self.spark, folder) if before is None or v < before]
        if not done:
            return {}
        return {r.bucket: r.version for r in self.spark.read.schema(PLACES_SCHEMA).parquet(f"{folder}/{VERSION_PREFIX}{done[-1]}").collect()}

    def _read(self, places: dict[int, int]) -> DataFrame:
        if not places:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*(f"{self.path}/{VERSION_PREFIX}{v}/bucket={b}" for b, v in places.items()))

    def read(self) -> DataFrame:
        return self._read(self.places())

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        touched = {r.bucket for r in batch.select(self.bucket.alias("bucket")).distinct().collect()}
        if not touched:
            return
        places = self.places(before=batch_id)
        current = self._read({b: v for b, v in places.items() if b in touched})
        merged = self.reduce(current.unionByName(batch.select(*self.schema.fieldNames()))).withColumn("bucket", self.bucket)
        merged.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(f"{self.path}/{VERSION_PREFIX}{batch_id}")
        now = places | dict.fromkeys(touched, batch_id)
        self.spark.createDataFrame(sorted(now.items()), PLACES_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
            f"{self.path}/{PLACES}/{VERSION_PREFIX}{batch_id}")


def stream_of(spark: SparkSession, data_dir: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """An input table read as a file stream (new files in the folder are new rows)."""
    path = table_path(data_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    hpath, fs = _fs(spark, path)
    if fs.getFileStatus(hpath).isFile():
        # A single-file table: watch its folder for files of that name.
        return reader.option("pathGlobFilter", hpath.getName()).parquet(str(hpath.getParent()))
    return reader.parquet(path)


def run_available(stream: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available now, then stop (resumable from ``checkpoint``)."""
    query = (stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


# ---------------------------------------------------------------- rosters

ROSTER_COLUMNS = ["league_id", "roster_id", "owner_id", "players", "fetched_at"]


def roster_table(spark: SparkSession, path: str, schema) -> LatestTable:
    from pyspark.sql import types as T

    fields = {f.name: f for f in schema.fields}
    out_schema = T.StructType([fields[c] for c in ROSTER_COLUMNS])
    return LatestTable(spark, path, out_schema, ["league_id", "roster_id"], lambda df: R.current_rosters(df).select(*ROSTER_COLUMNS))


def upsert_rosters(spark: SparkSession, stream: DataFrame, table_dir: str, checkpoint: str) -> LatestTable:
    table = roster_table(spark, table_dir, stream.schema)
    run_available(stream.select(*ROSTER_COLUMNS), table.merge, checkpoint)
    return table


def roster_stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roster payloads consumed as a stream into a table of each team's latest fetch."""
    base = f"{Store(spark).path}/roster-stream"
    table = upsert_rosters(spark, stream_of(spark, data_dir, "league_rosters"), f"{base}/table", f"{base}/checkpoint")
    return table.read()


# ---------------------------------------------------------------- name lists

LIST_COLUMNS = ["list_id", "league_id", "list_kind", "owner_id", "week", "fetched_at", "names"]


def list_table(spark: SparkSession, path: str, schema) -> LatestTable:
    from pyspark.sql import types as T

    fields = {f.name: f for f in schema.fields}
    out_schema = T.StructType([fields[c] for c in LIST_COLUMNS])
    return LatestTable(spark, path, out_schema, ["league_id", "list_kind"], lambda df: R.latest_lists(df).select(*LIST_COLUMNS))


def keep_latest_lists(spark: SparkSession, stream: DataFrame, table_dir: str, checkpoint: str) -> LatestTable:
    table = list_table(spark, table_dir, stream.schema)
    run_available(stream.select(*LIST_COLUMNS), table.merge, checkpoint)
    return table


def name_list_stream_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """League name lists consumed as a stream, keeping each league and kind's latest list."""
    base = f"{Store(spark).path}/list-stream"
    table = keep_latest_lists(spark, stream_of(spark, data_dir, "league_lists"), f"{base}/table",
                              f"{base}/checkpoint")
    return R.list_elements(table.read(), R.LIST_NAME_CAP)


# ---------------------------------------------------------------- cards

def card_sink(card_dir: str, quarantine_dir: str) -> Callable[[DataFrame, int], None]:
    def sink(batch: DataFrame, batch_id: int) -> None:
        # Both tables are made from one parse, which is dropped with the batch: a stream may run for long.
        steps = Steps(batch.sparkSession)
        pages = batch.filter(P.is_fetched(batch)).withColumn("usable_market", P.is_market_url() & P.is_usable())
        parsed = steps.store(P.parse_pages(pages, {"cards"}, also=["usable_market"]), "parsed-cards")
        cards = P.card_fields(parsed.filter("usable_market"))
        cards.filter(P.card_is_good()).select(*P.CARD_COLUMNS).write.mode("overwrite").parquet(
            f"{card_dir}/batch_id={batch_id}")
        landed = P.Landed(batch, keep=False, parsed=parsed)  # without links, whose rejections are not kept here
        rejected = rejected_records_of(landed).filter(F.col("source").isin("page", "card"))
        rejected.write.mode("overwrite").parquet(f"{quarantine_dir}/batch_id={batch_id}")
        steps.drop("parsed-cards")
    return sink


def read_appended(spark: SparkSession, path: str, schema_of: DataFrame) -> DataFrame:
    hpath, fs = _fs(spark, path)
    if not fs.exists(hpath):
        return spark.createDataFrame([], schema_of.schema)
    return spark.read.option("basePath", path).parquet(path).drop("batch_id")


def parse_card_stream(spark: SparkSession, stream: DataFrame, base: str) -> tuple[str, str]:
    cards, quarantine = f"{base}/cards", f"{base}/quarantine"
    run_available(stream, card_sink(cards, quarantine), f"{base}/checkpoint")
    return cards, quarantine


def page_stream_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed pages parsed into ranking cards as they arrive; bad pages and cards go to quarantine."""
    base = f"{Store(spark).path}/card-stream"
    cards, _ = parse_card_stream(spark, stream_of(spark, data_dir, "landed_pages"), base)
    return spark.read.parquet(cards).drop("batch_id").select(*P.CARD_COLUMNS)
