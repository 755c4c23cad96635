"""Extraction jobs over landed web pages.

Pages are filtered and pruned to ``(page_id, html)`` before they reach Python,
parsed once per page by :mod:`waiverwire.sources.markup` inside
``mapInArrow``, and everything after the parse is Spark expressions.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from waiverwire.functions.text import contains_text, iso_utc, try_int
from waiverwire.session import materialize, ship_package, spread
from waiverwire.sources.markup import parse_page
from waiverwire.sources.tables import read_table

LINK_SCHEMA = T.ArrayType(T.StructType([
    T.StructField("label", T.StringType()),
    T.StructField("href", T.StringType()),
]))
CARD_SCHEMA = T.ArrayType(T.StructType([
    T.StructField("href", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("team", T.StringType()),
    T.StructField("position", T.StringType()),
    T.StructField("age", T.StringType()),
    T.StructField("value", T.StringType()),
]))
PARSED_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("published_text", T.StringType()),
    T.StructField("header", T.ArrayType(T.StringType())),
    T.StructField("rows", T.ArrayType(T.ArrayType(T.StringType()))),
    T.StructField("links", LINK_SCHEMA),
    T.StructField("cards", CARD_SCHEMA),
])
PARTS = frozenset({"meta", "table", "links", "cards"})
#: Pages whose texts and parts a Python worker holds at once.
PAGES_AT_ONCE = 64


# ---------------------------------------------------------------- predicates

def is_fetched(pages: DataFrame) -> Column:
    """Status 200 with a body (truncated bodies included)."""
    return (F.col("status") == 200) & F.col("html").isNotNull()


def is_usable(pages: DataFrame | None = None) -> Column:
    """Status 200 and a complete body (the closing html tag is present)."""
    return (F.col("status") == 200) & F.coalesce(contains_text(F.col("html"), "</html>"), F.lit(False))


def latest_fetch_per_url(index: DataFrame) -> DataFrame:
    """Of a URL fetched more than once in a crawl, keep the later fetch."""
    return index.filter("latest")


def page_index(pages: DataFrame) -> DataFrame:
    """Every landed page without its body: ids, URL, time, status, body checks,
    whether it is the later fetch of its URL in the crawl, and its listing flags.

    The windows here run over index rows only (no page bodies), partitioned by
    crawl, so the shuffle moves a few bytes per page.
    """
    base = pages.select(
        "page_id", "crawl_id", "url", "fetched_at", "status",
        is_fetched(pages).alias("fetched"), is_usable().alias("usable"))
    by_url = Window.partitionBy("crawl_id", "url").orderBy(F.desc("fetched_at"), F.desc("page_id"))
    base = base.withColumn("latest", F.row_number().over(by_url) == 1)
    listed = base.select("*", *listing_columns(), is_market_url().alias("market"))
    by_page = Window.partitionBy("crawl_id", "page_no", "selected", "latest", "market").orderBy(
        F.desc("fetched_at"), F.desc("page_id"))
    return listed.withColumn(
        "listing", F.col("market") & F.col("latest") & F.col("selected")
        & (F.row_number().over(by_page) == 1))


class Landed:
    """Landed pages parsed once: a page index and the parsed parts of fetched pages.

    Every fetched page is parsed in one narrow pass (no shuffle of page bodies)
    when its parts are first asked for. The parsed parts, much smaller than the
    HTML, are written to the shared checkpoint folder so that each board of a job
    reads them without parsing again. All crawl logic then works on the index and
    the parsed rows.
    """

    def __init__(self, pages: DataFrame, keep: bool = True, index: DataFrame | None = None,
                 want: Iterable[str] = PARTS, parsed: DataFrame | None = None):
        self.pages, self.keep, self.want = pages, keep, want
        if parsed is not None:  # by the caller, who also decides how long the parts are kept
            self.parsed = parsed
        if index is None:
            index = materialize(page_index(pages), "page-index") if keep else page_index(pages)
        self.index = index
        self._kept: dict = {}

    @cached_property
    def parsed(self) -> DataFrame:
        parsed = parse_pages(self.pages.filter(is_fetched(self.pages)), self.want)
        return materialize(parsed, "parsed-pages") if self.keep else parsed

    def only(self, condition: Column, want: Iterable[str] = PARTS) -> "Landed":
        """The same index, with the parts of no other pages than those that meet the condition."""
        return Landed(self.pages.filter(condition), self.keep, self.index, want)

    def kept(self, name: str, build) -> DataFrame:
        """Build a small derived table once per job and keep it as a written table."""
        if name not in self._kept:
            self._kept[name] = materialize(build(), name)
        return self._kept[name]

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> "Landed":
        return cls(landed_pages(spark, data_dir))

    def parts(self, *columns: str) -> DataFrame:
        return self.parsed.select("page_id", *columns)


def landed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landed_pages")


# ---------------------------------------------------------------- parsing

def parse_batches(batches: Iterable[pa.RecordBatch], want: frozenset, also: Iterable[str] = ()) -> Iterator[pa.RecordBatch]:
    """Parse batches of ``(page_id, html)``, few pages at once: texts and parts take many times the memory of the batch."""
    schema = to_arrow_schema(PARSED_SCHEMA)
    for batch in batches:
        for at in range(0, batch.num_rows, PAGES_AT_ONCE):
            rows = batch.slice(at, PAGES_AT_ONCE)
            pages = rows.select(["page_id", "html"]).to_pylist()
            parsed = pa.RecordBatch.from_pylist(
                [{"page_id": p["page_id"]} | (parse_page(p["html"], want) if p["html"] is not None else {}) for p in pages], schema)
            for column in also:
                parsed = parsed.append_column(column, rows[column])
            yield parsed


def parse_pages(pages: DataFrame, want: Iterable[str], also: Iterable[str] = ()) -> DataFrame:
    """Parse ``(page_id, html)`` rows into the parts named in ``want``.

    Only the page id, the body and the columns named in ``also``, which the result has too, cross to Python.
    Parts not asked for stay null.
    """
    want = frozenset(want)
    unknown = want - PARTS
    if unknown:
        raise ValueError(f"unknown page parts {sorted(unknown)}")

    ship_package(pages.sparkSession)
    schema = T.StructType(PARSED_SCHEMA.fields + [pages.schema[c] for c in also])
    return spread(pages.select(F.col("page_id").cast("long"), "html", *also)).mapInArrow(lambda batches: parse_batches(batches, want, also), schema)



def published_time(published_text: Column) -> Column:
    return iso_utc(published_text)


# ---------------------------------------------------------------- jobs

def explode_rows(parsed: DataFrame) -> DataFrame:
    """First-table rows of parsed pages: page_id, row_no, header, cells."""
    return parsed.filter(F.col("rows").isNotNull()).select(
        "page_id", "header", F.posexplode("rows").alias("row_pos", "cells")
    ).select(
        "page_id", (F.col("row_pos") + 1).cast("int").alias("row_no"), "header", "cells"
    )


def html_table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header-named rows of the first table of every usable landed page."""
    pages = landed_pages(spark, data_dir).filter(is_usable())
    return explode_rows(parse_pages(pages, {"table"}))


def metadata_columns(parsed: DataFrame) -> DataFrame:
    return parsed.select("page_id", "title", published_time(F.col("published_text")).alias("published"))


def page_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline and publication time of every fetched page, truncated ones included."""
    pages = landed_pages(spark, data_dir)
    return metadata_columns(parse_pages(pages.filter(is_fetched(pages)), {"meta"}))


def last_anchor_per_label(parsed: DataFrame) -> DataFrame:
    """(page_id, label, href): of anchors sharing a label, the last in the page wins."""
    anchors = parsed.filter(F.col("links").isNotNull()).select(
        "page_id", F.posexplode("links").alias("pos", "link"))
    return anchors.groupBy("page_id", F.col("link.label").alias("label")).agg(
        F.max_by(F.col("link.href"), F.col("pos")).alias("href"))


def resolve_targets(links: DataFrame, index: DataFrame) -> DataFrame:
    """Add target_page_id: the latest usable page of the same crawl whose URL is href."""
    targets = (
        index.filter("usable")
        .groupBy("crawl_id", F.col("url").alias("href"))
        .agg(F.max(F.struct("fetched_at", "page_id")).alias("_o"))
        .select("crawl_id", "href", F.col("_o.page_id").alias("target_page_id"))
    )
    return links.join(targets, ["crawl_id", "href"], "left")


def section_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-app section links of every fetched page, resolved within the crawl."""
    pages = landed_pages(spark, data_dir)
    index = page_index(pages)
    links = last_anchor_per_label(parse_pages(pages.filter(is_fetched(pages)), {"links"}))
    links = links.join(index.select("page_id", "crawl_id"), "page_id")
    return resolve_targets(links, index).select("page_id", "label", "href", "target_page_id")


def is_market_url() -> Column:
    return contains_text(F.col("url"), "/values/")


def card_fields(parsed: DataFrame) -> DataFrame:
    """Every card of parsed pages as typed fields, bad ones included."""
    cards = parsed.filter(F.col("cards").isNotNull()).select(
        "page_id", F.posexplode("cards").alias("pos", "card")
    )
    short = F.substring(F.col("card.position"), 1, 2)
    return cards.select(
        "page_id",
        (F.col("pos") + 1).cast("int").alias("card_order"),
        F.substring_index(F.col("card.href"), "/", -1).alias("player_id"),
        F.col("card.name").alias("player"),
        F.col("card.team").alias("team"),
        F.when(short == "PI", F.lit("PICK")).otherwise(short).alias("position"),
        try_int(F.substring(F.col("card.age"), 1, 2)).alias("age"),
        try_int(F.col("card.value")).alias("value"),
    )


def has_name() -> Column:
    return F.col("player").isNotNull() & (F.col("player") != "")


def card_is_good() -> Column:
    return has_name() & F.col("value").isNotNull()


CARD_COLUMNS = ["page_id", "card_order", "player_id", "player", "team", "position", "age", "value"]


def market_cards_of(pages: DataFrame) -> DataFrame:
    """All cards (good and bad) of usable market pages."""
    usable = pages.filter(is_market_url() & is_usable())
    return card_fields(parse_pages(usable, {"cards"}))


def ranking_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed ranking cards of every usable market page, in page and card order."""
    cards = market_cards_of(landed_pages(spark, data_dir))
    return cards.filter(card_is_good()).select(*CARD_COLUMNS)


def listing_columns() -> list:
    """Page number, format, picks and rookie flags of a page, from its URL."""
    url = F.col("url")
    query = F.when(contains_text(url, "?"), F.substring_index(url, "?", -1)).otherwise(F.lit(""))
    params = F.split(query, "&")
    filters = F.filter(params, lambda p: p.startswith("filters="))
    filter_values = F.when(
        F.size(filters) > 0, F.split(F.substring_index(F.element_at(filters, 1), "=", -1), r"\|")
    )
    page_text = F.regexp_extract(query, r"(?:^|&)page=([0-9]+)", 1)
    rookies = contains_text(url, "/values/rookies")
    superflex = ~F.array_contains(params, "format=1")
    includes_picks = F.coalesce(F.array_contains(filter_values, "RDP"), F.lit(False))
    page_no = F.when(page_text != "", try_int(page_text))
    selected = ~rookies & ~superflex & includes_picks & F.coalesce(page_no.between(0, 9), F.lit(False))
    return [page_no.alias("page_no"), superflex.alias("superflex"), includes_picks.alias("includes_picks"),
            rookies.alias("rookies"), selected.alias("selected")]


def classify_listing(pages: DataFrame) -> DataFrame:
    """Page number, format, picks and rookie flags of pages, from the URL."""
    return pages.select("page_id", "crawl_id", *listing_columns())


def listing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page number, format, pick and rookie flags of every market page, from its URL."""
    pages = landed_pages(spark, data_dir).select("page_id", "crawl_id", "url")
    return classify_listing(pages.filter(is_market_url()))
