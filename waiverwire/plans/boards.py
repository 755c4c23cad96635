"""Board jobs: landed pages to expert, draft-pick, season-rank, market and rookie boards.

A crawl is a set of pages fetched together for one snapshot. Expert crawls are
an article per position linked from the quarterback article; market crawls are
ten listing pages of ranking cards. Pages are parsed once (see
:class:`waiverwire.sources.pages.Landed`); the crawl logic below works on the
small page index and the parsed parts, and each crawl is scored with a window
over its own rows (a crawl is a few hundred rows).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waiverwire.functions.scoring import minmax_score, with_minmax_score
from waiverwire.functions.text import contains_text, try_int, utc_date
from waiverwire.sources import pages as P
from waiverwire.sources.pages import Landed
from waiverwire.store import Store

EXPERT_SECTIONS = ("QB", "RB", "WR", "TE")
PICKS_SECTION = "Draft Picks"
LISTING_PAGES = 10


def _cell(name: str) -> Column:
    pos = F.array_position(F.col("header"), name)
    return F.when(pos > 0, F.try_element_at(F.col("cells"), pos.cast("int")))


def _first_cell(*names: str) -> Column:
    return F.coalesce(*[_cell(n) for n in names])


def _rows_of(landed: Landed, pages: DataFrame) -> DataFrame:
    """First-table rows of the given pages (a frame holding page_id and more columns)."""
    parsed = landed.parts("header", "rows").join(pages.select("page_id").distinct(), "page_id")
    return P.explode_rows(parsed).join(pages, "page_id")


def crawl_start(landed: Landed) -> DataFrame:
    """Earliest fetch time of every crawl."""
    return landed.index.groupBy("crawl_id").agg(F.min("fetched_at").alias("crawl_time"))


# ---------------------------------------------------------------- expert crawls

def expert_sections(landed: Landed, sections=EXPERT_SECTIONS + (PICKS_SECTION,)) -> DataFrame:
    """Every expert crawl's section pages: crawl_id, section, page_id (null when unresolved)."""
    every = landed.kept("expert-sections", lambda: _resolve_sections(landed))
    return every.filter(F.col("section").isin(*sections))


def _resolve_sections(landed: Landed, sections=EXPERT_SECTIONS + (PICKS_SECTION,)) -> DataFrame:
    """Every expert crawl's section pages: crawl_id, section, page_id (null when unresolved).

    The quarterback article is the later fetch of the crawl's '-qb' URL and must
    be usable; the other sections are the targets of its in-app links, which
    must be the later fetch of their URL in the same crawl and usable.
    """
    latest = P.latest_fetch_per_url(landed.index)
    qb = latest.filter(F.col("url").endswith("-qb")).select(
        "crawl_id", F.col("page_id").alias("qb_page_id"), F.col("usable").alias("qb_usable"))
    targets = latest.filter("usable").select("crawl_id", F.col("url").alias("href"),
                                             F.col("page_id").alias("target_page_id"))
    links = P.last_anchor_per_label(landed.parts("links")).withColumnRenamed("page_id", "qb_page_id")
    links = links.join(qb.filter("qb_usable").select("qb_page_id", "crawl_id"), "qb_page_id").join(
        targets, ["crawl_id", "href"], "left")
    wanted = [s for s in sections if s != "QB"]
    parts = []
    if wanted:
        expanded = qb.select("crawl_id", "qb_page_id", "qb_usable",
                             F.explode(F.array(*[F.lit(s) for s in wanted])).alias("section"))
        resolved = expanded.join(
            links.select("crawl_id", "qb_page_id", F.col("label").alias("section"), "target_page_id"),
            ["crawl_id", "qb_page_id", "section"], "left",
        ).select("crawl_id", "section", F.when(F.col("qb_usable"), F.col("target_page_id")).alias("page_id"))
        parts.append(resolved)
    if "QB" in sections:
        parts.append(qb.select("crawl_id", F.lit("QB").alias("section"),
                               F.when(F.col("qb_usable"), F.col("qb_page_id")).alias("page_id")))
    out = parts[0]
    for extra in parts[1:]:
        out = out.unionByName(extra)
    return out


def section_values_of(landed: Landed) -> DataFrame:
    sections = expert_sections(landed).filter(F.col("page_id").isNotNull())
    rows = _rows_of(landed, sections)
    value_column = F.when(F.col("section").isin("QB", PICKS_SECTION), F.lit("1QB")).otherwise(F.lit("PPR"))
    label = F.when(F.col("section") == PICKS_SECTION, _cell("Pick")).otherwise(_cell("Player"))
    value_pos = F.array_position(F.col("header"), value_column)
    value_text = F.when(value_pos > 0, F.try_element_at(F.col("cells"), value_pos.cast("int")))
    return rows.select(
        "crawl_id", "section", "row_no",
        F.trim(label).alias("label"),
        value_column.alias("value_column"),
        try_int(value_text).alias("value"),
    )


def section_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """The value column each expert section is read from, per table row."""
    return section_values_of(Landed.load(spark, data_dir))


def complete_expert_sections(landed: Landed) -> DataFrame:
    """Section pages of expert crawls whose QB, RB, WR and TE pages all resolve."""
    sections = expert_sections(landed, EXPERT_SECTIONS)
    found = sections.groupBy("crawl_id").agg(
        F.count(F.when(F.col("page_id").isNotNull(), 1)).alias("_found"))
    complete = found.filter(F.col("_found") == len(EXPERT_SECTIONS)).select("crawl_id")
    return sections.join(complete, "crawl_id", "left_semi")


def expert_rows(landed: Landed) -> DataFrame:
    """Section rows of complete expert crawls, before rows without a value are rejected."""
    sections = complete_expert_sections(landed)
    rows = _rows_of(landed, sections)
    value_text = F.when(F.col("section") == "QB", _cell("1QB")).otherwise(_cell("PPR"))
    return rows.select(
        "crawl_id", F.col("section").alias("position"), "row_no", "page_id",
        try_int(_first_cell("Rk", "RK")).alias("section_rank"),
        F.trim(_cell("Player")).alias("player"),
        try_int(value_text).alias("expert_value"),
    )


def expert_times(landed: Landed) -> DataFrame:
    qb = expert_sections(landed, ("QB",)).filter(F.col("page_id").isNotNull())
    meta = P.metadata_columns(landed.parts("title", "published_text"))
    return qb.join(meta, "page_id").select("crawl_id", F.col("published").alias("snapshot_time"))


def expert_board_of(landed: Landed) -> DataFrame:
    kept = expert_rows(landed).filter(F.col("expert_value").isNotNull())
    scored = with_minmax_score(kept, ["crawl_id"], "expert_value", "expert_score")
    return scored.join(expert_times(landed), "crawl_id", "left")


EXPERT_BOARD_COLUMNS = ["crawl_id", "snapshot_time", "position", "section_rank", "player",
                        "expert_value", "expert_score"]


def expert_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """One scored board per expert crawl: raw and 0-100 values per player. Rejected crawls and rows go to the store."""
    landed = Landed.load(spark, data_dir)
    quarantine(landed, "expert", "draft_picks")
    return expert_board_of(landed).select(*EXPERT_BOARD_COLUMNS)


def draft_pick_board_of(landed: Landed) -> DataFrame:
    sections = expert_sections(landed, (PICKS_SECTION,)).filter(F.col("page_id").isNotNull())
    rows = _rows_of(landed, sections)
    return rows.select(
        "crawl_id", F.col("row_no").alias("pick_order"),
        F.trim(_cell("Pick")).alias("pick"),
        try_int(_cell("1QB")).alias("expert_value"),
    ).filter(F.col("expert_value").isNotNull())


def draft_pick_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unscaled draft-pick values of every expert crawl, pick labels kept as written."""
    return draft_pick_board_of(Landed.load(spark, data_dir))


# ---------------------------------------------------------------- season ranks

def season_pages(landed: Landed) -> DataFrame:
    latest = P.latest_fetch_per_url(landed.index)
    return latest.filter(F.col("url").endswith("/season-rankings"))


def season_rank_board_of(landed: Landed) -> DataFrame:
    season = season_pages(landed).filter("usable").select("page_id", "crawl_id")
    rows = _rows_of(landed, season)
    meta = P.metadata_columns(landed.parts("title", "published_text")).select(
        "page_id", F.col("published").alias("snapshot_time"))
    return rows.join(meta, "page_id", "left").select(
        "crawl_id", "snapshot_time",
        try_int(_cell("Rk")).alias("season_rank"),
        F.trim(_cell("Player")).alias("player"),
        F.trim(_cell("Team")).alias("team"),
        F.trim(_cell("Pos.")).alias("position"),
    )


def season_rank_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published season ranking of every season crawl, as it stands."""
    return season_rank_board_of(Landed.load(spark, data_dir))


# ---------------------------------------------------------------- market crawls

def market_listing(landed: Landed) -> DataFrame:
    """Selected listing pages of every crawl: one (the later fetch) per page number."""
    return landed.index.filter("listing")


def market_crawls(landed: Landed) -> DataFrame:
    """Market crawls with their earliest fetch and whether all ten listing pages are usable."""
    index = landed.index
    crawl_ids = index.filter(
        contains_text(F.col("url"), "/values/long-term?page=") & contains_text(F.col("url"), "format=1")
    ).select("crawl_id").distinct()
    good = market_listing(landed).filter(F.col("usable") & F.col("page_no").between(0, LISTING_PAGES - 1)).groupBy(
        "crawl_id").agg(F.countDistinct("page_no").alias("good_pages"))
    return (crawl_ids.join(good, "crawl_id", "left").join(crawl_start(landed), "crawl_id")
            .select("crawl_id", F.col("crawl_time").alias("snapshot_time"),
                    (F.coalesce(F.col("good_pages"), F.lit(0)) == LISTING_PAGES).alias("usable")))


def market_cards(landed: Landed) -> DataFrame:
    """All cards of the usable selected listing pages, with crawl and page number."""
    listing = market_listing(landed).filter("usable").select("page_id", "crawl_id", "page_no")
    parsed = landed.parts("cards").join(listing.select("page_id"), "page_id")
    return P.card_fields(parsed).join(listing, "page_id")


def dedupe_keep_last_of(cards: DataFrame) -> DataFrame:
    """Per crawl and exact player text, the last card in page and card order."""
    order = F.struct("page_no", "card_order")
    rest = [c for c in cards.columns if c not in ("crawl_id", "player")]
    kept = cards.groupBy("crawl_id", "player").agg(F.max_by(F.struct(*rest), order).alias("k"))
    return kept.select("crawl_id", "player", "k.*")


def dedupe_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """One market card per exact player name per crawl: the last in page and card order."""
    cards = market_cards(Landed.load(spark, data_dir)).filter(P.card_is_good())
    return dedupe_keep_last_of(cards).select("crawl_id", "player", "page_no", "card_order", "value")


def market_board_of(landed: Landed) -> DataFrame:
    crawls = market_crawls(landed).filter("usable").select("crawl_id", "snapshot_time")
    cards = market_cards(landed).filter(P.card_is_good()).join(crawls.select("crawl_id"), "crawl_id", "left_semi")
    kept = dedupe_keep_last_of(cards).withColumnRenamed("value", "market_value")
    scored = with_minmax_score(kept, ["crawl_id"], "market_value", "market_score")
    return scored.join(crawls, "crawl_id")


MARKET_BOARD_COLUMNS = ["crawl_id", "snapshot_time", "player", "team", "position", "age",
                        "market_value", "market_score"]


def market_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """One deduplicated, scored market board per complete market crawl, picks included. Rejected crawls and cards go to
    the store."""
    landed = Landed.load(spark, data_dir)
    quarantine(landed, "market")
    return market_board_of(landed).select(*MARKET_BOARD_COLUMNS)


# ---------------------------------------------------------------- rookies

def rookie_board_of(landed: Landed) -> DataFrame:
    latest = P.latest_fetch_per_url(landed.index)
    rookie_pages = latest.filter(F.col("url").endswith("/values/rookies") & F.col("usable")).select(
        "page_id", "crawl_id")
    parsed = landed.parts("cards").join(rookie_pages.select("page_id"), "page_id")
    cards = P.card_fields(parsed).filter(P.card_is_good()).join(rookie_pages, "page_id")
    dates = crawl_start(landed).select("crawl_id", utc_date(F.col("crawl_time")).alias("snapshot_date"))
    return cards.join(dates, "crawl_id").select(
        "crawl_id", "snapshot_date", "card_order", "player_id", "player", "team", "position", "age",
        F.col("value").alias("superflex_value"))


def rookie_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Superflex rookie values of every market crawl's rookie page, unscaled and not deduplicated."""
    return rookie_board_of(Landed.load(spark, data_dir))


# ---------------------------------------------------------------- choosing a crawl

def crawl_articles(landed: Landed) -> Landed:
    """The pages that tell when expert and season crawls were published and what they link to."""
    url = F.col("url")
    return landed.only(url.endswith("-qb") | url.endswith("/season-rankings"), {"meta", "links"})


def expert_crawls(articles: Landed) -> DataFrame:
    """(crawl_id, snapshot_time) of the complete expert crawls."""
    return expert_times(articles).join(complete_expert_sections(articles), "crawl_id", "left_semi")


def season_crawls(articles: Landed) -> DataFrame:
    """(crawl_id, snapshot_time) of the season crawls with a usable page."""
    meta = P.metadata_columns(articles.parts("title", "published_text"))
    return season_pages(articles).filter("usable").select("page_id", "crawl_id").join(meta, "page_id").select(
        "crawl_id", F.col("published").alias("snapshot_time"))


# ---------------------------------------------------------------- audits

def value_bounds_of(expert: DataFrame, market: DataFrame) -> DataFrame:
    e = expert.groupBy("crawl_id").agg(F.min("expert_value").alias("lo"), F.max("expert_value").alias("hi"),
                                       F.count(F.lit(1)).alias("rows")).withColumn("kind", F.lit("expert"))
    m = market.groupBy("crawl_id").agg(F.min("market_value").alias("lo"), F.max("market_value").alias("hi"),
                                       F.count(F.lit(1)).alias("rows")).withColumn("kind", F.lit("market"))
    return e.unionByName(m).select("kind", "crawl_id", "lo", "hi", "rows")


def value_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum and maximum raw value of every expert and market board."""
    landed = Landed.load(spark, data_dir)
    return value_bounds_of(expert_board_of(landed), market_board_of(landed))


def minmax_score_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every board value with its 0-100 score, recomputed from the board's bounds."""
    landed = Landed.load(spark, data_dir)
    e = expert_rows(landed).filter(F.col("expert_value").isNotNull()).select(
        F.lit("expert").alias("kind"), "crawl_id", "player", F.col("expert_value").alias("value"))
    m = market_board_of(landed).select(F.lit("market").alias("kind"), "crawl_id", "player",
                                       F.col("market_value").alias("value"))
    both = e.unionByName(m)
    w = Window.partitionBy("kind", "crawl_id")
    return both.withColumn("score", minmax_score(F.col("value"), F.min("value").over(w), F.max("value").over(w)))


def crawl_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every crawl holds and whether it yields a usable board."""
    landed = Landed.load(spark, data_dir)
    index = landed.index
    url = F.col("url")
    summary = index.groupBy("crawl_id").agg(
        F.max(url.endswith("-qb").cast("int")).alias("_e"),
        F.max(url.endswith("/season-rankings").cast("int")).alias("_s"),
        F.max(contains_text(url, "/values/long-term?page=").cast("int")).alias("_m"),
        F.min("fetched_at").alias("crawl_time"),
        F.count(F.lit(1)).alias("pages"),
        F.count(F.when(~F.col("usable"), 1)).alias("failed"),
    )
    kind = (F.when(F.col("_e") == 1, "expert").when(F.col("_s") == 1, "season")
            .when(F.col("_m") == 1, "market").otherwise("other"))
    expert_ok = complete_expert_sections(landed).select("crawl_id").distinct().withColumn("_eok", F.lit(True))
    season_ok = season_pages(landed).groupBy("crawl_id").agg(F.max("usable").alias("_sok"))
    market_ok = market_crawls(landed).select("crawl_id", F.col("usable").alias("_mok"))
    joined = (summary.withColumn("kind", kind)
              .join(expert_ok, "crawl_id", "left").join(season_ok, "crawl_id", "left")
              .join(market_ok, "crawl_id", "left"))
    usable = (F.when(F.col("kind") == "expert", F.coalesce(F.col("_eok"), F.lit(False)))
              .when(F.col("kind") == "season", F.coalesce(F.col("_sok"), F.lit(False)))
              .when(F.col("kind") == "market", F.coalesce(F.col("_mok"), F.lit(False)))
              .otherwise(F.lit(False)))
    return joined.select("crawl_id", "kind", "crawl_time", "pages", "failed", usable.alias("usable"))


def rejected_records_of(landed: Landed, rosters: DataFrame | None = None,
                        directory: DataFrame | None = None) -> DataFrame:
    """Every rejected input record with its source and reason."""
    index = landed.index
    page = index.filter(~F.col("usable")).select(
        F.lit("page").alias("source"), F.col("page_id").cast("string").alias("record_id"),
        F.when(F.col("fetched"), F.lit("truncated")).otherwise(F.lit("fetch_failed")).alias("reason"))
    qb = index.filter(F.col("url").endswith("-qb") & F.col("usable")).select("page_id", "crawl_id")
    links = P.resolve_targets(P.last_anchor_per_label(landed.parts("links")).join(qb, "page_id"), index)
    need = qb.select("page_id", F.explode(F.array(*[F.lit(s) for s in ("RB", "WR", "TE", PICKS_SECTION)])).alias(
        "label"))
    ok = links.filter(F.col("target_page_id").isNotNull()).select("page_id", "label")
    missing = need.join(ok, ["page_id", "label"], "left_anti").select(
        F.lit("link").alias("source"), F.concat_ws(":", F.col("page_id").cast("string"), F.col("label")).alias(
            "record_id"), F.lit("missing_link").alias("reason"))
    market = index.filter(P.is_market_url() & F.col("usable")).select("page_id")
    cards = P.card_fields(landed.parts("cards").join(market, "page_id"))
    card_id = F.concat_ws(":", F.col("page_id").cast("string"), F.col("card_order").cast("string"))
    reasons = F.array_compact(F.array(F.when(~P.has_name(), "no_name"), F.when(F.col("value").isNull(), "no_value")))
    bad_cards = cards.select(F.lit("card").alias("source"), card_id.alias("record_id"), F.explode(reasons).alias("reason"))
    out = page.unionByName(missing).unionByName(bad_cards)
    if rosters is not None and directory is not None:
        from waiverwire.sources.rosters import current_rosters, roster_slots

        slots = roster_slots(current_rosters(rosters)).filter(F.col("player_id").isNotNull())
        unknown = slots.join(directory.select("player_id"), "player_id", "left_anti").select(
            F.lit("roster").alias("source"),
            F.concat_ws(":", F.col("league_id").cast("string"), F.col("roster_id").cast("string"),
                        F.col("player_id")).alias("record_id"),
            F.lit("unknown_player_id").alias("reason")).distinct()
        out = out.unionByName(unknown)
    return out


def rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page, link, card and roster entry the jobs reject, with the reason."""
    from waiverwire.sources.tables import read_table

    rejected = rejected_records_of(Landed.load(spark, data_dir), read_table(spark, data_dir, "league_rosters"),
                                   read_table(spark, data_dir, "player_directory"))
    store = Store.lasting(spark)
    return store.replace(rejected, "rejected_records", ["source"]) if store else rejected


def board_rejections_of(landed: Landed) -> DataFrame:
    """Crawls and rows the board jobs leave out, with the reason (the boards' quarantine).

    kind 'expert', 'draft_picks' or 'market'; record_id is the crawl id, or
    crawl:section:row for a table row and page:card for a card.
    """
    expert_sections_all = expert_sections(landed, EXPERT_SECTIONS)
    missing = expert_sections_all.groupBy("crawl_id").agg(
        F.count(F.when(F.col("page_id").isNull(), 1)).alias("_missing")).filter("_missing > 0")
    expert_crawls = missing.select(F.lit("expert").alias("kind"), F.col("crawl_id").cast("string").alias("record_id"),
                                   F.lit("missing_section").alias("reason"))
    rows = expert_rows(landed).filter(F.col("expert_value").isNull()).select(
        F.lit("expert").alias("kind"),
        F.concat_ws(":", F.col("crawl_id").cast("string"), F.col("position"), F.col("row_no").cast("string")).alias(
            "record_id"), F.lit("no_value").alias("reason"))
    picks = expert_sections(landed, (PICKS_SECTION,)).filter(F.col("page_id").isNull()).select(
        F.lit("draft_picks").alias("kind"), F.col("crawl_id").cast("string").alias("record_id"),
        F.lit("missing_section").alias("reason"))
    market = market_crawls(landed).filter(~F.col("usable")).select(
        F.lit("market").alias("kind"), F.col("crawl_id").cast("string").alias("record_id"),
        F.lit("incomplete_crawl").alias("reason"))
    cards = market_cards(landed).filter(~P.card_is_good()).select(
        F.lit("market").alias("kind"),
        F.concat_ws(":", F.col("page_id").cast("string"), F.col("card_order").cast("string")).alias("record_id"),
        F.when(~P.has_name(), F.lit("no_name")).otherwise(F.lit("no_value")).alias("reason"))
    return expert_crawls.unionByName(rows).unionByName(picks).unionByName(market).unionByName(cards)


def quarantine(landed: Landed, *kinds: str) -> None:
    """Where the session names a store, keep what the boards of these kinds leave out; earlier records of a kind are replaced."""
    if store := Store.lasting(landed.pages.sparkSession):
        store.replace(board_rejections_of(landed).filter(F.col("kind").isin(*kinds)), "board_rejections", ["kind"])


def board_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawls, table rows and cards left out of the boards, with the reason."""
    return board_rejections_of(Landed.load(spark, data_dir))
