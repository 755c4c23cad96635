"""Streaming jobs reach the batch result whatever the batch sizes and restarts."""

import datetime as dt
import os
import tempfile

from waiverwire.sources import rosters
from waiverwire.streaming import tables as streams


def split_table(spark, data_dir, name, parts):
    folder = tempfile.mkdtemp(prefix=f"{name}-stream-")
    df = spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))
    # Several files, written one by one, so the stream sees several batches.
    for i in range(parts):
        df.filter(f"pmod(hash(*), {parts}) = {i}").coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))
    flat = tempfile.mkdtemp(prefix=f"{name}-files-")
    for i in range(parts):
        sub = os.path.join(folder, f"part{i}")
        for f in os.listdir(sub):
            if f.endswith(".parquet"):
                os.link(os.path.join(sub, f), os.path.join(flat, f"{i:03d}-{f}"))
    return flat


def test_roster_upsert_survives_restarts(spark, odd_dir):
    src = split_table(spark, odd_dir, "league_rosters", 5)
    base = tempfile.mkdtemp(prefix="roster-upsert-")
    schema = spark.read.parquet(src).schema
    for _ in range(2):  # a second run resumes from the checkpoint and adds nothing
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 2).parquet(src)
        table = streams.upsert_rosters(spark, stream, os.path.join(base, "table"), os.path.join(base, "ckpt"))
    got = sorted(map(tuple, table.read().collect()), key=repr)
    expected = sorted(map(tuple, rosters.roster_scan(spark, odd_dir).collect()), key=repr)
    assert got == expected


def test_name_lists_stream(spark, odd_dir):
    src = split_table(spark, odd_dir, "league_lists", 3)
    base = tempfile.mkdtemp(prefix="lists-")
    schema = spark.read.parquet(src).schema
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(src)
    table = streams.keep_latest_lists(spark, stream, os.path.join(base, "table"), os.path.join(base, "ckpt"))
    got = sorted(map(tuple, rosters.list_elements(table.read(), rosters.LIST_NAME_CAP).collect()), key=repr)
    expected = sorted(map(tuple, rosters.league_name_lists(spark, odd_dir).collect()), key=repr)
    assert got == expected


def test_card_stream(spark, sf001):
    from waiverwire.plans.boards import rejected_records
    from waiverwire.sources.pages import CARD_COLUMNS, ranking_cards

    src = split_table(spark, sf001, "landed_pages", 3)
    base = tempfile.mkdtemp(prefix="cards-")
    schema = spark.read.parquet(src).schema
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(src)
    cards, quarantine = streams.parse_card_stream(spark, stream, base)
    got = sorted(map(tuple, spark.read.parquet(cards).select(*CARD_COLUMNS).collect()))
    expected = sorted(map(tuple, ranking_cards(spark, sf001).collect()))
    assert got == expected
    q = sorted(map(tuple, spark.read.parquet(quarantine).select("source", "record_id", "reason").collect()))
    r = sorted(map(tuple, rejected_records(spark, sf001).filter("source in ('page', 'card')").collect()))
    assert q == r


def test_a_batch_of_pages_is_parsed_once(spark, tmp_path, monkeypatch):
    # Made-up pages. Two share an id: a complete one and a truncated one, whose bad cards are reported too.
    card = '<div><div class="player-name"><p><a href="/p/{0}">{0}</a></p></div><div class="value">{1}</div></div>'
    page = '<html><div id="rankings-page-rankings">' + card.format("Al Fox", 7) + card.format("", "") + "</div>"
    market, article = "https://m.example/values/long-term?page=0", "https://e.example/article"
    pages = spark.createDataFrame(
        [(1, 1, market, dt.datetime(2024, 9, 1), 200, page + "</html>"), (1, 1, market, dt.datetime(2024, 9, 1), 200, page),
         (2, 1, article, dt.datetime(2024, 9, 1), 200, page + "</html>"), (3, 1, market, dt.datetime(2024, 9, 1), None, None)],
        "page_id long, crawl_id long, url string, fetched_at timestamp, status int, html string")
    parse, parsed = streams.P.parse_pages, []
    monkeypatch.setattr(streams.P, "parse_pages", lambda *a, **b: parsed.append(a) or parse(*a, **b))
    folder = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    before = set(os.listdir(folder))
    streams.card_sink(f"{tmp_path}/cards", f"{tmp_path}/quarantine")(pages, 0)
    assert len(parsed) == 1
    assert set(os.listdir(folder)) == before  # parsed pages don't pile up while a stream runs
    assert [(r.page_id, r.card_order, r.player, r.value) for r in spark.read.parquet(f"{tmp_path}/cards").collect()] == [(1, 1, "Al Fox", 7)]
    rejected = sorted((r.source, r.record_id, r.reason) for r in spark.read.parquet(f"{tmp_path}/quarantine").collect())
    assert rejected == [("card", "1:2", "no_name")] * 2 + [("card", "1:2", "no_value")] * 2 + [("page", "1", "truncated"), ("page", "3", "fetch_failed")]


def test_a_batch_rewrites_only_its_buckets_and_may_be_replayed(spark, tmp_path):
    schema = "league_id long, roster_id int, owner_id string, players array<string>, fetched_at timestamp"
    frame = lambda rows: spark.createDataFrame([(1, k, owner, [owner], dt.datetime(2024, 9, day)) for k, owner, day in rows], schema)
    table = streams.roster_table(spark, str(tmp_path), frame([(0, "a", 1)]).schema)
    held = lambda: {r.roster_id: r.owner_id for r in table.read().collect()}
    assert held() == {}
    table.merge(frame([(k, "a", 5) for k in range(200)]), 0)
    before = table.places()
    table.merge(frame([(7, "b", 6), (8, "late", 4)]), 1)
    after = table.places()
    assert 1 <= sum(after[b] != before[b] for b in before) <= 2 and len(after) == len(before) > 10
    table.merge(frame([]), 2)
    table.merge(frame([(300, "c", 6)]), 3)
    expected = dict.fromkeys(range(200), "a") | {7: "b", 300: "c"}
    assert held() == expected
    table.merge(frame([(300, "c", 6)]), 3)  # a batch that is run again after a failure
    assert held() == expected
