"""Parsing landed pages: tables, metadata, section links and ranking cards."""

import pyarrow as pa

from waiverwire.sources.markup import parse_page
from waiverwire.sources.pages import PAGES_AT_ONCE, parse_batches

# A made-up article page with an entity, a nested tag and a repeated link label.
ARTICLE = """<!DOCTYPE html><html><head><title>t</title></head><body>
<h1> Values &amp; <b>ranks</b> </h1><time>no attr</time><time datetime="2024-06-19T02:36:00.4Z">x</time>
<a data-in-app-uri="app://1" href="https://a.example/rb-old">RB</a>
<a data-in-app-uri href="https://a.example/rb">RB</a><a href="/x">WR</a>
<table><thead><tr><th>Rk</th><th>Player</th><th>1QB</th></tr></thead>
<tbody><tr><td>1</td><td> Owen  Pike </td><td>59</td></tr><tr><td>2</td><td>Al Fox</td><td>-</td></tr></tbody></table>
<table><tr><td>ignored</td></tr></table></body></html>"""

# A made-up listing page: a full card, a card without team and age, one without a value.
LISTING = """<html><body><div id="rankings-page-rankings">
<div class="card"><div class="player-name"><p><a href="/values/players/owen-pike-1">Owen Pike</a>
<span class="player-team">CHS</span></p></div><div class="position-team"><p class="position">WR12</p><p>24.3 y.o.</p></div>
<div class="value"><p>9999</p></div></div>
<div class="card"><div class="player-name"><p><a href="/values/players/2025-pick">2025 Early 1st</a></p></div>
<div class="position-team"><p class="position">PICK</p></div><div class="value"><p>5000</p></div></div>
<div class="card"><div class="player-name"><p><a href="/values/players/x-3">Al Fox</a></p></div>
<div class="position-team"><p class="position">RB3</p><p>31 y.o.</p></div><div class="value"><p></p></div></div>
</div></body></html>"""


def test_article_parts():
    parts = parse_page(ARTICLE, frozenset({"meta", "table", "links"}))
    assert parts["title"] == "Values & ranks"
    assert parts["published_text"] == "2024-06-19T02:36:00.4Z"
    assert parts["header"] == ["Rk", "Player", "1QB"]
    assert parts["rows"] == [["1", "Owen  Pike", "59"], ["2", "Al Fox", "-"]]
    assert [(x["label"], x["href"]) for x in parts["links"]] == [
        ("RB", "https://a.example/rb-old"), ("RB", "https://a.example/rb")]


def test_truncated_page_keeps_what_it_has():
    parts = parse_page(ARTICLE[:200], frozenset({"meta", "table"}))
    assert parts["rows"] is None or parts["rows"] == []


def test_cards(spark):
    from waiverwire.sources.pages import card_fields

    parts = parse_page(LISTING, frozenset({"cards"}))
    assert len(parts["cards"]) == 3
    df = spark.createDataFrame([(1, parts["cards"])],
                               "page_id bigint, cards array<struct<href:string,name:string,team:string,"
                               "position:string,age:string,value:string>>")
    rows = card_fields(df).orderBy("card_order").collect()
    assert (rows[0].player_id, rows[0].player, rows[0].team, rows[0].position, rows[0].age, rows[0].value) == (
        "owen-pike-1", "Owen Pike", "CHS", "WR", 24, 9999)
    assert (rows[1].team, rows[1].position, rows[1].age, rows[1].value) == (None, "PICK", None, 5000)
    assert rows[2].value is None


def test_few_pages_are_held_at_once():
    html = "<table><tr><th>Rk</th></tr><tr><td>1</td></tr></table>"  # made up for the test
    batch = pa.record_batch([pa.array(range(200)), pa.array([html] * 199 + [None])], names=["page_id", "html"])
    parsed = list(parse_batches([batch], frozenset({"table"})))
    assert max(b.num_rows for b in parsed) <= PAGES_AT_ONCE
    rows = [r for b in parsed for r in b.to_pylist()]
    assert [r["page_id"] for r in rows] == list(range(200))
    assert rows[0]["rows"] == [["1"]] and rows[199]["rows"] is None
