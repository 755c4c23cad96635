"""The latest board comes from the newest crawl that has one, and older crawls are not parsed for it."""

from datetime import datetime

import pytest

from waiverwire.plans.boards import market_board_of, market_crawls
from waiverwire.plans.linking import latest_board
from waiverwire.sources.pages import Landed

URL = "https://market.example/values/long-term?page={}&filters=QB|RDP&format=1"
# A made-up listing page with one card.
CARD = """<html><body><div id="rankings-page-rankings"><div class="card"><div class="player-name">
<p><a href="/values/players/p-{0}">Player {0}</a></p></div><div class="position-team"><p class="position">QB1</p></div>
<div class="value"><p>{1}</p></div></div></div></body></html>"""


def crawl(crawl_id, day, page):
    return [(crawl_id * 100 + n, crawl_id, URL.format(n), datetime(2024, 5, day), 200, page(n)) for n in range(10)]


OLD = crawl(9, 1, lambda n: CARD.format(n, 100 + n))
GOOD = crawl(2, 2, lambda n: CARD.format(n, 200 + n))
TRUNCATED = crawl(3, 3, lambda n: CARD.format(n, 300)[:-7 if n == 4 else None])
WITHOUT_CARDS = crawl(4, 4, lambda n: "<html><body></body></html>")


@pytest.mark.parametrize("pages, parsed", [
    (GOOD, [10]),
    (OLD + GOOD + TRUNCATED, [10]),
    (OLD + GOOD + TRUNCATED + WITHOUT_CARDS, [10, 40]),
])
def test_latest_board(spark, pages, parsed):
    landed = Landed(spark.createDataFrame(
        pages, "page_id bigint, crawl_id bigint, url string, fetched_at timestamp, status int, html string"))
    seen = []

    def build(of):
        seen.append(of.parsed.count())
        return market_board_of(of)

    board = latest_board(landed, market_crawls(landed).filter("usable"), build, "test-board")
    assert sorted((r.crawl_id, r.player, r.market_value) for r in board.collect()) == [
        (2, f"Player {n}", 200 + n) for n in range(10)]
    assert seen == parsed
