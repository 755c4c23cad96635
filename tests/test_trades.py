"""Trade offers against a plain search over all partners and players."""

import random

import numpy as np
import pytest

from waiverwire.plans import trades


def plain_offers(owners, board):
    """The best offer for each (league, owner, player given), found by trying everything."""
    found = {}
    for (league, owner), held in owners.items():
        for give in held:
            options = [(get, partner) for (other, partner), theirs in owners.items() if other == league and give not in theirs
                       for get in theirs if get not in held and board[get][2]
                       and board[get][0] > board[give][0] and board[get][1] <= board[give][1]]
            if options:
                found[league, owner, give] = min(options)
    return found


@pytest.mark.parametrize("bucket_owners", [1_000, 7])
def test_offers_equal_a_plain_search(spark, monkeypatch, bucket_owners):
    monkeypatch.setattr(trades, "BUCKET_OWNERS", bucket_owners)
    rng = random.Random(5)
    scores = sorted(((rng.randrange(30), rng.randrange(30)) for _ in range(40)), reverse=True)
    board = {no: (*s, rng.random() < 0.9) for no, s in enumerate(scores, start=1)}
    # League 1 deals each player to one owner, league 2 has many owners who share players, league 3 has a single owner.
    players = rng.sample(sorted(board), 40)
    owners = {(1, str(k)): players[5 * k:5 * k + 5] for k in range(8)}
    owners |= {(2, str(k)): rng.sample(range(1, 16), rng.randrange(1, 9)) for k in range(60)}
    owners |= {(3, "9"): [1, 2, 3]}
    got = trades.best_trades(
        spark.createDataFrame([(*k, held) for k, held in owners.items()], "league_id long, owner_id string, held array<int>"),
        spark.createDataFrame([(no, *b) for no, b in board.items()], "no int, expert_score int, market_score int, sought boolean"))
    expected = plain_offers(owners, board)
    assert {league for league, _, _ in expected} == {1, 2}
    assert {(r.league_id, r.owner_id, r.give_no): (r.get_no, r.partner_owner_id) for r in got.collect()} == expected


def test_partners_who_have_the_given_player_too_are_passed_over():
    held = np.array([[0, 0, 0, 1], [1, 0, 0, 1], [0, 1, 0, 1], [0, 1, 0, 0]], bool)
    fair = np.triu(np.ones((4, 4), bool), 1).T  # players are in order, and a better one may always be had
    owner, give, get, partner = trades.choose(held, held, fair)
    # Nobody has player 0 without player 3, so owner 0 gets player 1, from the first who lacks player 3.
    assert list(zip(owner.tolist(), give.tolist(), get.tolist(), partner.tolist())) == [(0, 3, 1, 3), (1, 3, 1, 3), (2, 1, 0, 1), (3, 1, 0, 1)]


def test_board_order_and_excluded_players(spark):
    linked = spark.createDataFrame([("QB", 1, "A", 50, 40), ("RB", 1, " B ", 60, 10), ("WR", 2, "C", 50, 45), ("QB", 2, "D", 50, 40)],
                                   "section string, section_rank int, player string, expert_score int, market_score int")
    excluded = spark.createDataFrame([("B ",), ("c",)], "player string")
    got = trades.numbered_board(linked, excluded).orderBy("no").collect()
    assert [(r.player, r.sought) for r in got] == [(" B ", False), ("C", True), ("A", True), ("D", True)]


def test_offers_gain_and_are_fair(spark, sf001):
    rows = trades.trade_offers(spark, sf001).collect()
    assert rows and len({(r.league_id, r.owner_id, r.section, r.section_rank) for r in rows}) == len(rows)
    assert all(r.gain > 0 and r.get_market_score <= r.give_market_score and r.owner_id != r.partner_owner_id for r in rows)
