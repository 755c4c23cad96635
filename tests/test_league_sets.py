"""Leagues' sets of players against the rows made from them."""

import os
import re

from waiverwire.plans.leagues import League
from waiverwire.sources import rosters as R


def test_a_league_is_one_row_and_its_pools_follow_from_it(spark, data_root):
    league = League(spark, os.path.join(data_root, "sf0.001"))
    board = {(r.section, r.section_rank): r for r in league.board.collect()}
    sets = {r.league_id: r for r in league.sets().collect()}
    assert len(sets) == league.leagues.count() and len(board) > 64  # more than one word
    flags = league.flags().collect()
    assert len(flags) == len(sets) * len(board)
    for r in flags:
        player, own = board[r.section, r.section_rank], sets[r.league_id]
        assert (r.is_free_agent, r.is_rostered) == tuple(words[player.word] >> player.bit & 1 for words in (own.free, own.rostered))
    free = {(r.league_id, r.section, r.section_rank) for r in league.free_pool().collect()}
    assert free == {(r.league_id, r.section, r.section_rank) for r in flags if r.is_free_agent and board[r.section, r.section_rank].allowed}


def test_free_agents_of_roster_leagues_are_found_without_a_row_for_each_player(spark, odd_dir):
    league = League(spark, odd_dir)
    leagues = [r.league_id for r in league.leagues.collect() if r.membership_mode == "rosters"]
    league.current = league.current.filter(f"league_id != {leagues[0]}")  # a league without rosters
    free = league.anti()
    # Rosters meet by team and by league. No names or players are sent for a league.
    assert not re.search(r"hashpartitioning\(league_id#\d+L?, (owner_id|name|player)#", free._jdf.queryExecution().executedPlan().toString())
    spellings, held = {}, {}
    for r in league.pairs.collect():
        spellings.setdefault(r.name, set()).add(r.player)
    for r in R.roster_players_of(league.current, league.directory).collect():
        held.setdefault(r.league_id, set()).update(spellings.get(r.name, ()))
    assert leagues[0] not in held and any(held.values())
    expected = [(k, r.section, r.section_rank) for k in leagues for r in league.linked.collect() if r.player not in held.get(k, ())]
    assert sorted((r.league_id, r.section, r.section_rank) for r in free.collect()) == sorted(expected)
