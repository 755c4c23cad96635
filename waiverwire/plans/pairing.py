"""Swaps of many owners at once, on matrices of owners and players.

A league's players are those of one board, which has a few hundred. So an owner's row needs only
the sets of players held and free and the league's replacement levels, and all pairs are found
where the row lies: nothing is sorted or sent for each owner. These functions run inside Spark tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

DROPPABLE = 10
#: Cells (owners x players) that are worked on at once.
CELLS = 1 << 19


@dataclass
class Players:
    """The players of a board by their number, the most valuable first; ``drop_order`` lists the numbers in the order in which they are dropped."""

    value: np.ndarray
    season_rank: np.ndarray
    position: np.ndarray
    allowed: np.ndarray
    drop_order: np.ndarray


@dataclass
class Pairs:
    """One entry for each pair: the owner's row, its number, both players, their value over replacement and whether it is an Add."""

    row: np.ndarray
    number: np.ndarray
    drop: np.ndarray
    add: np.ndarray
    drop_vorp: np.ndarray
    add_vorp: np.ndarray
    definite: np.ndarray

    def where(self, kept: np.ndarray) -> Pairs:
        return Pairs(*(column[kept] for column in vars(self).values()))


def members(sets: pa.Array, size: int) -> np.ndarray:
    """A flag for each row and player from sets held as lists of 64-bit words."""
    words = sets.flatten().to_numpy().astype("<i8").reshape(len(sets), -1)
    return np.unpackbits(words.view(np.uint8), axis=1, bitorder="little")[:, :size].astype(bool)


def values_below(free: np.ndarray, value: np.ndarray, position: np.ndarray, weights: tuple) -> tuple[np.ndarray, ...]:
    """(row, player, below): for each free agent the weighted values of the next ones at the position, NaN where they are too few."""
    order = np.argsort(position, kind="stable")
    row, place = np.nonzero(free[:, order])
    player = order[place]
    below, last = np.zeros(len(row)), len(weights)
    for k, weight in enumerate(weights, 1):
        below[:-k] += value[player[k:]] * weight
    enough = np.zeros(len(row), bool)
    enough[:-last] = (row[last:] == row[:-last]) & (position[player[last:]] == position[player[:-last]])
    return row, player, np.where(enough, below, np.nan)


class Owners:
    """Some owners' free agents, their weakest players (-1: none) and every player's value over replacement."""

    def __init__(self, batch: pa.RecordBatch, players: Players):
        size = len(players.value)
        self.players = players
        self.free = members(batch["free"], size) & players.allowed
        self.tolerance = batch["tolerance"].to_numpy(zero_copy_only=False)[:, None]
        self.maybe = batch["recommend_maybe"].fill_null(False).to_numpy(zero_copy_only=False)
        levels = batch["baselines"].flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(self.free), -1)
        self.vorp = np.nan_to_num(np.round(players.value - levels[:, players.position], 1), nan=0.0)
        held = members(batch["held"], size)[:, players.drop_order]
        rank = held.cumsum(axis=1)
        row, place = np.nonzero(held & (rank <= DROPPABLE))
        self.drops = np.full((len(held), DROPPABLE), -1)
        self.drops[row, rank[row, place] - 1] = players.drop_order[place]

    def _pairs(self, row, number, drop, add) -> Pairs:
        p, drop_vorp, add_vorp = self.players, self.vorp[row, drop], self.vorp[row, add]
        definite = (p.value[add] > p.value[drop]) & (add_vorp >= drop_vorp) & (p.season_rank[add] <= p.season_rank[drop])
        pairs = Pairs(row, number, drop, add, drop_vorp, add_vorp, definite)
        return pairs.where(definite | self.maybe[row])

    def _eligible(self, row, drop, add) -> np.ndarray:
        """Whether a free agent is worth considering for a roster player."""
        p = self.players
        better = (self.vorp[row, add] > self.vorp[row, drop]) | (p.season_rank[add] < p.season_rank[drop])
        return (p.value[add] > p.value[drop]) | ((p.value[drop] <= p.value[add] + self.tolerance[row[:, 0]]) & better)

    def overall(self) -> Pairs:
        """Free agents, best first, each take the weakest eligible roster player still unused."""
        unused, taken, found = self.drops >= 0, np.zeros(len(self.drops), int), []
        for add in range(len(self.players.value)):
            row = np.flatnonzero(self.free[:, add] & unused.any(axis=1))
            if not len(row):
                continue
            fits = unused[row] & self._eligible(row[:, None], self.drops[row], np.array(add))
            first, any_fits = fits.argmax(axis=1), fits.any(axis=1)
            row, first = row[any_fits], first[any_fits]
            unused[row, first] = False
            taken[row] += 1
            found.append(np.stack([row, taken[row], self.drops[row, first], np.full(len(row), add)]))
        row, number, drop, add = np.concatenate(found, axis=1) if found else np.zeros((4, 0), int)
        return self._pairs(row, number, drop, add)

    def position(self) -> Pairs:
        """All eligible free agents of a roster player's position, best first, by owner and roster player."""
        position, found = self.players.position, []
        for place in range(DROPPABLE):
            for own in np.unique(position):
                row = np.flatnonzero((self.drops[:, place] >= 0) & (position[self.drops[:, place]] == own))
                add = np.flatnonzero(position == own)
                drop = self.drops[row, place]
                fits = self.free[np.ix_(row, add)] & self._eligible(row[:, None], drop[:, None], add[None, :])
                at, which = np.nonzero(fits)
                found.append(np.stack([row[at], fits.cumsum(axis=1)[at, which], drop[at], add[which]]))
        return self._pairs(*np.concatenate(found, axis=1))


def owners_of(batches: Iterator[pa.RecordBatch], players: Players) -> Iterator[tuple[pa.RecordBatch, Owners]]:
    """The rows of ``batches``, some at a time, with their matrices."""
    step = max(1, CELLS // max(1, len(players.value)))
    for batch in batches:
        for at in range(0, batch.num_rows, step):
            rows = batch.slice(at, step)
            yield rows, Owners(rows, players)
