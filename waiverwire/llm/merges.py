"""Byte-pair merging of many words at once, in rounds over flat numpy arrays.

All words of a batch lie one after the other in one symbol array. A round finds
the best-ranked adjacent pair of every word (a segmented minimum), merges its
occurrences from the left in all words simultaneously, closes the gaps and drops
the words that have no pair left. The result equals merging one pair at a time,
best rank first and leftmost among equals, which is how BPE tokenizers are
defined: where a merge creates a pair that would come before the word's other
occurrences, those wait for a later round.
"""

from __future__ import annotations

import numpy as np

NONE = np.int32(2**31 - 1)


class PairTable:
    """Rank and result of every pair of symbols that may merge."""

    def __init__(self, left, right, rank, merged):
        left, right = np.asarray(left, np.int64), np.asarray(right, np.int64)
        rank, merged = np.asarray(rank, np.int32), np.asarray(merged, np.int32)
        keys = (left << 32) | right
        order = np.lexsort((rank, keys))
        keys = keys[order]
        first = np.r_[True, keys[1:] != keys[:-1]] if len(keys) else np.zeros(0, bool)
        keys, rank, merged = keys[first], rank[order][first], merged[order][first]
        # Two slots per key under two multipliers; the few keys that find both taken are searched for.
        self.bits = max(10, int(len(keys) * 16).bit_length())
        self.slots = np.full((2, 1 << self.bits), len(keys), np.int32)
        todo = np.arange(len(keys), dtype=np.int32)
        for way in (0, 1):
            at = self._slot(keys[todo], way)
            self.slots[way][at[::-1]] = todo[::-1]
            todo = todo[self.slots[way][at] != todo]
        self.rest = todo
        self.rest_keys = keys[todo]
        self.keys = np.r_[keys, np.int64(-1)]
        self.rank = np.r_[rank, NONE].astype(np.int32)
        self.merged = np.r_[merged, -1].astype(np.int32)

    def _slot(self, keys, way):
        factor = np.uint64((0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)[way])
        return ((keys.astype(np.uint64) * factor) >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, left, right):
        """Index of each pair in ``rank`` and ``merged``; the last entry stands for no merge."""
        keys = (left.astype(np.int64) << 32) | right
        found = self.slots[0][self._slot(keys, 0)]
        miss = np.flatnonzero(self.keys[found] != keys)
        if len(miss):
            wanted = keys[miss]
            second = self.slots[1][self._slot(wanted, 1)]
            second[self.keys[second] != wanted] = len(self.keys) - 1
            if len(self.rest):
                at = np.minimum(np.searchsorted(self.rest_keys, wanted), len(self.rest) - 1)
                hit = self.rest_keys[at] == wanted
                second[hit] = self.rest[at[hit]]
            found[miss] = second
        return found


def merge_words(symbols, lengths, table: PairTable):
    """Merge every word to the end.

    ``symbols`` holds all words' symbols in a row, ``lengths`` (each at least 1)
    how many belong to each word. Returns the same two arrays after merging.
    """
    symbols, lengths = np.asarray(symbols, np.int32), np.asarray(lengths, np.int64)
    words = np.arange(len(lengths))
    done_words, done_lengths, done_symbols = [], [], []
    pair = _pairs(symbols, lengths, table)
    while len(words):
        starts = np.cumsum(lengths) - lengths
        rank = table.rank[pair]
        best = np.minimum.reduceat(rank, starts)
        over = best == NONE
        if over.any():
            keep = np.repeat(~over, lengths)
            done_words.append(words[over])
            done_lengths.append(lengths[over])
            done_symbols.append(symbols[~keep])
            words, lengths, best = words[~over], lengths[~over], best[~over]
            symbols, pair, rank = symbols[keep], pair[keep], rank[keep]
            if not len(words):
                break
        hits = np.flatnonzero(rank == np.repeat(best, lengths))
        symbols, pair, lengths = _merge(symbols, pair, lengths, hits, table)
    order = np.argsort(np.concatenate(done_words)) if done_words else np.zeros(0, np.int64)
    if not len(order):
        return np.zeros(0, np.int32), np.zeros(0, np.int64)
    sizes, flat = np.concatenate(done_lengths), np.concatenate(done_symbols)
    begin = (np.cumsum(sizes) - sizes)[order]
    out = sizes[order]
    shift = np.repeat(begin - (np.cumsum(out) - out), out)
    return flat[np.arange(len(flat)) + shift], out


def _pairs(symbols, lengths, table):
    """For each symbol the pair it forms with the next one of its word."""
    pair = np.full(len(symbols), len(table.keys) - 1, np.int32)
    if len(symbols) > 1:
        pair[:-1] = table.find(symbols[:-1], symbols[1:])
        pair[np.cumsum(lengths) - 1] = len(table.keys) - 1
    return pair


def _merge(symbols, pair, lengths, hits, table):
    none = len(table.keys) - 1
    ends = np.cumsum(lengths)
    if len(hits) > len(lengths):
        # Of hits that overlap in a run, every second one merges.
        new_run = np.r_[True, np.diff(hits) != 1]
        run_start = np.maximum.accumulate(np.where(new_run, np.arange(len(hits)), 0))
        hits = hits[(np.arange(len(hits)) - run_start) % 2 == 0]
        hits = _settle_order(symbols, pair, ends, hits, table)
    merged = table.merged[pair[hits]]
    keep = np.ones(len(symbols), bool)
    keep[hits + 1] = False
    word = np.searchsorted(ends, hits, side="right")
    symbols[hits] = merged
    lengths = lengths - np.bincount(word, minlength=len(lengths))
    spots = hits - np.arange(len(hits))  # where the merged symbols lie once the gaps are closed
    symbols, pair = symbols[keep], pair[keep]
    last = np.zeros(len(symbols), bool)
    last[np.cumsum(lengths) - 1] = True
    touched = np.zeros(len(symbols), bool)
    touched[spots] = True
    touched[np.maximum(spots - 1, 0)] = True
    changed = np.flatnonzero(touched)
    inner = changed[~last[changed]]
    pair[changed[last[changed]]] = none
    pair[inner] = table.find(symbols[inner], symbols[inner + 1])
    return symbols, pair, lengths


def _settle_order(symbols, pair, ends, hits, table):
    """Keep, in each word, the hits up to the first whose merge creates a pair that comes first."""
    word = np.searchsorted(ends, hits, side="right")
    starts = np.r_[0, ends[:-1]][word]
    merged, rank = table.merged[pair[hits]], table.rank[pair[hits]]
    follows = np.r_[False, hits[1:] - hits[:-1] == 2]
    left = np.where(follows, np.r_[0, merged[:-1]], symbols[np.maximum(hits - 1, 0)])
    best = np.where(hits > starts, table.rank[table.find(left, merged)], NONE)
    after = np.minimum(hits + 2, len(symbols) - 1)
    best = np.minimum(best, np.where(hits + 2 < ends[word], table.rank[table.find(merged, symbols[after])], NONE))
    stops = best <= rank
    if not stops.any():
        return hits
    before = np.cumsum(stops) - stops
    first = np.r_[True, word[1:] != word[:-1]]
    base = np.maximum.accumulate(np.where(first, before, 0))
    return hits[before == base]
