"""Tries of number sequences in flat arrays, which advance many texts' positions in one step.

As in a double-array trie, a step adds the next symbol to the state's offset and looks whether
the place it reaches belongs to that state. A state with many children has several offsets,
chosen by the symbol's lowest bits, so that each has few children and finds room at random.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

#: Children that share an offset, on average.
CHILDREN = 2


class Trie(NamedTuple):
    """States up to ``symbols`` are the single symbols; a longer sequence has a place beyond them.

    State s with symbol w uses offset ``first[s] + (w & mask[s])``, and the place it leads to is
    real if ``owner`` names that offset.
    """

    symbols: int
    first: np.ndarray
    mask: np.ndarray
    offsets: np.ndarray
    owner: np.ndarray

    def step(self, states: np.ndarray, following: np.ndarray) -> np.ndarray:
        """The states that the symbols ``following`` lead to; 0 where there is none."""
        by = self.first[states] + (following & self.mask[states])
        place = (self.offsets[by] + following) & (len(self.owner) - 1)
        return np.where((self.owner[place] == by) & (by > 0) & (following > 0), place + self.symbols + 1, 0)

    def walk(self, sequences: np.ndarray) -> np.ndarray:
        """The states of sequences, one a row, filled up with 0 at the end."""
        states = sequences[:, 0].astype(np.int64)
        for following in sequences.T[1:]:
            states = np.where(following > 0, self.step(states, following), states)
        return states


def trie_of(sequences: np.ndarray, symbols: int) -> Trie:
    """The trie of distinct ``sequences`` of two symbols or more, with all their beginnings among them.

    Symbols run from 1 to ``symbols``; the rows are filled up with 0 at the end.
    """
    places = 1 << max(2 * len(sequences), symbols + 1).bit_length()
    rng = np.random.Generator(np.random.PCG64(5))
    states = symbols + 1 + places
    trie = Trie(symbols, np.zeros(states, np.int32), np.zeros(states, np.int32), np.zeros(1, np.int32), np.zeros(places, np.int32))
    length = (sequences > 0).sum(axis=1)
    for size in range(2, sequences.shape[1] + 1):
        level = sequences[length == size]
        parent, symbol = trie.walk(level[:, : size - 1]), level[:, size - 1].astype(np.int64)
        states, children = np.unique(parent, return_counts=True)
        spread = 1 << np.ceil(np.log2(np.maximum(children / CHILDREN, 1))).astype(np.int64)
        trie.first[states] = len(trie.offsets) + np.cumsum(spread) - spread
        trie.mask[states] = spread - 1
        by = trie.first[parent] + (symbol & trie.mask[parent])
        trie = trie._replace(offsets=np.append(trie.offsets, np.zeros(spread.sum(), np.int32)))
        order = np.argsort(by, kind="stable")
        _settle(trie, by[order], symbol[order], rng)
    return trie


def _settle(trie: Trie, by: np.ndarray, symbol: np.ndarray, rng: np.random.Generator) -> None:
    """Find an offset for every group of children, sorted by ``by``, at which all their places are free."""
    claims = np.zeros(len(trie.owner), np.int32)
    while len(by):
        opens = np.flatnonzero(np.diff(by, prepend=-1))
        sizes = np.diff(np.append(opens, len(by)))
        tried = rng.integers(0, len(trie.owner), len(opens))
        place = (np.repeat(tried, sizes) + symbol) & (len(trie.owner) - 1)
        claims[place] = by  # of several groups that want a place, one gets it
        fits = np.logical_and.reduceat((trie.owner[place] == 0) & (claims[place] == by), opens)
        settled = np.repeat(fits, sizes)
        trie.offsets[by[opens[fits]]] = tried[fits]
        trie.owner[place[settled]] = by[settled]
        by, symbol = by[~settled], symbol[~settled]
