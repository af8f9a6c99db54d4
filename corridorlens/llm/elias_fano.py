"""Elias-Fano coded integers, and a two-level trie of word pairs stored in them."""

from __future__ import annotations

import mmap

import numpy as np


def mapped(values: np.ndarray) -> np.ndarray:
    """A copy of the array in memory mapped for it alone, which goes back to the system with it."""
    space = np.frombuffer(mmap.mmap(-1, max(1, values.nbytes)), values.dtype, len(values))
    space[:] = values
    return space


class EliasFano:
    """A rising sequence of whole numbers, repeats allowed, in about 2 + log2(largest / count) bits each.

    The low bits of every number are stored side by side. The high bits are a bit
    vector with a one for each number, preceded by as many zeros in all as the
    number's high part.
    """

    def __init__(self, values: np.ndarray):
        self.size = len(values)
        top = int(values[-1]) + 1 if self.size else 1
        self.low_bits = max(0, (top // max(1, self.size)).bit_length() - 1)
        low = np.zeros((self.size, self.low_bits), np.uint8)
        for i in range(self.low_bits):
            low[:, i] = values >> i & 1
        self.low = mapped(np.append(np.packbits(low, bitorder="little"), np.zeros(8, np.uint8)))
        high = np.zeros((top >> self.low_bits) + self.size + 1, np.uint8)
        high[(values >> self.low_bits) + np.arange(self.size)] = 1
        self.high = mapped(np.packbits(high, bitorder="little"))

    def _highs(self) -> np.ndarray:
        return np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[: self.size] - np.arange(self.size)

    def _lows(self, at: np.ndarray) -> np.ndarray:
        bit = at * self.low_bits
        out = np.zeros(len(at), np.int64)
        for i in range((self.low_bits + 14) // 8):  # the bytes that can hold a part of it
            byte = self.low[np.minimum((bit >> 3) + i, len(self.low) - 1)].astype(np.int64)
            out |= byte << 8 * i >> (bit & 7) if i < 7 else byte << (8 * i - (bit & 7))
        return out & (1 << self.low_bits) - 1

    def at(self, index: np.ndarray) -> np.ndarray:
        """The numbers at the given places."""
        return self._highs()[index] << self.low_bits | self._lows(index)

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """The first place of each wanted number, -1 if it isn't there."""
        highs = self._highs()
        place = np.searchsorted(highs, wanted >> self.low_bits)
        end = np.searchsorted(highs, wanted >> self.low_bits, "right")
        low, last = wanted & (1 << self.low_bits) - 1, end.copy()
        while (open_ := np.flatnonzero(place < end)).size:  # successor search among equal high parts
            half = (place[open_] + end[open_]) // 2
            less = self._lows(half) < low[open_]
            place[open_[less]] = half[less] + 1
            end[open_[~less]] = half[~less]
        there = np.flatnonzero(place < last)
        found = np.full(len(wanted), -1)
        there = there[self._lows(place[there]) == low[there]]
        found[there] = place[there]
        return found


class PairTrie:
    """Codes of word pairs: contexts on one level, their successors on the next.

    Each context points to where its successors begin. Successors are stored relative
    to their context: shifted by the last number before it, so that the whole level
    rises and can be coded as one sequence.
    """

    def __init__(self, contexts: np.ndarray, successors: np.ndarray, codes: np.ndarray):
        """Pairs in order of context, then successor, without repeats."""
        first = np.flatnonzero(np.diff(contexts, prepend=-1))
        last = np.append(first[1:], len(contexts)) - 1
        base = np.append(0, np.cumsum(successors[last] + 1))[:-1] if len(first) else first
        self.contexts = EliasFano(contexts[first])
        self.pointers = EliasFano(first)
        self.successors = EliasFano(successors + np.repeat(base, last - first + 1))
        self.codes = mapped(codes)

    def look_up(self, contexts: np.ndarray, successors: np.ndarray) -> np.ndarray:
        """The codes of pairs, 0 for pairs that aren't there."""
        out = np.zeros(len(contexts), self.codes.dtype)
        context = self.contexts.find(contexts)
        known = np.flatnonzero(context >= 0)
        if not len(known):
            return out
        start = self.pointers.at(context[known])
        after = context[known] + 1
        end = np.full(len(known), self.successors.size)
        end[after < self.pointers.size] = self.pointers.at(after[after < self.pointers.size])
        base = np.zeros(len(known), np.int64)
        base[start > 0] = self.successors.at(start[start > 0] - 1) + 1
        place = self.successors.find(base + successors[known])
        inside = (place >= start) & (place < end)
        out[known[inside]] = self.codes[place[inside]]
        return out
