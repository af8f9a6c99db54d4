"""Exact look-up of the k-th of many rising offsets by straight segments and small corrections."""

from __future__ import annotations

import numpy as np

#: A segment misses no offset by more than this, so corrections fit 16 bits.
BOUND = 2**15 - 2

#: Offsets that a segment covers at most.
SPAN = 4096


class RankIndex:
    """Segments fitted to rising ``offsets``, each as long as one slope passes all of them within ``BOUND``."""

    def __init__(self, offsets: np.ndarray):
        firsts, slopes, at = [], [], 0
        while at < len(offsets):
            rise = offsets[at + 1 : at + SPAN] - offsets[at]
            run = np.arange(1, len(rise) + 1)
            low = np.maximum.accumulate((rise - BOUND) / run)
            high = np.minimum.accumulate((rise + BOUND) / run)
            fits = int(np.searchsorted(low > high, True))  # once no slope fits, none does further on
            firsts.append(at)
            slopes.append((low[fits - 1] + high[fits - 1]) / 2 if fits else 0.0)
            at += fits + 1
        self.firsts, self.slopes = np.array(firsts, np.int64), np.array(slopes)
        self.bases = offsets[self.firsts]
        self.corrections = (offsets - self._predicted(np.arange(len(offsets)))).astype(np.int16)

    def _predicted(self, ranks: np.ndarray) -> np.ndarray:
        segment = np.searchsorted(self.firsts, ranks, "right") - 1
        return self.bases[segment] + np.rint(self.slopes[segment] * (ranks - self.firsts[segment])).astype(np.int64)

    def at(self, ranks: np.ndarray) -> np.ndarray:
        """The offsets of these ranks (from 0)."""
        return self._predicted(ranks) + self.corrections[ranks]
