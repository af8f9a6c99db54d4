"""CRC-32 checksums of many spans of one buffer, by a table of what each byte adds at each distance from the end."""

from __future__ import annotations

import zlib

import numpy as np

#: Longest span that one table look-up per byte covers; longer ones are put together from blocks.
BLOCK = 64

#: Blocks, or short spans, worked on at a time.
SLICE = 1 << 14

#: The checksum of zeros, by their number.
ZEROS = np.array([zlib.crc32(bytes(n)) for n in range(BLOCK + 1)], np.uint32)

#: What a byte adds to the checksum if ``d`` bytes follow it: entry ``d * 256 + byte``.
ADDED = np.array([zlib.crc32(bytes([b, *bytes(d)])) ^ int(ZEROS[d + 1]) for d in range(BLOCK) for b in range(256)], np.uint32)


def _short_sums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """What the bytes of each span add up to; spans hold 1 to ``BLOCK`` bytes."""
    out = np.empty(len(starts), np.uint32)
    for at in range(0, len(starts), SLICE):
        start, end = starts[at : at + SLICE], ends[at : at + SLICE]
        size = end - start
        first = np.cumsum(size) - size
        place = np.arange(first[-1] + size[-1]) + np.repeat(start - first, size)
        entry = (np.repeat(end - 1, size) - place) * 256 + data[place]
        out[at : at + SLICE] = np.bitwise_xor.reduceat(ADDED[entry], first)
    return out


def _long_sums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The same for spans of any length, which are cut into blocks from the end and folded block by block."""
    count = -(-(ends - starts) // BLOCK)
    first = np.cumsum(count) - count
    after = np.repeat(first + count, count) - 1 - np.arange(count.sum())
    end = np.repeat(ends, count) - after * BLOCK
    blocks = _short_sums(data, np.maximum(np.repeat(starts, count), end - BLOCK), end)
    out = np.zeros(len(starts), np.uint32)
    for step in range(count.max()):
        going = np.flatnonzero(count > step)
        # A sum followed by a block counts like its own four bytes at the start of that block.
        held = out[going].astype("<u4").view(np.uint8).reshape(-1, 4)
        moved = np.bitwise_xor.reduce(ADDED[np.arange(BLOCK - 1, BLOCK - 5, -1) * 256 + held], axis=1)
        out[going] = moved ^ blocks[first[going] + step]
    return out


def span_crcs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Unsigned CRC-32 of ``data[starts[i]:ends[i]]`` for every i; ``data`` holds bytes, no span is empty."""
    size = ends - starts
    long = np.flatnonzero(size > BLOCK)
    if not len(long):
        return _short_sums(data, starts, ends) ^ ZEROS[size]
    out = np.empty(len(starts), np.uint32)
    short = np.flatnonzero(size <= BLOCK)
    out[short] = _short_sums(data, starts[short], ends[short]) ^ ZEROS[size[short]]
    lengths, of = np.unique(size[long], return_inverse=True)
    zeros = np.array([zlib.crc32(bytes(n)) for n in lengths.tolist()], np.uint32)
    out[long] = _long_sums(data, starts[long], ends[long]) ^ zeros[of]
    return out
