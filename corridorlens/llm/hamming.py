"""Which 64-bit fingerprints differ in few bits: shared blocks, pivot distance tables, exact check."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corridorlens.llm.common import whole_groups
from corridorlens.llm.components import merge_labels

#: Reference fingerprints; a fingerprint's distances to them fill the bytes of one bigint.
PIVOTS = np.random.default_rng(64).integers(-(2**63), 2**63, 8, dtype=np.int64)

#: Fingerprints of one block value that a task compares with each other; larger groups are split into cells.
CELL = 4096

#: Block values are made long enough to hold about this many unrelated fingerprints.
RUN = 64


def pivot_distances(fingerprint: Column) -> Column:
    """The Hamming distances to the eight references, one per byte."""
    parts = [F.shiftleft(F.bit_count(fingerprint.bitwiseXOR(F.lit(int(p)))).cast("bigint"), 8 * i) for i, p in enumerate(PIVOTS)]
    return reduce(Column.bitwiseOR, parts)


def _block_keys(fingerprint: Column, count: int, max_bits: int) -> Column:
    """One key per choice of blocks that ``max_bits`` differing bits can leave untouched."""
    free = next(f for f in range(1, 60) if f > 3 or count / 2.0 ** (64 * f // (max_bits + f)) <= RUN)
    edges = np.linspace(0, 64, max_bits + free + 1).astype(int)
    masks = [sum(1 << i for i in range(lo, hi)) for lo, hi in zip(edges, edges[1:])]
    chosen = (sum(c) for c in combinations(masks, free))
    signed = [m - (1 << 64) if m >> 63 else m for m in chosen]
    return F.array(*[F.xxhash64(F.lit(i), fingerprint.bitwiseAND(F.lit(m))) for i, m in enumerate(signed)])


def close_links(fingerprints: DataFrame, count: int, max_bits: int) -> DataFrame:
    """Links (a, b) that join the same groups as all pairs at ``max_bits`` or fewer differing bits.

    ``fingerprints`` holds ``count`` distinct values in a bigint column
    ``fingerprint``. Two close values agree on some choice of blocks and meet
    under that key. There, pairs whose distances to any pivot differ by more than
    ``max_bits`` are discarded (triangle inequality) and the rest compared bit by
    bit. A task returns at most one link per value it got, not the pairs. A key
    with more than ``CELL`` values is split into parts, and every two parts meet
    in a cell of their own.
    """
    keys = fingerprints.select(
        "fingerprint",
        pivot_distances(F.col("fingerprint")).alias("pivots"),
        F.explode(_block_keys(F.col("fingerprint"), count, max_bits)).alias("key"),
    )

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches, "key"):
            yield _links(rows, max_bits)

    dealt = in_cells(keys, "fingerprint", CELL)
    return dealt.repartition("key").sortWithinPartitions("key").mapInPandas(link, "a bigint, b bigint")


def in_cells(rows: DataFrame, member: str, cell: int) -> DataFrame:
    """``rows`` with groups of more than ``cell`` rows of one ``key`` dealt out, so that any two still meet somewhere.

    Such a group is split into parts by ``member``, and each row goes to the cells of
    its part with every part; ``key`` then names the cell.
    """
    crowded = rows.groupBy("key").count().where(F.col("count") > cell)
    parts = F.ceil(F.col("count") / cell).cast("int")
    own = F.pmod(F.xxhash64(member), parts).cast("int")
    cells = F.transform(F.sequence(F.lit(0), parts - 1), lambda other: F.xxhash64("key", F.least(own, other), F.greatest(own, other)))
    cells = F.when(F.col("count").isNull(), F.array("key")).otherwise(cells)
    return rows.join(crowded, "key", "left").withColumn("key", F.explode(cells)).drop("count")


def _links(rows: pd.DataFrame, max_bits: int) -> pd.DataFrame:
    """Links within runs of equal keys (rows are sorted by key)."""
    key, value = rows["key"].to_numpy(), rows["fingerprint"].to_numpy()
    table = np.ascontiguousarray(rows["pivots"].to_numpy()).view(np.uint8).reshape(-1, 8).astype(np.int8)
    labels, first, step = np.arange(len(key)), np.arange(len(key)), 0
    while len(first):
        step += 1
        first = first[first + step < len(key)]
        first = first[key[first] == key[first + step]]
        a = first[np.abs(table[first] - table[first + step]).max(axis=1, initial=0) <= max_bits]
        a = a[np.bitwise_count(value[a] ^ value[a + step]) <= max_bits]
        labels = merge_labels(labels, a, a + step)
    linked = np.flatnonzero(labels != np.arange(len(key)))
    return pd.DataFrame({"a": value[linked], "b": value[labels[linked]]})
