"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corridorlens.sources.tables import read_table

#: A word is a run of anything but ASCII white space (what ``bytes.split`` uses too).
WORD = r"[^\x20\x09-\x0D]+"

#: Sides of a join up to this many bytes may be copied to every executor.
BROADCAST_BYTES = 32 << 20


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def broadcast_if_small(df: DataFrame, row_bytes: Column | int, limit: int = BROADCAST_BYTES) -> DataFrame:
    """``df`` with a broadcast hint if its measured size allows it, else unchanged (a shuffle join follows).

    ``row_bytes`` is the size of a row, a number or a column expression; ``df``
    should be stored already, since it is scanned for the sum.
    """
    size = F.lit(row_bytes) if isinstance(row_bytes, int) else row_bytes
    total = df.agg(F.sum(size.cast("double"))).first()[0] or 0
    return F.broadcast(df) if total <= limit else df


def in_sample(key: Column, out_of: int, remainder: int) -> Column:
    """Whether crc32 of the key as text leaves ``remainder`` modulo ``out_of``; a null key counts as empty text."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % out_of == remainder


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def whole_groups(batches: Iterator[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """Batches of rows sorted by ``key``, cut anew so that no group spans two."""
    rest = None
    for batch in batches:
        rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        if len(rows):
            last = (rows[key] == rows[key].iloc[-1]).to_numpy()
            rest = rows[last]
            yield rows[~last]
    if rest is not None:
        yield rest


def by_size(batches: Iterator[pd.DataFrame], column: str, size: int = 1 << 21) -> Iterator[pd.DataFrame]:
    """Batches cut where their texts add up to ``size`` characters, so that what is made of them stays small."""
    for batch in batches:
        part = batch[column].str.len().fillna(0).cumsum() // size
        yield from (rows for _, rows in batch.groupby(part.to_numpy(), sort=True))


def slices_by_size(batches: Iterator[pa.RecordBatch], column: str, size: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Arrow batches cut where their texts add up to ``size`` bytes, so that only so much is turned into Python objects."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        starts = np.flatnonzero(np.diff(np.cumsum(lengths, dtype=np.int64) // size, prepend=-1)).tolist()
        yield from (batch.slice(a, b - a) for a, b in zip(starts, [*starts[1:], len(lengths)]))
