"""Join helpers: broadcast a side only when its size is proven small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Return ``df`` with a broadcast hint when it holds at most ``max_rows`` rows.

    The check runs a bounded count (it stops reading after ``max_rows + 1``
    rows). Beyond the bound the plain DataFrame is returned, so the join falls
    back to a shuffle join, where adaptive execution splits skewed partitions.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
