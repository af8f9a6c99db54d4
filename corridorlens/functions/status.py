"""Ranking of transfer statuses by how far the transfer advanced."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rank of each normalized status; a higher rank is a more advanced record.
# Any other status (pending spellings, cancelled, refunded, unknown) ranks -1.
STATUS_RANKS = {
    "initiated": 0,
    "authorized": 1,
    "in_transit": 2,
    "failed": 3,
    "completed": 4,
}
UNRANKED = -1


def status_rank(status: Column) -> Column:
    """Rank of a normalized (lower-case, trimmed) status; -1 when unranked or null."""
    ranks = F.create_map(*[F.lit(v) for kv in STATUS_RANKS.items() for v in kv])
    return F.coalesce(F.try_element_at(ranks, status), F.lit(UNRANKED))
