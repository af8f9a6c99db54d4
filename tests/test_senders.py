"""Sender segments against a plain loop."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from corridorlens.operators.senders import sender_segments

SCHEMA = "sender bigint, transfer_id bigint, started_at timestamp_ntz, amount_usd double, status string"


def plain_segments(rows: list[tuple]) -> dict:
    groups, last = defaultdict(list), {}
    for sender, _, start, amount, status in sorted((r for r in rows if None not in (r[0], r[2])), key=lambda r: (r[0], r[2], r[1])):
        before = last.get(sender)
        segment = "first" if before is None else "after_failure" if before[1] == "failed" else "repeat"
        groups[start.date().replace(day=1), segment].append((sender, amount, status, before and before[0]))
        last[sender] = amount, status
    valid = lambda x: x is not None and 0.01 <= x <= 1e6
    mean = lambda xs: sum(xs) / len(xs) if xs else None
    out = {}
    for key, found in groups.items():
        smaller = [100.0 * (a < b) for _, a, _, b in found if valid(a) and valid(b)]
        settled = [a for _, a, s, _ in found if s == "completed" and valid(a)]
        failed = [100.0 * (s == "failed") for _, _, s, _ in found]
        out[key] = (len(found), len({s for s, *_ in found}), *map(mean, (failed, settled, smaller)))
    return out


def test_segments_equal_a_plain_loop(spark):
    rng = random.Random(4)
    start = dt.datetime(2026, 1, 30)
    # Made-up transfers; one sender has half of them, and many start at the same time.
    rows = [
        (
            rng.choice([1, 1, 1, 2, 3, 4, 5, None]),
            i,
            rng.choice([None, *(start + dt.timedelta(days=rng.randrange(120)) for _ in range(9))]),
            rng.choice([None, -1.0, 2e6, 10.0, 20.0, 35.5]),
            rng.choice(["completed", "failed", "in_transit", None]),
        )
        for i in range(400)
    ]
    found = {(r[0], r[1]): tuple(r)[2:] for r in sender_segments(spark.createDataFrame(rows, SCHEMA)).collect()}
    expected = plain_segments(rows)
    close = lambda a, b: a == b or (None not in (a, b) and abs(a - b) < 1e-9)
    assert found.keys() == expected.keys()
    assert all(close(a, b) for k in found for a, b in zip(found[k], expected[k]))
    assert sum(v[0] for (_, s), v in found.items() if s == "first") == len({r[0] for r in rows if None not in (r[0], r[2])})
    assert sender_segments(spark.createDataFrame([], SCHEMA)).count() == 0
