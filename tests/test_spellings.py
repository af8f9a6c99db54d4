"""Suggested spellings against a plain search over all values."""

from __future__ import annotations

import random

from corridorlens.operators import spellings


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def plain_search(counts):
    found = set()
    for column, value, rows in counts:
        near = []
        for other, usual, more in counts:
            if other == column and usual != value and more >= 10 * rows:
                edits = distance(value.lower(), usual.lower())
                if 5 * edits <= max(len(value), len(usual)):
                    near.append((edits, -more, usual))
        if near:
            edits, more, usual = min(near)
            found.add((column, value, rows, usual, -more, edits))
    return found


def test_suggestions_match_a_plain_search(spark):
    rng, counts = random.Random(3), {("status", "Completed"): 4, ("status", "completed"): 500, ("status", "complete"): 50, ("c", "a"): 1, ("c", "A"): 10}
    for word in ("Türkiye", "mobile_wallet", "cash pickup", "abcde", "abcd", "x" * 300):
        counts["c", word] = rng.choice([100, 1000])
        for _ in range(25):
            letters = list(word)
            for _ in range(rng.randint(1, max(1, len(word) // 4))):
                letters[rng.randrange(len(letters))] = rng.choice(["", "u", "E", "zz"])
            counts.setdefault(("c", "".join(letters) or "-"), rng.randint(1, 30))
    rows = [(*key, n) for key, n in counts.items()]
    got = spellings.suggest_spellings(spark.createDataFrame(rows, "column_name string, value string, value_rows bigint"))
    expected = plain_search(rows)
    assert len(expected) > 40 and {tuple(r) for r in got.collect()} == expected
