"""Importance resampling, fill-in-the-middle texts and packing against plain calculations."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from corridorlens.llm import importance, infilling, packing
from corridorlens.llm.rank_index import RankIndex
from corridorlens.llm.span_crc import BLOCK, span_crcs


@pytest.fixture(scope="module")
def made_up(docs_of, odd):
    """Random made-up texts with ties, repeated rows, marks, blank lines and a word longer than many blocks."""
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("abcdeéß中Z9", k=rng.randint(1, 9)))
    texts = [" ".join(rng.choice([word(), word() + ",\n", "\n\n", "and", "the same words"]) for _ in range(rng.randint(0, 90))) for _ in range(120)]
    texts += ["x" * 1000 + " y", "a <P> mark\nstands here", "\n", "one line", texts[0], texts[1]]
    docs = docs_of(*texts).unionByName(odd)
    return docs.select("*", *(docs["doc_id"].alias(c) for c in ("row", "rank", "text_hash", "drawn_id", "n", "output", "task", "length")))


def crc_fold(doc_id):
    return "" if doc_id is None else str(doc_id)


def test_span_checksums():
    rng = np.random.default_rng(0)
    data = rng.integers(0, 256, 9000, np.uint8)
    starts = rng.integers(0, 8000, 3000)
    ends = starts + 1 + rng.integers(0, 32, 3000) ** 2
    ends[:3] = starts[:3] + BLOCK + np.array([0, 1, BLOCK])
    assert span_crcs(data, starts, ends).tolist() == [zlib.crc32(data[a:b].tobytes()) for a, b in zip(starts, ends)]


def test_importance_of_documents(spark, docs_of, made_up):
    target = docs_of("and the same words and 9 more words", None, "x" * 1000 + " Y")

    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return words, [zlib.crc32(" ".join(words[i : i + n]).encode()) % 10000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]

    rows = made_up.collect()
    raw, wanted = (Counter(f for r in rs for f in features(r.text)[1]) for rs in (rows, target.collect()))
    gain = lambda f: math.floor(1000 * math.log((wanted[f] + 1) * (raw.total() + 10000) / ((raw[f] + 1) * (wanted.total() + 10000))))
    expected = []
    for r in rows:
        words, found = features(r.text)
        h = int(hashlib.sha256(f"42:{crc_fold(r.doc_id)}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, found))
        expected.append((r.doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), len(words)))
    able = sorted((r for r in expected if r[4] >= 20), key=lambda r: (-r[3], r[0] is None, r[0] or 0))
    drawn = able[: 30 * len(able) // 100]
    found = importance.importance_draw(spark, made_up, target, 30).collect()
    assert sorted(map(str, expected)) == sorted(str((r.doc_id, r.n_features, r.weight, r.score, r.n_words)) for r in found)
    assert [(r.doc_id, r.score) for r in sorted((r for r in found if r["rank"]), key=lambda r: r["rank"])] == [(r[0], r[3]) for r in drawn]
    assert sorted(r["rank"] for r in found if r["rank"]) == list(range(1, len(drawn) + 1))
    kept = importance.resample(spark, made_up, target, 30)
    assert kept.columns == made_up.columns and {r.doc_id for r in kept.collect()} == {r[0] for r in drawn}
    assert importance.importance_draw(spark, made_up.limit(0), target).count() == 0
    assert importance.importance_draw(spark, made_up, target.limit(0)).count() == len(rows)


@pytest.mark.parametrize("steps", [[0], [5], [1] * 9000, [10**6] * 60, list(range(1, 5000)), [1, 10**9] * 300])
def test_rank_index_is_exact(steps):
    offsets = np.cumsum(steps)
    assert RankIndex(offsets).at(np.arange(len(offsets))).tolist() == offsets.tolist()


def test_fill_in_middle(spark, made_up):
    found = infilling.fill_in_middle(made_up)
    found = found.withColumn("restored", infilling.restored(found.output, found.form)).collect()
    expected = []
    for r in made_up.collect():
        text, digest = r.text or "", hashlib.sha256(f"7:{crc_fold(r.doc_id)}".encode()).hexdigest()
        h = [int(digest[i : i + 8], 16) for i in (0, 8, 16, 24)]
        lines = re.findall(r"[^\n]*\n|[^\n]+", text)
        a, b = sorted(x % (len(lines) + 1) for x in h[:2])
        prefix, middle, suffix = ("".join(lines[i:j]) for i, j in ((0, a), (a, b), (b, None)))
        if not text or re.search("<[PSM]>", text):
            expected.append((r.doc_id, len(lines), "plain", None, None, text, text))
        elif h[3] % 100 < 50:
            expected.append((r.doc_id, len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}", text))
        else:
            expected.append((r.doc_id, len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}", text))
    assert sorted(map(str, expected)) == sorted(str(tuple(r)) for r in found)
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    assert {r.form for r in infilling.fill_in_middle(made_up, percent=0).collect()} == {"plain"}
    assert infilling.fill_in_middle(made_up.limit(0)).count() == 0


def filled(plan, counts, capacity):
    """The lengths in each sequence by a plan for so many pieces of each length; every piece must lie on free ground."""
    sequences = {}
    for length in np.flatnonzero(counts):
        own = plan[plan["length"] == length].to_dict("records")
        for nth in range(counts[length]):
            r = [r for r in own if r["first"] <= nth][-1]
            turn, beside = divmod(nth - r["first"], r["copies"])
            sequences.setdefault(r["sequence"] + turn, []).append((r["offset"] + beside * length, length))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= capacity
    return sequences


def test_packing_plan():
    rng = np.random.default_rng(9)
    for _ in range(40):
        capacity = int(rng.integers(5, 60))
        counts = np.bincount(rng.integers(1, capacity + 1, rng.integers(1, 400)), minlength=capacity + 1)
        used = len(filled(packing.best_two_fit(counts, capacity), counts, capacity))
        greedy = []  # longest first, each to the fullest sequence that has room
        for length in np.repeat(np.arange(capacity + 1), counts)[::-1]:
            fits = [i for i, room in enumerate(greedy) if room >= length]
            best = min(fits, key=greedy.__getitem__, default=None)
            if best is None:
                greedy.append(capacity - length)
            else:
                greedy[best] -= length
        assert -(-int(counts @ np.arange(capacity + 1)) // capacity) <= used <= len(greedy)
    # 12 + 7 leaves a gap that 12 + 4 + 4 fills, and then 7 + 7 + 6 too.
    counts = np.bincount([12, 7, 7, 6, 4, 4], minlength=21)
    assert len(filled(packing.best_two_fit(counts, 20), counts, 20)) == 2


def test_ids_by_words_equal_ids_of_texts():
    path = packing.default_tokenizer()
    library, rng = Tokenizer.from_file(path), random.Random(4)
    letters = "aabBcDehinoRst   \n\t'.,,!<|>éßİΣe\u0301中\u1100\u1161🙂\x85\u200b\x1c1"
    texts = ["", " ", "a" * 300, "x<|endoftext|>, y", "it's two  SPACES, isn't it?! 'tis. don't.", "İstanbul, Türkiye."]
    texts += ["".join(rng.choice(letters) for _ in range(rng.randint(1, 60))) for _ in range(3000)]
    with open(path, encoding="utf-8") as file:
        encoder = packing.WordEncoder(file.read())
    for some in (texts[:3], texts):
        assert [np.frombuffer(i, "<u4").tolist() for i in encoder.encode(some)] == [library.encode(t, add_special_tokens=False).ids for t in some]


def test_packed_documents(spark, made_up):
    library, capacity = Tokenizer.from_file(packing.default_tokenizer()), 64
    rows = packing.pack(spark, made_up, packing.default_tokenizer(), capacity).collect()
    pieces = []
    for r in made_up.collect():
        ids = [*library.encode(r.text or "", add_special_tokens=False).ids, packing.END]
        pieces += [(r.doc_id, at // capacity, at, ids[at : at + capacity]) for at in range(0, len(ids), capacity)]
    assert sorted(map(str, pieces)) == sorted(str((r.doc_id, r.piece, r.start, r.ids)) for r in rows)
    assert all(r.length == len(r.ids) and r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in rows)
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).extend(range(r.offset, r.offset + r.length))
    assert all(sorted(s) == list(range(len(s))) and len(s) <= capacity for s in sequences.values())
    assert packing.pack(spark, made_up.limit(0), packing.default_tokenizer()).count() == 0
