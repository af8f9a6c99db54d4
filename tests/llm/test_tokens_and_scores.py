"""Exact results of encoding, language-model base scores and vector search."""

import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from corridorlens.llm import bpe, lm_scoring, vector_search
from corridorlens.llm.common import slices_by_size
from corridorlens.llm.elias_fano import EliasFano, PairTrie


def test_ids_equal_the_tokenizers_library():
    path = bpe.default_tokenizer()
    with open(path, encoding="utf-8") as file:
        mine = bpe.Encoder(file.read())
    theirs = Tokenizer.from_file(path)
    rng = random.Random(5)
    letters = "aabcdehinorst  \n\t'.,!<|>éß中🙂\x85\u200b\x1c1"
    texts = ["", " ", "a" * 300, "ab" * 99, "x<|endoftext|>y", "it's  two   spaces "]
    texts += ["".join(rng.choice(letters) for _ in range(rng.randint(1, 60))) for _ in range(2000)]
    for text in texts:
        ids = mine.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == theirs.encode(text, add_special_tokens=False).ids
        assert mine.decode(ids) == text


def test_encoding_odd_documents(spark, odd):
    rows = bpe.encode_documents(spark, odd, bpe.default_tokenizer()).collect()
    assert len(rows) == 7
    assert {r.doc_id: r.n_tokens for r in rows}[1] == 0
    assert all(len(r.ids) == r.n_tokens for r in rows)


def test_texts_are_taken_from_large_batches_in_small_slices():
    texts = [None, "", *["é" * (i % 60) for i in range(500)], "x" * 5000, None, "end"]
    batches = [pa.RecordBatch.from_pydict({"text": pa.array(part, pa.string())}) for part in (texts, [], texts[:1])]
    slices = [s.column("text").to_pylist() for s in slices_by_size(iter(batches), "text", 1000)]
    assert [t for s in slices for t in s] == texts + texts[:1]
    assert max(sum(len((t or "").encode()) for t in s[1:]) for s in slices) < 1000


def test_elias_fano_and_trie():
    rng = np.random.default_rng(3)
    for size, top in ((0, 5), (1, 1), (500, 100), (800, 2**50)):
        values = np.sort(rng.integers(0, top, size))
        coded = EliasFano(values)
        assert (coded.at(np.arange(size)) == values).all()
        wanted = np.append(values, rng.integers(0, top, 200))
        expected = [values.tolist().index(x) if x in values else -1 for x in wanted]
        assert coded.find(wanted).tolist() == expected
    pairs = sorted({(int(a), int(b)) for a, b in rng.integers(0, 60, (900, 2))})
    codes = rng.integers(1, 255, len(pairs)).astype(np.uint8)
    table = np.array(pairs)
    trie, known = PairTrie(table[:, 0], table[:, 1], codes), dict(zip(pairs, codes))
    asked = rng.integers(0, 70, (2000, 2))
    assert trie.look_up(asked[:, 0], asked[:, 1]).tolist() == [known.get((a, b), 0) for a, b in asked.tolist()]


def test_language_model_scores(spark, docs_of, odd):
    texts = ["the cat sat on the mat", "The dog sat on the cat", "a cat and a dog", None, ""] * 8
    docs = docs_of(*texts).unionByName(odd)
    rows = lm_scoring.score_texts(spark, docs).collect()
    plain = [(r.doc_id, (r.text or "").lower().split(), zlib.crc32(str(r.doc_id or ("" if r.doc_id is None else 0)).encode()) % 5 == 1) for r in docs.collect()]
    counts = Counter(w for _, words, held in plain if not held for w in (*words, None))
    total, kinds = sum(counts.values()), len(counts)
    single = lambda w: math.log10((counts[w] + 0.5) / (total + 0.5 * (kinds + 1)))
    expected = sorted((str(i), held, len(words) + 1, round(sum(map(single, (*words, None))), 4)) for i, words, held in plain)
    assert sorted((str(r.doc_id), r.held_out, r.n_tokens, round(r.base_score, 4)) for r in rows) == expected
    assert sum(r.score for r in rows) > sum(r.base_score for r in rows)
    assert lm_scoring.score_texts(spark, docs.limit(0)).count() == 0


def test_nearest_vectors_match_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = [(i, rng.normal(size=6).round(1).tolist()) for i in range(700)] + [(700 + i, [0.5] * 6) for i in range(600)]
    odd_rows = [(5000, None), (5001, [1.0, None]), (5002, [float("nan")] * 6), (5003, []), (None, [1.0] * 6), (600, vectors[600][1])]
    data = spark.createDataFrame(vectors + odd_rows, "vec_id bigint, embedding array<float>")
    found = vector_search.top_k(spark, data, data.where("vec_id % 100 = 0"), 10).collect()
    whole = {i: np.floor(1024 * np.array(v, np.float32).astype(float)).astype(int) for i, v in vectors} | {5003: np.zeros(6, int)}
    for query in (i for i in whole if i % 100 == 0):
        best = sorted((-int(whole[query] @ v), i) for i, v in whole.items() if i != query)[:10]
        assert sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query) == [(n + 1, i, -s) for n, (s, i) in enumerate(best)]
    assert vector_search.top_k(spark, data.limit(0), data, 10).count() == 0
