"""Near-duplicate documents and lines against brute force."""

import random

import numpy as np
import pandas as pd

from corridorlens.llm import simhash
from corridorlens.llm.components import connected_components
from corridorlens.llm.hamming import close_links


def components(count, linked):
    label = list(range(count))
    for a in range(count):
        for b in range(a):
            if label[a] != label[b] and linked(a, b):
                low, high = sorted((label[a], label[b]))
                label = [low if x == high else x for x in label]
    return label


def test_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 150)] + [(7, 7)]
    found = {r.node: r.root for r in connected_components(spark, spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert found == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 150)}


def test_close_fingerprints_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr("corridorlens.llm.hamming.CELL", 16)  # so that the crowded group is split
    rng = np.random.default_rng(1)
    near = [int(7 ^ sum(1 << int(b) for b in rng.integers(0, 62, rng.integers(0, 7)))) for _ in range(150)]
    values = sorted({*near, *map(int, rng.integers(0, 2**62, 150))})
    links = close_links(spark.createDataFrame([(v,) for v in values], "fingerprint bigint"), len(values), 4)
    roots = {r.node: r.root for r in connected_components(spark, links).collect()}
    expected = components(len(values), lambda a, b: (values[a] ^ values[b]).bit_count() <= 4)
    assert [roots.get(v, v) for v in values] == [values[i] for i in expected]


def test_one_document_of_each_group_stays(spark, docs_of, odd):
    rng = random.Random(2)
    text = " ".join(rng.choice("red blue green stone river cloud tree".split()) + str(i % 50) for i in range(400))
    docs = docs_of(text, text + " end", "something else entirely is written here", text).unionByName(odd.where("doc_id > 3 or doc_id is null"))
    kept = simhash.drop_near_duplicates(spark, docs.withColumn("keep_id", docs.doc_id))
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["0", "2", "4", "5", "None"]
    assert simhash.near_duplicates(spark, docs.limit(0)).count() == 0
