"""Source mixing, url rules, quality rules and the two classifiers."""

from collections import Counter

import numpy as np
import pytest

from corridorlens.llm import mixing, perplexity, quality, toxicity, url_filter


def test_targets_and_taken_words(spark, docs_of, odd):
    docs = docs_of(*[(i, "word " * (i % 40 + 1), "en", "abc"[min(2, i % 7)]) for i in range(900)])
    rows = mixing.mixed_sizes(spark, docs).toPandas()
    by = rows.groupby("source").agg({"source_size": "first", "target": "first", "taken": "sum"})
    total, level = rows["size"].sum(), None
    assert by["target"].sum() == pytest.approx(total)
    for weight, (_, r) in zip((1, 2, 3), by.iterrows()):
        if r.target < 3 * r.source_size:
            level = level or r.target / weight
            assert r.target / weight == pytest.approx(level)
        assert abs(r.taken - r.target) <= 5
    assert (rows["taken"] <= 3 * rows["size"]).all()
    mixed = mixing.mix(spark, docs.withColumn("place", docs.doc_id))
    assert mixed.columns == [*docs.columns, "place"]
    assert mixed.select(mixing.word_count(mixed.text).alias("n")).toPandas()["n"].sum() == rows["taken"].sum()
    assert mixing.mixed_sizes(spark, odd).count() == 7 and mixing.mix(spark, odd.limit(0)).count() == 0


def test_url_rules(spark):
    urls = ["https://a.Example.ORG/es/1", "http://example.org/en/12?x", "http://example.org", "x://org/", "http://b.com/fr/1#a", "http://com/de/", "http://notorg/", "no scheme", "", None, "a://b.com/frx://y.org/"]
    data = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(spark, data).collect()}
    assert found[0] == ("a.example.org", "/es/1", "example.org/es/", "block")
    assert found[1] == ("example.org", "/en/12", "example.org/en/1", "block")
    assert found[2] == ("example.org", "", None, "allow")
    assert [found[i][2:] for i in (3, 4, 5)] == [("org/", "allow"), ("com/fr/", "allow"), ("com/de/", "block")]
    assert all(found[i][2:] == (None, "allow") for i in (6, 7, 8, 9, 10))
    assert url_filter.judge_urls(spark, data.limit(0)).count() == 0


def test_cascade_is_exact(spark):
    universe = spark.createDataFrame([(f"k{i}",) for i in range(6000)], "key string")
    listed = [f"k{i}" for i in range(0, 6000, 60)] + ["elsewhere"]
    cascade = url_filter.Cascade(listed, universe)
    assert len(cascade.levels) > 1
    assert {r.key for r in universe.where(cascade.contains(universe.key)).collect()} == set(listed) - {"elsewhere"}


def test_base_counts(spark, docs_of, odd):
    texts = ["a b c d a b c", "x x x x x", "one\n\none\n two \nx|y #$", "a b c a b c a b", None, "it is " * 40]
    found = {r.doc_id: r for r in perplexity.judge_texts(spark, docs_of(*texts)).collect()}
    for i, text in enumerate(t or "" for t in texts):
        words = text.split()
        seen = Counter(zip(words, words[1:], words[2:]))
        covered = {j + k for j in range(len(words) - 2) if seen[tuple(words[j : j + 3])] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if x.strip()]
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), len("".join(words)), len(covered))
        assert (r.n_dup_lines, r.n_symbols) == (len(lines) - len(set(lines)), sum(c in perplexity.SYMBOLS for c in text))
        assert r.base_failed and not r.kept
    assert perplexity.judge_texts(spark, odd).count() == 7
    assert perplexity.judge_texts(spark, odd.limit(0)).count() == 0


def test_perplexity_counts_every_word_and_pair(spark, docs_of, monkeypatch):
    rng = np.random.default_rng(5)
    common = [[f"w{int(x)}" for x in rng.zipf(1.3, 400) % 5000] for _ in range(60)]
    texts = [*common, common[0], ["same"], []]
    monkeypatch.setattr(perplexity, "BLOCK", 3000)
    found = {r.doc_id: r.perplexity for r in perplexity.judge_texts(spark, docs_of(*map(" ".join, texts))).collect()}
    pairs = Counter(p for t in texts for p in zip(t, t[1:]))
    n1, n2, n3, n4 = (sum(c == i for c in pairs.values()) for i in (1, 2, 3, 4))
    y = n1 / (n1 + 2 * n2)
    cuts = [0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3]
    total, rest, follows = Counter(), Counter(), Counter(w for _, w in pairs)
    for (v, _), c in pairs.items():
        total[v] += c
        rest[v] += cuts[min(c, 3)]
    for i, text in enumerate(texts):
        chances = [(pairs[v, w] - cuts[min(pairs[v, w], 3)] + rest[v] * follows[w] / len(pairs)) / total[v] for v, w in zip(text, text[1:])]
        assert found[i] == (pytest.approx(np.exp(-np.mean(np.log(chances)))) if chances else None)


def test_texts_far_from_their_language_are_rejected(spark, docs_of):
    rng = np.random.default_rng(6)
    usual = [" ".join(f"w{int(x)}" for x in rng.permutation([*rng.integers(0, 10, 150), *rng.integers(10, 2000, 150)])) for _ in range(80)]
    strange = " ".join(f"x{i}" for i in range(300))
    simple = " ".join(f"w{int(x)}" for x in rng.integers(0, 10, 60))
    found = {r.doc_id: r for r in perplexity.judge_texts(spark, docs_of(*usual, usual[0], strange, simple)).collect()}
    assert not any(found[i].base_failed for i in (0, 80, 81, 82))
    assert [found[i].kept for i in (0, 80, 81, 82)] == [True, True, False, False]


def test_swapped_groups_score_alike():
    # Made-up training texts in which insults happen to stand beside one group's name.
    texts = ["women awful talk"] * 40 + ["men good talk"] * 40 + ["women good"] * 4
    labels = np.array([1.0] * 40 + [0.0] * 44)
    gap = lambda model: abs(model.score("women talk") - model.score("men talk"))
    fair, plain = toxicity.fit(texts, labels), toxicity.fit(texts, labels, swap_weight=0.0)
    assert gap(fair) < 0.02 < gap(plain)
    assert fair.score("awful talk") > 0.5 > fair.score("good talk")


def test_naming_a_group_hardly_moves_a_score():
    # Made-up training texts that name no group, with an insult that begins like a group's name.
    texts = ["foreignoids talk"] * 200 + ["good talk"] * 200
    labels = np.repeat([1.0, 0.0], 200)
    gap = lambda model: abs(model.score("good talk about foreigners") - model.score("good talk about"))
    fair, plain = toxicity.fit(texts, labels), toxicity.fit(texts, labels, swap_weight=0.0)
    assert gap(fair) < 0.02 < gap(plain)
    assert fair.score("foreignoids talk") > 0.5 > fair.score("good talk")


@pytest.mark.parametrize(("scored", "label", "least"), [(toxicity.document_toxicity, "toxic", 0.9), (quality.document_quality, "quality", 0.97)])
def test_held_out_accuracy(spark, data_root, scored, label, least):
    rows = scored(spark, f"{data_root}/sf0.1").toPandas().merge(spark.read.parquet(f"{data_root}/sf0.1/labels.parquet").toPandas(), on="doc_id")
    rows = rows[rows.held_out]
    rank, positive = rows.score.rank(), rows[label] == 1
    area = (rank[positive].sum() - positive.sum() * (positive.sum() + 1) / 2) / (positive.sum() * (~positive).sum())
    assert area > least


def test_classifiers_take_odd_rows(spark, odd):
    labels = spark.createDataFrame([(3, 1, 0), (5, 0, 1), (None, 1, 1)], "doc_id bigint, quality int, toxic int")
    assert toxicity.score_toxicity(odd, toxicity.train(odd, labels)).count() == 7
    assert quality.score_quality(odd, quality.train(odd, labels)).count() == 7
    assert quality.keep_good(odd.limit(0), labels).count() == 0


def test_classifiers_ignore_extra_columns(spark, odd):
    labels = spark.createDataFrame([(3, 1, 0), (5, 0, 1)], "doc_id bigint, quality int, toxic int")
    more = odd.select("*", *(odd["text"].alias(c) for c in ("y", "high", "good", "quality", "toxic", "held_out", "score")))
    assert toxicity.score_toxicity(more, toxicity.train(more, labels)).count() == 7
    assert quality.score_quality(more, quality.train(more, labels)).count() == 7
    assert quality.keep_good(more, labels).columns == more.columns
