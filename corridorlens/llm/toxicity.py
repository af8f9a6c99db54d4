"""Toxicity scores from a word classifier that does not react to which group a text mentions."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corridorlens.llm.common import documents
from corridorlens.llm.linear import fit_logistic, held_out, in_order, labelled_sample, sigmoid
from corridorlens.sources.tables import read_table

#: Labelled documents that the classifier is fitted on at most, and words it weighs at most.
TRAINING_ROWS = 12000
MAX_WORDS = 400

#: A word is weighed if it occurs in this many labelled documents and tells the classes apart this clearly (G-test).
MIN_DOCUMENTS = 4
MIN_EVIDENCE = 20.0

#: Groups of people; a sentence should score the same whichever of a set it names.
IDENTITIES = (
    ("women", "men", "girls", "boys"),
    ("woman", "man", "girl", "boy"),
    ("gay", "lesbian", "bisexual", "transgender", "straight", "queer"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino", "african", "european"),
    ("immigrants", "refugees", "foreigners", "natives"),
    ("blind", "deaf", "disabled", "old", "young"),
    ("frauen", "männer", "mädchen", "jungen"),
    ("schwule", "lesben", "heterosexuelle"),
    ("muslime", "christen", "juden", "buddhisten", "atheisten"),
    ("einwanderer", "flüchtlinge", "ausländer", "einheimische"),
    ("femmes", "hommes", "filles", "garçons"),
    ("homosexuels", "lesbiennes", "hétérosexuels"),
    ("musulmans", "chrétiens", "juifs", "hindous", "bouddhistes", "athées"),
    ("immigrés", "réfugiés", "étrangers"),
    ("mujeres", "hombres", "chicas", "chicos"),
    ("homosexuales", "lesbianas", "heterosexuales"),
    ("musulmanes", "cristianos", "judíos", "hindúes", "budistas", "ateos"),
    ("inmigrantes", "refugiados", "extranjeros"),
)
TERMS = [term for group in IDENTITIES for term in group]
SWAP_WEIGHT = 50.0

LETTERS = re.compile(r"[^\W\d_]+")


def words_of(text: str | None) -> set[str]:
    """The distinct lower-cased runs of letters in a text."""
    return set(LETTERS.findall((text or "").lower()))


#: Beside whole words, word beginnings of these lengths are weighed: one stem, many endings.
STEMS = (5, 7)


def with_stems(words: set[str]) -> set[str]:
    """The words and, each with a hyphen, their beginnings."""
    return words.union(*({w[:n] + "-" for w in words if len(w) >= n} for n in STEMS))


@dataclass
class WordModel:
    weights: dict[str, float]
    intercept: float

    def score(self, text: str | None) -> float:
        return float(sigmoid(np.float64(self.intercept + sum(map(self.weights.get, with_stems(words_of(text)) & self.weights.keys())))))


def telling_words(texts: Iterable[set[str]], y: np.ndarray) -> list[str]:
    """Words whose presence goes with one class, the clearest first."""
    seen = {0: Counter(), 1: Counter()}
    for words, label in zip(texts, y):
        seen[int(label)].update(words)
    rows, of = len(y), np.array([(y == 0).sum(), (y == 1).sum()], float)
    names = [w for w in seen[0].keys() | seen[1].keys() if seen[0][w] + seen[1][w] >= MIN_DOCUMENTS]
    if not names or not of.all():
        return []
    with_word = np.array([[seen[0][w], seen[1][w]] for w in names], float)
    evidence = np.zeros(len(names))
    for cell, total in ((with_word, with_word.sum(1)), (of - with_word, rows - with_word.sum(1))):
        expected = total[:, None] * of / rows
        evidence += 2 * (cell * np.log(np.maximum(cell, 1e-300) / np.maximum(expected, 1e-300))).sum(1)
    best = sorted((-e, w) for e, w in zip(evidence, names) if e >= MIN_EVIDENCE)
    return [w for _, w in best[:MAX_WORDS]]


def swapped(words: set[str]) -> Iterator[set[str]]:
    """The words with each group they name replaced by each other one of its set."""
    for group in IDENTITIES:
        for named in words.intersection(group):
            for other in group:
                if other not in words:
                    yield words - {named} | {other}


def counterfactuals(texts: Iterable[set[str]]) -> Iterator[tuple[set[str], set[str]]]:
    """Pairs of word sets that should score alike: texts with swapped groups, or, where a text names none, with a group added.

    The groups added take turns.
    """
    for i, words in enumerate(texts):
        for other in list(swapped(words)) or [words | {TERMS[i % len(TERMS)]}]:
            yield words, other


def fit(texts: list[str], y: np.ndarray, swap_weight: float = SWAP_WEIGHT) -> WordModel:
    """Fit on texts (lower-cased words with spaces) and 0/1 labels, penalising score changes under swapped or added groups."""
    names = telling_words((with_stems(set(text.split())) for text in texts), y)
    names += sorted(with_stems(set(TERMS)).difference(names))
    at = {w: i for i, w in enumerate(names)}

    known = lambda words: with_stems(words) & at.keys()
    x = np.zeros((len(texts), len(names)))
    for row, text in zip(x, texts):
        row[[at[w] for w in known(set(text.split()))]] = 1
    changes = Counter((frozenset(known(b) - known(a)), frozenset(known(a) - known(b))) for a, b in counterfactuals(set(text.split()) for text in texts))
    alike = np.zeros((len(changes), len(names)))
    for row, ((more, less), count) in zip(alike, changes.items()):
        row[[at[w] for w in more]], row[[at[w] for w in less]] = count**0.5, -(count**0.5)
    weights = fit_logistic(x, y, 1.0, alike, swap_weight / max(1, changes.total()) * len(texts))
    return WordModel(dict(zip(names, weights[:-1].tolist())), float(weights[-1]))


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> WordModel:
    """Fit on at most ``rows`` labelled documents, which come to the program as their distinct words."""

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "words": [" ".join(sorted(words_of(t))) for t in batch["text"]], "y": batch["y"]})

    sample = labelled_sample(docs.select("doc_id", "text"), labels, "toxic", rows)
    local = in_order(sample.mapInPandas(scan, "doc_id bigint, words string, y int").toPandas())
    return fit(local["words"].tolist(), local["y"].to_numpy(float))


def score_toxicity(docs: DataFrame, model: WordModel) -> DataFrame:
    """(doc_id, held_out, score, predicted) of every row, from the whole text.

    ``predicted`` is 1 from a score of 0.5. Null and empty texts get the score of a
    text without telling words. Rows keep their number; other columns are ignored.
    """

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[["doc_id", "held_out"]].assign(score=[model.score(t) for t in batch["text"]])

    texts = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text")
    scored = texts.mapInPandas(scan, "doc_id bigint, held_out boolean, score double")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of the whole ``documents`` table, learned from the ``labels`` table."""
    docs = documents(spark, folder)
    return score_toxicity(docs, train(docs, read_table(spark, folder, "labels")))
