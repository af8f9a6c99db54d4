"""Quality classifier by co-training: one view on the text, one on the page's metadata."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corridorlens.llm.common import documents, unused_name
from corridorlens.llm.linear import fit_logistic, held_out, in_order, labelled_sample, sigmoid
from corridorlens.sources.tables import read_table

#: Labelled and unlabelled documents that the classifiers are fitted on at most.
TRAINING_ROWS = 12000
POOL_ROWS = 12000

ROUNDS = 4
#: A classifier labels a document for the other if it is this sure.
SURE = 0.98
#: Each feature is cut into this many ranges with as many sample rows each.
RANGES = 10

CLASSES = {
    "letters": "abcdefghijklmnopqrstuvwxyz",
    "capitals": "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": "0123456789",
    "stops": ".,;:",
    "calls": "!?",
    "marks": "#*$%&|<>=+~^_@\\/{}[]",
    "spaces": " \t\r",
    "lines": "\n",
}
CLASS_OF = np.full(256, len(CLASSES), np.int64)
for _i, _letters in enumerate(CLASSES.values()):
    CLASS_OF[list(_letters.encode())] = _i


def text_view(text: bytes | None) -> list[float]:
    """Shares of kinds of characters, word length, how many words are new, and how often words follow themselves."""
    text = text or b""
    counts = np.bincount(CLASS_OF, np.bincount(np.frombuffer(text, np.uint8), minlength=256), len(CLASSES) + 1)
    words = text.split()
    n = max(1, len(words))
    repeats = sum(map(bytes.__eq__, words, words[1:])) / n
    return [*(counts / max(1, len(text))), len(text) / n, len(set(words)) / n**0.9, repeats, float(len(words))]


def metadata_view(rows: pd.DataFrame) -> pd.DataFrame:
    """What is known of a page without reading it: language, source and length."""
    return rows[["lang", "source", "n_chars"]]


@dataclass
class View:
    """A classifier on one-hot ranges of numbers and one-hot names, with weights for each."""

    edges: dict[str, np.ndarray]
    names: dict[str, dict]
    weights: np.ndarray

    @classmethod
    def over(cls, rows: pd.DataFrame) -> View:
        edges, names = {}, {}
        for c in rows:
            if pd.api.types.is_numeric_dtype(rows[c]):
                known = rows[c].dropna().to_numpy(float)
                edges[c] = np.unique(np.quantile(known, np.linspace(0, 1, RANGES + 1)[1:-1])) if len(known) else np.zeros(0)
            else:
                names[c] = {v: i for i, v in enumerate(rows[c].value_counts().index[:100])}
        return cls(edges, names, np.zeros(0))

    def features(self, rows: pd.DataFrame) -> np.ndarray:
        parts = []
        for c, edges in self.edges.items():
            value = rows[c].to_numpy(float, na_value=np.nan)
            at = np.where(np.isnan(value), len(edges) + 1, np.searchsorted(edges, value, "right"))
            parts.append(np.eye(len(edges) + 2)[at])
        for c, known in self.names.items():
            parts.append(np.eye(len(known) + 1)[np.array([known.get(v, len(known)) for v in rows[c]], int)])
        return np.column_stack(parts)

    def fit(self, x: np.ndarray, y: np.ndarray) -> None:
        self.weights = fit_logistic(x, y, 1.0)

    def logit(self, x: np.ndarray) -> np.ndarray:
        return x @ self.weights[:-1] + self.weights[-1]


@dataclass
class CoTrained:
    """Both views and the weights that calibrate and combine them."""

    views: list[View]
    combined: np.ndarray

    def score(self, tables: list[pd.DataFrame]) -> np.ndarray:
        logits = np.column_stack([v.logit(v.features(t)) for v, t in zip(self.views, tables)])
        return sigmoid(logits @ self.combined[:-1] + self.combined[-1])


def co_train(tables: list[pd.DataFrame], y: np.ndarray, pools: list[pd.DataFrame]) -> CoTrained:
    """Fit two views of the same documents: ``tables`` with labels ``y`` and ``pools`` without.

    In each round either classifier labels the pool documents that it is sure of, and
    the other learns from them too. A fifth of the labelled rows is set aside to
    calibrate the views against each other and combine them into one chance.
    """
    aside = np.arange(len(y)) % 5 == 4
    views = [View.over(t) for t in tables]
    known, free = ([v.features(t) for v, t in zip(views, ts)] for ts in (tables, pools))
    guessed = [np.full(len(pools[0]), np.nan) for _ in views]
    for _ in range(ROUNDS):
        for i, view in enumerate(views):
            told = ~np.isnan(guessed[i])
            view.fit(np.vstack([known[i][~aside], free[i][told]]), np.append(y[~aside], guessed[i][told]))
        chances = [sigmoid(v.logit(x)) for v, x in zip(views, free)]
        for i, chance in enumerate(reversed(chances)):
            guessed[i] = np.where(chance >= SURE, 1.0, np.where(chance <= 1 - SURE, 0.0, np.nan))
    logits = np.column_stack([v.logit(x[aside]) for v, x in zip(views, known)])
    return CoTrained(views, fit_logistic(logits, y[aside], 0.1))


TEXT_COLUMNS = [f"t{i}" for i in range(len(CLASSES) + 5)]
VIEW_SCHEMA = ", ".join(f"{c} double" for c in TEXT_COLUMNS)


def _viewed(rows: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame([text_view(t) for t in rows["text"]], columns=TEXT_COLUMNS, index=rows.index)


def _inputs(docs: DataFrame, *more) -> DataFrame:
    metadata = [F.col("lang").cast("string").alias("lang"), F.col("source").cast("string").alias("source"), F.col("n_chars").cast("double").alias("n_chars")]
    return docs.select("doc_id", *metadata, F.col("text").cast("binary").alias("text"), *more)


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS, pool_rows: int = POOL_ROWS) -> CoTrained:
    """Fit on at most ``rows`` labelled documents and a pool of at most ``pool_rows`` others, chosen by hashes of their ids.

    Only their features come to the program. Other columns of ``docs`` are ignored.
    """

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.concat([batch.drop(columns="text"), _viewed(batch)], axis=1)

    docs = docs.select("doc_id", "text", "lang", "source", "n_chars")
    schema = f"doc_id bigint, lang string, source string, n_chars double, y int, {VIEW_SCHEMA}"
    labelled = labelled_sample(docs, labels, "quality", rows)
    known = in_order(_inputs(labelled, "y").mapInPandas(scan, schema).toPandas())
    ids = docs.select("doc_id").where(F.col("doc_id").isNotNull()).join(labels.select("doc_id"), "doc_id", "left_anti").distinct()
    chosen = ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(pool_rows)
    others = _inputs(docs.join(F.broadcast(chosen), "doc_id"), F.lit(None).cast("int").alias("y"))
    pool = in_order(others.mapInPandas(scan, schema).toPandas())
    both = lambda rows: [rows[TEXT_COLUMNS], metadata_view(rows)]
    return co_train(both(known), known["y"].to_numpy(float), both(pool))


def score_quality(docs: DataFrame, model: CoTrained) -> DataFrame:
    """(doc_id, held_out, score, kept) of every row: the chance of good quality, from the whole text and its metadata.

    ``kept`` is true from a score of 0.5. Null and empty texts count as texts
    without words, null metadata as unknown. Rows keep their number.
    """

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[["doc_id", "held_out"]].assign(score=model.score([_viewed(batch), metadata_view(batch)]))

    marked = _inputs(docs, held_out(F.col("doc_id")).alias("held_out"))
    return marked.mapInPandas(scan, "doc_id bigint, held_out boolean, score double").withColumn("kept", F.col("score") >= 0.5)


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents that the classifier rejects; same columns."""
    model = train(docs, labels)

    @F.pandas_udf("boolean")
    def good(text: pd.Series, lang: pd.Series, source: pd.Series, n_chars: pd.Series) -> pd.Series:
        rows = pd.DataFrame({"text": text, "lang": lang, "source": source, "n_chars": n_chars})
        return pd.Series(model.score([_viewed(rows), metadata_view(rows)]) >= 0.5)

    name = unused_name(docs, "good")
    columns = [docs["text"].cast("binary"), docs["lang"].cast("string"), docs["source"].cast("string"), docs["n_chars"].cast("double")]
    return docs.withColumn(name, good(*columns)).where(F.col(name)).drop(name)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of the whole ``documents`` table, learned from the ``labels`` table."""
    docs = documents(spark, folder)
    return score_quality(docs, train(docs, read_table(spark, folder, "labels")))
