"""Resampling documents towards a target collection: hashed word n-grams, importance weights, a draw without replacement."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corridorlens.llm.common import by_size, documents, unused_name
from corridorlens.llm.span_crc import span_crcs
from corridorlens.plans.common import materialize
from corridorlens.sources.tables import read_table

#: Features are runs of one to this many words.
MAX_WORDS = 3
BUCKETS = 10000

#: Documents with fewer words are never drawn.
LEAST_WORDS = 20
PERCENT = 5
SEED = 42

#: Letters of words in lower case; every other byte becomes a space. Words hold digits, letters and all beyond ASCII.
FOLDED = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def feature_buckets(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(bucket, text, words): the bucket and text index of every feature, and the number of words of every text."""
    words = [(text or b"").translate(FOLDED).split() for text in texts]
    count = np.fromiter(map(len, words), np.int64, len(words))
    if not count.any():
        return np.zeros(0, np.int64), np.zeros(0, np.int64), count
    data = np.frombuffer(b" ".join(chain.from_iterable(words)), np.uint8)
    gaps = np.flatnonzero(data == 0x20)
    starts, ends, of = np.append(0, gaps + 1), np.append(gaps, len(data)), np.repeat(np.arange(len(words)), count)
    buckets, owners = [], []
    for more in range(MAX_WORDS):
        whole = np.flatnonzero(of[: len(of) - more] == of[more:])
        buckets.append(span_crcs(data, starts[whole], ends[whole + more]) % BUCKETS)
        owners.append(of[whole])
    return np.concatenate(buckets).astype(np.int64), np.concatenate(owners), count


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many features of all texts (column ``text``) fall into each bucket.

    Every task sums its own counts first; ``BUCKETS`` numbers come to the program,
    whatever the size of the table.
    """

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in chain.from_iterable(by_size([b], "text") for b in batches):
            counts += np.bincount(feature_buckets(batch["text"].tolist())[0], minlength=BUCKETS)
        found = np.flatnonzero(counts)
        yield pd.DataFrame({"bucket": found, "n": counts[found]})

    found = texts.select(F.col("text").cast("binary").alias("text")).mapInPandas(scan, "bucket bigint, n bigint")
    sums, out = found.groupBy("bucket").agg(F.sum("n").alias("n")).toPandas(), np.zeros(BUCKETS, np.int64)
    out[sums["bucket"]] = sums["n"]
    return out


def bucket_gains(raw: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths by which a feature of each bucket is likelier in the target, as a logarithm, cut to whole numbers."""
    raw_total, target_total = float(raw.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1) * raw_total / ((s + 1) * target_total))) for s, t in zip(raw.tolist(), target.tolist())])


def luck(doc_id: Column) -> Column:
    """A document's own Gumbel noise in thousandths; adding it to the weights makes the best ones a weighted draw."""
    digest = F.sha2(F.concat(F.lit(f"{SEED}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    h = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / F.lit(4294967296.0))))


def weigh(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """(doc_id, text_hash, n_features, n_words, weight, score) of every row."""

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in chain.from_iterable(by_size([b], "text") for b in batches):
            bucket, of, words = feature_buckets(batch["text"].tolist())
            weight = np.bincount(of, gains[bucket], len(batch)).astype(np.int64)  # exact: sums stay below 2**53
            yield batch[["doc_id", "text_hash"]].assign(n_features=np.bincount(of, minlength=len(batch)), n_words=words, weight=weight)

    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.col("text").cast("binary").alias("text"))
    weighed = texts.mapInPandas(scan, "doc_id bigint, text_hash bigint, n_features bigint, n_words bigint, weight bigint")
    return weighed.withColumn("score", F.col("weight") + luck(F.col("doc_id")))


def ranked_draw(spark: SparkSession, scored: DataFrame, percent: int) -> DataFrame:
    """``scored`` with ``rank``: 1, 2, 3, ... for the best ``percent`` of the documents long enough, else null.

    Rows are dealt out by ranges of the order, so that no task sorts them all; a
    row's rank is its place in its range plus the sizes of the ranges before,
    of which there are as many as tasks.
    """
    stored = materialize(spark, scored, "scored").withColumn("row", F.monotonically_increasing_id())
    order = [F.desc("long_enough"), F.desc("score"), F.asc_nulls_last("doc_id"), F.asc("row")]
    dealt = stored.withColumn("long_enough", F.col("n_words") >= LEAST_WORDS).repartitionByRange(*order).sortWithinPartitions(*order)
    placed = materialize(spark, dealt.withColumn("place", F.monotonically_increasing_id()), "ranges")
    placed = placed.withColumn("range", F.shiftright("place", 33))
    sizes = placed.groupBy("range").agg(F.count("*").alias("n"), F.count_if("long_enough").alias("able")).select(F.collect_list(F.struct("range", "n", "able")))
    before, able, starts = 0, 0, []
    for r in sorted(sizes.first()[0]):
        starts.append((r["range"], before))
        before, able = before + r["n"], able + r["able"]
    offsets = spark.createDataFrame(starts, "range bigint, before bigint")
    place = F.col("before") + F.col("place").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    ranked = placed.join(F.broadcast(offsets), "range").withColumn("rank", F.when(place <= able * percent // 100, place))
    return ranked.select(*scored.columns, "rank")


def importance_draw(spark: SparkSession, docs: DataFrame, target: DataFrame, percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_features, weight, score, rank, n_words, text_hash) of every row of ``docs``.

    A feature weighs by how much likelier its bucket is in the texts of ``target``
    than in ``docs``; the documents with the highest sums of weights and noise are
    drawn. Null and empty texts have no features and weigh 0; repeated rows are
    ranked one after the other; a null id counts as empty and comes last among
    equals. Other columns are ignored; an empty table gives no rows.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    ranked = ranked_draw(spark, weigh(docs, gains), percent)
    return ranked.select("doc_id", "n_features", "weight", "score", "rank", "n_words", "text_hash")


def resample(spark: SparkSession, docs: DataFrame, target: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The drawn documents; same columns as ``docs``. Rows that repeat are drawn together."""
    drawn = importance_draw(spark, docs, target, percent).where("rank is not null")
    drawn = drawn.select(F.col("doc_id").alias("drawn_id"), F.col("text_hash").alias("drawn_hash"))
    mark = unused_name(docs, "text_hash")
    hashed = docs.withColumn(mark, F.xxhash64("text"))
    same = hashed["doc_id"].eqNullSafe(drawn["drawn_id"]) & (hashed[mark] == drawn["drawn_hash"])
    return hashed.join(drawn, same, "left_semi").drop(mark)


def document_importance(spark: SparkSession, folder: str) -> DataFrame:
    """The whole ``documents`` table drawn towards the texts of ``benchmark``."""
    return importance_draw(spark, documents(spark, folder), read_table(spark, folder, "benchmark")).drop("text_hash")
