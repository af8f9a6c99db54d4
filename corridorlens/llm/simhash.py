"""Near-duplicate documents by SimHash fingerprints of word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corridorlens.llm.common import documents, unused_name
from corridorlens.llm.components import connected_components
from corridorlens.llm.hamming import close_links
from corridorlens.plans.common import materialize

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42


def majority_bits(hashes: np.ndarray) -> int:
    """The 64-bit value whose bits are set in more than half of ``hashes``, as a signed number."""
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[at : at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's lower-cased word shingles, repeats counted; 0 for a text without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    n = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    shingles = map(b" ".join, zip(*(words[i:] for i in range(n))))
    return majority_bits(np.fromiter((digest(s, SEED) for s in shingles), np.uint64, len(words) - n + 1))


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, text_hash, fingerprint) of every row of ``docs``, from whole texts."""

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[["doc_id", "text_hash"]].assign(fingerprint=[fingerprint(t, shingle_words) for t in batch["text"]])

    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.col("text").cast("binary").alias("text"))
    return texts.mapInPandas(scan, "doc_id bigint, text_hash bigint, fingerprint bigint")


def near_duplicates(spark: SparkSession, docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id, text_hash) of every row: linked documents share a component.

    Two documents are linked if their fingerprints differ in ``max_bits`` bits or
    fewer; a component holds all that are linked directly or through others, and
    its id is the smallest doc_id in it. Equal fingerprints are collapsed before
    the search, so copies cost nothing there. Null and empty texts have
    fingerprint 0 and are linked like any other; a repeated row comes back as
    often as it occurs; a component of documents without ids has a null id. Other
    columns are ignored; an empty table gives no rows.
    """
    marked = materialize(spark, fingerprints(docs, shingle_words), "fingerprints")
    distinct = materialize(spark, marked.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "distinct")
    links = close_links(distinct.select("fingerprint"), distinct.count(), max_bits)
    roots = connected_components(spark, links).withColumnRenamed("node", "fingerprint")
    rooted = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    named = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    return marked.join(rooted.join(named, "root").drop("least"), "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id", "text_hash", "root"
    )


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, the one with the smallest doc_id.

    A document without an id stays only where its whole group has none. Of
    repeated rows one stays.
    """
    found = near_duplicates(spark, docs, shingle_words, max_bits)
    best = found.groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")).alias("best"))
    keep = best.select(F.col("best.doc_id").alias("keep_id"), F.col("best.text_hash").alias("keep_hash"))
    mark = unused_name(docs, "text_hash")
    hashed = docs.withColumn(mark, F.xxhash64("text"))
    same = hashed["doc_id"].eqNullSafe(keep["keep_id"]) & (hashed[mark] == keep["keep_hash"])
    return hashed.join(keep, same, "left_semi").dropDuplicates(["doc_id", mark]).drop(mark)


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of the whole ``documents`` table."""
    return near_duplicates(spark, documents(spark, folder))
