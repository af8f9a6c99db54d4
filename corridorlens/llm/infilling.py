"""Fill-in-the-middle training texts: whole lines from the middle of a document moved to its end."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corridorlens.llm.common import by_size, documents
from corridorlens.llm.rank_index import RankIndex

#: What stands before prefix, suffix and middle.
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"

#: Of a hundred documents, how many are rearranged, and how many of those start with the suffix.
PERCENT = 100
SUFFIX_FIRST_PERCENT = 50
SEED = 7


def line_starts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(offsets, first, count): where lines start in the joined texts, its end included; each text's first line and number of lines.

    A line ends after its line break, the last one maybe without.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    ends = np.cumsum([0, *map(len, texts)])
    offsets = np.union1d(np.flatnonzero(data == 0x0A) + 1, ends)
    first = np.searchsorted(offsets, ends)
    return offsets, first[:-1], np.diff(first)


def _draws(doc_ids: pd.Series) -> np.ndarray:
    """Four numbers below 2**32 for each document, from a hash of its id."""
    names = ("" if pd.isna(i) else str(int(i)) for i in doc_ids)
    digests = b"".join(hashlib.sha256(f"{SEED}:{name}".encode()).digest()[:16] for name in names)
    return np.frombuffer(digests, ">u4").reshape(-1, 4).astype(np.int64)


def _characters(text: bytes) -> int:
    """Code points of a text in UTF-8: bytes that continue none."""
    return int(np.count_nonzero(np.frombuffer(text, np.int8) >= -64))


def _rearranged(batch: pd.DataFrame, percent: int, suffix_first: int) -> pd.DataFrame:
    texts = [t or b"" for t in batch["text"]]
    offsets, first, count = line_starts(texts)
    index, draws = RankIndex(offsets), _draws(batch["doc_id"])
    start = index.at(first)
    cuts = np.sort(draws[:, :2] % (count[:, None] + 1), axis=1)
    after_prefix, after_middle = (index.at(first + cuts[:, i]) - start for i in (0, 1))
    rows = []
    for text, a, b, draw in zip(texts, after_prefix.tolist(), after_middle.tolist(), draws.tolist()):
        if not text or draw[2] % 100 >= percent or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
            rows.append(("plain", None, None, text))
            continue
        prefix, middle, suffix = PREFIX + text[:a], MIDDLE + text[a:b], SUFFIX + text[b:]
        form, parts = ("spm", (suffix, prefix, middle)) if draw[3] % 100 < suffix_first else ("psm", (prefix, suffix, middle))
        rows.append((form, _characters(text[:a]), _characters(text[a:b]), b"".join(parts)))
    out = pd.DataFrame(rows, columns=["form", "prefix_chars", "middle_chars", "output"], index=batch.index)
    out[["prefix_chars", "middle_chars"]] = out[["prefix_chars", "middle_chars"]].astype("Int64")
    return out.assign(doc_id=batch["doc_id"], n=count)


def fill_in_middle(docs: DataFrame, percent: int = PERCENT, suffix_first: int = SUFFIX_FIRST_PERCENT) -> DataFrame:
    """(doc_id, n, form, prefix_chars, middle_chars, output) of every row: its number of lines and rearranged text.

    Two cuts between lines, drawn by a hash of doc_id, divide a text. ``form`` tells
    the order: ``psm`` (prefix, suffix, middle), ``spm`` (suffix first) or ``plain``
    for texts left as they are: empty ones, null ones (which become empty) and
    those that hold a mark themselves. A null id counts as empty; repeated rows come
    out alike; other columns are ignored; an empty table gives no rows.
    """

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in chain.from_iterable(by_size([b], "text") for b in batches):
            yield _rearranged(batch, percent, suffix_first)

    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    schema = "doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint, output binary"
    return texts.mapInPandas(scan, schema).withColumn("output", F.col("output").cast("string"))


def restored(output: Column, form: Column) -> Column:
    """The document that a rearranged text was made of."""
    suffix_last = F.regexp_replace(output, "(?s)^<P>(.*)<S>(.*)<M>(.*)", "$1$3$2")
    suffix_first = F.regexp_replace(output, "(?s)^<S>(.*)<P>(.*)<M>(.*)", "$2$3$1")
    return F.when(form == "psm", suffix_last).when(form == "spm", suffix_first).otherwise(output)


def document_infills(spark: SparkSession, folder: str) -> DataFrame:
    """Cuts of the whole ``documents`` table, with digests of the rearranged and the restored texts."""
    found = fill_in_middle(documents(spark, folder))
    digests = F.sha2("output", 256).alias("output_sha256"), F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256")
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)
