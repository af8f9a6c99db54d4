"""Scoring texts with a language model learned from the corpus and spread over the cluster.

Neither the words nor the word pairs of a large corpus fit one machine. So texts are
turned into blocks of word numbers once, and the blocks ask for what they need: each
word, then each pair, is asked for once a block, packed with others for the same shard. A
shard adds up the training counts of all blocks for its words or pairs and answers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corridorlens.llm.common import documents, in_sample
from corridorlens.llm.elias_fano import PairTrie
from corridorlens.plans.common import materialize

#: Tokens in a block, and tokens of the corpus for each shard.
BLOCK = 1 << 21
SHARD = 1 << 21

#: A pair's chance is its count over its context's plus this much of the single word's chance.
PRIOR = 20.0

#: Contexts that make up this share of all tokens are spread over the shards by their successors.
HOT = 1 / 1024

#: The mark at the end of a text, which is also what stands before its first word; no word is empty.
END = b""


def pack(values: np.ndarray) -> bytes:
    """Whole numbers as compressed planes of bytes."""
    planes = np.ascontiguousarray(values, "<i8").view(np.uint8).reshape(-1, 8).T
    return zstandard.compress(planes.tobytes(), 1)


def unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view("<i8")[:, 0]


BLOCK_SCHEMA = "block bigint, doc_ids array<bigint>, held_out binary, sizes binary, tokens binary, words binary, counts binary"


def encode_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Blocks of texts: for each token the number of its word in the block; words in order of their hashes, with training counts."""
    context = TaskContext.get()
    number = context.partitionId() << 32 if context else 0
    ids, held, texts, size = [], [], [], 0
    for batch in batches:
        for doc_id, out, text in zip(batch["doc_id"].astype(object), batch["held_out"], batch["text"]):
            words = (text or b"").lower().split()
            ids.append(None if pd.isna(doc_id) else int(doc_id))
            held.append(bool(out))
            texts.append(words)
            size += len(words) + 1
            if size >= BLOCK:
                yield _block(number, ids, held, texts)
                number, ids, held, texts, size = number + 1, [], [], [], 0
    if ids:
        yield _block(number, ids, held, texts)


def _block(number: int, ids: list, held: list[bool], texts: list[list[bytes]]) -> pd.DataFrame:
    seen: dict[bytes, int] = {}
    sizes = np.array([len(words) + 1 for words in texts])
    tokens = np.fromiter((seen.setdefault(w, len(seen)) for words in texts for w in (*words, END)), np.int64, sizes.sum())
    hashes = np.fromiter((xxhash.xxh64_intdigest(w) >> 1 for w in seen), np.int64, len(seen))
    order = np.argsort(hashes)
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    tokens = rank[tokens]
    learned = np.repeat(~np.array(held), sizes)
    counts = np.bincount(tokens[learned], minlength=len(order))
    packed = [pack(x) for x in (np.array(held), sizes, tokens, hashes[order], counts)]
    return pd.DataFrame([[number, ids, *packed]], columns=[c.split()[0] for c in BLOCK_SCHEMA.split(", ")])


ANSWER_SCHEMA = "block bigint, kind string, shard int, a binary, b binary, total bigint, kinds bigint"


def _runs(shard: np.ndarray) -> list[tuple[int, int, int]]:
    """(value, start, end) of each run of equal values."""
    starts = np.flatnonzero(np.diff(shard, prepend=-1)).tolist()
    return [(int(shard[a]), a, b) for a, b in zip(starts, [*starts[1:], len(shard)])]


def count_words(spark: SparkSession, blocks: DataFrame, shards: int) -> DataFrame:
    """For each block and shard the numbers (a) and training counts (b) of its words over the whole corpus."""

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block, words, counts in zip(batch["block"], map(unpack, batch["words"]), map(unpack, batch["counts"])):
                runs = _runs((words.astype(float) * (shards / 2.0**63)).astype(int).clip(0, shards - 1))
                yield pd.DataFrame([(s, block, pack(words[a:b]), pack(counts[a:b])) for s, a, b in runs], columns=["shard", "block", "a", "b"])

    def answer(asked: pd.DataFrame) -> pd.DataFrame:
        words = [unpack(a) for a in asked["a"]]
        known, place = np.unique(np.concatenate(words), return_inverse=True)
        counts = np.bincount(place, np.concatenate([unpack(b) for b in asked["b"]]), len(known)).astype(np.int64)
        shard, ends = int(asked["shard"].iloc[0]), np.cumsum([len(w) for w in words])
        parts = np.split(place, ends[:-1])
        out = asked[["block"]].assign(kind="words", shard=shard, a=[pack(p * shards + shard) for p in parts], b=[pack(counts[p]) for p in parts])
        first = np.arange(len(out)) == 0
        return out.assign(total=first * counts.sum(), kinds=first * np.count_nonzero(counts))

    asked = blocks.select("block", "words", "counts").mapInPandas(ask, "shard int, block bigint, a binary, b binary")
    return materialize(spark, asked.groupBy("shard").applyInPandas(answer, ANSWER_SCHEMA), "words")


class Pairs:
    """The different word pairs of a block, in the order in which it asks for them."""

    def __init__(self, block: pd.Series, answers: pd.DataFrame, shards: int, total: int):
        words = answers[answers["kind"] == "words"].sort_values("shard")
        self.ids = np.concatenate([unpack(a) for a in words["a"]])
        self.counts = np.concatenate([unpack(b) for b in words["b"]])
        self.tokens, self.sizes, held = (unpack(block[c]) for c in ("tokens", "sizes", "held_out"))
        self.held_out = held.astype(bool)
        ends = np.cumsum(self.sizes)
        before = np.append(0, self.tokens[:-1])
        before[ends - self.sizes] = self.tokens[ends - 1]  # a text's last token is the end mark
        keys, self.place = np.unique(before * len(self.ids) + self.tokens, return_inverse=True)
        self.v, self.w = keys // len(self.ids), keys % len(self.ids)
        learned = np.repeat(~self.held_out, self.sizes)
        self.seen = np.bincount(self.place[learned], minlength=len(keys))
        spread = np.where(self.counts[self.v] > HOT * total, self.ids[self.w], 0)
        shard = ((self.ids[self.v] * 2654435761 + spread * 40503) >> 7) % shards
        self.order = np.argsort(shard, kind="stable")
        self.runs = _runs(shard[self.order])


def to_code(chance: np.ndarray) -> np.ndarray:
    """Chances from 1e-8 to 1 as 1 to 255, evenly spaced in the logarithm."""
    return (255 + np.round(254 / 8 * np.log10(np.maximum(chance, 1e-8)))).astype(np.uint8)


def from_code(code: np.ndarray) -> np.ndarray:
    return np.where(code > 0, 10.0 ** ((code.astype(float) - 255) * 8 / 254), 0.0)


def count_pairs(spark: SparkSession, blocks: DataFrame, words: DataFrame, shards: int, total: int) -> DataFrame:
    """For each block and shard the coded chances (a) of its pairs, answered by a trie of the shard's pairs."""

    def ask(block: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        p = Pairs(block.iloc[0], answers, shards, total)
        rows = []
        for shard, a, b in p.runs:
            of = p.order[a:b]
            rows.append((shard, block["block"].iloc[0], pack(p.ids[p.v[of]]), pack(p.ids[p.w[of]]), pack(p.seen[of]), pack(p.counts[p.v[of]])))
        return pd.DataFrame(rows, columns=["shard", "block", "v", "w", "seen", "context"])

    def answer(asked: pd.DataFrame) -> pd.DataFrame:
        v, w, seen, context = (np.concatenate([unpack(x) for x in asked[c]]) for c in ("v", "w", "seen", "context"))
        lengths = [len(unpack(x)) for x in asked["v"]]
        learned = np.flatnonzero(seen)
        learned = learned[np.lexsort((w[learned], v[learned]))]
        v1, w1 = v[learned], w[learned]
        first = np.flatnonzero((np.diff(v1, prepend=-1) != 0) | (np.diff(w1, prepend=-1) != 0))
        counts = np.add.reduceat(seen[learned], first) if len(first) else first
        trie = PairTrie(v1[first], w1[first], to_code(counts / (context[learned][first] + PRIOR)))
        codes = np.split(trie.look_up(v, w), np.cumsum(lengths)[:-1])
        out = asked[["block"]].assign(kind="pairs", shard=asked["shard"].iloc[0], a=[zstandard.compress(c.tobytes(), 1) for c in codes])
        return out.assign(b=None, total=0, kinds=0)

    schema = "shard int, block bigint, v binary, w binary, seen binary, context binary"
    asked = blocks.select("block", "tokens", "sizes", "held_out").groupBy("block").cogroup(words.groupBy("block")).applyInPandas(ask, schema)
    return materialize(spark, asked.groupBy("shard").applyInPandas(answer, ANSWER_SCHEMA), "pairs")


def score_texts(spark: SparkSession, docs: DataFrame, held_out=None) -> DataFrame:
    """(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score) of every row, from whole texts.

    The model learns from all rows but those held out (by default one in five, by crc32
    of the id). Tokens are the words, A-Z lower-cased, and an end mark; so a null or
    empty text has one token. ``base_score`` is the log10 chance of the tokens one by one,
    ``score`` that of each after the one before. Rows keep their number; other
    columns are ignored; an empty table gives no rows.
    """
    held_out = in_sample(F.col("doc_id"), 5, 1) if held_out is None else held_out
    texts = docs.select("doc_id", held_out.alias("held_out"), F.col("text").cast("binary").alias("text"))
    blocks = materialize(spark, texts.mapInPandas(encode_blocks, BLOCK_SCHEMA), "blocks")
    shards = max(spark.sparkContext.defaultParallelism, blocks.count() * BLOCK // SHARD)
    words = count_words(spark, blocks, shards)
    total, kinds = words.agg(F.coalesce(F.sum("total"), F.lit(0)), F.coalesce(F.sum("kinds"), F.lit(0))).first()
    pairs = count_pairs(spark, blocks, words, shards, total)

    def finish(block: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        p = Pairs(block.iloc[0], answers, shards, total)
        codes = np.empty(len(p.order), np.uint8)
        given = answers[answers["kind"] == "pairs"].sort_values("shard")["a"]
        codes[p.order] = np.frombuffer(b"".join(map(zstandard.decompress, given)), np.uint8)
        single = (p.counts + 0.5) / (total + 0.5 * (kinds + 1))
        context = p.counts[p.v]
        chance = from_code(codes) + PRIOR / (context + PRIOR) * single[p.w]
        starts = np.cumsum(p.sizes) - p.sizes
        out = pd.DataFrame({"doc_id": pd.array(list(block["doc_ids"].iloc[0]), "Int64"), "held_out": p.held_out, "n_tokens": p.sizes})
        out["n_known"] = np.add.reduceat((p.counts > 0)[p.tokens].astype(np.int64), starts)
        out["train_tokens"] = total
        out["base_score"] = np.add.reduceat(np.log10(single)[p.tokens], starts)
        return out.assign(score=np.add.reduceat(np.log10(np.minimum(chance, 1.0))[p.place], starts))

    schema = "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    asked = blocks.select("block", "doc_ids", "tokens", "sizes", "held_out").groupBy("block")
    return asked.cogroup(words.unionByName(pairs).groupBy("block")).applyInPandas(finish, schema)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of the whole ``documents`` table."""
    return score_texts(spark, documents(spark, folder))
