"""Quality rules: counts of a text's words, lines and repeats, and bands for its n-gram perplexity."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corridorlens.llm.common import WORD, broadcast_if_small, documents
from corridorlens.llm.lm_scoring import pack, unpack
from corridorlens.plans.common import materialize

#: Base rules: a text needs this many words, and at most this percentage of them in repeated windows of three.
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

SYMBOLS = "#*$%&|<>"

#: Words in a block of texts that is worked on at once.
BLOCK = 1 << 21

#: Texts may be this many interquartile ranges less or more surprising than the quartiles of their language.
BELOW = 3.0
ABOVE = 3.0


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also where ``use`` refers to it for every element of an array."""
    return F.transform(F.array(value), use)[0]


def repeated_window_words(words: Column) -> Column:
    """How many words stand in a window of three that occurs twice or more in the same text.

    Windows are hashed and their hashes sorted with the position in the low bits,
    so that equal ones lie side by side; then every start of a repeated window covers
    three words, or as many as there are up to the next start.
    """

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(starts, i + 1) - p, F.lit(3))))
        return F.aggregate(steps, F.lit(0).cast("bigint"), lambda a, b: a + b)

    def repeated(hashes: Column) -> Column:
        # As many low bits as the largest position has.
        low = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.length(F.bin(F.size(hashes)))) - 1
        with_place = F.sort_array(F.transform(hashes, lambda h, i: h.bitwiseAND(F.bitwise_not(low)).bitwiseOR(i.cast("bigint"))))

        def starts(ordered: Column) -> Column:
            full = lambda i: F.get(hashes, F.get(ordered, i).bitwiseAND(low).cast("int"))
            twice = lambda _, i: F.coalesce(full(i) == full(i + 1), F.lit(False)) | F.coalesce(full(i) == full(i - 1), F.lit(False))
            return F.sort_array(F.transform(F.filter(ordered, twice), lambda x: x.bitwiseAND(low)))

        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("bigint")).otherwise(
            let(with_place, lambda ordered: let(starts(ordered), covered))
        )

    windows = F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))
    return F.when(F.size(words) < 3, F.lit(0).cast("bigint")).otherwise(let(windows, repeated))


def base_counts(text: Column) -> dict[str, Column]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of a text (null: all 0)."""
    text = F.coalesce(text, F.lit(""))
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, " \t\x0b\x0c\r", "")) > 0)
    return {
        "n_words": F.size(words).cast("bigint"),
        "word_chars": F.length(F.translate(text, " \t\n\x0b\x0c\r", "")).cast("bigint"),
        "n_symbols": (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("bigint"),
        "n_dup_lines": let(lines, lambda ls: F.size(ls) - F.size(F.array_distinct(ls))).cast("bigint"),
        "n_repeat_words": let(words, repeated_window_words),
    }


def _word_hashes(docs: DataFrame) -> Column:
    """Hashes of a text's words, each with the language, so that every language has a model of its own."""
    words = F.regexp_extract_all(F.coalesce(F.col("text"), F.lit("")), F.lit(WORD), F.lit(0))
    return F.transform(words, lambda w: F.xxhash64(F.coalesce(F.col("lang"), F.lit("")), w))


BLOCK_SCHEMA = "block bigint, texts array<{texts}>, sizes binary, tokens binary, words binary"
ASKED_SCHEMA = "shard int, block bigint, hashes binary, counts binary"
ANSWER_SCHEMA = "kind string, shard int, block bigint, sums binary, times array<bigint>"


def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of texts, whose last column holds word hashes: for each word its number among the block's different ones."""
    context = TaskContext.get()
    number = context.partitionId() << 32 if context else 0
    held, size = [], 0
    for batch in batches:
        at = 0
        ends = np.cumsum(pc.list_value_length(batch.column("hashes")).to_numpy(zero_copy_only=False) + 1)
        while at < len(ends):
            done = ends[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(ends, done + BLOCK - size, "right")))
            held.append(batch.slice(at, end - at))
            size, at = size + int(ends[end - 1] - done), end
            if size >= BLOCK or at < len(ends):
                yield _block(number, held)
                number, held, size = number + 1, [], 0
    if held:
        yield _block(number, held)


def _block(number: int, held: list[pa.RecordBatch]) -> pa.RecordBatch:
    rows = pa.Table.from_batches(held).combine_chunks()
    hashes = rows.column("hashes").combine_chunks()
    texts = rows.drop_columns("hashes").to_struct_array().combine_chunks()
    words, tokens = np.unique(hashes.flatten().to_numpy().view(np.uint64) >> np.uint64(1), return_inverse=True)
    packed = (pack(pc.list_value_length(hashes).to_numpy()), pack(tokens), _pack_rising(words.view(np.int64)))
    columns = [pa.array([number]), pa.ListArray.from_arrays([0, len(texts)], texts), *[pa.array([x], pa.binary()) for x in packed]]
    return pa.RecordBatch.from_arrays(columns, ["block", "texts", "sizes", "tokens", "words"])


def _pack_rising(values: np.ndarray) -> bytes:
    return pack(np.diff(values, prepend=0))


def _unpack_rising(data: bytes) -> np.ndarray:
    return np.cumsum(unpack(data))


class BlockPairs:
    """The different pairs of neighbouring words in a block, in order of their hashes."""

    def __init__(self, block: pd.Series):
        self.sizes, tokens, self.words = unpack(block["sizes"]), unpack(block["tokens"]), _unpack_rising(block["words"])
        follows = np.ones(len(tokens), bool)
        follows[(np.cumsum(self.sizes) - self.sizes)[self.sizes > 0]] = False
        second = np.flatnonzero(follows)
        mixed = self.words.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        both = (mixed ^ mixed >> np.uint64(29))[tokens[second - 1]] + self.words.view(np.uint64)[tokens[second]]
        both = (both ^ both >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
        both = (both ^ both >> np.uint64(32)) >> np.uint64(1)
        hashes, first, self.place, self.count = np.unique(both, return_index=True, return_inverse=True, return_counts=True)
        self.hashes, self.v, self.w = hashes.view(np.int64), tokens[second - 1][first], tokens[second][first]

    def mean(self, values: np.ndarray) -> np.ndarray:
        """Mean over each text's pairs of the values given for the different ones; not a number for texts without pairs."""
        pairs = np.maximum(self.sizes - 1, 0)
        sums = np.bincount(np.repeat(np.arange(len(pairs)), pairs), values[self.place], len(pairs))
        return np.divide(sums, pairs, out=np.full(len(pairs), np.nan), where=pairs > 0)


def _ask(block: int, hashes: np.ndarray, counts: np.ndarray, shards: int) -> pd.DataFrame:
    """A block's counts (a row of them for each kind) for rising hashes, cut by shard."""
    shard = (hashes * (shards / 2.0**63)).astype(np.int64).clip(0, shards - 1)
    starts = np.flatnonzero(np.diff(shard, prepend=-1))
    cut = zip(starts.tolist(), [*starts[1:].tolist(), len(shard)])
    rows = [(int(shard[a]), block, _pack_rising(hashes[a:b]), pack(counts[:, a:b].ravel())) for a, b in cut]
    return pd.DataFrame(rows, columns=["shard", "block", "hashes", "counts"])


def _add_up(asked: DataFrame, kind: str) -> DataFrame:
    """The sums over all blocks of what each one asked for, and, in a last row, whether it was the first to ask.

    ``times`` tells for how many hashes the first sum is 1, 2, 3, 4 or more.
    """

    def answer(asked: pd.DataFrame) -> pd.DataFrame:
        hashes = [_unpack_rising(x) for x in asked["hashes"]]
        ends = np.cumsum([len(x) for x in hashes])[:-1]
        counts = np.concatenate([unpack(x).reshape(-1, len(h)) for x, h in zip(asked["counts"], hashes)], axis=1)
        different, first, place = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True)
        sums = np.stack([np.bincount(place, row, len(different)).astype(np.int64) for row in counts])
        given = np.concatenate([sums[:, place], np.zeros((1, len(place)), np.int64)])
        given[-1, first] = 1
        times = np.bincount(np.minimum(sums[0], 5), minlength=6)[1:]
        out = asked[["shard", "block"]].assign(kind=kind, sums=[pack(x.ravel()) for x in np.split(given, ends, axis=1)])
        return out.assign(times=[times if i == 0 else None for i in range(len(out))])[["kind", "shard", "block", "sums", "times"]]

    return asked.groupBy("shard").applyInPandas(answer, ANSWER_SCHEMA)


def _sums(answers: pd.DataFrame, kind: str, kinds: int) -> np.ndarray:
    """A block's answers, put together in the order of its hashes."""
    given = answers[answers["kind"] == kind].sort_values("shard")["sums"]
    return np.concatenate([np.zeros((kinds, 0), np.int64), *[unpack(x).reshape(kinds, -1) for x in given]], axis=1)


def surprises(spark: SparkSession, texts: DataFrame) -> DataFrame:
    """``texts`` with ``surprise`` and ``rarity`` instead of their word ``hashes``; both are null for texts without pairs.

    ``surprise`` is the mean of minus the log10 chance of each word after the one
    before it, by a word pair model with modified Kneser-Ney smoothing, counted over all texts.
    ``rarity`` is the same by the model's lower order: the share of all different
    pairs that end in the word. Every word and every pair counts, however rare.

    Such a model fits no single machine. So each block of texts asks for the
    counts of its different pairs, then of its different words, and shards add up what
    all blocks have.
    """
    held = texts.drop("hashes").schema.simpleString()
    blocks = materialize(spark, texts.mapInArrow(encode_blocks, BLOCK_SCHEMA.format(texts=held)), "text-blocks")
    shards = max(spark.sparkContext.defaultParallelism, blocks.count())
    coded = blocks.select("block", "sizes", "tokens", "words")

    def ask_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, block in batch.iterrows():
                p = BlockPairs(block)
                yield _ask(block["block"], p.hashes, p.count[None], shards)

    pairs = materialize(spark, _add_up(coded.mapInPandas(ask_pairs, ASKED_SCHEMA), "pairs"), "pair-counts")
    times = pairs.agg(*[F.coalesce(F.sum(F.get("times", F.lit(i))), F.lit(0)) for i in range(5)]).first()
    cuts, types = discounts(*times[:4]), max(1, sum(times))

    def ask_words(block: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        p, size = BlockPairs(block.iloc[0]), len(_unpack_rising(block["words"].iloc[0]))
        count, first = _sums(answers, "pairs", 2)
        v, w, often = p.v[first > 0], p.w[first > 0], np.minimum(count[first > 0], 3)
        counts = [np.bincount(p.v, p.count, size), *[np.bincount(v[often == i], minlength=size) for i in (1, 2, 3)], np.bincount(w, minlength=size)]
        return _ask(block["block"].iloc[0], p.words, np.stack(counts).astype(np.int64), shards)

    asked = coded.groupBy("block").cogroup(pairs.groupBy("block")).applyInPandas(ask_words, ASKED_SCHEMA)
    words = materialize(spark, _add_up(asked, "words"), "word-counts")

    def finish(block: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        p = BlockPairs(block.iloc[0])
        count, _ = _sums(answers, "pairs", 2)
        total, once, twice, more, follows, _ = _sums(answers, "words", 6)
        rest, lower = cuts[1] * once + cuts[2] * twice + cuts[3] * more, follows[p.w] / types
        chance = (count - cuts[np.minimum(count, 3)] + rest[p.v] * lower) / total[p.v]
        means = [p.mean(-np.log10(x)) for x in (chance, lower)]
        return pd.DataFrame([[block["block"].iloc[0], *means]], columns=["block", "surprise", "rarity"])

    answers = pairs.unionByName(words).groupBy("block")
    found = coded.groupBy("block").cogroup(answers).applyInPandas(finish, "block bigint, surprise array<double>, rarity array<double>")
    rows = blocks.select("block", "texts").join(found, "block").select(F.explode(F.arrays_zip("texts", "surprise", "rarity")).alias("x"))
    return rows.select("x.texts.*", *[F.nullif(f"x.{c}", F.lit(float("nan"))).alias(c) for c in ("surprise", "rarity")])


def discounts(n1: int, n2: int, n3: int, n4: int) -> np.ndarray:
    """What pairs seen 0, 1, 2, and 3 or more times leave to the lower order, from how many are seen 1 to 4 times."""
    y = n1 / (n1 + 2 * n2) if n1 else 0.0
    return np.array([0.0, *[max(0.0, min(i - (i + 1) * y * after / max(now, 1), float(i))) for i, now, after in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]])


def judge_texts(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Base counts, base_failed, perplexity and kept for every row of ``docs``, from whole texts.

    ``base_failed``: fewer than 50 words, or more than half of the words in repeated
    windows. ``kept`` is false then, and where the logarithm of the perplexity lies
    further above the quartiles of the text's language than ``ABOVE`` interquartile
    ranges, or that of its words alone further from them than ``BELOW`` or ``ABOVE``.
    A low perplexity of pairs rejects nothing, as near copies of a good text foretell it, too.
    A null text has no words; a null language is one of its own. Rows keep their number;
    other columns are ignored; an empty table gives no rows.
    """
    counts = base_counts(F.col("text"))
    tongue = F.xxhash64(F.coalesce("lang", F.lit(""))).alias("tongue")
    rows = docs.select("doc_id", tongue, *[c.alias(n) for n, c in counts.items()], _word_hashes(docs).alias("hashes"))
    scored = materialize(spark, surprises(spark, rows), "surprise")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    scored = scored.withColumn("base_failed", failed)
    quartiles = [F.percentile_approx(c, F.array(F.lit(0.25), F.lit(0.75)), F.lit(10000)).alias(f"{c}_q") for c in ("surprise", "rarity")]
    bands = scored.where(~failed).groupBy("tongue").agg(*quartiles)

    def bound(name: str, quartile: int, ranges: float) -> Column:
        q = F.col(f"{name}_q")
        return q[quartile] + ranges * (q[1] - q[0])

    within = (F.col("surprise") <= bound("surprise", 1, ABOVE)) & F.col("rarity").between(bound("rarity", 0, -BELOW), bound("rarity", 1, ABOVE))
    return scored.join(broadcast_if_small(bands, 64), "tongue", "left").select(
        "doc_id", *counts, "base_failed", (~F.col("base_failed") & F.coalesce(within, F.lit(True))).alias("kept"), F.pow(F.lit(10.0), "surprise").alias("perplexity")
    )


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Quality rules over the whole ``documents`` table."""
    return judge_texts(spark, documents(spark, folder))
