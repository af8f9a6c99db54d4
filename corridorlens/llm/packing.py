"""Packing tokenized documents into as few training sequences as possible."""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corridorlens.llm.bpe import byte_letters
from corridorlens.llm.common import broadcast_if_small, by_size, documents
from corridorlens.plans.common import materialize

#: Tokens that a sequence holds.
CAPACITY = 4096

#: The id that follows every document.
END = 1

#: Characters of words whose ids a task remembers.
REMEMBERED = 1 << 23

#: New words given to the tokenizer at a time.
TOGETHER = 4096

#: Latin letters (without the capital I with a dot, which has two in lower case), and ASCII marks that may follow.
#: The tokenizer only lower-cases such words, and gives the marks ids of their own (an apostrophe may be part of an ending).
PLAIN = re.compile(r"([A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u012F\u0131-\u024F]+)([!-&(-/:-@\[-`{-~]*)")


class WordEncoder:
    """Ids of texts under a tokenizer that drops white space and never merges across it, so words are encoded once."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.letters = {byte: letter for letter, byte in byte_letters().items()}
        self.known: dict[str, bytes] = {"": b""}
        self.held = 0

    def _learn(self, words: list[str]) -> None:
        """Remember the ids of new words; those of Latin letters go straight to the tokenizer's merges."""
        known, merges, letters, others = self.known, self.tokenizer.model, self.letters, []
        for word in words:
            self.held += len(word) + 8
            if plain := PLAIN.fullmatch(word):
                body, marks = plain[1].lower(), plain[2]
                if marks not in known:
                    known[marks] = array("I", self.tokenizer.encode(marks, add_special_tokens=False).ids).tobytes()
                if body not in known:
                    shown = body if body.isascii() else body.encode().decode("latin-1").translate(letters)
                    known[body] = array("I", [token.id for token in merges.tokenize(shown)]).tobytes()
                known[word] = known[body] + known[marks]
            else:
                others.append(word)
        for word, found in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False)):
            known[word] = array("I", found.ids).tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        if self.held > REMEMBERED:
            self.known, self.held = {"": b""}, 0
        words = [text.replace("\n", " ").split(" ") for text in texts]
        new = list(set(chain.from_iterable(words)).difference(self.known))
        for at in range(0, len(new), TOGETHER):
            self._learn(new[at : at + TOGETHER])
        return [b"".join(map(self.known.__getitem__, own)) for own in words]


def numbered(lengths: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """Each piece's number among those of its length, going on from the counts ``seen``, which are brought up to date."""
    order = np.argsort(lengths, kind="stable")
    run = lengths[order]
    out = np.empty(len(lengths), np.int64)
    out[order] = np.arange(len(run)) - np.searchsorted(run, run) + seen[run]
    seen += np.bincount(lengths, minlength=len(seen))
    return out


def token_pieces(spark: SparkSession, docs: DataFrame, tokenizer_file: str, capacity: int, with_ids: bool) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32, task, nth), and ``ids`` if wanted: every document cut into pieces of ``capacity`` tokens.

    ``nth`` numbers the pieces of one length within a task.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        encoder, seen, task = WordEncoder(definition.value), np.zeros(capacity + 1, np.int64), TaskContext.get().partitionId()
        end = np.array([END], "<u4").tobytes()
        for batch in chain.from_iterable(by_size([b], "text") for b in batches):
            ids = [found + end for found in encoder.encode([text or "" for text in batch["text"]])]
            cut = [(i, at // 4, tokens[at : at + 4 * capacity]) for i, tokens in enumerate(ids) for at in range(0, len(tokens), 4 * capacity)]
            of, start, parts = zip(*cut) if cut else ((), (), ())
            length = np.fromiter(map(len, parts), np.int64, len(parts)) // 4
            out = pd.DataFrame({"doc_id": batch["doc_id"].iloc[list(of)].array, "start": np.array(start, np.int64), "length": length})
            out = out.assign(piece=out["start"] // capacity, ids_crc32=np.fromiter(map(zlib.crc32, parts), np.int64, len(parts)))
            out = out.assign(task=task, nth=numbered(length, seen))
            yield out.assign(ids=[np.frombuffer(p, "<i4") for p in parts]) if with_ids else out

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, task bigint, nth bigint"
    return docs.select("doc_id", "text").mapInPandas(scan, schema + ", ids array<int>" * with_ids)


class Unpacked:
    """How many pieces of each length are still to be packed, with a bit for every length that has any."""

    def __init__(self, counts: list[int]):
        self.counts, self.top = counts, len(counts)
        self.lengths = sum(1 << n for n, count in enumerate(counts) if count)
        self.mirrored = sum(1 << self.top - n for n, count in enumerate(counts) if count)

    def take(self, length: int, count: int) -> None:
        """Take pieces out (or put them back, for a negative count)."""
        had = self.counts[length] > 0
        self.counts[length] -= count
        if had != (self.counts[length] > 0):
            self.lengths ^= 1 << length
            self.mirrored ^= 1 << self.top - length

    def longest(self, room: int) -> int:
        """The greatest length within ``room`` (0: none)."""
        return max(0, (self.lengths & ((2 << room) - 1)).bit_length() - 1)

    def best_two(self, room: int, more_than: int) -> tuple[int, int] | None:
        """Two pieces that together fill ``room`` best, and by more than ``more_than``."""
        for total in range(room, more_than, -1):
            pairs = self.lengths & (self.mirrored >> self.top - total)  # lengths whose rest to ``total`` is there too
            if total % 2 == 0 and self.counts[total // 2] == 1:
                pairs &= ~(1 << total // 2)
            if pairs:
                longer = pairs.bit_length() - 1
                return longer, total - longer
        return None


def best_two_fit(counts: np.ndarray, capacity: int) -> pd.DataFrame:
    """(length, first, copies, sequence, offset): where the pieces of each length go, given how many there are.

    A sequence is filled with the longest piece that fits, again and again. Then its
    shortest piece gives way to two others if these fill the room better. (In the
    rare case that such exchanges cost a sequence in the end, none is made.) A row
    stands for the pieces of ``length`` from number ``first`` on, up to the next row's:
    ``copies`` of them go to each of the sequences from ``sequence`` on, side by side from
    ``offset`` on. The number of rows depends on the capacity, not on the number of
    documents.
    """
    _, rows = min((_fill(counts, capacity, exchange) for exchange in (True, False)), key=lambda made: made[0])
    return pd.DataFrame(rows, columns=["length", "first", "copies", "sequence", "offset"], dtype="int64").sort_values(["length", "first"])


def _fill(counts: np.ndarray, capacity: int, exchange: bool) -> tuple[int, list[tuple]]:
    """The number of sequences and the rows of ``best_two_fit``. A sequence is made as often as pieces for it last."""
    left, used, rows, sequence = Unpacked([int(n) for n in counts]), [0] * len(counts), [], 0
    while left.lengths:
        held, room = {}, capacity
        while length := left.longest(room):
            held[length] = min(left.counts[length], room // length)
            left.take(length, held[length])
            room -= length * held[length]
        shortest = min(held)
        if exchange and room and (two := left.best_two(room + shortest, shortest)):
            left.take(shortest, -1)
            held[shortest] -= 1
            for length in two:
                left.take(length, 1)
                held[length] = held.get(length, 0) + 1
        held = {length: copies for length, copies in held.items() if copies}
        again = min(left.counts[length] // copies for length, copies in held.items())
        offset = 0
        for length, copies in held.items():
            left.take(length, again * copies)
            rows.append((length, used[length], copies, sequence, offset))
            used[length] += (again + 1) * copies
            offset += length * copies
        sequence += again + 1
    return sequence, rows


def pack(spark: SparkSession, docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, with_ids: bool = True) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32, sequence_id, offset), and ``ids``: every document's place in the sequences.

    A document's ids end with ``END``; only documents longer than ``capacity`` are cut.
    The plan is made from the number of pieces of each length, so at most ``capacity``
    numbers come to the program. Each piece then finds its place by its length and
    its number among those of that length. Null and empty texts are an ``END`` alone;
    repeated rows are packed one by one; other columns are ignored; an empty table
    gives no rows.
    """
    pieces = materialize(spark, token_pieces(spark, docs, tokenizer_file, capacity, with_ids), "pieces")
    by_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    by_task = materialize(spark, by_task.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))), "lengths")
    sums, counts = by_task.groupBy("length").agg(F.sum("n").alias("n")).toPandas(), np.zeros(capacity + 1, np.int64)
    counts[sums["length"]] = sums["n"]
    plan = spark.sparkContext.broadcast(best_two_fit(counts, capacity).to_numpy())
    columns = [c for c in pieces.columns if c not in ("task", "nth")]

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        length, first, copies, sequence, offset = plan.value.T
        keys = (length << 48) + first
        for batch in batches:
            nth = batch["nth"] + batch["before"]
            row = np.searchsorted(keys, (batch["length"].to_numpy() << 48) + nth.to_numpy(), "right") - 1
            turn, beside = np.divmod(nth - first[row], copies[row])
            yield batch[columns].assign(sequence_id=sequence[row] + turn, offset=offset[row] + beside * length[row])

    numbers = broadcast_if_small(by_task.drop("n"), 24)
    schema = f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in pieces.select(columns).schema)}, sequence_id bigint, offset bigint"
    return pieces.join(numbers, ["length", "task"]).mapInPandas(place, schema)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Places of the whole ``documents`` table in packed sequences."""
    return pack(spark, documents(spark, folder), default_tokenizer(), with_ids=False)
