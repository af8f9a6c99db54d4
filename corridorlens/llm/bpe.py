"""Byte-level BPE: exact ids by dynamic programming over prefixes, and decoding."""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from tokenizers import pre_tokenizers

from corridorlens.llm.common import documents, slices_by_size

#: How byte-level BPE vocabularies of this family cut a text into pieces that merges never cross.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Letters from here on changed class between Unicode versions; the tokenizers library then says what is a letter.
VERSIONED = regex.compile(r"[\u0530-\U0010FFFF]")

#: Words, and pieces, whose ids a task remembers.
REMEMBERED = 1 << 17

#: In place of rank and halves, for a token that no merge made.
BYTE = (-1, -1, -1)

#: Stands for the token before the first; nothing merges with it.
NOTHING = -1


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in vocabulary files, mapped to the byte."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Borders(dict):
    """Whether BPE leaves two tokens side by side, merging nothing across their border, by the pair of ids.

    Worked out when first asked for. ``rank`` gives the rank of each merge by its two
    ids, ``halves`` the rank and halves of each merged id.
    """

    def __init__(self, rank: dict[tuple[int, int], int], halves: dict[int, tuple[int, int, int]]):
        super().__init__()
        self.rank, self.halves = rank, halves

    def __missing__(self, pair: tuple[int, int]) -> bool:
        """Walks the border backwards in time: of the two tokens that touch it, the one made last is undone first.

        ``until_left`` and ``until_right`` are the ranks at which the present ones
        are merged into what was undone. A merge across the border happens if it
        ranks before both; of equal merges the leftmost goes first.
        """
        rank, halves = self.rank, self.halves
        a, b = pair
        until_left = until_right = len(rank)
        made_left, made_right = halves.get(a, BYTE), halves.get(b, BYTE)
        fits = True
        while True:
            across = rank.get((a, b))
            if across is not None and across < until_left and across <= until_right:
                fits = False
                break
            if made_left[0] < 0 and made_right[0] < 0:
                break
            if made_left[0] > made_right[0] or made_left[0] == made_right[0] and until_left >= until_right:
                until_left, _, a = made_left
                made_left = halves.get(a, BYTE)
            else:
                until_right, b, _ = made_right
                made_right = halves.get(b, BYTE)
        if len(self) >= REMEMBERED:
            self.clear()
        self[pair] = fits
        return fits


class Encoder:
    """A vocabulary with merges, as read from a tokenizer file's JSON text."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        letters = byte_letters()
        as_bytes = lambda token: bytes(letters[c] for c in token)
        vocabulary = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.texts = {i: as_bytes(t) for t, i in vocabulary.items() if t not in self.special}
        self.texts |= {i: t.encode() for t, i in self.special.items()}
        self.packed = {i: i.to_bytes(4, "little") for i in self.texts}
        rank: dict[tuple[int, int], int] = {}
        halves: dict[int, tuple[int, int, int]] = {}
        for place, merge in enumerate(spec["model"]["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            pair = vocabulary[left], vocabulary[right]
            rank[pair] = place
            halves.setdefault(vocabulary[left + right], (place, *pair))
        self.matcher = ahocorasick.Automaton()
        for i, text in self.texts.items():
            if i in halves or len(text) == 1:
                self.matcher.add_word(text.decode("latin-1"), (i, len(text)))
        self.matcher.make_automaton()
        self.pieces = regex.compile(PIECES)
        self.library = pre_tokenizers.ByteLevel(add_prefix_space=False)
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        #: Ids by piece, and by word with a space before it.
        self.seen: dict[str, bytes] = {}
        self.known: dict[str, bytes] = {}
        self.fits = Borders(rank, halves)

    def encode_piece(self, piece: str) -> list[int]:
        """Ids of one piece.

        Every prefix has exactly one last token: the token that ends there and is
        compatible with the last token of what precedes it. The matcher gives all
        tokens ending at a place; following the last tokens back gives the ids.
        """
        data, fits, texts = piece.encode().decode("latin-1"), self.fits, self.texts
        last = [None] * len(data) + [NOTHING]  # by each prefix's last place; place -1 is before the text
        for end, (token, length) in self.matcher.iter(data):
            if last[end] is None and fits[last[end - length], token]:
                last[end] = token
        ids, at = [], len(data) - 1
        while at >= 0:
            ids.append(last[at])
            at -= len(texts[last[at]])
        return ids[::-1]

    def _pieces(self, text: str) -> list[str]:
        if VERSIONED.search(text):
            return [text[lo:hi] for _, (lo, hi) in self.library.pre_tokenize_str(text)]
        return self.pieces.findall(text)

    def _packed_piece(self, piece: str) -> bytes:
        if (ids := self.seen.get(piece)) is None:
            if len(self.seen) >= REMEMBERED:
                self.seen.clear()
            ids = self.seen[piece] = b"".join(map(self.packed.__getitem__, self.encode_piece(piece)))
        return ids

    def _packed_ids(self, text: str) -> bytes:
        return b"".join([self._packed_piece(piece) for piece in self._pieces(text)])

    def _encode_plain(self, text: str) -> bytes:
        """Ids of a text without special tokens.

        A single space between two other characters always starts a piece, so a
        text cut there can be put together from words seen before.
        """
        first, *words = text.split(" ")
        if not first or "" in words:  # runs of spaces belong together
            return self._packed_ids(text)
        known = self.known
        if len(known) > REMEMBERED:
            known.clear()
        for word in set(words).difference(known):
            # A space and letters are one piece.
            plain = word.isascii() and word.isalpha()
            known[word] = self._packed_piece(" " + word) if plain else self._packed_ids(" " + word)
        return self._packed_ids(first) + b"".join(map(known.__getitem__, words))

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers."""
        parts = self.cut.split(text) if self.cut else [text]
        return b"".join(self.packed[self.special[part]] if i % 2 else self._encode_plain(part) for i, part in enumerate(parts))

    def decode(self, ids: bytes) -> str:
        return b"".join(map(self.texts.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode(errors="replace")


def encode_documents(spark: SparkSession, docs: DataFrame, tokenizer_file: str, with_ids: bool = True) -> DataFrame:
    """doc_id, n_tokens, SHA-256 of the ids and of the decoded text, and (``with_ids``) the ids themselves.

    ``tokenizer_file`` is read where the program runs and sent to the executors;
    its size is that of a vocabulary. Whole texts are encoded; a null text counts
    as empty and has no ids. Rows keep their number, repeated or not; other
    columns are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(definition.value)
        for batch in slices_by_size(batches, "text"):
            ids = [encoder.encode(t or "") for t in batch.column("text").to_pylist()]
            sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
            out = {"doc_id": batch.column("doc_id"), "n_tokens": sizes}
            out["ids_sha256"] = [hashlib.sha256(i).hexdigest() for i in ids]
            out["decoded_sha256"] = [hashlib.sha256(encoder.decode(i).encode()).hexdigest() for i in ids]
            if with_ids:
                ends = np.append(0, np.cumsum(sizes)).astype(np.int32)
                out["ids"] = pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(ids), "<i4"))
            yield pa.RecordBatch.from_pydict(out)

    schema = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * with_ids
    return docs.select("doc_id", "text").mapInArrow(scan, schema)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of the whole ``documents`` table."""
    return encode_documents(spark, documents(spark, folder), default_tokenizer(), with_ids=False)
