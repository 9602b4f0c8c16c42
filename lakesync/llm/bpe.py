"""Byte-pair encoding of texts with a given vocabulary, and decoding.

A text is normalised (NFC, white space runs to one space, lower case), cut
into words, and each word's bytes become symbols of a doubly linked list.  A
priority queue holds the adjacent pairs the vocabulary can merge, lowest rank
first and leftmost among equals; entries whose symbols have changed since are
skipped.  A word's ids are remembered per worker, within a bound.

Decoding joins the vocabulary strings of the ids with single spaces, as
vocabularies without a decoder of their own ask for.

Edge cases: NULL and blank texts have no ids and decode to an empty text;
special tokens written out in a text become their own ids; repeated rows are
all returned.
"""

from __future__ import annotations

import json
import os
import struct
import unicodedata
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesync.llm.rows import map_rows
from lakesync.sources.tables import read_table

WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
SPACES = regex.compile(r"\s+")
# Python's own splitting takes these for white space, too.
SEPARATORS = regex.compile("[\x1c-\x1f]")
ID_BITS = 24
ID_MASK = (1 << ID_BITS) - 1
REMEMBERED_WORDS = 1_000_000
REMEMBERED_LENGTH = 64


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in the vocabulary."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


def packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class Codec:
    """Encoder and decoder over one vocabulary (the JSON text of its file)."""

    def __init__(self, definition: str):
        parts = json.loads(definition)
        model = parts["model"]
        self.ids = model["vocab"]
        self.end = model["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.strings = {i: s for s, i in (self.ids | self.special).items()}
        self.first = [self.ids.get(c) for c in byte_symbols()]
        self.last = [self.ids.get(c + self.end) for c in byte_symbols()]
        # By two neighbouring ids: the rank of their merge, then the id they become.
        self.merges = {
            self.ids[a] << ID_BITS | self.ids[b]: rank << ID_BITS | self.ids[a + b] for rank, (a, b) in enumerate(model["merges"])
        }
        self.split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.known: dict[str, bytes] = {}

    def encode(self, text: str | None) -> bytes:
        """Ids of a text, 32 bits each, little-endian."""
        ids = []
        for piece in self.split.split(text or "") if self.split else [text or ""]:
            if piece in self.special:
                ids.append(packed([self.special[piece]]))
                continue
            # A capital sigma has one lower-case form here, also at a word's end.
            piece = unicodedata.normalize("NFC", piece).replace("Σ", "σ").lower()
            # No word spans white space, so what stands between is looked up as a whole.
            parts = SPACES.split(piece) if SEPARATORS.search(piece) else piece.split()
            for part in set(parts).difference(self.known):
                self.known[part] = self.word(part) if part.isalpha() else b"".join(map(self.word, WORDS.findall(part)))
            ids.extend(map(self.known.__getitem__, parts))
            self.forget()
        return b"".join(ids)

    def forget(self) -> None:
        """Keep what is remembered within its bounds, newest first."""
        if len(self.known) > REMEMBERED_WORDS:
            newest = list(self.known)[-REMEMBERED_WORDS // 2:]
            self.known = {word: self.known[word] for word in newest if len(word) <= REMEMBERED_LENGTH}

    def word(self, word: str) -> bytes:
        """Ids of one word, remembered if it is short."""
        found = self.known.get(word)
        if found is None:
            found = packed(self.merge(word))
            if len(word) <= REMEMBERED_LENGTH:
                self.known[word] = found
        return found

    def merge(self, word: str) -> list[int]:
        """Ids of one word, merging its bytes."""
        *head, tail = word.encode("utf-8", "replace")
        ids = [*map(self.first.__getitem__, head), self.last[tail]]
        size, merge_of = len(ids), self.merges.get
        before, after = list(range(-1, size)), list(range(1, size + 1))
        # The merge at each place, its rank first.  With the place behind, these numbers
        # leave the queue by rank, then from left to right.
        merges = [merge_of(a << ID_BITS | b) for a, b in zip(ids, ids[1:])] + [None]
        queue = [merge * size + left for left, merge in enumerate(merges) if merge is not None]
        heapify(queue)
        while queue:
            merge, left = divmod(heappop(queue), size)
            if merges[left] != merge:
                continue  # one of the symbols has changed since
            right = after[left]
            own = ids[left] = merge & ID_MASK
            ids[right] = merges[right] = merges[left] = None
            after[left] = right = after[right]
            before[right] = left
            if right < size:
                merge = merges[left] = merge_of(own << ID_BITS | ids[right])
                if merge is not None:
                    heappush(queue, merge * size + left)
            left = before[left]
            if left >= 0:
                merge = merges[left] = merge_of(ids[left] << ID_BITS | own)
                if merge is not None:
                    heappush(queue, merge * size + left)
        return [i for i in ids if i is not None]

    def decode(self, ids: bytes) -> str:
        return " ".join(map(self.strings.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def worker_codec(definition: str) -> Codec:
    return Codec(definition)


def vocabulary_text(path: str | None = None) -> str:
    """The vocabulary file's text; by default word_bpe_49k.json in $TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def encode_texts(docs: DataFrame, definition: str) -> DataFrame:
    """``doc_id, ids, decoded`` for every row; the vocabulary (a few MB) is broadcast."""
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def code(doc_id, text):
        codec = worker_codec(shared.value)
        ids = codec.encode(text)
        yield doc_id, ids, codec.decode(ids)

    return map_rows(docs.select("doc_id", "text"), code, "doc_id long, ids binary, decoded string")


def token_digests(docs: DataFrame, definition: str) -> DataFrame:
    """Token count and digests of the ids (little-endian, 32 bits) and the decoded text."""
    return encode_texts(docs, definition).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token digests of the ``documents`` table."""
    return token_digests(read_table(spark, folder, "documents"), vocabulary_text())
