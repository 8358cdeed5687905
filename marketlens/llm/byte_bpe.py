"""Byte-level BPE encoding and decoding with padded numpy matrices.

Texts are cut into pieces, and only pieces that a worker has not met lately are
encoded.  Pieces of similar length form a matrix of token ids, one row each.  In
every round each row merges its leftmost pair of the lowest rank; ranks come
from a hash table of pairs, and rows are then closed up."""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from marketlens.llm.text import slices
from marketlens.sources.tables import read_table

#: How the rank files' vocabulary cuts a text into pieces.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A coarser cut at white space that never divides a piece.
CHUNKS = r""" ?\S+|\s+(?!\S)|\s+"""

NO_RANK = np.iinfo(np.int32).max
#: Pieces beyond this many bytes are merged one by one with a heap.
LONG_PIECE = 256
REMEMBERED_CHUNKS = 300_000


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Token bytes -> rank, from a rank file; by default the one for many languages in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Encoder:
    """Encodes and decodes with one vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = {(ranks[t[:i]], ranks[t[i:]]): rank for t, rank in ranks.items() for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks}
        self.pairs = pairs
        self.bits = max(4, (4 * len(pairs)).bit_length())
        keys = np.array([a << 32 | b for a, b in pairs], np.uint64)
        values = np.array(list(pairs.values()), np.int32)
        self.slots, self.values = np.full(1 << self.bits, np.iinfo(np.uint64).max), np.full(1 << self.bits, NO_RANK, np.int32)
        place, self.probes = self.place(keys), 0
        while len(keys):  # linear probing, all keys a step at a time
            free = self.slots[place] == np.iinfo(np.uint64).max
            self.slots[place[free]] = keys[free]
            own = self.slots[place] == keys
            self.values[place[own]] = values[own]
            keys, values, place = keys[~own], values[~own], (place[~own] + 1) % len(self.slots)
            self.probes += 1
        self.chunks: dict[str, bytes] = {}
        self.pieces, self.cut = regex.compile(PIECES), regex.compile(CHUNKS)

    def place(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of ids, or ``NO_RANK``; padding is -1."""
        keys = left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint64) & np.uint64(0xFFFFFFFF)
        place, out = self.place(keys), np.full(keys.shape, NO_RANK, np.int32)
        for _ in range(self.probes):
            hit = self.slots[place] == keys
            out[hit] = self.values[place[hit]]
            place = (place + 1) % len(self.slots)
        out[(left < 0) | (right < 0)] = NO_RANK
        return out

    def merged(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of pieces of similar length."""
        sizes = np.array([len(x) for x in pieces])
        ids = np.full((len(pieces), sizes.max() + 1), -1, np.int32)
        ids[np.arange(ids.shape[1]) < sizes[:, None]] = self.single[np.frombuffer(b"".join(pieces), np.uint8)]
        ranks = self.rank(ids[:, :-1], ids[:, 1:])
        out, rows = np.full_like(ids, -1), np.arange(len(pieces))
        while True:
            at = ranks.argmin(axis=1)
            low = ranks[np.arange(len(rows)), at]
            done = low == NO_RANK
            if done.any():
                out[rows[done], : ids.shape[1]] = ids[done]
                ids, ranks, rows, at, low = ids[~done], ranks[~done], rows[~done], at[~done], low[~done]
                if not len(rows):
                    break
            # Close up over the pair's right half, then rank the two pairs that the new token forms.
            every = np.arange(len(rows))
            ids[every, at] = low
            left = np.ones(ids.shape, bool)
            left[every, at + 1] = False
            width = ids.shape[1] - 1
            ids, ranks = ids[left].reshape(-1, width), ranks[left[:, :-1]].reshape(-1, width - 1)
            ranks[every, at] = self.rank(low, ids[every, at + 1])
            inner = np.flatnonzero(at)
            ranks[inner, at[inner] - 1] = self.rank(ids[inner, at[inner] - 1], low[inner])
        kept = out >= 0
        data, ends = out[kept].astype("<u4").tobytes(), (4 * np.cumsum(kept.sum(axis=1))).tolist()
        return [data[a:b] for a, b in zip([0, *ends], ends)]

    def merged_long(self, piece: bytes) -> bytes:
        """Ids of one long piece: the same merges, found with a heap over a linked list."""
        ids = self.single[np.frombuffer(piece, np.uint8)].tolist()
        n = len(ids)
        after, before = [*range(1, n), -1], [*range(-1, n - 1)]
        heap = [(self.pairs[p], i, *p) for i, p in enumerate(zip(ids, ids[1:])) if p in self.pairs]
        heapq.heapify(heap)
        while heap:
            rank, i, left, right = heapq.heappop(heap)
            j = after[i]
            if ids[i] != left or j < 0 or ids[j] != right:
                continue
            ids[i], ids[j], after[i] = rank, -1, after[j]
            if after[j] >= 0:
                before[after[j]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b >= 0 and (ids[a], ids[b]) in self.pairs:
                    heapq.heappush(heap, (self.pairs[ids[a], ids[b]], a, ids[a], ids[b]))
        return np.array([x for x in ids if x >= 0], "<u4").tobytes()

    def encode_pieces(self, pieces: list[bytes]) -> dict[bytes, bytes]:
        """Ids of distinct pieces, bucketed by length, as little-endian unsigned 32-bit numbers."""
        buckets: dict[int, list[bytes]] = {}
        for piece in pieces:
            buckets.setdefault((len(piece) - 1).bit_length(), []).append(piece)
        out = {}
        for size, own in buckets.items():
            if 1 << size > LONG_PIECE:
                out.update((x, self.merged_long(x)) for x in own)
                continue
            step = max(1, (1 << 18) >> size)
            for i in range(0, len(own), step):
                out.update(zip(own[i : i + step], self.merged(own[i : i + step])))
        return out

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text."""
        cut = [self.cut.findall(text) for text in texts]
        if len(self.chunks) > REMEMBERED_CHUNKS:
            self.chunks = {}
        new = {chunk for chunks in cut for chunk in chunks}.difference(self.chunks)
        pieces = {chunk: [chunk.encode()] if chunk.isascii() and chunk[1:].isalpha() and (chunk[0] == " " or chunk[0].isalpha())
                  else [x.encode() for x in self.pieces.findall(chunk)] for chunk in new}
        ids = self.encode_pieces(list({x for own in pieces.values() for x in own}))
        self.chunks.update((chunk, b"".join([ids[x] for x in own])) for chunk, own in pieces.items())
        return [np.frombuffer(b"".join(map(self.chunks.__getitem__, chunks)), "<u4") for chunks in cut]

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


def encode_texts(docs: DataFrame, rank_file: str | None = None) -> DataFrame:
    """Per row of ``docs(doc_id, text)``: ``doc_id, ids, n_tokens, ids_sha256, decoded_sha256``.

    ``rank_file`` is read where this is called; it has a base64 token and its rank
    a line.  No special tokens are used: their strings are ordinary text.  The
    digests cover the ids as little-endian unsigned 32-bit numbers, and the
    bytes that they decode to.  A null or empty text has no ids.  Other columns
    are not read."""
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(rank_file))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(ranks.value)
        for batch in slices(batches, "text", 2 << 20):
            ids = encoder.encode([x or "" for x in batch.column("text").to_pylist()])
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "ids": pa.array([x.astype(np.int32) for x in ids], pa.list_(pa.int32())),
                "n_tokens": pa.array([len(x) for x in ids], pa.int64()),
                "ids_sha256": pa.array([hashlib.sha256(x.tobytes()).hexdigest() for x in ids], pa.string()),
                "decoded_sha256": pa.array([hashlib.sha256(encoder.decode(x)).hexdigest() for x in ids], pa.string())})

    return docs.select("doc_id", "text").mapInArrow(encoded, "doc_id long, ids array<int>, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_tokens(spark: SparkSession, base: str, rank_file: str | None = None) -> DataFrame:
    """The number and digests of every document's tokens, with the digest of what they decode to."""
    return encode_texts(read_table(spark, base, "documents"), rank_file).drop("ids")
