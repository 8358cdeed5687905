"""Removal of passages that an earlier document already holds.

Windows are hashed only where their position modulo ``PERIOD`` lies in a
difference cover: for any two positions some shift below the period brings both
onto the cover, so two equal runs of ``window`` words always share an anchor of
``window - PERIOD + 1`` words.  Anchors that only one document holds are
settled there; around the others the match is extended to whole windows, whose
smallest document keeps them."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from marketlens.llm.blocks import ask, in_blocks, in_each
from marketlens.llm.text import WordKeys, as_bytes, covered, window_keys
from marketlens.sources.tables import read_table

#: A perfect difference set: every distance modulo 31 is a difference of two members.
PERIOD, COVER = 31, (0, 1, 3, 8, 12, 18)

LAST_ID = np.iinfo(np.int64).max
NO_KEYS, NO_ROWS = np.empty(0, np.uint64), np.empty(0, np.int64)


class Passages:
    """The words of a block's documents, their anchors and the windows around shared anchors."""

    def __init__(self, table: pa.Table, window: int):
        self.window, self.anchor = window, window - PERIOD + 1
        self.ids = table["doc_id"].combine_chunks().fill_null(LAST_ID).to_numpy()
        self.words = [(text or b"").split() for text in as_bytes(table["text"])]
        known = WordKeys()
        self.keys = [known.of(words) if len(words) >= window else NO_KEYS for words in self.words]
        on_cover = np.isin(np.arange(PERIOD), COVER)
        self.places = [np.flatnonzero(np.resize(on_cover, max(0, len(k) - self.anchor + 1))) for k in self.keys]

    def anchors(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct anchor keys, how many documents hold each (2 for more), and each anchor's index among them."""
        found = [window_keys(k, self.anchor)[p] for k, p in zip(self.keys, self.places)]
        keys, index = np.unique(np.concatenate([NO_KEYS, *found]), return_inverse=True)
        ids = np.repeat(self.ids, [len(x) for x in found])
        later = ids > smallest(index, ids, len(keys))[index]
        return keys, 1 + (np.bincount(index[later], minlength=len(keys)) > 0), index

    def windows(self, told: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Distinct keys of windows around shared anchors, and each window's index among them, document row and start.

        ``told``: how many documents of the corpus hold each anchor key."""
        shared = told[self.anchors()[2]] > 1
        found, rows, starts, at, reach = [NO_KEYS], [], [], 0, self.window - self.anchor
        for row, (keys, places) in enumerate(zip(self.keys, self.places)):
            hit = places[shared[at : at + len(places)]]
            at += len(places)
            if len(hit):
                near = covered(np.maximum(hit - reach, 0), hit + 1, len(keys) - self.window + 1)
                starts.append(np.flatnonzero(near))
                rows.append(np.full(len(starts[-1]), row))
                found.append(window_keys(keys, self.window)[starts[-1]])
        keys, index = np.unique(np.concatenate(found), return_inverse=True)
        return keys, index, np.concatenate([NO_ROWS, *rows]), np.concatenate([NO_ROWS, *starts])


def smallest(index: np.ndarray, ids: np.ndarray, n: int) -> np.ndarray:
    """The smallest id at each of ``n`` keys."""
    low = np.full(n, LAST_ID)
    np.minimum.at(low, index, ids)
    return low


def remove_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """Per row of ``docs(doc_id, text)``: ``doc_id, n_words, n_removed, kept_text, kept_sha256``.

    A word goes when a window of ``window`` words that covers it also starts in
    a document with a smaller ``doc_id``; windows are judged on the input.
    ``kept_text`` is the text itself where nothing went, else the kept words
    joined by one space; the digest is always that of the joined words.  A null
    text has no words and stays null; a null ``doc_id`` counts as the largest;
    rows that share a ``doc_id`` count as one document.  Other columns are not
    read."""
    if window < PERIOD:
        raise ValueError(f"a window must hold at least {PERIOD} words")
    blocks, n = in_blocks(docs.select("doc_id", "text"))

    def anchors(table: pa.Table):
        keys, holders, _ = Passages(table, window).anchors()
        return keys, holders

    def windows(table: pa.Table, holders: np.ndarray):
        block = Passages(table, window)
        keys, index, rows, _ = block.windows(holders)
        return keys, smallest(index, block.ids[rows], len(keys))

    def kept(table: pa.Table, holders: np.ndarray, owners: np.ndarray) -> pa.Table:
        block = Passages(table, window)
        _, index, rows, starts = block.windows(holders)
        later = block.ids[rows] > owners[index]
        rows, starts = rows[later], starts[later]
        cuts = np.searchsorted(rows, np.arange(table.num_rows + 1))
        texts, out = table["text"].to_pylist(), []
        for row, words in enumerate(block.words):
            own, n_words = starts[cuts[row] : cuts[row + 1]], len(words)
            if len(own):
                gone = covered(own, own + window, n_words)
                words = [word for word, x in zip(words, gone.tolist()) if not x]
            joined = b" ".join(words)
            text = joined.decode() if len(own) else texts[row]
            out.append((n_words, n_words - len(words), text, hashlib.sha256(joined).hexdigest()))
        n_words, n_removed, text, digest = zip(*out)
        return pa.table({"doc_id": table["doc_id"], "n_words": pa.array(n_words, pa.int64()), "n_removed": pa.array(n_removed, pa.int64()),
                         "kept_text": pa.array(text, pa.string()), "kept_sha256": pa.array(digest, pa.string())})

    holders = ask(blocks, n, anchors, "sum", narrow=True)
    owners = ask(blocks, n, windows, "min", after=[holders])
    return in_each(blocks, [holders, owners], kept, "doc_id long, n_words long, n_removed long, kept_text string, kept_sha256 string")


def document_repeats(spark: SparkSession, base: str) -> DataFrame:
    """What is left of every document once passages of 50 words that an earlier one holds are gone."""
    return remove_repeats(read_table(spark, base, "documents")).drop("kept_text")
