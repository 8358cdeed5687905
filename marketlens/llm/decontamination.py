"""Words of documents that repeat a benchmark item's wording.

The join is prefix-filtered.  Every window of an item is a set of shingles, and
a document must hold all of them; ordered by rarity in the documents, a
window's first shingle is then enough to find it.  A document position with
that shingle fixes where the window would have to lie; if it fits within the
document, its words are compared whole.  Items are taken in blocks of a bounded
number of windows, which every worker gets, so documents are never shuffled."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.blocks import written
from marketlens.llm.text import WordKeys, as_bytes, covered, slices, window_keys
from marketlens.sources.tables import read_table

#: Bytes that separate words, and A-Z in lower case.
SEPARATORS = bytes(b for b in range(128) if not (48 <= b <= 57 or 97 <= b <= 122 or 65 <= b <= 90))
FOLD = bytes(32 if b in SEPARATORS else b + 32 if 65 <= b <= 90 else b for b in range(256))


def words_of(text: bytes | None) -> list[bytes]:
    """Runs of ASCII letters and digits and of all other characters beyond ASCII, with A-Z in lower case."""
    return (text or b"").translate(FOLD).split()


def item_windows(items: DataFrame, window: int, shingle: int) -> DataFrame:
    """``item_id, key, size, shingles`` for every window of ``items(item_id, text)``; a short item is one window."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordKeys()
        for batch in slices(batches, "text"):
            rows = []
            for item, text in zip(batch.column("item_id").to_pylist(), as_bytes(batch.column("text"))):
                words = known.of(words_of(text))
                if len(words):
                    size = min(window, len(words))
                    parts = window_keys(words, min(shingle, size)).view(np.int64)
                    width = size - min(shingle, size) + 1
                    rows += [(item, key, size, parts[i : i + width]) for i, key in enumerate(window_keys(words, size).view(np.int64).tolist())]
            item, key, size, parts = zip(*rows) if rows else ((),) * 4
            yield pa.RecordBatch.from_pydict({"item_id": pa.array(item, pa.string()), "key": pa.array(key, pa.int64()),
                                              "size": pa.array(size, pa.int64()), "shingles": pa.array(parts, pa.list_(pa.int64()))})

    return items.select(F.col("item_id").cast("string").alias("item_id"), "text").mapInArrow(cut, "item_id string, key long, size long, shingles array<long>")


def found(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``keys`` of keys in the sorted ``wanted``, and their places there."""
    place = np.searchsorted(wanted, keys)
    place[place == len(wanted)] = 0
    at = np.flatnonzero(wanted[place] == keys)
    return at, place[at]


def shingle_counts(docs: DataFrame, wanted: np.ndarray, lengths: list[int]) -> DataFrame:
    """How often each wanted shingle occurs in the documents."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, total = WordKeys(), np.zeros(len(wanted), np.int64)
        for batch in slices(batches, "text"):
            for text in as_bytes(batch.column("text")):
                words = known.of(words_of(text))
                for length in lengths:
                    total += np.bincount(found(window_keys(words, length), wanted)[1], minlength=len(wanted))
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"shingle": pa.array(wanted[held].view(np.int64)), "n": pa.array(total[held])})

    return docs.select("text").mapInArrow(counted, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))


def rarest(windows: pa.Table, docs: DataFrame, shingle: int) -> dict[str, np.ndarray]:
    """The windows that may occur in ``docs``, sorted by their rarest shingle ``first`` at ``offset``."""
    lists = windows["shingles"].combine_chunks()
    flat, begins = lists.flatten().to_numpy().view(np.uint64), lists.offsets.to_numpy()[:-1]
    size = windows["size"].to_numpy()
    wanted, index = np.unique(flat, return_inverse=True)
    counts = shingle_counts(docs, wanted, sorted({min(shingle, n) for n in size.tolist()})).toArrow()
    held = np.zeros(len(wanted), np.int64)
    held[np.searchsorted(wanted, counts["shingle"].to_numpy().view(np.uint64))] = counts["n"].to_numpy()
    row = np.repeat(np.arange(len(size)), np.diff(lists.offsets.to_numpy()))
    order = np.lexsort((index, held[index], row))
    low = order[begins]
    kept = np.flatnonzero(held[index[low]])
    kept = kept[np.argsort(flat[low[kept]], kind="stable")]
    return {"first": flat[low[kept]], "offset": (low - begins)[kept], "key": windows["key"].to_numpy().view(np.uint64)[kept],
            "size": size[kept], "items": windows["items"].take(pa.array(kept)).combine_chunks()}


def marked(docs: DataFrame, windows: dict[str, np.ndarray], shingle: int) -> DataFrame:
    """``docs(doc_id, text, hit, items)`` with the places and items of ``windows`` added to ``hit`` and ``items``."""
    first, offset, key, size, items = (windows[c] for c in ("first", "offset", "key", "size", "items"))
    of_size = {n: np.flatnonzero(size == n) for n in np.unique(size).tolist()}

    def occurring(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and numbers of the windows that occur."""
        starts, numbers = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for n, own in of_size.items():
            shingles, rare = window_keys(words, min(shingle, n)), first[own]
            at, low = found(shingles, rare)
            if len(at):
                many = np.searchsorted(rare, shingles[at], "right") - low
                window = own[np.repeat(low - (np.cumsum(many) - many), many) + np.arange(many.sum())]
                start = np.repeat(at, many) - offset[window]
                fits = (start >= 0) & (start + n <= len(words))
                start, window = start[fits], window[fits]
                same = window_keys(words, n)[start] == key[window] if len(start) else []
                starts.append(start[same])
                numbers.append(window[same])
        return np.concatenate(starts), np.concatenate(numbers)

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordKeys()
        for batch in slices(batches, "text"):
            hits, held = batch.column("hit").to_pylist(), batch.column("items").to_pylist()
            for row, text in enumerate(as_bytes(batch.column("text"))):
                words = known.of(words_of(text))
                start, window = occurring(words)
                if len(start):
                    hit = np.packbits(covered(start, start + size[window], len(words)))
                    hits[row] = (hit | np.frombuffer(hits[row], np.uint8) if hits[row] else hit).tobytes()
                    own = items.take(pa.array(np.unique(window))).flatten().unique().to_pylist()
                    held[row] = sorted({*held[row], *own})
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "text": batch.column("text"), "hit": pa.array(hits, pa.binary()),
                                              "items": pa.array(held, pa.list_(pa.string()))})

    return docs.mapInArrow(mark, "doc_id long, text string, hit binary, items array<string>")


def find_items(docs: DataFrame, items: DataFrame, window: int = 10, shingle: int = 5, block: int = 500_000, least: int = 1) -> DataFrame:
    """Per row of ``docs(doc_id, text)``: ``doc_id, n_words, n_hit, n_items, items_sha256, contaminated, items``.

    A word is hit inside any occurrence of ``window`` consecutive words of one of
    ``items(item_id, text)``, or of all words of a shorter item that has ``least``
    words.  ``items`` are the
    ids, as sorted strings, of items with such occurrences.  Null and empty texts
    have no words; an item without words or id occurs nowhere; repeated items
    each count by id.  ``block`` windows at most, on average, go to the workers at
    once.  Other columns are not read."""
    cut = item_windows(items.where("item_id is not null"), window, shingle).where(F.col("size") >= least).groupBy("key", "size")
    windows = written(cut.agg(F.first("shingles").alias("shingles"), F.collect_set("item_id").alias("items")), "windows")
    blocks = -(-windows.count() // block)
    hits = docs.select("doc_id", "text", F.lit(None).cast("binary").alias("hit"), F.array().cast("array<string>").alias("items"))
    for i in range(blocks):
        own = windows.where(F.pmod(F.xxhash64("key"), F.lit(blocks)) == i).toArrow()
        if own.num_rows:
            hits = marked(hits if i == 0 else written(hits, "hits"), rarest(own, docs, shingle), shingle)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words = [len(words_of(x)) for x in as_bytes(batch.column("text"))]
            n_hit = [int(np.unpackbits(np.frombuffer(x, np.uint8)).sum()) if x else 0 for x in batch.column("hit").to_pylist()]
            items = batch.column("items")
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "n_words": pa.array(n_words, pa.int64()), "n_hit": pa.array(n_hit, pa.int64()),
                "n_items": pc.cast(pc.list_value_length(items), pa.int64()),
                "items_sha256": pa.array([hashlib.sha256(",".join(x).encode()).hexdigest() for x in items.to_pylist()], pa.string()),
                "contaminated": pa.array([x > 0 for x in n_hit], pa.bool_()), "items": items})

    return hits.mapInArrow(counted, "doc_id long, n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean, items array<string>")


def document_contamination(spark: SparkSession, base: str) -> DataFrame:
    """How many of every document's words repeat a benchmark item, and which items."""
    return find_items(read_table(spark, base, "documents"), read_table(spark, base, "benchmark")).drop("items")
