"""Language of each text by a linear-chain conditional random field over its words.

Words are labelled with languages, so that code-switched texts are read word by
word.  A word's evidence is its affixes and inner n-grams, and the word itself as
a lexicon entry, all hashed into one weight table; learned transitions tie
neighbours together.  Forward-backward gives every word's distribution, and a
text's language is the one its words hold most."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.text import WordKeys, slices
from marketlens.sources.tables import read_table

TABLE_BITS, LONGEST_GRAM = 18, 4
#: Words in a chain; longer texts are several chains.
CHAIN = 32
LETTER = regex.compile(r"\p{L}")


def features(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Rows of the weight table for every feature of the words, and the word each belongs to.

    A space stands before and after a word, so n-grams at its ends are affixes."""
    flat = np.frombuffer(b" " + b" ".join(words) + b" ", np.uint8).astype(np.uint64)
    sizes = np.array([len(x) + 1 for x in words])
    owner = np.repeat(np.arange(len(words)), sizes)
    room = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(owner)) + 1
    code, keys, owners = np.zeros(len(owner), np.uint64), [WordKeys().of(words)], [np.arange(len(words))]
    for n in range(1, LONGEST_GRAM + 1):
        code[: len(flat) - n + 1] |= flat[n - 1 :][: len(code)] << np.uint64(8 * n)
        if n > 1:
            fits = room >= n
            keys.append(code[fits] | np.uint64(n))
            owners.append(owner[fits])
    return (np.concatenate(keys) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - TABLE_BITS)).astype(np.int64), np.concatenate(owners)


class Chains(NamedTuple):
    """Labels, the weight table (feature, label) and transition scores (from, to)."""

    labels: list[str]
    weights: np.ndarray
    moves: np.ndarray

    def evidence(self, rows: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
        """Each word's score for each label."""
        return np.stack([np.bincount(owner, self.weights[rows, k], n) for k in range(len(self.labels))], axis=1)

    def marginals(self, scores: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Label distributions at each place of the chains, and the expected number of each transition.

        ``scores`` is (place, chain, label); ``real`` tells words from padding at the ends."""
        local = np.exp(scores - scores.max(axis=2, keepdims=True))
        local[~real] = 1
        moves = np.exp(self.moves - self.moves.max())
        ahead, back = np.empty_like(local), np.ones_like(local)
        ahead[0] = local[0] / local[0].sum(axis=1, keepdims=True)
        for t in range(1, len(local)):
            step = ahead[t - 1] @ moves * local[t]
            ahead[t] = step / step.sum(axis=1, keepdims=True)
        for t in range(len(local) - 2, -1, -1):
            step = (back[t + 1] * local[t + 1]) @ moves.T
            back[t] = np.where(real[t + 1][:, None], step / step.sum(axis=1, keepdims=True), 1)
        both = ahead * back
        pairs = np.zeros_like(moves)
        for t in range(1, len(local)):
            joint = ahead[t - 1][:, :, None] * moves * (local[t] * back[t])[:, None, :]
            pairs += (joint / joint.sum(axis=(1, 2), keepdims=True))[real[t]].sum(axis=0)
        return both / both.sum(axis=2, keepdims=True), pairs


def fitted(texts: list[tuple[str, str]], epochs: int = 4, batch: int = 256, seed: int = 7) -> Chains:
    """A model of ``(text, language)`` pairs.

    Chains are spliced from stretches of 4 to 16 words of different texts, so that
    transitions are learned from switches as well as from runs."""
    labels = sorted({lang for _, lang in texts})
    random, known, stretches = np.random.default_rng(seed), {}, []
    for text, lang in texts:
        own = [known.setdefault(x.encode(), len(known)) for x in text.lower().split() if LETTER.search(x)]
        cuts = np.cumsum(random.integers(4, 17, len(own) // 4 + 1))
        stretches += [(x, labels.index(lang)) for x in np.split(np.array(own, np.int64), cuts[cuts < len(own)]) if len(x)]
    model = Chains(labels, np.zeros((1 << TABLE_BITS, len(labels))), np.zeros((len(labels), len(labels))))
    if not stretches:
        return model
    rows, owner = features(list(known))
    order = np.argsort(owner, kind="stable")
    rows, begins = rows[order], np.concatenate(([0], np.cumsum(np.bincount(owner))))
    seen, seen_moves = np.full(model.weights.shape, 1e-6), np.full(model.moves.shape, 1e-6)
    for _ in range(epochs):
        mixed = [stretches[i] for i in random.permutation(len(stretches))]
        words = np.concatenate([x for x, _ in mixed])
        gold = np.repeat([lang for _, lang in mixed], [len(x) for x, _ in mixed])
        n = -(-len(words) // CHAIN)
        real = (np.arange(n * CHAIN) < len(words)).reshape(n, CHAIN)
        words, gold = (np.pad(x, (0, n * CHAIN - len(x))).reshape(n, CHAIN) for x in (words, gold))
        for i in range(0, n, batch):
            own, truth, here = words[i : i + batch].T, gold[i : i + batch].T, real[i : i + batch].T
            distinct, index = np.unique(own, return_inverse=True)
            counts = begins[distinct + 1] - begins[distinct]
            used = rows[np.repeat(begins[distinct] - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())]
            of = np.repeat(np.arange(len(distinct)), counts)
            index = index.reshape(own.shape)
            chance, pairs = model.marginals(model.evidence(used, of, len(distinct))[index], here)
            error = (np.eye(len(labels))[truth] - chance) * here[:, :, None]
            met = here[1:]
            np.add.at(pairs, (truth[:-1][met], truth[1:][met]), -1)
            touched, where = np.unique(used, return_inverse=True)
            slope = np.stack([np.bincount(where, np.bincount(index.ravel(), error[:, :, k].ravel(), len(distinct))[of], len(touched)) for k in range(len(labels))], axis=1)
            seen[touched] += slope**2
            seen_moves[:] += pairs**2
            model.weights[touched] += 0.1 * slope / np.sqrt(seen[touched])
            model.moves[:] -= 0.1 * pairs / np.sqrt(seen_moves)
    return model


def even_share(sizes: list[int], most: int) -> int:
    """The largest number of rows for each language with which all together have ``most``; 1 at least."""
    left, share = most, 1
    for i, size in enumerate(sorted(sizes)):
        share = max(1, left // (len(sizes) - i))
        if size > share:
            break
        left -= size
    return share


def identify(docs: DataFrame, learn: str, sample: int = 3000, sample_chars: int = 8000) -> DataFrame:
    """Per row of ``docs(doc_id, text, lang)``: ``doc_id, held_out, lang_pred, score``.

    The model is fitted on ``sample`` rows at most, or one of each language if
    those are more.  They are drawn evenly from the languages, by a hash of the
    text, among those for which the SQL condition ``learn`` holds and ``text`` and
    ``lang`` are known; a language with fewer rows gives them all.  The first
    ``sample_chars`` of each are learned from; texts are judged whole, however long.
    Of languages with equal shares the first by name is predicted.  ``score`` is the share of the text's
    words, by their distributions, in the predicted language.  Words without a
    letter don't count; a text without a letter, or null, is ``und`` with score 0,
    as are all texts when no row can be learned from.  Repeated rows are judged
    alike.  Other columns are not read."""
    held_out = (~F.coalesce(F.expr(learn), F.lit(False))).alias("held_out")
    rows = docs.select("doc_id", "text", "lang", held_out)
    usable = rows.where("not held_out and lang is not null and text is not null").select(
        F.substring("text", 1, sample_chars).alias("text"), "lang", F.xxhash64("text", "lang").alias("key"))
    sizes = dict(usable.select("lang", "key").distinct().groupBy("lang").count().collect())
    share = even_share(list(sizes.values()), sample)
    # Hashes are spread evenly, so those below a bound are few more than the share, which then takes the lowest.
    bounds = [(lang, int(min(1, (share + 6 * share**0.5 + 30) / n) * (2**64 - 1)) - 2**63) for lang, n in sizes.items()]
    low = usable.join(F.broadcast(docs.sparkSession.createDataFrame(bounds, "lang string, bound long")), "lang").where("key <= bound")
    ranked: dict[str, list[tuple[int, str]]] = {}
    for row in low.select("lang", "key", "text").distinct().collect():
        ranked.setdefault(row.lang, []).append((row.key, row.text))
    chosen = sorted((text, lang) for lang, own in ranked.items() for _, text in sorted(own)[:share])
    fit = docs.sparkSession.sparkContext.broadcast(tuple(fitted(chosen)))  # plain arrays, as workers may lack this package

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Chains(*fit.value)
        for batch in slices(batches, "text", 2 << 20):
            known: dict[str, int] = {}
            texts = [[known.setdefault(x, len(known)) for x in (text or "").lower().split()] for text in batch.column("text").to_pylist()]
            letters = np.array([bool(LETTER.search(x)) for x in known], bool)
            texts = [x[letters[x]] for x in (np.array(x, np.int64) for x in texts)]
            lang, score = ["und"] * len(texts), np.zeros(len(texts))
            sizes = np.array([len(x) for x in texts])
            if sizes.any() and model.labels:
                evidence = model.evidence(*features([x.encode() for x in known]), len(known))
                chains = -(-sizes // CHAIN)
                text = np.repeat(np.arange(len(texts)), sizes)
                at = np.arange(sizes.sum()) + np.repeat(np.cumsum(chains * CHAIN) - chains * CHAIN - (np.cumsum(sizes) - sizes), sizes)
                words, real = np.zeros(chains.sum() * CHAIN, np.int64), np.zeros(chains.sum() * CHAIN, bool)
                words[at], real[at] = np.concatenate(texts), True
                shape = (-1, CHAIN)
                chance, _ = model.marginals(evidence[words.reshape(shape).T], real.reshape(shape).T)
                chance = chance.transpose(1, 0, 2).reshape(len(words), -1)[at]
                share = np.stack([np.bincount(text, x, len(texts)) for x in chance.T], axis=1) / np.maximum(sizes, 1)[:, None]
                score = np.minimum(share.max(axis=1), 1)
                lang = [model.labels[k] if n else "und" for k, n in zip(share.argmax(axis=1).tolist(), sizes.tolist())]
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "held_out": batch.column("held_out"),
                                              "lang_pred": pa.array(lang, pa.string()), "score": pa.array(score)})

    return rows.select("doc_id", "held_out", "text").mapInArrow(predict, "doc_id long, held_out boolean, lang_pred string, score double")


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Every document's language, learned from two thirds of the labelled ones."""
    return identify(read_table(spark, base, "documents"), learn="coalesce(crc32(cast(doc_id as string)), 0) % 3 <> 1")
