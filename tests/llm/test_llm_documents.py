"""Operators on documents against brute force.  All texts are made up for the tests."""

import collections
import hashlib
import math
import random

import pyarrow as pa
import pytest

from marketlens.llm.byte_bpe import PIECES, encode_texts, read_ranks
from marketlens.llm.decontamination import find_items
from marketlens.llm.jaccard_join import near_groups
from marketlens.llm.language_id import identify
from marketlens.llm.quality_rules import judge
from marketlens.llm.sharding import assign
from marketlens.llm.substring_dedup import remove_repeats

SCHEMA = "doc_id long, text string, lang string, source string, n_words long, keys string, block string"


def corpus():
    """Random texts with copies, near copies, shared passages, short, empty and null ones."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)] + ["Ünï", "日本", "x" * 900]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    passage, base = text(70), text(60).split()
    texts = [text(rng.randint(1, 120)) for _ in range(25)] + [text(20) + "\n" + passage + " " + text(9) for _ in range(6)] + [passage] * 3
    for _ in range(12):
        own = list(base)
        for _ in range(rng.randint(0, 3)):
            own[rng.randrange(60)] = rng.choice(words)
        texts.append(" ".join(own))
    texts += [None, "", " \t\n", "a", "a", "A b c", "a b c d e f g h i j k", "a b c d e f g h i j", "spam " * 40]
    return dict(enumerate(texts))


@pytest.fixture(scope="module")
def texts():
    return corpus()


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts, with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "en", "s", 1, "k", "b") for i, t in texts.items()], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def unnamed(spark):
    """Null ids and repeated rows."""
    return spark.createDataFrame([(None, None), (None, "a b"), (1, "a b"), (1, "a b"), (2, None)], "doc_id long, text string").selectExpr(
        "*", "cast(null as string) as lang", "cast(null as string) as source")


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_repeated_windows_go(docs, texts, nothing, unnamed):
    got, first = by_id(remove_repeats(docs)), {}
    words = {i: (t or "").encode().split() for i, t in texts.items()}
    for i, own in words.items():
        for p in range(len(own) - 49):
            first.setdefault(tuple(own[p : p + 50]), i)
    removed = 0
    for i, own in words.items():
        gone = {q for p in range(len(own) - 49) if first[tuple(own[p : p + 50])] < i for q in range(p, p + 50)}
        kept = b" ".join(w for q, w in enumerate(own) if q not in gone)
        assert (got[i].n_words, got[i].n_removed, got[i].kept_sha256) == (len(own), len(gone), hashlib.sha256(kept).hexdigest())
        removed += len(gone)
    assert removed and remove_repeats(nothing).count() == 0 and remove_repeats(unnamed).count() == 5


def test_groups_of_near_copies(docs, texts, nothing, unnamed):
    sets, group = {}, {i: i for i in texts}
    for i, t in texts.items():
        own = (t or "").lower().split()
        sets[i] = {tuple(own[p : p + 4]) for p in range(max(1, len(own) - 3))} if own else set()
    for _ in texts:
        for a in texts:
            for b in texts:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    for tile in (4_000_000, 100):
        got = by_id(near_groups(docs, tile=tile))
        assert {i: (r.n_shingles, r.component_id) for i, r in got.items()} == {i: (len(sets[i]), group[i]) for i in texts}
    assert near_groups(nothing).count() == 0
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in near_groups(unnamed).collect()) == [(0, 0), (0, 1), (1, 1), (1, 1), (2, 2)]


def test_null_and_shared_ids_keep_their_links(spark):
    rng = random.Random(6)
    text = lambda n: " ".join(f"v{rng.randrange(3000)}" for _ in range(n))
    a, b, c, d = text(100), text(100), text(100), text(5)
    rows = [(1, a), (1, b), (2, a + " x"), (3, b + " x"), (None, c), (5, c + " x"), (6, c + " x y"), (None, d), (None, d + " x")]
    got = near_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got) == [(0, 0), (0, 0), (0, 5), (1, 1), (1, 1), (2, 1), (3, 1), (5, 5), (6, 5)]


def test_item_windows_are_found(spark, docs, texts, nothing):
    source = texts[3].lower().split() + texts[4].lower().split()
    items = {"1": " ".join(source[:14]), "20": "w7", "3": " ".join((texts[30] or "").split()[25:45]).upper(), "4": None, "5": "?!"}
    rows = spark.createDataFrame(list(items.items()), "item_id string, text string")
    fold = lambda t: "".join(c.lower() if c.isascii() and c.isalnum() else c if not c.isascii() else " " for c in t or "").split()
    for block in (500_000, 4):
        got = by_id(find_items(docs, rows, block=block))
        for i, t in texts.items():
            own, hit, found = fold(t), set(), set()
            for item, text in items.items():
                part = fold(text)
                n = min(10, len(part))
                for q in range(len(part) - n + 1) if n else ():
                    for p in range(len(own) - n + 1):
                        if own[p : p + n] == part[q : q + n]:
                            hit |= set(range(p, p + n))
                            found.add(item)
            assert (got[i].n_words, got[i].n_hit, got[i].items, got[i].contaminated) == (len(own), len(hit), sorted(found), bool(hit))
    assert find_items(nothing, rows).count() == 0 and find_items(docs, rows.limit(0)).where("contaminated").count() == 0


def test_ids_are_those_of_the_vocabulary(docs, texts, nothing):
    tiktoken = pytest.importorskip("tiktoken")
    own = tiktoken.Encoding("own", pat_str=PIECES, mergeable_ranks=read_ranks(), special_tokens={})
    for i, r in by_id(encode_texts(docs)).items():
        assert r.ids == own.encode_ordinary(texts[i] or "")
        assert r.decoded_sha256 == hashlib.sha256((texts[i] or "").encode()).hexdigest()
    assert encode_texts(nothing).count() == 0


def test_boilerplate_depletes_but_copies_do_not(spark, nothing, unnamed):
    rng = random.Random(3)
    text = lambda n: " ".join(f"v{rng.randrange(3000)}" for _ in range(n))
    menu, story = text(30), text(60) + "\n" + text(40)
    rows = [(i, menu + "\n" + text(50)) for i in range(20)] + [(100 + i, menu + f"\nend{i}") for i in range(8)] + [(200 + i, story) for i in range(30)]
    got = by_id(judge(spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'h' as source")))
    assert {i for i, r in got.items() if not r.kept} == set(range(100, 108))
    assert {r.n_removed for i, r in got.items() if i < 20} == {30} and not any(r.n_removed for i, r in got.items() if i >= 200)
    assert judge(nothing).count() == 0 and not any(r.kept for r in judge(unnamed).collect())


def test_pages_that_are_nearly_all_template_go(spark):
    rng = random.Random(4)
    text = lambda n: " ".join(f"v{rng.randrange(3000)}" for _ in range(n))
    menu = text(180)
    docs = spark.createDataFrame([(i, menu + "\n" + text(5)) for i in range(40)], "doc_id long, text string").selectExpr("*", "'h' as source")
    assert {(r.n_removed, r.kept) for r in judge(docs).collect()} == {(180, False)}


def test_languages_of_held_out_texts(spark, nothing, unnamed):
    rng = random.Random(2)
    parts = {"aa": ["ka", "ro", "mi", "tu"], "bb": ["schl", "ung", "eit", "ber"]}
    text = lambda lang: " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(20))
    rows = [(i, text(lang), lang) for i in range(80) for lang in [("aa", "bb")[i % 2]]] + [(90, "12 34", "aa"), (91, None, "bb")]
    got = by_id(identify(spark.createDataFrame(rows, "doc_id long, text string, lang string"), "doc_id % 4 > 1"))
    assert all(got[i].lang_pred == lang and 0 <= got[i].score <= 1 for i, _, lang in rows[:80])
    assert got[90].lang_pred == got[91].lang_pred == "und"
    assert identify(nothing, "true").count() == 0 and {r.lang_pred for r in identify(unnamed, "true").collect()} == {"und"}


def test_a_rare_language_is_learned(spark):
    rng = random.Random(8)
    parts = {"aa": ["ka", "ro", "mi", "tu"], "bb": ["schl", "ung", "eit", "ber"]}
    text = lambda lang: " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(20))
    rows = [(i, text(lang), lang) for i in range(1000) for lang in ["bb" if i % 250 == 0 else "aa"]]
    got = by_id(identify(spark.createDataFrame(rows, "doc_id long, text string, lang string"), "doc_id >= 250", sample=40))
    assert all(got[i].lang_pred == lang for i, _, lang in rows)


def test_shards_are_even_and_keep_copies_together(spark, nothing, unnamed):
    texts = {i: f"t{i % 15}" if i < 45 else None if i == 45 else f"own {i}" for i in range(200)}
    rows = assign(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    counts = collections.Counter(r.shard for r in rows)
    assert len(rows) == 200 and len(counts) == 16 and max(counts.values()) - min(counts.values()) <= 1
    for shard, n in counts.items():
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(n))
    groups = collections.defaultdict(set)
    for r in rows:
        groups[texts[r.doc_id]].add(r.shard)
    assert sum(len(x) > 1 for x in groups.values()) <= 2
    assert assign(nothing).count() == 0 and assign(unnamed).count() == 5
