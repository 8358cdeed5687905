"""Stages of the corpus pipeline.  All texts are made up for the tests."""

import os
import random

import pytest

import corpus_pipeline
from marketlens.llm.byte_bpe import encode_texts

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows], SCHEMA)


def words(n, seed):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(100_000)}" for _ in range(n))


def test_a_copy_with_a_fifth_more_words_goes(spark):
    text = words(1000, 1)
    docs = documents(spark, [(1, text), (2, text + " " + words(200, 2)), (3, words(50, 3))])
    assert sorted(r.doc_id for r in corpus_pipeline.near_copies(spark, docs, "").collect()) == [1, 3]


def test_short_benchmark_items_drop_nothing(spark, tmp_path):
    item = words(12, 4)
    spark.createDataFrame([("1", "Paris"), ("2", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = documents(spark, [(1, "a spring day in Paris"), (2, "so " + item), (3, "no more")])
    assert sorted(r.doc_id for r in corpus_pipeline.benchmark_items(spark, docs, str(tmp_path)).collect()) == [1, 3]


def test_null_and_repeated_ids_stay_apart(spark, tmp_path):
    spark.createDataFrame([("1", words(12, 4))], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(None, words(80, 5)), (None, words(80, 6)), (7, words(80, 7)), (7, words(80, 8)), (7, words(80, 8) + " end")]
    docs = documents(spark, rows)
    for stage, left in ((corpus_pipeline.quality, rows), (corpus_pipeline.benchmark_items, rows), (corpus_pipeline.repeated_passages, None), (corpus_pipeline.near_copies, None)):
        got = [(r.doc_id, r.text) for r in stage(spark, docs, str(tmp_path)).collect()]
        if left:
            assert sorted(got, key=str) == sorted(left, key=str)
        else:
            assert sorted(str(i) for i, _ in got) in (["7", "7", "None", "None"], ["7", "7", "7", "None", "None"])
            assert sum(len(text.split()) for _, text in got) in (320, 321)


def test_columns_named_like_those_of_the_stages_stay(spark, tmp_path):
    spark.createDataFrame([("1", words(12, 4))], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    own = (1, 2, "keep", [3], "me")
    table = spark.createDataFrame([(i, words(80, i), "en", "s", 1, *own) for i in range(3)],
                                  SCHEMA + ", row int, doc int, boilerplate string, component_id array<int>, kept_text string")
    for stage in (corpus_pipeline.quality, corpus_pipeline.near_copies, corpus_pipeline.repeated_passages, corpus_pipeline.benchmark_items):
        left = stage(spark, table, str(tmp_path))
        assert left.columns == table.columns
        assert [tuple(r)[5:] for r in left.collect()] == [own] * 3


@pytest.mark.parametrize("empty", [True, False])
def test_a_whole_run(spark, tmp_path, empty):
    menu, item = "home news about contact imprint", words(15, 90)
    texts = {i: words(70, i) + "\n" + menu for i in range(20)}
    passage = words(60, 91)
    texts |= {20: texts[3], 21: words(70, 92) + " " + item, 22: "too short", 23: None, 24: passage + " " + words(30, 93), 25: words(30, 94) + " " + passage, 26: ""}
    documents(spark, [(i, t or "") for i, t in texts.items()][: 0 if empty else None]).selectExpr(
        "doc_id", "case when doc_id <> 23 then text end text", "lang", "source", "n_chars").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("1", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    before = set(os.listdir(spark.conf.get("spark.checkpoint.dir"))) if os.path.isdir(spark.conf.get("spark.checkpoint.dir")) else set()
    got = {r.doc_id: r.ids for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    if empty:
        assert got == {}
        return
    want = {i: t.removesuffix("\n" + menu) for i, t in texts.items() if i < 20 or i == 24} | {25: texts[25][: -len(passage) - 1]}
    wanted = {r.doc_id: r.ids for r in encode_texts(documents(spark, want.items())).collect()}
    assert got == wanted
    new = set(os.listdir(spark.conf.get("spark.checkpoint.dir"))) - before
    assert len([x for x in new if x.startswith("stage-")]) == 1 and not [x for x in new if x.startswith(("sets-", "rows-"))]
