"""All stages of the corpus pipeline on a small folder of tables; all texts are made up for the test."""

import random

import pytest

import corpus_pipeline
from rollcall.llm import jaccard, tables

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def texts():
    r = random.Random(8)
    words = [a + b for a in ("ba", "ko", "mi", "tu", "re", "sa") for b in ("na", "lo", "ti", "gu", "pe", "do")]
    long = [" ".join(r.choice(words) for _ in range(120)) for _ in range(12)]
    short = [None, "", " ", *(" ".join(words[:n]) for n in range(1, 6))]
    return [*long, *long[:6], *(t + " end" for t in long[:3]), long[11] + " " + " ".join(words), *short, *short]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, "en", None if i % 3 else "web", len(t or "")) for i, t in enumerate(texts())]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, i % 2, 0) for i in range(12)], "doc_id long, quality int, toxic int").write.parquet(
        f"{path}/labels.parquet")
    item = " ".join(texts()[5].split()[20:50])
    spark.createDataFrame([(1, item), (2, None), (3, "")], "item_id long, text string").write.parquet(
        f"{path}/benchmark.parquet")
    return path


def test_stages_keep_and_drop(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    by_name = dict(corpus_pipeline.STAGES)
    ids = lambda df: {r["doc_id"] for r in df.collect()}
    assert len(corpus_pipeline.STAGES) == 5
    single = ids(by_name["n-gram Jaccard join"](spark, docs, folder))
    empty = {i for i, t in enumerate(texts()) if not (t or "").strip()}
    assert single >= set(range(12)) | empty and not single & set(range(12, 21))
    # Texts of one to five words are equal to their copies and to nothing else.
    assert single >= set(range(25, 30)) and not single & set(range(33, 38))
    clean = ids(by_name["benchmark decontamination"](spark, docs, folder))
    assert set(range(38)) - clean == {5, 17}
    for name, stage in corpus_pipeline.STAGES[:4]:
        assert stage(spark, docs, folder).columns == docs.columns, name
        assert stage(spark, docs.limit(0), folder).collect() == [], name


def test_run(spark, folder):
    found = {r["doc_id"]: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert found and 5 not in found and set(found) <= set(range(38))
    assert all(r["decoded"] == r["text"] for r in found.values())


@pytest.mark.parametrize("text", ["one", "one two", "a b c", "a b c d", "a b c d e", "a b c d e f"])
def test_short_texts_alone(spark, text):
    rows = spark.createDataFrame([(1, text), (2, text)], "doc_id long, text string")
    assert [r["component_id"] for r in jaccard.jaccard_groups(rows).collect()] == [1, 1]


def test_wide_rows_are_not_broadcast(spark):
    wide = spark.createDataFrame([(i, [i] * 5000) for i in range(20)], "id long, list array<long>")
    joined = spark.range(20)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plans = [joined.join(tables.small(wide, size=size), "id") for size in (1 << 20, 1 << 10)]
        found = ["BroadcastHashJoin" in p._jdf.queryExecution().executedPlan().toString() for p in plans]
        assert found == [True, False] and [p.count() for p in plans] == [20, 20]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
