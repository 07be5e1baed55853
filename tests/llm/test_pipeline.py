"""The corpus pipeline from end to end, on small made-up tables that include odd rows."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, tokens string, rate int, slot int"
COLUMNS = ["doc_id", "text", "lang", "source", "n_chars", "tokens", "rate"]


def sentence(rng, n=60):
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 6))) for _ in range(n))


def write(spark, folder, docs, items, labels):
    spark.createDataFrame(docs, SCHEMA).write.parquet(folder + "/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(folder + "/benchmark.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(folder + "/labels.parquet")
    return folder


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    rng = random.Random(9)
    texts = {i: sentence(rng) for i in range(40)}
    item = sentence(rng, 30)
    texts[40] = texts[3] + " one more"
    texts[41] = texts[3]
    texts[42] = sentence(rng) + " " + item
    texts |= {43: None, 44: "", 45: "12 !?", 46: "x", 47: "word " * 50_000}
    rows = [(i, t, "aa" if i % 2 else None, None, None, "clash", 1, 7) for i, t in texts.items()]
    rows += [rows[5]] * 3 + [(None, sentence(rng), None, None, None, None, None, None)]
    labels = [(i, 1, 0) for i in range(0, 40, 2)] + [(None, 1, 0), (999, 0, None), (1, None, None)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    return write(spark, folder, rows, [(0, item), (1, None), (2, "a b")], labels)


def test_each_stage_returns_whole_documents_and_its_decisions_hold(spark, tables):
    docs = spark.read.parquet(tables + "/documents.parquet")
    every = {r.doc_id: r.text for r in docs.collect()}
    dropped = {"language": {43, 44, 45}, "near copies": {40, 41}, "benchmark passages": {42}}
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, tables)
        for i in dropped[name]:
            del every[i]
        rows = docs.collect()
        assert {r.doc_id: r.text for r in rows} == every, name
        assert docs.columns == COLUMNS + ["slot"]
    assert len(rows) == len(every)


def test_rows_without_an_id_and_texts_that_share_one(spark, tmp_path):
    rng = random.Random(2)
    item, copied, lone, nameless, clean = (sentence(rng) for _ in range(5))
    rows = [(1, copied), (2, copied + " more"), (2, lone), (None, copied + " again"), (None, nameless),
            (None, nameless + " too"), (None, item), (3, item + " x"), (3, clean)]
    folder = write(spark, str(tmp_path), [r + (None,) * 6 for r in rows], [(0, item)], [])
    docs = spark.read.parquet(folder + "/documents.parquet")
    kept = {(r.doc_id, r.text) for r in corpus_pipeline.keep_one_of_near_copies(spark, docs, folder).collect()}
    assert kept - {(None, nameless), (None, nameless + " too")} == {(1, copied), (2, lone), (3, item + " x"), (3, clean)}
    assert len(kept) == 5
    kept = {(r.doc_id, r.text) for r in corpus_pipeline.drop_benchmark_passages(spark, docs, folder).collect()}
    assert kept == set(rows) - {(None, item), (3, item + " x")}


def test_run_places_each_kept_document_once(spark, tables):
    found = corpus_pipeline.run(spark, tables)
    rows = found.collect()
    assert found.columns == COLUMNS + ["shard", "slot"]
    assert len({r.doc_id for r in rows}) == len(rows) > 30
    assert len({(r.shard, r.slot) for r in rows}) == len(rows)


def test_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write(spark, str(tmp_path), [], [], [])).count() == 0
