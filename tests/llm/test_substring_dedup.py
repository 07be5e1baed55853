"""Passage removal against plain Python, on made-up texts that share passages of many lengths."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from spendlens.llm import substring_dedup as sd

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(rows, size):
    """Per row ``(words, removed, kept text)``, window by window."""
    words = [WORD.findall(text or "") for _, text in rows]
    first = {}
    for (i, _), own in zip(rows, words):
        for k in range(len(own) - size + 1):
            window = tuple(own[k:k + size])
            if i is not None:
                first[window] = min(i, first.get(window, i))
    out = []
    for (i, _), own in zip(rows, words):
        gone = set()
        for k in range(len(own) - size + 1 if i is not None else 0):
            if first[tuple(own[k:k + size])] < i:
                gone.update(range(k, k + size))
        out.append((i, len(own), len(gone), " ".join(w for k, w in enumerate(own) if k not in gone)))
    return out


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    vocabulary = ["".join(rng.choices("abcdé日", k=rng.randint(1, 7))) for _ in range(300)]
    words = lambda n: rng.choices(vocabulary, k=n)
    common = [words(rng.choice([6, 7, 30, 90])) for _ in range(12)]
    texts = [None, "", " \n ", "one", "a " * 5_000, " a" * 5_000 + "b", "x y z"]
    for _ in range(250):
        parts = [words(rng.randint(0, 40)) for _ in range(rng.randint(1, 4))]
        for _ in range(rng.randint(0, 3)):
            passage = rng.choice(common)
            cut = rng.randint(0, 3)
            parts.insert(rng.randint(0, len(parts)), passage[cut:len(passage) - rng.randint(0, 3)])
        texts.append(rng.choice([" ", "\t\n", "  "]).join(w for part in parts for w in part) + rng.choice(["", " "]))
    texts += texts[20:40]
    ids = rng.sample(range(10_000), len(texts))
    return [*zip(ids, texts), (ids[9], texts[9]), (ids[9], texts[30]), (None, texts[12]), (None, texts[12])]


@pytest.mark.parametrize("size", [1, 2, 7, 50])
def test_matches_plain_python(spark, rows, size):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, id string, n_words int")
    found = sd.without_repeats(docs.repartition(5), size=size)
    assert found.columns == ["doc_id", "text", "id", "n_words", "n_removed"]
    found = [(r.doc_id, r.n_words, r.n_removed, r.text) for r in found.collect()]
    assert sorted(found, key=str) == sorted(expected(rows, size), key=str)


def test_full_sketch_loses_nothing(spark, rows, monkeypatch):
    monkeypatch.setattr(sd, "sketch_bits", lambda _: 6)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    found = sd.without_repeats(docs, size=7).select("doc_id", "n_words", "n_removed", "text").collect()
    assert sorted(map(tuple, found), key=str) == sorted(expected(rows, 7), key=str)


def test_sketch_passes_few_single_windows(spark, rows):
    rng = random.Random(1)
    texts = [" ".join("%x" % rng.getrandbits(24) for _ in range(300)) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)) + [(999, texts[7])], "doc_id long, text string").repartition(4)
    sketch = sd.repeated_counters(docs, "text", 50, 20)
    batch = pa.RecordBatch.from_pydict({"id": [*range(200), 999], "text": texts + [texts[7]], "version": [0] * 201})
    (_, _, row, at, _, _, later), = sd._lots([batch], 50, sketch)
    assert set(at[row == 200]) == set(range(251)) and (row == 7).sum() == 251
    assert set(row[later]) == {200} and later.sum() == 251
    assert len(row) < 2 * 251 + 0.01 * 200 * 251


def test_lots_of_any_size_find_the_same(spark, rows, monkeypatch):
    monkeypatch.setattr(sd, "LOT", 50)
    monkeypatch.setattr("spendlens.llm.textops.SLICE_BYTES", 300)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    found = sd.without_repeats(docs, size=7).select("doc_id", "n_words", "n_removed", "text").collect()
    assert sorted(map(tuple, found), key=str) == sorted(expected(rows, 7), key=str)


def test_empty_table(spark):
    assert sd.without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_windows_share_few_groups():
    text = pa.array([" ".join(map(str, range(5_000)))])
    (_, data, bounds), = sd.slices(text)
    hashes, at, owner, groups = sd.windows(data, bounds, 50)
    assert len(hashes) == 4_951 == len(np.unique(hashes)) and len(np.unique(groups)) < 600
