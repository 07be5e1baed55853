"""Fill-in-the-middle texts against plain Python, on made-up texts that include odd ones."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from spendlens.llm import fill_middle as fm

UNIT = re.compile("[A-Za-z]+|[^A-Za-z]", re.S)


def expected(doc_id, text):
    text = text or ""
    units = UNIT.findall(text)
    digest = hashlib.sha256(("1:%s" % ("" if doc_id is None else doc_id)).encode()).hexdigest()
    h = [int(digest[k:k + 8], 16) for k in range(0, 32, 8)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    parts = ["".join(units[:a]), "".join(units[a:b]), "".join(units[b:])]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    lengths = len(parts[0]), len(parts[1])
    if h[3] % 100 < 20:
        return len(units), "spm", *lengths, "<S>%s<P>%s<M>%s" % (parts[2], parts[0], parts[1])
    return len(units), "psm", *lengths, "<P>%s<S>%s<M>%s" % (parts[0], parts[2], parts[1])


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    pool = ["a", "word", "Été", " ", "\n", "1", "日本", "😀", "<", "P>", "S", ".", "\t"]
    odd = [None, "", "a", "é", "<M>", "x<P>y", "<", "word " * 40_000, "é" * 5_000, "\x00b"]
    return odd + ["".join(rng.choices(pool, k=rng.choice([1, 3, 40, 700]))) for _ in range(400)]


def test_matches_plain_python_and_restores(spark, texts):
    rows = [(i, t, "old", -1) for i, t in enumerate(texts)] + [(3, texts[3], "old", -1), (None, "no id", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, n int").repartition(3)
    found = fm.fill_in_middle(docs)
    assert found.columns == ["doc_id", "text", "form", "n", "prefix_chars", "middle_chars", "output"]
    found = found.withColumn("restored", fm.restored(found.output, found.form)).collect()
    assert len(found) == len(rows) and {r.form for r in found} == {"plain", "psm", "spm"}
    for r in found:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == expected(r.doc_id, r.text), r.doc_id
        assert r.restored == (r.text or "")


def test_cuts_at_every_unit(texts):
    for text in ["", "ab1 é", "a" * 300 + "é" * 300 + " b"]:
        units = UNIT.findall(text)
        ends = np.cumsum([0] + [len(u) for u in units])
        cuts = np.arange(len(units) + 1)
        # Neighbouring texts must not matter.
        column = pa.array(["zz"] + [text] * len(cuts) + [None])
        found = fm.cut_places(column, np.r_[0, cuts, 0], np.r_[0, np.full(len(cuts), len(units)), 0]).to_pylist()
        assert [r["prefix_chars"] for r in found[1:-1]] == list(ends)
        assert [r["n"] for r in found] == [1] + [len(units)] * len(cuts) + [0]


def test_empty_table(spark):
    assert fm.fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).count() == 0
