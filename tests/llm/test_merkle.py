"""The hash tree against a plain one, with block sizes and group sizes around their limits."""

import hashlib
import itertools

import pytest
from pyspark.sql import functions as F

from spendlens.llm import merkle

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, leaf string, place int"
COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(row):
    return sha("".join("-" if v is None else "%d:%s" % (len(str(v).encode()), v) for v in row[:5]))


def climb(nodes, at):
    """The root of ``nodes`` and the digests beside number ``at``."""
    beside = ""
    while len(nodes) > 1:
        run = at // 8 * 8
        beside += "".join(nodes[run:at] + nodes[at + 1:run + 8])
        nodes = [sha("".join(nodes[k:k + 8])) for k in range(0, len(nodes), 8)]
        at //= 8
    return nodes[0], beside


def expected(rows):
    order = lambda r: (r[0] is not None, r[0], leaf_of(r))
    name = lambda r: (r[2] is not None, (r[2] or "").encode())
    groups = [sorted(g, key=order) for _, g in itertools.groupby(sorted(rows, key=name), name)]
    leaves = [[leaf_of(r) for r in g] for g in groups]
    subroots = [climb(own, 0)[0] for own in leaves]
    out = []
    for k, own in enumerate(leaves):
        root, above = climb(subroots, k)
        for i, leaf in enumerate(own):
            out.append((groups[k][i][0], leaf, subroots[k], root, sha(climb(own, i)[1] + above)))
    return sorted(out, key=str)


def rows_of(sizes):
    rows, i = [], 0
    for lang, n in sizes.items():
        for _ in range(n):
            i += 1
            rows.append((i * 7 % 9973, None if i % 5 == 0 else "sé", lang, i, None if i % 11 == 0 else "Text %d É" % i, "x", 1))
    return rows


@pytest.mark.parametrize("sizes", [{"en": 1}, {None: 3, "en": 8}, {None: 1, "": 9, "de": 64, "en": 65, "fr": 512},
                                   {"aa": 513, "b": 4200, "é": 2}, {"l%02d" % k: 1 for k in range(20)}])
def test_proofs_match_a_plain_tree(spark, sizes):
    rows = rows_of(sizes)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3).withColumn(
        "copy", F.struct("doc_id", "source", "lang", "n_chars", F.when(
            F.col("doc_id") % 3 == 0, F.lower("text")).otherwise(F.col("text")).alias("text")))
    found = merkle.verify_copies(docs, COLUMNS, "copy").collect()
    assert sorted([tuple(r[:5]) for r in found], key=str) == expected(rows)
    text = {r[0]: r[4] for r in rows}
    assert {r.doc_id: r.verified for r in found} == {i: i % 3 != 0 or t is None for i, t in text.items()}


def test_rows_without_an_id_and_repeated_rows(spark):
    rows = rows_of({"en": 30})
    rows += rows[:3] + [(None, None, None, None, None, None, None)] * 2 + [(None, "a", "en", 1, "b" * 100_000, "", 0)]
    found = merkle.proofs(spark.createDataFrame(rows, SCHEMA), COLUMNS, keep=("place",))
    found = found.select("doc_id", "leaf", "subroot", "root", merkle.proof_digest(F.col("siblings"))).collect()
    # Equal rows have equal leaves but a place each.
    assert sorted([tuple(r) for r in found], key=str) == expected(rows)


def test_empty_table(spark):
    assert merkle.proofs(spark.createDataFrame([], SCHEMA), COLUMNS).count() == 0
