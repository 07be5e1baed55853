"""Category suggestions on made-up product names: held-out accuracy, case, and nothing to learn from."""

import random

from spendlens.operators.suggestions import suggest_categories

SCHEMA = "product_name string, category string"
WORDS = {"Food": ["rice", "tea", "nuts", "oat"], "Tools": ["drill", "wrench", "hammer", "saw"], "Toys": ["doll", "puzzle", "kite", "lego"]}


def names(n=400):
    rng = random.Random(5)
    out = {}
    for _ in range(n):
        category = rng.choice(list(WORDS))
        parts = rng.choices(WORDS[category], k=2) + rng.choices(["big", "blue", "set", "of", "12", "Ünique", "x"], k=3)
        rng.shuffle(parts)
        out[" ".join(parts)] = category
    return out


def test_held_out_and_unknown_names(spark):
    known = names()
    odd = {"Zzz": "Other", "KITE zzz": "Other", "kite ZZZ": "Other", "": "Other", None: "Other"}
    rows = suggest_categories(spark.createDataFrame([*known.items(), *odd.items()], SCHEMA)).collect()
    found = {r.product_name: r for r in rows}
    assert len(found) == len(rows)
    assert set(found) == {n for n in known if len(n) % 5 == 0} | set(odd) - {None}
    assert all(r.suggestion in WORDS and 0 < r.confidence <= 1 for r in rows)
    judged = [r.suggestion == r.category for r in rows if r.category != "Other"]
    assert len(judged) > 40 and sum(judged) >= 0.95 * len(judged)
    assert found["KITE zzz"].suggestion == "Toys"
    assert found["KITE zzz"][2:] == found["kite ZZZ"][2:]


def test_nothing_to_learn_from(spark):
    for rows in ([], [("abcde", "Food"), ("thing", "Other")]):
        found = suggest_categories(spark.createDataFrame(rows, SCHEMA))
        assert found.count() == 0 and found.columns == ["product_name", "category", "suggestion", "confidence"]
