"""Scalar cleaning rules on single values."""

import datetime as dt
import os
import random
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from spendlens.functions import money as m
from spendlens.functions import times as t
from spendlens.functions.payments import normalize_payment
from spendlens.functions.taxonomy import category_expr, collect_rules
from spendlens.sources import tables


def one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_localize(spark):
    vals = ["2024-01-01T03:30:00Z", "2024-03-10T07:30:00Z", "2024-01-01T03:30:00+02:00",
            "2024-01-01T03:30:00.000Z", "2024-01-01T08:30:00", "", "Not Available", "2024",
            "2024-02-30T00:00:00Z", "20240310T073000Z", "03/10/2024 07:30", None]
    zone = "America/Detroit"
    got = one_col(spark, vals, lambda c: F.struct(t.local_date(t.parse_instant(c), zone),
                                                    t.local_hour(t.parse_instant(c), zone)))
    D = dt.date
    assert [tuple(g) for g in got[:5]] == [(D(2023, 12, 31), 22), (D(2024, 3, 10), 3), (D(2023, 12, 31), 20),
                                          (D(2023, 12, 31), 22), (D(2024, 1, 1), 3)]
    assert all(tuple(g) == (None, None) for g in got[5:])


def test_money_and_quantity(spark):
    got = one_col(spark, ["12.5", "1e2", "-3", "1,234.56", "$5", "", " 7.38 ", "nan", "1_000", "2.675",
                          "14.845", None], m.money)
    assert got == [Decimal(x) for x in ("12.50", "100.00", "-3.00", "0.00", "0.00", "0.00", "7.38", "0.00",
                                        "0.00", "2.68", "14.84", "0.00")]
    q = one_col(spark, ["0", "", "Not Available", "2.9", "0.5", "3", None], m.quantity)
    assert q == [1, 1, 1, 2, 0, 3, 1]


def test_exact_rounding(spark):
    df = spark.createDataFrame([(Decimal("1.005"), Decimal("1")), (Decimal("-1.005"), Decimal("1")),
                                (Decimal("10"), Decimal("3")), (Decimal("1"), Decimal("0"))],
                               "n decimal(18,6), d decimal(18,6)")
    away = [r[0] for r in df.select(m.ratio_half_away(F.col("n"), F.col("d"), 2)).collect()]
    assert away == [Decimal("1.01"), Decimal("-1.01"), Decimal("3.33"), None]
    up = [r[0] for r in df.select(m.ratio_half_up(F.col("n") * 100, F.col("d") * 200, 0)).collect()]
    assert up == [Decimal("1"), Decimal("-1"), Decimal("2"), None]


def test_payments(spark):
    got = one_col(spark, ["Visa - 1111 and Gift Certificate/Card", "Visa - 1 and Visa - 2", "1234", "",
                          None, "Visa-123", "Points and Visa ending in 1234", "Not Available"],
                  normalize_payment)
    assert got == ["Gift Card + Visa", "Visa + Visa", "Other", "Other", "Other", "Visa",
                   "Points + Visa ending in", "Not Available"]


@pytest.fixture(scope="module")
def rules(spark):
    return collect_rules(tables.category_rules(spark, os.path.join(data_dir(), "sf0.001")))


@pytest.mark.parametrize("name,label", [
    ("Dog Food", "Grocery & Food"), ("Hair Oil", "Grocery & Food"), ("Soap Dispenser", "Health & Personal Care"),
    ("USB Flash Drive", "Beauty & Cosmetics"), ("Desk Lamp with USB Port", "Electronics & Tech"),
    ("Adjustable Table", "Home & Kitchen"), ("Smart Watch", "Clothing & Accessories"),
    ("Yoga Leggings", "Clothing & Accessories"), ("Gel Pens", "Other"), ("", "Other"), (None, "Other"),
    ("Hot Dog Bun", "Pet Supplies"), ("Hotdog", "Other"), ("CAT TOWER", "Pet Supplies"),
    ("Teapot", "Other"), ("Green Tea", "Grocery & Food"), ("Tea_bags", "Other"), ("Teaé", "Other"),
])
def test_categories(spark, rules, name, label):
    assert one_col(spark, [name], lambda c: category_expr(c, rules)) == [label]


def test_share_of_any_amount_is_exact(spark):
    rng = random.Random(1)
    amount = lambda e: Decimal(rng.randrange(-10 ** (e + 5), 10 ** (e + 6))) / 10 ** 6
    rows = [tuple(amount(rng.choice([1, 3, 9, 10, 12, 15])) for _ in range(3)) for _ in range(500)]
    rows += [(Decimal("0.05"), Decimal(-1), Decimal(2)), (Decimal(1), Decimal(1), Decimal(0)),
             (Decimal(10 ** 16 - 1), Decimal(10 ** 16 - 1), Decimal("0.000001"))]
    df = spark.createDataFrame(rows, "a decimal(38,6), t decimal(38,6), v decimal(38,6)")
    for r in df.withColumn("share", m.share_half_away(F.col("a"), F.col("t"), F.col("v"))).collect():
        cents = Fraction(r.a) * Fraction(r.t) / Fraction(r.v) * 100 if r.v else None
        whole = None if cents is None else int(abs(cents) + Fraction(1, 2)) * (1 if cents > 0 else -1)
        assert r.share == (None if whole is None or abs(whole) >= 10 ** 18 else Decimal(whole) / 100), r


def test_an_instant_ends_with_its_text(spark):
    texts = ["2024-01-01T00:00:00Z", "2024-01-01T00:00:00Z\n", "2024-01-01T00:00:00\n", "2024-01-01T00:00:00+05:30\r\n"]
    df = spark.createDataFrame([(x,) for x in texts], "x string").select(t.parse_instant(F.col("x")).isNotNull().alias("ok"))
    assert [r.ok for r in df.collect()] == [True, False, False, False]
