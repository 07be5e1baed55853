"""End-to-end golden: cleaning, refunds, reports and range analytics on a hand-worked history."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest

import golden
from conftest import data_dir
from spendlens.functions.taxonomy import collect_rules
from spendlens.operators import behavior as bh
from spendlens.operators import reports as rp
from spendlens.operators.quality import check_constraints, load_summary
from spendlens.plans.build import build
from spendlens.sources import tables

D = dt.date


@pytest.fixture(scope="module")
def built(spark):
    rules = collect_rules(tables.category_rules(spark, os.path.join(data_dir(), "sf0.001")))
    return build(golden.order_history(spark), golden.refund_details(spark), rules)


@pytest.fixture(scope="module")
def stored(built):
    return built.tables()


@pytest.fixture(scope="module")
def facts(spark, stored):
    return bh.RangeFacts(stored.items, stored.orders, stored.refunds, golden.range_requests(spark))


def by(df, key):
    return {r[key]: r for r in df.collect()}


def test_orders(built):
    got = sorted((r.order_key, r.order_date) for r in built.orders.collect())
    assert got == [(0, D(2023, 12, 31)), (1, D(2024, 1, 2)), (2, D(2024, 3, 10))]


def test_items(built):
    rows = sorted(built.items.collect(), key=lambda r: r.item_id)
    assert [r.item_id for r in rows] == [1, 2, 3, 4, 5]
    assert [r.total for r in rows] == [Decimal(x) for x in ("30.00", "10.00", "100.00", "250.00", "0.00")]
    assert [r.hour for r in rows] == [22, 10, 12, 3, 3]
    assert [r.quantity for r in rows] == [1, 2, 1, 1, 1]
    assert [r.category for r in rows] == ["Grocery & Food", "Electronics & Tech", "Clothing & Accessories",
                                          "Other", "Pet Supplies"]
    assert [r.payment for r in rows] == ["Visa", "Visa", "Gift Card + Visa", "Other", "Other"]
    assert rows[1].shipping_charge == Decimal("4.99")


def test_refunds(built):
    rows = sorted((r.order_key, r.amount, r.reason, r.refund_date) for r in built.refunds.collect())
    assert rows == [
        (0, Decimal("10.00"), "Customer return", D(2024, 1, 10)),
        (0, Decimal("10.00"), "Customer return", D(2024, 1, 10)),
        (1, Decimal("40.00"), "Unknown", D(2024, 1, 19)),
        (1, Decimal("60.00"), "Damaged", D(2024, 1, 15)),
    ]
    assert sorted(r.refund_id for r in built.refunds.collect()) == [1, 2, 3, 4]
    assert built.orphans.count() == 1


def test_summary_and_checks(built, stored):
    s = load_summary(stored.items, stored.refunds, built.orphans).collect()[0]
    assert (s.items, s.orders, s.gross, s.refunds, s.refunded, s.skipped) == (
        5, 3, Decimal("390.00"), 4, Decimal("120.00"), 1)
    assert all(r.violations == 0 for r in check_constraints(stored.orders, stored.items, stored.refunds).collect())


def test_totals_report(stored):
    t = rp.totals(stored.items, stored.refunds).collect()[0]
    assert (t.gross_spend, t.refunded, t.net_spend, t.orders, t.items) == (
        Decimal("390.00"), Decimal("120.00"), Decimal("270.00"), 3, 5)
    assert t.avg_order_value == Decimal("130.00")
    assert t.refund_rate_pct == Decimal("30.8")


def test_totals_without_refunds_is_null(stored):
    t = rp.totals(stored.items, stored.refunds.where("false")).collect()[0]
    assert t.refunded is None and t.net_spend is None and t.refund_rate_pct is None


def test_yearly_and_monthly(stored):
    ot = rp.order_totals(stored.items, stored.orders, stored.refunds)
    y = by(rp.yearly_spend_vs_refund(ot), "year")
    assert (y["2023"].spend, y["2023"].refunded, y["2023"].orders) == (Decimal("40.00"), Decimal("20.00"), 1)
    assert (y["2024"].spend, y["2024"].refunded, y["2024"].orders) == (Decimal("350.00"), Decimal("100.00"), 2)
    m = by(rp.monthly_spend(stored.items), "month")
    assert (m["2024-03"].spend, m["2024-03"].orders, m["2024-03"].items) == (Decimal("250.00"), 1, 2)


def test_late_night_and_bands(stored):
    assert rp.late_night_share(stored.items).collect()[0].late_night_pct == Decimal("60.0")
    bands = by(rp.price_bands(stored.items), "band")
    assert set(bands) == {"<$10", "$10-25", "$25-50", "$100-250", "$250+"}


def test_refund_rate_by_category(stored):
    r = by(rp.refund_rate_by_category(stored.items, stored.refunds), "category")
    assert r["Clothing & Accessories"].refund_pct_est == pytest.approx(100.0)
    assert r["Electronics & Tech"].refund_pct_est == pytest.approx(50.0)
    assert r["Grocery & Food"].refund_pct_est == pytest.approx(50.0)
    assert r["Other"].refund_pct_est == pytest.approx(0.0)
    assert r["Pet Supplies"].refund_pct_est is None


def test_range_kpis(facts):
    k = by(bh.range_kpis(facts), "request_id")
    assert set(k) == {1, 2, 3, 4}
    assert k[1].gross == Decimal("390.00") and k[1].refunded == Decimal("120.00")
    assert k[1].avg_monthly_spend == pytest.approx(97.5)
    assert (k[2].gross, k[2].refunded) == (Decimal("30.00"), Decimal("20.00"))
    assert (k[3].gross, k[3].refunded) == (Decimal("10.00"), Decimal("0.00"))


def test_monthly_trend_zero_fills(facts):
    rows = sorted((r.month, r.spend) for r in bh.monthly_trend(facts).collect() if r.request_id == 1)
    assert rows == [("2023-12", Decimal("30.00")), ("2024-01", Decimal("110.00")),
                    ("2024-02", Decimal("0.00")), ("2024-03", Decimal("250.00"))]


def test_spend_vs_refund_buckets(facts):
    rows = {r.bucket: r for r in bh.spend_vs_refund(facts).collect() if r.request_id == 1}
    assert (rows["2023"].spend, rows["2023"].refunded) == (Decimal("30.00"), Decimal("20.00"))
    assert (rows["2024"].spend, rows["2024"].refunded) == (Decimal("360.00"), Decimal("100.00"))


def test_behaviour_figures(facts):
    one = lambda df: by(df, "request_id")[1]
    assert one(bh.weekend_share(facts)).weekend_pct == pytest.approx(100 * 280 / 390)
    assert one(bh.longest_streak(facts)).days == 3
    assert one(bh.longest_gap(facts)).days == 68
    assert one(bh.busiest_day(facts)).date == D(2024, 3, 10)
    assert one(bh.biggest_month(facts)).month == "2024-03"
    c = one(bh.shopping_cadence(facts))
    assert (c.active_days, c.span_days) == (4, 71) and c.spend_per_day == pytest.approx(390 / 71)
    p = one(bh.shopper_persona(facts))
    assert p.title == "The Nocturnal Selective Keeper" and p.frequent is False
    assert one(bh.category_concentration(facts)).share_pct == 90
    s = one(bh.shipping_summary(facts))
    assert s.shipping_paid == Decimal("4.99") and s.free_pct == pytest.approx(80.0)
    o = one(bh.refunded_orders(facts))
    assert (o.refunded_orders, o.orders) == (2, 3)


def test_single_day_and_reversed_ranges(facts):
    streak = by(bh.longest_streak(facts), "request_id")
    gap = by(bh.longest_gap(facts), "request_id")
    assert streak[2].days == 1 and gap[2].days == 0
    resolved = by(facts.resolved, "request_id")
    assert (resolved[4].range_start, resolved[4].range_end) == (D(2024, 1, 1), D(2024, 3, 10))
    assert 5 not in resolved


def test_profiles_have_full_spines(facts):
    assert bh.hour_profile(facts).filter("request_id = 3").count() == 24
    assert bh.weekday_profile(facts).filter("request_id = 3").count() == 7
    hist = bh.price_histogram(facts).filter("request_id = 1").collect()
    assert len(hist) == 6 and sum(r.items for r in hist) == 5
