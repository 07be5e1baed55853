"""All-time reports per shopper over the stored tables.

Each report groups by ``account_id`` plus its own key, so it partially
aggregates on the map side and shuffles one row per group and partition. Only
groups with data appear. Money sums stay DECIMAL(18,2); rounded ratios are
computed exactly (half away from zero) from integer units.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions import money as m
from spendlens.functions import times as t

SUNDAY_FIRST = ["Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat"]
# Line-total bands of the all-time report: lower bound inclusive, ASCII hyphens.
PRICE_BANDS = [(10, "<$10"), (25, "$10-25"), (50, "$25-50"), (100, "$50-100"), (250, "$100-250")]
TOP_BAND = "$250+"


def _money_sum(c: str) -> F.Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast(m.MONEY)


def is_late(hour: F.Column) -> F.Column:
    """Late night: 22:00 to 03:59 local time."""
    return (hour >= 22) | (hour < 4)


def order_totals(items: DataFrame, orders: DataFrame, refunds: DataFrame) -> DataFrame:
    """Per order: ``order_date``, summed ``order_total``, ``n_items`` and ``refunded`` (0 if none)."""
    per_order = items.groupBy("order_key").agg(
        F.sum("total").alias("order_total"), F.count(F.lit(1)).alias("n_items"))
    refunded = refunds.groupBy("order_key").agg(F.sum("amount").alias("refunded"))
    return (orders.join(per_order, "order_key")
            .join(refunded, "order_key", "left")
            .select("order_key", "account_id", "order_date",
                    F.col("order_total").cast(m.MONEY).alias("order_total"),
                    "n_items",
                    F.coalesce(F.col("refunded"), F.lit(0)).cast(m.MONEY).alias("refunded")))


def monthly_spend(items: DataFrame) -> DataFrame:
    """Per account and ``yyyy-MM`` of item date: spend, distinct orders and lines."""
    return (items.groupBy("account_id", t.month_text(F.col("date")).alias("month"))
            .agg(_money_sum("total").alias("spend"),
                 F.countDistinct("order_key").alias("orders"),
                 F.count(F.lit(1)).alias("items")))


def _order_refund_totals(items: DataFrame, refunds: DataFrame) -> DataFrame:
    """Per refunded order: ``R`` (refund sum) and ``T`` (item total sum)."""
    r = refunds.groupBy("order_key").agg(F.sum("amount").alias("R"))
    tt = items.groupBy("order_key").agg(F.sum("total").alias("T"))
    return r.join(tt, "order_key")


def _share(total: F.Column) -> F.Column:
    return F.try_divide(F.col("R").cast("double") * total.cast("double"), F.col("T").cast("double"))


def allocate_refunds(items: DataFrame, refunds: DataFrame) -> DataFrame:
    """Each refunded order's refunds spread over its lines by line total (null if T = 0)."""
    per_order = _order_refund_totals(items, refunds)
    return (items.join(per_order, "order_key")
            .select("item_id", F.when(F.col("T") != 0, _share(F.col("total"))).alias("refunded_share")))


def totals(items: DataFrame, refunds: DataFrame) -> DataFrame:
    """Per account: gross, refunded and net (null without refunds), orders, lines,
    average order value (2 dp) and refund rate (1 dp)."""
    spend = items.groupBy("account_id").agg(
        F.sum("total").alias("gross"), F.countDistinct("order_key").alias("orders"),
        F.count(F.lit(1)).alias("items"))
    refunded = refunds.groupBy("account_id").agg(F.sum("amount").alias("refunded"))
    j = spend.join(refunded, "account_id", "left")
    return j.select(
        "account_id",
        F.col("gross").cast(m.MONEY).alias("gross_spend"),
        F.col("refunded").cast(m.MONEY).alias("refunded"),
        (F.col("gross") - F.col("refunded")).cast(m.MONEY).alias("net_spend"),
        "orders", "items",
        m.ratio_half_away(F.col("gross"), F.col("orders"), 2).cast(m.MONEY).alias("avg_order_value"),
        m.ratio_half_away(F.col("refunded") * F.lit(100), F.col("gross"), 1)
        .cast("decimal(18,1)").alias("refund_rate_pct"))


def yearly_spend_vs_refund(order_rollup: DataFrame) -> DataFrame:
    """Per account and year of the order date: spend, refunds and orders of those orders."""
    return (order_rollup.groupBy("account_id", t.year_text(F.col("order_date")).alias("year"))
            .agg(_money_sum("order_total").alias("spend"), _money_sum("refunded").alias("refunded"),
                 F.count(F.lit(1)).alias("orders")))


def category_spend(items: DataFrame) -> DataFrame:
    """Per account and category: spend, lines and mean line total (2 dp)."""
    g = items.groupBy("account_id", "category").agg(
        F.sum("total").alias("spend"), F.count(F.lit(1)).alias("items"))
    return g.select("account_id", "category", F.col("spend").cast(m.MONEY).alias("spend"), "items",
                    m.ratio_half_away(F.col("spend"), F.col("items"), 2).cast(m.MONEY).alias("avg_item"))


def day_of_week(items: DataFrame) -> DataFrame:
    """Per account and weekday (Sunday = 0): spend and lines."""
    num = (F.dayofweek("date") - 1).alias("weekday_num")
    g = items.groupBy("account_id", num).agg(
        _money_sum("total").alias("spend"), F.count(F.lit(1)).alias("items"))
    names = F.array(*[F.lit(d) for d in SUNDAY_FIRST])
    return g.select("account_id", F.element_at(names, F.col("weekday_num") + 1).alias("weekday"),
                    F.col("weekday_num").cast("int").alias("weekday_num"), "spend", "items")


def hourly_items(items: DataFrame) -> DataFrame:
    """Per account and local hour: lines and spend."""
    return items.groupBy("account_id", "hour").agg(
        F.count(F.lit(1)).alias("items"), _money_sum("total").alias("spend"))


def late_night_share(items: DataFrame) -> DataFrame:
    """Per account: percent of lines bought 22:00-04:00, 1 dp."""
    g = items.groupBy("account_id").agg(
        F.count_if(is_late(F.col("hour"))).alias("late"), F.count(F.lit(1)).alias("n"))
    return g.select("account_id", m.ratio_half_away(F.col("late") * F.lit(100), F.col("n"), 1)
                    .cast("decimal(18,1)").alias("late_night_pct"))


def refund_reasons(refunds: DataFrame) -> DataFrame:
    """Per account and exact reason text: refund rows and money."""
    return refunds.groupBy("account_id", "reason").agg(
        F.count(F.lit(1)).alias("refunds"), _money_sum("amount").alias("amount"))


def payment_mix(items: DataFrame) -> DataFrame:
    """Per account and payment label: lines and spend."""
    return items.groupBy("account_id", "payment").agg(
        F.count(F.lit(1)).alias("items"), _money_sum("total").alias("spend"))


def price_band(total: F.Column) -> F.Column:
    """All-time band label of a line total (negatives fall in the first band)."""
    expr = None
    for upper, label in PRICE_BANDS:
        cond = total < F.lit(upper)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(TOP_BAND))


def price_bands(items: DataFrame) -> DataFrame:
    """Per account and band with items: lines and the smallest total in the band."""
    return items.groupBy("account_id", price_band(F.col("total")).alias("band")).agg(
        F.count(F.lit(1)).alias("items"), F.min("total").cast(m.MONEY).alias("band_min"))


def top_spend_days(items: DataFrame, k: int = 10) -> DataFrame:
    """Per account, the ``k`` dates with the highest spend (ties: earlier date first)."""
    days = items.groupBy("account_id", "date").agg(
        _money_sum("total").alias("spend"), F.count(F.lit(1)).alias("items"))
    w = Window.partitionBy("account_id").orderBy(F.desc("spend"), F.asc("date"))
    return (days.withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= k)
            .select("account_id", "date", "spend", "items", F.col("rank").cast("int")))


def refund_rate_by_category(items: DataFrame, refunds: DataFrame) -> DataFrame:
    """Per account and category: spend, estimated refunds from allocated shares, and rate."""
    per_order = _order_refund_totals(items, refunds)
    shared = items.join(per_order, "order_key", "left").withColumn(
        "share", F.when(F.col("T") != 0, _share(F.col("total"))))
    g = shared.groupBy("account_id", "category").agg(
        F.sum("total").alias("spend"), F.sum(F.coalesce("share", F.lit(0.0))).alias("refunded_est"))
    return g.select("account_id", "category", F.col("spend").cast(m.MONEY).alias("spend"),
                    "refunded_est",
                    F.when(F.col("spend") != 0, F.try_divide(
                        F.col("refunded_est") * F.lit(100.0), F.col("spend").cast("double")))
                    .alias("refund_pct_est"))


ReportFn = Callable[[DataFrame, DataFrame, DataFrame], DataFrame]

# The twelve named reports, in their fixed order; each takes (items, orders, refunds).
REPORTS: dict[str, ReportFn] = {
    "totals": lambda i, o, r: totals(i, r),
    "yearly_spend_vs_refund": lambda i, o, r: yearly_spend_vs_refund(order_totals(i, o, r)),
    "monthly_spend": lambda i, o, r: monthly_spend(i),
    "category_spend": lambda i, o, r: category_spend(i),
    "day_of_week": lambda i, o, r: day_of_week(i),
    "hourly_items": lambda i, o, r: hourly_items(i),
    "late_night_share": lambda i, o, r: late_night_share(i),
    "refund_reasons": lambda i, o, r: refund_reasons(r),
    "payment_mix": lambda i, o, r: payment_mix(i),
    "price_bands": lambda i, o, r: price_bands(i),
    "top_spend_days": lambda i, o, r: top_spend_days(i),
    "refund_rate_by_category": lambda i, o, r: refund_rate_by_category(i, r),
}


def run_report(items: DataFrame, orders: DataFrame, refunds: DataFrame,
               name: str | None = None) -> dict[str, DataFrame]:
    """Run one named report, or all twelve in fixed order.

    An unknown name raises ``KeyError`` listing the choices.
    """
    if name is not None and name not in REPORTS:
        raise KeyError("unknown report %r; choose one of: %s" % (name, ", ".join(REPORTS)))
    names = [name] if name is not None else list(REPORTS)
    return {n: REPORTS[n](items, orders, refunds) for n in names}


def reports_as_rows(reports: dict[str, DataFrame]) -> DataFrame:
    """All report rows in one frame: ``position, report, account_id, row`` (row as JSON)."""
    parts = []
    for pos, (name, df) in enumerate(reports.items()):
        others = [c for c in df.columns if c != "account_id"]
        parts.append(df.select(F.lit(pos).alias("position"), F.lit(name).alias("report"),
                               "account_id", F.to_json(F.struct(*others)).alias("row")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
