"""Per-request range analytics: KPIs, zero-filled series, profiles, streaks and personas.

All metrics read :class:`RangeFacts`. Item and refund facts are first reduced to
per-(account, date) summaries. Sums over a range come from their running totals
(:mod:`spendlens.operators.running`), so a request costs two rows however long its range.
Metrics by label read the daily summaries of the request's months.

Distinct orders are counted exactly from two additive summaries: orders per day, and
orders per pair of consecutive purchase days of the order. Within any interval of days an
order's in-range days form one run, so (days in range) - (consecutive pairs in range) is 1
for an order with a line in range and 0 otherwise.

Series are zero-filled from spines built per request (months, buckets, bands,
weekdays, hours) and ratios are 0 on a zero divisor.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions import money as m
from spendlens.functions import times as t
from spendlens.operators import ranges as rg
from spendlens.operators import running as rn
from spendlens.operators import stretches as st
from spendlens.operators.reports import is_late

MONDAY_FIRST = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]
# Histogram bands of the dashboard: [lower, upper) with en-dash labels.
HISTOGRAM_BANDS = [("<$10", 0, 10), ("$10–25", 10, 25), ("$25–50", 25, 50),
                   ("$50–100", 50, 100), ("$100–250", 100, 250), ("$250+", 250, 10 ** 12)]
LATE_HOURS = (22, 23, 0, 1, 2, 3)
TOP_TREND_CATEGORIES = 6
TOP_REASONS = 6
TOP_PAYMENTS = 8
NOCTURNAL_AT, DAYLIGHT_AT = 20.0, 8.0
BOOMERANG_AT, SELECTIVE_AT = 40.0, 15.0
FREQUENT_AT = 30.0


def _msum(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(col), F.lit(0)).cast(m.MONEY)


def weekday_index(d: Column) -> Column:
    """0 for Monday to 6 for Sunday."""
    return F.pmod(F.dayofweek(d) + 5, F.lit(7))


def _histogram_band(total: Column) -> Column:
    expr = None
    for i, (_, lo, hi) in enumerate(HISTOGRAM_BANDS):
        cond = (total >= F.lit(lo)) & (total < F.lit(hi))
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr


class RangeFacts:
    """Resolved requests plus the per-day summaries every range metric reads."""

    def __init__(self, items: DataFrame, orders: DataFrame, refunds: DataFrame,
                 requests: DataFrame, cancelled: DataFrame | None = None):
        self.items = items
        self.orders = orders
        self.refunds = refunds
        self.requests = requests
        self.cancelled = cancelled

    # --- requests ---------------------------------------------------------
    @cached_property
    def bounds(self) -> DataFrame:
        return rg.date_bounds(self.items)

    @cached_property
    def resolved(self) -> DataFrame:
        return rg.resolve_ranges(self.requests, self.bounds)

    @cached_property
    def request_months(self) -> DataFrame:
        return rg.request_months(self.resolved, self.bounds)

    # --- per-day summaries --------------------------------------------------
    @cached_property
    def order_days(self) -> DataFrame:
        return self.items.select("account_id", "order_key", "date").distinct()

    @cached_property
    def day_facts(self) -> DataFrame:
        """Per (account, date): spend, lines, late lines, shipping, free lines, orders."""
        per_day = self.items.groupBy("account_id", "date").agg(
            F.sum("total").alias("spend"),
            F.count(F.lit(1)).alias("lines"),
            F.count_if(is_late(F.col("hour"))).alias("late"),
            F.sum("shipping_charge").alias("shipping"),
            F.count_if(F.col("shipping_charge") <= 0).alias("free"))
        orders = self.order_days.groupBy("account_id", "date").agg(
            F.count(F.lit(1)).alias("day_orders"))
        return per_day.join(orders, ["account_id", "date"])

    @cached_property
    def order_pairs(self) -> DataFrame:
        """Per (account, date, next_date): orders whose consecutive purchase days these are."""
        w = Window.partitionBy("account_id", "order_key").orderBy("date")
        return (self.order_days.withColumn("next_date", F.lead("date").over(w))
                .filter(F.col("next_date").isNotNull())
                .groupBy("account_id", "date", "next_date").agg(F.count(F.lit(1)).alias("pairs")))

    @cached_property
    def dated_refunds(self) -> DataFrame:
        """Refunds with their order's earliest date; numbered ones have to look it up."""
        if "order_date" in self.refunds.columns:
            return self.refunds
        return self.refunds.join(self.orders.select("order_key", "order_date"), "order_key")

    @cached_property
    def refund_days(self) -> DataFrame:
        """Per (account, order date): refunded money, refund rows and refunded orders."""
        return (self.dated_refunds.groupBy("account_id", F.col("order_date").alias("date"))
                .agg(F.sum("amount").alias("refunded"), F.count(F.lit(1)).alias("refund_rows"),
                     F.countDistinct("order_key").alias("refunded_orders")))

    # --- sums over ranges ----------------------------------------------------
    @cached_property
    def running_days(self) -> DataFrame:
        """All daily figures in one table: of purchases, refunds, and of orders' consecutive purchase days."""
        days = self.day_facts.withColumns({
            "active_days": F.lit(1), "weekend_spend": F.when(weekday_index(F.col("date")) >= 5, F.col("spend"))})
        parts = [self.refund_days, self.order_pairs.select("account_id", "date", F.col("pairs").alias("begun")),
                 self.order_pairs.select("account_id", F.col("next_date").alias("date"), F.col("pairs").alias("ended"))]
        for part in parts:
            days = days.unionByName(part, allowMissingColumns=True)
        return days

    def range_figures(self, ranges: DataFrame, keys: list[str]) -> DataFrame:
        """Per range (``account_id, range_start, range_end``), its ``keys``, the sums of all daily figures and ``orders``."""
        sums = rn.range_sums(self.running_days, ranges, keys, before=("begun", "ended"))
        spanning = rn.spanning_pairs(self.order_pairs, ranges, keys)
        # Pairs that end inside the range, less those of them that began before it.
        inside = F.col("ended") - (F.col("begun_before") - F.col("ended_before") - F.col("spanning"))
        return sums.join(spanning, keys).withColumn("orders", F.col("day_orders") - inside)

    def per_request(self, agg: DataFrame, defaults: dict[str, Column]) -> DataFrame:
        """Every resolved request left-joined to ``agg`` with zero defaults."""
        j = self.resolved.join(agg, "request_id", "left")
        for name, value in defaults.items():
            j = j.withColumn(name, F.coalesce(F.col(name), value))
        return j

    # --- results that several metrics share -------------------------------------
    @cached_property
    def summary(self) -> DataFrame:
        return range_summary(self)

    @cached_property
    def stretches(self) -> DataFrame:
        """Per request with purchases: its longest streak and gap and its best day."""
        return st.range_stretches(self.day_facts, self.resolved, ["request_id"])

    @cached_property
    def trend(self) -> DataFrame:
        return monthly_trend(self)

    @cached_property
    def categories(self) -> DataFrame:
        return category_breakdown(self)

    def bucketed(self, df: DataFrame, date_col: str = "date") -> DataFrame:
        """Add the request's trend ``bucket``: years when the range spans several, else months."""
        yearly = F.year("range_start") != F.year("range_end")
        d = F.col(date_col)
        return df.withColumn("bucket", F.when(yearly, t.year_text(d)).otherwise(t.month_text(d)))

    def parts(self, months: Column, out: str, text: Column) -> DataFrame:
        """Every request's range cut into calendar parts of so many ``months`` (1 or 12), each named by its first day.

        Each part is a range of its own, with ``request_id`` and its name ``out``.
        """
        unit = lambda d: F.when(months == 12, F.trunc(d, "year")).otherwise(F.trunc(d, "month"))
        count = (F.months_between(unit("range_end"), unit("range_start")) / months).cast("int")
        first = F.transform(F.sequence(F.lit(0), count), lambda k: F.add_months(unit("range_start"), k * months))
        each = self.resolved.withColumn("first", F.explode(first))
        return each.select(
            "request_id", "account_id", text.alias(out), F.greatest("range_start", "first").alias("range_start"),
            F.least("range_end", F.date_sub(F.add_months("first", months), 1)).alias("range_end"))

    @cached_property
    def buckets(self) -> DataFrame:
        """Trend buckets per request: every year, or every month, the range touches, as ranges."""
        yearly = F.year("range_start") != F.year("range_end")
        name = F.when(yearly, t.year_text(F.col("first"))).otherwise(t.month_text(F.col("first")))
        return self.parts(F.when(yearly, 12).otherwise(1), "bucket", name)

    @cached_property
    def months(self) -> DataFrame:
        """Every month of every request, as ranges."""
        return self.parts(F.lit(1), "month", t.month_text(F.col("first")))


# --- headline numbers ----------------------------------------------------------

def range_summary(f: RangeFacts) -> DataFrame:
    """Every per-request scalar in one row per resolved request (zeros when empty)."""
    figures = f.range_figures(f.resolved, ["request_id"]).withColumnsRenamed({"spend": "gross", "lines": "items"})
    span = F.greatest(F.lit(1), F.datediff("range_end", "range_start") + 1)
    months = ((F.year("range_end") - F.year("range_start")) * 12
              + F.month("range_end") - F.month("range_start") + 1)
    return (f.resolved.join(figures, "request_id")
            .withColumn("span_days", span.cast("int")).withColumn("n_months", months))


def range_kpis(f: RangeFacts) -> DataFrame:
    s = f.summary
    return s.select(
        "request_id",
        F.col("gross").cast(m.MONEY).alias("gross"),
        (F.col("gross") - F.col("refunded")).cast(m.MONEY).alias("net"),
        F.col("refunded").cast(m.MONEY).alias("refunded"),
        m.pct(F.col("refunded"), F.col("gross")).alias("refund_pct"),
        F.col("orders").cast("bigint").alias("orders"),
        F.col("items").cast("bigint").alias("items"),
        m.safe_ratio(F.col("gross"), F.col("orders")).alias("avg_order_value"),
        m.safe_ratio(F.col("gross"), F.col("n_months")).alias("avg_monthly_spend"))


def cancelled_items(f: RangeFacts) -> DataFrame:
    """Per request: cancelled lines with a valid date inside the range (0 when none)."""
    if f.cancelled is None:
        return f.resolved.select("request_id", F.lit(0).cast("bigint").alias("cancelled"))
    per_day = f.cancelled.groupBy("account_id", "date").agg(F.count(F.lit(1)).alias("cancelled"))
    return rn.range_sums(per_day, f.resolved, ["request_id"]).select("request_id", F.col("cancelled").cast("bigint"))


def monthly_trend(f: RangeFacts) -> DataFrame:
    """Per request and month of the range: spend and distinct orders (zero-filled)."""
    return f.range_figures(f.months, ["request_id", "month"]).select(
        "request_id", "month", F.col("spend").cast(m.MONEY), F.col("orders").cast("bigint"))


def spend_vs_refund(f: RangeFacts) -> DataFrame:
    """Per request and bucket: spend by item date, refunds by order date (zero-filled)."""
    days = f.running_days.select("account_id", "date", "spend", "refunded")
    return rn.range_sums(days, f.buckets, ["request_id", "bucket"]).select(
        "request_id", "bucket", F.col("spend").cast(m.MONEY), F.col("refunded").cast(m.MONEY))


# --- categories, payments, bands, weekdays, hours --------------------------------

def category_breakdown(f: RangeFacts) -> DataFrame:
    """Per request and category: spend, lines and rank by spend (ties: category)."""
    per_day = f.items.groupBy("account_id", "date", "category").agg(
        F.sum("total").alias("spend"), F.count(F.lit(1)).alias("items"))
    g = rg.in_range(f.request_months, per_day).groupBy("request_id", "category").agg(
        F.sum("spend").alias("spend"), F.sum("items").alias("items"))
    w = Window.partitionBy("request_id").orderBy(F.desc("spend"), F.asc("category"))
    return g.select("request_id", "category", F.col("spend").cast(m.MONEY).alias("spend"),
                    F.col("items").cast("bigint").alias("items"),
                    F.row_number().over(w).cast("int").alias("rank"))


def category_trend(f: RangeFacts) -> DataFrame:
    """Per request, top-6 category and bucket: spend by item date (zero-filled)."""
    top = f.categories.filter(F.col("rank") <= TOP_TREND_CATEGORIES).select(
        "request_id", "category")
    per_day = f.items.groupBy("account_id", "date", "category").agg(F.sum("total").alias("spend"))
    spend = (f.bucketed(rg.in_range(f.request_months, per_day)).join(top, ["request_id", "category"], "left_semi")
             .groupBy("request_id", "category", "bucket").agg(F.sum("spend").alias("spend")))
    grid = top.join(f.buckets.select("request_id", "bucket"), "request_id")
    return (grid.join(spend, ["request_id", "category", "bucket"], "left")
            .select("request_id", "category", "bucket",
                    F.coalesce("spend", F.lit(0)).cast(m.MONEY).alias("spend")))


def _profile(f: RangeFacts, days: DataFrame, figures: int) -> DataFrame:
    """``request_id, pos`` and ``n``: the range sums of the figures ``n0, n1, ...`` of ``days``, a row each."""
    names = ["n%d" % k for k in range(figures)]
    return rn.range_sums(days, f.resolved, ["request_id"]).select("request_id", F.posexplode(F.array(*names)).alias("pos", "n"))


def _counts(f: RangeFacts, place: Column, places: int) -> DataFrame:
    """Per shopper and day, the lines at each of ``places``."""
    return f.items.withColumn("__place", place).groupBy("account_id", "date").agg(
        *[F.count_if(F.col("__place") == k).alias("n%d" % k) for k in range(places)])


def price_histogram(f: RangeFacts) -> DataFrame:
    """Per request: lines in the six dashboard bands, all present."""
    n = len(HISTOGRAM_BANDS)
    labels = F.array(*[F.lit(label) for label, _, _ in HISTOGRAM_BANDS])
    return _profile(f, _counts(f, _histogram_band(F.col("total")), n), n).select(
        "request_id", F.col("pos").alias("band_index"), F.get(labels, F.col("pos")).alias("band"),
        F.col("n").cast("bigint").alias("items"))


def weekday_profile(f: RangeFacts) -> DataFrame:
    """Per request: spend and lines per weekday, Monday first, all seven present."""
    on = lambda k, c: F.when(weekday_index(F.col("date")) == k, F.col(c))
    days = f.day_facts.select("account_id", "date", *[on(k, "spend").alias("spend%d" % k) for k in range(7)],
                              *[on(k, "lines").alias("lines%d" % k) for k in range(7)])
    each = F.array(*[F.struct(F.lit(name).alias("weekday"), F.col("spend%d" % k).cast(m.MONEY).alias("spend"),
                              F.col("lines%d" % k).cast("bigint").alias("items")) for k, name in enumerate(MONDAY_FIRST)])
    return rn.range_sums(days, f.resolved, ["request_id"]).select(
        "request_id", F.posexplode(each).alias("weekday_index", "day")).select("request_id", "weekday_index", "day.*")


def hour_profile(f: RangeFacts) -> DataFrame:
    """Per request: lines per local hour, all 24 present, late hours flagged."""
    return _profile(f, _counts(f, F.col("hour"), 24), 24).select(
        "request_id", F.col("pos").alias("hour"), F.col("n").cast("bigint").alias("items"),
        F.col("pos").isin(*LATE_HOURS).alias("is_late"))


def top_payment_methods(f: RangeFacts) -> DataFrame:
    """Per request: the eight most used payment labels and their share of all lines."""
    per_day = f.items.groupBy("account_id", "date", "payment").agg(F.count(F.lit(1)).alias("n"))
    g = rg.in_range(f.request_months, per_day).groupBy("request_id", "payment").agg(F.sum("n").alias("items"))
    w = Window.partitionBy("request_id").orderBy(F.desc("items"), F.asc("payment"))
    all_lines = F.sum("items").over(Window.partitionBy("request_id"))
    ranked = g.withColumn("all_lines", all_lines).withColumn("rank", F.row_number().over(w))
    return ranked.filter(F.col("rank") <= TOP_PAYMENTS).select(
        "request_id", "payment", F.col("items").cast("bigint"), F.col("rank").cast("int"),
        m.ratio_half_up(F.col("items") * F.lit(100), F.col("all_lines"), 0).cast("int")
        .alias("share_pct"))


def top_refund_reasons(f: RangeFacts) -> DataFrame:
    """Per request: the six most frequent reasons among in-range refunds."""
    per_day = f.dated_refunds.groupBy("account_id", F.col("order_date").alias("date"), "reason").agg(
        F.count(F.lit(1)).alias("n"))
    g = rg.in_range(f.request_months, per_day).groupBy("request_id", "reason").agg(F.sum("n").alias("refunds"))
    w = Window.partitionBy("request_id").orderBy(F.desc("refunds"), F.asc("reason"))
    return (g.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= TOP_REASONS)
            .select("request_id", "reason", F.col("refunds").cast("bigint"),
                    F.col("rank").cast("int")))


def category_concentration(f: RangeFacts) -> DataFrame:
    """Per request with two or more categories: the top two and their share of spend."""
    top2 = f.categories.groupBy("request_id").agg(
        F.max(F.when(F.col("rank") == 1, F.col("category"))).alias("first"),
        F.max(F.when(F.col("rank") == 2, F.col("category"))).alias("second"),
        F.sum(F.when(F.col("rank") <= 2, F.col("spend"))).alias("top_spend"),
        F.sum("spend").alias("all_spend"))
    return top2.filter(F.col("second").isNotNull()).select(
        "request_id", "first", "second",
        m.ratio_half_up(F.col("top_spend") * F.lit(100), F.col("all_spend"), 0).cast("int")
        .alias("share_pct"))


# --- scalar shares, streaks, cadence and personas --------------------------------

def range_late_night_share(f: RangeFacts) -> DataFrame:
    s = f.summary
    return s.select("request_id", m.pct(F.col("late"), F.col("items")).alias("late_pct"))


def weekend_share(f: RangeFacts) -> DataFrame:
    s = f.summary
    return s.select("request_id", m.pct(F.col("weekend_spend"), F.col("gross")).alias("weekend_pct"))


def shipping_summary(f: RangeFacts) -> DataFrame:
    s = f.summary
    return s.select("request_id", F.col("shipping").cast(m.MONEY).alias("shipping_paid"),
                    m.pct(F.col("free"), F.col("items")).alias("free_pct"))


def refunded_orders(f: RangeFacts) -> DataFrame:
    s = f.summary
    return s.select("request_id", F.col("refunded_orders").cast("bigint").alias("refunded_orders"),
                    F.col("orders").cast("bigint").alias("orders"))


def shopping_cadence(f: RangeFacts) -> DataFrame:
    s = f.summary
    return s.select("request_id", F.col("active_days").cast("int").alias("active_days"),
                    "span_days",
                    m.pct(F.col("active_days"), F.col("span_days")).alias("active_day_pct"),
                    m.safe_ratio(F.col("gross"), F.col("span_days")).alias("spend_per_day"))


def longest_streak(f: RangeFacts) -> DataFrame:
    """Per request: the longest run of consecutive purchase days (0 with none)."""
    return f.per_request(f.stretches, {"streak": F.lit(0)}).select("request_id", F.col("streak").alias("days"))


def longest_gap(f: RangeFacts) -> DataFrame:
    """Per request: the largest day difference between successive purchase days."""
    return f.per_request(f.stretches, {"gap": F.lit(0)}).select("request_id", F.col("gap").alias("days"))


def busiest_day(f: RangeFacts) -> DataFrame:
    """Per request: the date with the highest spend, earliest on ties (null and 0 if none)."""
    return f.per_request(f.stretches, {"best_spend": F.lit(0)}).select(
        "request_id", F.col("best_day").alias("date"), F.col("best_spend").cast(m.MONEY).alias("spend"))


def biggest_month(f: RangeFacts) -> DataFrame:
    """Per request: the month of the range with the highest spend, earliest on ties."""
    best = f.trend.groupBy("request_id").agg(
        F.max(F.struct(F.col("spend"),
                       (-F.unix_date(F.to_date(F.concat("month", F.lit("-01"))))).alias("neg"),
                       F.col("month"))).alias("b"))
    return best.select("request_id", F.col("b.month").alias("month"),
                       F.col("b.spend").cast(m.MONEY).alias("spend"))


def persona_labels(late: Column, refund: Column, active: Column) -> list[Column]:
    time_label = (F.when(late >= NOCTURNAL_AT, F.lit("Nocturnal"))
                  .when(late <= DAYLIGHT_AT, F.lit("Daylight")).otherwise(F.lit("Twilight")))
    refund_label = (F.when(refund >= BOOMERANG_AT, F.lit("Boomerang Buyer"))
                    .when(refund >= SELECTIVE_AT, F.lit("Selective Keeper"))
                    .otherwise(F.lit("No-Regrets Shopper")))
    return [time_label.alias("time_label"), refund_label.alias("refund_label"),
            F.concat_ws(" ", F.lit("The"), time_label, refund_label).alias("title"),
            (active >= FREQUENT_AT).alias("frequent")]


def shopper_persona(f: RangeFacts) -> DataFrame:
    """Per request with in-range items: time and refund labels, title and frequency."""
    s = f.summary.filter(F.col("items") > 0)
    late = m.pct(F.col("late"), F.col("items"))
    refund = m.pct(F.col("refunded"), F.col("gross"))
    active = m.pct(F.col("active_days"), F.col("span_days"))
    return s.select("request_id", *persona_labels(late, refund, active))


def kept_vs_refunded(f: RangeFacts) -> DataFrame:
    """Per request: net and refunded money, each as a share of gross."""
    k = range_kpis(f)
    rows = F.explode(F.array(
        F.struct(F.lit("net").alias("label"), F.col("net").alias("amount")),
        F.struct(F.lit("refunded").alias("label"), F.col("refunded").alias("amount"))))
    return (k.select("request_id", "gross", rows.alias("r"))
            .select("request_id", "r.label", F.col("r.amount").cast(m.MONEY).alias("amount"),
                    m.pct(F.col("r.amount"), F.col("gross")).alias("pct")))


def behavior_insights(f: RangeFacts) -> DataFrame:
    """Per request with in-range items, one wide row of every insight-card figure."""
    s = f.summary.filter(F.col("items") > 0)
    late = m.pct(F.col("late"), F.col("items"))
    refund = m.pct(F.col("refunded"), F.col("gross"))
    active = m.pct(F.col("active_days"), F.col("span_days"))
    base = s.select(
        "request_id", "account_id", "range_start", "range_end",
        F.col("gross").cast(m.MONEY).alias("gross"),
        F.col("refunded").cast(m.MONEY).alias("refunded"),
        (F.col("gross") - F.col("refunded")).cast(m.MONEY).alias("net"),
        refund.alias("refund_pct"),
        F.col("orders").cast("bigint").alias("orders"),
        F.col("items").cast("bigint").alias("items"),
        F.col("refunded_orders").cast("bigint").alias("refunded_orders"),
        late.alias("late_pct"),
        m.pct(F.col("weekend_spend"), F.col("gross")).alias("weekend_pct"),
        F.col("active_days").cast("int").alias("active_days"), "span_days",
        active.alias("active_day_pct"),
        m.safe_ratio(F.col("gross"), F.col("span_days")).alias("spend_per_day"),
        F.col("shipping").cast(m.MONEY).alias("shipping_paid"),
        m.pct(F.col("free"), F.col("items")).alias("free_pct"),
        *persona_labels(late, refund, active))
    streak = longest_streak(f).withColumnRenamed("days", "longest_streak")
    gap = longest_gap(f).withColumnRenamed("days", "longest_gap")
    busy = busiest_day(f).select("request_id", F.col("date").alias("busiest_day"),
                                 F.col("spend").alias("busiest_day_spend"))
    month = biggest_month(f).select("request_id", F.col("month").alias("biggest_month"),
                                    F.col("spend").alias("biggest_month_spend"))
    conc = category_concentration(f).select(
        "request_id", F.col("first").alias("top_category"),
        F.col("second").alias("second_category"), F.col("share_pct").alias("top_two_share_pct"))
    return (base.join(streak, "request_id", "left").join(gap, "request_id", "left")
            .join(busy, "request_id", "left").join(month, "request_id", "left")
            .join(conc, "request_id", "left"))


def all_time_requests(bounds: DataFrame) -> DataFrame:
    """One request per account with items, both bounds blank (the whole history)."""
    return bounds.select(F.col("account_id").alias("request_id"), "account_id",
                         F.lit(None).cast("date").alias("range_start"),
                         F.lit(None).cast("date").alias("range_end"))


def persona_census(items: DataFrame, orders: DataFrame, refunds: DataFrame) -> DataFrame:
    """Shoppers counted by all-time persona title and frequency."""
    bounds = rg.date_bounds(items)
    f = RangeFacts(items, orders, refunds, all_time_requests(bounds))
    return (shopper_persona(f).groupBy("title", "frequent")
            .agg(F.count(F.lit(1)).alias("accounts")))


# Every per-request metric of the dashboard, by result-set name.
METRICS = {
    "range_kpis": range_kpis,
    "cancelled_items": cancelled_items,
    "monthly_trend": monthly_trend,
    "spend_vs_refund": spend_vs_refund,
    "category_breakdown": category_breakdown,
    "category_trend": category_trend,
    "price_histogram": price_histogram,
    "weekday_profile": weekday_profile,
    "hour_profile": hour_profile,
    "range_late_night_share": range_late_night_share,
    "weekend_share": weekend_share,
    "longest_streak": longest_streak,
    "longest_gap": longest_gap,
    "busiest_day": busiest_day,
    "biggest_month": biggest_month,
    "shopping_cadence": shopping_cadence,
    "shopper_persona": shopper_persona,
    "kept_vs_refunded": kept_vs_refunded,
    "top_refund_reasons": top_refund_reasons,
    "top_payment_methods": top_payment_methods,
    "category_concentration": category_concentration,
    "shipping_summary": shipping_summary,
    "refunded_orders": refunded_orders,
    "behavior_insights": behavior_insights,
}
