"""Reports across all shoppers: comparison, refund maturity, and lines the load drops."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions import money as m
from spendlens.functions import times as t
from spendlens.functions.taxonomy import Rule, trigger_pattern
from spendlens.operators.lines import CANCELLED, CLOSED
from spendlens.operators.numbering import number_rows
from spendlens.operators.reports import late_night_share, totals

SUM = "decimal(38,2)"
MEASURES = ("gross_spend", "avg_order_value", "refund_rate_pct", "late_night_pct")


def compare_shoppers(items: DataFrame, refunds: DataFrame) -> DataFrame:
    """Per account and measure: its value and the percentage of accounts with a smaller one.

    Places come from a global numbering, so no task sorts all accounts, and accounts
    with equal values (many have no refunds) spread over ranges by their id.
    """
    wide = totals(items, refunds).join(late_night_share(items), "account_id")
    pairs = F.array(*[F.struct(F.lit(c).alias("measure"), F.coalesce(F.col(c), F.lit(0)).cast(m.MONEY).alias("value"))
                      for c in MEASURES])
    rows = number_rows(wide.select("account_id", F.inline(pairs)), ["measure", "value", "account_id"], "__place")
    first = rows.groupBy("measure", "value").agg(F.min("__place").alias("__first"))
    whole = rows.groupBy("measure").agg(F.min("__place").alias("__start"), F.count("*").alias("__n"))
    below = F.lit(100.0) * (F.col("__first") - F.col("__start")) / F.col("__n")
    return (rows.join(first, ["measure", "value"]).join(whole, "measure")
            .select("account_id", "measure", "value", below.alias("below_pct")))


def refund_maturity(items: DataFrame, orders: DataFrame, refunds: DataFrame) -> DataFrame:
    """Per order month and age in months: the month's spend and what was refunded by that age.

    A refund dated before its order's month has age 0. Each month has a row for age 0,
    and one for every age at which it has refunds.
    """
    cohort = t.month_text(F.col("order_date")).alias("cohort")
    months = lambda c: F.year(c) * 12 + F.month(c)
    age = F.greatest(months("refund_date") - months("order_date"), F.lit(0)).alias("age")
    dated = orders.select("order_key", "order_date")
    spent = (items.groupBy("order_key").agg(F.sum("total").alias("total")).join(dated, "order_key")
             .groupBy(cohort).agg(F.sum("total").cast(SUM).alias("spend")))
    refunded = (refunds.select("order_key", "refund_date", "amount").join(dated, "order_key").groupBy(cohort, age)
                .agg(F.sum("amount").alias("amount")))
    ages = (refunded.unionByName(spent.select("cohort", F.lit(0).alias("age"), F.lit(0).cast(m.MONEY).alias("amount")))
            .groupBy("cohort", "age").agg(F.sum("amount").alias("amount")))
    # One row per month and age.
    so_far = F.sum("amount").over(Window.partitionBy("cohort").orderBy("age")).cast(SUM)
    return (ages.withColumn("refunded", so_far).join(spent, "cohort")
            .select("cohort", "age", "spend", "refunded",
                    F.try_divide(F.lit(100.0) * F.col("refunded").cast("double"), F.col("spend").cast("double"))
                    .alias("refund_pct")))


def lines_with_issues(order_history: DataFrame) -> DataFrame:
    """Unchanged order lines that the load drops or counts as zero, one per ``export_row``, with ``issue``.

    The first that fits: ``cancelled``, ``status`` (neither closed nor cancelled),
    ``undated`` (no valid order date), ``total`` (no readable line total).
    """
    status = F.col("order_status")
    issue = (F.when(status == CANCELLED, "cancelled")
             .when(status.isNull() | (status != CLOSED), "status")
             .when(t.parse_instant(F.col("order_date")).isNull(), "undated")
             .when(m.readable_money(F.col("total_amount")).isNull(), "total"))
    return order_history.withColumn("issue", issue).where("issue is not null").dropDuplicates(["export_row"])


def issue_summary(flagged: DataFrame) -> DataFrame:
    """Per account and issue: its lines and their worth before shipping, tax included."""
    worth = m.money(F.col("shipment_item_subtotal")) + m.money(F.col("shipment_item_subtotal_tax"))
    return flagged.groupBy("account_id", "issue").agg(
        F.count("*").alias("lines"), F.sum(worth).cast(SUM).alias("worth"))


def names_with_hits(lines: DataFrame, rules: list[Rule]) -> DataFrame:
    """Per product name: its ``category``, ``items`` and ``spend``, and in ``hits`` every rule whose trigger it matches.

    ``lines`` has ``product_name``, ``category`` and ``total``. Names are combined first, so each is tested once.
    """
    name = F.lower(F.coalesce("product_name", F.lit("")))
    hits = [F.when(name.rlike(trigger_pattern(r.trigger, r.kind)), F.struct(
        F.lit(r.rank).alias("rule_rank"), F.lit(r.label).alias("label"), F.lit(r.trigger).alias("trigger_text"),
        F.lit(r.kind).alias("match_kind"))) for r in rules]
    return (lines.groupBy("product_name", "category").agg(F.count("*").alias("items"), F.sum("total").alias("spend"))
            .withColumn("hits", F.array_compact(F.array(*hits))))


def rule_effects(names: DataFrame, rules: DataFrame) -> DataFrame:
    """Per rule: items it matches, those whose category it decides, those another label also matches, and spend.

    ``spend`` is that of the decided items. Rules without a match have zeros.
    """
    each = names.select("*", F.explode("hits").alias("rule"))
    decides = F.col("category") == F.col("rule.label")
    disputed = F.exists("hits", lambda h: h["label"] != F.col("rule.label"))
    effects = each.groupBy("rule").agg(
        F.sum("items").alias("matched"), F.sum(F.when(decides, F.col("items"))).alias("decided"),
        F.sum(F.when(disputed, F.col("items"))).alias("contested"), F.sum(F.when(decides, F.col("spend"))).alias("spend"))
    key = ["rule_rank", "label", "trigger_text", "match_kind"]
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("matched", "decided", "contested")]
    return (rules.select(*key).join(effects.select("rule.*", "matched", "decided", "contested", "spend"), key, "left")
            .select(*key, *counts, F.coalesce("spend", F.lit(0)).cast(SUM).alias("spend")))
