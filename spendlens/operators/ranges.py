"""Date ranges: data extent, presets, request resolution and in-range rows.

A range request names an account and an inclusive date range whose blank
bounds default to the account's first and last purchase day. Rows are chosen
by joining *request months* to facts on ``(account_id, month)`` and comparing dates:
each resolved request is expanded to the months where its range overlaps the account's
data, so the join key spreads a heavy shopper's work over many partitions instead of
one ``account_id`` key, and a long range costs a row per month, not one per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

REQUEST_MONTH_COLUMNS = ("request_id", "account_id", "month", "range_start", "range_end")
ITEM_IN_RANGE = ("item_id", "order_key", "date", "hour", "total", "category", "payment", "shipping_charge")
REFUND_IN_RANGE = ("order_key", "amount", "reason", "order_date")


def date_bounds(items: DataFrame) -> DataFrame:
    """Per account with items: ``min_date``, ``max_date`` of item dates."""
    return items.groupBy("account_id").agg(F.min("date").alias("min_date"),
                                           F.max("date").alias("max_date"))


def last_twelve_months_start(max_date: F.Column) -> F.Column:
    """First day of ``max_date``'s month, minus 12 months, plus (day of month - 1) days.

    Twelve months before 29 February is therefore 1 March of the year before.
    """
    first = F.trunc(max_date, "month")
    return F.date_add(F.add_months(first, -12), F.dayofmonth(max_date) - 1)


def date_presets(bounds: DataFrame, items: DataFrame) -> DataFrame:
    """Per account: ``All time``, ``Last 12 mo`` and each year with items, newest first,
    all clamped to the account's data extent."""
    lo, hi = F.col("min_date"), F.col("max_date")
    fixed = bounds.select(
        "account_id", lo.alias("lo"), hi.alias("hi"),
        F.explode(F.array(
            F.struct(F.lit("All time").alias("label"), F.lit(0).alias("position"),
                     lo.alias("start"), hi.alias("end")),
            F.struct(F.lit("Last 12 mo").alias("label"), F.lit(1).alias("position"),
                     last_twelve_months_start(hi).alias("start"), hi.alias("end")))).alias("p"))
    fixed = fixed.select("account_id", "lo", "hi", "p.*")
    years = items.select("account_id", F.year("date").alias("y")).distinct()
    yearly = (years.join(bounds, "account_id")
              .select("account_id", F.col("min_date").alias("lo"), F.col("max_date").alias("hi"),
                      F.col("y").cast("string").alias("label"),
                      F.make_date(F.col("y"), F.lit(1), F.lit(1)).alias("start"),
                      F.make_date(F.col("y"), F.lit(12), F.lit(31)).alias("end")))
    # Years with items, newest first: positions 2, 3, ... without gaps.
    rank = F.row_number().over(Window.partitionBy("account_id").orderBy(F.desc("label"))) + 1
    yearly = yearly.withColumn("position", rank)
    both = fixed.unionByName(yearly)
    return both.select(
        "account_id", "label", F.col("position").cast("int").alias("position"),
        F.greatest(F.col("start"), F.col("lo")).alias("start"),
        F.least(F.col("end"), F.col("hi")).alias("end"))


def resolve_ranges(requests: DataFrame, bounds: DataFrame) -> DataFrame:
    """Per request: inclusive bounds with blanks filled from the data extent, then
    swapped when reversed; not clamped. No row when a needed extent is missing."""
    j = requests.join(bounds, "account_id", "left")
    s = F.coalesce(F.col("range_start"), F.col("min_date"))
    e = F.coalesce(F.col("range_end"), F.col("max_date"))
    return (j.select("request_id", "account_id", s.alias("s"), e.alias("e"))
            .filter(F.col("s").isNotNull() & F.col("e").isNotNull())
            .select("request_id", "account_id",
                    F.least("s", "e").alias("range_start"), F.greatest("s", "e").alias("range_end")))


def request_months(resolved: DataFrame, extent: DataFrame) -> DataFrame:
    """One row per request and ``month`` (its first day) of its range that overlaps ``extent``
    (``account_id, min_date, max_date``): the only months that can hold facts."""
    lo = F.greatest(F.col("range_start"), F.col("min_date"))
    hi = F.least(F.col("range_end"), F.col("max_date"))
    months = F.when(lo <= hi, F.sequence(F.trunc(lo, "month"), F.trunc(hi, "month"), F.expr("interval 1 month")))
    return (resolved.join(extent, "account_id")
            .select("request_id", "account_id", "range_start", "range_end", F.explode(months).alias("month"))
            .select(*REQUEST_MONTH_COLUMNS))


def in_range(months: DataFrame, facts: DataFrame, date: str = "date") -> DataFrame:
    """Each request of ``months`` with the ``facts`` of its account dated inside its range."""
    return (months.join(facts.withColumn("month", F.trunc(date, "month")), ["account_id", "month"])
            .where(F.col(date).between(F.col("range_start"), F.col("range_end"))).drop("month"))


def items_in_range(months: DataFrame, items: DataFrame) -> DataFrame:
    """Per request, the account's items dated inside the range."""
    return in_range(months, items).select("request_id", *ITEM_IN_RANGE)


def refunds_in_range(months: DataFrame, refunds: DataFrame, orders: DataFrame) -> DataFrame:
    """Per request, the account's refunds whose order's earliest date is in the range."""
    dated = refunds.join(orders.select("order_key", "order_date"), "order_key")
    return in_range(months, dated, "order_date").select("request_id", *REFUND_IN_RANGE)
