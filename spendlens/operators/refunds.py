"""Refund reconciliation: completed filter, batch dedupe, cap, orphans, defaults.

The export logs a refund batch up to several times. For each (account, order,
refund-date text) only the rows of the latest batch survive, judged by the raw
``creation_date`` text; every line of that batch stays, identical lines
included. An order's deduplicated refunds are then scaled down when they exceed
its accepted total by more than a cent.

Every step is an aggregate combined map-side followed by an equi-join on the
order, so one order (or one batch) holding a huge share of rows never lands in
a single task: partial aggregation shrinks it before the shuffle and adaptive
execution splits skewed join partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens import DEFAULT_ZONE
from spendlens.functions import money as m
from spendlens.functions import times as t
from spendlens.operators.numbering import number_rows

COMPLETED = "Completed"
REFUND = "Refund"
UNKNOWN_REASON = "Unknown"
CAP_TOLERANCE = "0.01"
REFUND_COLUMNS = ("refund_id", "account_id", "order_key", "amount", "reason", "refund_date")
ORDER = ["account_id", "order_id"]


def completed_refunds(refund_details: DataFrame) -> DataFrame:
    """Rows with ``payment_status`` exactly ``Completed`` and ``disbursement_type`` exactly ``Refund``."""
    return refund_details.filter((F.col("payment_status") == F.lit(COMPLETED))
                                 & (F.col("disbursement_type") == F.lit(REFUND)))


def dedupe_refund_batches(refund_details: DataFrame, completed: bool = False) -> DataFrame:
    """Keep every row of the latest batch per (account, order, refund-date text).

    Null texts read as ''. The latest batch has the greatest ``creation_date``
    text by code point, so ``Not Available`` outranks any date. Idempotent.
    """
    rows = refund_details if completed else completed_refunds(refund_details)
    keyed = (rows.withColumn("__rd", F.coalesce(F.col("refund_date"), F.lit("")))
             .withColumn("__cd", F.coalesce(F.col("creation_date"), F.lit(""))))
    latest = keyed.groupBy("account_id", "order_id", "__rd").agg(F.max("__cd").alias("__cd"))
    return (keyed.join(latest, ["account_id", "order_id", "__rd", "__cd"], "left_semi")
            .drop("__rd", "__cd"))


def _order_refund_sums(deduped: DataFrame) -> DataFrame:
    return (deduped.groupBy(*ORDER)
            .agg(F.sum(m.raw_amount(F.col("refund_amount"))).alias("raw_refunded")))


def cap_refunds(deduped: DataFrame, keys: DataFrame) -> DataFrame:
    """Per refunded order with accepted lines: raw and capped refund sums.

    ``capped`` is ``raw_refunded > order_total + 0.01``; capped rows become
    ``a * T / V`` rounded half away from zero, other rows ``a`` rounded
    half-even, both to 2 dp; remainders are not redistributed.
    """
    rows = capped_rows(deduped, keys)
    return (rows.groupBy(*ORDER, "raw_refunded", "order_total", "capped")
            .agg(F.sum("amount").cast(m.MONEY).alias("capped_refunded"))
            .select(*ORDER, F.col("raw_refunded").cast(m.RAW_MONEY).alias("raw_refunded"),
                    "order_total", "capped", "capped_refunded"))


def capped_rows(deduped: DataFrame, keys: DataFrame) -> DataFrame:
    """Deduplicated refund rows of orders with accepted lines, with capped ``amount``."""
    totals = keys.select(*ORDER, "order_key", "order_date",
                         F.col("order_total").cast(m.RAW_MONEY).alias("order_total"))
    per_order = (_order_refund_sums(deduped).join(totals, ORDER)
                 .withColumn("capped", F.col("raw_refunded")
                             > F.col("order_total") + F.lit(CAP_TOLERANCE).cast("decimal(4,2)")))
    a, t, v = F.col("__a"), F.col("order_total"), F.col("raw_refunded")
    rows = deduped.join(per_order, ORDER).withColumn("__a", m.raw_amount(F.col("refund_amount")))
    amount = F.when(F.col("capped"), F.coalesce(m.share_half_away(a, t, v), F.lit(0))).otherwise(F.bround(a, 2))
    return rows.withColumn("amount", amount.try_cast(m.MONEY)).drop("__a")


def orphan_rows(deduped: DataFrame, keys: DataFrame) -> DataFrame:
    """Deduplicated refund rows whose order has no accepted line."""
    return deduped.join(keys.select(*ORDER), ORDER, "left_anti")


def orphan_refunds(deduped: DataFrame, keys: DataFrame) -> DataFrame:
    """Per account with orphans: ``orphans`` (rows) and ``orders`` (distinct order ids)."""
    return (orphan_rows(deduped, keys).groupBy("account_id")
            .agg(F.count(F.lit(1)).alias("orphans"),
                 F.countDistinct("order_id").alias("orders")))


def fill_refund_defaults(rows: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Add ``refund_date`` (local date of refund date, else creation date, else order
    date), ``reason`` (``Unknown`` when null or '') and ``source`` of the date."""
    refund_day = t.local_date(t.parse_instant(F.col("refund_date")), zone)
    created_day = t.local_date(t.parse_instant(F.col("creation_date")), zone)
    source = (F.when(refund_day.isNotNull(), F.lit("refund"))
              .when(created_day.isNotNull(), F.lit("creation"))
              .otherwise(F.lit("order")))
    reason = F.when(F.col("reversal_reason").isNull() | (F.col("reversal_reason") == F.lit("")),
                    F.lit(UNKNOWN_REASON)).otherwise(F.col("reversal_reason"))
    return (rows
            .withColumn("source", source)
            .withColumn("refund_date", F.coalesce(refund_day, created_day, F.col("order_date")))
            .withColumn("reason", reason))


def build_refunds(deduped: DataFrame, keys: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Stored ``refunds``: capped, matched, defaulted and numbered 1..n."""
    filled = fill_refund_defaults(capped_rows(deduped, keys), zone)
    stored = filled.select("account_id", "order_key", "amount", "reason", "refund_date")
    numbered = number_rows(stored, ["order_key", "refund_date", "amount", "reason"], "refund_id")
    return numbered.select(*REFUND_COLUMNS)


def refund_overstatement(refund_details: DataFrame) -> DataFrame:
    """Per account: completed refunds summed raw and after the batch dedupe."""
    completed = completed_refunds(refund_details)
    a = m.raw_amount(F.col("refund_amount"))
    raw = completed.groupBy("account_id").agg(F.sum(a).alias("raw_refunded"))
    deduped = (dedupe_refund_batches(completed, completed=True).groupBy("account_id")
               .agg(F.sum(a).alias("deduped_refunded")))
    joined = raw.join(deduped, "account_id", "left")
    over = F.try_divide(
        (F.col("raw_refunded") - F.col("deduped_refunded")).cast("double") * F.lit(100.0),
        F.col("deduped_refunded").cast("double"))
    return joined.select(
        "account_id",
        F.col("raw_refunded").cast(m.RAW_MONEY).alias("raw_refunded"),
        F.col("deduped_refunded").cast(m.RAW_MONEY).alias("deduped_refunded"),
        F.when(F.col("deduped_refunded") != 0, over).alias("overstatement_pct"))
