"""Cleaning of raw order lines: status filter, local times, money, quantity,
category and payment labels.

Each cleaning rule is a column expression, so a whole export is cleaned in one
narrow pass inside the scan's generated code. The ``distinct`` views
(``localize_order_times`` and friends) expose one rule at a time over the
distinct raw texts, which is how the rules are inspected and tested.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens import DEFAULT_ZONE
from spendlens.functions import money as m
from spendlens.functions import times as t
from spendlens.functions.payments import normalize_payment
from spendlens.functions.taxonomy import Rule, category_expr, collect_rules

CLOSED = "Closed"
CANCELLED = "Cancelled"
#: Texts that an accepted line's values are read from, besides its product name.
LINE_TEXTS = ("order_date", "total_amount", "original_quantity", "payment_method_type", "shipping_charge")


def closed_order_lines(order_history: DataFrame) -> DataFrame:
    """Lines whose status is exactly ``Closed`` (case and spaces matter), unchanged."""
    return order_history.filter(F.col("order_status") == F.lit(CLOSED))


def localize_order_times(order_history: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """One row per distinct non-null ``order_date`` text with its instant, local date and hour."""
    texts = order_history.select("order_date").where(F.col("order_date").isNotNull()).distinct()
    ts = t.parse_instant(F.col("order_date"))
    return texts.select("order_date", ts.alias("ts"),
                        t.local_date(ts, zone).alias("local_date"),
                        t.local_hour(ts, zone).alias("local_hour"))


def coerce_amounts(order_history: DataFrame) -> DataFrame:
    """One row per distinct non-null ``total_amount`` text with its money value."""
    texts = order_history.select("total_amount").where(F.col("total_amount").isNotNull()).distinct()
    return texts.select("total_amount", m.money(F.col("total_amount")).alias("amount"))


def default_quantity(order_history: DataFrame) -> DataFrame:
    """One row per distinct non-null ``original_quantity`` text with its quantity."""
    texts = (order_history.select("original_quantity")
             .where(F.col("original_quantity").isNotNull()).distinct())
    return texts.select("original_quantity", m.quantity(F.col("original_quantity")).alias("quantity"))


def _rules(rules: DataFrame | list[Rule]) -> list[Rule]:
    return rules if isinstance(rules, list) else collect_rules(rules)


def categorize_products(order_history: DataFrame, rules: DataFrame | list[Rule]) -> DataFrame:
    """One row per distinct ``product_name`` (null included) with its category label."""
    names = order_history.select("product_name").distinct()
    return names.select("product_name",
                        category_expr(F.col("product_name"), _rules(rules)).alias("category"))


def normalize_payments(order_history: DataFrame) -> DataFrame:
    """One row per distinct ``payment_method_type`` (null included) with its payment label."""
    texts = order_history.select("payment_method_type").distinct()
    return texts.select("payment_method_type",
                        normalize_payment(F.col("payment_method_type")).alias("payment"))


def accepted_lines(order_history: DataFrame, rules: DataFrame | list[Rule],
                   zone: str = DEFAULT_ZONE, raw: tuple[str, ...] = ()) -> DataFrame:
    """Cleaned accepted lines, one per distinct ``export_row``.

    Copies of a line (same ``export_row``) are identical, so one of each stays, and
    columns that a report doesn't use are never read.
    """
    return clean_lines(order_history, rules, zone, raw).dropDuplicates(["export_row"])


def clean_lines(order_history: DataFrame, rules: DataFrame | list[Rule],
                zone: str = DEFAULT_ZONE, raw: tuple[str, ...] = ()) -> DataFrame:
    """Accepted lines with their cleaned values, copies included; also works on a stream.

    A line is accepted when its status is exactly ``Closed`` and its order date
    is a valid ISO-8601 instant. The raw order id is kept for keying and is never
    stored. ``raw`` names further columns to keep as they are.
    """
    return clean_texts(labelled_lines(order_history, rules, raw), zone, raw)


def labelled_lines(order_history: DataFrame, rules: DataFrame | list[Rule], raw: tuple[str, ...] = ()) -> DataFrame:
    """Closed lines with their category instead of the long product name; their other texts are as exported."""
    return (order_history
            .filter((F.col("order_status") == F.lit(CLOSED)) & F.col("order_date").rlike(t.ISO_INSTANT))
            .select("export_row", "account_id", "order_id", *LINE_TEXTS,
                    category_expr(F.col("product_name"), _rules(rules)).alias("category"),
                    *[c for c in raw if c not in LINE_TEXTS]))


def clean_texts(labelled: DataFrame, zone: str = DEFAULT_ZONE, raw: tuple[str, ...] = ()) -> DataFrame:
    """:func:`labelled_lines` with their texts cleaned, without lines whose order date is no instant."""
    ts = t.parse_instant(F.col("order_date"))
    return (labelled
            .select(
                "export_row", "account_id", "order_id",
                ts.alias("ts"),
                t.local_date(ts, zone).alias("date"),
                t.local_hour(ts, zone).alias("hour"),
                m.money(F.col("total_amount")).alias("total"),
                m.raw_amount(F.col("total_amount")).alias("raw_total"),
                m.quantity(F.col("original_quantity")).alias("quantity"),
                "category",
                normalize_payment(F.col("payment_method_type")).alias("payment"),
                m.money(F.col("shipping_charge")).alias("shipping_charge"), *raw)
            .filter(F.col("ts").isNotNull()))


def cancelled_lines(order_history: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Distinct cancelled lines with a valid order date: ``account_id, export_row, date``."""
    ts = t.parse_instant(F.col("order_date"))
    return (order_history
            .filter((F.col("order_status") == F.lit(CANCELLED))
                    & F.col("order_date").rlike(t.ISO_INSTANT))
            .select("account_id", "export_row", t.local_date(ts, zone).alias("date"))
            .filter(F.col("date").isNotNull())
            .distinct())
