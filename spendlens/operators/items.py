"""Pseudonymous order keys and the stored ``orders`` and ``items`` tables.

``order_key`` numbers (account_id, order_id) pairs 0, 1, ... by the first
``export_row`` among each order's accepted lines; ``item_id`` numbers accepted
lines 1, 2, ... by ``export_row``. Both are gap-free global numberings done by
:func:`spendlens.operators.numbering.number_rows`, which never gathers rows
into one partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.operators.lines import clean_texts
from spendlens.operators.numbering import number_rows

ITEM_COLUMNS = ("item_id", "account_id", "order_key", "ts", "date", "hour", "total", "quantity",
                "category", "payment", "shipping_charge")
ORDER_COLUMNS = ("order_key", "account_id", "order_date")


def accepted_orders(lines: DataFrame) -> DataFrame:
    """Per accepted order: ``account_id, order_id, first_row, order_date, order_total``.

    ``order_total`` is the unrounded sum of the order's accepted line totals,
    used to cap refunds. The aggregate is combined map-side, so an order with
    very many lines costs one row per partition in the shuffle.
    """
    return lines.groupBy("account_id", "order_id").agg(
        F.min("export_row").alias("first_row"),
        F.min("date").alias("order_date"),
        F.sum("raw_total").alias("order_total"))


def order_keys(lines: DataFrame) -> DataFrame:
    """Accepted orders with their dense ``order_key``, by first appearance.

    Numbering stores rows, so it gets an order's first row instead of its raw id.
    """
    orders = accepted_orders(lines)
    numbers = number_rows(orders.select("first_row"), ["first_row"], "order_key", start=0)
    return orders.join(numbers, "first_row").drop("first_row")


def pseudonymize_orders(keys: DataFrame) -> DataFrame:
    """The key map: ``account_id, order_id, order_key``."""
    return keys.select("account_id", "order_id", "order_key")


def build_orders(keys: DataFrame) -> DataFrame:
    """Stored ``orders``: ``order_key, account_id, order_date`` (no raw order id)."""
    return keys.select(*ORDER_COLUMNS)


def keyed_lines(lines: DataFrame, keys: DataFrame) -> DataFrame:
    """Accepted lines with their ``order_key`` (inner join on the raw order)."""
    return lines.join(keys.select("account_id", "order_id", "order_key"), ["account_id", "order_id"])


def order_digest() -> Column:
    """128 bits that stand for the raw ``order_id`` in stored rows."""
    return F.unhex(F.substring(F.sha2("order_id", 256), 1, 32))


def stored_lines(labelled: DataFrame, zone: str) -> DataFrame:
    """Labelled lines cleaned and stored in export order, copies once: ``export_row`` is 1, 2, ... and ``order_id`` the digest."""
    numbered = number_rows(labelled, ["export_row"], "item_id", once=True,
                           finish=lambda rows: clean_texts(rows, zone).withColumn("order_id", order_digest()))
    return numbered.drop("export_row").withColumnRenamed("item_id", "export_row")


def stored_order_keys(lines: DataFrame) -> DataFrame:
    """:func:`order_keys` for :func:`stored_lines`, whose orders can be stored whole."""
    return number_rows(accepted_orders(lines), ["first_row"], "order_key", start=0).drop("first_row")


def build_items(lines: DataFrame, keys: DataFrame) -> DataFrame:
    """``items``: one row per line of :func:`stored_lines`."""
    return keyed_lines(lines, keys).withColumnRenamed("export_row", "item_id").select(*ITEM_COLUMNS)
