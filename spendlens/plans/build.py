"""Construction of the cleaned tables from the raw exports.

:func:`build` wires the cleaning, keying and refund steps together once. Reports read
:meth:`Built.facts`, a lazy view in which orders are known by their raw id, so Spark
reads only the columns a report needs and numbers nothing. Row and order numbers are
made only for :attr:`Built.items`, :attr:`Built.orders` and :attr:`Built.refunds`, each when first used.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens import DEFAULT_ZONE
from spendlens.functions.taxonomy import Rule, collect_rules
from spendlens.operators import items as it
from spendlens.operators import lines as ln
from spendlens.operators import refunds as rf
from spendlens.session import stored
from spendlens.sources import tables


@dataclass
class Built:
    """Cleaned tables and the intermediate frames they come from."""

    zone: str
    order_history: DataFrame
    refund_details: DataFrame
    rules: list[Rule]
    lines: DataFrame
    deduped: DataFrame

    @cached_property
    def keys(self) -> DataFrame:
        """The order numbers by raw order id."""
        return it.order_keys(self.lines)

    @cached_property
    def kept(self) -> "Built":
        """The same, over accepted lines that are cleaned and stored once, with digests as order ids."""
        lines = it.stored_lines(ln.labelled_lines(self.order_history, self.rules), self.zone)
        return replace(self, lines=lines, deduped=self.deduped.withColumn("order_id", it.order_digest()))

    @cached_property
    def kept_keys(self) -> DataFrame:
        return it.stored_order_keys(self.kept.lines)

    @cached_property
    def orders(self) -> DataFrame:
        return it.build_orders(self.kept_keys)

    @cached_property
    def joined_items(self) -> DataFrame:
        """:attr:`items` before they are stored: a report that reads them once joins only the columns it uses."""
        return it.build_items(self.kept.lines, self.kept_keys)

    @cached_property
    def items(self) -> DataFrame:
        return stored(self.joined_items)

    @cached_property
    def refunds(self) -> DataFrame:
        return rf.build_refunds(self.kept.deduped, self.kept_keys, self.zone)

    @cached_property
    def orphans(self) -> DataFrame:
        return rf.orphan_rows(self.deduped, it.accepted_orders(self.lines))

    @cached_property
    def kept_orphans(self) -> DataFrame:
        """:attr:`orphans`, told from the numbered orders."""
        return rf.orphan_rows(self.kept.deduped, self.kept_keys)

    def tables(self) -> "Tables":
        """The stored form, with gap-free order, item and refund numbers."""
        return Tables(self.orders, self.items, self.refunds)

    def facts(self) -> "Tables":
        """The same rows without numbers: ``order_key`` is the raw order, ``item_id`` the export row.

        Refunds also have their order's ``order_date``.
        """
        key = F.struct("account_id", "order_id").alias("order_key")
        orders = it.accepted_orders(self.lines).select("*", key)
        items = self.lines.select(F.col("export_row").alias("item_id"), key, *[
            c for c in it.ITEM_COLUMNS if c not in ("item_id", "order_key")])
        refunds = rf.fill_refund_defaults(rf.capped_rows(self.deduped, orders), self.zone).select(
            "account_id", "order_key", "amount", "reason", "refund_date", "order_date")
        return Tables(orders.select(*it.ORDER_COLUMNS), items, refunds)

    def kept_facts(self) -> "Tables":
        """:meth:`facts` stored, for reports that read them many times."""
        f = self.kept.facts()
        return Tables(stored(f.orders), f.items, stored(f.refunds))


def build(order_history: DataFrame, refund_details: DataFrame, rules: DataFrame | list[Rule],
          zone: str = DEFAULT_ZONE) -> Built:
    rule_list = rules if isinstance(rules, list) else collect_rules(rules)
    lines = ln.accepted_lines(order_history, rule_list, zone)
    deduped = rf.dedupe_refund_batches(refund_details)
    return Built(zone, order_history, refund_details, rule_list, lines, deduped)


def from_folder(spark: SparkSession, folder: str, zone: str = DEFAULT_ZONE) -> Built:
    """Build from ``order_history``, ``refund_details`` and ``category_rules`` in ``folder``."""
    return build(tables.order_history(spark, folder), tables.refund_details(spark, folder),
                 tables.category_rules(spark, folder), zone)


@dataclass
class Tables:
    orders: DataFrame
    items: DataFrame
    refunds: DataFrame


def scratch_name(prefix: str) -> str:
    return "%s-%s" % (prefix, uuid.uuid4().hex)
