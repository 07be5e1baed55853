"""Data-quality rules checked on the built tables before they are stored.

Nine rules, always all reported: key uniqueness of the three tables, order
references of items and refunds, no nulls in any stored column, and local
hours within 0..23. Each count is one aggregate; the results are unioned into
one small frame of ``rule, violations``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RULES = ("orders_key_unique", "items_id_unique", "refunds_id_unique", "items_order_exists",
         "refunds_order_exists", "orders_not_null", "items_not_null", "refunds_not_null",
         "items_hour_range")


def _rule(name: str, counted: DataFrame, value: F.Column) -> DataFrame:
    return counted.agg(F.coalesce(value, F.lit(0)).cast("bigint").alias("violations")).select(
        F.lit(name).alias("rule"), "violations")


def _duplicate_rows(df: DataFrame, key: str, name: str) -> DataFrame:
    dup = df.groupBy(key).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
    return _rule(name, dup, F.sum("n"))


def _missing_order(df: DataFrame, orders: DataFrame, name: str) -> DataFrame:
    missing = df.select("order_key").join(orders.select("order_key"), "order_key", "left_anti")
    return _rule(name, missing, F.count(F.lit(1)))


def _null_rows(df: DataFrame, name: str) -> DataFrame:
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in df.columns])
    return _rule(name, df, F.count_if(any_null))


def check_constraints(orders: DataFrame, items: DataFrame, refunds: DataFrame) -> DataFrame:
    """``rule, violations`` for the nine rules; all zero for correctly built tables."""
    parts = [
        _duplicate_rows(orders, "order_key", "orders_key_unique"),
        _duplicate_rows(items, "item_id", "items_id_unique"),
        _duplicate_rows(refunds, "refund_id", "refunds_id_unique"),
        _missing_order(items, orders, "items_order_exists"),
        _missing_order(refunds, orders, "refunds_order_exists"),
        _null_rows(orders, "orders_not_null"),
        _null_rows(items, "items_not_null"),
        _null_rows(refunds, "refunds_not_null"),
        _rule("items_hour_range", items,
              F.count_if(F.col("hour").isNull() | (F.col("hour") < 0) | (F.col("hour") > 23))),
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)


def load_summary(items: DataFrame, refunds: DataFrame, orphans: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Items, distinct orders, gross, stored refunds, refunded money, skipped orphans.

    One row, or one per value of ``by``. The three inputs are tagged and unioned into a
    single aggregate, so without ``by`` the row always exists and empty inputs give zeros.
    """
    zero = F.lit(None).cast("decimal(18,2)")
    parts = [
        items.select(*by, F.lit(1).alias("kind"), F.col("order_key"), F.col("total").alias("money")),
        refunds.select(*by, F.lit(2).alias("kind"), F.lit(None).alias("order_key"),
                       F.col("amount").alias("money")),
        orphans.select(*by, F.lit(3).alias("kind"), F.lit(None).alias("order_key"),
                       zero.alias("money")),
    ]
    tagged = reduce(lambda a, b: a.unionByName(b), parts)
    k = F.col("kind")
    return tagged.groupBy(*by).agg(
        F.count_if(k == 1).alias("items"),
        F.countDistinct(F.when(k == 1, F.col("order_key"))).alias("orders"),
        F.coalesce(F.sum(F.when(k == 1, F.col("money"))), F.lit(0)).cast("decimal(18,2)").alias("gross"),
        F.count_if(k == 2).alias("refunds"),
        F.coalesce(F.sum(F.when(k == 2, F.col("money"))), F.lit(0)).cast("decimal(18,2)")
        .alias("refunded"),
        F.count_if(k == 3).alias("skipped"))
