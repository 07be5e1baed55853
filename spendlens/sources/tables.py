"""Raw input tables as Parquet, one folder holding one file or directory per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.sources import fs

ORDER_HISTORY = "order_history"
REFUND_DETAILS = "refund_details"
RANGE_REQUESTS = "range_requests"
CATEGORY_RULES = "category_rules"
EXPORT_FILES = "export_files"

ORDER_COLUMNS = (
    "export_row", "account_id", "asin", "currency", "order_date", "order_id", "order_status",
    "original_quantity", "payment_method_type", "product_name", "shipment_item_subtotal",
    "shipment_item_subtotal_tax", "shipping_charge", "total_amount", "unit_price", "website",
)
REFUND_COLUMNS = (
    "account_id", "creation_date", "currency", "disbursement_type", "order_id", "payment_status",
    "quantity", "refund_amount", "refund_date", "reversal_reason", "reversal_status", "website",
)


def table_path(spark: SparkSession, folder: str, name: str) -> str:
    """``folder/name.parquet`` if it exists, else ``folder/name``."""
    plain = "%s/%s" % (folder.rstrip("/"), name)
    return plain + ".parquet" if fs.exists(spark, plain + ".parquet") else plain


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(spark, folder, name))


def with_columns(df: DataFrame, names: tuple[str, ...]) -> DataFrame:
    """``df`` with each absent one of ``names`` as a null text column."""
    return df.withColumns({n: F.lit(None).cast("string") for n in names if n not in df.columns})


def order_history(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, ORDER_HISTORY)


def refund_details(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, REFUND_DETAILS)


def range_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, RANGE_REQUESTS)


def category_rules(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, CATEGORY_RULES)
