"""The stored warehouse: versioned full refreshes of ``orders``, ``items`` and ``refunds``.

Each load writes its three tables into a new ``v=<run id>`` folder and commits
it by writing a ``_COMMITTED`` marker last. Readers open the newest committed
version, so a load that stops part way leaves the previous tables in place and
a rerun over the same input replaces them with identical ones. ``items`` is
partitioned by year for date-pruned reads.

A version may also build on the one before it, named in ``_BASE``. It then holds only the
rows of the accounts listed in ``replaced``; those of all others are read from its base.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.operators.reports import monthly_spend, order_totals
from spendlens.sources import fs

TABLES = ("orders", "items", "refunds")
MARKER = "_COMMITTED"
BASE = "_BASE"


def new_version(spark: SparkSession, root: str) -> str:
    """A version name that sorts after all present ones, whatever the clock says."""
    present = [int(n[2:].split("-")[0]) for n in fs.list_dirs(spark, root) if n.startswith("v=")]
    return "v=%010d-%s" % (max(present, default=0) + 1, uuid.uuid4().hex[:8])


def stage_tables(tables: dict[str, DataFrame], root: str, version: str) -> str:
    """Write the tables into an uncommitted version folder; returns its path."""
    base = "%s/%s" % (root.rstrip("/"), version)
    for name in TABLES:
        df = tables[name]
        writer = df.write.mode("overwrite")
        if name == "items":
            df = df.withColumn("year", F.year("date"))
            # Ranges split a large year over many tasks, and keep a file's dates together.
            writer = df.repartitionByRange("date", "item_id").write.mode("overwrite").partitionBy("year")
        writer.parquet("%s/%s" % (base, name))
    return base


def commit(spark: SparkSession, version_path: str) -> None:
    fs.write_text(spark, "%s/%s" % (version_path, MARKER), version_path)


def latest_version(spark: SparkSession, root: str) -> str | None:
    for name in reversed(fs.list_dirs(spark, root)):
        path = "%s/%s" % (root.rstrip("/"), name)
        if name.startswith("v=") and fs.exists(spark, "%s/%s" % (path, MARKER)):
            return path
    return None


def read_version(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """The tables of one version, with the rows that it takes from earlier ones."""
    base = "%s/%s" % (path, BASE)
    if not fs.exists(spark, base):
        return {name: spark.read.parquet("%s/%s" % (path, name)).drop("year") for name in TABLES}
    replaced = spark.read.parquet("%s/replaced" % path)
    earlier = read_version(spark, "%s/%s" % (path.rsplit("/", 1)[0], fs.read_text(spark, base)))
    # A table without new rows has no file to take columns from.
    return {name: df.join(replaced, "account_id", "left_anti").select(df.columns).unionByName(
        spark.read.schema(df.schema).parquet("%s/%s" % (path, name)).select(df.columns)) for name, df in earlier.items()}


def read_warehouse(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The newest committed tables, also registered as temp views with the two rollup views."""
    path = latest_version(spark, root)
    if path is None:
        raise FileNotFoundError("no committed warehouse under %s" % root)
    out = read_version(spark, path)
    for name, df in out.items():
        df.createOrReplaceTempView(name)
    order_totals(out["items"], out["orders"], out["refunds"]).createOrReplaceTempView("v_order_totals")
    monthly_spend(out["items"]).createOrReplaceTempView("v_monthly")
    return out


def write_warehouse(spark: SparkSession, tables: dict[str, DataFrame], root: str) -> str:
    """Full refresh without checks: stage and commit. Returns the version path."""
    path = stage_tables(tables, root, new_version(spark, root))
    commit(spark, path)
    return path
