"""The whole load: raw exports to a checked, committed warehouse and its summary row.

Steps: check the required export columns, build the numbered tables, run the
constraint checks, and only when every rule has zero violations write them into a new
version folder and commit it. The summary row is stored beside the tables and returned.
A load that stops before the commit leaves the previous version in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens import DEFAULT_ZONE
from spendlens.functions.taxonomy import Rule
from spendlens.operators.quality import check_constraints, load_summary
from spendlens.plans.build import Built, Tables, build
from spendlens.session import cut, scratch_folder
from spendlens.sources import export_files as ef
from spendlens.sources import warehouse as wh
from spendlens.sources.exports import ORDER_EXPORT, REFUND_EXPORT
from spendlens.sources.tables import ORDER_COLUMNS, REFUND_COLUMNS, with_columns

REQUIRED_ORDER_COLUMNS = ("order_id",)
REQUIRED_REFUND_COLUMNS = ("order_id", "refund_date", "creation_date", "refund_amount")


class ConstraintViolation(RuntimeError):
    """The built tables broke a stored-table rule; nothing was committed."""


def require_columns(df: DataFrame, names: tuple[str, ...], what: str) -> None:
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError("%s export lacks required column(s): %s" % (what, ", ".join(missing)))


def stage_checked(spark: SparkSession, tables: Tables, root: str) -> str:
    """Check the numbered tables, then write them into an uncommitted version folder; returns its path."""
    bad = (check_constraints(tables.orders, tables.items, tables.refunds)
           .filter(F.col("violations") > 0).collect())
    if bad:
        raise ConstraintViolation("nothing written; violations: %s" % ", ".join(
            "%s=%d" % (r.rule, r.violations) for r in bad))
    return wh.stage_tables({"orders": tables.orders, "items": tables.items, "refunds": tables.refunds}, root,
                           wh.new_version(spark, root))


def skipped_refunds(accounts: DataFrame, orphans: DataFrame) -> DataFrame:
    """``account_id, skipped`` for every one of ``accounts``: its refund rows whose order isn't stored."""
    tagged = accounts.select("account_id", F.lit(0).alias("n")).unionByName(orphans.select("account_id", F.lit(1).alias("n")))
    return tagged.groupBy("account_id").agg(F.sum("n").alias("skipped"))


def load_purchase_warehouse(spark: SparkSession, order_history: DataFrame,
                            refund_details: DataFrame, rules: DataFrame | list[Rule],
                            root: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Load and commit a new warehouse version under ``root``; returns the summary row."""
    require_columns(order_history, REQUIRED_ORDER_COLUMNS, "order")
    require_columns(refund_details, REQUIRED_REFUND_COLUMNS, "refund")
    built = build(with_columns(order_history, ORDER_COLUMNS), with_columns(refund_details, REFUND_COLUMNS), rules, zone)
    tables = built.tables()
    path = stage_checked(spark, tables, root)
    summary = load_summary(tables.items, tables.refunds, built.kept_orphans)
    summary.coalesce(1).write.mode("overwrite").parquet("%s/load_summary" % path)
    accounts = order_history.select("account_id").unionByName(refund_details.select("account_id"))
    skipped_refunds(accounts, built.kept_orphans).write.parquet("%s/accounts" % path)
    wh.commit(spark, path)
    return spark.read.parquet("%s/load_summary" % path)


def load_csv_exports(spark: SparkSession, files: DataFrame, rules: DataFrame | list[Rule], root: str,
                     zone: str = DEFAULT_ZONE) -> DataFrame:
    """Load every shopper's CSV exports from ``files`` (``file_id, account_id, path, content``).

    Commits a new warehouse version under ``root``, which replaces the one before, and
    returns one summary row per account. An account without both exports and their
    required headers has ``failed`` set and null figures; ``failed_exports`` beside the
    tables lists what it lacks. Other accounts load as usual.
    """
    with scratch_folder(spark) as scratch:
        ef.read_lines(ef.choose_exports(files)).write.parquet(scratch + "/lines")
        lines = spark.read.parquet(scratch + "/lines")
        return _load_lines(spark, files, lines, rules, root, zone)


def build_sound(lines: DataFrame, problems: DataFrame, rules: DataFrame | list[Rule], zone: str) -> Built:
    """Cleaned tables from the export lines of all accounts without ``problems``."""
    sound = lines.where("line > 0").join(problems, "account_id", "left_anti")
    # A line's place is its number: equal lines of an export all count.
    orders = sound.where(F.col("name") == ORDER_EXPORT).withColumn("export_row", F.struct("file_id", "line"))
    return build(orders.select(*ORDER_COLUMNS),
                 sound.where(F.col("name") == REFUND_EXPORT).select(*REFUND_COLUMNS), rules, zone)


def _load_lines(spark: SparkSession, files: DataFrame, lines: DataFrame, rules: DataFrame | list[Rule], root: str,
                zone: str) -> DataFrame:
    problems = cut(ef.export_problems(files, lines))
    built = build_sound(lines, problems, rules, zone)
    tables = built.tables()
    path = stage_checked(spark, tables, root)
    figures = load_summary(tables.items, tables.refunds, built.kept_orphans, by=("account_id",))
    failed = problems.select("account_id", F.lit(True).alias("failed")).distinct()
    joined = (files.select("account_id").distinct().join(failed, "account_id", "left")
              .join(figures, "account_id", "left").withColumn("failed", F.coalesce("failed", F.lit(False))))
    summary = joined.select("account_id", "failed", *[
        F.when(~F.col("failed"), F.coalesce(F.col(c), F.lit(0).cast(kind))).alias(c)
        for c, kind in figures.dtypes if c != "account_id"])
    problems.write.parquet("%s/failed_exports" % path)
    summary.write.parquet("%s/load_summary" % path)
    skipped_refunds(files, built.kept_orphans).write.parquet("%s/accounts" % path)
    wh.commit(spark, path)
    return spark.read.parquet("%s/load_summary" % path)
