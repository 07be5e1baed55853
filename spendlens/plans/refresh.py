"""Refresh of a stored warehouse with the new exports of some shoppers.

An account's new exports replace all its earlier lines. The new version stores only the
accounts whose orders really changed and names the version it builds on, so the rows of
all others stay where they are, with their numbers. It is committed last: a refresh that
stops before leaves the earlier tables in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens import DEFAULT_ZONE
from spendlens.functions.taxonomy import Rule
from spendlens.operators.items import ITEM_COLUMNS
from spendlens.operators.quality import load_summary
from spendlens.operators.refunds import REFUND_COLUMNS
from spendlens.plans.build import Tables
from spendlens.plans.load import build_sound, skipped_refunds, stage_checked
from spendlens.session import cut, scratch_folder
from spendlens.sources import export_files as ef
from spendlens.sources import fs
from spendlens.sources import warehouse as wh

NUMBERS = ("order_key", "item_id", "refund_id", "account_id")


def _sums(*columns: str) -> list[F.Column]:
    """Two independent 64-bit hashes of the columns, summed over rows in any order."""
    return [F.sum(F.xxhash64(F.lit(seed), *columns).cast("decimal(20,0)")).alias("h%d" % seed) for seed in (1, 2)]


def account_contents(tables: Tables) -> DataFrame:
    """``account_id, contents``: equal for equal orders with equal items and refunds, whatever their numbers.

    Rows are summed as hashes before any shuffle, so a very large order or account costs no more than others.
    """
    parts = None
    for kind, df, columns in (("order", tables.orders, ("order_date",)), ("item", tables.items, ITEM_COLUMNS),
                              ("refund", tables.refunds, REFUND_COLUMNS)):
        part = (df.withColumn("kind", F.lit(kind)).groupBy("account_id", "order_key")
                .agg(*_sums("kind", *[c for c in columns if c not in NUMBERS])))
        parts = part if parts is None else parts.unionByName(part)
    orders = parts.groupBy("account_id", "order_key").agg(F.sum("h1").alias("a"), F.sum("h2").alias("b"))
    return (orders.groupBy("account_id").agg(F.count("*").alias("n"), *_sums("a", "b"))
            .select("account_id", F.struct("n", "h1", "h2").alias("contents")))


def refresh_changed_shoppers(spark: SparkSession, files: DataFrame, rules: DataFrame | list[Rule], root: str,
                             zone: str = DEFAULT_ZONE) -> DataFrame:
    """Bring the newest version under ``root`` up to date with ``files`` (``file_id, account_id, path, content``).

    Returns one row per account ever loaded or in ``files``: its ``state`` and summary figures.
    ``failed`` accounts lack an export or a required header, which ``failed_exports`` beside the
    tables lists; they keep their rows, like accounts without files. ``changed`` accounts were
    replaced, all others are ``unchanged``.
    """
    base = wh.latest_version(spark, root)
    if base is None:
        raise FileNotFoundError("no committed warehouse under %s" % root)
    with scratch_folder(spark) as scratch:
        ef.read_lines(ef.choose_exports(files)).write.parquet(scratch + "/lines")
        return _refresh(spark, files, spark.read.parquet(scratch + "/lines"), rules, root, base, zone)


def _refresh(spark: SparkSession, files: DataFrame, lines: DataFrame, rules: DataFrame | list[Rule], root: str,
             base: str, zone: str) -> DataFrame:
    problems = cut(ef.export_problems(files, lines))
    failed = problems.select("account_id").distinct()
    ready = files.select("account_id").distinct().join(failed, "account_id", "left_anti")
    before = Tables(**wh.read_version(spark, base))
    built = build_sound(lines, problems, rules, zone)
    new = built.tables()
    old = account_contents(before).withColumnRenamed("contents", "earlier")
    changed = cut(ready.join(account_contents(new), "account_id", "left").join(old, "account_id", "left")
                  .where(~F.col("contents").eqNullSafe(F.col("earlier"))).select("account_id"))

    # New numbers follow the highest present ones, so they stay unique.
    top = {c: df.agg(F.coalesce(F.max(c), F.lit(-1))).first()[0] + 1 for c, df in (
        ("order_key", before.orders), ("item_id", before.items), ("refund_id", before.refunds))}
    path = stage_checked(spark, Tables(*[
        df.join(changed, "account_id", "left_semi").select(
            *[(F.col(c) + top[c]).alias(c) if c in top else F.col(c) for c in df.columns])
        for df in (new.orders, new.items, new.refunds)]), root)
    changed.write.parquet("%s/replaced" % path)
    problems.write.parquet("%s/failed_exports" % path)
    earlier = spark.read.parquet("%s/accounts" % base)
    skipped = skipped_refunds(ready, built.kept_orphans)
    (earlier.join(ready, "account_id", "left_anti").unionByName(skipped)
     .unionByName(failed.join(earlier, "account_id", "left_anti").withColumn("skipped", F.lit(0).cast("long")))
     .write.parquet("%s/accounts" % path))
    fs.write_text(spark, "%s/%s" % (path, wh.BASE), base.rsplit("/", 1)[1])

    now = wh.read_version(spark, path)
    accounts = spark.read.parquet("%s/accounts" % path)
    figures = load_summary(now["items"], now["refunds"], accounts.limit(0), by=("account_id",)).drop("skipped")
    state = (F.when(F.col("failed"), "failed").when(F.col("changed"), "changed").otherwise("unchanged"))
    (accounts.join(failed.withColumn("failed", F.lit(True)), "account_id", "left")
     .join(changed.withColumn("changed", F.lit(True)), "account_id", "left").join(figures, "account_id", "left")
     .select("account_id", state.alias("state"), *[
         F.coalesce(F.col(c), F.lit(0).cast(kind)).alias(c) for c, kind in figures.dtypes if c != "account_id"], "skipped")
     .write.parquet("%s/load_summary" % path))
    wh.commit(spark, path)
    return spark.read.parquet("%s/load_summary" % path)
