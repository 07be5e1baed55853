"""What the build and the range joins leave out: tables nobody asked for, repeated shuffles, rows for single days."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

import golden
from conftest import data_dir
from spendlens.operators import numbering
from spendlens.operators import ranges as rg
from spendlens.operators import refunds as rf
from spendlens.plans import jobs
from spendlens.plans.build import build, from_folder
from spendlens.session import stored


def test_items_in_range_numbers_no_refunds(spark, monkeypatch):
    monkeypatch.setattr(rf, "build_refunds", lambda *args: pytest.fail("refunds aren't needed"))
    assert jobs.items_in_range(spark, os.path.join(data_dir(), "sf0.001")).count()


def test_copies_meet_in_the_shuffle_that_numbers_them(spark, monkeypatch):
    plans = []

    def keep(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return stored(df)

    monkeypatch.setattr(numbering, "stored", keep)
    df = spark.range(900).select((F.col("id") % 300 * 7).alias("x"), F.lit("a").alias("y")).repartition(5)
    rows = sorted(map(tuple, numbering.number_rows(df, ["x"], "n", once=True).collect()))
    assert rows == [(7 * k, "a", k + 1) for k in range(300)]
    assert plans[0].count("rangepartitioning") == 1 and "hashpartitioning" not in plans[0]


def test_numbering_does_not_shuffle_stored_rows(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = numbering.number_rows(spark.range(50), ["id"], "n")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_texts_are_cleaned_after_the_lines_are_in_ranges(spark, monkeypatch):
    plans = []
    monkeypatch.setattr(numbering, "stored", lambda df: plans.append(df._jdf.queryExecution().optimizedPlan().toString()) or stored(df))
    from_folder(spark, os.path.join(data_dir(), "sf0.001")).kept
    after, before = plans[0].split("RepartitionByExpression")
    assert "from_utc_timestamp" in after and "from_utc_timestamp" not in before


def test_stored_lines_hold_no_raw_order_id(spark):
    built = from_folder(spark, os.path.join(data_dir(), "sf0.001"))
    raw = {bytes(r.order_id, "utf-8") for r in built.lines.select("order_id").distinct().collect()}
    kept = {bytes(r.order_id) for r in built.kept.lines.select("order_id").distinct().collect()}
    assert len(kept) == len(raw) and not kept & raw


def test_order_totals_stores_no_second_copy_of_the_lines(spark, monkeypatch):
    built = build(golden.order_history(spark), golden.refund_details(spark), [])
    monkeypatch.setattr(jobs, "_built", lambda *args: built)
    found = jobs.order_totals(spark, "")
    assert sorted((r.order_key, r.order_total, r.n_items, r.refunded) for r in found.collect()) == [
        (0, Decimal("40.00"), 2, Decimal("20.00")), (1, Decimal("100.00"), 1, Decimal("100.00")),
        (2, Decimal("250.00"), 2, Decimal("0.00"))]
    read = [set(spark.read.parquet(f).columns) for f in found.inputFiles()]
    assert read and not any({"order_key", "total"} <= columns for columns in read)


def test_a_range_costs_a_row_per_month(spark):
    day = dt.date
    resolved = spark.createDataFrame([(1, 5, day(2021, 1, 31), day(2021, 3, 1)), (2, 5, day(2021, 2, 10), day(2021, 2, 10)),
                                      (3, 5, day(2030, 1, 1), day(2031, 1, 1))],
                                     "request_id int, account_id int, range_start date, range_end date")
    extent = spark.createDataFrame([(5, day(2020, 1, 1), day(2021, 12, 31))], "account_id int, min_date date, max_date date")
    months = rg.request_months(resolved, extent)
    assert sorted((r.request_id, r.month) for r in months.collect()) == [
        (1, day(2021, 1, 1)), (1, day(2021, 2, 1)), (1, day(2021, 3, 1)), (2, day(2021, 2, 1))]
    facts = spark.createDataFrame([(5, day(2021, 1, 30)), (5, day(2021, 1, 31)), (5, day(2021, 2, 10)), (5, day(2021, 3, 1)),
                                   (5, day(2021, 3, 2)), (6, day(2021, 2, 10)), (5, None)], "account_id int, date date")
    assert sorted((r.request_id, r.date) for r in rg.in_range(months, facts).collect()) == [
        (1, day(2021, 1, 31)), (1, day(2021, 2, 10)), (1, day(2021, 3, 1)), (2, day(2021, 2, 10))]
