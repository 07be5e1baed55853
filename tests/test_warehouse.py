"""The whole load and its stored tables: odd values, violations, reruns and writers."""

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

import golden
from conftest import data_dir
from spendlens.functions import money as m
from spendlens.functions.taxonomy import collect_rules
from spendlens.operators.numbering import number_rows
from spendlens.operators.reports import REPORTS
from spendlens.plans import jobs, load
from spendlens.plans.build import build
from spendlens.session import stored
from spendlens.sources import tables, warehouse


@pytest.fixture(scope="module")
def rules(spark):
    return collect_rules(tables.category_rules(spark, os.path.join(data_dir(), "sf0.001")))


@pytest.fixture()
def root():
    return tempfile.mkdtemp(prefix="spendlens-warehouse-")


def test_amounts_are_rounded_once_and_large_ones_read_as_unreadable(spark):
    texts = ["0.1250000001", "0.125", "1e13", "1e17", "1e40", "3e9", "0.9999999", "-2.5"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(
        "t", m.money(F.col("t")).cast("string").alias("money"), m.quantity(F.col("t")).alias("quantity"))
    found = {r.t: (r.money, r.quantity) for r in df.collect()}
    assert [found[t][0] for t in texts] == [
        "0.13", "0.12", "10000000000000.00", "0.00", "0.00", "3000000000.00", "1.00", "-2.50"]
    assert [found[t][1] for t in texts] == [0, 0, 1, 1, 1, 1, 0, -2]


def _load(spark, root, rules, orders=None, refunds=None):
    return load.load_purchase_warehouse(
        spark, orders if orders is not None else golden.order_history(spark),
        refunds if refunds is not None else golden.refund_details(spark), rules, root)


def test_load_commits_with_very_large_amounts(spark, root, rules):
    for text in ("1e13", "1e17", "3e9"):
        orders = golden.order_history(spark).withColumn("total_amount", F.lit(text)).withColumn(
            "original_quantity", F.lit(text))
        refunds = golden.refund_details(spark).withColumn("refund_amount", F.lit("2" + text))
        assert _load(spark, root, rules, orders, refunds).count() == 1


def test_rerun_adds_a_version_and_absent_columns_read_as_null(spark, root, rules):
    first = _load(spark, root, rules).collect()
    slim = golden.order_history(spark).drop("shipping_charge", "website")
    assert _load(spark, root, rules, slim).first()["items"] == first[0]["items"]
    assert len([d for d in os.listdir(root) if d.startswith("v=")]) == 2
    stored = warehouse.read_warehouse(spark, root)
    assert stored["items"].count() == first[0]["items"]
    assert {r[0] for r in stored["items"].select("shipping_charge").distinct().collect()} == {0}


def test_unfinished_load_is_not_read(spark, root, rules):
    _load(spark, root, rules)
    kept = warehouse.latest_version(spark, root)
    os.makedirs(root + "/v=0000000099-stopped/items")
    assert warehouse.latest_version(spark, root) == kept
    _load(spark, root, rules)
    assert warehouse.latest_version(spark, root) > kept


def test_no_raw_id_or_product_name_is_stored(spark, root, rules, monkeypatch):
    monkeypatch.setattr("spendlens.session.shared_folder", lambda _: root + "/shared")
    orders = golden.order_history(spark).withColumn("order_id", F.concat(F.lit("RAWID"), "order_id")).withColumn(
        "product_name", F.concat("product_name", F.lit(" PRIVATE")))
    refunds = golden.refund_details(spark).withColumn("order_id", F.concat(F.lit("RAWID"), "order_id"))
    assert _load(spark, root + "/tables", rules, orders, refunds).first()["refunds"] > 0
    files = [os.path.join(d, f) for d, _, names in os.walk(root) for f in names]
    assert any("/shared/" in f for f in files)
    assert not [f for f in files if any(x in open(f, "rb").read() for x in (b"RAWID", b"PRIVATE"))]


def test_violation_writes_nothing(spark, root, rules, monkeypatch):
    bad = spark.createDataFrame([("items_not_null", 1)], "rule string, violations long")
    monkeypatch.setattr(load, "check_constraints", lambda *a: bad)
    with pytest.raises(load.ConstraintViolation, match="items_not_null=1"):
        _load(spark, root, rules)
    assert os.listdir(root) == []


def test_missing_required_column_fails(spark, root, rules):
    with pytest.raises(ValueError, match="refund_date"):
        _load(spark, root, rules, refunds=golden.refund_details(spark).drop("refund_date"))


def test_numbers_stay_gap_free_with_one_far_value(spark):
    df = spark.range(5000).select(F.when(F.col("id") == 0, 2 ** 60).otherwise(F.col("id")).alias("x")).repartition(7)
    rows = sorted(map(tuple, number_rows(df, ["x"], "n").collect()))
    assert [n for _, n in rows] == list(range(1, 5001))


def test_dashboard_writes_every_result_set(spark):
    rows = jobs.range_dashboard(spark, os.path.join(data_dir(), "sf0.001")).collect()
    insights = {r.request_id: json.loads(r.row) for r in rows if r.metric == "behavior_insights"}
    persona = {r.request_id: json.loads(r.row) for r in rows if r.metric == "shopper_persona"}
    assert insights and persona and set(persona) <= set(insights)


def test_named_reports(spark, rules):
    from spendlens.operators import reports
    t = build(golden.order_history(spark), golden.refund_details(spark), rules).facts()
    assert list(reports.run_report(t.items, t.orders, t.refunds)) == list(REPORTS)
    assert list(reports.run_report(t.items, t.orders, t.refunds, "totals")) == ["totals"]
    with pytest.raises(KeyError, match="late_night_share"):
        reports.run_report(t.items, t.orders, t.refunds, "nothing")


def test_table_folder_without_suffix_is_found_by_uri(spark, root):
    spark.range(3).write.parquet(root + "/order_history")
    assert tables.order_history(spark, "file://" + root).count() == 3
