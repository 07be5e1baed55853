"""Every job against its reference SQL (DuckDB) on the same raw tables."""

import os

import duckdb
import pytest

from compare import diff, duck_rows, spark_rows
from conftest import data_dir
from spendlens.plans import jobs
from spendlens.plans.reference_sql import statements

TABLES = ("order_history", "refund_details", "range_requests", "category_rules")
STATEMENTS = statements()
# The odd set (nulls, repeated rows and keys) is checked on the jobs with the most rules.
ODD = ("build_items", "build_orders", "build_refunds", "cap_refunds", "fill_refund_defaults", "load_summary",
       "range_kpis", "monthly_trend", "category_trend", "top_payment_methods", "longest_streak",
       "persona_census", "dictionary_codes", "orphan_refunds", "refund_overstatement", "compare_shoppers",
       "refund_maturity", "audit_export_quality", "audit_category_rules", "explain_spend_change",
       "trace_refunded_products", "measure_reidentification")


def _con(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute("CREATE VIEW %s AS SELECT * FROM read_parquet('%s/%s.parquet')" % (t, folder, t))
    return con


@pytest.fixture(scope="module")
def cons():
    return {}


def _check(spark, cons, folder, name):
    con = cons.setdefault(folder, _con(folder))
    df = getattr(jobs, name)(spark, folder)
    s = spark_rows(df)
    d = duck_rows(con, STATEMENTS[name], df.columns)
    assert s == d, diff(s, d)


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_reference(spark, cons, name):
    _check(spark, cons, os.path.join(data_dir(), "sf0.001"), name)


@pytest.mark.parametrize("name", ODD)
def test_job_matches_reference_on_odd_rows(spark, cons, name):
    folder = os.path.join(data_dir(), "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd-rows table set")
    _check(spark, cons, folder, name)
