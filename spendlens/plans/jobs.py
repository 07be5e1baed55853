"""One entry function per named job, each taking ``(spark, folder)``.

``folder`` holds the raw input tables (``order_history``, ``refund_details``,
``range_requests``, ``category_rules``) as Parquet. Every function reads the
whole tables, builds what it needs lazily and returns a DataFrame; nothing is
collected except the small category rule table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens import DEFAULT_ZONE
from spendlens import session as ss
from spendlens.functions.taxonomy import collect_rules
from spendlens.operators import audits as au
from spendlens.operators import behavior as bh
from spendlens.operators import items as it
from spendlens.operators import lines as ln
from spendlens.operators import products as pr
from spendlens.operators import ranges as rg
from spendlens.operators import refunds as rf
from spendlens.operators import reports as rp
from spendlens.operators import suggestions as sg
from spendlens.operators.quality import check_constraints as _check_constraints
from spendlens.operators.quality import load_summary as _load_summary
from spendlens.plans import load as ld
from spendlens.plans import refresh as rs
from spendlens.plans.build import Built, Tables, from_folder, scratch_name
from spendlens.plans.dashboard import dashboard_rows, store_shared
from spendlens.sources import extract as ex
from spendlens.sources import tables as tb


def _built(spark: SparkSession, folder: str) -> Built:
    ss.prepare(spark)
    return from_folder(spark, folder, DEFAULT_ZONE)


def _raw_orders(spark: SparkSession, folder: str) -> DataFrame:
    ss.prepare(spark)
    return tb.order_history(spark, folder)


def _raw_refunds(spark: SparkSession, folder: str) -> DataFrame:
    ss.prepare(spark)
    return tb.refund_details(spark, folder)


def _plain(spark: SparkSession, folder: str) -> Tables:
    """The cleaned rows without numbers, for all other reports."""
    return _built(spark, folder).facts()


def _facts(spark: SparkSession, folder: str, tables: Tables | None = None) -> bh.RangeFacts:
    s = tables or _plain(spark, folder)
    cancelled = ln.cancelled_lines(tb.order_history(spark, folder), DEFAULT_ZONE)
    return bh.RangeFacts(s.items, s.orders, s.refunds, tb.range_requests(spark, folder), cancelled)


def work_dir(spark: SparkSession, name: str) -> str:
    """A folder of this name in the cluster's shared ``spark.checkpoint.dir``."""
    return ss.shared_folder(spark).rstrip("/") + "/" + name


# --- cleaning of order lines ---------------------------------------------------

def closed_order_lines(spark, folder):
    return ln.closed_order_lines(_raw_orders(spark, folder))


def localize_order_times(spark, folder):
    return ln.localize_order_times(_raw_orders(spark, folder), DEFAULT_ZONE)


def coerce_amounts(spark, folder):
    return ln.coerce_amounts(_raw_orders(spark, folder))


def default_quantity(spark, folder):
    return ln.default_quantity(_raw_orders(spark, folder))


def categorize_products(spark, folder):
    return ln.categorize_products(_raw_orders(spark, folder), tb.category_rules(spark, folder))


def normalize_payments(spark, folder):
    return ln.normalize_payments(_raw_orders(spark, folder))


def pseudonymize_orders(spark, folder):
    return it.pseudonymize_orders(_built(spark, folder).keys)


def build_items(spark, folder):
    return _built(spark, folder).items


def build_orders(spark, folder):
    return _built(spark, folder).orders


# --- refunds ------------------------------------------------------------------

def completed_refunds(spark, folder):
    return rf.completed_refunds(_raw_refunds(spark, folder))


def dedupe_refund_batches(spark, folder):
    return rf.dedupe_refund_batches(_raw_refunds(spark, folder))


def cap_refunds(spark, folder):
    b = _built(spark, folder)
    return rf.cap_refunds(b.deduped, b.keys)


def build_refunds(spark, folder):
    return _built(spark, folder).refunds


def orphan_refunds(spark, folder):
    b = _built(spark, folder)
    return rf.orphan_refunds(b.deduped, b.keys)


def fill_refund_defaults(spark, folder):
    b = _built(spark, folder)
    return (rf.fill_refund_defaults(rf.capped_rows(b.deduped, b.keys), b.zone)
            .select("account_id", "order_key", "refund_date", "reason", "source"))


def refund_overstatement(spark, folder):
    return rf.refund_overstatement(_raw_refunds(spark, folder))


def load_summary(spark, folder):
    b = _built(spark, folder)
    s = b.facts()
    return _load_summary(s.items, s.refunds, b.orphans)


def check_constraints(spark, folder):
    s = _built(spark, folder)
    return _check_constraints(s.orders, s.items, s.refunds)


def load_purchase_warehouse(spark, folder):
    ss.prepare(spark)
    return ld.load_purchase_warehouse(
        spark, tb.order_history(spark, folder), tb.refund_details(spark, folder),
        tb.category_rules(spark, folder), work_dir(spark, "warehouse"), DEFAULT_ZONE)


def load_csv_exports(spark, folder):
    ss.prepare(spark)
    return ld.load_csv_exports(spark, tb.read_table(spark, folder, tb.EXPORT_FILES), tb.category_rules(spark, folder),
                               work_dir(spark, "csv-warehouse"), DEFAULT_ZONE)


def refresh_changed_shoppers(spark, folder):
    """Loads the raw tables, then replaces the shoppers whose CSV exports differ from them."""
    ss.prepare(spark)
    root = work_dir(spark, "refreshed-warehouse")
    rules = tb.category_rules(spark, folder)
    ld.load_purchase_warehouse(spark, tb.order_history(spark, folder), tb.refund_details(spark, folder), rules, root,
                               DEFAULT_ZONE)
    return rs.refresh_changed_shoppers(spark, tb.read_table(spark, folder, tb.EXPORT_FILES), rules, root, DEFAULT_ZONE)


# --- all-time reports ---------------------------------------------------------

def order_totals(spark, folder):
    b = _built(spark, folder)
    return rp.order_totals(b.joined_items, b.orders, b.refunds)


def monthly_spend(spark, folder):
    return rp.monthly_spend(_plain(spark, folder).items)


def allocate_refunds(spark, folder):
    b = _built(spark, folder)
    return rp.allocate_refunds(b.items, b.refunds)


def totals(spark, folder):
    b = _plain(spark, folder)
    return rp.totals(b.items, b.refunds)


def yearly_spend_vs_refund(spark, folder):
    b = _plain(spark, folder)
    return rp.yearly_spend_vs_refund(rp.order_totals(b.items, b.orders, b.refunds))


def category_spend(spark, folder):
    return rp.category_spend(_plain(spark, folder).items)


def day_of_week(spark, folder):
    return rp.day_of_week(_plain(spark, folder).items)


def hourly_items(spark, folder):
    return rp.hourly_items(_plain(spark, folder).items)


def late_night_share(spark, folder):
    return rp.late_night_share(_plain(spark, folder).items)


def refund_reasons(spark, folder):
    return rp.refund_reasons(_plain(spark, folder).refunds)


def payment_mix(spark, folder):
    return rp.payment_mix(_plain(spark, folder).items)


def price_bands(spark, folder):
    return rp.price_bands(_plain(spark, folder).items)


def top_spend_days(spark, folder):
    return rp.top_spend_days(_plain(spark, folder).items)


def refund_rate_by_category(spark, folder):
    b = _plain(spark, folder)
    return rp.refund_rate_by_category(b.items, b.refunds)


def run_named_report(spark, folder):
    b = _built(spark, folder).kept_facts()
    return rp.reports_as_rows(rp.run_report(b.items, b.orders, b.refunds))


# --- audits across shoppers -----------------------------------------------------

def compare_shoppers(spark, folder):
    b = _plain(spark, folder)
    return au.compare_shoppers(b.items, b.refunds)


def refund_maturity(spark, folder):
    b = _plain(spark, folder)
    return au.refund_maturity(b.items, b.orders, b.refunds)


def audit_export_quality(spark, folder):
    """Write the lines that the load drops or counts as zero to a new quarantine folder; returns their summary."""
    path = work_dir(spark, scratch_name("quarantine"))
    au.lines_with_issues(_raw_orders(spark, folder)).write.parquet(path)
    return au.issue_summary(spark.read.parquet(path))


def audit_category_rules(spark, folder):
    """Write the product names that no rule matches to a new shared folder; returns what each rule does."""
    rules = tb.category_rules(spark, folder)
    rule_list = collect_rules(rules)
    lines = ln.accepted_lines(_raw_orders(spark, folder), rule_list, DEFAULT_ZONE, raw=("product_name",))
    names = ss.cut(au.names_with_hits(lines, rule_list))
    (names.where(F.size("hits") == 0).select("product_name", "items", "spend")
     .write.parquet(work_dir(spark, scratch_name("unmatched-names"))))
    return au.rule_effects(names, rules)


# --- products and privacy ---------------------------------------------------------

def explain_spend_change(spark, folder):
    return pr.explain_spend_change(pr.product_lines(_raw_orders(spark, folder)))


def trace_refunded_products(spark, folder):
    """Write the refund rows that pay back no line to a new shared folder; returns how often each product is returned."""
    deduped = rf.dedupe_refund_batches(_raw_refunds(spark, folder))
    traced, idle = pr.trace_refunds(pr.product_lines(_raw_orders(spark, folder)), deduped)
    # Stored without the raw order id.
    idle.drop("order_id").write.parquet(work_dir(spark, scratch_name("untraced-refunds")))
    return pr.returned_products(traced)


def suggest_categories(spark, folder):
    """Suggest a category for every product name that no rule knows, and for those held out to measure suggestions."""
    return sg.suggest_categories(ss.stored(categorize_products(spark, folder)))


def measure_reidentification(spark, folder):
    return pr.measure_reidentification(_plain(spark, folder).items)


# --- extract ------------------------------------------------------------------

def dictionary_codes(spark, folder):
    return ex.dictionary_codes(_built(spark, folder).items)


def export_dashboard_extract(spark, folder):
    """Write every shopper's extract to a new shared folder and return the coded items."""
    s = _built(spark, folder)
    return ex.write_extract(s.items, s.refunds, work_dir(spark, scratch_name("extract")))


# --- date ranges --------------------------------------------------------------

def date_bounds(spark, folder):
    return rg.date_bounds(_plain(spark, folder).items)


def date_presets(spark, folder):
    items = _plain(spark, folder).items
    return rg.date_presets(rg.date_bounds(items), items)


def resolve_ranges(spark, folder):
    return _facts(spark, folder).resolved


def items_in_range(spark, folder):
    items = _built(spark, folder).items
    bounds = rg.date_bounds(items)
    resolved = rg.resolve_ranges(tb.range_requests(spark, folder), bounds)
    return rg.items_in_range(rg.request_months(resolved, bounds), items)


def refunds_in_range(spark, folder):
    b = _built(spark, folder)
    months = _facts(spark, folder, b.kept.facts()).request_months
    return rg.refunds_in_range(months, b.refunds, b.orders)


def _metric(name):
    def run(spark, folder):
        return bh.METRICS[name](_facts(spark, folder))
    run.__name__ = name
    run.__doc__ = "Per range request: %s." % name.replace("_", " ")
    return run


range_kpis = _metric("range_kpis")
cancelled_items = _metric("cancelled_items")
monthly_trend = _metric("monthly_trend")
spend_vs_refund = _metric("spend_vs_refund")
category_breakdown = _metric("category_breakdown")
category_trend = _metric("category_trend")
price_histogram = _metric("price_histogram")
weekday_profile = _metric("weekday_profile")
hour_profile = _metric("hour_profile")
range_late_night_share = _metric("range_late_night_share")
weekend_share = _metric("weekend_share")
longest_streak = _metric("longest_streak")
longest_gap = _metric("longest_gap")
busiest_day = _metric("busiest_day")
biggest_month = _metric("biggest_month")
shopping_cadence = _metric("shopping_cadence")
shopper_persona = _metric("shopper_persona")
kept_vs_refunded = _metric("kept_vs_refunded")
top_refund_reasons = _metric("top_refund_reasons")
top_payment_methods = _metric("top_payment_methods")
category_concentration = _metric("category_concentration")
shipping_summary = _metric("shipping_summary")
refunded_orders = _metric("refunded_orders")


def behavior_insights(spark, folder):
    return bh.behavior_insights(store_shared(_facts(spark, folder, _built(spark, folder).kept_facts())))


def range_dashboard(spark, folder):
    """Write every metric of every request to a new shared folder; returns them as
    ``metric, request_id, row`` (row as JSON)."""
    facts = _facts(spark, folder, _built(spark, folder).tables())
    return dashboard_rows(spark, facts, work_dir(spark, scratch_name("dashboard")))


def persona_census(spark, folder):
    b = _plain(spark, folder)
    return bh.persona_census(b.items, b.orders, b.refunds)



# --- continuous loads ------------------------------------------------------------

def stream_items_load(spark, folder):
    """Stream the order-line table into items (available-now trigger) and return what was stored."""
    from spendlens.streaming import items_load

    ss.prepare(spark)
    run = work_dir(spark, scratch_name("items-stream"))
    # A glob lets the file source take the table whether it is one file or a folder of parts.
    source = tb.table_path(spark, folder, tb.ORDER_HISTORY) + "*"
    schema = tb.order_history(spark, folder).schema
    rules = collect_rules(tb.category_rules(spark, folder))
    query = items_load.start(spark, source, schema, rules, run + "/out", run + "/checkpoint", DEFAULT_ZONE)
    query.awaitTermination()
    return items_load.stored_items(spark, run + "/out")


def stream_refund_reconciliation(spark, folder):
    """Stream both exports into reconciled refunds and write those still without an order; returns the stored refunds."""
    from spendlens.streaming import refund_reconciliation as rr

    ss.prepare(spark)
    run = work_dir(spark, scratch_name("refunds-stream"))
    query = rr.start(spark, tb.table_path(spark, folder, tb.ORDER_HISTORY) + "*", tb.order_history(spark, folder).schema,
                     tb.table_path(spark, folder, tb.REFUND_DETAILS) + "*", tb.refund_details(spark, folder).schema,
                     run + "/out", run + "/checkpoint", DEFAULT_ZONE)
    query.awaitTermination()
    rr.waiting_refunds(spark, run + "/out").write.parquet(run + "/waiting")
    return rr.stored_refunds(spark, run + "/out")
