"""Reference SQL (DuckDB dialect) stating what each job returns.

Each statement reads the raw tables ``order_history``, ``refund_details``,
``range_requests`` and ``category_rules`` (registered as views) and recomputes
a job's result the plain way: window numbering over the whole table, per-row
joins of requests to items, ``COUNT(DISTINCT ...)`` per range. The tests run
them next to the Spark jobs and compare the rows. Money rounding is done on
exact integer units so both engines agree on ties.
"""

from __future__ import annotations

ZONE = "America/Detroit"
ISO = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$"
OFFSET = r"(Z|[+-]\d{2}:\d{2})$"
NUMBER = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"
NON_WORD = r"[^\p{L}\p{Nd}_]"


def _raw(x: str) -> str:
    """Text read as DECIMAL(38,6), null when unreadable."""
    return ("(CASE WHEN regexp_matches(%s, '%s') THEN TRY_CAST(regexp_replace(%s, '^\\s+|\\s+$', '', 'g') "
            "AS DECIMAL(38,6)) END)" % (x, NUMBER, x))


def _even2(x: str) -> str:
    """Half-even rounding of a DECIMAL(38,6) to 2 dp, via integer units of 1e-6."""
    u = "CAST(%s * 1000000 AS HUGEINT)" % x
    q = "(abs(%s) // 10000)" % u
    r = "(abs(%s) %% 10000)" % u
    rounded = "(CASE WHEN %s > 5000 OR (%s = 5000 AND %s %% 2 = 1) THEN %s + 1 ELSE %s END)" % (r, r, q, q, q)
    return "CAST(sign(%s) * %s / 100 AS DECIMAL(18,2))" % (u, rounded)


def _money(x: str) -> str:
    return _even2("coalesce(%s, CAST(0 AS DECIMAL(38,6)))" % _raw(x))


def _half_away(num_units: str, den_units: str) -> str:
    """Integer ``round(num / den)`` half away from zero, for HUGEINT units."""
    return ("(sign(%s) * sign(%s) * ((2 * abs(%s) + abs(%s)) // (2 * abs(%s))))"
            % (num_units, den_units, num_units, den_units, den_units))


def _half_up(num_units: str, den_units: str) -> str:
    """Integer ``floor(num / den + 1/2)`` for HUGEINT units (den > 0)."""
    return "floor((2 * (%s) + (%s)) / (2.0 * (%s)))" % (num_units, den_units, den_units)


def _instant(x: str) -> str:
    return ("(CASE WHEN regexp_matches(%s, '%s') THEN TRY_CAST(CASE WHEN regexp_matches(%s, '%s') "
            "THEN %s ELSE %s || 'Z' END AS TIMESTAMPTZ) END)" % (x, ISO, x, OFFSET, x, x))


def _local_date(ts: str) -> str:
    return "CAST(timezone('%s', %s) AS DATE)" % (ZONE, ts)


def _payment(x: str) -> str:
    s = "regexp_replace(coalesce(%s, ''), '\\s*-\\s*\\d+', '', 'g')" % x
    s = "regexp_replace(%s, '\\d', '', 'g')" % s
    s = "regexp_replace(%s, '^\\s+|\\s+$', '', 'g')" % s
    s = "replace(%s, 'Gift Certificate/Card', 'Gift Card')" % s
    parts = ("list_sort(list_filter(list_transform(string_split(%s, ' and '), "
             "lambda p: regexp_replace(p, '^\\s+|\\s+$', '', 'g')), lambda p: p <> ''))" % s)
    return "(CASE WHEN len(%s) > 0 THEN array_to_string(%s, ' + ') ELSE 'Other' END)" % (parts, parts)


_ESC = "regexp_replace(trigger_text, '([\\\\.^$|?*+()\\[\\]{}])', '\\\\\\1', 'g')"
_TRIGGER_PATTERN = """CASE match_kind WHEN 'substring' THEN {esc}
                    WHEN 'word_end' THEN {esc} || '({nw}|$)'
                    ELSE '(^|{nw})' || {esc} || '({nw}|$)' END""".format(esc=_ESC, nw=NON_WORD)

BASE_CTES = """
rule_pat AS (
  SELECT DISTINCT rule_rank, label,
    CASE match_kind WHEN 'substring' THEN {esc}
                    WHEN 'word_end' THEN {esc} || '({nw}|$)'
                    ELSE '(^|{nw})' || {esc} || '({nw}|$)' END AS pat
  FROM category_rules),
names AS (SELECT DISTINCT product_name FROM order_history),
cats AS (
  SELECT n.product_name,
         coalesce((SELECT arg_min(r.label, r.rule_rank) FROM rule_pat r
                   WHERE regexp_matches(lower(coalesce(n.product_name, '')), r.pat)), 'Other') AS category
  FROM names n),
ok AS (
  SELECT DISTINCT export_row, account_id, order_id, order_date, order_status, total_amount,
         original_quantity, product_name, payment_method_type, shipping_charge
  FROM order_history),
parsed AS (SELECT *, {ts} AS ts FROM ok),
lines AS (
  SELECT p.export_row, p.account_id, p.order_id, p.ts,
         {date} AS date, CAST(hour(timezone('{zone}', p.ts)) AS INTEGER) AS hour,
         {total} AS total, coalesce({raw_total}, CAST(0 AS DECIMAL(38,6))) AS raw_total,
         CAST(CASE WHEN {qty} IS NULL OR {qty} = 0 THEN 1 ELSE trunc({qty}) END AS INTEGER) AS quantity,
         c.category, {payment} AS payment, {ship} AS shipping_charge
  FROM parsed p LEFT JOIN cats c ON c.product_name IS NOT DISTINCT FROM p.product_name
  WHERE p.order_status = 'Closed' AND p.ts IS NOT NULL),
keys AS (
  SELECT account_id, order_id, CAST(row_number() OVER (ORDER BY first_row) - 1 AS BIGINT) AS order_key,
         order_date, order_total
  FROM (SELECT account_id, order_id, min(export_row) AS first_row, min(date) AS order_date,
               sum(raw_total) AS order_total FROM lines GROUP BY account_id, order_id)),
items AS (
  SELECT CAST(row_number() OVER (ORDER BY l.export_row) AS BIGINT) AS item_id, l.account_id, k.order_key,
         timezone('UTC', l.ts) AS ts, l.date, l.hour, l.total, l.quantity, l.category, l.payment, l.shipping_charge
  FROM lines l JOIN keys k USING (account_id, order_id)),
orders AS (SELECT order_key, account_id, order_date FROM keys),
completed AS (
  SELECT * FROM refund_details WHERE payment_status = 'Completed' AND disbursement_type = 'Refund'),
deduped AS (
  SELECT * EXCLUDE (mx) FROM (
    SELECT *, max(coalesce(creation_date, '')) OVER (
      PARTITION BY account_id, order_id, coalesce(refund_date, '')) AS mx FROM completed)
  WHERE coalesce(creation_date, '') = mx),
ref_a AS (SELECT *, coalesce({raw_refund}, CAST(0 AS DECIMAL(38,6))) AS a FROM deduped),
ref_v AS (SELECT account_id, order_id, sum(a) AS v FROM ref_a GROUP BY account_id, order_id),
capped AS (
  SELECT r.*, k.order_key, k.order_date, v.v, k.order_total AS t, v.v > k.order_total + 0.01 AS is_capped,
    CASE WHEN v.v > k.order_total + 0.01 THEN
      CASE WHEN v.v = 0 THEN CAST(0 AS DECIMAL(18,2)) ELSE
      CAST({cap_units} / 100 AS DECIMAL(18,2)) END
    ELSE {even_a} END AS amount
  FROM ref_a r JOIN ref_v v USING (account_id, order_id) JOIN keys k USING (account_id, order_id)),
filled AS (
  SELECT *,
    coalesce({refund_day}, {created_day}, order_date) AS refund_date_local,
    CASE WHEN {refund_day} IS NOT NULL THEN 'refund' WHEN {created_day} IS NOT NULL THEN 'creation'
         ELSE 'order' END AS source,
    CASE WHEN reversal_reason IS NULL OR reversal_reason = '' THEN 'Unknown' ELSE reversal_reason END AS reason
  FROM capped),
refunds AS (
  SELECT CAST(row_number() OVER (ORDER BY order_key, refund_date_local, amount, reason) AS BIGINT) AS refund_id,
         account_id, order_key, amount, reason, refund_date_local AS refund_date
  FROM filled),
orphans AS (SELECT d.* FROM deduped d ANTI JOIN keys k USING (account_id, order_id)),
bounds AS (SELECT account_id, min(date) AS min_date, max(date) AS max_date FROM items GROUP BY account_id),
resolved AS (
  SELECT request_id, account_id, least(s, e) AS range_start, greatest(s, e) AS range_end
  FROM (SELECT r.request_id, r.account_id, coalesce(r.range_start, b.min_date) AS s,
               coalesce(r.range_end, b.max_date) AS e
        FROM range_requests r LEFT JOIN bounds b USING (account_id))
  WHERE s IS NOT NULL AND e IS NOT NULL),
rin AS (
  SELECT q.request_id, q.range_start, q.range_end, i.*
  FROM resolved q JOIN items i ON i.account_id = q.account_id AND i.date BETWEEN q.range_start AND q.range_end),
rref AS (
  SELECT q.request_id, q.range_start, q.range_end, r.*, o.order_date
  FROM resolved q JOIN refunds r ON r.account_id = q.account_id
  JOIN orders o ON o.order_key = r.order_key
  WHERE o.order_date BETWEEN q.range_start AND q.range_end),
rsum AS (
  SELECT q.request_id, q.range_start, q.range_end,
    coalesce((SELECT sum(total) FROM rin WHERE rin.request_id = q.request_id), 0) AS gross,
    coalesce((SELECT sum(amount) FROM rref WHERE rref.request_id = q.request_id), 0) AS refunded,
    (SELECT count(DISTINCT order_key) FROM rin WHERE rin.request_id = q.request_id) AS orders,
    (SELECT count(*) FROM rin WHERE rin.request_id = q.request_id) AS items,
    (SELECT count(*) FROM rin WHERE rin.request_id = q.request_id AND (hour >= 22 OR hour < 4)) AS late,
    (SELECT count(DISTINCT date) FROM rin WHERE rin.request_id = q.request_id) AS active_days,
    greatest(1, date_diff('day', q.range_start, q.range_end) + 1) AS span_days,
    (year(q.range_end) - year(q.range_start)) * 12 + month(q.range_end) - month(q.range_start) + 1 AS n_months
  FROM resolved q)
""".format(
    esc=_ESC, nw=NON_WORD, ts=_instant("order_date"), date=_local_date("p.ts"), zone=ZONE,
    total=_money("p.total_amount"), raw_total=_raw("p.total_amount"),
    qty=_raw("p.original_quantity"), payment=_payment("p.payment_method_type"),
    ship=_money("p.shipping_charge"), raw_refund=_raw("refund_amount"),
    cap_units=_half_away("CAST(r.a * 1000000 AS HUGEINT) * CAST(k.order_total * 1000000 AS HUGEINT)",
                         "CAST(v.v * 1000000 AS HUGEINT) * 10000"),
    even_a=_even2("r.a"),
    refund_day=_local_date(_instant("refund_date")), created_day=_local_date(_instant("creation_date")))


def _with(select: str) -> str:
    return "WITH %s\n%s" % (BASE_CTES.strip(), select)


def _pct(num: str, den: str) -> str:
    return "coalesce(100.0 * CAST(%s AS DOUBLE) / nullif(CAST(%s AS DOUBLE), 0), 0.0)" % (num, den)


def _units(x: str, digits: int) -> str:
    return "CAST(%s * %d AS HUGEINT)" % (x, 10 ** digits)


CLOSED_ORDER_LINES_SQL = "SELECT * FROM order_history WHERE order_status = 'Closed'"

LOCALIZE_ORDER_TIMES_SQL = """
SELECT order_date, timezone('UTC', ts) AS ts, {d} AS local_date,
       CAST(hour(timezone('{z}', ts)) AS INTEGER) AS local_hour
FROM (SELECT order_date, {ts} AS ts FROM (SELECT DISTINCT order_date FROM order_history
      WHERE order_date IS NOT NULL))
""".format(d=_local_date("ts"), z=ZONE, ts=_instant("order_date"))

COERCE_AMOUNTS_SQL = ("SELECT total_amount, %s AS amount FROM (SELECT DISTINCT total_amount FROM order_history "
                      "WHERE total_amount IS NOT NULL)" % _money("total_amount"))

DEFAULT_QUANTITY_SQL = ("SELECT original_quantity, CAST(CASE WHEN q IS NULL OR q = 0 THEN 1 ELSE trunc(q) END "
                        "AS INTEGER) AS quantity FROM (SELECT original_quantity, %s AS q FROM "
                        "(SELECT DISTINCT original_quantity FROM order_history WHERE original_quantity "
                        "IS NOT NULL))" % _raw("original_quantity"))

CATEGORIZE_PRODUCTS_SQL = _with("SELECT product_name, category FROM cats")

NORMALIZE_PAYMENTS_SQL = ("SELECT payment_method_type, %s AS payment FROM (SELECT DISTINCT payment_method_type "
                          "FROM order_history)" % _payment("payment_method_type"))

PSEUDONYMIZE_ORDERS_SQL = _with("SELECT account_id, order_id, order_key FROM keys")
BUILD_ITEMS_SQL = _with("SELECT * FROM items")
BUILD_ORDERS_SQL = _with("SELECT * FROM orders")
COMPLETED_REFUNDS_SQL = _with("SELECT * FROM completed")
DEDUPE_REFUND_BATCHES_SQL = _with("SELECT * FROM deduped")
CAP_REFUNDS_SQL = _with("""
SELECT account_id, order_id, CAST(v AS DECIMAL(38,6)) AS raw_refunded, CAST(t AS DECIMAL(38,6)) AS order_total,
       is_capped AS capped, CAST(sum(amount) AS DECIMAL(18,2)) AS capped_refunded
FROM capped GROUP BY account_id, order_id, v, t, is_capped""")
BUILD_REFUNDS_SQL = _with("SELECT * FROM refunds")
FILL_REFUND_DEFAULTS_SQL = _with(
    "SELECT account_id, order_key, refund_date_local AS refund_date, reason, source FROM filled")
ORPHAN_REFUNDS_SQL = _with(
    "SELECT account_id, count(*) AS orphans, count(DISTINCT order_id) AS orders FROM orphans GROUP BY account_id")
LOAD_SUMMARY_SQL = _with("""
SELECT (SELECT count(*) FROM items) AS items, (SELECT count(DISTINCT order_key) FROM items) AS orders,
       CAST(coalesce((SELECT sum(total) FROM items), 0) AS DECIMAL(18,2)) AS gross,
       (SELECT count(*) FROM refunds) AS refunds,
       CAST(coalesce((SELECT sum(amount) FROM refunds), 0) AS DECIMAL(18,2)) AS refunded,
       (SELECT count(*) FROM orphans) AS skipped""")
REFUND_OVERSTATEMENT_SQL = _with("""
SELECT c.account_id, CAST(c.raw AS DECIMAL(38,6)) AS raw_refunded, CAST(d.dd AS DECIMAL(38,6)) AS deduped_refunded,
       CASE WHEN d.dd <> 0 THEN 100.0 * CAST(c.raw - d.dd AS DOUBLE) / CAST(d.dd AS DOUBLE) END AS overstatement_pct
FROM (SELECT account_id, sum(coalesce({a}, 0)) AS raw FROM completed GROUP BY 1) c
LEFT JOIN (SELECT account_id, sum(coalesce({a}, 0)) AS dd FROM deduped GROUP BY 1) d USING (account_id)
""".format(a=_raw("refund_amount")))
CHECK_CONSTRAINTS_SQL = _with("""
SELECT 'orders_key_unique' AS rule, CAST(coalesce(sum(n), 0) AS BIGINT) AS violations
  FROM (SELECT count(*) AS n FROM orders GROUP BY order_key HAVING count(*) > 1)
UNION ALL SELECT 'items_id_unique', CAST(coalesce(sum(n), 0) AS BIGINT)
  FROM (SELECT count(*) AS n FROM items GROUP BY item_id HAVING count(*) > 1)
UNION ALL SELECT 'refunds_id_unique', CAST(coalesce(sum(n), 0) AS BIGINT)
  FROM (SELECT count(*) AS n FROM refunds GROUP BY refund_id HAVING count(*) > 1)
UNION ALL SELECT 'items_order_exists', count(*) FROM items i ANTI JOIN orders o USING (order_key)
UNION ALL SELECT 'refunds_order_exists', count(*) FROM refunds r ANTI JOIN orders o USING (order_key)
UNION ALL SELECT 'orders_not_null', count(*) FROM orders
  WHERE order_key IS NULL OR account_id IS NULL OR order_date IS NULL
UNION ALL SELECT 'items_not_null', count(*) FROM items
  WHERE item_id IS NULL OR account_id IS NULL OR order_key IS NULL OR ts IS NULL OR date IS NULL OR hour IS NULL
     OR total IS NULL OR quantity IS NULL OR category IS NULL OR payment IS NULL OR shipping_charge IS NULL
UNION ALL SELECT 'refunds_not_null', count(*) FROM refunds
  WHERE refund_id IS NULL OR account_id IS NULL OR order_key IS NULL OR amount IS NULL OR reason IS NULL
     OR refund_date IS NULL
UNION ALL SELECT 'items_hour_range', count(*) FROM items WHERE hour IS NULL OR hour < 0 OR hour > 23""")

ORDER_TOTALS_SQL = _with("""
SELECT o.order_key, o.account_id, o.order_date, CAST(sum(i.total) AS DECIMAL(18,2)) AS order_total,
       count(*) AS n_items, CAST(coalesce(max(r.refunded), 0) AS DECIMAL(18,2)) AS refunded
FROM orders o JOIN items i USING (order_key)
LEFT JOIN (SELECT order_key, sum(amount) AS refunded FROM refunds GROUP BY 1) r USING (order_key)
GROUP BY o.order_key, o.account_id, o.order_date""")
MONTHLY_SPEND_SQL = _with("""
SELECT account_id, strftime(date, '%Y-%m') AS month, CAST(sum(total) AS DECIMAL(18,2)) AS spend,
       count(DISTINCT order_key) AS orders, count(*) AS items
FROM items GROUP BY 1, 2""")
ALLOCATE_REFUNDS_SQL = _with("""
SELECT i.item_id, CASE WHEN t.t <> 0 THEN CAST(r.r AS DOUBLE) * CAST(i.total AS DOUBLE) / CAST(t.t AS DOUBLE) END
       AS refunded_share
FROM items i JOIN (SELECT order_key, sum(amount) AS r FROM refunds GROUP BY 1) r USING (order_key)
JOIN (SELECT order_key, sum(total) AS t FROM items GROUP BY 1) t USING (order_key)""")
TOTALS_SQL = _with("""
SELECT s.account_id, CAST(s.gross AS DECIMAL(18,2)) AS gross_spend, CAST(r.refunded AS DECIMAL(18,2)) AS refunded,
       CAST(s.gross - r.refunded AS DECIMAL(18,2)) AS net_spend, s.orders, s.items,
       CAST({aov} / 100 AS DECIMAL(18,2)) AS avg_order_value,
       CASE WHEN s.gross <> 0 AND r.refunded IS NOT NULL THEN CAST({rate} / 10 AS DECIMAL(18,1)) END
       AS refund_rate_pct
FROM (SELECT account_id, sum(total) AS gross, count(DISTINCT order_key) AS orders, count(*) AS items
      FROM items GROUP BY 1) s
LEFT JOIN (SELECT account_id, sum(amount) AS refunded FROM refunds GROUP BY 1) r USING (account_id)
""".format(aov=_half_away(_units("s.gross", 4), "CAST(s.orders AS HUGEINT) * 100"),
           rate=_half_away(_units("r.refunded", 5), _units("s.gross", 2))))
YEARLY_SPEND_VS_REFUND_SQL = _with("""
SELECT o.account_id, strftime(o.order_date, '%Y') AS year, CAST(sum(t.order_total) AS DECIMAL(18,2)) AS spend,
       CAST(sum(coalesce(r.refunded, 0)) AS DECIMAL(18,2)) AS refunded, count(*) AS orders
FROM orders o JOIN (SELECT order_key, sum(total) AS order_total FROM items GROUP BY 1) t USING (order_key)
LEFT JOIN (SELECT order_key, sum(amount) AS refunded FROM refunds GROUP BY 1) r USING (order_key)
GROUP BY 1, 2""")
CATEGORY_SPEND_SQL = _with("""
SELECT account_id, category, CAST(spend AS DECIMAL(18,2)) AS spend, items,
       CAST({avg} / 100 AS DECIMAL(18,2)) AS avg_item
FROM (SELECT account_id, category, sum(total) AS spend, count(*) AS items FROM items GROUP BY 1, 2)
""".format(avg=_half_away(_units("spend", 4), "CAST(items AS HUGEINT) * 100")))
DAY_OF_WEEK_SQL = _with("""
SELECT account_id, ['Sun','Mon','Tue','Wed','Thu','Fri','Sat'][CAST(dayofweek(date) AS INTEGER) + 1] AS weekday,
       CAST(dayofweek(date) AS INTEGER) AS weekday_num, CAST(sum(total) AS DECIMAL(18,2)) AS spend,
       count(*) AS items
FROM items GROUP BY account_id, dayofweek(date)""")
HOURLY_ITEMS_SQL = _with("""
SELECT account_id, hour, count(*) AS items, CAST(sum(total) AS DECIMAL(18,2)) AS spend FROM items GROUP BY 1, 2""")
LATE_NIGHT_SHARE_SQL = _with("""
SELECT account_id, CAST({r} / 10 AS DECIMAL(18,1)) AS late_night_pct
FROM (SELECT account_id, count(*) FILTER (WHERE hour >= 22 OR hour < 4) AS late, count(*) AS n
      FROM items GROUP BY 1)""".format(r=_half_away("CAST(late AS HUGEINT) * 1000", "CAST(n AS HUGEINT)")))
REFUND_REASONS_SQL = _with("""
SELECT account_id, reason, count(*) AS refunds, CAST(sum(amount) AS DECIMAL(18,2)) AS amount
FROM refunds GROUP BY 1, 2""")
PAYMENT_MIX_SQL = _with("""
SELECT account_id, payment, count(*) AS items, CAST(sum(total) AS DECIMAL(18,2)) AS spend FROM items GROUP BY 1, 2""")
PRICE_BANDS_SQL = _with("""
SELECT account_id, band, count(*) AS items, CAST(min(total) AS DECIMAL(18,2)) AS band_min
FROM (SELECT *, CASE WHEN total < 10 THEN '<$10' WHEN total < 25 THEN '$10-25' WHEN total < 50 THEN '$25-50'
                     WHEN total < 100 THEN '$50-100' WHEN total < 250 THEN '$100-250' ELSE '$250+' END AS band
      FROM items) GROUP BY 1, 2""")
TOP_SPEND_DAYS_SQL = _with("""
SELECT account_id, date, spend, items, CAST(rk AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY spend DESC, date) AS rk FROM (
    SELECT account_id, date, CAST(sum(total) AS DECIMAL(18,2)) AS spend, count(*) AS items
    FROM items GROUP BY 1, 2)) WHERE rk <= 10""")
REFUND_RATE_BY_CATEGORY_SQL = _with("""
SELECT i.account_id, i.category, CAST(sum(i.total) AS DECIMAL(18,2)) AS spend,
       coalesce(sum(a.share), 0.0) AS refunded_est,
       CASE WHEN sum(i.total) <> 0 THEN 100.0 * coalesce(sum(a.share), 0.0) / CAST(sum(i.total) AS DOUBLE) END
       AS refund_pct_est
FROM items i LEFT JOIN (
  SELECT i2.item_id, CASE WHEN t.t <> 0 THEN CAST(r.r AS DOUBLE) * CAST(i2.total AS DOUBLE) / CAST(t.t AS DOUBLE)
         END AS share
  FROM items i2 JOIN (SELECT order_key, sum(amount) AS r FROM refunds GROUP BY 1) r USING (order_key)
  JOIN (SELECT order_key, sum(total) AS t FROM items GROUP BY 1) t USING (order_key)) a USING (item_id)
GROUP BY 1, 2""")

DATE_BOUNDS_SQL = _with("SELECT * FROM bounds")
DATE_PRESETS_SQL = _with("""
SELECT account_id, label, CAST(position AS INTEGER) AS position, greatest(start, min_date) AS start,
       least("end", max_date) AS "end"
FROM (
  SELECT account_id, 'All time' AS label, 0 AS position, min_date AS start, max_date AS "end", min_date, max_date
  FROM bounds
  UNION ALL
  SELECT account_id, 'Last 12 mo', 1,
         CAST(date_trunc('month', max_date) - INTERVAL 12 MONTH + (day(max_date) - 1) * INTERVAL 1 DAY AS DATE),
         max_date, min_date, max_date FROM bounds
  UNION ALL
  SELECT y.account_id, CAST(y.y AS VARCHAR), 1 + row_number() OVER (PARTITION BY y.account_id ORDER BY y.y DESC),
         make_date(y.y, 1, 1), make_date(y.y, 12, 31), b.min_date, b.max_date
  FROM (SELECT DISTINCT account_id, CAST(year(date) AS INTEGER) AS y FROM items) y JOIN bounds b USING (account_id))
""")
RESOLVE_RANGES_SQL = _with("SELECT * FROM resolved")
ITEMS_IN_RANGE_SQL = _with("""
SELECT request_id, item_id, order_key, date, hour, total, category, payment, shipping_charge FROM rin""")
REFUNDS_IN_RANGE_SQL = _with("SELECT request_id, order_key, amount, reason, order_date FROM rref")
RANGE_KPIS_SQL = _with("""
SELECT request_id, CAST(gross AS DECIMAL(18,2)) AS gross, CAST(gross - refunded AS DECIMAL(18,2)) AS net,
       CAST(refunded AS DECIMAL(18,2)) AS refunded, {rp} AS refund_pct, orders, items,
       coalesce(CAST(gross AS DOUBLE) / nullif(orders, 0), 0.0) AS avg_order_value,
       coalesce(CAST(gross AS DOUBLE) / nullif(n_months, 0), 0.0) AS avg_monthly_spend
FROM rsum""".format(rp=_pct("refunded", "gross")))
CANCELLED_ITEMS_SQL = _with("""
SELECT q.request_id, (SELECT count(*) FROM (
    SELECT DISTINCT export_row, account_id, {d} AS d FROM order_history
    WHERE order_status = 'Cancelled') c
  WHERE c.account_id = q.account_id AND c.d BETWEEN q.range_start AND q.range_end) AS cancelled
FROM resolved q""".format(d=_local_date(_instant("order_date"))))
_MONTHS = """
months AS (
  SELECT request_id, range_start, range_end,
         strftime(CAST(unnest(generate_series(date_trunc('month', range_start), date_trunc('month', range_end),
                                             INTERVAL 1 MONTH)) AS DATE), '%Y-%m') AS month
  FROM resolved)"""
MONTHLY_TREND_SQL = _with("""
, {m}
SELECT m.request_id, m.month, CAST(coalesce(sum(r.total), 0) AS DECIMAL(18,2)) AS spend,
       count(DISTINCT r.order_key) AS orders
FROM months m LEFT JOIN rin r ON r.request_id = m.request_id AND strftime(r.date, '%Y-%m') = m.month
GROUP BY 1, 2""".format(m=_MONTHS.strip())).replace("\n, months", ",\nmonths")
_BUCKETS = """
buckets AS (
  SELECT request_id, range_start, range_end, year(range_start) <> year(range_end) AS yearly,
         CASE WHEN year(range_start) <> year(range_end) THEN CAST(b AS VARCHAR)
              ELSE strftime(CAST(b AS DATE), '%Y-%m') END AS bucket
  FROM (SELECT *, unnest(CASE WHEN year(range_start) <> year(range_end)
                  THEN list_transform(generate_series(year(range_start), year(range_end)), lambda y: CAST(y AS VARCHAR))
                  ELSE list_transform(generate_series(date_trunc('month', range_start),
                                                      date_trunc('month', range_end), INTERVAL 1 MONTH),
                                      lambda d: CAST(CAST(d AS DATE) AS VARCHAR)) END) AS b FROM resolved))"""


def _bucket_of(d: str) -> str:
    return "CASE WHEN year(range_start) <> year(range_end) THEN strftime(%s, '%%Y') ELSE strftime(%s, '%%Y-%%m') END" % (d, d)


SPEND_VS_REFUND_SQL = _with("""
, {b}
SELECT k.request_id, k.bucket,
  CAST(coalesce((SELECT sum(total) FROM rin WHERE rin.request_id = k.request_id AND {bi} = k.bucket), 0)
       AS DECIMAL(18,2)) AS spend,
  CAST(coalesce((SELECT sum(amount) FROM rref WHERE rref.request_id = k.request_id AND {br} = k.bucket), 0)
       AS DECIMAL(18,2)) AS refunded
FROM buckets k""".format(b=_BUCKETS.strip(), bi=_bucket_of("rin.date").replace("range_", "rin.range_"),
                         br=_bucket_of("rref.order_date").replace("range_", "rref.range_"))
).replace("\n, buckets", ",\nbuckets")
_BREAKDOWN = """
breakdown AS (
  SELECT request_id, category, CAST(sum(total) AS DECIMAL(18,2)) AS spend, count(*) AS items,
         CAST(row_number() OVER (PARTITION BY request_id ORDER BY sum(total) DESC, category) AS INTEGER) AS rank
  FROM rin GROUP BY request_id, category)"""
CATEGORY_BREAKDOWN_SQL = _with(", %s\nSELECT * FROM breakdown" % _BREAKDOWN.strip()).replace(
    "\n, breakdown", ",\nbreakdown")
CATEGORY_TREND_SQL = _with("""
, {br}, {b}
SELECT k.request_id, t.category, k.bucket,
  CAST(coalesce((SELECT sum(total) FROM rin WHERE rin.request_id = k.request_id AND rin.category = t.category
                 AND {bi} = k.bucket), 0) AS DECIMAL(18,2)) AS spend
FROM buckets k JOIN breakdown t ON t.request_id = k.request_id AND t.rank <= 6
""".format(br=_BREAKDOWN.strip(), b=_BUCKETS.strip(),
           bi=_bucket_of("rin.date").replace("range_", "rin.range_"))).replace("\n, breakdown", ",\nbreakdown")
PRICE_HISTOGRAM_SQL = _with("""
SELECT q.request_id, CAST(b.i AS INTEGER) AS band_index, b.band,
       (SELECT count(*) FROM rin WHERE rin.request_id = q.request_id AND rin.total >= b.lo AND rin.total < b.hi)
       AS items
FROM resolved q, (VALUES (0, '<$10', 0, 10), (1, '$10–25', 10, 25), (2, '$25–50', 25, 50),
                         (3, '$50–100', 50, 100), (4, '$100–250', 100, 250),
                         (5, '$250+', 250, 1000000000000)) b(i, band, lo, hi)""")
WEEKDAY_PROFILE_SQL = _with("""
SELECT q.request_id, CAST(w.i AS INTEGER) AS weekday_index, w.name AS weekday,
  CAST(coalesce((SELECT sum(total) FROM rin WHERE rin.request_id = q.request_id AND isodow(rin.date) - 1 = w.i), 0)
       AS DECIMAL(18,2)) AS spend,
  (SELECT count(*) FROM rin WHERE rin.request_id = q.request_id AND isodow(rin.date) - 1 = w.i) AS items
FROM resolved q, (VALUES (0,'Mon'),(1,'Tue'),(2,'Wed'),(3,'Thu'),(4,'Fri'),(5,'Sat'),(6,'Sun')) w(i, name)""")
HOUR_PROFILE_SQL = _with("""
SELECT q.request_id, CAST(h.h AS INTEGER) AS hour,
  (SELECT count(*) FROM rin WHERE rin.request_id = q.request_id AND rin.hour = h.h) AS items,
  h.h IN (22, 23, 0, 1, 2, 3) AS is_late
FROM resolved q, (SELECT unnest(range(24)) AS h) h""")
RANGE_LATE_NIGHT_SHARE_SQL = _with("SELECT request_id, %s AS late_pct FROM rsum" % _pct("late", "items"))
WEEKEND_SHARE_SQL = _with("""
SELECT q.request_id, {p} AS weekend_pct FROM rsum q""".format(p=_pct(
    "coalesce((SELECT sum(total) FROM rin WHERE rin.request_id = q.request_id AND isodow(rin.date) >= 6), 0)",
    "q.gross")))
_PDAYS = """
pdays AS (SELECT DISTINCT request_id, date FROM rin)"""
LONGEST_STREAK_SQL = _with("""
, {p}
SELECT q.request_id, CAST(coalesce(max(run), 0) AS INTEGER) AS days
FROM resolved q LEFT JOIN (
  SELECT request_id, count(*) AS run FROM (
    SELECT request_id, date - CAST(row_number() OVER (PARTITION BY request_id ORDER BY date) AS INTEGER) AS isl
    FROM pdays) GROUP BY request_id, isl) s USING (request_id)
GROUP BY q.request_id""".format(p=_PDAYS.strip())).replace("\n, pdays", ",\npdays")
LONGEST_GAP_SQL = _with("""
, {p}
SELECT q.request_id, CAST(coalesce(max(g), 0) AS INTEGER) AS days
FROM resolved q LEFT JOIN (
  SELECT request_id, date_diff('day', lag(date) OVER (PARTITION BY request_id ORDER BY date), date) AS g
  FROM pdays) s USING (request_id)
GROUP BY q.request_id""".format(p=_PDAYS.strip())).replace("\n, pdays", ",\npdays")
BUSIEST_DAY_SQL = _with("""
SELECT q.request_id, d.date, CAST(coalesce(d.spend, 0) AS DECIMAL(18,2)) AS spend
FROM resolved q LEFT JOIN (
  SELECT request_id, date, spend FROM (
    SELECT request_id, date, sum(total) AS spend,
           row_number() OVER (PARTITION BY request_id ORDER BY sum(total) DESC, date) AS rk
    FROM rin GROUP BY request_id, date) WHERE rk = 1) d USING (request_id)""")
BIGGEST_MONTH_SQL = _with("""
, {m}, trend AS (
  SELECT m.request_id, m.month, coalesce(sum(r.total), 0) AS spend
  FROM months m LEFT JOIN rin r ON r.request_id = m.request_id AND strftime(r.date, '%Y-%m') = m.month
  GROUP BY 1, 2)
SELECT request_id, month, CAST(spend AS DECIMAL(18,2)) AS spend FROM (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY spend DESC, month) AS rk FROM trend)
WHERE rk = 1""".format(m=_MONTHS.strip())).replace("\n, months", ",\nmonths")
SHOPPING_CADENCE_SQL = _with("""
SELECT request_id, CAST(active_days AS INTEGER) AS active_days, CAST(span_days AS INTEGER) AS span_days,
       {a} AS active_day_pct, CAST(gross AS DOUBLE) / span_days AS spend_per_day
FROM rsum""".format(a=_pct("active_days", "span_days")))
SHOPPER_PERSONA_SQL = _with("""
SELECT request_id, tl AS time_label, rl AS refund_label, 'The ' || tl || ' ' || rl AS title, act >= 30 AS frequent
FROM (SELECT request_id,
        CASE WHEN {late} >= 20 THEN 'Nocturnal' WHEN {late} <= 8 THEN 'Daylight' ELSE 'Twilight' END AS tl,
        CASE WHEN {ref} >= 40 THEN 'Boomerang Buyer' WHEN {ref} >= 15 THEN 'Selective Keeper'
             ELSE 'No-Regrets Shopper' END AS rl,
        {act} AS act
      FROM rsum WHERE items > 0)""".format(late=_pct("late", "items"), ref=_pct("refunded", "gross"),
                                          act=_pct("active_days", "span_days")))
KEPT_VS_REFUNDED_SQL = _with("""
SELECT request_id, 'net' AS label, CAST(gross - refunded AS DECIMAL(18,2)) AS amount, {n} AS pct FROM rsum
UNION ALL
SELECT request_id, 'refunded', CAST(refunded AS DECIMAL(18,2)), {r} FROM rsum""".format(
    n=_pct("gross - refunded", "gross"), r=_pct("refunded", "gross")))
TOP_REFUND_REASONS_SQL = _with("""
SELECT request_id, reason, refunds, CAST(rk AS INTEGER) AS rank FROM (
  SELECT request_id, reason, count(*) AS refunds,
         row_number() OVER (PARTITION BY request_id ORDER BY count(*) DESC, reason) AS rk
  FROM rref GROUP BY 1, 2) WHERE rk <= 6""")
TOP_PAYMENT_METHODS_SQL = _with("""
SELECT request_id, payment, items, CAST(rk AS INTEGER) AS rank,
       CAST({share} AS INTEGER) AS share_pct FROM (
  SELECT request_id, payment, count(*) AS items, sum(count(*)) OVER (PARTITION BY request_id) AS all_lines,
         row_number() OVER (PARTITION BY request_id ORDER BY count(*) DESC, payment) AS rk
  FROM rin GROUP BY 1, 2) WHERE rk <= 8""".format(
    share=_half_up("CAST(items AS HUGEINT) * 100", "CAST(all_lines AS HUGEINT)")))
CATEGORY_CONCENTRATION_SQL = _with("""
, {br}
SELECT request_id, max(category) FILTER (WHERE rank = 1) AS first, max(category) FILTER (WHERE rank = 2) AS second,
       CASE WHEN sum(spend) <> 0 THEN CAST({share} AS INTEGER) END AS share_pct
FROM breakdown GROUP BY request_id HAVING count(*) >= 2""".format(
    br=_BREAKDOWN.strip(),
    share=("floor((2 * 100 * CAST(sum(spend) FILTER (WHERE rank <= 2) * 100 AS HUGEINT) * sign(sum(spend)) "
           "+ abs(CAST(sum(spend) * 100 AS HUGEINT))) / (2.0 * abs(CAST(sum(spend) * 100 AS HUGEINT))))"))
).replace("\n, breakdown", ",\nbreakdown")
SHIPPING_SUMMARY_SQL = _with("""
SELECT q.request_id,
  CAST(coalesce((SELECT sum(shipping_charge) FROM rin WHERE rin.request_id = q.request_id), 0) AS DECIMAL(18,2))
    AS shipping_paid,
  {p} AS free_pct
FROM rsum q""".format(p=_pct(
    "(SELECT count(*) FROM rin WHERE rin.request_id = q.request_id AND rin.shipping_charge <= 0)", "q.items")))
REFUNDED_ORDERS_SQL = _with("""
SELECT q.request_id, (SELECT count(DISTINCT order_key) FROM rref WHERE rref.request_id = q.request_id)
       AS refunded_orders, q.orders
FROM rsum q""")
PERSONA_CENSUS_SQL = _with("""
, asum AS (
  SELECT b.account_id,
    (SELECT count(*) FROM items i WHERE i.account_id = b.account_id) AS items,
    (SELECT count(*) FROM items i WHERE i.account_id = b.account_id AND (hour >= 22 OR hour < 4)) AS late,
    (SELECT sum(total) FROM items i WHERE i.account_id = b.account_id) AS gross,
    coalesce((SELECT sum(amount) FROM refunds r WHERE r.account_id = b.account_id), 0) AS refunded,
    (SELECT count(DISTINCT date) FROM items i WHERE i.account_id = b.account_id) AS active_days,
    greatest(1, date_diff('day', b.min_date, b.max_date) + 1) AS span_days
  FROM bounds b)
SELECT 'The ' || tl || ' ' || rl AS title, act >= 30 AS frequent, count(*) AS accounts
FROM (SELECT CASE WHEN {late} >= 20 THEN 'Nocturnal' WHEN {late} <= 8 THEN 'Daylight' ELSE 'Twilight' END AS tl,
        CASE WHEN {ref} >= 40 THEN 'Boomerang Buyer' WHEN {ref} >= 15 THEN 'Selective Keeper'
             ELSE 'No-Regrets Shopper' END AS rl, {act} AS act FROM asum)
GROUP BY 1, 2""".format(late=_pct("late", "items"), ref=_pct("refunded", "gross"),
                        act=_pct("active_days", "span_days"))).replace("\n, asum", ",\nasum")
DICTIONARY_CODES_SQL = _with("""
SELECT account_id, field, value, CAST(row_number() OVER (PARTITION BY account_id, field ORDER BY fd, fi) - 1
       AS INTEGER) AS code
FROM (SELECT account_id, 'category' AS field, category AS value, arg_min(date, (date, item_id)) AS fd,
             arg_min(item_id, (date, item_id)) AS fi FROM items GROUP BY 1, 2, 3
      UNION ALL
      SELECT account_id, 'payment', payment, arg_min(date, (date, item_id)), arg_min(item_id, (date, item_id))
      FROM items GROUP BY 1, 2, 3)""")
EXPORT_DASHBOARD_EXTRACT_SQL = _with("""
, codes AS (
  SELECT account_id, field, value, CAST(row_number() OVER (PARTITION BY account_id, field ORDER BY fd, fi) - 1
         AS INTEGER) AS code
  FROM (SELECT account_id, 'category' AS field, category AS value, min(date) AS fd,
               arg_min(item_id, (date, item_id)) AS fi FROM items GROUP BY 1, 2, 3
        UNION ALL
        SELECT account_id, 'payment', payment, min(date), arg_min(item_id, (date, item_id))
        FROM items GROUP BY 1, 2, 3))
SELECT i.account_id, i.order_key, i.date, i.hour, i.total, c.code AS category_code, p.code AS payment_code,
       i.shipping_charge
FROM items i JOIN codes c ON c.account_id = i.account_id AND c.field = 'category' AND c.value = i.category
JOIN codes p ON p.account_id = i.account_id AND p.field = 'payment' AND p.value = i.payment
ORDER BY i.account_id, i.date, i.item_id""").replace("\n, codes", ",\ncodes")


COMPARE_SHOPPERS_SQL = _with("""
, spent AS (SELECT account_id, sum(total) AS gross, count(DISTINCT order_key) AS orders, count(*) AS n,
                   count(*) FILTER (WHERE hour >= 22 OR hour < 4) AS late FROM items GROUP BY account_id),
refunded AS (SELECT account_id, sum(amount) AS r FROM refunds GROUP BY account_id),
measured AS (
  SELECT account_id, unnest(['gross_spend', 'avg_order_value', 'refund_rate_pct', 'late_night_pct']) AS measure,
         unnest([gross, {aov} / 100, coalesce({rate}, 0) / 10, {late} / 10]) AS value
  FROM spent LEFT JOIN refunded USING (account_id))
SELECT account_id, measure, CAST(value AS DECIMAL(18,2)) AS value,
       100.0 * (rank() OVER (PARTITION BY measure ORDER BY CAST(value AS DECIMAL(18,2))) - 1)
         / count(*) OVER (PARTITION BY measure) AS below_pct
FROM measured""".format(
    aov=_half_away(_units("gross", 2), "orders"),
    rate=_half_away("(CASE WHEN gross <> 0 THEN CAST(r * 100 AS HUGEINT) * 1000 END)", _units("gross", 2)),
    late=_half_away("(late * 1000)", "n"))).replace("\n\n, spent", ",\nspent")

REFUND_MATURITY_SQL = _with("""
, spent AS (SELECT strftime(order_date, '%Y-%m') AS cohort, sum(total) AS spend
           FROM items JOIN orders USING (order_key) GROUP BY 1),
aged AS (SELECT strftime(order_date, '%Y-%m') AS cohort, r.amount,
                greatest(0, date_diff('month', order_date, refund_date)) AS age
         FROM refunds r JOIN orders USING (order_key)),
ages AS (SELECT cohort, age FROM aged UNION SELECT cohort, 0 FROM spent)
SELECT cohort, CAST(g.age AS INTEGER) AS age, CAST(spend AS DECIMAL(38,2)) AS spend,
       CAST(coalesce(x.refunded, 0) AS DECIMAL(38,2)) AS refunded,
       100.0 * CAST(coalesce(x.refunded, 0) AS DOUBLE) / nullif(CAST(spend AS DOUBLE), 0) AS refund_pct
FROM ages g JOIN spent USING (cohort)
LEFT JOIN (SELECT g.cohort, g.age, sum(a.amount) AS refunded FROM ages g
           JOIN aged a ON a.cohort = g.cohort AND a.age <= g.age GROUP BY ALL) x USING (cohort, age)
""").replace("\n\n, spent", ",\nspent")

AUDIT_EXPORT_QUALITY_SQL = """
SELECT account_id, issue, count(*) AS lines, CAST(sum(worth) AS DECIMAL(38,2)) AS worth FROM (
  SELECT DISTINCT export_row, account_id, {sub} + {tax} AS worth,
         CASE WHEN order_status = 'Cancelled' THEN 'cancelled'
              WHEN order_status IS DISTINCT FROM 'Closed' THEN 'status'
              WHEN {ts} IS NULL THEN 'undated'
              WHEN {raw} IS NULL THEN 'total' END AS issue
  FROM order_history)
WHERE issue IS NOT NULL GROUP BY account_id, issue
""".format(sub=_money("shipment_item_subtotal"), tax=_money("shipment_item_subtotal_tax"),
           ts=_instant("order_date"), raw=_raw("total_amount"))

AUDIT_CATEGORY_RULES_SQL = _with("""
, named AS (SELECT l.category, l.total, lower(coalesce(o.product_name, '')) AS name
           FROM lines l JOIN ok o USING (export_row)),
pats AS (SELECT DISTINCT c.*, p.pat FROM category_rules c JOIN (
    SELECT DISTINCT trigger_text, match_kind, {pat} AS pat FROM category_rules) p USING (trigger_text, match_kind)),
hits AS (SELECT n.*, list(DISTINCT p.label) AS labels FROM (SELECT name, category, count(*) AS n, sum(total) AS spend
           FROM named GROUP BY 1, 2) n JOIN pats p ON regexp_matches(n.name, p.pat) GROUP BY ALL)
SELECT p.rule_rank, p.label, p.trigger_text, p.match_kind, CAST(coalesce(sum(n), 0) AS BIGINT) AS matched,
       CAST(coalesce(sum(n) FILTER (category = p.label), 0) AS BIGINT) AS decided,
       CAST(coalesce(sum(n) FILTER (len(labels) > 1), 0) AS BIGINT) AS contested,
       CAST(coalesce(sum(spend) FILTER (category = p.label), 0) AS DECIMAL(38,2)) AS spend
FROM pats p LEFT JOIN hits h ON regexp_matches(h.name, p.pat) GROUP BY ALL
""".replace("{pat}", _TRIGGER_PATTERN)).replace("\n\n, named", ",\nnamed")


_ASINS = "coded AS (SELECT l.*, coalesce(o.asin, '') AS asin FROM lines l JOIN (SELECT DISTINCT export_row, asin FROM order_history) o USING (export_row))"

EXPLAIN_SPEND_CHANGE_SQL = _with("""
, {asins},
sums AS (SELECT account_id, asin, year(date) AS y, count(*) AS n, sum(total) AS s FROM coded GROUP BY ALL),
years AS (SELECT account_id, unnest(range(min(y) + 1, max(y) + 1)) AS y FROM sums GROUP BY account_id),
pairs AS (
  SELECT y.account_id, y.y, coalesce(b.n, 0) AS m, coalesce(a.n, 0) AS n, coalesce(b.s, 0) AS now, coalesce(a.s, 0) AS before
  FROM years y JOIN (SELECT DISTINCT account_id, asin FROM sums) p USING (account_id)
  LEFT JOIN sums b ON b.account_id = y.account_id AND b.asin = p.asin AND b.y = y.y
  LEFT JOIN sums a ON a.account_id = y.account_id AND a.asin = p.asin AND a.y = y.y - 1)
SELECT account_id, CAST(y AS VARCHAR) AS year, sum(now) AS spend, sum(now) - sum(before) AS change,
       coalesce(sum(now) FILTER (n = 0), 0) AS new_products, coalesce(-sum(before) FILTER (m = 0), 0) AS dropped_products,
       coalesce(sum((m - n) * (now::DOUBLE / m + before::DOUBLE / n) / 2) FILTER (m > 0 AND n > 0), 0) AS more_often,
       coalesce(sum((now::DOUBLE / m - before::DOUBLE / n) * (n + m) / 2) FILTER (m > 0 AND n > 0), 0) AS dearer
FROM pairs GROUP BY account_id, y""".format(asins=_ASINS)).replace("\n\n, coded", ",\ncoded")

TRACE_REFUNDED_PRODUCTS_SQL = _with("""
, {asins},
paid AS (SELECT account_id, order_id, {amount} AS amount, count(*) AS k FROM deduped GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY account_id, order_id, total ORDER BY export_row) AS nth FROM coded),
marked AS (SELECT r.*, r.total > 0 AND r.nth <= coalesce(p.k, 0) AS back FROM ranked r
           LEFT JOIN paid p ON p.account_id = r.account_id AND p.order_id = r.order_id AND p.amount = r.total)
SELECT asin, count(*) AS items, count(*) FILTER (back) AS returned, sum(total) AS spend,
       coalesce(sum(total) FILTER (back), 0) AS refunded, 100.0 * count(*) FILTER (back) / count(*) AS return_pct
FROM marked GROUP BY asin""".format(asins=_ASINS, amount=_money("refund_amount"))).replace("\n\n, coded", ",\ncoded")

MEASURE_REIDENTIFICATION_SQL = _with("""
, shown AS (
  SELECT account_id, 'day' AS detail, CAST(date AS VARCHAR) AS seen, total AS money FROM items
  UNION ALL SELECT account_id, 'month', strftime(date, '%Y-%m'), total FROM items
  UNION ALL SELECT account_id, 'month_10', strftime(date, '%Y-%m'), floor(total / 10) * 10 FROM items),
crowds AS (SELECT detail, seen, money, count(DISTINCT account_id) AS crowd FROM shown GROUP BY ALL)
SELECT account_id, detail, count(*) AS items, count(*) FILTER (crowd = 1) AS singled_out, min(crowd) AS crowd
FROM shown JOIN crowds USING (detail, seen, money) GROUP BY account_id, detail""").replace("\n\n, shown", ",\nshown")


def statements() -> dict[str, str]:
    """Job name to reference SQL, for every job whose result SQL can state."""
    out = {}
    for name, value in globals().items():
        if name.endswith("_SQL") and isinstance(value, str) and name != "BASE_CTES":
            out[name[:-4].lower()] = value.strip()
    out["load_purchase_warehouse"] = LOAD_SUMMARY_SQL.strip()
    return out
