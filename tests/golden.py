"""A hand-worked purchase history with its expected results.

All rows are made up for the tests. One shopper; order A has a split
refund batch logged three times, B is refunded above its total (so it is
capped), X is cancelled (its refund is an orphan), Y has no usable date, and
C holds a line with an unreadable total and a refund that is pending.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

ORDER_SCHEMA = ("export_row bigint, account_id bigint, asin string, currency string, order_date string, "
                "order_id string, order_status string, original_quantity string, payment_method_type string, "
                "product_name string, shipment_item_subtotal string, shipment_item_subtotal_tax string, "
                "shipping_charge string, total_amount string, unit_price string, website string")
REFUND_SCHEMA = ("account_id bigint, creation_date string, currency string, disbursement_type string, "
                 "order_id string, payment_status string, quantity string, refund_amount string, "
                 "refund_date string, reversal_reason string, reversal_status string, website string")
REQUEST_SCHEMA = "request_id bigint, account_id bigint, range_start date, range_end date, requested_at timestamp"

# (order_id, status, order_date, total, quantity, product, payment, shipping)
LINES = [
    ("A", "Closed", "2024-01-01T03:30:00Z", "30.00", "1", "Green Tea", "Visa - 1111", "0"),
    ("A", "Closed", "2024-01-01T15:00:00Z", "10.00", "2", "USB Cable", "Visa - 1111", "4.99"),
    ("X", "Cancelled", "2024-01-02T15:00:00Z", "99.00", "1", "Pillow", "Visa - 1111", "0"),
    ("B", "Closed", "2024-01-02T17:00:00Z", "100.00", "0", "Wool Jacket",
     "Visa - 1111 and Gift Certificate/Card", "0"),
    ("Y", "Closed", "Not Available", "5.00", "1", "Pillow", "Visa - 1111", "0"),
    ("C", "Closed", "2024-03-10T07:30:00Z", "250.00", "", "Widget", "", ""),
    ("C", "Closed", "2024-03-10T07:30:00Z", "1,234.56", "1", "Dog Leash", "", "0"),
]

# (order_id, refund_date, creation_date, amount, reason, payment_status, disbursement_type)
REFUNDS = [
    ("A", "2024-01-10T12:00:00.000Z", "2024-01-10T11:58:00.000Z", "10.00", "Customer return", "Completed", "Refund"),
    ("A", "2024-01-10T12:00:00.000Z", "2024-01-10T11:59:00.000Z", "10.00", "Customer return", "Completed", "Refund"),
    ("A", "2024-01-10T12:00:00.000Z", "2024-01-10T11:59:00.000Z", "10.00", "Customer return", "Completed", "Refund"),
    ("B", "2024-01-15T12:00:00.000Z", "2024-01-15T11:59:00.000Z", "90.00", "Damaged", "Completed", "Refund"),
    ("B", "Not Available", "2024-01-20T02:00:00.000Z", "60.00", "", "Completed", "Refund"),
    ("X", "2024-01-15T12:00:00.000Z", "2024-01-15T11:59:00.000Z", "99.00", "Cancelled", "Completed", "Refund"),
    ("C", "2024-03-15T12:00:00.000Z", "2024-03-15T11:59:00.000Z", "50.00", "Damaged", "Pending", "Refund"),
    ("C", "2024-03-16T12:00:00.000Z", "2024-03-16T11:59:00.000Z", "50.00", "Damaged", "Completed", "Credit"),
]

D = dt.date
REQUESTS = [
    (1, 7, None, None),
    (2, 7, D(2023, 12, 31), D(2023, 12, 31)),
    (3, 7, D(2024, 1, 1), D(2024, 1, 1)),
    (4, 7, D(2024, 3, 10), D(2024, 1, 1)),
    (5, 99, None, D(2024, 1, 1)),
]


def order_history(spark: SparkSession):
    rows = [(i + 1, 7, "B0TEST0000", "USD", d, o, s, q, p, n, None, None, sh, t, None, "shop.example")
            for i, (o, s, d, t, q, n, p, sh) in enumerate(LINES)]
    # A line landed twice: an exact copy with the same export_row.
    rows.append(rows[0])
    return spark.createDataFrame(rows, ORDER_SCHEMA)


def refund_details(spark: SparkSession):
    rows = [(7, c, "USD", dt_, o, ps, "1", a, rd, r, "Completed", "shop.example")
            for (o, rd, c, a, r, ps, dt_) in REFUNDS]
    return spark.createDataFrame(rows, REFUND_SCHEMA)


def range_requests(spark: SparkSession):
    at = dt.datetime(2025, 1, 1)
    return spark.createDataFrame([(r, a, s, e, at) for r, a, s, e in REQUESTS], REQUEST_SCHEMA)
