"""The load from CSV texts: headers by name, odd CSV forms, failed accounts and a rerun."""

import tempfile
from decimal import Decimal

from spendlens.plans.load import load_csv_exports
from spendlens.sources.warehouse import latest_version, read_warehouse

# Made-up exports for the test.
ORDERS = ('\ufeff"Order Date","Order ID","Order Status","Product Name","Total Amount","Shipping Address"\r\n'
          '2024-03-01T12:00:00Z,A,Closed,"A ""big"" pen,\nblue",10.00,x\r\n\r\n'
          '2024-03-01T12:00:00Z,A,Closed,"A ""big"" pen,\nblue",10.00,x\r\n'
          '2024-03-02T12:00:00Z,B,Cancelled,Ink,5.00,x\r\n'
          '2024-03-03T12:00:00Z,C,Closed\r\n')
REFUND_HEADER = "Refund Date,Creation Date,Order ID,Refund Amount,Payment Status,Disbursement Type\n"
REFUNDS = (REFUND_HEADER + "2024-03-05T12:00:00Z,2024-03-05T12:00:00.000Z,A,4.00,Completed,Refund\n"
           + "2024-03-05T12:00:00Z,2024-03-05T12:00:00.000Z,B,5.00,Completed,Refund\n")


def test_load_csv_exports(spark):
    files = [
        (1, 1, "b/Order History.csv", ORDERS), (2, 1, "b/Refund Details.csv", REFUNDS),
        (3, 1, "c/Order History.csv", "Order ID\nlater path\n"), (4, 1, "a/._Order History.csv", "settings"),
        (5, 2, "Order History.csv", ORDERS),
        (6, 3, "Order History.csv", ORDERS), (7, 3, "Refund Details.csv", "Order ID,Refund Date,refund amount\n"),
        (8, 4, "Order History.csv", "Order ID\n"), (9, 4, "Refund Details.csv", REFUND_HEADER),
        (10, 5, "Order History.csv", None), (11, 5, "Refund Details.csv", REFUNDS), (12, 6, "notes.txt", "")]
    df = spark.createDataFrame(files, "file_id long, account_id long, path string, content string")
    root = tempfile.mkdtemp(prefix="spendlens-csv-load-")
    for _ in range(2):
        rows = {r.account_id: tuple(r)[1:] for r in load_csv_exports(spark, df, [], root).collect()}
        none = (True,) + (None,) * 6
        assert rows == {1: (False, 3, 2, Decimal("20.00"), 1, Decimal("4.00"), 1), 2: none, 3: none,
                        4: (False, 0, 0, Decimal(0), 0, Decimal(0), 0), 5: none, 6: none}
    tables = read_warehouse(spark, root)
    assert tables["items"].count() == 3 and tables["orders"].count() == 2
    assert not {"order_id", "product_name", "asin"} & {c for t in tables.values() for c in t.columns}
    failed = spark.read.parquet(latest_version(spark, root) + "/failed_exports").collect()
    assert {(r.account_id, r.name): r.missing for r in failed} == {
        (2, "Refund Details.csv"): ["file"], (3, "Refund Details.csv"): ["Creation Date", "Refund Amount"],
        (5, "Order History.csv"): ["Order ID"], (6, "Order History.csv"): ["file"], (6, "Refund Details.csv"): ["file"]}
