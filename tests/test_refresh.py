"""A refresh with new exports: only changed shoppers are rewritten, and the result equals a full load."""

import tempfile
from decimal import Decimal

from spendlens.plans.load import load_csv_exports
from spendlens.plans.refresh import refresh_changed_shoppers
from spendlens.sources.warehouse import latest_version, read_version

# Made-up exports for the test.
ORDER_HEADER = "Order Date,Order ID,Order Status,Product Name,Total Amount\n"
REFUND_HEADER = "Refund Date,Creation Date,Order ID,Refund Amount,Payment Status,Disbursement Type\n"


def _order(order, total, day=1):
    return "2024-03-%02dT12:00:00Z,%s,Closed,Pen,%s\n" % (day, order, total)


def _refund(order, amount):
    return "2024-03-05T12:00:00Z,2024-03-05T12:00:00Z,%s,%s,Completed,Refund\n" % (order, amount)


def _files(spark, exports):
    rows = []
    for account, (orders, refunds) in exports.items():
        rows.append((2 * account, account, "Order History.csv", ORDER_HEADER + orders))
        if refunds is not None:
            rows.append((2 * account + 1, account, "Refund Details.csv", REFUND_HEADER + refunds))
    return spark.createDataFrame(rows, "file_id long, account_id long, path string, content string")


def _rows(spark, root):
    return {name: sorted(map(tuple, df.collect())) for name, df in read_version(spark, latest_version(spark, root)).items()}


def _without_numbers(spark, root):
    t = read_version(spark, latest_version(spark, root))
    keys = t["orders"].select("order_key", "order_date")
    return [sorted(map(str, t[n].join(keys, "order_key").drop("order_key", "item_id", "refund_id").collect()))
            for n in ("orders", "items", "refunds")]


def test_refresh_rewrites_only_changed_shoppers(spark):
    first = {1: (_order("A", 10) + _order("B", 5, 2), _refund("A", 4)), 2: (_order("C", 7), ""), 3: (_order("D", 8), ""),
             4: (_order("E", 9) + _order("F", 9), _refund("E", 2)), 5: (_order("G", 1), "")}
    new = {1: (_order("B", 5, 2) + _order("A", 10), _refund("A", 4) + _refund("gone", 1)),  # another order of lines
           2: (_order("C", 7) + _order("C", 7), ""),  # one more equal line
           3: (_order("D", 1), None),  # lacks its refund export
           4: (_order("E", 9) + _order("F", 9), _refund("E", 1) + _refund("F", 1)),
           5: ("", ""), 6: (_order("H", 3), "")}
    root = tempfile.mkdtemp(prefix="spendlens-refresh-")
    load_csv_exports(spark, _files(spark, first), [], root)
    before = _rows(spark, root)
    found = {r.account_id: tuple(r)[1:] for r in refresh_changed_shoppers(spark, _files(spark, new), [], root).collect()}
    d = Decimal
    assert found == {1: ("unchanged", 2, 2, d(15), 1, d(4), 1), 2: ("changed", 2, 1, d(14), 0, d(0), 0),
                     3: ("failed", 1, 1, d(8), 0, d(0), 0), 4: ("changed", 2, 2, d(18), 2, d(2), 0),
                     5: ("changed", 0, 0, d(0), 0, d(0), 0), 6: ("changed", 1, 1, d(3), 0, d(0), 0)}
    after = _rows(spark, root)
    stay = lambda rows: [r for r in rows if r[1] in (1, 3)]
    assert stay(after["items"]) == stay(before["items"]) and stay(after["orders"]) == stay(before["orders"])
    assert len({r[0] for r in after["items"]}) == len(after["items"]) == 8
    full = tempfile.mkdtemp(prefix="spendlens-refresh-")
    load_csv_exports(spark, _files(spark, new | {3: first[3]}), [], full)
    assert _without_numbers(spark, root) == _without_numbers(spark, full)
    again = refresh_changed_shoppers(spark, _files(spark, new), [], root).collect()
    assert {r.account_id: r.state for r in again} == {a: "failed" if a == 3 else "unchanged" for a in range(1, 7)}
    assert {tuple(r)[0]: tuple(r)[2:] for r in again} == {a: f[1:] for a, f in found.items()}
    assert _rows(spark, root) == after
