"""CSV export discovery and reading: nested folders, BOM, quoted commas and newlines, reordered columns."""

import os
import tempfile

import pytest

from spendlens.sources import exports as ex

COLUMNS = ("order_id", "product_name", "total_amount")


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)


@pytest.fixture(scope="module")
def root():
    # Made-up export files for the test.
    base = tempfile.mkdtemp(prefix="spendlens-exports-")
    _write(os.path.join(base, "a", "b", ex.ORDER_EXPORT),
           "\ufefforder_id,product_name,total_amount\r\n"
           '111,"Pens, blue",3.50\r\n'
           '112,"Two\nline name",10\r\n'
           "113,,\r\n")
    _write(os.path.join(base, "z", ex.ORDER_EXPORT),
           "total_amount,order_id,extra\n7,900,x\n")
    _write(os.path.join(base, "a", "notes.txt"), "not an export\n")
    return base


def test_discover_first_and_all(spark, root):
    first = ex.discover_exports(spark, root, ex.ORDER_EXPORT)
    assert len(first) == 1 and first[0].endswith("/a/b/" + ex.ORDER_EXPORT)
    assert len(ex.discover_exports(spark, root, ex.ORDER_EXPORT, all_matches=True)) == 2
    with pytest.raises(FileNotFoundError):
        ex.discover_exports(spark, root, ex.REFUND_EXPORT)


def test_read_by_header_name(spark, root):
    paths = ex.discover_exports(spark, root, ex.ORDER_EXPORT, all_matches=True)
    df = ex.read_export_csv(spark, paths, COLUMNS)
    assert df.columns == list(COLUMNS)
    assert all(t == "string" for _, t in df.dtypes)
    got = sorted(tuple(r) for r in df.collect())
    assert got == [("111", "Pens, blue", "3.50"), ("112", "Two\nline name", "10"), ("113", "", ""),
                   ("900", None, "7")]
    counts = sorted(r.rows for r in ex.export_file_rows(spark, paths).collect())
    assert counts == [1, 3]
