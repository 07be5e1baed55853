"""The streaming items load against the batch build, across a restart and late copies."""

import os
import tempfile

import pytest
from pyspark.errors import StreamingQueryException

from compare import spark_rows
from conftest import data_dir
from spendlens.functions.taxonomy import collect_rules
from spendlens.plans.build import build
from spendlens.sources import tables
from spendlens.streaming import items_load

OPEN = ("item_id", "order_key")


def _write(df, folder, name):
    df.coalesce(1).write.parquet(os.path.join(folder, name))


def test_stream_equals_batch_build_across_restart(spark):
    base = os.path.join(data_dir(), "odd")
    raw = tables.order_history(spark, base)
    rules = collect_rules(tables.category_rules(spark, base))
    run = tempfile.mkdtemp(prefix="spendlens-stream-")
    src = os.path.join(run, "src")
    # Lines arrive in three files; the third repeats rows of the first, as a re-sent export would.
    first, second = raw.randomSplit([0.5, 0.5], seed=7)
    _write(first, src, "part1")
    out, ckpt = os.path.join(run, "out"), os.path.join(run, "ckpt")
    schema = raw.schema
    items_load.start(spark, src + "/*", schema, rules, out, ckpt).awaitTermination()
    _write(second, src, "part2")
    _write(first, src, "part3")
    items_load.start(spark, src + "/*", schema, rules, out, ckpt).awaitTermination()

    got = items_load.stored_items(spark, out)
    want = build(raw, tables.refund_details(spark, base), rules).items
    assert spark_rows(got.drop(*OPEN)) == spark_rows(want.drop(*OPEN))
    rows = got.collect()
    assert len({r.item_id for r in rows}) == len(rows)
    # Lines of one order share a key and different orders differ: the stream's
    # key map groups export rows exactly as the batch build's raw orders do.
    keys = spark.read.parquet(os.path.join(out, "keys"))
    assert keys.select("order_key").distinct().count() == keys.count()
    assert keys.select("account_id", "order_id").distinct().count() == keys.count()
    stream_groups = (spark.read.parquet(os.path.join(out, "items")).select("export_row", "order_key")
                     .join(keys, "order_key")
                     .select("export_row", "account_id", "order_id"))
    batch_groups = build(raw, tables.refund_details(spark, base), rules).lines.select(
        "export_row", "account_id", "order_id")
    assert spark_rows(stream_groups) == spark_rows(batch_groups)


@pytest.mark.parametrize("table", ["keys", "items", "marks"])
def test_restart_after_a_stop_while_the_first_batch_writes(spark, table, monkeypatch):
    base = os.path.join(data_dir(), "odd")
    raw = tables.order_history(spark, base).limit(200)
    rules = collect_rules(tables.category_rules(spark, base))
    run = tempfile.mkdtemp(prefix="spendlens-stream-")
    _write(raw, run + "/src", "part1")
    torn = "%s/out/%s/batch_id=0/_temporary" % (run, table)

    def stop(*args):
        os.makedirs(torn)
        raise RuntimeError("stopped")

    monkeypatch.setattr(items_load, "load_batch", stop)
    with pytest.raises(StreamingQueryException):
        items_load.start(spark, run + "/src/*", raw.schema, rules, run + "/out", run + "/ckpt").awaitTermination()
    monkeypatch.undo()
    items_load.start(spark, run + "/src/*", raw.schema, rules, run + "/out", run + "/ckpt").awaitTermination()
    want = build(spark.read.parquet(run + "/src/part1"), tables.refund_details(spark, base), rules).items
    assert spark_rows(items_load.stored_items(spark, run + "/out").drop(*OPEN)) == spark_rows(want.drop(*OPEN))


@pytest.mark.parametrize("size, batches", [(items_load.BATCH_SIZE, 1), (1, 4)])
def test_small_files_share_a_batch(spark, size, batches):
    base = os.path.join(data_dir(), "odd")
    raw = tables.order_history(spark, base).limit(200)
    run = tempfile.mkdtemp(prefix="spendlens-stream-")
    raw.repartition(4).write.parquet(run + "/src")
    items_load.start(spark, run + "/src/*", raw.schema, [], run + "/out", run + "/ckpt", batch_size=size).awaitTermination()
    assert len(os.listdir(run + "/out/marks")) == batches
    want = build(spark.read.parquet(run + "/src"), tables.refund_details(spark, base), []).items
    assert spark_rows(items_load.stored_items(spark, run + "/out").drop(*OPEN)) == spark_rows(want.drop(*OPEN))
