"""Continuous ``items`` load from order lines arriving as Parquet files.

Each micro-batch is cleaned with the same row-level rules as the batch build
(:func:`spendlens.operators.lines.accepted_lines`), then:

* lines whose ``export_row`` is already stored are dropped, so a copy of a line
  arriving in a later file counts once;
* orders not seen before get new ``order_key`` values above the largest key
  stored so far, and every line takes its order's key, old or new;
* new lines get ``item_id`` values above the largest id stored so far.

Every batch writes to its own ``batch_id=N`` folder (keys, items and a one-row
mark of the highest id and key), and reads earlier state only from folders with
a smaller batch id. A batch replayed after a crash therefore overwrites its own
folders with the same rows: restarts neither lose nor repeat lines. The stored
tables only grow by appends; the batch side of each lookup is small, so the
joins against stored state read just the key columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from spendlens import DEFAULT_ZONE
from spendlens.functions.taxonomy import Rule
from spendlens.operators import items as it
from spendlens.operators import lines as ln
from spendlens.operators.numbering import number_rows
from spendlens.sources import fs

BATCH = "batch_id"
#: Bytes of files that a batch takes together. Each batch has a fixed cost, so one for every small file would take far longer.
BATCH_SIZE = 1 << 30


def prior_batches(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    """What earlier batches stored. They are complete; this batch's own folder may be a torn one."""
    earlier = [d for d in fs.list_dirs(spark, path) if d.startswith(BATCH + "=") and int(d.split("=")[1]) < batch_id]
    if not earlier:
        return None
    return spark.read.option("basePath", path).parquet(*["%s/%s" % (path, d) for d in earlier])


def next_value(prior_marks: DataFrame | None, column: str, first: int) -> int:
    """One above the largest value any earlier batch stored (one tiny row per batch)."""
    if prior_marks is None:
        return first
    top = prior_marks.agg(F.max(column)).first()[0]
    return first if top is None else int(top) + 1


def load_batch(batch: DataFrame, batch_id: int, out_dir: str, rules: list[Rule],
               zone: str = DEFAULT_ZONE) -> None:
    """Clean, key, number and store one micro-batch of raw order lines."""
    spark = batch.sparkSession
    items_path, keys_path, marks_path = (out_dir + "/" + n for n in ("items", "keys", "marks"))
    lines = ln.accepted_lines(batch, rules, zone)
    prior_items = prior_batches(spark, items_path, batch_id)
    prior_keys = prior_batches(spark, keys_path, batch_id)
    prior_marks = prior_batches(spark, marks_path, batch_id)

    if prior_items is not None:
        # Only stored files whose rows may overlap the batch are read.
        low, high = lines.agg(F.min("export_row"), F.max("export_row")).first()
        near = prior_items.where(F.col("export_row").between(low, high))
        seen = near.select("export_row").join(lines.select("export_row").distinct(), "export_row")
        lines = lines.join(seen, "export_row", "left_anti")
    lines = lines.persist()

    orders = lines.groupBy("account_id", "order_id").agg(F.min("export_row").alias("first_row"))
    known = None
    if prior_keys is not None:
        known = prior_keys.select("account_id", "order_id", "order_key").join(
            orders.select("account_id", "order_id"), ["account_id", "order_id"])
        orders = orders.join(known.select("account_id", "order_id"), ["account_id", "order_id"], "left_anti")
    key_start = next_value(prior_marks, "max_order_key", 0)
    new_keys = number_rows(orders, ["first_row"], "order_key", start=key_start) \
        .select("account_id", "order_id", "order_key")
    new_keys.withColumn(BATCH, F.lit(batch_id)).write.mode("overwrite").parquet(
        "%s/%s=%d" % (keys_path, BATCH, batch_id))

    stored_new = spark.read.parquet("%s/%s=%d" % (keys_path, BATCH, batch_id))
    all_keys = stored_new if known is None else stored_new.unionByName(known, allowMissingColumns=True)
    keyed = it.keyed_lines(lines, all_keys.select("account_id", "order_id", "order_key"))
    item_start = next_value(prior_marks, "max_item_id", 1)
    numbered = number_rows(keyed, ["export_row"], "item_id", start=item_start)
    numbered.select("export_row", *it.ITEM_COLUMNS).write.mode("overwrite").parquet(
        "%s/%s=%d" % (items_path, BATCH, batch_id))

    # The mark carries the highest id and key so far, so the next batch needs
    # one tiny row per batch instead of a scan of the stored tables.
    top_item = spark.read.parquet("%s/%s=%d" % (items_path, BATCH, batch_id)).agg(F.max("item_id")).first()[0]
    top_key = stored_new.agg(F.max("order_key")).first()[0]
    mark = spark.createDataFrame(
        [(item_start - 1 if top_item is None else int(top_item),
          key_start - 1 if top_key is None else int(top_key))],
        "max_item_id BIGINT, max_order_key BIGINT")
    mark.write.mode("overwrite").parquet("%s/%s=%d" % (marks_path, BATCH, batch_id))
    lines.unpersist()


def start(spark: SparkSession, source: str, schema: StructType, rules: list[Rule], out_dir: str,
          checkpoint: str, zone: str = DEFAULT_ZONE, batch_size: int = BATCH_SIZE,
          available_now: bool = True) -> StreamingQuery:
    """Stream Parquet order lines under ``source`` into the items table under ``out_dir``.

    ``checkpoint`` must be on storage every executor and the driver share; the
    file source records there which files each batch took, so a restarted
    query replays an unfinished batch with the same files.
    """
    stream = (spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_size)
              .parquet(source))
    writer = (stream.writeStream
              .foreachBatch(lambda df, batch_id: load_batch(df, batch_id, out_dir, rules, zone))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def stored_items(spark: SparkSession, out_dir: str) -> DataFrame:
    """The items stored so far, in the columns of the batch ``items`` table."""
    return spark.read.parquet(out_dir + "/items").select(*it.ITEM_COLUMNS)
