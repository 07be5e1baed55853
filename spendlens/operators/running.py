"""Sums over date ranges from running totals, with two rows per range whatever its length.

A shopper's daily figures and the bounds of the ranges asked for are put in one order of
dates. One pass then adds the figures up, and a range's sum is the total at its end less
the one before its start.

Orders bought over several days can't be summed by day. :func:`spanning_pairs` counts what
is missing for them, by one sweep over pairs of days.
"""

from __future__ import annotations

from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

#: Ranges of one shopper that a task answers; more are split, and each part gets the shopper's daily figures.
LOT = 100_000
START, DAY, END = 0, 1, 2


def _in_lots(days: DataFrame, ranges: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """Both sides with ``lot``; only shoppers with a range stay."""
    lots = ranges.groupBy("account_id").agg(F.ceil(F.count("*") / LOT).cast("int").alias("lots"))
    return (days.join(lots, "account_id").withColumn("lot", F.explode(F.sequence(F.lit(0), F.col("lots") - 1))).drop("lots"),
            ranges.join(lots, "account_id").withColumn("lot", F.pmod(F.hash(*keys), F.col("lots"))).drop("lots"))


def range_sums(days: DataFrame, ranges: DataFrame, keys: list[str], before: tuple[str, ...] = ()) -> DataFrame:
    """Per range, its ``keys`` and the sum of each figure of ``days`` from ``range_start`` to ``range_end``.

    ``days`` has ``account_id``, ``date`` and figures; days may repeat, and nulls count as 0.
    ``keys`` tell ranges apart. Figures named in ``before`` also get ``<name>_before``, their
    sum over all days before the range.
    """
    figures = [c for c in days.columns if c not in ("account_id", "date")]
    days, ranges = _in_lots(days, ranges, keys)
    bound = F.explode(F.array(F.struct(F.col("range_start").alias("date"), F.lit(START).alias("place")),
                              F.struct(F.col("range_end").alias("date"), F.lit(END).alias("place"))))
    bounds = ranges.select("account_id", "lot", *keys, bound.alias("b")).select("account_id", "lot", *keys, "b.*")
    so_far = (Window.partitionBy("account_id", "lot").orderBy("date", "place")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    totals = (days.withColumn("place", F.lit(DAY)).unionByName(bounds, allowMissingColumns=True)
              .select(*keys, "place", *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in figures])
              .where(F.col("place") != DAY))
    at = lambda c, place: F.max(F.when(F.col("place") == place, F.col(c)))
    return totals.groupBy(*keys).agg(*[(at(c, END) - at(c, START)).alias(c) for c in figures],
                                     *[at(c, START).alias(c + "_before") for c in before])


def spanning_pairs(pairs: DataFrame, ranges: DataFrame, keys: list[str]) -> DataFrame:
    """Per range, its ``keys`` and ``spanning``: pairs of days of which one lies before the range and one after it.

    ``pairs`` has ``account_id, date, next_date`` and ``pairs``, their number. Pairs and ranges
    are swept by date. A Fenwick tree holds the second days of the pairs met so far.
    """
    pairs, ranges = _in_lots(pairs, ranges, keys)
    events = pairs.select("account_id", "lot", F.unix_date("date").alias("at"), F.lit(DAY).alias("place"),
                          F.unix_date("next_date").alias("until"), F.col("pairs").cast("long").alias("n")).unionByName(
        ranges.select("account_id", "lot", *keys, F.unix_date("range_start").alias("at"), F.lit(START).alias("place"),
                      F.unix_date("range_end").alias("until")), allowMissingColumns=True)
    found = ranges.select(*keys).withColumn("spanning", F.lit(0).cast("long"))
    schema = to_arrow_schema(found.schema)
    top = 1 << 23  # beyond any date's number

    def run(batches):
        group, tree, total = None, None, 0
        for batch in batches:
            rows, counts = [], []
            names = ("account_id", "lot", "place", "until", "n")
            for i, (account, lot, place, until, n) in enumerate(zip(*(batch[c].to_pylist() for c in names))):
                if (account, lot) != group:
                    group, tree, total = (account, lot), defaultdict(int), 0
                k = until + top // 2
                if place == DAY:
                    total += n
                    while k < top:
                        tree[k] += n
                        k += k & -k
                else:
                    left = 0
                    while k:
                        left += tree.get(k, 0)
                        k &= k - 1
                    rows.append(i)
                    counts.append(total - left)
            at = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays([*(batch[c].take(at).cast(schema.field(c).type) for c in keys),
                                              pa.array(counts, pa.int64())], schema=schema)

    return (events.repartition("account_id", "lot").sortWithinPartitions("account_id", "lot", "at", "place")
            .mapInArrow(run, found.schema))
