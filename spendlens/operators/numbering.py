"""Gap-free row numbers in a global order without a single-partition window.

Rows are sorted into ranges whose limits Spark takes from the data, so the ranges are
even whatever the values. The sorted rows are stored in the shared folder until the process ends.
A row's number is the count of rows in earlier ranges plus its place in its own.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.session import stored

#: ``monotonically_increasing_id`` holds the partition above this many bits, the place below them.
PLACE_BITS = 33


def number_rows(df: DataFrame, order: list[str], out: str, start: int = 1, once: bool = False,
                finish: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
    """Add ``out`` = start, start+1, ... following ``order``.

    Ties get distinct numbers in an unspecified order, fixed once the rows are stored.
    With ``once`` a single row of each tie stays; they meet in their range without another shuffle.
    ``finish`` works on the rows once they are in their ranges. Spark computes ``df`` twice, first to
    find the ranges' limits, so costly columns are better made there. It may drop rows.
    """
    ranges = df.repartitionByRange(*order)
    rows = stored(finish(ranges.dropDuplicates(order) if once else ranges).sortWithinPartitions(*order)
                  .withColumn("__at", F.monotonically_increasing_id()))
    part = F.shiftright("__at", PLACE_BITS).alias("__part")
    counts = rows.groupBy(part).agg(F.count("*").alias("__n"))
    # One row per range, so it goes to the rows; a join by shuffle would move them all again.
    before = counts.select("__part", (F.sum("__n").over(Window.orderBy("__part")) - F.col("__n")).alias("__before"))
    place = F.col("__at").bitwiseAND(F.lit((1 << PLACE_BITS) - 1))
    return (rows.withColumn("__part", part).join(F.broadcast(before), "__part")
            .withColumn(out, (F.col("__before") + place + start).cast("bigint"))
            .drop("__part", "__at", "__before"))
