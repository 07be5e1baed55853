"""Reproducible shuffling of rows into shards by a keyed permutation.

Every row gets a global number without a global sort: rows fall into many small
bins by the hash of their key, bins are counted, and a row's number is the count
of rows in earlier bins plus its place in its own bin. A Feistel network permutes
the numbers. It acts on a power of two, and a result beyond the row count is
permuted again until it falls inside (cycle walking), so it is a permutation of
exactly the row numbers. Shard and slot follow by division, and the n-th row of
any shard can be computed back without reading the data.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.session import cut

ROUNDS = 6
#: Bins of the numbering. Their counts are a table of at most this many rows.
MAX_BINS = 65_536


def _mix(x: np.ndarray, key: int) -> np.ndarray:
    """SplitMix64's finaliser over ``x`` and a round key."""
    x = (x + np.uint64(key)) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _half_bits(n: int) -> int:
    return max(1, (max(n - 1, 1).bit_length() + 1) // 2)


def _feistel(x: np.ndarray, half: int, keys: list[int]) -> np.ndarray:
    mask = np.uint64((1 << half) - 1)
    left, right = x >> np.uint64(half), x & mask
    for key in keys:
        left, right = right, left ^ (_mix(right, key) & mask)
    return (right << np.uint64(half)) | left


def permute(numbers: np.ndarray, n: int, seed: int = 0, inverse: bool = False) -> np.ndarray:
    """Permute row numbers 0..n-1; ``inverse`` undoes it."""
    keys = [int(k) for k in _mix(np.arange(ROUNDS, dtype=np.uint64), seed & (2 ** 64 - 1))]
    half, out = _half_bits(n), np.asarray(numbers).astype(np.uint64)
    if inverse:
        keys.reverse()
    todo = np.arange(len(out))
    while len(todo):
        out[todo] = _feistel(out[todo], half, keys)
        todo = todo[out[todo] >= n]
    return out.astype(np.int64)


def permuted(number: Column, n: int, seed: int) -> Column:
    @F.pandas_udf("long")
    def apply(numbers: pd.Series) -> pd.Series:
        return pd.Series(permute(numbers.to_numpy(), n, seed))
    return apply(number)


def shard(rows: DataFrame, key_cols: list[str], shards: int, seed: int = 0) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in its shard).

    Shard sizes differ by one row at most. ``key_cols`` must tell rows apart;
    rows alike in them (or null in them) are interchangeable and all kept. Input
    columns named ``shard`` or ``slot`` are replaced. An empty table stays empty.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    rows = rows.drop("shard", "slot")
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bins = min(MAX_BINS, 64 * parts)
    binned = rows.withColumn("__bin", F.pmod(F.xxhash64(*key_cols), F.lit(bins)).cast("int"))
    # The counts are fixed before rows are numbered, so a retried task repeats the same numbers.
    counts = cut(binned.groupBy("__bin").agg(F.count("*").alias("__n")))
    n = counts.agg(F.coalesce(F.sum("__n"), F.lit(0))).first()[0]
    before = counts.select("__bin", (F.sum("__n").over(Window.orderBy("__bin")) - F.col("__n")).alias("__before"))
    place = F.row_number().over(Window.partitionBy("__bin").orderBy(*key_cols)) - 1
    numbered = binned.withColumn("__place", place).join(F.broadcast(before), "__bin")
    mixed = numbered.withColumn("__at", permuted(F.col("__before") + F.col("__place"), n, seed))
    return (mixed.withColumn("shard", (F.col("__at") % shards).cast("int"))
            .withColumn("slot", F.expr("__at div %d" % shards))
            .drop("__bin", "__place", "__before", "__at"))
