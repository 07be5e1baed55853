"""Exact text deduplication through an extendible-hash index.

Texts are keyed by a 64-bit hash. A directory maps the leading bits of a key to
a bucket: where a bucket holds more than ``capacity`` texts, the directory
doubles and the bucket splits by the next bit. Each bucket is one contiguous key
range, owned by one task, and the index lies in the shared checkpoint folder.
Texts that share a key are chained in its slot and told apart by their bytes.

Copies are combined before anything is shuffled, so a text that makes up a third
of the corpus costs one row per input partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.session import cut

BLANKS = r"[\x20\x09-\x0D]+"
BUCKET_CAPACITY = 500_000
#: The directory has at most 2^16 entries, about 1 MB, whatever the corpus size.
DIRECTORY_BITS = 16


def normalised(text: Column) -> Column:
    """The text with each run of blanks as one space; null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), BLANKS, " ")


def _leading(key: Column, bits: int) -> Column:
    return F.shiftrightunsigned(key, 64 - bits) if bits else F.lit(0).cast("long")


def directory(keys: DataFrame, capacity: int = BUCKET_CAPACITY, max_bits: int = DIRECTORY_BITS) -> DataFrame:
    """Directory of ``keys.key``: ``prefix`` (leading ``max_bits``), ``depth`` and ``bucket``.

    A bucket's depth is the smallest number of leading bits at which it fits its
    capacity. At ``max_bits`` it stays whole and simply has a longer chain.
    """
    leaves = keys.groupBy(_leading(F.col("key"), max_bits).alias("prefix")).agg(F.count("*").alias("n"))
    levels = (leaves.select("prefix", "n", F.explode(F.sequence(F.lit(0), F.lit(max_bits))).alias("depth"))
              .withColumn("branch", F.expr("shiftright(prefix, %d - depth)" % max_bits)))
    size = F.sum("n").over(Window.partitionBy("depth", "branch"))
    fits = levels.withColumn("size", size).where((F.col("size") <= capacity) | (F.col("depth") == max_bits))
    return (fits.groupBy("prefix").agg(F.min("depth").alias("depth"))
            .withColumn("bucket", F.expr("shiftleft(shiftright(prefix, {0} - depth), {0} - depth)".format(max_bits))))


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", hash_text=F.xxhash64,
                capacity: int = BUCKET_CAPACITY, max_bits: int = DIRECTORY_BITS) -> DataFrame:
    """One row per distinct text: ``bucket, key, text_sha256, keep_id, group_size``.

    Grouping by key *and* text compares the bytes of texts whose keys collide, so
    the result is exact for any ``hash_text``.
    """
    text = normalised(F.col(text_col))
    chains = (docs.select(F.col(id_col).alias("id"), text.alias("body")).withColumn("key", hash_text("body"))
              .groupBy("key", "body").agg(F.min("id").alias("keep_id"), F.count("*").alias("group_size"))
              .select("key", F.sha2("body", 256).alias("text_sha256"), "keep_id", "group_size"))
    chains = cut(chains)
    buckets = F.broadcast(directory(chains, capacity, max_bits))
    return cut(chains.withColumn("prefix", _leading(F.col("key"), max_bits)).join(buckets, "prefix")
               .select("bucket", "key", "text_sha256", "keep_id", "group_size")
               .repartition("bucket").sortWithinPartitions("key", "text_sha256"))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", hash_text=F.xxhash64,
                     capacity: int = BUCKET_CAPACITY, max_bits: int = DIRECTORY_BITS) -> DataFrame:
    """Per input row: ``id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when identical after each run of blanks became one space. Of
    equal texts the row with the smallest id stays. Null texts are empty texts,
    and equal to each other. Rows repeated with their id are copies that all
    carry ``kept`` if theirs is the smallest id. Rows without an id are counted,
    and stay only if no copy has an id. Further columns are ignored.
    """
    text = normalised(F.col(text_col))
    index = build_index(docs, id_col, text_col, hash_text, capacity, max_bits)
    looked_up = docs.select(F.col(id_col).alias(id_col), text.alias("body")).select(
        id_col, hash_text("body").alias("key"), F.sha2("body", 256).alias("text_sha256"))
    return (looked_up.join(index.drop("bucket"), ["key", "text_sha256"])
            .select(id_col, "keep_id", "group_size", F.col(id_col).eqNullSafe(F.col("keep_id")).alias("kept"),
                    "text_sha256"))
