"""Removal of lines that several documents share, without moving the texts.

Only hashes of lines are shuffled. For each repeated line the first document that
holds it is found by aggregates that combine before the shuffle, so a line found
in a third of all documents never gathers in one task. The result is a compressed
bitmap per document of the lines to drop: 64 lines a word, all-zero words left
out. :func:`apply_bitmaps` rebuilds the texts from it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANK_EDGES = r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$"
MIN_CHARS = 10
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lines_of(text: Column) -> Column:
    """The text's lines; null and empty texts have one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """What makes lines equal: blanks stripped at both ends, A-Z lower-cased."""
    return F.translate(F.regexp_replace(line, BLANK_EDGES, ""), UPPER, LOWER)


def hashed_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 min_chars: int = MIN_CHARS) -> DataFrame:
    """``id, pos, h1, h2`` of each line whose key has ``min_chars`` code points or more."""
    at = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.posexplode(lines_of(F.col(text_col))).alias("pos", "line"))
    keyed = at.where(F.length("line") >= min_chars).select("id", "pos", line_key(F.col("line")).alias("key"))
    return keyed.where(F.length("key") >= min_chars).select(
        "id", "pos", F.xxhash64("key").alias("h1"), F.hash("key").alias("h2"))


def drop_bitmaps(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 min_chars: int = MIN_CHARS) -> DataFrame:
    """Per document that loses lines: ``id`` and ``dropped``, a map from word number to 64 bits.

    A line is dropped where its key occurs in a document with a smaller id. The
    first document keeps all its copies of the line. Documents without an id take
    no part, and rows that repeat an id count as one document.
    """
    lines = hashed_lines(docs, id_col, text_col, min_chars)
    first = (lines.groupBy("h1", "h2").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"))
             .where("first_id < last_id").drop("last_id"))
    later = lines.join(first, ["h1", "h2"]).where("id > first_id")
    words = later.groupBy("id", F.expr("pos div 64").cast("int").alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, pos % 64)")).alias("bits"))
    return words.groupBy("id").agg(
        F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("dropped"))


def is_dropped(dropped: Column, pos: Column) -> Column:
    bits = F.coalesce(F.try_element_at(dropped, F.floor(pos / 64).cast("int")), F.lit(0).cast("long"))
    return F.getbit(bits, pos % 64) == 1


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the dropped lines taken out, plus ``n_lines`` and ``n_dropped``, which replace columns of that name."""
    own = bitmaps.select(F.col("id").alias("__id"), F.col("dropped").alias("__dropped"))
    marked = docs.join(own, F.col(id_col) == F.col("__id"), "left").drop("__id")
    lines = lines_of(F.col(text_col))
    kept = F.filter(lines, lambda line, pos: ~is_dropped(F.col("__dropped"), pos))
    n_dropped = F.aggregate(F.map_values("__dropped"), F.lit(0), lambda n, bits: n + F.bit_count(bits))
    return (marked.withColumn("n_lines", F.size(lines).cast("long"))
            .withColumn("n_dropped", F.coalesce(n_dropped, F.lit(0)).cast("long"))
            .withColumn(text_col, F.when(F.col("__dropped").isNull(), F.coalesce(F.col(text_col), F.lit("")))
                        .otherwise(F.array_join(kept, "\n")))
            .drop("__dropped"))
