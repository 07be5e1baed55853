"""Bounded training samples for the text models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def smallest_hashes(rows: DataFrame, turn: str, max_rows: int) -> DataFrame:
    """At most ``max_rows`` rows with the smallest ``turn``, a 64-bit hash.

    Rows are counted first and cut off by their hash, so that each task passes on
    only its part of the sample.
    """
    share = min(1.0, (1.5 * max_rows + 100) / max(1, rows.count()))
    limit = min(2 ** 63 - 1, int(-2 ** 63 + share * 2 ** 64))
    return rows.where(F.col(turn) <= limit).orderBy(turn, *[c for c in rows.columns if c != turn]).limit(max_rows)


def sample_texts(docs: DataFrame, labels: DataFrame, label: str, max_rows: int, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``turn, label, text`` of at most ``max_rows`` labelled texts, chosen by a hash of their id.

    The chosen ids are a table of at most ``max_rows`` rows, so they are broadcast
    to the texts and no text is shuffled to find its label.
    """
    turn = F.xxhash64(F.col(id_col), F.lit("sample"))
    known = (labels.where(F.col(label).isNotNull() & F.col(id_col).isNotNull())
             .select(F.col(id_col).alias("__id"), F.col(label).alias("label"), turn.alias("turn")))
    chosen = smallest_hashes(known, "turn", max_rows)
    texts = docs.select(F.col(id_col).alias("__id"), F.col(text_col).alias("text"))
    return texts.join(F.broadcast(chosen), "__id").select("turn", "label", "text")


def in_order(sample: DataFrame) -> DataFrame:
    """The bounded sample in one partition, in its random but repeatable order."""
    return sample.repartition(1).sortWithinPartitions("turn", "label", "text")
