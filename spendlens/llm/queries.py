"""Corpus jobs over the ``documents`` and ``pages`` tables of one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm import (decontaminate, exact_dedup, fill_middle, language, line_dedup, mixing, ngram_join, quality,
                           sharding, substring_dedup)
from spendlens.sources.tables import read_table

DOCUMENTS = "documents"


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return exact_dedup.exact_duplicates(read_table(spark, folder, DOCUMENTS))


def shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its lines, those dropped as repeated, and the digest of the rest."""
    docs = read_table(spark, folder, DOCUMENTS).select("doc_id", "text")
    kept = line_dedup.apply_bitmaps(docs, line_dedup.drop_bitmaps(docs))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in eight shards of equal row counts."""
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, folder, DOCUMENTS).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return sharding.shard(rows, ["doc_id", "size", "text_crc32"], 8).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def similar_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the group of near copies it belongs to."""
    return ngram_join.similar_texts(read_table(spark, folder, DOCUMENTS))


def is_held_out():
    """A quarter of all documents, by their id, that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score, learnt from the labelled ones that aren't held out."""
    docs = read_table(spark, folder, DOCUMENTS).select("doc_id", "text")
    weights = quality.fit(docs, read_table(spark, folder, "labels").where(~is_held_out()))
    return docs.select("doc_id", is_held_out().alias("held_out"), quality.score(F.col("text"), weights).alias("score")) \
        .withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's main language and mixture, learnt from documents that aren't held out."""
    docs = read_table(spark, folder, DOCUMENTS)
    model = language.fit(docs.select("doc_id", "text"), docs.select("doc_id", "lang").where(~is_held_out()))
    found = docs.select("doc_id", is_held_out().alias("held_out"), language.identify(F.col("text"), model).alias("x"))
    return found.select("doc_id", "held_out", F.col("x.lang").alias("lang_pred"), "x.score", "x.languages")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and its score."""
    return decontaminate.benchmark_passages(read_table(spark, folder, DOCUMENTS), read_table(spark, folder, "benchmark"))


#: Wanted shares of all tokens by text quality.
QUALITY_TARGETS = {"high": 0.95, "low": 0.05}


def quality_domains(labels: DataFrame) -> DataFrame:
    """The ``labels`` table as domains ``high`` and ``low``."""
    return labels.select("doc_id", F.when(F.col("quality") == 1, "high").when(F.col("quality") == 0, "low")
                         .alias("domain"))


def quality_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document enters a mix of all good text and at most 5 % poor text."""
    return mixing.mix(read_table(spark, folder, DOCUMENTS), quality_domains(read_table(spark, folder, "labels")),
                      QUALITY_TARGETS, whole="high")


def infilling_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document rearranged for fill-in-the-middle training, as digests of the output and of the text restored."""
    cut = fill_middle.fill_in_middle(read_table(spark, folder, DOCUMENTS).select("doc_id", "text"))
    restored = fill_middle.restored(F.col("output"), F.col("form"))
    return cut.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                      F.sha2(restored, 256).alias("restored_sha256"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its words, those in passages of an earlier document, and the digest of the rest."""
    kept = substring_dedup.without_repeats(read_table(spark, folder, DOCUMENTS).select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
