"""The corpus pipeline: from raw documents to shuffled training shards.

Each stage takes the documents that the one before it kept and returns those that it
keeps, with their columns. The last one adds each document's shard and slot.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm import decontaminate, language, mixing, ngram_join, sharding
from spendlens.llm.queries import QUALITY_TARGETS, quality_domains
from spendlens.session import shared_folder
from spendlens.sources.tables import read_table

SHARDS = 8


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without a letter, whose language can't be told.

    If no document names its language, all that have a letter stay.
    """
    model = language.fit(docs.select("doc_id", "text"), docs.select("doc_id", "lang"))
    if not model:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    known = language.identify(F.col("text"), model)["lang"] != language.UNKNOWN
    return docs.where(known)


def with_key(docs: DataFrame) -> DataFrame:
    """``docs`` with ``__key``, which is never null and differs between texts under one id.

    Keys are ordered by id, and those without one come last.
    """
    return docs.withColumn("__key", F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id",
                                             F.xxhash64("text").alias("text")))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near copies, keeps the document with the smallest id.

    A row repeated with its id and text stays once. A document without an id stays only if
    no copy has one. Different texts under one id are judged each by itself.
    """
    keyed = with_key(docs)
    copies = ngram_join.similar_texts(keyed, "__key").where("component_id < __key").select("__key")
    # Rows are already dealt by key, so repeated ones are found without moving the texts again.
    return keyed.join(copies, "__key", "left_anti").dropDuplicates(["__key", "text"]).select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item, edited ones included."""
    keyed = with_key(docs)
    found = decontaminate.benchmark_passages(keyed, read_table(spark, sf_dir, "benchmark"), "__key")
    return keyed.join(found.select("__key").distinct(), "__key", "left_anti").select(docs.columns)


def mix_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sizes the mix to hold the good text, and takes of poor text no more than its target share."""
    return mixing.take(docs, quality_domains(read_table(spark, sf_dir, "labels")), QUALITY_TARGETS, whole="high")


def shuffle_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Adds ``shard`` and ``slot`` in a repeatable random order."""
    return sharding.shard(docs, ["doc_id"], SHARDS)


STAGES = [
    ("language", keep_known_languages),
    ("near copies", keep_one_of_near_copies),
    ("benchmark passages", drop_benchmark_passages),
    ("mix", mix_by_quality),
    ("shards", shuffle_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each writes its result for the next one to read."""
    docs = read_table(spark, sf_dir, "documents")
    folder = "%s/corpus-%s" % (shared_folder(spark), uuid.uuid4().hex)
    for number, (_, stage) in enumerate(STAGES):
        path = "%s/%d" % (folder, number)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
