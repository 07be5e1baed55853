"""Category suggestions for product names that no rule knows, learnt from those that a rule does.

Each word votes for the categories it is found in (naive Bayes). Word counts are combined
before they are shuffled, and only one row per category reaches the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.functions.taxonomy import OTHER

#: Added to every count, so that a word missing from a category only makes it less likely.
SMOOTHING = 0.1
HELD_OUT_LENGTH = 5


def is_held_out(name: Column) -> Column:
    """Names that suggestions are measured on: those with a multiple of 5 characters. Nothing is learnt from them."""
    return F.length(F.lower(name)) % HELD_OUT_LENGTH == 0


def words(name: Column) -> Column:
    """The different words of a lower-cased name, and the pairs of neighbours among them."""
    one = F.filter(F.split(name, r"[^\p{L}\p{N}]+"), lambda w: w != "")
    pairs = F.zip_with(one, F.slice(one, 2, F.greatest(F.size(one), F.lit(1))), lambda a, b: F.concat(a, F.lit(" "), b))
    return F.array_distinct(F.concat(one, F.filter(pairs, lambda p: p.isNotNull())))


def suggest_categories(names: DataFrame) -> DataFrame:
    """Per name that is held out or ``Other``: ``product_name, category, suggestion, confidence`` (0 to 1).

    ``names`` has distinct ``product_name`` and ``category``; null names are left out. Names
    that differ only in case get the same suggestion. Without a name to learn from there are no rows.
    """
    keyed = names.where(F.col("product_name").isNotNull()).withColumn("key", F.lower("product_name"))
    known = keyed.where(~is_held_out(F.col("key")) & (F.col("category") != OTHER)).select("key", "category").distinct()
    wanted = keyed.where(is_held_out(F.col("key")) | (F.col("category") == OTHER))
    sizes = {r.category: (r.names, r.words) for r in known.groupBy("category").agg(
        F.count("*").alias("names"), F.sum(F.size(words(F.col("key")))).alias("words")).collect()}
    labels = sorted(sizes)
    if not labels:
        return wanted.select("product_name", "category", F.lit(None).cast("string").alias("suggestion"),
                             F.lit(None).cast("double").alias("confidence")).limit(0)
    votes = (known.select("category", F.explode(words(F.col("key"))).alias("word")).groupBy("word").agg(*[
        F.log((F.count_if(F.col("category") == c) + SMOOTHING) / (sizes[c][1] + SMOOTHING)).alias("v%d" % k)
        for k, c in enumerate(labels)]))
    heard = (wanted.select("key").distinct().select("key", F.explode(words(F.col("key"))).alias("word")).join(votes, "word")
             .groupBy("key").agg(*[F.sum("v%d" % k).alias("v%d" % k) for k in range(len(labels))]))
    scores = F.array(*[F.struct((F.coalesce("v%d" % k, F.lit(0.0)) + math.log(sizes[c][0])).alias("score"), F.lit(c).alias("label"))
                       for k, c in enumerate(labels)])
    judged = wanted.join(heard, "key", "left").withColumn("scores", scores).withColumn("best", F.array_max("scores"))
    total = F.aggregate("scores", F.lit(0.0), lambda s, x: s + F.exp(x["score"] - F.col("best.score")))
    return judged.select("product_name", "category", F.col("best.label").alias("suggestion"), (1 / total).alias("confidence"))
