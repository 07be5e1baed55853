"""Allow and block rules for URLs, applied by a sort-merge range join.

A host is keyed by its reversed labels, so all subdomains of a rule's host follow
it in sorted order and the rule covers an interval of keys. Pages and rules are
sorted together. One sweep keeps the stack of rules whose interval is open and
judges each page by the longest of them whose path fits.

Key ranges are cut from a sample of the pages, page ids included, so a host that
holds a third of all pages spreads over many ranges. Each range also gets the rules
that are already open where it starts.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.llm.training import smallest_hashes

SAMPLE = 10_000
SEPARATOR = "\x00"
AFTER = "\U0010ffff"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: Column) -> Column:
    """Labels in reverse order, each ended by a character that sorts before all others."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), SEPARATOR), F.lit(SEPARATOR))


def _cuts(pages: DataFrame, parts: int) -> list[tuple[str, int]]:
    """Limits of the key ranges: quantiles of a sample of bounded size."""
    sample = smallest_hashes(pages.select("key", "salt"), "salt", SAMPLE).select(
        "key", F.hash("salt").alias("salt")).collect()
    keys = sorted((r.key, r.salt) for r in sample)
    return sorted({keys[i * len(keys) // parts] for i in range(1, parts)}) if keys else []


class OpenRules:
    """The rules whose key interval is open, by host from the outermost in."""

    def __init__(self):
        self.hosts: list[tuple[int, str, str, dict]] = []  # key range, key, host, verdicts by path

    def advance(self, part: int, key: str) -> None:
        """Close the rules that don't cover ``key``."""
        while self.hosts and not (self.hosts[-1][0] == part and key.startswith(self.hosts[-1][1])):
            self.hosts.pop()

    def add(self, part: int, key: str, host: str, path: str, verdict: str) -> None:
        if not self.hosts or self.hosts[-1][1] != key:
            self.hosts.append((part, key, host, {}))
        paths = self.hosts[-1][3]
        paths[path] = "block" if "block" in (verdict, paths.get(path)) else verdict

    def judge(self, path: str) -> tuple[str, str] | None:
        """Text and verdict of the longest open rule whose path begins ``path``."""
        best = None
        for _, _, host, paths in self.hosts:
            for length in {len(p) for p in paths} if len(paths) < len(path) else range(len(path) + 1):
                verdict = paths.get(path[:length]) if length <= len(path) else None
                if verdict and (best is None or len(host) + length > len(best[0])):
                    best = (host + path[:length], verdict)
        return best


def apply_rules(pages: DataFrame, rules: DataFrame, default: str = "allow", id_col: str = "page_id",
                url_col: str = "url") -> DataFrame:
    """Per page: ``id, host, path, rule, verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and all
    subdomains where the page's path begins with the rule's. The longest rule wins,
    and of equal rules with different verdicts the one that blocks. Without a rule
    the verdict is ``default``. Null urls and urls without ``://`` have an empty host
    and path. Null paths of rules are empty and rules without a host or verdict are
    left out. Repeated pages are judged each; further columns are ignored.
    """
    spark = pages.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    page = pages.select(F.col(id_col).alias("id"), host_of(F.col(url_col)).alias("host"),
                        path_of(F.col(url_col)).alias("path"))
    page = page.withColumn("key", host_key(F.col("host"))).withColumn("salt", F.xxhash64("id", "path"))
    cuts = _cuts(page, parts)

    @F.arrow_udf("int")
    def range_of(keys: pa.Array, salts: pa.Array) -> pa.Array:
        return pa.array([bisect_right(cuts, x) for x in zip(keys.to_pylist(), salts.to_pylist())], pa.int32())

    @F.arrow_udf("array<int>")
    def ranges_covered(keys: pa.Array) -> pa.Array:
        return pa.array([list(range(bisect_left(cuts, (k, -2 ** 31)), bisect_right(cuts, (k + AFTER, 0)) + 1))
                         for k in keys.to_pylist()], pa.list_(pa.int32()))

    rule = rules.where(F.col("host").isNotNull() & F.col("verdict").isNotNull()).select(
        F.lit(None).cast(page.schema["id"].dataType).alias("id"), "host", F.coalesce("path", F.lit("")).alias("path"),
        host_key(F.col("host")).alias("key"), "verdict").distinct()
    both = (page.withColumn("range", range_of("key", F.hash("salt"))).drop("salt")
            .withColumn("verdict", F.lit(None).cast("string"))
            .unionByName(rule.withColumn("range", F.explode(ranges_covered("key")))))
    ordered = both.repartition(parts, "range").sortWithinPartitions("range", "key", F.col("verdict").isNull())

    def sweep(batches):
        rules = OpenRules()
        for batch in batches:
            rows, out = [], []
            columns = [batch[c].to_pylist() for c in ("range", "key", "host", "path", "verdict")]
            for i, (part, key, host, path, verdict) in enumerate(zip(*columns)):
                rules.advance(part, key)
                if verdict is not None:
                    rules.add(part, key, host, path, verdict)
                else:
                    rows.append(i)
                    out.append(rules.judge(path) or (None, default))
            rows = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch["id"].take(rows), batch["host"].take(rows),
                 batch["path"].take(rows), pa.array([r for r, _ in out], pa.string()),
                 pa.array([v for _, v in out], pa.string())], ["id", "host", "path", "rule", "verdict"])

    kind = page.schema["id"].dataType.simpleString()
    return (ordered.select("id", "host", "path", "key", "range", "verdict")
            .mapInArrow(sweep, "id %s, host string, path string, rule string, verdict string" % kind)
            .withColumnRenamed("id", id_col))
