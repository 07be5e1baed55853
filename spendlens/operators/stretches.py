"""Streaks, gaps and the best day of date ranges, merged from summaries of months and single days.

A summary describes a shopper's purchase days in a stretch of time, and two neighbouring
ones merge into that of both. Each month's is built once. A range then reads one row for each
whole month in it and one for each purchase day at its edges, however long it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _one_day(date: Column, spend: Column) -> Column:
    """Summary of one purchase day; days are numbers, and of equally good days the earliest is best."""
    day, one = F.unix_date(date), F.lit(1)
    return F.struct(day.alias("first"), day.alias("last"), one.alias("head"), one.alias("tail"), one.alias("streak"),
                    F.lit(0).alias("gap"), F.struct(spend.alias("spend"), (-day).alias("earliness")).alias("best"))


def _both(a: Column, b: Column) -> Column:
    """Summary of two stretches, ``a`` before ``b``.

    ``head`` and ``tail`` are the streaks at the first and the last purchase day.
    """
    gap = b["first"] - a["last"]
    across = F.when(gap == 1, a["tail"] + b["head"]).otherwise(0)
    unbroken = lambda s: (gap == 1) & (s["last"] - s["first"] + 1 == s["streak"])
    return F.struct(
        a["first"].alias("first"), b["last"].alias("last"),
        F.when(unbroken(a), across).otherwise(a["head"]).alias("head"),
        F.when(unbroken(b), across).otherwise(b["tail"]).alias("tail"),
        F.greatest(a["streak"], b["streak"], across).alias("streak"),
        F.greatest(a["gap"], b["gap"], gap).alias("gap"),
        F.greatest(a["best"], b["best"]).alias("best"))


def _merged(summaries: DataFrame, keys: list[str]) -> DataFrame:
    """One ``summary`` for each of ``keys``, merged in order of time."""
    listed = summaries.groupBy(*keys).agg(F.array_sort(F.collect_list("summary")).alias("all"))
    rest = F.slice("all", F.lit(2), F.size("all"))
    return listed.select(*keys, F.aggregate(rest, F.col("all")[0], _both).alias("summary"))


def _dates(first: Column, last: Column, step: str) -> Column:
    """All dates from ``first`` to ``last``; none if they are in the wrong order."""
    return F.when(first <= last, F.sequence(first, last, F.expr("interval 1 " + step))).otherwise(
        F.array().cast("array<date>"))


def _pieces(start: Column, end: Column) -> Column:
    """The whole months from ``start`` to ``end`` and the days outside them, as ``whole`` and ``at``."""
    begun = F.trunc(start, "month")
    first = F.when(start == begun, start).otherwise(F.add_months(begun, 1))
    # The day after the last whole month; in a range without one, all days count as edge.
    after = F.trunc(F.date_add(end, 1), "month")
    after = F.when(after > first, after).otherwise(first)
    named = lambda dates, whole: F.transform(dates, lambda d: F.struct(F.lit(whole).alias("whole"), d.alias("at")))
    return F.concat(named(_dates(start, F.least(F.date_sub(first, 1), end), "day"), False),
                    named(_dates(first, F.add_months(after, -1), "month"), True),
                    named(_dates(after, end, "day"), False))


def range_stretches(days: DataFrame, ranges: DataFrame, keys: list[str]) -> DataFrame:
    """Per range with a purchase day: its ``keys``, ``streak``, ``gap``, ``best_day`` and ``best_spend``.

    ``days`` has one row per ``account_id`` and ``date`` with a purchase, and its ``spend``.
    ``streak`` is the longest run of successive purchase days and ``gap`` the largest distance
    between neighbouring ones, 0 with a single one.
    """
    single = days.select("account_id", F.lit(False).alias("whole"), F.col("date").alias("at"),
                         _one_day(F.col("date"), F.col("spend")).alias("summary"))
    months = _merged(single.withColumns({"whole": F.lit(True), "at": F.trunc("at", "month")}), ["account_id", "whole", "at"])
    extent = days.groupBy("account_id").agg(F.trunc(F.min("date"), "month").alias("low"), F.last_day(F.max("date")).alias("high"))
    asked = (ranges.join(extent, "account_id")
             .select("account_id", *keys, F.greatest("range_start", "low").alias("start"), F.least("range_end", "high").alias("end"))
             .where("start <= end")
             .select("account_id", *keys, F.explode(_pieces(F.col("start"), F.col("end"))).alias("piece"))
             .select("account_id", *keys, "piece.*"))
    found = _merged(asked.join(single.unionByName(months), ["account_id", "whole", "at"]), keys)
    return found.select(*keys, "summary.streak", "summary.gap",
                        F.date_from_unix_date(-F.col("summary.best.earliness")).alias("best_day"),
                        F.col("summary.best.spend").alias("best_spend"))
