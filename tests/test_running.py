"""Range sums from running totals against plain sums, with shoppers whose ranges are split over several tasks."""

import datetime as dt
import random

import pytest

from spendlens.operators import running as rn

D = lambda k: dt.date(2024, 1, 1) + dt.timedelta(k)


@pytest.mark.parametrize("lot", [100_000, 7])
def test_sums_and_spanning_pairs(spark, monkeypatch, lot):
    monkeypatch.setattr(rn, "LOT", lot)
    rng = random.Random(3)
    days = [(rng.randrange(4), D(rng.randrange(60)), rng.choice([None, 1, 5]), rng.randrange(9)) for _ in range(300)]
    pairs = [(a, D(k), D(k + 1 + rng.randrange(30)), 1 + rng.randrange(3)) for a in range(4) for k in range(0, 60, 2)]
    ranges = []
    for k in range(120):
        start, end = sorted(rng.randrange(-5, 70) for _ in range(2))
        ranges.append((k // 2, "ab"[k % 2], rng.choice([0, 0, 1, 2, 9]), D(start), D(end)))
    asked = spark.createDataFrame(ranges, "id long, part string, account_id long, range_start date, range_end date").repartition(3)
    sums = rn.range_sums(spark.createDataFrame(days, "account_id long, date date, x int, y int"), asked, ["id", "part"], ("x",))
    assert {tuple(r) for r in sums.collect()} == {
        (i, p, *(sum(d[c] or 0 for d in days if d[0] == a and s <= d[1] <= e) for c in (2, 3)),
         sum(d[2] or 0 for d in days if d[0] == a and d[1] < s)) for i, p, a, s, e in ranges if a != 9} | {
        (i, p, 0, 0, 0) for i, p, a, _, _ in ranges if a == 9}
    found = rn.spanning_pairs(spark.createDataFrame(pairs, "account_id long, date date, next_date date, pairs long"), asked,
                              ["id", "part"])
    assert {tuple(r) for r in found.collect()} == {
        (i, p, sum(n for b, d1, d2, n in pairs if b == a and d1 < s and d2 > e)) for i, p, a, s, e in ranges}
