"""Streaks, gaps and best days merged from months against a plain walk over the days."""

import datetime as dt
import random

from spendlens.operators import stretches

D = lambda k: dt.date(2023, 11, 20) + dt.timedelta(k)


def plain(days: dict[dt.date, int], start: dt.date, end: dt.date):
    inside = sorted(d for d in days if start <= d <= end)
    if not inside:
        return None
    run = streak = 1
    gap = 0
    for a, b in zip(inside, inside[1:]):
        run = run + 1 if (b - a).days == 1 else 1
        streak, gap = max(streak, run), max(gap, (b - a).days)
    best = max(inside, key=lambda d: (days[d], -d.toordinal()))
    return streak, gap, best, days[best]


def test_ranges_of_any_length(spark):
    rng = random.Random(5)
    # Shopper 0 buys nearly daily, so that streaks run over whole months; 3 buys once and 4 has no purchase.
    share = {0: 0.985, 1: 0.5, 2: 0.03}
    days = {a: {D(k): rng.randrange(4) for k in range(400) if rng.random() < p} for a, p in share.items()}
    days |= {3: {D(77): 1}, 4: {}}
    edges = [dt.date(1, 1, 1), dt.date(2023, 12, 1), dt.date(2023, 12, 31), dt.date(2024, 2, 29), dt.date(2024, 3, 1),
             dt.date(9999, 12, 31)]
    ranges = []
    for k in range(400):
        start, end = sorted(rng.choice(edges) if rng.random() < 0.3 else D(rng.randrange(-40, 450)) for _ in range(2))
        ranges.append((k, k % 5, start, end))
    found = stretches.range_stretches(
        spark.createDataFrame([(a, d, n) for a, ds in days.items() for d, n in ds.items()], "account_id long, date date, spend int"),
        spark.createDataFrame(ranges, "id long, account_id long, range_start date, range_end date"), ["id"])
    expected = {k: plain(days[a], s, e) for k, a, s, e in ranges}
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == {k: v for k, v in expected.items() if v}
