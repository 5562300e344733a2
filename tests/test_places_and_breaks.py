"""Misspelt places and breaks in failure rates against plain searches through all possibilities."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import numpy as np

from dockyard.operators.breaks import failure_trend_breaks, period_starts
from dockyard.operators.places import misspelt_places, place_counts
from dockyard.plans.cleansing import bronze_of


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def suggestions(places: dict[str, int]) -> set[tuple]:
    found = set()
    for place, n in places.items():
        near = [(distance(place, p), -m, p.encode(), p) for p, m in places.items() if m > n]
        near = [x for x in near if x[0] <= 2]
        if near:
            edits, records, _, best = min(near)
            found.add((place, n, best, -records, edits))
    return found


def test_misspelt_places_equal_a_comparison_of_all(spark, sf001):
    rng, places = random.Random(2), {"": 3, "a": 9, "é": 1, "ab": 9, "😀b": 2, "Ba": 5, "Lowmarsh, Calvera": 50}
    for _ in range(150):  # made-up misspellings
        text = list(rng.choice(["Lowmarsh, Calvera", "Brennmoor, Estmark", "Lantern Bay", "abc"]))
        for _ in range(rng.randrange(4)):
            i = rng.randrange(len(text))
            text[i:i + rng.randrange(2)] = rng.choice(["", "x", "é", "aa"])
            text = text or ["z"]
        places.setdefault("".join(text), rng.randrange(1, 40))
    frame = spark.createDataFrame(list(places.items()), "place string, records long")
    assert set(map(tuple, misspelt_places(frame).collect())) == suggestions(places)
    counts = place_counts(bronze_of(spark, sf001))
    assert set(map(tuple, misspelt_places(counts).collect())) == suggestions(dict(map(tuple, counts.collect())))


def test_period_starts_equal_a_search_through_all_divisions():
    rng = np.random.default_rng(4)

    def cost(n, f, starts):
        spread = sum(f[a:b].sum() - f[a:b].sum() ** 2 / n[a:b].sum() for a, b in zip(starts, [*starts[1:], len(n)]))
        rate = f.sum() / n.sum()
        return spread + (len(starts) - 1) * 2 * math.log(n.sum()) * rate * (1 - rate)
    for days in (1, 2, 6, 9):
        for _ in range(30):
            n = rng.integers(1, 60, days)
            f = np.minimum(n, rng.binomial(n, rng.choice([0.05, 0.5, 0.9], days).cumprod() if days % 2 else 0.3))
            ways = [[0, *c] for k in range(days) for c in itertools.combinations(range(1, days), k)]
            least = min(cost(n, f, w) for w in ways)
            assert period_starts(n, f) == next(w for w in ways if cost(n, f, w) <= least + 1e-9)


def test_planted_breaks_are_found_and_steady_rates_have_none(spark):
    start, rows = dt.date(2026, 1, 1), []
    for day in range(120):
        for i in range(40):
            when = start + dt.timedelta(days=day)
            rows += [("steady", when, "Failed" if i < 4 else "Delivered"),
                     ("moved", when, "Failed" if i < (4 if day < 50 else 20) else "Delivered")]
    rows += [(None, start, "Failed"), ("steady", None, "Failed"), ("never", start, "Delivered")]
    frame = spark.createDataFrame(rows, "carrier string, shipment_date date, status string")
    found = sorted((r.carrier, r.period, r.first_day, r.total_shipments, float(r.failure_rate))
                   for r in failure_trend_breaks(frame).collect())
    assert found == [("moved", 1, start, 2000, 10.0), ("moved", 2, start + dt.timedelta(days=50), 2800, 50.0),
                     ("never", 1, start, 1, 0.0), ("steady", 1, start, 4800, 10.0)]
