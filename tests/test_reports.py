"""Trusted-table reports against brute-force Python over the same rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict
from decimal import Decimal
from fractions import Fraction

import pytest

from dockyard.operators import reports
from dockyard.sources import tables


def rate(part, total):
    if not total:
        return None
    hundredths = math.floor(Fraction(part * 100, total) * 100 + Fraction(1, 2))
    return Decimal(hundredths) / Decimal(100)


@pytest.fixture(scope="module")
def trusted(spark, sf001):
    return tables.trusted(spark, sf001)


@pytest.fixture(scope="module")
def rows(trusted):
    return [r.asDict() for r in trusted.collect()]


def as_map(df, keys):
    out = {}
    for r in df.collect():
        d = r.asDict()
        out[tuple(d[k] for k in keys)] = d
    return out


def test_kpi_summary(trusted, rows):
    got = reports.kpi_summary(trusted).first()
    failed = [r for r in rows if r["status"] == "Failed"]
    assert got["total_shipments"] == len(rows)
    assert got["failed_shipments"] == len(failed)
    assert got["delivered_shipments"] == sum(r["status"] == "Delivered" for r in rows)
    assert got["failure_rate"] == rate(len(failed), len(rows))
    assert got["failure_cost"] == sum(r["shipping_cost"] for r in failed if r["shipping_cost"] is not None)


def test_failures_by_month(trusted, rows):
    got = as_map(reports.failures_by_month(trusted), ["year", "month"])
    total, failed = Counter(), Counter()
    for r in rows:
        if r["shipment_date"] is None:
            continue
        k = (r["shipment_date"].year, r["shipment_date"].month)
        total[k] += 1
        failed[k] += r["status"] == "Failed"
    assert set(got) == set(total)
    for k in total:
        assert got[k]["failed_shipments"] == failed[k]
        assert got[k]["failure_rate"] == rate(failed[k], total[k])


def test_rolling_window(trusted, rows):
    got = as_map(reports.rolling_7day_failure_rate(trusted, 7), ["shipment_date"])
    day_total, day_failed = Counter(), Counter()
    for r in rows:
        if r["shipment_date"] is not None:
            day_total[r["shipment_date"]] += 1
            day_failed[r["shipment_date"]] += r["status"] == "Failed"
    assert set(k[0] for k in got) == set(day_total)
    for day in day_total:
        window = [day - dt.timedelta(days=i) for i in range(7)]
        s = sum(day_total[d] for d in window)
        f = sum(day_failed[d] for d in window)
        g = got[(day,)]
        assert (g["day_shipments"], g["window_shipments"], g["window_failed"]) == (day_total[day], s, f)
        assert g["window_rate"] == rate(f, s)


def test_failure_reason_trend(trusted, rows):
    got = as_map(reports.failure_reason_trend(trusted), ["status_reason", "month"])
    counts = Counter()
    reasons = set()
    for r in rows:
        d = r["shipment_date"]
        if r["status"] == "Failed" and d is not None and d.year == 2026 and r["status_reason"] is not None:
            counts[(r["status_reason"], d.month)] += 1
            reasons.add(r["status_reason"])
    assert len(got) == 12 * len(reasons)
    for reason in reasons:
        for m in range(1, 13):
            g = got[(reason, m)]
            assert g["failures"] == counts[(reason, m)]
            prev = counts[(reason, m - 1)] if m > 1 else None
            assert g["previous_failures"] == prev
            assert g["change"] == (None if prev is None else counts[(reason, m)] - prev)


def test_destination_pools(trusted, rows):
    got = as_map(reports.carrier_destination_pools(trusted), ["carrier", "destination"])
    pairs = Counter((r["carrier"], r["destination"]) for r in rows
                    if r["carrier"] is not None and r["destination"] is not None)
    per_carrier = defaultdict(list)
    for (c, d), n in pairs.items():
        per_carrier[c].append((d, n))
    for c, items in per_carrier.items():
        total = sum(n for _, n in items)
        ranked = sorted(items, key=lambda x: (-x[1], x[0].encode("utf-8")))
        for i, (d, n) in enumerate(ranked, start=1):
            g = got[(c, d)]
            assert (g["shipments"], g["share"], g["rank_in_carrier"]) == (n, rate(n, total), i)


def test_worst_carriers_and_cost_share(trusted, rows):
    total, failed, cost = Counter(), Counter(), defaultdict(Decimal)
    for r in rows:
        if r["carrier"] is None:
            continue
        total[r["carrier"]] += 1
        if r["status"] == "Failed":
            failed[r["carrier"]] += 1
            if r["shipping_cost"] is not None:
                cost[r["carrier"]] += r["shipping_cost"]
    ranked = sorted(total, key=lambda c: (-rate(failed[c], total[c]), c.encode("utf-8")))[:3]
    got = reports.worst_carriers(trusted, 3).orderBy("rank").collect()
    assert [r["carrier"] for r in got] == ranked and [r["rank"] for r in got] == [1, 2, 3]
    share = as_map(reports.failure_cost_share_by_carrier(trusted), ["carrier"])
    all_cost = sum(cost.values())
    for c, v in cost.items():
        assert share[(c,)]["failed_cost"] == v
        assert share[(c,)]["cost_share"] == rate(int(v * 100), int(all_cost * 100))


def test_lead_time_quantiles_within_tolerance(trusted, rows):
    got = as_map(reports.lead_time_quantiles(trusted), ["carrier", "year", "month"])
    groups = defaultdict(list)
    for r in rows:
        if r["status"] == "Delivered" and r["shipment_date"] and r["delivery_date"]:
            k = (r["carrier"], r["shipment_date"].year, r["shipment_date"].month)
            groups[k].append((r["delivery_date"] - r["shipment_date"]).days)
    assert set(got) == set(groups)
    for k, values in groups.items():
        values.sort()
        n = len(values)
        for q, col in ((0.5, "p50_days"), (0.9, "p90_days")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got[k][col]]
            assert ranks and min(abs(rk - target) for rk in ranks) <= max(0.01 * n, 1)


def test_weekday_and_weeks(trusted, rows):
    got = as_map(reports.failures_by_weekday(trusted), ["day_of_week"])
    total = Counter((r["shipment_date"].isoweekday() % 7) for r in rows if r["shipment_date"])
    assert {k[0]: v["total_shipments"] for k, v in got.items()} == dict(total)
    weeks = as_map(reports.failures_by_week(trusted), ["iso_year", "iso_week"])
    iso = Counter(tuple(r["shipment_date"].isocalendar()[:2]) for r in rows if r["shipment_date"])
    assert {k: v["total_shipments"] for k, v in weeks.items()} == dict(iso)


def test_money_mean_rounds_half_away_from_zero(spark):
    from pyspark.sql import functions as F

    from dockyard.functions.rates import money_mean
    rows = [("4061.95", 32), ("-1.25", 2), ("1.25", 2), ("0.01", 3), ("5.00", 0), (None, 0)]
    df = spark.createDataFrame(rows, "total string, n long").selectExpr(
        "CAST(total AS DECIMAL(17,2)) AS total", "n")
    got = [r[0] for r in df.select(money_mean(F.col("total"), F.col("n"))).collect()]
    assert got == [Decimal("126.94"), Decimal("-0.63"), Decimal("0.63"), Decimal("0.00"), None, None]
