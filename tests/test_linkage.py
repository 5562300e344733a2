"""Record-linkage components against a union-find over the same bronze rows."""

from __future__ import annotations

from dockyard.functions.ids import normalize_id
from dockyard.operators import linkage
from dockyard.sources import feed as feedmod
from dockyard.sources import tables
from pyspark.sql import functions as F
from tests.conftest import csv_record, feed_frame


def test_components_match_union_find(spark, sf0001):
    bronze = feedmod.bronze(tables.feed(spark, sf0001)).cache()
    rows = bronze.select(
        "source_file", "line_no", normalize_id(F.col("shipment_id")).alias("nid"),
        "shipment_date", "shipping_cost", F.trim("carrier").alias("c"), F.trim("origin").alias("o"),
        F.trim("destination").alias("d")).collect()
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    first_by = {}
    for r in rows:
        key = (r["source_file"], r["line_no"])
        parent[key] = key
    for r in rows:
        key = (r["source_file"], r["line_no"])
        links = []
        if r["nid"] is not None:
            links.append(("id", r["nid"]))
        detail = (r["shipment_date"], r["shipping_cost"], r["c"], r["o"], r["d"])
        if all(v is not None for v in detail):
            links.append(("det", detail))
        for link in links:
            if link in first_by:
                union(key, first_by[link])
            else:
                first_by[link] = key
    got = {(r["source_file"], r["line_no"]): r for r in linkage.record_linkage_components(bronze).collect()}
    assert len(got) == len(rows)
    sizes = {}
    for key in parent:
        sizes[find(key)] = sizes.get(find(key), 0) + 1
    for key in parent:
        root = find(key)
        g = got[key]
        assert (g["root_file"], g["root_line"]) == root
        assert g["group_size"] == sizes[root]
    assert any(v["group_size"] > 1 for v in got.values())


def test_shipments_sent_under_one_id_stay_out_of_the_graph(spark, monkeypatch):
    """Made-up records: 30 shipments, of which one came again under a junk id and one without an id."""
    seen, roots = [], linkage.component_roots
    monkeypatch.setattr(linkage, "component_roots", lambda links: (seen.extend(links.collect()), roots(links))[1])
    sent = [(f"S{i:07d}", f"{i}.50") for i in range(1, 31)]
    again = [("S0000004", "4.50"), ("TEST", "7.50"), (None, "9.50"), ("TEST", None), (None, None)]
    bronze = feedmod.bronze(feed_frame(spark, [csv_record(i, "2026-03-01", None, "PENDING", cost=c) for i, c in sent + again]))
    got = {r["line_no"]: (r["root_line"], r["group_size"], r["group_ids"])
           for r in linkage.record_linkage_components(bronze).collect()}
    expected = {n: (n, 1, 1) for n in range(2, 32)}
    expected |= {5: (5, 2, 1), 32: (5, 2, 1), 8: (8, 3, 2), 33: (8, 3, 2), 35: (8, 3, 2),
                 10: (10, 2, 1), 34: (10, 2, 1), 36: (36, 1, 0)}
    assert got == expected
    assert len({end for link in seen for end in link}) == 4
