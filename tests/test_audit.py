"""The audit trail leads from every trusted value back to the landed text."""

from __future__ import annotations

from dockyard.operators import audit, cleanse
from dockyard.plans import cleansing
from dockyard.sources import feed as feedmod
from tests.conftest import csv_record, feed_frame


def test_changed_values_of_made_up_records(spark):
    records = [csv_record("S0000001", "2026-03-10", "2026-03-17", "Delivered"),
               csv_record("0000002", "2026-03-10", "17-03-2026", "FAILED", " Damaged", carrier=None),
               csv_record("S0000003", "2026-03-10", "soon", "Delivered"),
               csv_record("S0000003", "2026-03-11", "2026-03-12", "FAILED"),
               csv_record("bad id", "2026-03-10", "2026-03-17", "DELIVERED")]
    trail = audit.changed_values(feedmod.bronze(feed_frame(spark, records)))
    assert sorted(tuple(r)[1:] for r in trail.collect()) == [
        (3, "S0000002", "delivery_date", "17-03-2026", "2026-03-17"),
        (3, "S0000002", "shipment_id", "0000002", "S0000002"),
        (3, "S0000002", "status", "FAILED", "Failed"),
        (3, "S0000002", "status_reason", " Damaged", "Damaged"),
        (4, "S0000003", "delivery_date", "soon", None)]


def test_raw_values_give_the_landed_text_back(spark, sf001):
    bronze = cleansing.bronze_of(spark, sf001).cache()
    landed = {(r.source_file, r.line_no): r for r in bronze.collect()}
    trail = {}
    for r in cleansing.cleansing_audit_trail(spark, sf001).collect():
        assert r.raw_value != r.clean_value
        trail[r.source_file, r.line_no, r.column_name] = r.raw_value
    seen = 0
    for row in cleanse.silver_rows(bronze).collect():
        for name, source in audit.AUDITED.items():
            value = getattr(row, name)
            place = (row.source_file, row.line_no, name)
            seen += place in trail
            back = trail.get(place, value if value is None else str(value))
            assert back == getattr(landed[place[:2]], source)
    assert seen == len(trail) > 0
    bronze.unpersist()
