"""Business rule values in one place.

Defaults reproduce the cleansing and modelling rules of the shipment pipeline;
every operator takes a ``Rules`` so a deployment can change them without code
changes.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

# Header order of the landed CSV records (the nine bronze fields).
FEED_FIELDS = (
    "shipment_id",
    "shipment_date",
    "delivery_date",
    "status",
    "failure_reason",
    "carrier",
    "shipping_cost",
    "origin",
    "destination",
)

# Raw status codes (upper-cased) and the label each becomes in staging.
STATUS_LABELS = (
    ("FAILED", "Failed"),
    ("DELIVERED", "Delivered"),
    ("PENDING", "Pending"),
    ("CANCELLED", "Cancelled"),
    ("RETURNED", "Returned"),
    ("IN_TRANSIT", "In Transit"),
)

# Token written for a NULL part of a surrogate key (dbt_utils convention).
SURROGATE_NULL_TOKEN = "_dbt_utils_surrogate_key_null_"


@dataclass(frozen=True)
class Rules:
    """Rule values for cleansing, modelling and reporting."""

    # Id shape: prefix letter, allowed lengths, 32-bit integer body.
    id_prefix: str = "S"
    id_lengths: tuple[int, ...] = (8, 9)
    # Labels that never need a delivery date, and those that do.
    open_labels: tuple[str, ...] = ("Pending", "In Transit", "Cancelled")
    terminal_labels: tuple[str, ...] = ("Delivered", "Failed", "Returned")
    # Upper-case codes that require a delivery date on the quarantine path.
    terminal_codes: tuple[str, ...] = ("DELIVERED", "FAILED", "RETURNED")
    # Delivery-date texts that mean "missing".
    date_sentinels: tuple[str, ...] = ("UNKNOWN", "NULL", "")
    # Calendar of the date dimension, end exclusive.
    calendar_start: dt.date = dt.date(2026, 1, 1)
    calendar_end: dt.date = dt.date(2027, 1, 1)
    # Money type of the trusted table.
    cost_precision: int = 7
    cost_scale: int = 2
    failed_label: str = "Failed"
    delivered_label: str = "Delivered"

    @property
    def status_map(self) -> tuple[tuple[str, str], ...]:
        return STATUS_LABELS

    @property
    def labels(self) -> tuple[str, ...]:
        return tuple(label for _, label in STATUS_LABELS)

    @property
    def codes(self) -> tuple[str, ...]:
        return tuple(code for code, _ in STATUS_LABELS)

    @property
    def calendar_last(self) -> dt.date:
        return self.calendar_end - dt.timedelta(days=1)


DEFAULT_RULES = Rules()
