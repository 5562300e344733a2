"""Deterministic surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dockyard.rules import SURROGATE_NULL_TOKEN


def surrogate_key(*parts: Column) -> Column:
    """Lower-case hex MD5 of the parts as text, NULL parts as a token, joined by '-'."""
    texts = [F.coalesce(p.cast("string"), F.lit(SURROGATE_NULL_TOKEN)) for p in parts]
    return F.md5(F.concat_ws("-", *texts))
