"""Exact percentages.

A rate is ``part / total * 100`` rounded half away from zero to two places.
It is computed in integers as ``(20000 * part + total) div (2 * total)``
hundredths, exact for non-negative inputs, then scaled to ``decimal(38,2)``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RATE_TYPE = "decimal(38,2)"
_WHOLE = "decimal(38,0)"


def _rate_from_integers(p: Column, t: Column) -> Column:
    numerator = p * 20000 + t
    denominator = t * 2
    hundredths = (numerator - F.pmod(numerator, denominator)) / denominator
    return F.when(t > 0, (hundredths.cast(_WHOLE) / F.lit(100)).cast(RATE_TYPE))


def rate_percent(part: Column, total: Column) -> Column:
    """Percentage of two non-negative counts; NULL when total is 0 or NULL."""
    return _rate_from_integers(part.cast(_WHOLE), total.cast(_WHOLE))


def money_rate_percent(part: Column, total: Column) -> Column:
    """Percentage of two non-negative two-place amounts, computed in cents."""
    return _rate_from_integers((part * 100).cast(_WHOLE), (total * 100).cast(_WHOLE))


def money_mean(total: Column, count: Column) -> Column:
    """Mean of two-place amounts from their sum and count, exact, rounded half away
    from zero to cents, as ``decimal(38,2)``; NULL when the count is 0."""
    cents = (total * 100).cast(_WHOLE)
    n = count.cast(_WHOLE)
    numerator = F.abs(cents) * 2 + n
    denominator = n * 2
    whole = ((numerator - F.pmod(numerator, denominator)) / denominator).cast(_WHOLE)
    signed = F.when(cents < 0, -whole).otherwise(whole)
    return F.when(n > 0, (signed / F.lit(100)).cast(RATE_TYPE))
