"""Shipment id normalisation and the id format test."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dockyard.rules import DEFAULT_RULES, Rules

_SIGNED_DIGITS = r"^[+-]?[0-9]+\z"
_INT32_MIN = -(2**31)
_INT32_MAX = 2**31 - 1


def is_int32_text(text: Column) -> Column:
    """True when the text is an optional sign and ASCII digits within 32-bit range.

    NULL input gives NULL; callers that need a definite answer coalesce.
    """
    as_number = text.try_cast("decimal(38,0)")
    return (
        text.rlike(_SIGNED_DIGITS)
        & as_number.isNotNull()
        & as_number.between(_INT32_MIN, _INT32_MAX)
    )


def normalize_id(raw: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Trim outer spaces, prefix a bare integer with the id letter, upper-case."""
    trimmed = F.trim(raw)
    prefixed = F.when(
        F.coalesce(is_int32_text(trimmed), F.lit(False)),
        F.concat(F.lit(rules.id_prefix), trimmed),
    ).otherwise(trimmed)
    return F.upper(prefixed)


def is_valid_id(norm_id: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Definite (never NULL) format test of a normalised id.

    Valid ids are not NULL, start with the prefix, have an allowed length and a
    32-bit integer body (an optional sign is allowed, as in ``S-000018``).
    """
    test = (
        norm_id.startswith(rules.id_prefix)
        & F.length(norm_id).isin(*rules.id_lengths)
        & is_int32_text(F.substring(norm_id, len(rules.id_prefix) + 1, 1 << 30))
    )
    return norm_id.isNotNull() & F.coalesce(test, F.lit(False))
