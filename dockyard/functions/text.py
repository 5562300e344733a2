"""Status and free-text expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dockyard.rules import DEFAULT_RULES, Rules


def map_status(raw: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Map a raw status code to its label by its upper-case form, untrimmed.

    Unknown values, padded values and NULL pass through unchanged.
    """
    upper = F.upper(raw)
    expr = None
    for code, label in rules.status_map:
        expr = (F.when(upper == code, F.lit(label)) if expr is None
                else expr.when(upper == code, F.lit(label)))
    return expr.otherwise(raw)


def status_code(raw: Column) -> Column:
    """Trimmed, upper-cased status as used on the quarantine path."""
    return F.upper(F.trim(raw))


def is_missing_date(text: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Definite test: the delivery-date text is NULL or one of the sentinels."""
    return text.isNull() | text.isin(*rules.date_sentinels)


def needs_date_but_missing(code: Column, date_text: Column,
                           rules: Rules = DEFAULT_RULES) -> Column:
    """Terminal status code whose delivery date is missing (definite boolean)."""
    return F.coalesce(code.isin(*rules.terminal_codes), F.lit(False)) & is_missing_date(
        date_text, rules)


def passes_lifecycle(label: Column, date_text: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Open labels always pass; terminal labels only with a usable date."""
    return F.coalesce(
        label.isin(*rules.open_labels)
        | (label.isin(*rules.terminal_labels) & ~is_missing_date(date_text, rules)),
        F.lit(False),
    )


def canonical_text(raw: Column) -> Column:
    """Spelling-insensitive form: outer spaces removed, lower case, ', ' after commas."""
    return F.regexp_replace(F.lower(F.trim(raw)), ", *", ", ")


def base_reason(reason: Column) -> Column:
    """Failure reason without an appended ' - ' note, outer spaces removed."""
    return F.trim(F.split_part(reason, F.lit(" - "), F.lit(1)))


def has_note(reason: Column) -> Column:
    """True when the reason carries text after the first ' - ' separator."""
    pos = F.locate(" - ", reason)
    after = reason.substr(pos + 3, F.lit(1 << 30))
    return F.coalesce((pos > 0) & (F.length(after) > 0), F.lit(False))
