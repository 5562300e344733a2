"""Split one CSV record held in a string column into its fields.

A record is comma-separated; a field holding a comma or a double quote is
enclosed in double quotes with inner quotes doubled. Spaces are data. The split
runs as a single JVM regular expression per line: each match is a comma (one
is prepended to the line) followed by one field, which is either a quoted field
left open at the end of the line, a closed quoted field, or unquoted text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field after a separating comma. Alternatives in order: quoted field still
# open at end of line, closed quoted field, unquoted text. Possessive
# quantifiers stop the matcher from backtracking into a quoted field.
FIELD_PATTERN = r',("(?:[^"]++|"")*+\z|"(?:[^"]++|"")*+"|[^,]*+)'
# A quoted field that was closed properly.
_CLOSED_QUOTED = r'^"(?:[^"]++|"")*+"\z'


def raw_fields(line: Column) -> Column:
    """array<string> of the raw (still quoted) fields of a CSV line."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1)


def field_count(fields: Column) -> Column:
    """Number of fields the split found; an unclosed quoted field counts as one."""
    return F.size(fields)


def ends_in_open_quote(fields: Column) -> Column:
    """True when the last field opens a quote that the line never closes."""
    last = F.element_at(fields, -1)
    return last.startswith('"') & ~last.rlike(_CLOSED_QUOTED)


def unquote(field: Column) -> Column:
    """Value of one field of a well-formed record.

    Enclosing quotes are removed and doubled inner quotes undoubled; an empty
    field becomes NULL. Spaces are kept.
    """
    inner = F.replace(field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    value = F.when(field.startswith('"'), inner).otherwise(field)
    return F.when(value == "", F.lit(None).cast("string")).otherwise(value)


def unquote_all(fields: Column) -> Column:
    """array<string> of field values (one lambda over the array, compact code)."""
    return F.transform(fields, unquote)


def is_well_formed(fields: Column, n_fields: int) -> Column:
    """A record splits into exactly ``n_fields`` fields and closes every quote."""
    return (field_count(fields) == n_fields) & ~ends_in_open_quote(fields)
