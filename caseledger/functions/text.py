"""Text helpers: CSV field splitting and Unicode-aware trimming."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One CSV field that starts the line or follows a comma: either a double-quoted run in
# which a doubled quote stands for one quote, or any text up to the next comma.  The
# comma is matched by look-behind so that an empty field never swallows the next one.
# The quoted run never gives back what it matched, so a field of any length needs no stack.
CSV_FIELD = r'(?<=^|,)("[^"]*+(?:""[^"]*+)*+"|[^,]*)'


def _unquote(field: Column) -> Column:
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    body = F.regexp_replace(F.substring(field, F.lit(2), F.length(field) - 2), '""', '"')
    return F.nullif(F.when(quoted, body).otherwise(field), F.lit(""))


def csv_fields(line: Column) -> Column:
    """Split one CSV line into an array of field texts, quotes removed.

    An empty field becomes NULL.  The split runs in the JVM, so a line of any
    width is handled without a fixed schema.
    """
    raw = F.regexp_extract_all(line, F.lit(CSV_FIELD), F.lit(1))
    return F.transform(raw, _unquote)


def field_by_name(header: Column, fields: Column, name: str) -> Column:
    """The field under ``name`` in a line split by :func:`csv_fields`.

    NULL when the header lacks the name or the line has fewer fields.
    """
    position = F.array_position(header, F.lit(name))
    return F.when(position > 0, F.get(fields, (position - 1).cast("int")))


def trim_unicode(text: Column) -> Column:
    """Remove leading and trailing Unicode white space (not only ASCII spaces)."""
    return F.regexp_replace(text, r"^[\p{IsWhite_Space}]+|[\p{IsWhite_Space}]+$", "")
