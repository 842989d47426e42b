"""Split a CSV text line into fields with built-in regular expressions.

Rules: commas separate fields; a field that starts with a double quote and
ends with the matching quote before the next comma (or the line end) is
quoted, may hold commas, and ``""`` inside it is one quote.  A quote anywhere
else is literal text.  An empty field, quoted or not, becomes NULL.

The line is prefixed with a comma so that every field match starts with one
comma; matches are therefore never empty, and the number of matches is the
number of fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field after its leading comma: a closed quoted field, or anything up to
# the next comma.  The possessive quantifiers keep matching linear, and runs of
# characters are matched whole, so a field may be of any length.
_FIELD_PATTERN = ',("[^"]*+(?:""[^"]*+)*+"(?=,|\\z)|[^,]*)'
# A raw field that is a complete quoted field.
_QUOTED_PATTERN = '^"[^"]*+(?:""[^"]*+)*+"\\z'


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def csv_raw_fields(line: Column | str) -> Column:
    """Array of the raw field texts of ``line``, quotes still in place.

    Generated code may evaluate a projected expression once per reference;
    callers that read many fields should materialize this array once (see
    :func:`dimloom.sources.landing.tokenize`)."""
    return F.regexp_extract_all(F.concat(F.lit(","), _col(line)), F.lit(_FIELD_PATTERN), 1)


def csv_value(raw: Column) -> Column:
    """The value of one raw field: unquoted if it is a complete quoted field,
    NULL if empty (quoted or not).  The quoted-field pattern only runs on
    fields that start with a quote."""
    inner = raw.substr(F.lit(2), F.length(raw) - F.lit(2))
    return (
        F.when((raw == F.lit("")) | (raw == F.lit('""')), F.lit(None))
        .when(raw.startswith('"') & raw.rlike(_QUOTED_PATTERN), F.replace(inner, F.lit('""'), F.lit('"')))
        .otherwise(raw)
    )


def csv_field(raw_fields: Column | str, index: int) -> Column:
    """Value of field ``index`` (0-based) of an array made by
    :func:`csv_raw_fields`; NULL when the line has fewer fields."""
    return csv_value(F.try_element_at(_col(raw_fields), F.lit(index + 1)))


def csv_fields(raw_fields: Column | str) -> Column:
    """All field values of an array made by :func:`csv_raw_fields`."""
    return F.transform(_col(raw_fields), csv_value)


def csv_field_count(raw_fields: Column | str) -> Column:
    """Number of fields in an array made by :func:`csv_raw_fields`."""
    return F.size(_col(raw_fields))
