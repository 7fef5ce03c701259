"""CSV records held one per text line.

Fields are comma separated, optionally enclosed in double quotes, with ``""``
standing for a quote inside a quoted field.  A trailing carriage return belongs
to the line break.  Tokenising is a single regular expression evaluated on the
executors, so the same reading serves both landing and field-count checks.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field followed by its separator: a quoted field ("" escapes a quote) or an
# unquoted run without commas.  \G chains every match to the end of the previous
# one, so fields are read left to right with nothing skipped.  The quantifiers
# are possessive so that long fields never backtrack.
_FIELD = r'\G("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_line_break(line) -> Column:
    """Drop one trailing carriage return."""
    return F.regexp_replace(_col(line), r"\r\z", "")


def raw_fields(line) -> Column:
    """The raw field texts of a record line, quotes still in place."""
    return F.regexp_extract_all(F.concat(strip_line_break(line), F.lit(",")), F.lit(_FIELD), 1)


def unquote(field) -> Column:
    """The value of one raw field: quotes removed and ``""`` unescaped; an empty
    field, quoted or not, is NULL; everything else, spaces included, is kept."""
    field = _col(field)
    quoted = (F.length(field) >= 2) & field.startswith('"') & field.endswith('"')
    value = F.when(quoted, F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))).otherwise(field)
    return F.when(value != F.lit(""), value)


def field_values(line) -> Column:
    """``array<string>`` of a record's field values."""
    return F.transform(raw_fields(line), unquote)


def field_count(line) -> Column:
    """Number of fields in a record line."""
    return F.size(raw_fields(line))
