"""Text cleaning of statement fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c) -> Column:
    """Strip ASCII spaces (U+0020) from both ends; tabs and no-break spaces stay."""
    return F.trim(_col(c))


def is_blank(c) -> Column:
    """True when the text is NULL, empty, or made only of ASCII spaces."""
    c = _col(c)
    return c.isNull() | (F.trim(c) == F.lit(""))


def blank_to_null(c) -> Column:
    """NULL for empty or all-space text; any other value is kept exactly, untrimmed."""
    c = _col(c)
    return F.when(F.trim(c) != F.lit(""), c)
