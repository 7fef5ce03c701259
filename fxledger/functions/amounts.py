"""Amount text as numbers.

Statement amounts are text such as ``1234.50``, ``  12.00`` or ``-5.00``.  Only a
plain decimal (optional sign, digits, optional fraction, surrounding white space
allowed) is read; thousands separators, exponents or any other text give NULL.
The pattern is checked before casting so that the result does not depend on how
lenient the cast is.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional white space, then a signed plain decimal (captured), then optional white space.
PLAIN_DECIMAL = r"^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_plain_decimal(c) -> Column:
    """True when the text reads as a plain decimal number."""
    return F.coalesce(_col(c).rlike(PLAIN_DECIMAL), F.lit(False))


def _number(c, type_name: str) -> Column:
    c = _col(c)
    return F.when(c.rlike(PLAIN_DECIMAL), F.regexp_extract(c, PLAIN_DECIMAL, 1).try_cast(type_name))


def amount_as_float(c) -> Column:
    """The amount as a 32-bit float, rounded once from the text to the nearest float."""
    return _number(c, "float")


def amount_as_double(c) -> Column:
    """The amount as a 64-bit double."""
    return _number(c, "double")


def amount_as_decimal(c) -> Column:
    """The amount exactly, to eight decimal places."""
    return _number(c, "decimal(38,8)")


# A ledger's amount once commas and the spaces around it are gone.
_LEDGER_AMOUNT = r"^-?[0-9]+(?:\.[0-9]{1,2})?$"


def ledger_amount(c) -> Column:
    """A ledger's amount exactly: an optional minus, digits and at most two decimals,
    with any commas and surrounding spaces; other text gives NULL."""
    plain = F.trim(F.replace(_col(c), F.lit(","), F.lit("")))
    return F.when(plain.rlike(_LEDGER_AMOUNT), plain.try_cast("decimal(38,2)"))
