"""Dates of statements and rate requests.

Statement dates are written ``dd-MMM-yy`` (``29-Jun-17``).  The strict reading
requires a two-digit day, an English month abbreviation in any letter case and
a two-digit year meaning 20yy; anything else, surrounding spaces included, is
NULL.  Stored days are ISO ``yyyy-MM-dd`` strings.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fxledger.config import STATEMENT_DATE_PATTERN

# Shape of a strict dd-MMM-yy text, checked before parsing.
_STRICT_STATEMENT_DATE = r"^[0-9]{2}-[A-Za-z]{3}-[0-9]{2}$"
_ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def statement_date(c, pattern: str = STATEMENT_DATE_PATTERN) -> Column:
    """Parse a statement date into a DATE; unreadable text gives NULL.

    With the default pattern the text must be exactly ``dd-MMM-yy`` (no spaces,
    two-digit day); impossible days such as ``31-Feb-17`` give NULL.
    """
    c = _col(c)
    parsed = F.try_to_date(c, pattern)
    if pattern == STATEMENT_DATE_PATTERN:
        return F.when(c.rlike(_STRICT_STATEMENT_DATE) & (F.length(c) == 9), parsed)
    return parsed


def statement_day(c, pattern: str = STATEMENT_DATE_PATTERN) -> Column:
    """Parse a statement date and write it as an ISO ``yyyy-MM-dd`` string."""
    return F.date_format(statement_date(c, pattern), "yyyy-MM-dd")


def is_iso_day(c) -> Column:
    """True when the text is a valid calendar day written exactly ``yyyy-MM-dd``."""
    c = _col(c)
    return F.coalesce(
        c.rlike(_ISO_DAY) & (F.length(c) == 10) & F.try_to_date(c, "yyyy-MM-dd").isNotNull(),
        F.lit(False),
    )


def iso_day_or_null(c) -> Column:
    """The text itself when it is a valid ``yyyy-MM-dd`` day, else NULL."""
    c = _col(c)
    return F.when(is_iso_day(c), c)


def _utc_seconds(ts) -> Column:
    return F.floor(F.unix_micros(_col(ts)) / F.lit(1_000_000))


def utc_day(ts) -> Column:
    """The UTC calendar day of a timestamp as ``yyyy-MM-dd``, whatever the session time zone."""
    days = F.floor(_utc_seconds(ts) / F.lit(86400)).cast("int")
    return F.date_from_unix_date(days).cast("string")


def utc_stamp(ts) -> Column:
    """A timestamp in UTC as ``yyyy-MM-dd HH:mm:ss``, whatever the session time zone."""
    secs = _utc_seconds(ts)
    tod = F.pmod(secs, F.lit(86400))
    return F.when(
        _col(ts).isNotNull(),
        F.format_string(
            "%s %02d:%02d:%02d",
            utc_day(ts),
            (tod / 3600).cast("int"),
            (F.pmod(tod, F.lit(3600)) / 60).cast("int"),
            F.pmod(tod, F.lit(60)).cast("int"),
        ),
    )


def resolve_run_date(run_ts, submitted_at) -> Column:
    """Day a rate request asks for: the first ten characters of its run timestamp as
    written (not validated), or the UTC day it was submitted when the timestamp is
    empty or only white space."""
    run_ts = _col(run_ts)
    empty = F.coalesce(F.regexp_replace(run_ts, r"\s", "") == F.lit(""), F.lit(True))
    return F.when(empty, utc_day(submitted_at)).otherwise(F.substring(run_ts, 1, 10))


def year_part(day) -> Column:
    """Characters 1-4 of a ``yyyy-MM-dd`` day, the stored ``year`` partition value."""
    return F.substring(_col(day), 1, 4)


def month_part(day) -> Column:
    """Characters 6-7 of a ``yyyy-MM-dd`` day, the zero-padded ``month`` partition value."""
    return F.substring(_col(day), 6, 2)
